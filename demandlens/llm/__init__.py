"""Text preprocessing for language model training: scoring, filtering, deduplication, mixing and packing.

The operators take a DataFrame of documents with the columns `doc_id` (an integer) and `text`. Words are delimited by
ASCII whitespace. All operators follow these rules:

- Null text is treated as empty, and input text is never truncated.
- An empty input produces an empty result with the normal output schema.
- Extra columns may have any name and contain nulls. They are ignored, or passed through when input rows are returned.
  A column is overwritten only if it has the same name as an output column.

Each operator documents how it handles null IDs, duplicate rows and ties.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only its dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
