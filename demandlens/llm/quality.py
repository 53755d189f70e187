"""Filter out low-quality documents with a short-circuit cascade of rules.

Each rule's cost and rejection count are profiled on a sample. Rules then run in descending order of rejections per
second, each on the documents that passed all earlier rules. The order affects cost, but not which documents are kept.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.arrays import split_text_batches
from demandlens.llm.measures import Measures
from demandlens.llm.tables import map_texts
from demandlens.llm.text import doc_id, text_or_empty

SAMPLE_SIZE = 2000
_BATCH_BYTES = 1 << 20


class QualityRule(NamedTuple):
    """A named quality check. `rejects` returns a batch's rejection mask, based on the measures or their `texts`."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


# Intended for any space-delimited language. Thresholds are lenient so that only obvious non-prose is rejected.
RULES = (
    QualityRule("few_words", lambda m: m["n_words"] < 20),
    QualityRule(
        "repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]
    ),
    QualityRule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    QualityRule("dominant_word", lambda m: 100 * m["n_top_word"] > 30 * m["n_words"]),
    QualityRule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    QualityRule("few_letters", lambda m: 2 * m["n_letters"] < m["word_chars"]),
    QualityRule(
        "odd_word_length",
        lambda m: (m["word_chars"] < 2 * m["n_words"])
        | (m["word_chars"] > 20 * m["n_words"]),
    ),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Run each rule independently on about `sample_size` random rows. Return (rule, documents, rejected, seconds)."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            for rule in rules:
                start_time = time.thread_time()
                n_rejected = int(rule.rejects(Measures(batch["text"])).sum())
                stats = {
                    "documents": len(batch),
                    "rejected": n_rejected,
                    "seconds": time.thread_time() - start_time,
                }
                yield pa.RecordBatch.from_pylist([{"rule": rule.name, **stats}])

    sample = docs.select(text_or_empty().alias("text")).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    batch_stats = map_texts(
        sample,
        profile_batches,
        "rule string, documents long, rejected long, seconds double",
    )
    return batch_stats.groupBy("rule").agg(
        *(F.sum(name).alias(name) for name in batch_stats.columns[1:])
    )


def order_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_size: int = SAMPLE_SIZE,
) -> list[QualityRule]:
    """Sort the rules by descending rejections per second. Rules with no rejections are ordered cheapest first."""
    profile = profile_rules(docs, rules, sample_size).collect()
    sort_keys = {
        row.rule: (-row.rejected / max(row.seconds, 1e-9), row.seconds)
        for row in profile
    }
    return sorted(rules, key=lambda rule: sort_keys.get(rule.name, (0, 0)))


def _find_first_rejection(
    measures: Measures, ordered_rules: Sequence[QualityRule]
) -> np.ndarray:
    """Return the index of the first rule that rejects each text, or the number of rules if none does."""
    rejected_by = np.full(len(measures.texts), len(ordered_rules))
    remaining = np.arange(len(rejected_by))
    for rule_index, rule in enumerate(ordered_rules):
        if len(remaining) and (is_rejected := rule.rejects(measures)).any():
            rejected_by[remaining[is_rejected]] = rule_index
            remaining = remaining[~is_rejected]
            measures = measures.only(~is_rejected)
    return rejected_by


def evaluate_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return (doc_id, the measures in `report`, kept, rejected_by) for every row, including duplicates and null IDs.

    `rejected_by` names the first rule that rejects the document. If several would, it depends on the profiled order.
    Reported measures are computed for all documents. Null text is treated as empty, which has too few words.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    ordered_rules = order_rules(docs, rules, sample_size)

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rule_names = pa.array(
            [*(rule.name for rule in ordered_rules), None], pa.string()
        )
        for batch in split_text_batches(batches, _BATCH_BYTES):
            measures = Measures(batch["text"])
            measure_columns = {name: measures[name] for name in report}
            rejected_by = rule_names.take(
                _find_first_rejection(measures, ordered_rules)
            )
            result_columns = {"kept": rejected_by.is_null(), "rejected_by": rejected_by}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **measure_columns, **result_columns}
            )

    schema = ", ".join(
        [
            "doc_id long",
            *(f"{name} long" for name in report),
            "kept boolean",
            "rejected_by string",
        ]
    )
    return map_texts(
        docs.select(doc_id(), text_or_empty().alias("text")), evaluate_batches, schema
    )


def filter_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_documents` keeps, with all columns and without shuffling them."""
    ordered_rules = order_rules(docs, rules, sample_size)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            measures = Measures(batch["text"].cast(pa.string()).fill_null(""))
            yield batch.filter(
                _find_first_rejection(measures, ordered_rules) == len(ordered_rules)
            )

    renamed = docs.toDF(
        *(name if name == "text" else f"_{i}" for i, name in enumerate(docs.columns))
    )
    return map_texts(renamed, filter_batches, renamed.schema).toDF(*docs.columns)
