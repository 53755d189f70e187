"""Helpers for building test documents. All text is synthetic."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "\n\nÉté ÉTÉ été\u00a0été İ \U0001f680\n",
    "nul\0byte and \x1c separators \u2028 that are no white space",
    " leading and trailing ",
]

# Column names that the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "id",
    "hash",
    "key",
    "salt",
    "rank",
    "variant",
    "bucket",
    "dropped",
    "rate",
    "group",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def generate_text(rng: Random, num_words: int, vocab_size: int = 5_000) -> str:
    digits_to_letters = str.maketrans("0123456789", "aeioulnrst")
    return " ".join(
        "w" + str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: list, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from texts (numbered from 0), (doc_id, text) tuples or (doc_id, text, source) tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def preserves_conflicting_columns(row: dict) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", physical_plan(df)))
