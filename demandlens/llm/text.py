"""Column expressions for document text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    struct,
    translate,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_variant_id() -> Column:
    """Return a hash that distinguishes different texts with the same doc_id."""
    return F.hash(text_or_empty())


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which gives the same result many times faster."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct alongside `columns` to avoid name collisions with internal columns."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )


def unwrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct into top-level columns. `columns` are added, replacing fields with the same name."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
