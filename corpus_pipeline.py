"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage is a function (spark, docs, sf_dir) that consumes the full output of the previous stage. All stages except
the last preserve the input columns, including any extra ones. Every stage accepts empty input, processes long texts
without truncation, and treats a null source as a regular source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from demandlens.llm.line_dedup import drop_frequent_lines
from demandlens.llm.mixing import (
    mix_sources,
    build_mixing_plan,
    compute_source_sizes,
    with_cyclic_weights,
)
from demandlens.llm.near_dedup import drop_near_duplicates
from demandlens.llm.packing import pack_pieces
from demandlens.llm.quality import filter_documents
from demandlens.llm.queries import read_documents
from demandlens.llm.tables import written
from demandlens.llm.tokens import tokenize_documents


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or have null or empty text. Duplicate rows and null ids may remain."""
    return filter_documents(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and recompute `n_chars`. No rows are dropped.

    Duplicate rows count as one document. Text that is null or has all its lines removed becomes an empty string.
    """
    cleaned = drop_frequent_lines(docs, with_counts=False)
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Rows are also deduplicated by doc_id. Documents with no words and rows with a null id are all retained.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights of 1, 2, 3, approximately preserving the total word count.

    Upsampled copies keep their doc_id. Rows with equal or null ids are replicated the same way, and null text counts
    as zero words.
    """
    return mix_sources(
        docs, build_mixing_plan(with_cyclic_weights(compute_source_sizes(docs)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning each piece with its checksum and position.

    Duplicate rows are packed separately, null ids are preserved, and null or empty text yields only the end token.
    """
    packed = pack_pieces(tokenize_documents(docs)).withColumn("ids_crc32", crc32("ids"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents.parquet`, writing each stage's output as a Parquet table in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
