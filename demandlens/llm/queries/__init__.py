"""Predefined reports over a directory containing `documents.parquet` and `pages.parquet`."""

from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
)

from demandlens.llm.language_model import score_documents
from demandlens.llm.licenses import scan_licenses
from demandlens.llm.line_dedup import drop_frequent_lines
from demandlens.llm.minhash import MinHash
from demandlens.llm.mixing import (
    mix_sources,
    build_mixing_plan,
    compute_source_sizes,
    with_cyclic_weights,
    with_plan_columns,
)
from demandlens.llm.near_dedup import find_near_duplicate_groups
from demandlens.llm.packing import pack_pieces
from demandlens.llm.quality import evaluate_documents
from demandlens.llm.suffix_dedup import remove_repeated_passages
from demandlens.llm.text import text_or_empty, word_count
from demandlens.llm.tokens import tokenize_documents
from demandlens.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from demandlens.scratch import materialize

URL_RULES = (
    {"host": "org", "path": "/", "verdict": ALLOW},
    {"host": "example.org", "path": "/es/", "verdict": BLOCK},
    {"host": "example.org", "path": "/en/1", "verdict": BLOCK},
    {"host": "com", "path": "/fr/", "verdict": ALLOW},
    {"host": "com", "path": "/de/", "verdict": BLOCK},
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def get_report_sql(name: str) -> str:
    """Return the reference SQL (DuckDB dialect) used to independently verify the named report."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a trigram model trained on 90% of the documents."""
    return score_documents(
        read_documents(spark, data_dir), crc32(col("doc_id").cast("string")) % 10 == 0
    )


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and report each document's line counts and cleaned text hash."""
    cleaned = drop_frequent_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    pieces = tokenize_documents(read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses declared in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes found in an earlier document and report removal counts and cleaned text hashes."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_documents(read_documents(spark, data_dir), report=metrics)
    base_failed = (col("n_words") < 20) | (
        100 * col("n_repeat_words") > 30 * col("n_words")
    )
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's host and path, its longest matching rule in `URL_RULES`, and whether it is allowed."""
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    evaluated = apply_url_rules(
        spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"), rules
    )
    return evaluated.drop("url")


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster at a similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), MinHash(percent=85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document when source weights cycle through 1, 2, 3."""
    sizes = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count(text_or_empty()).alias("size")
    )
    sizes = materialize(sizes.withColumn("serial", monotonically_increasing_id()))
    plan = build_mixing_plan(
        with_cyclic_weights(compute_source_sizes(sizes, col("size")))
    )
    sampled_sizes = (
        mix_sources(sizes, plan).groupBy("serial").agg(F.sum("size").alias("taken"))
    )
    report = with_plan_columns(sizes, plan, "source_size", "target").join(
        sampled_sizes, "serial", "left"
    )
    return report.fillna(0, "taken").select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
