"""Tests comparing the built-in reports with their reference SQL, plus end-to-end pipeline tests."""

import os
from collections import Counter
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from demandlens.llm import queries
from demandlens.llm.tables import written
from demandlens.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.comparison import assert_tables_equal
from tests.support.rows import collect_sorted_tuples

# Synthetic test URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "HTTP://Sub.EXAMPLE.org/es/1?x#y",
    "x://example.org",
    "x://notexample.org/en/1",
]


def write_corpus(data_dir, texts, urls):
    for table_name, id_column, value_column, values in [
        ("documents", "doc_id", "text", texts),
        ("pages", "page_id", "url", urls),
    ]:
        columns = {
            id_column: np.arange(len(values)),
            value_column: pa.array(values, "string"),
        }
        pq.write_table(
            pa.table(columns | {"source": pa.nulls(len(values), "string")}),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_TEXTS * 5, EDGE_CASE_URLS
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [])


@pytest.mark.parametrize(
    "report",
    [queries.frequent_line_removal, queries.quality_verdicts, queries.url_verdicts],
)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus", "empty_corpus"])
def test_report_matches_reference_sql(spark, request, report, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{data_dir}/{table_name}.parquet')"
            )
        expected = conn.sql(queries.get_report_sql(report.__name__)).to_arrow_table()
    assert_tables_equal(report(spark, data_dir).toArrow(), expected)


def test_each_stage_transforms_previous_stage_output(spark):
    rng = Random(1)
    bodies = [generate_text(rng, 60) for _ in range(12)]
    rows = [
        (n, f"Sign in to comment\n{body}", "large" if n > 1 else None)
        for n, body in enumerate(bodies)
    ]
    rows += [
        (20, f"{bodies[3]} again", "large"),
        rows[5],
        *((30 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "-1L AS n_chars", "7 AS n_lines"
    )
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(written(stage(spark, results[-1], "unused"), name))
    _, filtered_df, cleaned_df, deduplicated_df, mixed_df, packed_df = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (n,) for n in sorted([*range(12), 5, 20])
    ]
    assert cleaned_df.count() == filtered_df.count()
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "n_chars") == [
        (n, body, len(body)) for n, body in enumerate(bodies)
    ]
    copy_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_tuples(mixed_df, "doc_id")
    )
    assert copy_counts[0] == copy_counts[1] == 3 and 2 < len(copy_counts) < 12

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    pieces = collect_sorted_tuples(packed_df, "doc_id", "ids")
    decoded = [
        (doc_id, tokenizer.decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist()))
        for doc_id, token_bytes in pieces
    ]
    assert decoded == collect_sorted_tuples(mixed_df, "doc_id", "text")


def test_pipeline_packs_sequences_near_capacity(spark, sample_dir):
    sequences = collect_sorted_tuples(
        corpus_pipeline.run(spark, sample_dir).groupBy("sequence_id").sum("length")
    )
    token_counts = [length for _, length in sequences]
    assert max(token_counts) == 2048 and sum(token_counts) > 0.98 * 2048 * len(
        token_counts
    )


def test_pipeline_returns_no_rows_when_all_documents_are_rejected(spark, odd_corpus):
    assert collect_sorted_tuples(corpus_pipeline.run(spark, odd_corpus)) == []
