"""Tests for single-batch and incremental line deduplication."""

from collections import Counter
from random import Random

import pytest

from demandlens.llm import tables
from demandlens.llm.line_dedup import LineIndex, drop_frequent_lines
from demandlens.sources.files import Location
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    preserves_conflicting_columns,
    lower,
    physical_plan,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support.rows import collect_sorted_tuples


def key(line):
    return lower(line.strip(" \t\n\x0b\x0c\r"))


def reference_line_dedup(texts, min_documents, min_length):
    doc_lines = [(text or "").split("\n") for text in texts]
    doc_frequency = Counter(
        line_key
        for lines in doc_lines
        for line_key in set(map(key, lines))
        if len(line_key) >= min_length
    )
    filtered_doc_lines = [
        [line for line in lines if doc_frequency[key(line)] < min_documents]
        for lines in doc_lines
    ]
    return [
        ("\n".join(retained), len(lines), len(lines) - len(retained))
        for lines, retained in zip(doc_lines, filtered_doc_lines)
    ]


@pytest.mark.parametrize(
    "batches, min_length, broadcast_rows", [(1, 3, tables.BROADCAST_ROWS), (5, 1, 0)]
)
def test_line_dedup_matches_reference(
    spark, monkeypatch, batches, min_length, broadcast_rows
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(tables, "HEAVY_KEYS", 2)
    rng = Random(batches)
    lines = [
        "Home",
        " home\t\r",
        "É",
        "é",
        "",
        " ",
        "ab",
        *(f"line {n}" for n in range(120)),
    ]
    weights = [1 / (1 + n) for n in range(len(lines))]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, weights, k=8)) for _ in range(80)),
    ]
    texts.append("\n".join(f"HOME\nown {n}" for n in range(20_000)))
    cleaned_df = drop_frequent_lines(
        with_conflicting_columns(create_documents_df(spark, texts)),
        4,
        min_length,
        batches,
    )
    rows = [row for _, row in sorted(collect_by_doc_id(cleaned_df).items())]
    assert [
        (row["text"], row["n_lines"], row["n_dropped"]) for row in rows
    ] == reference_line_dedup(texts, 4, min_length)
    assert preserves_conflicting_columns(rows[0]) and not uses_python_udf(cleaned_df)


def test_document_frequency_ignores_duplicate_lines_and_rows(spark):
    rows = [
        (1, "two\ntwo\nthree"),
        (1, "two\ntwo\nthree"),
        (1, "three\nown"),
        (None, "three\ntwo"),
    ]
    cleaned_df = drop_frequent_lines(
        create_documents_df(spark, rows), min_documents=3, batches=2
    )
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (None, "two"),
        (1, "own"),
        (1, "two\ntwo"),
        (1, "two\ntwo"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            drop_frequent_lines(create_documents_df(spark, []), batches=2)
        )
        == []
    )


def test_batch_is_aggregated_before_joining_existing_runs(spark, tmp_path, monkeypatch):
    index, plans = LineIndex(spark, str(tmp_path)), []
    lines_df = index.lines(create_documents_df(spark, ["menu"]))
    index.add(lines_df, 0)
    monkeypatch.setattr(index, "_write", lambda df, *_: plans.append(physical_plan(df)))
    index.add(lines_df, 1)
    assert "LeftAnti" in plans[0] and plans[0].index("SortMergeJoin") < plans[0].index(
        "HashAggregate"
    )


def test_index_compacts_full_levels_and_handles_interruptions_and_retries(
    spark, tmp_path, monkeypatch
):
    def add_batch(batch_id):
        index = LineIndex(spark, str(tmp_path), min_documents=3, fanout=2)
        index.add(
            index.lines(
                create_documents_df(spark, [(batch_id, f"menu\npair {batch_id // 2}")])
            ),
            batch_id,
        )
        return [len(run.batches) for run in index.runs()]

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    assert [add_batch(0), add_batch(1), add_batch(1)] == [[1], [2], [2]]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "write_text", raise_interrupt)
        add_batch(2)
    assert [add_batch(2), add_batch(3), add_batch(4)] == [[2, 1], [4], [4, 1]]
    with pytest.raises(ValueError, match="Batch 5 must be added"):
        add_batch(6)

    index = LineIndex(spark, str(tmp_path), min_documents=3)
    new_docs = create_documents_df(spark, ["Menu\npair 0"])
    assert spark.read.parquet(index.runs()[-1].path).count() == 1
    assert collect_sorted_tuples(
        index.clean(new_docs, index.lines(new_docs)), "text"
    ) == [("pair 0",)]
