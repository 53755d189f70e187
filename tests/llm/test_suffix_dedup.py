"""Tests comparing suffix arrays with naive sorting, and passage deduplication with a brute-force window index."""

from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlens.llm import suffix_dedup
from demandlens.llm.arrays import flatten_to_bytes
from demandlens.llm.excerpts import TextWindows
from demandlens.llm.queries import read_documents
from demandlens.llm.suffix_array import compute_lcp_array, suffix_array
from demandlens.llm.suffix_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import collect_dicts, collect_sorted_tuples

BYTE_STRINGS_STRATEGY = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(BYTE_STRINGS_STRATEGY)
def test_suffix_and_lcp_arrays_match_naive_sort(strings):
    strings = [*strings, strings[0], bytes(40)]
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    data, offsets = flatten_to_bytes(pa.array(strings))
    order, rank = suffix_array(data, offsets)
    assert order.tolist() == sorted(range(len(suffixes)), key=suffixes.__getitem__)
    expected = [
        len(commonprefix([suffixes[previous], suffixes[current]]))
        for previous, current in zip(order, order[1:])
    ]
    assert compute_lcp_array(data, offsets, order, rank)[order].tolist() == [
        0,
        *expected,
    ]


@settings(deadline=None)
@given(BYTE_STRINGS_STRATEGY, st.integers(1, 30))
def test_excerpts_cover_each_window_once_and_equal_windows_share_a_key(strings, width):
    data, offsets = flatten_to_bytes(pa.array(strings))
    starts, key_by_window = [], {}
    for text_index, first_start, num_windows, key in zip(
        *TextWindows(data, offsets, width).excerpts()
    ):
        for start in range(first_start, first_start + num_windows):
            starts.append((text_index, start - offsets[text_index]))
            assert (
                key_by_window.setdefault(data[start : start + width].tobytes(), key)
                == key
            )
    assert starts == [
        (text_index, position)
        for text_index, string in enumerate(strings)
        for position in range(len(string) - width + 1)
    ]


def assert_matches_brute_force(rows, width):
    first_doc_by_window = {}
    for row in sorted(
        (row for row in rows if row["doc_id"] is not None),
        key=lambda row: row["doc_id"],
    ):
        content = (row["text"] or "").encode()
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - width + 1):
            if (
                first_doc_by_window.setdefault(
                    content[start : start + width], row["doc_id"]
                )
                < row["doc_id"]
            ):
                removed_mask[start : start + width] = True
        expected_spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        assert [[span["start"], span["end"]] for span in row["spans"]] == expected_spans
        assert row["kept"] == np.frombuffer(content, np.uint8)[~removed_mask].tobytes()


@pytest.mark.parametrize("width, hot", [(50, 8192), (50, 3), (7, 5)])
def test_removal_is_exact_across_small_shards(spark, monkeypatch, width, hot):
    monkeypatch.setattr(suffix_dedup, "SUFFIX_SHARD_BYTES", 700)
    monkeypatch.setattr(suffix_dedup, "HOT_ANCHOR_DOCUMENTS", hot)
    rng = Random(width)
    passage = generate_text(rng, 60).replace("a", "é")
    long_text = generate_text(rng, 15_000)

    def generate_overlapping_text():
        start = rng.randrange(150)
        return (
            generate_text(rng, 9)
            + passage[start : start + rng.randint(30, 120)]
            + generate_text(rng, rng.randrange(9))
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_overlapping_text() for _ in range(120)),
        long_text,
        long_text[-300:],
        *[passage] * 20,
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 51,
        "a" * 3_000,
        "ab" * 400,
        "ba" * 30,
        "\0" * 60,
        "\0" * 55,
    ]
    doc_ids = rng.sample(range(-(10**12), 10**12), len(texts))
    docs = with_conflicting_columns(
        create_documents_df(spark, list(zip(doc_ids, texts)))
    )
    rows = collect_dicts(remove_repeated_passages(docs, width, shard_bytes=3_000))
    assert len(rows) == len(texts) and preserves_conflicting_columns(rows[0])
    assert_matches_brute_force(rows, width)


def test_removal_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = collect_dicts(remove_repeated_passages(read_documents(spark, sample_dir)))
    assert 0 < sum(bool(row["spans"]) for row in rows) < len(rows)
    assert_matches_brute_force(rows, 50)


def test_ignores_matches_spanning_documents_or_with_equal_or_null_ids(spark):
    rows = [
        (None, "wxyz"),
        (1, "ab"),
        (2, "cd"),
        (3, "abcd"),
        (3, "abcd"),
        (3, "abcd wxyz"),
        (4, "-abcd-"),
        (4, "other"),
    ]
    actual = collect_sorted_tuples(
        remove_repeated_passages(create_documents_df(spark, rows, partitions=1), 4),
        "doc_id",
        "text",
        "kept",
    )
    assert actual == [
        (doc_id, text, b"--" if text == "-abcd-" else text.encode())
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_produces_no_spans(spark, texts):
    assert collect_sorted_tuples(
        remove_repeated_passages(create_documents_df(spark, texts)), "spans", "kept"
    ) == [([], b"")] * len(texts)
