"""Tests for near-duplicate grouping (against an exact all-pairs reference) and MinHash error rates."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from demandlens.llm import near_dedup, tables
from demandlens.llm.crowded_buckets import filter_candidate_members
from demandlens.llm.minhash import MinHash, prune_candidate_pairs
from demandlens.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from demandlens.llm.queries import near_duplicate_clusters, read_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
    lower,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.rows import collect_dicts, collect_sorted_tuples


def shingles(text):
    words = split_words(lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def reference_duplicate_groups(rows, threshold_percent):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if (
                100 * overlap
                >= threshold_percent
                * (len(doc_shingles) + len(shingle_sets[other_id]) - overlap)
                and other_id not in groups[doc_id]
            ):
                merged = groups[doc_id] | groups[other_id]
                groups.update(dict.fromkeys(merged, merged))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def apply_random_word_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize(
    "percent, block_shingles, broadcast_rows",
    [(80, 1 << 19, tables.BROADCAST_ROWS), (85, 20_000, 0)],
)
def test_groups_match_all_pairs_reference(
    spark, monkeypatch, percent, block_shingles, broadcast_rows
):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block_shingles)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(tables, "HEAVY_KEYS", 3)
    rng = Random(percent)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(30):
        edit_chain.append(apply_random_word_edits(rng, edit_chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[passage] * 100,
        long_text,
        apply_random_word_edits(rng, long_text, 50),
        long_text[:60_000],
    ]
    texts += [
        apply_random_word_edits(rng, base_text, rng.randint(2, 4)) for _ in range(200)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(100)]
    rows = list(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts))
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows)), MinHash(percent)
    )
    assert collect_sorted_tuples(groups_df) == reference_duplicate_groups(rows, percent)


@pytest.mark.parametrize("crowded_blocks", [near_dedup.CROWDED_BLOCKS, 0])
def test_finds_pair_at_exact_threshold_among_documents_sharing_a_passage(
    spark, monkeypatch, crowded_blocks
):
    """The last two documents have a Jaccard similarity of 170/200 with each other and 169/200 with the rest."""
    monkeypatch.setattr(near_dedup, "CROWDED_BLOCKS", crowded_blocks)
    passage = generate_text(Random(5), 173)
    texts = [
        " ".join([passage, *["both"] * (n >= 30), *(f"own{n}x{k}" for k in range(15))])
        for n in range(32)
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), MinHash(85)
    )
    assert collect_sorted_tuples(groups_df) == [
        *((n, 184, n, True) for n in range(30)),
        (30, 185, 30, True),
        (31, 185, 30, False),
    ]


def test_documents_sharing_only_a_passage_are_pruned_from_oversized_bucket(spark):
    rng = Random(8)
    passage = generate_text(rng, 100)
    texts = [f"{passage} own{n} {generate_text(rng, 30)}" for n in range(200)]
    docs = create_documents_df(spark, [*texts, f"{texts[7]} again"])
    with tables.workspace(spark) as store:
        members_df = docs.selectExpr("0L AS bucket", "doc_id", "doc_id AS component")
        assert collect_sorted_tuples(
            filter_candidate_members(members_df, docs, MinHash(), store), "doc_id"
        ) == [(7,), (200,)]


def test_sample_document_groups_match_reference(spark, sample_dir):
    expected = reference_duplicate_groups(
        collect_sorted_tuples(read_documents(spark, sample_dir), "doc_id", "text"), 85
    )
    assert collect_sorted_tuples(near_duplicate_clusters(spark, sample_dir)) == expected


@pytest.mark.parametrize("shared, candidates, survivors", [(80, 1, 1), (40, 0.17, 0)])
def test_retains_pairs_at_threshold_and_prunes_dissimilar_pairs(
    shared, candidates, survivors
):
    minhash = MinHash(80)
    unique_per_doc = (100 - shared) // 2
    unions = np.random.default_rng(1).integers(0, 2**64, (2_000, 100), np.uint64)
    signatures, buckets = minhash.sketch(
        [
            hashes
            for union in unions
            for hashes in (union[unique_per_doc:], union[:-unique_per_doc])
        ]
    )
    pairs = np.arange(len(signatures)).reshape(-1, 2)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        shared / 100, abs=0.01
    )
    assert (buckets[::2] == buckets[1::2]).any(axis=1).mean() == pytest.approx(
        candidates, abs=0.04 * (candidates < 1)
    )
    assert len(
        prune_candidate_pairs(signatures, pairs, minhash.least_matches())
    ) == survivors * len(pairs)


def test_keeps_one_row_per_duplicate_group(spark):
    text_a, text_b = (generate_text(Random(seed), 80) for seed in (6, 7))
    rows = [
        (None, text_a),
        (1, text_a, "a"),
        (1, text_a, "a"),
        (2, f"{text_a} more"),
        (3, text_b),
        (4, text_b),
        (4, text_b),
        (5, None),
        (6, None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, text_a),
        (1, text_a),
        (3, text_b),
        (5, None),
        (6, None),
    ]
    assert deduplicated_df.columns == docs.columns and preserves_conflicting_columns(
        collect_dicts(deduplicated_df)[0]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(drop_near_duplicates(create_documents_df(spark, [])))
        == []
    )
