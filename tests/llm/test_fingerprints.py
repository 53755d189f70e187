"""Tests for Merkle tree fingerprints against a reference implementation, and for similarity and edit detection."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from demandlens.llm.fingerprints import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support.rows import make_df, collect_sorted_tuples


def digest(*parts):
    return sha256(" ".join(parts).encode()).hexdigest()


def reference_root_hash(text):
    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(f"{digest(paragraph)}{len(paragraph)}")
        if not paragraph or digest(paragraph)[0] in "01":
            sections.append([])
    return digest(
        "root", *(digest("section", *hashes) for hashes in sections if hashes)
    )


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "\n".join(generate_text(rng, 5) for _ in range(20_000)),
    ]
    texts += ["a. b", "a.\n b", "a.  b", "...a?! b。c", "no stop \U0001f680 " * 50_000]
    trees = fingerprint_documents(
        with_conflicting_columns(create_documents_df(spark, texts))
    )
    roots = [root for _, root in collect_sorted_tuples(trees, "doc_id", "fingerprint")]
    assert roots == [reference_root_hash(text) for text in texts]
    assert len(set(roots)) == len(
        {text or "" for text in texts}
    ) and not uses_python_udf(trees)


def test_similarity_is_fraction_of_characters_in_shared_sentences(spark):
    cases = [
        (None, "", 1),
        ("aaaa\nbb", "aaaa\nbb", 1),
        ("aaaa\nbb", "aaaa\nccc", 4 / 10),
        ("aaaa\nbb", "bb\naaaa", 6 / 7),
        ("aaaa\n", "b\n", 0),
        ("One. Two! Three?", "One. Two! Four?", 9 / 23),
        ("One. Two!", "One.\n Two!", 9 / 10),
    ]
    pairs = make_df(spark, cases, "one string, other string, expected double")
    result = pairs.select(
        "expected",
        tree_similarity(
            build_merkle_tree(col("one")), build_merkle_tree(col("other"))
        ).alias("found"),
    )
    assert all(
        actual == pytest.approx(expected)
        for expected, actual in collect_sorted_tuples(result)
    )


def test_edits_are_located_and_leave_other_sections_unchanged(spark):
    old = [f"paragraph {n}" for n in range(200)]
    new = ["inserted", *old[:120], "rewritten!", *old[121:]]
    before = fingerprint_documents(
        create_documents_df(
            spark, [*[(1, "\n".join(old))] * 2, (2, "same"), (3, None), (None, "a")]
        )
    )
    after = fingerprint_documents(
        create_documents_df(
            spark, [(1, "\n".join(new)), (2, "same"), (3, "x"), (4, "y"), (None, "b")]
        )
    )
    assert collect_sorted_tuples(locate_edits(before, after)) == [
        (1, "added", 0, 8),
        (1, "added", 121, 10),
        (1, "removed", 120, 13),
        (3, "added", 0, 1),
        (3, "removed", 0, 0),
    ]
    old_hashes, new_hashes = (
        {section["hash"] for section in collect_by_doc_id(trees)[1]["tree"]["sections"]}
        for trees in (before, after)
    )
    assert len(old_hashes) > 12 and len(old_hashes - new_hashes) <= 3


def test_locates_all_edits_regardless_of_edit_count(spark):
    sizes = [*range(1, 10), 20_000]

    def build_trees(word):
        texts = [
            (size, "\n".join(f"kept {n}\n{word} {n}" for n in range(size)))
            for size in sizes
        ]
        return fingerprint_documents(create_documents_df(spark, texts))

    expected = [
        (size, change, 2 * n + 1)
        for size in sizes
        for change in ("added", "removed")
        for n in range(size)
    ]
    assert (
        collect_sorted_tuples(
            locate_edits(build_trees("old"), build_trees("new")),
            "doc_id",
            "change",
            "paragraph",
        )
        == expected
    )


def test_empty_table(spark):
    empty_df = fingerprint_documents(create_documents_df(spark, []))
    assert (
        collect_sorted_tuples(empty_df)
        == collect_sorted_tuples(locate_edits(empty_df, empty_df))
        == []
    )
