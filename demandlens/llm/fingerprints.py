"""Merkle tree fingerprints for documents: compare roots to test equality, and diff subtrees to locate edits.

The root hashes the sections, and each section hashes its newline-delimited paragraphs. A section ends at an empty
paragraph, and otherwise at roughly every eighth paragraph, selected by hash (content-defined chunking) so that an
insertion does not shift later boundaries. Each paragraph also stores short sentence checksums, which measure how much
of an edited paragraph is unchanged; equality relies only on SHA-256. All tree operations are per-row Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_except,
    array_intersect,
    array_union,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    flatten,
    get,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from demandlens.functions.binding import let, pushdown_barrier
from demandlens.llm.text import text_or_empty

_DIGEST_CHARS = 64
_CHECKSUM_BITS = 32
_SENTENCE_PATTERN = "[^.!?。]+[.!?。]*|[.!?。]+"


def _paragraph_length(paragraph_hash: Column) -> Column:
    """Extract the character count appended to a paragraph hash."""
    return substr(paragraph_hash, lit(_DIGEST_CHARS + 1)).cast("long")


def _parent_hash(level: str, child_hashes: Column) -> Column:
    return sha2(concat_ws(" ", lit(level), child_hashes), 256)


def _build_leaf(sentence: Column) -> Column:
    """Pack a sentence's character count (high bits) and CRC32 checksum (low bits) into a long."""
    return shiftleft(length(sentence).cast("long"), _CHECKSUM_BITS) + crc32(sentence)


def _build_paragraph_node(text: Column) -> Column:
    """Build a paragraph struct of `hash` (SHA-256 followed by the character count) and `leaves` (one per sentence)."""
    paragraph_hash = concat(sha2(text, 256), length(text).cast("string"))
    leaves = transform(regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0), _build_leaf)
    return struct(paragraph_hash.alias("hash"), leaves.alias("leaves"))


def _build_section_nodes(paragraphs: Column) -> Column:
    def get_section_end(paragraph_hash: Column, index: Column) -> Column:
        is_boundary = (
            (substring(paragraph_hash, 1, 1) < "2")
            | (_paragraph_length(paragraph_hash) == 0)
            | (index == size(paragraphs) - 1)
        )
        return when(is_boundary, index + 1)

    def build_section(start: Column, end: Column) -> Column:
        section_paragraphs = F.slice(paragraphs, start + 1, end - start)
        digest = _parent_hash("section", section_paragraphs["hash"])
        return struct(
            digest.alias("hash"),
            start.alias("first_paragraph"),
            section_paragraphs.alias("paragraphs"),
        )

    return let(
        array_compact(transform(paragraphs["hash"], get_section_end)),
        lambda ends: transform(
            ends,
            lambda end, index: build_section(
                coalesce(get(ends, index - 1), lit(0)), end
            ),
        ),
    )


def _flatten_paragraphs(sections: Column) -> Column:
    return flatten(sections["paragraphs"])


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text, treating null as an empty string.

    Returns struct<root, sections: array<struct<hash, first_paragraph, paragraphs: array<struct<hash, leaves>>>>>.
    """
    paragraphs = transform(split(coalesce(text, lit("")), "\n"), _build_paragraph_node)
    return let(
        let(paragraphs, _build_section_nodes),
        lambda sections: struct(
            _parent_hash("root", sections["hash"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two trees, which is 1 if and only if their roots are equal.

    Otherwise it is the length-weighted Jaccard similarity of their distinct sentences, with 1 added to the
    denominator: characters in the intersection / (characters in the union + 1). This is 0 if no leaf is shared.
    """
    left_leaves, right_leaves = (
        flatten(_flatten_paragraphs(tree["sections"])["leaves"])
        for tree in (left, right)
    )

    def count_chars(leaves: Column) -> Column:
        return aggregate(
            leaves,
            lit(0).cast("long"),
            lambda acc, leaf: acc + shiftright(leaf, _CHECKSUM_BITS),
        )

    similarity = count_chars(array_intersect(left_leaves, right_leaves)) / (
        count_chars(array_union(left_leaves, right_leaves)) + 1
    )
    return when(left["root"] == right["root"], 1.0).otherwise(similarity)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return (doc_id, fingerprint, tree) for every input row, where `fingerprint` is the root hash.

    Duplicate rows and null IDs are preserved. Null text is treated as empty and yields one empty paragraph. Long
    texts are not truncated: every sentence gets a leaf. Extra columns are ignored, and empty input returns no rows.
    """
    trees = docs.select(
        "doc_id", pushdown_barrier(build_merkle_tree(text_or_empty())).alias("tree")
    )
    return trees.select("doc_id", col("tree.root").alias("fingerprint"), "tree")


def _is_in_sorted_array(value: Column, sorted_array: Column) -> Column:
    """Test membership by binary search, as a linear scan per paragraph would be quadratic for long rewritten texts."""
    bits = sequence(log2(size(sorted_array) + 1).cast("int"), lit(0), lit(-1))

    def advance(index: Column, bit: Column) -> Column:
        probe_index = index + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, probe_index) <= value, probe_index).otherwise(
            index
        )

    return get(sorted_array, aggregate(bits, lit(0), advance)).eqNullSafe(value)


def _diff_paragraphs(tree: Column, other: Column, change_type: str) -> Column:
    """Return an edit for each paragraph of `tree` missing from `other`, skipping sections common to both."""

    def get_section_edits(section: Column, missing_hashes: Column) -> Column:
        def build_edit(paragraph_hash: Column, index: Column) -> Column:
            paragraph_index = (section["first_paragraph"] + index).alias("paragraph")
            edit = struct(
                lit(change_type).alias("change"),
                paragraph_index,
                _paragraph_length(paragraph_hash).alias("n_chars"),
            )
            return when(_is_in_sorted_array(paragraph_hash, missing_hashes), edit)

        return array_compact(transform(section["paragraphs"]["hash"], build_edit))

    def diff_sections(sections: Column) -> Column:
        return let(
            sort_array(
                array_except(
                    _flatten_paragraphs(sections)["hash"],
                    _flatten_paragraphs(other["sections"])["hash"],
                )
            ),
            lambda missing_hashes: flatten(
                transform(
                    sections, lambda section: get_section_edits(section, missing_hashes)
                )
            ),
        )

    changed_sections = let(
        sort_array(array_except(tree["sections"]["hash"], other["sections"]["hash"])),
        lambda hashes: F.filter(
            tree["sections"],
            lambda section: _is_in_sorted_array(section["hash"], hashes),
        ),
    )
    return let(changed_sections, diff_sections)


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two `fingerprint_documents` results, returning (doc_id, change, paragraph, n_chars) per edited paragraph.

    `change` is 'removed' or 'added', and `paragraph` is the zero-based index in the version that contains it. Moved
    or duplicated paragraphs are not edits. Only non-null IDs present on both sides are compared, and each side is
    deduplicated first.
    """

    def deduplicate_trees(trees: DataFrame, alias: str) -> DataFrame:
        return trees.dropDuplicates(["doc_id", "fingerprint"]).select(
            "doc_id", col("tree").alias(alias)
        )

    old, new = col("old"), col("new")
    changed_docs = (
        deduplicate_trees(before, "old")
        .join(deduplicate_trees(after, "new"), "doc_id")
        .filter(old["root"] != new["root"])
    )
    edits = concat(
        _diff_paragraphs(old, new, "removed"), _diff_paragraphs(new, old, "added")
    )
    return changed_docs.select("doc_id", inline(edits))
