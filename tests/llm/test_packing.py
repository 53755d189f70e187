"""Tests comparing token pieces with direct tokenizer output, and packing with a best-fit-decreasing reference."""

import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from demandlens.llm import tokens
from demandlens.llm.packing import assemble_sequences, pack_pieces, plan_slots
from demandlens.llm.tokens import DEFAULT_TOKENIZER, tokenize_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support.rows import collect_dicts, make_df, collect_sorted_tuples


def reference_best_fit(lengths, capacity):
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            sequence_length
            for sequence_length in sequence_lengths
            if sequence_length + length <= capacity
        ]
        if candidates:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def get_contiguous_sequence_lengths(placements):
    """Assert that the (sequence_id, offset, length) placements are contiguous and return sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_from_length_histogram_matches_best_fit_reference(lengths):
    placements = [
        (
            slots.first_sequence + n // slots.per_sequence,
            slots.first_offset + n % slots.per_sequence * slots.length,
            slots.length,
        )
        for slots in plan_slots(Counter(lengths), 24)
        for n in range(slots.pieces)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert get_contiguous_sequence_lengths(placements) == reference_best_fit(
        lengths, 24
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_piece_token_ids_match_tokenizer_output(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_BATCH_BYTES", 2_000)
    monkeypatch.setattr(tokens, "_REMEMBERED_CHUNKS", 1_000)
    rng = Random(3)
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    fragments = [
        *"    ab1.'\n\t\r\0\x1c\x85\u00a0\u1680\u2003\u2028\u3000éà市\U0001f680",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2_000)),
    ]
    texts += [generate_text(rng, 20_000), " a" * 15, " a" * 16, " a" * 31]
    pieces_by_doc = defaultdict(list)
    for doc_id, *piece in collect_sorted_tuples(
        tokenize_documents(
            with_conflicting_columns(create_documents_df(spark, texts)),
            path,
            max_tokens=16,
        )
    ):
        pieces_by_doc[doc_id].append(
            (*piece[:3], np.frombuffer(piece[3], "<u4").tolist())
        )

    tokenizer = Tokenizer.from_file(path)
    for doc_index, text in enumerate(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        spans = [
            (max(end - 16, 0), end) for end in reversed(range(len(token_ids), 0, -16))
        ]
        assert pieces_by_doc[doc_index] == [
            (n, start, end - start, token_ids[start:end])
            for n, (start, end) in enumerate(spans)
        ], text


def test_assigns_unique_placements_with_skewed_lengths(spark):
    rng = Random(4)
    lengths = [7] * 900 + [64] * 50 + [rng.randint(1, 64) for _ in range(400)]
    pieces_df = with_conflicting_columns(
        make_df(spark, [(length, -1) for length in lengths], "length int, offset int")
    )
    packed_rows = collect_dicts(pack_pieces(pieces_df, 64))
    assert sorted(row["length"] for row in packed_rows) == sorted(
        lengths
    ) and preserves_conflicting_columns(packed_rows[0])
    placements = [
        (row["sequence_id"], row["offset"], row["length"]) for row in packed_rows
    ]
    assert get_contiguous_sequence_lengths(placements) == reference_best_fit(
        lengths, 64
    )


def test_packed_sequences_decode_to_original_documents(spark):
    rows = [
        (1, "A short text."),
        (1, "A short text."),
        (None, "Another one, été."),
        (2, None),
    ]
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    decoded = []
    for sequence in collect_dicts(
        assemble_sequences(
            pack_pieces(tokenize_documents(create_documents_df(spark, rows)), 12)
        )
    ):
        token_ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(token_ids) == sequence["n_tokens"] <= 12
        pieces = np.split(token_ids, sequence["offsets"][1:])
        decoded += [
            (doc_id, tokenizer.decode(piece[:-1].tolist()))
            for doc_id, piece in zip(sequence["doc_ids"], pieces)
        ]
    assert Counter(decoded) == Counter((doc_id, text or "") for doc_id, text in rows)


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        collect_sorted_tuples(
            pack_pieces(tokenize_documents(create_documents_df(spark, [])))
        )
        == []
    )
    with pytest.raises(ValueError, match="3 pieces have no length between 1 and 8"):
        pack_pieces(make_df(spark, [(None,), (0,), (8,), (9,)], "length int"), 8)
