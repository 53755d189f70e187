"""Tokenize documents and split their token ids into pieces of bounded length."""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from demandlens.llm.arrays import (
    flatten_to_bytes,
    lengths_to_offsets,
    split_bytes,
    concat_ranges,
    split_text_batches,
)
from demandlens.llm.tables import map_texts
from demandlens.llm.text import doc_id, text_or_empty

SEQUENCE_TOKENS = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_BATCH_BYTES = 4 << 20
_REMEMBERED_CHUNKS = 1 << 19
_CHUNKS_PER_CALL = 256


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False)
    encodings = chain.from_iterable(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)
        for text in strings
    )
    ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
    return np.concatenate([np.zeros(0, np.uint32), *ids]), lengths_to_offsets(
        [len(token_ids) for token_ids in ids]
    )


def _splits_at_spaces(config: dict) -> bool:
    """Check whether the tokenizer is a byte-level BPE that never merges a visible character with a following space."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens_are_safe = all(
        token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not (
            config["normalizer"]
            or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
        )
        and model.get("type") == "BPE"
        and not model.get("unk_token")
        and added_tokens_are_safe
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces in UTF-8 `data` that follow a character known not to be whitespace.

    The mask has one entry per byte, plus one for the end offset. Non-ASCII whitespace is encoded as two bytes starting
    with C2, or three bytes starting with E1, E2 or E3.
    """
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
    is_safe[2:-1] &= data[:-2] != 0xC2
    is_safe[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_safe


class _ChunkEncoder:
    """Produce the same ids as the tokenizer several times faster by encoding each distinct word only once.

    Texts are split into chunks at guaranteed token boundaries. Token ids are cached for a bounded number of chunks.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.chunks = self.ids = pa.array([], pa.binary())

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_to_bytes(texts)
        is_split_point = _find_safe_split_points(data)
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        chunks = split_bytes(data, split_points).dictionary_encode()
        ids, chunk_offsets = flatten_to_bytes(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(np.uint32),
            chunk_offsets[np.searchsorted(split_points, offsets)] // 4,
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks as one binary value per chunk, encoding only cache misses."""
        chunk_indices = pc.index_in(self.chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        uncached_chunks = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.ids) + np.arange(
            len(uncached_chunks)
        )
        ids = pa.concat_arrays([self.ids, self._encode_chunks(uncached_chunks)])
        if len(self.chunks) < _REMEMBERED_CHUNKS:
            self.chunks, self.ids = (
                pa.concat_arrays([self.chunks, uncached_chunks]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks in batches joined at safe split points, then split the ids using token byte lengths."""
        data, offsets = flatten_to_bytes(chunks)
        is_batch_start = ~_find_safe_split_points(data)[offsets]
        is_batch_start[::_CHUNKS_PER_CALL] = True
        ids, _ = _encode_texts(
            self.tokenizer, split_bytes(data, offsets[is_batch_start])
        )
        return split_bytes(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )


def _build_piece_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    max_tokens: int,
    end_id: int,
) -> pa.RecordBatch:
    n_tokens = np.diff(offsets) + 1
    n_pieces = -(-n_tokens // max_tokens)
    doc_indices = np.repeat(np.arange(len(n_tokens)), n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    end = (
        n_tokens[doc_indices] - (n_pieces[doc_indices] - 1 - piece_indices) * max_tokens
    )
    start = np.maximum(end - max_tokens, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": split_bytes(
                np.insert(ids, offsets[1:], end_id).astype("<u4"),
                lengths_to_offsets(end - start),
            ),
        }
    )


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append the EOS token `end_id`, and split the ids into pieces of at most `max_tokens`.

    Returns (doc_id, piece, start, length, ids). `start` is the piece's token offset within its document, and `ids`
    holds little-endian uint32 values. Only documents longer than `max_tokens` are split, with the remainder in the
    first piece. A null or empty text produces only `end_id`. Each row is treated as a separate document, even if it is
    a duplicate or has a null doc_id. Special tokens that appear literally in a text are encoded as their ids, matching
    the tokenizer's behavior. Other input columns are ignored.

    `tokenizer_file` is a JSON file in the `tokenizers` library format and is read on the driver. It defaults to
    `DEFAULT_TOKENIZER` in the directory set by the TOKENIZER_DIR environment variable.
    """
    config_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    use_chunk_encoder = _splits_at_spaces(json.loads(config_json))
    broadcast_config = docs.sparkSession.sparkContext.broadcast(config_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(broadcast_config.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode_all = (
            _ChunkEncoder(tokenizer).encode_all
            if use_chunk_encoder
            else partial(_encode_texts, tokenizer)
        )
        for batch in split_text_batches(batches, _BATCH_BYTES):
            yield _build_piece_batch(
                batch["doc_id"], *encode_all(batch["text"]), max_tokens, end_id
            )

    texts = docs.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))
    return map_texts(
        texts, tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )
