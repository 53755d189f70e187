"""Text metrics used by the quality rules, computed lazily for each batch of texts."""

from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandlens.llm.arrays import (
    flatten_to_bytes,
    lengths_to_offsets,
    find_run_offsets,
    mix_hashes,
    split_words,
    sum_segments,
    hash_windows,
)
from demandlens.llm.text import WHITE_SPACE

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

Counts = dict[str, np.ndarray]


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_MULTIBYTE_START = np.arange(256) >= 0xC0
_IN_WORD = ~_build_byte_mask(WHITE_SPACE)
_WORD_CHARACTER = _IN_WORD & (np.arange(256) < 0x80) | _MULTIBYTE_START
_LETTER = _build_byte_mask(ascii_letters) | _MULTIBYTE_START
_SYMBOL = _build_byte_mask(SYMBOLS)


def _in_class(data: np.ndarray, byte_class: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(byte_class.tobytes()), bool)


def _count_class(texts: pa.Array, byte_class: np.ndarray) -> np.ndarray:
    data, offsets = flatten_to_bytes(texts)
    return sum_segments(_in_class(data, byte_class), offsets)


def _words(texts: pa.Array) -> Counts:
    data, offsets = flatten_to_bytes(texts)
    in_word = _in_class(data, _IN_WORD)
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    return {"n_words": sum_segments(in_word & ~prev_in_word[:-1], offsets)}


def _measure_lines(texts: pa.Array) -> Counts:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = _count_class(lines, _IN_WORD) > 0
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[has_word]
    sorted_keys = np.sort(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    duplicate_text_indices = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32
    return {
        "n_lines": np.bincount(text_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(duplicate_text_indices, minlength=len(texts)),
    }


def _measure_repetition(texts: pa.Array) -> Counts:
    words = split_words(texts)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    text_word_keys = text_indices << 32 | words.codes

    sorted_keys = np.sort(text_word_keys)
    run_offsets = find_run_offsets(sorted_keys)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts, sorted_keys[run_offsets[:-1]] >> 32, np.diff(run_offsets)
    )

    # Word hashes include the text index, so windows from different texts, or spanning a text boundary, never match.
    window_hashes = hash_windows(mix_hashes(text_word_keys), REPEAT_WINDOW)
    sorted_keys = np.sort(window_hashes)
    duplicate_hashes = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    repeat_starts = np.flatnonzero(
        pc.is_in(window_hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    )
    in_repeat = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeat[repeat_starts + offset] = True
    return {
        "n_top_word": top_word_counts,
        "n_repeat_words": sum_segments(in_repeat, lengths_to_offsets(words.counts)),
    }


_MEASURE_FUNCTIONS = {
    "n_words": _words,
    "word_chars": lambda texts: {"word_chars": _count_class(texts, _WORD_CHARACTER)},
    "n_letters": lambda texts: {"n_letters": _count_class(texts, _LETTER)},
    "n_symbols": lambda texts: {"n_symbols": _count_class(texts, _SYMBOL)},
    "n_lines": _measure_lines,
    "n_dup_lines": _measure_lines,
    "n_top_word": _measure_repetition,
    "n_repeat_words": _measure_repetition,
}


class Measures:
    """Per-text counts, looked up by name and cached on first access.

    - `n_words`: words. `word_chars`: characters in those words.
    - `n_letters`: ASCII letters and all non-ASCII characters. `n_symbols`: characters in `SYMBOLS`.
    - `n_lines`: non-blank lines. `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_top_word`: occurrences of the most frequent word.
    - `n_repeat_words`: words covered by an n-gram of `REPEAT_WINDOW` words that occurs more than once in the text.
    """

    def __init__(self, texts: pa.Array, cached_counts: Counts | None = None) -> None:
        self.texts = texts
        self.known = cached_counts or {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self.known:
            self.known.update(_MEASURE_FUNCTIONS[name](self.texts))
        return self.known[name]

    def only(self, mask: np.ndarray) -> "Measures":
        """Return the measures for the texts selected by `mask`, preserving cached counts."""
        return Measures(
            self.texts.filter(mask),
            {name: counts[mask] for name, counts in self.known.items()},
        )
