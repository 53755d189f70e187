"""Exact multi-pattern substring matching without a cross join between rows and patterns."""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    explode,
    expr,
    flatten,
    from_json,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from demandlens.functions.binding import let, pushdown_barrier
from demandlens.operators.joins import salt
from demandlens.scratch import materialize

MAX_INLINE_ENTRIES = 500
MAX_INLINE_ENTRY_BYTES = 1_000
_NGRAM_SIZE = 4
_WORD_BITS = 63
_MAX_OR_CHAIN_LENGTH = 24


def _bitwise_or_sql(terms: Sequence[str]) -> str:
    """Build SQL for the bitwise OR of `terms`, grouping them because one long chain overflows the planner's stack."""
    groups = (
        " | ".join(terms[start : start + _MAX_OR_CHAIN_LENGTH])
        for start in range(0, len(terms), _MAX_OR_CHAIN_LENGTH)
    )
    return " | ".join(f"({group})" for group in groups) or "0L"


def _contains_mask_sql(pattern: str, mask: int) -> str:
    """Build SQL that returns `mask` if `haystack` contains `pattern`, else 0. Hex encoding avoids any escaping."""
    return f"if(contains(haystack, string(x'{pattern.encode().hex()}')), {mask}L, 0L)"


class LabelBitmap:
    """Bitmap encoding of label sets. A text gets every label with a matching pattern, or the first if none match.

    The substring checks are unrolled so they compile under whole-stage codegen, and the labels of multiple texts can
    be merged with a bitwise OR. `labels` pairs each label's values for the string `columns` with its patterns.
    """

    def __init__(
        self,
        columns: Sequence[str],
        labels: Sequence[tuple[Sequence[str | None], Iterable[str]]],
    ) -> None:
        self._columns = columns
        self._labels: list[dict] = []
        self._needle_masks: dict[int, dict[str, int]] = {}
        for position, (label, patterns) in enumerate(labels):
            word, bit = divmod(position, _WORD_BITS)
            self._labels.append(
                {**dict(zip(columns, label)), "word": word, "mask": 1 << bit}
            )
            masks = self._needle_masks.setdefault(word, defaultdict(int))
            for pattern in patterns:
                masks[pattern] |= 1 << bit
        self.words = [f"word_{word}" for word in self._needle_masks]

    def encode(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the label bitmap of `text` as the columns named in `words`."""
        word_exprs = {
            word: expr(
                _bitwise_or_sql(
                    [
                        _contains_mask_sql(pattern, mask)
                        for pattern, mask in masks.items()
                    ]
                )
            )
            for word, masks in zip(self.words, self._needle_masks.values())
        }
        first_word = when(expr(_bitwise_or_sql(self.words)) == 0, 1).otherwise(
            col(self.words[0])
        )
        return (
            df.withColumn("haystack", text)
            .withColumns(word_exprs)
            .withColumn(self.words[0], first_word)
        )

    def decode(self, df: DataFrame, bitmap_col: str) -> DataFrame:
        """Emit each row once per `label` set in `bitmap_col`, an array of bitmap words."""
        fields = ", ".join(f"{name}: string" for name in self._columns)
        labels = from_json(
            lit(json.dumps(self._labels)),
            f"array<struct<{fields}, word: int, mask: bigint>>",
        )
        return df.withColumn("label", explode(labels)).filter(
            self.has_label(bitmap_col)
        )

    @staticmethod
    def has_label(bitmap_col: str) -> Column:
        """Return a predicate for whether a decoded row's label is set in `bitmap_col`."""
        return expr(f"(`{bitmap_col}`[label.word] & label.mask) != 0")


class SubstringIndex:
    """A substring index over `entries`, a table of string columns where `needle` is the non-empty search pattern.

    A table with at most `inline_limit` short entries is embedded in the query plan as a literal to avoid a shuffle,
    and `inline_entries` holds its rows. A larger table stays distributed and is joined on the prefix of each
    pattern.
    """

    def __init__(
        self, entries: DataFrame, inline_limit: int = MAX_INLINE_ENTRIES
    ) -> None:
        self._entries = entries
        entry = to_json(struct("*"))
        head = entries.select(
            when(octet_length(entry) <= MAX_INLINE_ENTRY_BYTES, entry)
        ).take(inline_limit + 1)
        can_inline = len(head) <= inline_limit and all(
            row[0] is not None for row in head
        )
        self.inline_entries: list[dict] | None = (
            [json.loads(row[0]) for row in head] if can_inline else None
        )

    def with_matches(self, df: DataFrame, texts: Column) -> DataFrame:
        """Add `matches`, a flat array of the entries matched by each of the row's `texts`."""
        if self.inline_entries is None:
            return self._join_matches(df, texts)

        def filter_entries(text: Column, entries: Column) -> Column:
            return F.filter(entries, lambda entry: contains(text, entry["needle"]))

        def find_matches(texts: Column) -> Column:
            # Prefilter against the concatenated texts so that only a few candidates are checked per text.
            entries = from_json(
                lit(json.dumps(self.inline_entries)), ArrayType(self._entries.schema)
            )
            candidates = let(
                array_join(texts, " "), lambda joined: filter_entries(joined, entries)
            )
            return let(
                candidates,
                lambda subset: flatten(
                    transform(texts, lambda text: filter_entries(text, subset))
                ),
            )

        return df.withColumn("matches", pushdown_barrier(let(texts, find_matches)))

    def _join_matches(self, df: DataFrame, texts: Column) -> DataFrame:
        """Match each distinct text once and join the results back on salted keys, since texts are heavily skewed."""
        salted = materialize(
            df.withColumns({"texts": texts, "salt": salt(*df.columns)})
        )
        exploded = (
            salted.select("texts", "salt")
            .distinct()
            .withColumn("text", explode("texts"))
        )
        exploded = exploded.withColumn("text_salt", salt("texts", "salt"))
        vocabulary = exploded.groupBy("text").agg(
            collect_set("text_salt").alias("text_salt")
        )
        matches = vocabulary.join(self._found_in(vocabulary), "text").withColumn(
            "text_salt", explode("text_salt")
        )
        match_arrays = (
            exploded.join(matches, ["text", "text_salt"])
            .groupBy("texts", "salt")
            .agg(flatten(collect_list("found")).alias("matches"))
        )
        joined = salted.join(match_arrays, ["texts", "salt"], "left")
        return joined.select(*df.columns, coalesce("matches", array()).alias("matches"))

    def _found_in(self, vocabulary: DataFrame) -> DataFrame:
        """Find each distinct text's matching entries, joining its n-grams to pattern prefixes to get candidates."""
        text = col("text")

        def extract_ngrams(n: int) -> Column:
            return regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))."), 1)

        ngrams = array_distinct(
            concat(*(extract_ngrams(n) for n in range(1, _NGRAM_SIZE + 1)))
        )
        prefixes = self._entries.select(
            substring("needle", 1, _NGRAM_SIZE).alias("gram"),
            struct("*").alias("entry"),
        )
        return (
            vocabulary.select(text, explode(ngrams).alias("gram"))
            .join(prefixes, "gram")
            .filter(contains(text, col("entry.needle")))
            .groupBy(text)
            .agg(collect_list("entry").alias("found"))
        )
