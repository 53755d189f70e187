"""Classify free-text tags using the keyword dictionary."""

from collections.abc import Sequence
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode_outer,
    expr,
    lit,
    lower,
    sort_array,
)

from demandlens.functions.text import lower_tags
from demandlens.operators.matching import (
    MAX_INLINE_ENTRIES,
    LabelBitmap,
    SubstringIndex,
)
from demandlens.operators.tags import explode_categories
from demandlens.schemas import SERIES_KEY

OTHER = "other"
DICTIONARY_COLUMNS = ["technology", "keyword", "tech_group"]
SIGHTINGS_PER_TASK = 50_000


def is_classified() -> Column:
    """Return a predicate for rows with a named technology rather than the 'other' label for unmatched tags."""
    return col("technology") != OTHER


def estimate_mention_partitions(history: DataFrame) -> int:
    """Enough tasks to use every core and to give each the mentions of about `SIGHTINGS_PER_TASK` rows at most."""
    return max(
        history.sparkSession.sparkContext.defaultParallelism,
        ceil(history.count() / SIGHTINGS_PER_TASK),
    )


class Dictionary:
    """A lookup table of (technology, keyword, tech_group). Rows with a null or empty value are ignored.

    A tag matches every entry whose keyword it contains. Matching is literal and case-insensitive, and ignores word
    boundaries. Unmatched tags are labelled 'other'.
    """

    def __init__(
        self, keywords: DataFrame, inline_limit: int = MAX_INLINE_ENTRIES
    ) -> None:
        is_complete = (
            (col("technology") != "")
            & (col("keyword") != "")
            & (col("tech_group") != "")
        )
        self.entries = keywords.filter(is_complete).select(
            *DICTIONARY_COLUMNS, lower("keyword").alias("needle")
        )
        self.inline_limit = inline_limit

    @cached_property
    def _index(self) -> SubstringIndex:
        return SubstringIndex(self.entries, self.inline_limit)

    def classify(self, df: DataFrame, tag_col: str) -> DataFrame:
        """Emit each row once per entry that its `tag_col` matches, adding keyword, technology and tech_group.

        An unmatched tag produces one row with a null keyword.
        """
        entries = self._index.inline_entries
        if entries is None:
            matched = self._index.with_matches(df, array(lower(tag_col)))
            labelled = matched.withColumn("label", explode_outer("matches"))
        else:
            labels = [
                ([entry[name] for name in DICTIONARY_COLUMNS], [entry["needle"]])
                for entry in entries
            ]
            bitmap = LabelBitmap(DICTIONARY_COLUMNS, [((), ()), *labels])
            encoded = bitmap.encode(df, lower(tag_col)).withColumn(
                "bitmap", array(*bitmap.words)
            )
            labelled = bitmap.decode(encoded, "bitmap")
        series_cols = (
            coalesce(f"label.{name}", lit(OTHER)).alias(name) for name in SERIES_KEY
        )
        return labelled.select(*df.columns, "label.keyword", *series_cols)

    def matched(self, df: DataFrame, tag_col: str) -> DataFrame:
        """Inner join `df` with the entries that `tag_col` matches."""
        return self.classify(df, tag_col).filter(col("keyword").isNotNull())

    def unmatched(self, df: DataFrame, tag_col: str) -> DataFrame:
        """Return the rows whose `tag_col` matches no entry."""
        return (
            self.classify(df, tag_col)
            .filter(col("keyword").isNull())
            .select(*df.columns)
        )

    def with_technologies(self, df: DataFrame) -> DataFrame:
        """Add `technologies`, a sorted array of the distinct technologies matched by the row's `tags`."""
        return self._with_distinct(df, "technology", "technologies")

    def with_groups(self, df: DataFrame) -> DataFrame:
        """Add `groups`, a sorted array of the distinct technology groups matched by the row's `tags`."""
        return self._with_distinct(df, "tech_group", "groups")

    def mentions(
        self,
        df: DataFrame,
        keys: Sequence[str],
        num_partitions: int | None = None,
        **flags: Column,
    ) -> DataFrame:
        """Classify `categories` and return the distinct (*keys, technology, tech_group) rows, including 'other'.

        Each of `flags` is a row-level predicate. It becomes a boolean column that is true if any of the mention's
        source rows satisfies it.

        Set `num_partitions` if the result will be grouped by `keys` plus other columns. That aggregation runs in the
        same stage, whose tasks Spark would size by their small shuffle input even though they hold state per mention.
        """

        def maybe_repartition(input_df: DataFrame) -> DataFrame:
            return (
                input_df
                if num_partitions is None
                else input_df.repartition(num_partitions, *keys)
            )

        flagged = df.select(
            *keys,
            "categories",
            *(condition.alias(name) for name, condition in flags.items()),
        )
        if self._index.inline_entries is not None:
            return self._mentions_from_bits(
                explode_categories(maybe_repartition(flagged)), keys, list(flags)
            )
        classified = maybe_repartition(
            self.classify(explode_categories(flagged), "category")
        )
        if not flags:
            return classified.select(*keys, *SERIES_KEY).distinct()
        return classified.groupBy(*keys, *SERIES_KEY).agg(
            *((count_if(name) > 0).alias(name) for name in flags)
        )

    def _mentions_from_bits(
        self, tags: DataFrame, keys: Sequence[str], flags: Sequence[str]
    ) -> DataFrame:
        """Aggregate labels as bitmaps so the shuffle carries one compact row per key, regardless of tag count."""
        patterns_by_label = {(OTHER, OTHER): []}
        for entry in self._index.inline_entries:
            patterns_by_label.setdefault(
                (entry["technology"], entry["tech_group"]), []
            ).append(entry["needle"])
        bitmap = LabelBitmap(SERIES_KEY, list(patterns_by_label.items()))

        def merge_bitmaps(condition: str) -> Column:
            return array(
                *(expr(f"bit_or(if({condition}, {word}, 0L))") for word in bitmap.words)
            )

        grouped = bitmap.encode(tags, lower("category")).groupBy(*keys)
        merged = grouped.agg(
            merge_bitmaps("true").alias("bitmap"),
            *(merge_bitmaps(flag).alias(flag) for flag in flags),
        )
        series_cols = (f"label.{name}" for name in SERIES_KEY)
        flag_cols = (bitmap.has_label(flag).alias(flag) for flag in flags)
        return bitmap.decode(merged, "bitmap").select(*keys, *series_cols, *flag_cols)

    def _with_distinct(self, df: DataFrame, field: str, output_col: str) -> DataFrame:
        matched = self._index.with_matches(df, lower_tags("tags"))
        return matched.withColumn(
            output_col, sort_array(array_distinct(f"matches.{field}"))
        ).drop("matches")
