"""Dictionary maintenance reports: unmatched tags, false positives and change impact analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    array_union,
    col,
    contains,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    inline,
    left,
    levenshtein,
    lit,
    lower,
    min_by,
    right,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
)

from demandlens.functions.text import (
    cased_words,
    contains_word,
    lower_tags,
    delimited_phrase,
    normalize_alphanumeric,
    strip_markup,
    words,
)
from demandlens.operators.dictionary import (
    DICTIONARY_COLUMNS,
    Dictionary,
    estimate_mention_partitions,
)
from demandlens.operators.matching import SubstringIndex
from demandlens.operators.ordering import with_global_row_number
from demandlens.operators.postings import get_classified_postings
from demandlens.operators.staging import sightings
from demandlens.schemas import DEMAND_KEY, POSTING_KEY, SERIES_KEY, SNAPSHOT_KEY
from demandlens.scratch import materialize

NEAR_MISS_REASONS = ["name", "separator", "typo"]
MIN_SEPARATOR_LENGTH = 4
MIN_TYPO_LENGTH = 5


def _aggregate_posting_tags(history: DataFrame) -> DataFrame:
    """Return one row per posting and lower-cased tag, with its occurrence count and date range across all snapshots."""
    tags = sightings(history, "tags").withColumn("tag", explode(lower_tags("tags")))
    return tags.groupBy(*POSTING_KEY, "tag").agg(
        count("*").alias("sightings"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )


def find_unmatched_tags(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return each lower-cased tag with no dictionary match, with its posting count, occurrence count and date range."""
    by_tag = _aggregate_posting_tags(history).groupBy("tag")
    vocabulary = by_tag.agg(
        count("*").alias("postings"),
        F.sum("sightings").alias("sightings"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return dictionary.unmatched(vocabulary, "tag")


def rank_unmatched_tags(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Rank the output of `find_unmatched_tags` by descending posting count, adding a 1-based `position`."""
    return with_global_row_number(
        materialize(find_unmatched_tags(history, dictionary)), [desc("postings"), "tag"]
    )


def audit_keywords(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count each entry's matched tags and postings, and the postings where it only matches inside a longer word."""
    matches = dictionary.matched(
        _aggregate_posting_tags(history).select(*POSTING_KEY, "tag"), "tag"
    )
    is_whole_word = contains_word(col("tag"), lower("keyword"))
    hits = materialize(
        matches.select("keyword", "tag", *POSTING_KEY, is_whole_word.alias("alone"))
    )
    tag_counts = hits.groupBy("keyword").agg(
        count_distinct("tag").alias("matched_tags")
    )
    posting_counts = (
        hits.groupBy("keyword", *POSTING_KEY)
        .agg(F.max("alone").alias("alone"))
        .groupBy("keyword")
        .agg(
            count("*").alias("postings"),
            count_if(~col("alone")).alias("embedded_postings"),
        )
    )
    count_columns = ["matched_tags", "postings", "embedded_postings"]
    audited = dictionary.entries.distinct().join(
        tag_counts.join(posting_counts, "keyword"), "keyword", "left"
    )
    return audited.select(*DICTIONARY_COLUMNS, *count_columns).fillna(0, count_columns)


def _build_near_miss_probes(entries: DataFrame) -> DataFrame:
    """Build the substrings (`needle`) that a candidate tag or its normalized form must contain, per entry and reason.

    A single edit leaves at least one half of a keyword intact, so searching for both halves has no false negatives.
    """
    name = lower("technology")
    keyword = normalize_alphanumeric("keyword")
    length = F.length(keyword)
    half = shiftright(F.length(keyword), 1)

    def build_probe(
        reason: str, substring: Column, target: Column, min_length: int
    ) -> Column:
        fields = struct(
            lit(reason).alias("reason"),
            substring.alias("needle"),
            target.alias("target"),
        )
        return when(length >= min_length, fields)

    probes = array(
        build_probe("name", name, name, 0),
        build_probe("separator", keyword, keyword, MIN_SEPARATOR_LENGTH),
        build_probe("typo", left(keyword, half), keyword, MIN_TYPO_LENGTH),
        build_probe("typo", right(keyword, length - half), keyword, MIN_TYPO_LENGTH),
    )
    return entries.select("technology", inline(array_compact(probes))).distinct()


def find_near_misses(tags: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Fuzzy-match each lower-cased `tag`, returning one row per input row and technology with the first valid `reason`.

    'name': the tag equals the technology name. 'separator': it contains a keyword, ignoring non-alphanumerics.
    'typo': it has an edit distance of 1 from a keyword, also ignoring non-alphanumerics.
    """
    tag = col("tag")
    normalized = col("squeezed")
    reason = col("reason")
    target = col("target")
    index = SubstringIndex(
        _build_near_miss_probes(dictionary.entries), dictionary.inline_limit
    )
    probed = index.with_matches(
        tags.withColumn("squeezed", normalize_alphanumeric(tag)),
        array_distinct(array(tag, normalized)),
    )
    is_near_miss = (
        when(reason == "name", tag == target)
        .when(reason == "separator", contains(normalized, target))
        .otherwise(levenshtein(normalized, target, 1) == 1)
    )
    first_reason = min_by(reason, array_position(lit(NEAR_MISS_REASONS), reason))
    candidates = probed.select("*", inline("matches")).filter(is_near_miss)
    return candidates.groupBy(*tags.columns, "technology").agg(
        first_reason.alias("reason")
    )


def _cased_phrase(text: Column) -> Column:
    """Build a case-preserving phrase, delimited by tabs so that it never matches a lower-cased phrase."""
    return delimited_phrase(cased_words(text), "\t")


def text_mentions(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count the postings tagged with each technology and those that mention it in the title or description.

    A mention is a phrase match, ignoring separators, on a keyword (case-insensitive) or on the display name
    (case-sensitive, so the verb "go" does not match Go). `tag_recall` is the share of postings with a mention that
    are also tagged; the remainder is demand that tags miss.
    """
    patterns = array(
        _cased_phrase(col("technology")), delimited_phrase(words(col("keyword")))
    )
    probes = dictionary.entries.select("technology", explode(patterns).alias("needle"))
    index = SubstringIndex(
        probes.filter(col("needle").rlike(r"\S")).distinct(), dictionary.inline_limit
    )
    text_fields = array("title", strip_markup(col("description")))
    texts = flatten(
        transform(
            text_fields,
            lambda text: array(_cased_phrase(text), delimited_phrase(words(text))),
        )
    )
    postings = index.with_matches(
        get_classified_postings(history, dictionary, "title", "description"), texts
    )
    technology = col("technology")
    text_matches = col("matches.technology")
    is_tagged = array_contains("technologies", technology)
    is_mentioned = array_contains(text_matches, technology)
    return (
        postings.withColumn(
            "technology", explode(array_union("technologies", text_matches))
        )
        .groupBy(technology)
        .agg(
            count_if(is_tagged).alias("tagged"),
            count_if(is_mentioned).alias("named"),
            count_if(is_mentioned & ~is_tagged).alias("named_untagged"),
            try_divide(
                count_if(is_mentioned & is_tagged), count_if(is_mentioned)
            ).alias("tag_recall"),
        )
    )


def compute_dictionary_change_impact(
    history: DataFrame, current: Dictionary, draft: Dictionary
) -> DataFrame:
    """Return the demand rows whose set of ids would change under `draft`, with counts of ids gained and lost."""
    snapshots = materialize(sightings(history, "categories", keep=SNAPSHOT_KEY))
    num_partitions = estimate_mention_partitions(history)
    deltas = current.mentions(snapshots, SNAPSHOT_KEY, num_partitions).withColumn(
        "balance", lit(-1)
    )
    deltas = deltas.unionByName(
        draft.mentions(snapshots, SNAPSHOT_KEY, num_partitions).withColumn(
            "balance", lit(1)
        )
    )
    delta = col("balance")
    return (
        deltas.groupBy(*SNAPSHOT_KEY, *SERIES_KEY)
        .agg(F.sum(delta).alias("balance"))
        .groupBy(*DEMAND_KEY)
        .agg(
            count_if(delta <= 0).alias("count_before"),
            count_if(delta >= 0).alias("count_after"),
            count_if(delta > 0).alias("gained"),
            count_if(delta < 0).alias("lost"),
        )
        .filter(col("gained") + col("lost") > 0)
    )
