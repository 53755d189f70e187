"""Dictionary entry suggestions based on the usage of unmatched tags.

Known technologies provide a baseline for three signals: co-occurring with other technologies, appearing in job titles,
and appearing in tag templates (frames) such as "Senior-...-Engineer". An unmatched name with similar usage is suggested
under the group it is most associated with. A tag's name is its lowercase words with template words removed, which
merges most spelling variants.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    avg,
    coalesce,
    col,
    collect_set,
    contains,
    count,
    count_distinct,
    exists,
    explode,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log,
    lower,
    min_by,
    regexp_replace,
    size,
    struct,
    when,
)

from demandlens.analytics.curation import find_near_misses
from demandlens.functions.text import delimited_phrase, words
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.joins import broadcast_or_salted_join
from demandlens.operators.postings import get_current_postings
from demandlens.schemas import POSTING_KEY
from demandlens.scratch import materialize

MIN_POSTINGS = 5
MIN_SCORE = 0.7
# A template word must co-occur with at least this many distinct keywords.
MIN_FRAME_KEYWORDS = 3
# Shorter keywords would match inside too many ordinary words.
MIN_KEYWORD_LENGTH = 3

_SIGNALS = ("beside_technology", "in_title", "in_frame")


def _has_phrase(text_words: Column, phrase_words: Column) -> Column:
    return contains(delimited_phrase(text_words), delimited_phrase(phrase_words))


def _extract_tag_signals(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return each tag of each posting with its normalized `name`, signals, and `is_known` and `is_unmatched` flags."""
    postings = dictionary.with_groups(
        dictionary.with_technologies(get_current_postings(history, "tags", "title"))
    )
    tags = dictionary.classify(
        postings.withColumn("tag", explode("tags")).drop("tags"), "tag"
    )
    tag_words = col("words")
    keyword_words = words(col("keyword"))
    occurrences = materialize(
        tags.withColumn("words", words(col("tag"))).select(
            *POSTING_KEY,
            "tag",
            "words",
            "title",
            "keyword",
            "groups",
            (col("keyword").isNotNull() & _has_phrase(tag_words, keyword_words)).alias(
                "is_known"
            ),
            isnull("keyword").alias("is_unmatched"),
            exists("technologies", lambda other: other != col("technology")).alias(
                "beside_technology"
            ),
        )
    )
    template_words = (
        occurrences.filter("is_known")
        .select(
            "keyword", explode(array_except(tag_words, keyword_words)).alias("word")
        )
        .groupBy("word")
        .agg(count_distinct(lower("keyword")).alias("keywords"))
        .filter(col("keywords") >= MIN_FRAME_KEYWORDS)
    )
    tokenized_tags = (
        occurrences.select("tag")
        .distinct()
        .select("tag", explode(words(col("tag"))).alias("word"))
    )
    template_matches = broadcast_or_salted_join(
        tokenized_tags, materialize(template_words), ["word"], ["tag"], "left_semi"
    )
    tag_templates = materialize(
        template_matches.groupBy("tag").agg(collect_set("word").alias("frame"))
    )
    name_words = F.filter(
        tag_words, lambda word: ~array_contains(coalesce("frame", array()), word)
    )
    return (
        broadcast_or_salted_join(
            occurrences, tag_templates, ["tag"], POSTING_KEY, "left"
        )
        .withColumns(
            {
                "name": array_join(name_words, ""),
                "in_title": _has_phrase(words(col("title")), name_words),
                "in_frame": size(name_words) < size(tag_words),
            }
        )
        .filter(col("name") != "")
    )


def _score_candidate_names(occurrences: DataFrame) -> DataFrame:
    """Return each unmatched name with its `postings` count and a `score` from 0 to 1.

    The score is the mean of the signal scores, each of which saturates at half the rate seen for known technologies.
    """
    per_posting = occurrences.groupBy(
        *POSTING_KEY, "name", "is_known", "is_unmatched"
    ).agg(*(F.max(signal).cast("double").alias(signal) for signal in _SIGNALS))
    baseline_rates = (
        per_posting.filter("is_known")
        .agg(*(avg(signal) for signal in _SIGNALS))
        .first()
    )
    signal_scores = [
        least(avg(signal) / (rate / 2), lit(1.0))
        for signal, rate in zip(_SIGNALS, baseline_rates)
        if rate
    ]
    score = sum(signal_scores) / len(signal_scores) if signal_scores else lit(0.0)
    return (
        per_posting.filter("is_unmatched")
        .groupBy("name")
        .agg(count("*").alias("postings"), score.alias("score"))
    )


def _infer_tech_groups(occurrences: DataFrame) -> DataFrame:
    """Return the `tech_group` most overrepresented in each name's postings relative to all postings."""
    counts = materialize(
        occurrences.withColumn("tech_group", explode("groups"))
        .groupBy("name", "tech_group")
        .count()
    )
    grand_total = counts.agg(F.sum("count")).scalar()
    group_totals = counts.groupBy("tech_group").agg(F.sum("count").alias("of_group"))
    name_totals = counts.groupBy("name").agg(F.sum("count").alias("of_name"))
    expected = col("of_name") / grand_total * col("of_group")
    association_score = col("count") * log(col("count") / expected)
    best_group = min_by("tech_group", struct(-association_score, "tech_group")).alias(
        "tech_group"
    )
    return (
        counts.join(group_totals, "tech_group")
        .join(name_totals, "name")
        .groupBy("name")
        .agg(best_group)
    )


def _aggregate_spellings(occurrences: DataFrame) -> DataFrame:
    """Count unmatched, non-templated tags by lowercase `tag`, with the preferred original spelling as `written`."""
    trimmed_tag = regexp_replace("tag", r"\A[\s\p{Z}]+|[\s\p{Z}]+\z", "").alias(
        "written"
    )
    spelling_counts = (
        occurrences.filter(col("is_unmatched") & ~col("in_frame"))
        .groupBy("name", trimmed_tag)
        .count()
    )
    return spelling_counts.groupBy("name", lower("written").alias("tag")).agg(
        _preferred_spelling("written").alias("written"), F.sum("count").alias("count")
    )


def _preferred_spelling(column: str) -> Column:
    """Select the most frequent value, preferring those with uppercase, since some job boards lowercase all tags."""
    return min_by(column, struct(col(column) == lower(column), -col("count"), column))


def suggest_keywords(
    history: DataFrame,
    dictionary: Dictionary,
    min_postings: int = MIN_POSTINGS,
    min_score: float = MIN_SCORE,
    min_length: int = MIN_KEYWORD_LENGTH,
) -> DataFrame:
    """Return rows that can be appended to the dictionary, one per spelling of each suggested name.

    `kind` is 'new' for a technology missing from the dictionary and 'spelling' for a variant of an existing one,
    which is exempt from `min_score`. `postings` and `score` are per name, while `keyword_uses` counts occurrences of
    the specific spelling. Spellings shorter than `min_length` characters are excluded.
    """
    occurrences = materialize(_extract_tag_signals(history, dictionary))
    spellings = materialize(_aggregate_spellings(occurrences))
    frequent_names = _score_candidate_names(occurrences).filter(
        col("postings") >= min_postings
    )
    preferred_spellings = spellings.groupBy("name").agg(
        _preferred_spelling("tag").alias("tag"),
        _preferred_spelling("written").alias("written"),
    )
    candidates = materialize(frequent_names.join(preferred_spellings, "name"))

    near_misses = find_near_misses(candidates.select("name", "tag"), dictionary).join(
        dictionary.entries, "technology"
    )
    # When one keyword contains another, as with a language and its dialect, prefer the longest match.
    best_match = min_by(
        struct("technology", "tech_group"),
        struct("reason", -length("keyword"), "tech_group"),
    )
    proposals = materialize(
        candidates.join(
            near_misses.groupBy("name").agg(best_match.alias("known")), "name", "left"
        )
        .join(_infer_tech_groups(occurrences), "name", "left")
        .filter(
            isnotnull("known") | ((col("score") >= min_score) & isnotnull("tech_group"))
        )
        .select(
            "name",
            coalesce("known.technology", "written").alias("technology"),
            col("tag").alias("keyword"),
            coalesce("known.tech_group", "tech_group").alias("tech_group"),
            when(isnull("known"), "new").otherwise("spelling").alias("kind"),
            "postings",
            "score",
        )
    )

    proposed_dictionary = Dictionary(
        proposals.filter(col("kind") == "new").withColumn("technology", col("name"))
    )
    typos = find_near_misses(
        spellings.join(proposals, "name", "left_anti"), proposed_dictionary
    ).filter(col("reason") == "typo")
    keywords = spellings.select("name", "tag", "count").union(
        typos.select("technology", "tag", "count")
    )
    return (
        proposals.join(keywords.filter(length("tag") >= min_length), "name")
        .withColumns({"keyword": col("tag"), "keyword_uses": col("count")})
        .select(
            "technology",
            "keyword",
            "tech_group",
            "kind",
            "postings",
            "score",
            "keyword_uses",
        )
    )
