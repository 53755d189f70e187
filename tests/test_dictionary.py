"""Tests for matching tags against the keyword dictionary, both inline and with a distributed join."""

from collections import Counter
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, shiftright

from demandlens import schemas
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.staging import sightings
from demandlens.sources.keywords import (
    read_keywords_csv,
    starter_keywords,
    write_keywords_csv,
)
from tests.support.odd_tables import EDGE_CASE_KEYWORDS, TAGS
from tests.support.rows import (
    make_dictionary,
    make_df,
    make_history_df,
    make_snapshot_row,
    collect_sorted_tuples,
)

RANDOM = Random(3)
# Use enough labels for the bitmap to span multiple words.
LARGE_KEYWORD_LIST = EDGE_CASE_KEYWORDS + [
    (f"T{n}", "".join(RANDOM.choices("abc", k=1 + n % 6)), f"g{n % 3}")
    for n in range(200)
]
TAG_POOL = [tag for tag in TAGS if isinstance(tag, str)] + [
    "".join(RANDOM.choices("abcD", k=7)) for _ in range(40)
]
TAG_LISTS = [[], *(RANDOM.sample(TAG_POOL, RANDOM.randint(1, 4)) for _ in range(80))]


def find_matching_entries(tag):
    return [
        entry
        for entry in LARGE_KEYWORD_LIST
        if all(entry) and entry[1].lower() in tag.lower()
    ]


@pytest.fixture(params=[500, 0], ids=["inline", "joined"])
def dictionary(request, spark):
    return make_dictionary(spark, LARGE_KEYWORD_LIST, inline_limit=request.param)


@pytest.fixture
def tagged(spark):
    rows = [
        make_snapshot_row("paged", str(n), 0, categories=tags)
        for n, tags in enumerate(TAG_LISTS)
    ]
    return sightings(make_history_df(spark, rows), "categories", "tags").withColumn(
        "n", col("source_job_id").cast("int")
    )


def test_classify_returns_one_row_per_match_or_falls_back_to_other(spark, dictionary):
    tags_df = make_df(spark, [(tag,) for tag in TAG_POOL], "tag string")
    expected = [
        (tag, *entry)
        for tag in TAG_POOL
        for entry in find_matching_entries(tag) or [("other", None, "other")]
    ]
    actual = collect_sorted_tuples(
        dictionary.classify(tags_df, "tag"),
        "tag",
        "technology",
        "keyword",
        "tech_group",
    )
    assert Counter(actual) == Counter(expected)
    assert collect_sorted_tuples(dictionary.unmatched(tags_df, "tag")) == sorted(
        (tag,) for tag in TAG_POOL if not find_matching_entries(tag)
    )


def test_mentions_deduplicates_per_key_and_aggregates_flags(dictionary, tagged):
    expected = {}
    for n, tags in enumerate(TAG_LISTS):
        for tag in filter(None, (tag.strip(" ") for tag in tags)):
            for technology, _, group in find_matching_entries(tag) or [
                ("other", None, "other")
            ]:
                expected[n // 2, technology, group] = (
                    expected.get((n // 2, technology, group)) or n % 2 == 1
                )
    paired_df = tagged.withColumn("pair", shiftright("n", 1))
    mentions_df = dictionary.mentions(paired_df, ["pair"], is_odd=col("n") % 2 == 1)
    assert collect_sorted_tuples(mentions_df) == sorted(
        (*key, flag) for key, flag in expected.items()
    )


def test_with_technologies_adds_sorted_distinct_matches(dictionary, tagged):
    expected = [
        sorted(
            {
                entry[0]
                for tag in tags
                for entry in find_matching_entries(tag.strip(" "))
            }
        )
        for tags in TAG_LISTS
    ]
    assert collect_sorted_tuples(
        dictionary.with_technologies(tagged), "n", "technologies"
    ) == list(enumerate(expected))


def test_starter_dictionary_matches_substrings_without_normalizing_separators(spark):
    tags = [
        "JavaScript",
        "Trust-and-Safety",
        "blockchain",
        "machine learning",
        "Go",
        "C++",
    ]
    classified_df = Dictionary(starter_keywords(spark)).classify(
        make_df(spark, [(t,) for t in tags], "tag string"), "tag"
    )
    assert collect_sorted_tuples(classified_df, "tag", "technology") == [
        ("C++", "other"),
        ("Go", "other"),
        ("JavaScript", "Java"),
        ("JavaScript", "JavaScript"),
        ("Trust-and-Safety", "Rust"),
        ("blockchain", "Artificial Intelligence"),
        ("blockchain", "Blockchain"),
        ("machine learning", "other"),
    ]


def test_csv_round_trip_preserves_quotes_spaces_newlines_and_nulls(spark, tmp_path):
    keywords_df = make_df(spark, EDGE_CASE_KEYWORDS, schemas.KEYWORDS_SCHEMA)
    write_keywords_csv(keywords_df, tmp_path / "keywords")
    assert collect_sorted_tuples(
        read_keywords_csv(spark, tmp_path / "keywords")
    ) == collect_sorted_tuples(keywords_df)


def test_csv_with_swapped_columns_is_rejected(spark, tmp_path):
    path = tmp_path / "keywords.csv"
    path.write_text("keyword,technology,tech_group\nGolang,Go,language\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_keywords_csv(spark, path).collect()


def test_single_technology_supports_keywords_up_to_inline_limit(spark):
    dictionary = make_dictionary(
        spark, [("Many", f"<{n}>", "group") for n in range(500)]
    )
    df = sightings(
        make_history_df(
            spark, [make_snapshot_row("paged", "1", 0, categories=["<499>"])]
        ),
        "categories",
    )
    assert collect_sorted_tuples(
        dictionary.mentions(df.repartition(1), ["source_job_id"])
    ) == [("1", "Many", "group")]
