"""Fuzz tests comparing JSON parsing and text matching with pure Python references on synthetic input."""

import json
import re
from random import Random

from pyspark.sql.functions import array_size, col, lit

from demandlens.analytics.curation import find_near_misses
from demandlens.functions.documents import parse_strict_json
from demandlens.functions.text import (
    contains_word,
    normalize_text,
    normalize_alphanumeric,
)
from tests.support.rows import make_dictionary, make_df, collect_sorted_tuples


def apply_random_char_edits(rng, text, alphabet):
    """Return the text with up to two characters inserted, deleted or replaced."""
    for _ in range(rng.randint(0, 2)):
        index = rng.randint(0, len(text))
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randint(0, 1) :]
        )
    return text


def is_alphanumeric(character):
    return character.isalpha() or character.isdecimal()


def to_lower_alphanumeric(text):
    return "".join(filter(is_alphanumeric, text.lower()))


def test_strict_json_parsing_matches_python_json(spark):
    rng = Random(9)
    valid_json = '{"tags": ["a", "b\\n"], "skip": {"title": [1.5, "x\\u00e9", null]}, "title": "T", "n": -10}'
    texts = [
        apply_random_char_edits(rng, valid_json, "{}[]\",:\\ \n\t0-.e/'")
        for _ in range(3_000)
    ]
    texts += [valid_json[:end] for end in range(len(valid_json))]
    texts += [
        valid_json
        + "".join(rng.choices([*",]}[{ 1", '"x":', '"parts":', "{}"], k=size % 7))
        for size in range(3_000)
    ]
    parsed_col = parse_strict_json(
        col("text"), "struct<title: string, tags: array<string>>"
    )
    df = make_df(spark, [(text,) for text in texts], "text string")
    for text, title, tag_count in collect_sorted_tuples(
        df.select("text", parsed_col["title"], array_size(parsed_col["tags"]))
    ):
        try:
            expected = json.loads(text)
        except ValueError:
            expected = {}
        expected = expected if isinstance(expected, dict) else {}
        tags = expected.get("tags")
        assert (title, tag_count) == (
            expected.get("title"),
            len(tags) if isinstance(tags, list) else None,
        ), text


def test_normalization_and_word_boundaries_are_unicode_aware(spark):
    rng = Random(10)
    alphabet = "aA.+ \t\n İΣß²٣́\U0001d4b3\U0001f680"
    texts = [
        "".join(rng.choices([*alphabet, "a+", "a+"], k=rng.randint(0, 6)))
        for _ in range(2_000)
    ]
    text_col = col("text")
    df = make_df(spark, [(value,) for value in texts], "text string")
    for value, *results in collect_sorted_tuples(
        df.select(
            text_col,
            normalize_text(text_col),
            normalize_alphanumeric(text_col),
            contains_word(text_col, lit("a+")),
        )
    ):
        padded = f" {value} "
        boundary_pairs = [
            padded[match.start() - 1] + padded[match.end()]
            for match in re.finditer(r"a\+", padded)
        ]
        has_whole_word = any(
            not any(map(is_alphanumeric, pair)) for pair in boundary_pairs
        )
        assert results == [
            re.sub(r"[ \t\r\n]+", " ", value.lower()).strip(" "),
            to_lower_alphanumeric(value),
            has_whole_word,
        ], value


def is_one_edit_apart(left, right):
    prefix_length = next(
        (index for index, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )
    left, right = left[prefix_length:], right[prefix_length:]
    return left != right and (left[1:] in (right, right[1:]) or left == right[1:])


def test_find_near_misses_matches_brute_force_search(spark):
    rng = Random(11)
    keywords = [
        "Zéphyr",
        "市场营销学",
        "aaaaa",
        "a-b-a-b",
        "\U0001d4b3abcd",
        "ab",
        "++",
    ]
    entries = [(f"Name {keyword}", keyword, "group") for keyword in keywords]
    spellings = [text.lower() for entry in entries for text in entry[:2]]
    tags = {
        apply_random_char_edits(rng, rng.choice(spellings), "abé市\U0001d4b3 -")
        for _ in range(3_000)
    }
    expected = []
    for tag in tags:
        for name, keyword, _ in entries:
            normalized_keyword = to_lower_alphanumeric(keyword)
            reasons = {
                "name": tag == name.lower(),
                "separator": len(normalized_keyword) >= 4
                and normalized_keyword in to_lower_alphanumeric(tag),
                "typo": len(normalized_keyword) >= 5
                and is_one_edit_apart(normalized_keyword, to_lower_alphanumeric(tag)),
            }
            expected += [
                (tag, name, reason) for reason, is_match in reasons.items() if is_match
            ][:1]
    near_misses_df = find_near_misses(
        make_df(spark, [(tag,) for tag in tags], "tag string"),
        make_dictionary(spark, entries),
    )
    assert collect_sorted_tuples(near_misses_df) == sorted(expected)
