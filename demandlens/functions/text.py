"""Normalization and matching of text and tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    transform,
    trim,
)

NOT_ALPHANUMERIC = r"[^\p{L}\p{Nd}]"


def blank_to_null(text: Column) -> Column:
    """Replace the empty string with null."""
    return nullif(text, lit(""))


def distinct_non_empty(texts: Column) -> Column:
    """Deduplicate an array and drop null and empty strings. A null array becomes an empty array."""
    return coalesce(array_distinct(F.filter(texts, lambda text: text != "")), array())


def clean_tags(categories: Column | str) -> Column:
    """Trim and deduplicate category tags, dropping null and empty values and preserving case."""
    return distinct_non_empty(transform(categories, lambda category: trim(category)))


def lower_tags(tags: Column | str) -> Column:
    """Lowercase and deduplicate tags."""
    return array_distinct(transform(tags, lower))


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim text, collapsing each run of spaces, tabs and line breaks into one space."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))


def normalize_alphanumeric(text: Column | str) -> Column:
    """Lowercase text and remove everything except letters and decimal digits."""
    return regexp_replace(lower(text), NOT_ALPHANUMERIC, "")


def cased_words(text: Column) -> Column:
    """Tokenize text into words, preserving case and order. Words may contain `+` and `#`, as in C++ and C#."""
    return regexp_extract_all(
        coalesce(text, lit("")), lit(r"[\p{L}\p{Nd}][\p{L}\p{Nd}+#]*"), 0
    )


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, preserving order."""
    return cased_words(lower(text))


def delimited_phrase(tokens: Column, delimiter: str = " ") -> Column:
    """Join and wrap tokens with `delimiter`, so that substring checks match only whole, consecutive tokens."""
    return concat(lit(delimiter), array_join(tokens, delimiter), lit(delimiter))


def strip_markup(html: Column) -> Column:
    """Replace each HTML tag and entity with a space."""
    return regexp_replace(html, r"<[^<>]*>|&#?\w+;", " ")


def contains_word(text: Column, word: Column) -> Column:
    """Check whether `word` occurs in `text` with no letter or digit directly before or after it."""
    escaped_word = regexp_replace(word, r"\p{Punct}", r"\\$0")
    pattern = concat(
        lit(rf"(\A|{NOT_ALPHANUMERIC})"), escaped_word, lit(rf"({NOT_ALPHANUMERIC}|\z)")
    )
    return (text == word) | regexp_like(text, pattern)


def attribution_text(name: Column, homepage: Column) -> Column:
    """Build the attribution required by a source's terms of use. Return null if either input is null."""
    return concat(lit("Data from "), name, lit(" ("), homepage, lit(")"))
