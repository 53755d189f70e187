"""Detect licences by sentence matching (German, Manabe and Inoue, 2010), using only native Spark expressions.

Each text is split into sentences, and those containing a legal term are normalised and mapped to the IDs of known
licence sentences. Rules are then applied in order, each consuming the ID sequences it matches. A text that merely
mentions a licence contains no grant sentence and is not flagged.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    col,
    concat,
    create_map,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from demandlens.functions.binding import let, pushdown_barrier
from demandlens.llm.text import text_or_empty

UNKNOWN_SENTENCE = "unknown"

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Keyword prefilter: every known sentence contains one of these terms.
LEGAL_TERMS_PATTERN = (
    r"licen[sc]|copyright|rights|permi[st]|warrant|distribut|domain|commons|endorse|advertis|gpl|\bcc[\s0-]"
    r"|under\W+(?:\w+\W+){0,6}(?:mit\b|expat|isc\b|bsd|apache|mpl)"
)

_SENTENCE_END = r"(?<!\b[vV])[.!?]\s|\n[ \t\r#*/;-]*\n"
_GRANT_VERBS = "licensed|released|distributed|available|published|provided|modify it"
_NOT_NEGATED = r"\b(?<!not |not be |not been |n t |never |never been |no longer )"
_GRANTED_UNDER = rf"{_NOT_NEGATED}(?:(?:{_GRANT_VERBS}) under|license identifier) (?:either (?:of )?|both )?"
_ARTICLE = r"(?:the terms of )?(?:the |an? )?"
_GRANT = _GRANTED_UNDER + _ARTICLE
_VERSION = (
    r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)
_GPL = _GRANT + r"(?:gnu )?(?:general public license|gpl)"
_LGPL = _GRANT + r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_AGPL = _GRANT + r"(?:gnu )?(?:affero general public license|agpl)"
_MPL = rf"(?:{_GRANT}|subject to the terms of the )(?:mozilla public license|mpl)"
_CC_BY = _GRANT + r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)\b"
_SA = r" (?:sa|share ?alike)\b"
_ND = r" (?:nd|no ?deriv\w*)\b"

# Match the text from a grant phrase, or the previous licence, up to the next licence in a multi-licence grant.
_FAMILIES = r"(?:mit|expat|isc|bsd|[23] clause|apache|mozilla|mpl|gnu|[al]?gpl|cc|creative commons)"
_ADDITIONAL_LICENSE_PREFIX = (
    rf"(?:{_GRANTED_UNDER}|\G(?!^))(?:(?!not )\w+ ){{1,16}}?(?:or|and) (?:at your option )?(?:under )?"
    rf"(?={_ARTICLE}{_FAMILIES})(?!(?:\w+ ){{1,6}}(?:does|is) not )"
)
# Match a comma before a licence, in a list whose final licence follows "or" or "and".
_LIST_COMMA = rf",(?= ?{_ARTICLE}{_FAMILIES}.{{0,200}}?\b(?:or|and)[ ,]+(?:at your option[ ,]+)?{_ARTICLE}{_FAMILIES})"

# Creative Commons Attribution variants as (name, pattern, category).
_CC_TERMS = (
    ("CC-BY", "", "permissive"),
    ("CC-BY-SA", _SA, "copyleft"),
    ("CC-BY-ND", _ND, "restricted"),
    ("CC-BY-NC", _NC, "restricted"),
    ("CC-BY-NC-SA", _NC + _SA, "restricted"),
    ("CC-BY-NC-ND", _NC + _ND, "restricted"),
)
_CC_VERSIONS = {"-3.0": " 3 0", "-4.0": " 4 0", "": rf"\b(?! [34] 0|{_NC}|{_SA}|{_ND})"}

# Patterns for known licence sentences, matched against normalised text (lowercase, single-spaced words and numbers).
SENTENCE_PATTERNS = {
    "copyright": r"\bcopyright (?:c )?\d{4}",
    "all_rights_reserved": r"\ball rights reserved\b",
    "mit_named": _GRANT + r"(?:mit|expat)\b",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": r"the above copyright notice and this permission notice .{0,40}shall be included",
    "isc_named": _GRANT + r"isc\b",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "as_is": r"software is provided .{0,80}as is\b",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products",
    "bsd_2_named": _GRANT + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_3_named": _GRANT + r"(?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd_named": _GRANT + r"bsd(?: style)? license",
    "apache_2_named": _GRANT + r"apache(?: software)?(?: license)?" + _VERSION + r"2\b",
    "apache_named": rf"{_GRANT}apache(?: software)? license(?!{_VERSION}2\b)",
    "mpl_2_named": _MPL + _VERSION + r"2\b",
    "mpl_named": rf"{_MPL}\b(?!{_VERSION}2\b)",
    "gpl_2_named": _GPL + _VERSION + r"2\b",
    "gpl_3_named": _GPL + _VERSION + r"3\b",
    "gpl_named": rf"{_GPL}(?!{_VERSION}[23]\b)",
    "lgpl_2_named": _LGPL + _VERSION + r"2\b(?! 1\b)",
    "lgpl_2_1_named": _LGPL + _VERSION + r"2 1\b",
    "lgpl_3_named": _LGPL + _VERSION + r"3\b",
    "lgpl_named": rf"{_LGPL}(?!{_VERSION}[23]\b)",
    "agpl_3_named": _AGPL + _VERSION + r"3\b",
    "agpl_named": rf"{_AGPL}(?!{_VERSION}3\b)",
    "or_later": r"\bor (?:at your option )?(?:any )?later\b",
    "cc0_named": _GRANT + r"(?:cc0|creative commons zero)\b",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "public_domain": _NOT_NEGATED
    + r"(?:dedicated to|released into|placed in|work is in) the public domain",
    **{
        (name + version).lower(): _CC_BY + variant_pattern + version_pattern
        for name, variant_pattern, _ in _CC_TERMS
        for version, version_pattern in _CC_VERSIONS.items()
    },
}


class LicenseRule(NamedTuple):
    """A rule that matches a licence when its `sentences` appear in order with no other legal sentence between them."""

    license: str
    category: str
    sentences: tuple[str, ...]


_BSD_CLAUSES = ("bsd_permission", "bsd_source", "bsd_binary")
_GNU_SENTENCE_IDS = {
    "GPL-2.0": "gpl_2_named",
    "GPL-3.0": "gpl_3_named",
    "LGPL-2.0": "lgpl_2_named",
    "LGPL-2.1": "lgpl_2_1_named",
    "LGPL-3.0": "lgpl_3_named",
    "AGPL-3.0": "agpl_3_named",
}

# Order matters: each rule consumes the sentences it matches, so the longer of two overlapping rules must come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd_advertising", "bsd_endorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd_endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("BSD-3-Clause", "permissive", ("bsd_3_named",)),
    LicenseRule("BSD-2-Clause", "permissive", ("bsd_2_named",)),
    LicenseRule("MIT", "permissive", ("mit_permission", "mit_condition")),
    LicenseRule("MIT", "permissive", ("mit_named",)),
    LicenseRule("ISC", "permissive", ("isc_permission",)),
    LicenseRule("ISC", "permissive", ("isc_named",)),
    LicenseRule("Apache-2.0", "permissive", ("apache_2_named",)),
    LicenseRule("MPL-2.0", "copyleft", ("mpl_2_named",)),
    *(
        LicenseRule(f"{name}-or-later", "copyleft", (sentence, "or_later"))
        for name, sentence in _GNU_SENTENCE_IDS.items()
    ),
    *(
        LicenseRule(f"{name}-only", "copyleft", (sentence,))
        for name, sentence in _GNU_SENTENCE_IDS.items()
    ),
    LicenseRule("GPL-1.0-or-later", "copyleft", ("gpl_named",)),
    *(
        LicenseRule(family, "permissive", (f"{family.lower()}_named",))
        for family in ("BSD", "Apache")
    ),
    *(
        LicenseRule(family, "copyleft", (f"{family.lower()}_named",))
        for family in ("MPL", "LGPL", "AGPL")
    ),
    *(
        LicenseRule(name + version, category, ((name + version).lower(),))
        for name, _, category in _CC_TERMS
        for version in _CC_VERSIONS
    ),
    LicenseRule("CC0-1.0", "public_domain", ("cc0_named",)),
    LicenseRule("Unlicense", "public_domain", ("unlicense", "public_domain")),
    LicenseRule("Public-Domain", "public_domain", ("public_domain",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("all_rights_reserved",)),
)

# A copyright notice directly before a licence is matched as part of it, so it is not reported as All-Rights-Reserved.
_NOTICE = "(?:<copyright><all_rights_reserved>)?"


def _normalize_sentence(sentence: Column) -> Column:
    """Normalise case, punctuation and spelling, and repeat the grant phrase before each licence in a list."""
    with_commas = regexp_replace(lower(sentence), "[^a-z0-9,]+", " ")
    words = trim(
        regexp_replace(regexp_replace(with_commas, _LIST_COMMA, " or "), "[ ,]+", " ")
    )
    normalized = replace(words, lit("licenc"), lit("licens"))
    return regexp_replace(normalized, _ADDITIONAL_LICENSE_PREFIX, "$0licensed under ")


def _match_known_sentences(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the IDs matching a normalised sentence, ordered by position. Missing punctuation can yield several."""
    match_positions = array(
        *(
            struct(
                regexp_instr(sentence, lit(pattern)).alias("place"),
                lit(name).alias("name"),
            )
            for name, pattern in sentence_patterns.items()
        )
    )
    matched_ids = sort_array(
        F.filter(match_positions, lambda entry: entry["place"] > 0)
    )["name"]
    return let(
        matched_ids,
        lambda ids: when(size(ids) > 0, ids).otherwise(array(lit(UNKNOWN_SENTENCE))),
    )


def identify_legal_sentences(
    text: Column,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    terms_pattern: str = LEGAL_TERMS_PATTERN,
) -> Column:
    """Return the IDs of the text's legal sentences in order, using `UNKNOWN_SENTENCE` for unrecognised ones."""
    prefilter_pattern = f"(?i){terms_pattern}"
    sentences = F.filter(
        split(text, _SENTENCE_END), lambda sentence: sentence.rlike(prefilter_pattern)
    )
    sentence_ids = transform(
        transform(sentences, _normalize_sentence),
        lambda sentence: _match_known_sentences(sentence, sentence_patterns),
    )
    return flatten(sentence_ids)


def match_licenses(
    sentence_ids: Column, rules: Sequence[LicenseRule] = RULES
) -> Column:
    """Apply the rules to a sequence of sentence IDs and return the distinct licences in order of appearance."""
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    for rule in rules:
        pattern = _NOTICE + "".join(f"<{re.escape(name)}>" for name in rule.sentences)
        sequence = regexp_replace(sequence, pattern, f"[{rule.license}]")
    licenses = array_distinct(regexp_extract_all(sequence, lit(r"\[([^\]]+)\]")))
    return when(size(sentence_ids) > 0, licenses).otherwise(
        array().cast("array<string>")
    )


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    terms_pattern: str = LEGAL_TERMS_PATTERN,
) -> DataFrame:
    """Return (doc_id, license, category, licenses, sentences) for every input row, including duplicates and null IDs.

    `licenses` lists all detected licences, `license` is the first one in the most restrictive `category`, and
    `sentences` holds the sentence IDs used for matching. If none is detected, as for null or empty text, `licenses`
    is empty and `license` and `category` are null. Long texts are not truncated, extra columns are ignored, and
    empty input returns no rows. No shuffle is required.

    Every licence in a list such as "A or B" or "A, B and C" is reported, so a choice of licences is classified by its
    most restrictive option. A licence with a missing or unrecognised version is reported by family, such as "LGPL".
    """
    strictness = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    strictness_map = create_map(
        *(lit(value) for entry in strictness.items() for value in entry)
    )
    with_sentences = docs.select(
        "doc_id",
        pushdown_barrier(
            identify_legal_sentences(text_or_empty(), sentence_patterns, terms_pattern)
        ).alias("sentences"),
    )
    with_licenses = with_sentences.withColumn(
        "licenses", pushdown_barrier(match_licenses(col("sentences"), rules))
    )
    max_strictness = array_max(transform("licenses", lambda name: strictness_map[name]))
    return with_licenses.select(
        "doc_id",
        get(
            F.filter("licenses", lambda name: strictness_map[name] == max_strictness), 0
        ).alias("license"),
        get(lit(list(CATEGORIES)), max_strictness).alias("category"),
        "licenses",
        "sentences",
    )
