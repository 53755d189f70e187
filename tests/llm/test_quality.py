"""Tests for quality metrics, filter rules and rule evaluation order."""

import time
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlens.llm.measures import Measures
from demandlens.llm.quality import (
    RULES,
    QualityRule,
    evaluate_documents,
    filter_documents,
    order_rules,
)
from demandlens.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.rows import collect_dicts, collect_sorted_tuples

TEXT_STRATEGY = st.lists(
    st.sampled_from(["a ", "a ", "a a a a ", "é", "\n", "#", "\x0b", "\u00a0", "1"]),
    max_size=40,
).map("".join)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    repeated_starts = [
        start for start, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_letters": sum(
            character.isalpha() or not character.isascii() for character in text
        ),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_repeat_words": len(
            {start + offset for start in repeated_starts for offset in range(8)}
        ),
    }


@settings(deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_quality_metrics_match_reference(texts):
    metrics = Measures(pa.array(["before", *texts])[1:])
    for index, text in enumerate(texts):
        expected = reference_quality_metrics(text)
        assert {name: metrics[name][index] for name in expected} == expected


def test_each_rule_rejects_documents_that_violate_its_threshold(spark):
    rng = Random(1)
    passage = generate_text(rng, 9)
    short_line = generate_text(rng, 2)
    # Synthetic texts with deliberate quality defects.
    cases = [
        (generate_text(rng, 19), "few_words"),
        (generate_text(rng, 20), None),
        (f"{passage} {generate_text(rng, 41)} {passage}", "repeated_passages"),
        (f"{passage} {generate_text(rng, 42)} {passage}", None),
        (
            f"{short_line}\n" * 4 + f"{generate_text(rng, 60)}\n{short_line}",
            "repeated_lines",
        ),
        (generate_text(rng, 30).replace(" ", " and "), "dominant_word"),
        (generate_text(rng, 30) + "####", "many_symbols"),
        (generate_text(rng, 30) + "###", None),
        (" ".join(map(str, range(100, 130))), "few_letters"),
        (" ".join("abcdefghijklmnopqrstuvwxyz"), "odd_word_length"),
        (generate_text(rng, 300_000), None),
    ]
    verdicts_df = evaluate_documents(
        create_documents_df(spark, [text for text, _ in cases])
    )
    assert collect_sorted_tuples(verdicts_df) == [
        (doc_id, rule is None, rule) for doc_id, (_, rule) in enumerate(cases)
    ]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def slow_reject_all(metrics):
        deadline = time.thread_time() + 0.3
        while time.thread_time() < deadline:
            pass
        return np.ones(len(metrics.texts), bool)

    rules = [
        QualityRule("idle", lambda m: m["n_words"] < 0),
        QualityRule("slow", slow_reject_all),
        QualityRule("quick", lambda m: m["n_words"] < 2),
    ]
    ordered_rules = order_rules(
        create_documents_df(spark, ["one", "one two"] * 50), rules
    )
    assert [rule.name for rule in ordered_rules] == ["quick", "slow", "idle"]


def test_later_rules_skip_already_rejected_documents(spark):
    short_text_probe = QualityRule(
        "witness", lambda m: np.full(len(m.texts), m["n_words"].min() < 20)
    )
    docs = create_documents_df(
        spark, ["short", generate_text(Random(2), 30)], partitions=1
    )
    verdicts_df = evaluate_documents(docs, [RULES[0], short_text_probe], sample_size=0)
    assert collect_sorted_tuples(verdicts_df) == [
        (0, False, "few_words"),
        (1, True, None),
    ]


def test_filter_returns_valid_rows_unchanged(spark):
    valid_text = generate_text(Random(3), 50)
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *EDGE_CASE_TEXTS,
                (None, valid_text),
                (20, valid_text, "a"),
                (20, valid_text, "a"),
            ],
        )
    )
    filtered_df = filter_documents(docs)
    assert collect_sorted_tuples(filtered_df, "doc_id", "text", "source") == [
        (None, valid_text, None),
        (20, valid_text, "a"),
        (20, valid_text, "a"),
    ]
    assert filtered_df.columns == docs.columns and preserves_conflicting_columns(
        collect_dicts(filtered_df)[0]
    )
    assert (
        collect_sorted_tuples(filter_documents(create_documents_df(spark, [])))
        == collect_sorted_tuples(evaluate_documents(create_documents_df(spark, [])))
        == []
    )


def test_verdicts_agree_with_labels(spark, sample_dir):
    labeled_df = quality_verdicts(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_tuples(labeled_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
