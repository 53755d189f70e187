"""Tests for language model scores against a pure-Python reference model and on held-out text."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from demandlens.llm.automaton import Smoothing
from demandlens.llm.language_model import score_documents
from demandlens.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    lower,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.rows import collect_sorted_tuples

START, END = object(), object()


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter()
        self.contexts = Counter()
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.grams[context[start:], token] += 1
                    self.contexts[context[start:]] += 1
        self.vocabulary = sum(not context for context, _ in self.grams)

    def events(self, text):
        tokens = [START, *split_words(lower(text)), END]
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, token):
        count = self.grams[context, token]
        total = self.contexts[context]
        if not context:
            return (count + 0.1) / (total + 0.1 * (self.vocabulary + 1))
        prior_weight = Smoothing.prior * max(total, 1) ** Smoothing.growth
        return (count + prior_weight * self.probability(context[1:], token)) / (
            total + prior_weight
        )

    def row(self, text):
        events = self.events(text)
        return {
            "n_tokens": len(events),
            "n_known": sum(self.grams[(), token] > 0 for _, token in events),
            "train_tokens": self.contexts[()],
            "base_score": sum(
                math.log10(self.probability((), token)) for _, token in events
            ),
            "score": sum(math.log10(self.probability(*event)) for event in events),
        }


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model_regardless_of_sharding(spark, order):
    rng = Random(order)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(40), 12 + n) for n in range(80)),
    ]
    texts += [generate_text(rng, 20_000, 300), "same " * 700]
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    scored = collect_by_doc_id(
        score_documents(docs, col("doc_id") % 3 == 0, order, shard_bytes=500)
    )
    model = ReferenceLanguageModel(
        (text for doc_id, text in enumerate(texts) if doc_id % 3), order
    )
    for doc_id, text in enumerate(texts):
        expected = {"doc_id": doc_id, "held_out": doc_id % 3 == 0, **model.row(text)}
        assert scored[doc_id] == pytest.approx(expected, rel=1e-10)


def test_reference_model_probabilities_sum_to_one_for_each_context():
    model = ReferenceLanguageModel(["a b a b c", "b", "", "c a b"], 3)
    for context in [
        (),
        (START,),
        (START, "a"),
        ("a", "b"),
        ("c", "c"),
        ("unseen", "b"),
    ]:
        assert sum(
            model.probability(context, token)
            for token in ["a", "b", "c", END, "unseen"]
        ) == pytest.approx(1)


def test_duplicate_rows_are_counted_separately_and_null_ids_are_held_out(spark):
    docs = create_documents_df(spark, [(1, "a"), (1, "a"), (None, "a b")])
    scored = score_documents(docs, col("doc_id") < 0, order=2).select(
        "doc_id", "held_out", "n_known", "train_tokens"
    )
    assert collect_sorted_tuples(scored) == [
        (None, True, 2, 4),
        *[(1, False, 2, 4)] * 2,
    ]


def test_empty_training_set(spark):
    assert (
        collect_sorted_tuples(
            score_documents(create_documents_df(spark, []), lit(False))
        )
        == []
    )
    assert collect_sorted_tuples(
        score_documents(create_documents_df(spark, ["a b"]), lit(True))
    ) == [(0, True, 3, 0, 0, 0, 0)]


def test_ngram_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    held_out = collect_sorted_tuples(
        language_model_scores(spark, sample_dir).filter("held_out"),
        "base_score",
        "score",
    )
    assert 50 < len(held_out) < 150
    assert sum(score > base_score for base_score, score in held_out) > 0.7 * len(
        held_out
    )
