"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a context seen in training. It has an arc for each word observed after that context, and a failure arc
that backs off to the context one word shorter. The root (the empty context) has an arc for every word, so backoff
always ends in a match.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

END_TOKEN = 0
_ROOT_STATE = 0
_LANE_TOKENS = 256


@dataclass(frozen=True)
class Smoothing:
    """Additive smoothing for unigrams, and Dirichlet smoothing towards the next lower order for longer n-grams.

    P(w) = (c(w) + added) / (N + added * (V + 1)), where all out-of-vocabulary words count as one word, and
    P(w | h) = (c(hw) + s * P(w | shorter h)) / (c(h) + s). The strength s = prior * c(h) ** growth follows Heaps' law
    for the number of distinct words after h, so even frequent contexts reserve probability mass for unseen words.
    """

    added: float = 0.1
    prior: float = 10.0
    growth: float = 0.7

    def word_probability(
        self, counts: np.ndarray, total_tokens: int, vocab_size: int
    ) -> np.ndarray:
        return (counts + self.added) / (total_tokens + self.added * (vocab_size + 1))

    def strength(self, context_counts: np.ndarray) -> np.ndarray:
        return self.prior * np.maximum(context_counts, 1) ** self.growth


class NGrams(NamedTuple):
    """The n-grams of a single order above 1. `context` (last word dropped) and `suffix` (first word dropped) are
    indices into the n-grams of the next lower order."""

    count: np.ndarray
    word: np.ndarray
    context: np.ndarray
    suffix: np.ndarray


class BackoffAutomaton:
    """Backoff automaton over zero-based word IDs. `END_TOKEN` ends a text, and the next text starts in its state."""

    def __init__(
        self,
        word_counts: np.ndarray,
        word_probability: np.ndarray,
        ngrams_by_order: list[NGrams],
        smoothing: Smoothing,
    ) -> None:
        self.words = len(word_counts)
        failure_targets = [np.array([_ROOT_STATE])]
        backoff_weights = [np.ones(1)]

        # These track the n-grams of the most recently added order, whose state IDs start at `first_state`.
        count = word_counts
        probability = word_probability
        first_state = 1
        backoff_states = np.full(self.words, _ROOT_STATE)
        target = np.where(
            (count > 0) & bool(ngrams_by_order),
            first_state + np.arange(self.words),
            _ROOT_STATE,
        )
        arcs = [(np.arange(self.words), probability, target)]

        for order, ngrams in enumerate(ngrams_by_order, 2):
            strength = smoothing.strength(count)
            denominator = count + strength
            failure_targets.append(backoff_states)
            backoff_weights.append(strength / denominator)

            source = first_state + ngrams.context
            backoff_states = first_state + ngrams.suffix
            probability = (
                ngrams.count + strength[ngrams.context] * probability[ngrams.suffix]
            ) / denominator[ngrams.context]
            first_state = first_state + len(count)
            count = ngrams.count
            is_context = (ngrams.word != END_TOKEN) & (order <= len(ngrams_by_order))
            target = np.where(
                is_context, first_state + np.arange(len(count)), target[ngrams.suffix]
            )
            keys = source.astype(np.int64) * self.words + ngrams.word
            observed = np.flatnonzero(count)
            observed = observed[np.argsort(keys[observed])]
            arcs.append((keys[observed], probability[observed], target[observed]))

        self.arc_key, arc_probability, self.arc_target = map(np.concatenate, zip(*arcs))
        self.arc_weight = np.log10(arc_probability)
        self.failure_target = np.concatenate(failure_targets)
        self.failure_weight = np.log10(np.concatenate(backoff_weights))

    def step(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each state in place by one word, backing off as needed. Return each transition's log10 weight."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            keys = states[pending] * self.words + word_ids[pending]
            arcs = np.minimum(
                np.searchsorted(self.arc_key, keys), len(self.arc_key) - 1
            )
            has_arc = self.arc_key[arcs] == keys
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.arc_weight[arcs]
            states[matched] = self.arc_target[arcs]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return weights

    def traverse(self, tokens: np.ndarray, order: int) -> np.ndarray:
        """Return the log10 probability of each token given its left context. Each text must end with `END_TOKEN`.

        Tokens are split into fixed-size lanes processed in lockstep, so the number of steps is independent of text
        length. A state depends only on the previous `order` - 1 tokens, so each lane initialises its state by
        consuming that many tokens before its start.
        """
        context_size = order - 1
        padded = np.concatenate(
            [
                np.full(context_size, END_TOKEN),
                tokens,
                np.full(-len(tokens) % _LANE_TOKENS, END_TOKEN),
            ]
        )
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE)
        weights = [
            self.step(states, padded[lane_starts + offset])
            for offset in range(context_size + _LANE_TOKENS)
        ]
        return np.column_stack(weights[context_size:]).ravel()[: len(tokens)]
