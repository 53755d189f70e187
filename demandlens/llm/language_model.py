"""Score documents with an n-gram language model trained on the corpus itself.

No training n-grams are pruned, so the model grows with the corpus and is never collected on a single node. Each
document shard looks up the corpus-wide counts of its own n-grams, builds the part of the backoff automaton reachable
from its texts, and traverses it. N-grams are identified by 64-bit hashes.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from demandlens.llm.arrays import (
    lengths_to_offsets,
    hash_strings,
    concat_ranges,
    split_words,
    sum_segments,
    hash_windows,
)
from demandlens.llm.automaton import END_TOKEN, BackoffAutomaton, NGrams, Smoothing
from demandlens.llm.shards import (
    SHARD_BYTES,
    ShardContent,
    compute_corpus_totals,
    make_shards,
    read_totals,
    summary,
    deserialize_shard,
)
from demandlens.llm.tables import workspace
from demandlens.llm.text import doc_id, text_or_empty
from demandlens.scratch import materialize

_BYTES_PER_TOKEN = 6
_END_TOKEN_TEXT = "\n"
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _encode(batch: pa.RecordBatch) -> ShardContent:
    """Encode the texts as a single stream of word IDs, with `END_TOKEN` before the first text and after each text."""
    words = split_words(pc.ascii_lower(batch["text"]))
    vocabulary = pa.concat_arrays(
        [pa.array([_END_TOKEN_TEXT], words.vocabulary.type), words.vocabulary]
    )
    return {
        "doc_id": batch["doc_id"],
        "held_out": batch["held_out"],
        "n_tokens": pa.array(words.counts + 1),
        "stream": pa.array(
            np.insert(words.codes + 1, lengths_to_offsets(words.counts), END_TOKEN)
        ),
        "hashes": pa.array(hash_strings(vocabulary)),
    }


def _index_ngrams(
    shard: ShardContent, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's distinct n-gram hashes, plus each occurrence's end position in the stream and n-gram ID.

    The `END_TOKEN` before a text acts as its start token; no n-gram extends further back.
    """
    end_positions = 1 + np.flatnonzero(
        concat_ranges(2, shard["n_tokens"].to_numpy()) >= order
    )
    hashes = hash_windows(shard["hashes"].to_numpy()[shard["stream"].to_numpy()], order)
    keys, ngram_ids = np.unique(
        hashes[end_positions - (order - 1)], return_inverse=True
    )
    return keys, end_positions, ngram_ids


def _count_ngrams(order: int, shard: ShardContent) -> tuple[np.ndarray, np.ndarray]:
    keys, end_positions, ngram_ids = _index_ngrams(shard, order)
    held_out = np.repeat(
        shard["held_out"].to_numpy(zero_copy_only=False), shard["n_tokens"].to_numpy()
    )
    return keys, np.bincount(
        ngram_ids[~held_out[end_positions - 1]], minlength=len(keys)
    )


def _link_higher_order_ngrams(
    shard: ShardContent, counts_by_order: list[np.ndarray]
) -> list[NGrams]:
    """Link each n-gram of order 2 and above to its context and suffix, given the corpus counts for those orders."""
    lower_order_ids = stream = shard["stream"].to_numpy()
    ngrams_by_order = []
    for order, counts in enumerate(counts_by_order, 2):
        _, end_positions, ngram_ids = _index_ngrams(shard, order)
        end_by_id = np.empty(len(counts), np.int64)
        end_by_id[ngram_ids] = end_positions
        ngrams_by_order.append(
            NGrams(
                counts,
                stream[end_by_id],
                lower_order_ids[end_by_id - 1],
                lower_order_ids[end_by_id],
            )
        )
        lower_order_ids = np.zeros_like(stream)
        lower_order_ids[end_positions] = ngram_ids
    return ngrams_by_order


def _score_shard(
    shard: ShardContent,
    counts_by_order: list[np.ndarray],
    smoothing: Smoothing,
    total_tokens: int,
    vocab_size: int,
) -> pa.Table:
    stream = shard["stream"].to_numpy()[1:]
    offsets = lengths_to_offsets(shard["n_tokens"].to_numpy())
    word_counts = counts_by_order[0][
        np.unique(shard["hashes"].to_numpy(), return_inverse=True)[1]
    ]
    word_probability = smoothing.word_probability(word_counts, total_tokens, vocab_size)
    automaton = BackoffAutomaton(
        word_counts,
        word_probability,
        _link_higher_order_ngrams(shard, counts_by_order[1:]),
        smoothing,
    )
    return pa.table(
        {
            **{name: shard[name] for name in ("doc_id", "held_out", "n_tokens")},
            "n_known": sum_segments(word_counts[stream] > 0, offsets),
            "train_tokens": np.full(len(offsets) - 1, total_tokens),
            "base_score": sum_segments(np.log10(word_probability)[stream], offsets),
            "score": sum_segments(
                automaton.traverse(stream, len(counts_by_order)), offsets
            ),
        }
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Train an n-gram model of the given `order` on the documents that are not `held_out`, then score all documents.

    Each text is tokenised into ASCII-lowercased words plus an end token. Each input row produces one output row with
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (corpus-wide total), and
    the text's log10 probability under the unigram model (`base_score`) and the full model (`score`).

    Null or empty text is scored as a single end token. Duplicate rows are counted and scored separately, null IDs are
    preserved, and a null `held_out` is treated as true. With no training data, every score is 0. Long texts are not
    truncated, extra columns are ignored, and empty input returns no rows.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    orders = range(1, order + 1)
    texts = docs.select(
        doc_id(),
        coalesce(held_out, lit(True)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    with workspace(docs.sparkSession) as store:
        shards = store(make_shards(texts, _encode, shard_bytes))
        totals_by_order = [
            store(
                compute_corpus_totals(
                    shards, partial(_count_ngrams, n), _BYTES_PER_TOKEN
                )
            )
            for n in orders
        ]
        vocab_size, total_tokens = summary(totals_by_order[0])

        def score_cogroup(shard: pa.Table, totals: pa.Table) -> pa.Table:
            counts_by_order = [
                read_totals(totals.filter(pc.equal(totals["order"], n))) for n in orders
            ]
            return _score_shard(
                deserialize_shard(shard["content"][0]),
                counts_by_order,
                smoothing,
                total_tokens,
                vocab_size,
            )

        all_totals = reduce(
            DataFrame.union,
            (df.withColumn("order", lit(n)) for n, df in zip(orders, totals_by_order)),
        )
        return materialize(
            shards.groupBy("shard")
            .cogroup(all_totals.groupBy("shard"))
            .applyInArrow(score_cogroup, _SCORE_SCHEMA)
        )
