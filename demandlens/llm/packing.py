"""Pack document pieces into training sequences using best-fit bin packing on a histogram of their lengths.

The number of distinct lengths is bounded by the sequence capacity, so the plan stays small for any corpus size (Krell
et al., 2021). The plan allocates slots for each length, and pieces are assigned to slots by rank within their length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from demandlens.llm.tables import get_shuffle_partitions, written
from demandlens.llm.text import unwrap_rows, wrap_rows
from demandlens.llm.tokens import SEQUENCE_TOKENS

# Approximate maximum rows per window partition when ranking pieces of the same length.
RANK_GROUP_ROWS = 4096


class SlotAllocation(NamedTuple):
    """Slots for `pieces` pieces of `length`, starting at rank `first_rank`. Consecutive sequences from
    `first_sequence` each hold `per_sequence` pieces, starting at `first_offset`."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Run best-fit decreasing on a length histogram. Sequences with identical layouts are tracked as a single run."""
    open_runs: list[tuple[int, int, int]] = []
    plan, n_sequences = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit_index = bisect_left(open_runs, (length,))
            if best_fit_index < len(open_runs):
                free_tokens, run_start, run_size = open_runs.pop(best_fit_index)
            else:
                free_tokens = capacity
                run_start = n_sequences
                run_size = max((count - rank) // (capacity // length), 1)
                n_sequences += run_size
            per_sequence = min(free_tokens // length, count - rank)
            n_used = min(run_size, (count - rank) // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    n_used * per_sequence,
                    run_start,
                    per_sequence,
                    capacity - free_tokens,
                )
            )
            rank += n_used * per_sequence
            if n_used < run_size:
                insort(open_runs, (free_tokens, run_start + n_used, run_size - n_used))
            if free_tokens > per_sequence * length:
                insort(
                    open_runs, (free_tokens - per_sequence * length, run_start, n_used)
                )
    return plan


def _create_broadcast_table(
    spark: SparkSession, rows: list[tuple[int, ...]], names: tuple[str, ...]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return broadcast(spark.createDataFrame(pa.table(list(columns), names=list(names))))


def _with_rank(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based rank within each length. Frequent lengths, such as full capacity, are salted to avoid skew."""
    spark = pieces.sparkSession
    rows_per_group = min(
        RANK_GROUP_ROWS,
        sum(histogram.values()) // (4 * get_shuffle_partitions(spark)) + 1,
    )
    groups_per_length = [
        (length, -(-count // rows_per_group)) for length, count in histogram.items()
    ]
    salted = pieces.join(
        _create_broadcast_table(spark, groups_per_length, ("length", "groups")),
        "length",
    )
    salted = salted.withColumn("group", pmod(xxhash64("serial"), col("groups")))

    group_sizes = salted.groupBy("length", "group").count()
    group_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - col("count")
    numbered = salted.withColumn(
        "place",
        row_number().over(Window.partitionBy("length", "group").orderBy("serial")),
    )
    ranked = numbered.join(
        group_sizes.select("length", "group", group_offset.alias("before")),
        ["length", "group"],
    )
    return ranked.select(
        "row", "length", (col("before") + col("place") - 1).alias("rank")
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack rows by `length` into sequences of `capacity` tokens using best fit, adding `sequence_id` and `offset`.

    Sequence IDs start at 0, and pieces are contiguous within a sequence. Every row, including duplicates, gets a slot;
    pieces of equal length are assigned slots based on their input position. Raises ValueError if a length is null or
    outside 1 to `capacity`. Other columns are preserved, and empty input returns no rows.

    The pieces are materialized once to a table in the shared folder, which the result reads, so retried tasks produce
    the same assignments.
    """
    numbered = wrap_rows(
        pieces, length=col("length").cast("long"), serial=monotonically_increasing_id()
    )
    materialized = written(numbered, "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    plan = _create_broadcast_table(
        pieces.sparkSession, plan_slots(histogram, capacity), SlotAllocation._fields
    )
    slot = col("rank") - col("first_rank")
    assigned = (
        _with_rank(materialized, histogram)
        .join(plan, "length")
        .filter((slot >= 0) & (slot < col("pieces")))
    )
    return unwrap_rows(
        assigned,
        sequence_id=col("first_sequence")
        + call_function("div", slot, col("per_sequence")),
        offset=col("first_offset") + slot % col("per_sequence") * col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed token pieces into training rows of (sequence_id, n_tokens, doc_ids, offsets, ids)."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
