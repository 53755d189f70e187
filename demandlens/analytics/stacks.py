"""Technology co-occurrence and frequent itemsets (stacks).

Postings with the same technologies are first aggregated into one weighted basket. Combinations are generated only
within a basket, whose size is bounded by the dictionary, and never across postings.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    count,
    posexplode,
    size,
)

from demandlens.operators.dictionary import Dictionary
from demandlens.operators.joins import broadcast_if_small
from demandlens.operators.postings import get_classified_postings
from demandlens.scratch import materialize


def build_technology_baskets(postings: DataFrame) -> DataFrame:
    """Count the `postings` for each distinct, non-empty `technologies` array."""
    return (
        postings.filter(size("technologies") > 0)
        .groupBy("technologies")
        .agg(count("*").alias("postings"))
    )


def _build_singleton_stacks(
    history: DataFrame, dictionary: Dictionary
) -> tuple[DataFrame, int]:
    """Return each basket's single-technology stacks and the number of postings with at least one technology."""
    baskets = materialize(
        build_technology_baskets(get_classified_postings(history, dictionary))
    )
    empty_stack = array().cast("array<string>").alias("stack")
    initial_stacks = baskets.select(
        empty_stack, col("technologies").alias("rest"), "postings"
    )
    return (
        _extend_stacks(initial_stacks),
        baskets.agg(F.sum("postings")).first()[0] or 0,
    )


def _extend_stacks(stacks: DataFrame) -> DataFrame:
    """Extend each stack by one technology, emitting a row for every later technology in its sorted basket."""
    return stacks.select("*", posexplode("rest").alias("index", "next")).select(
        array_append("stack", col("next")).alias("stack"),
        F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        "postings",
    )


def _count_stack_postings(stacks: DataFrame) -> DataFrame:
    return stacks.groupBy("stack").agg(F.sum("postings").alias("postings"))


def compute_cooccurrence(history: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute lift and Jaccard similarity for each pair of technologies that co-occur in a posting."""
    singletons, total_postings = _build_singleton_stacks(history, dictionary)
    stack = col("stack")
    pairs = _count_stack_postings(_extend_stacks(singletons)).select(
        stack[0].alias("technology_a"), stack[1].alias("technology_b"), "postings"
    )
    tech_counts = _count_stack_postings(singletons).select(stack[0], "postings")
    for suffix in "ab":
        pairs = pairs.join(
            tech_counts.toDF(f"technology_{suffix}", f"postings_{suffix}"),
            f"technology_{suffix}",
        )
    pair_count = col("postings")
    count_a = col("postings_a")
    count_b = col("postings_b")
    return pairs.select(
        "technology_a",
        "technology_b",
        pair_count,
        count_a,
        count_b,
        (pair_count / count_a * total_postings / count_b).alias("lift"),
        (pair_count / (count_a + count_b - pair_count)).alias("jaccard"),
    )


def find_frequent_stacks(
    history: DataFrame,
    dictionary: Dictionary,
    max_size: int = 5,
    min_postings: int = 3,
    min_percent: float = 1,
) -> DataFrame:
    """Find all frequent itemsets of 2 to `max_size` technologies, with their exact count and support.

    Uses Apriori-style pruning: only frequent itemsets are extended, since a superset can never be more frequent.
    Unlike FP-growth this stops at `max_size`, so postings that list everything cannot cause a combinatorial explosion.
    """
    if max_size < 2:
        raise ValueError("A stack has at least two technologies")
    stacks, total_postings = _build_singleton_stacks(history, dictionary)
    is_frequent = (col("postings") >= min_postings) & (
        col("postings") * 100 >= total_postings * min_percent
    )
    frequent_by_size = []
    for _ in range(2, max_size + 1):
        stacks = _extend_stacks(
            stacks.join(broadcast_if_small(frequent_by_size[-1]), "stack", "left_semi")
            if frequent_by_size
            else stacks
        )
        frequent_by_size.append(
            materialize(_count_stack_postings(stacks).filter(is_frequent))
        )
    return reduce(DataFrame.unionByName, frequent_by_size).select(
        array_join("stack", " | ").alias("stack"),
        size("stack").alias("stack_size"),
        "postings",
        (col("postings") / max(total_postings, 1)).alias("support"),
    )
