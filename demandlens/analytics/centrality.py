"""Weighted PageRank on the tag co-occurrence graph.

A posting with k tags implies k * (k - 1) edges, and some have hundreds of tags, so edges are never materialized. All
computations use a membership table with one row per tag in each distinct tag list (a basket). The sum over a tag's
neighbours equals the sum over its baskets minus the tag's own contribution.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from demandlens.functions.text import lower_tags
from demandlens.operators.joins import (
    fits_broadcast,
    broadcast_or_salted_join,
    salted_join,
)
from demandlens.operators.ordering import with_global_row_number
from demandlens.operators.postings import get_current_postings
from demandlens.scratch import cached, materialize

DAMPING = 0.85
RELATIVE_ERROR = 8e-4
_MAX_ITERATIONS = 500
_MEMBERSHIPS_PER_TASK = 2_000_000


def _build_tag_graph(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the node table (node, tag, strength) and the membership table (basket, postings, size, node, alone).

    Node ids are assigned to frequent tags first, then in order of each tag's largest basket, so that even a very
    large basket spans only a few bitmap words.
    """
    tag_lists = get_current_postings(history, "tags").select(
        sort_array(lower_tags("tags")).alias("tags")
    )
    baskets = (
        tag_lists.filter(size("tags") > 1)
        .groupBy("tags")
        .agg(count("*").alias("postings"))
    )
    indexed_baskets = materialize(
        baskets.withColumn("basket", monotonically_increasing_id())
    )
    members = (
        indexed_baskets.withColumn("size", size("tags"))
        .withColumn("tag", explode("tags"))
        .drop("tags")
    )
    tag_stats = members.groupBy("tag").agg(
        F.sum(col("postings") * (col("size") - 1)).alias("strength"),
        F.max(struct("size", "basket")).alias("home"),
        count("*").alias("baskets"),
    )
    sort_keys = [floor(log10("baskets")).desc(), desc("home"), "tag"]
    nodes = materialize(
        with_global_row_number(tag_stats, sort_keys, "node").drop("home")
    )
    node_ids = nodes.select("tag", "node", (col("baskets") == 1).alias("alone"))
    return nodes, materialize(
        broadcast_or_salted_join(members, node_ids, ["tag"], ["basket"]).drop("tag")
    )


def _count_neighbours(memberships: DataFrame) -> DataFrame:
    """Count each node's `neighbours` exactly, using the cardinality of the union of its baskets' bitmaps.

    Nodes in a single basket (`alone`), which make up most of the long tail, only need that basket's size.
    """
    word_index = shiftright("node", 6).alias("word")
    bit_mask = expr("shiftleft(1L, int(node % 64))")
    shared_nodes = collect_list(when(~col("alone"), col("node"))).alias("nodes")
    bitmap_words = memberships.groupBy("basket", word_index).agg(
        bit_or(bit_mask).alias("bits"), shared_nodes
    )
    baskets = bitmap_words.groupBy("basket").agg(
        collect_list(struct("word", "bits")).alias("words"),
        flatten(collect_list("nodes")).alias("nodes"),
    )
    exploded = baskets.select(explode("nodes").alias("node"), "words").select(
        "node", inline("words")
    )
    node_bitmaps = exploded.groupBy("node", "word").agg(bit_or("bits").alias("bits"))
    counts = node_bitmaps.groupBy("node").agg(
        (F.sum(bit_count("bits")) - 1).alias("neighbours")
    )
    return counts.union(memberships.filter("alone").select("node", col("size") - 1))


def _apply_pagerank_operator(
    state: DataFrame, memberships: DataFrame, damping: float, use_broadcast: bool
) -> DataFrame:
    """Add `image`, the PageRank system matrix applied to `residual`: the residual minus its damped inflow."""
    values = state.select("node", (col("residual") / col("strength")).alias("value"))
    if use_broadcast:
        members = memberships.join(broadcast(values), "node")
    else:
        members = salted_join(memberships, values, ["node"], ["basket"])
    neighbour_sum = F.sum("value").over(Window.partitionBy("basket")) - col("value")
    inflows = members.select(
        "node", (-damping * neighbour_sum * col("postings")).alias("image")
    )
    # The union has exactly one state row per node, so summing every column preserves the state without a join.
    combined = state.withColumn("image", col("residual")).unionByName(
        inflows, allowMissingColumns=True
    )
    return combined.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in combined.columns if name != "node")
    )


def _update_solver_state(state: DataFrame, momentum: float, step: float) -> DataFrame:
    """Update scores and residuals along the next search `direction`. `effect` holds its matrix-vector product."""
    direction = col("residual") + momentum * col("direction")
    direction_matvec = col("image") + momentum * col("effect")
    updates = {
        "score": col("score") + step * direction,
        "residual": col("residual") - step * direction_matvec,
    }
    return state.withColumns(
        {"direction": direction, "effect": direction_matvec, **updates}
    )


def _solve_pagerank(
    nodes: DataFrame, memberships: DataFrame, damping: float, relative_error: float
) -> DataFrame:
    """Solve the PageRank equations using the conjugate gradient variant of Chronopoulos and Gear (1989).

    The graph is undirected, so the system is symmetric and needs far fewer passes than power iteration. The stopping
    criterion bounds each score's relative error: residuals within a fraction eps of the teleport term, or of
    (1 - damping) * strength * min(score / strength), cause a relative error of at most eps in any score.
    """
    node_count = nodes.count()
    teleport = (1 - damping) / max(node_count, 1)
    use_broadcast = fits_broadcast(nodes.select("node", "strength"))
    residual = col("residual")
    strength = col("strength")
    zero = lit(0.0)
    state = nodes.select("node", "strength").withColumns(
        {"score": zero, "residual": lit(teleport), "direction": zero, "effect": zero}
    )
    step = prev_norm = None
    min_score_ratio = 0.0
    for _ in range(_MAX_ITERATIONS):
        state = materialize(
            _apply_pagerank_operator(state, memberships, damping, use_broadcast)
        )
        residual_scale = teleport + (1 - damping) * max(min_score_ratio, 0.0) * strength
        norm, energy, error, min_score_ratio = state.agg(
            F.sum(residual * residual / strength),
            F.sum(residual * col("image") / strength),
            2 * F.max(F.abs(residual) / residual_scale),
            F.min(col("score") / strength),
        ).first()
        if not node_count or error <= relative_error:
            return state.select("node", "score")
        momentum = norm / prev_norm if prev_norm else 0.0
        step = norm / (energy - momentum * norm / step) if step else norm / energy
        state = _update_solver_state(state, momentum, step)
        prev_norm = norm
    raise ArithmeticError(f"PageRank did not converge in {_MAX_ITERATIONS} steps")


def compute_tag_centrality(
    history: DataFrame, damping: float = DAMPING, relative_error: float = RELATIVE_ERROR
) -> DataFrame:
    """Return the degree, weighted degree and PageRank score of each lower-cased tag that co-occurs with another."""
    nodes, memberships = _build_tag_graph(history)
    # Adaptive query execution does not resize cached partitions, so set the partition count explicitly.
    num_partitions = max(
        history.sparkSession.sparkContext.defaultParallelism,
        memberships.count() // _MEMBERSHIPS_PER_TASK,
    )
    projected = memberships.select("basket", "postings", "node")
    with cached(
        projected.repartition(num_partitions, "basket").sortWithinPartitions("basket")
    ) as by_basket:
        scores = _solve_pagerank(nodes, by_basket, damping, relative_error)
    scored_nodes = nodes.join(_count_neighbours(memberships), "node").join(
        scores, "node"
    )
    return scored_nodes.select("tag", "neighbours", "strength", "score")
