"""Traverse the pages of an offset-paginated source and validate runs before loading.

Traversal starts at offset 0 and advances by each page's record count. It stops after an empty page, or once the
offset reaches the total reported by the first page. Only page summaries are shuffled here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    try_add,
    when,
)

from demandlens.feeds import Feed
from demandlens.functions.numbers import null_to_zero
from demandlens.operators.joins import with_group_aggregates
from demandlens.operators.records import bad_fields
from demandlens.schemas import RESPONSE_KEY
from demandlens.scratch import materialize

PASSED = "passed"
INVALID = "invalid"
INCOMPLETE = "incomplete"

OFFSET_BLOCK_SIZE = 1024


def _traverse_block(blocks: DataFrame) -> Column:
    """Follow a block's sorted `links` from `page_offset`, returning the `path` taken and final offset (`cursor`)."""
    empty_path = array().cast(blocks.schema["links"].dataType)
    initial_state = struct(col("page_offset").alias("cursor"), empty_path.alias("path"))

    def advance(acc: Column, link: Column) -> Column:
        next_state = struct(
            link["next_offset"].alias("cursor"),
            array_append(acc["path"], link).alias("path"),
        )
        return when(link["page_offset"] == acc["cursor"], next_state).otherwise(acc)

    return aggregate("links", initial_state, advance)


def _find_reachable_links(
    links: DataFrame, max_offset: int, block_size: int, span: int
) -> DataFrame:
    """Return the links (run_id, page_offset, next_offset, total_count, ...) reachable from offset 0 in each run.

    To avoid collecting a whole run in one task, offsets are split into blocks of `span`, and each path through a block
    is contracted to one link from entry to exit. Recursing on those links finds the entry point of each block.
    The first link's total is propagated through the entry points and returned as `advertised_total`.
    """
    value_cols = links.drop("run_id", "page_offset").columns
    sorted_links = sort_array(collect_list(struct("page_offset", *value_cols))).alias(
        "links"
    )

    def get_block_id(offset_col: str) -> Column:
        return expr(f"{offset_col} div {span}").alias("block")

    is_first = col("page_offset") == 0
    if max_offset < span:
        total = F.max(when(is_first, col("total_count"))).alias("advertised_total")
        visited_blocks = links.groupBy("run_id").agg(
            sorted_links, total, lit(0).cast("bigint").alias("page_offset")
        )
    else:
        blocks = materialize(
            links.groupBy("run_id", get_block_id("page_offset")).agg(sorted_links)
        )

        def join_blocks(entry_points: DataFrame) -> DataFrame:
            return entry_points.select("*", get_block_id("page_offset")).join(
                blocks, ["run_id", "block"]
            )

        first_links = links.filter(is_first).select(
            "run_id", "page_offset", "total_count"
        )
        cross_block_links = links.filter(
            get_block_id("next_offset") != get_block_id("page_offset")
        )
        entry_points = first_links.union(
            cross_block_links.select("run_id", "next_offset", lit(None))
        ).distinct()
        contracted_links = materialize(
            join_blocks(entry_points).select(
                *entry_points.columns,
                _traverse_block(blocks)["cursor"].alias("next_offset"),
            )
        )
        visited_blocks = join_blocks(
            _find_reachable_links(
                contracted_links, max_offset, block_size, span * block_size
            )
        )
    return visited_blocks.select(
        "run_id", "advertised_total", inline(_traverse_block(visited_blocks)["path"])
    )


def traverse_pages(
    responses: DataFrame, block_size: int = OFFSET_BLOCK_SIZE
) -> DataFrame:
    """Return the responses visited by each run's traversal, adding `next_offset`, `advertised_total` and `is_last`.

    `responses` has the summary columns run_id, page_offset, attempt, response_id, total_count and record_count (null
    on failure). Successful responses at the same offset are deduplicated by keeping the lowest (attempt, response_id).
    """
    offset = col("page_offset")
    record_count = col("record_count")
    value_cols = responses.drop("run_id", "page_offset").columns
    pages = materialize(
        responses.filter(record_count.isNotNull() & (offset >= 0))
        .groupBy("run_id", "page_offset")
        .agg(
            min_by(struct(*value_cols), struct("attempt", "response_id")).alias("page")
        )
        .select("run_id", "page_offset", "page.*")
        .withColumn(
            "next_offset", when(record_count > 0, try_add(offset, record_count))
        )
    )
    max_offset = max(
        (page[0] for page in pages.select(offset).orderBy(offset.desc()).take(1)),
        default=0,
    )
    total = col("advertised_total")
    visited = _find_reachable_links(pages, max_offset, block_size, block_size).filter(
        (offset == 0) | (offset < total)
    )
    return visited.withColumn(
        "is_last", (record_count == 0) | (col("next_offset") >= total)
    )


def find_incomplete_runs(runs: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the runs whose traversal stops at a missing page, with that page's offset as `missing_offset`."""
    progress = visited.groupBy("run_id").agg(
        F.max("is_last").alias("finished"), F.max("next_offset").alias("reached")
    )
    return (
        runs.select("run_id")
        .distinct()
        .join(progress, "run_id", "left")
        .filter(~coalesce("finished", lit(False)))
        .select("run_id", null_to_zero("reached").alias("missing_offset"))
    )


def get_valid_run_pages(visited: DataFrame) -> DataFrame:
    """Return the page keys of runs that were fully traversed and have no invalid records."""
    passed = F.max("is_last") & (F.sum("invalid_records") == 0)
    return (
        with_group_aggregates(visited, ["run_id"], ["response_id"], passed=passed)
        .filter("passed")
        .select(*RESPONSE_KEY)
    )


def validate_runs(runs: DataFrame, visited: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per run with the `status` that determines whether it loads, supporting counts and its `days`.

    A run is incomplete if a page is missing. Otherwise it is invalid if any visited record is invalid, or else passes.
    """
    is_complete = coalesce(F.max("is_last"), lit(False))
    invalid_count = null_to_zero(F.sum("invalid_records"))
    all_runs = visited.unionByName(
        runs.select("run_id", "snapshot_date"), allowMissingColumns=True
    )
    return all_runs.groupBy("run_id").agg(
        when(~is_complete, INCOMPLETE)
        .when(invalid_count > 0, INVALID)
        .otherwise(PASSED)
        .alias("status"),
        F.max("advertised_total").alias("advertised_total"),
        count("response_id").alias("pages"),
        null_to_zero(F.sum("record_count")).alias("records"),
        invalid_count.alias("invalid_records"),
        bad_fields(bit_or("faults"), feed).alias("bad_fields"),
        when(~is_complete, null_to_zero(F.max("next_offset"))).alias("missing_offset"),
        collect_set("snapshot_date").alias("days"),
    )
