"""Parse raw feed responses into records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    greatest,
    inline,
    inline_outer,
    lit,
    posexplode,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)

from demandlens.feeds import Feed
from demandlens.functions.binding import let, pushdown_barrier
from demandlens.functions.documents import variant_field, parse_strict_json
from demandlens.operators.joins import broadcast_if_small
from demandlens.schemas import RESPONSE_KEY

MAX_ATTEMPTS = 3
MAX_INLINE_IDS = 2_000


def _with_record_positions(elements: Column) -> Column:
    return transform(
        elements,
        lambda record, index: struct(
            index.alias("record_position"), record.alias("record")
        ),
    )


def _parse_page_body(body: Column) -> Column:
    def build_content(page: Column) -> Column:
        well_formed = page["jobs"].isNotNull() & (
            schema_of_variant(page["totalCount"]) == "BIGINT"
        )
        total = page["totalCount"].try_cast("bigint")
        return when(
            well_formed,
            struct(
                total.alias("total_count"),
                _with_record_positions(page["jobs"]).alias("records"),
            ),
        )

    return let(
        parse_strict_json(body, "struct<jobs: array<variant>, totalCount: variant>"),
        build_content,
    )


def _apply_count_limit(record_count: Column, limit: Column) -> Column:
    """Return the maximum number of records to keep: `limit` if positive, else `max(record_count + limit, 0)`."""
    return when(limit > 0, limit).otherwise(greatest(record_count + limit, lit(0)))


def _parse_array_body(body: Column, limit: int | None) -> Column:
    def build_content(records: Column) -> Column:
        limited_records = (
            F.slice(records, 1, _apply_count_limit(size(records), lit(limit)))
            if limit
            else records
        )
        null_total = lit(None).cast("bigint")
        return when(
            records.isNotNull(),
            struct(null_total.alias("total_count"), limited_records.alias("records")),
        )

    elements = _with_record_positions(parse_strict_json(body, "array<variant>"))
    return let(
        F.filter(
            elements, lambda element: variant_field(element["record"], "id").isNotNull()
        ),
        build_content,
    )


def deduplicate_responses(
    responses: DataFrame, max_inline_ids: int = MAX_INLINE_IDS
) -> DataFrame:
    """Deduplicate responses. Duplicates are detected from the key columns, so only their bodies are shuffled.

    Up to `max_inline_ids` duplicate IDs are inlined as a scan filter; above that, a join is used.
    """
    duplicate_keys = (
        responses.groupBy(*RESPONSE_KEY)
        .count()
        .filter(col("count") > 1)
        .select(*RESPONSE_KEY)
    )
    duplicate_ids = [
        str(row.response_id)
        for row in duplicate_keys.select("response_id").take(max_inline_ids + 1)
    ]
    if not duplicate_ids:
        return responses
    if len(duplicate_ids) <= max_inline_ids:
        is_duplicate = expr(f"response_id IN ({', '.join(duplicate_ids)})")
        unique = responses.filter(~is_duplicate)
        duplicates = responses.filter(is_duplicate)
    else:
        duplicate_keys = broadcast_if_small(duplicate_keys)
        unique, duplicates = (
            responses.join(duplicate_keys, RESPONSE_KEY, how)
            for how in ("left_anti", "left_semi")
        )
    return unique.unionByName(duplicates.dropDuplicates(RESPONSE_KEY))


def parse_responses(
    responses: DataFrame, feed: Feed, limit: int | None = None
) -> DataFrame:
    """Replace `body` with `total_count`, `record_count` and `records`, which are all null for an invalid response.

    A response is valid if it is one of the first three attempts, has a 2xx status and its body matches the feed's
    format. In an array body, elements without an `id` key are metadata, not records. A positive `limit` keeps the
    first N records of an array, and a negative one drops the last N.
    """
    if limit and feed.paginated:
        raise ValueError("A limit applies only to a feed that answers with one array")
    is_successful = col("attempt").between(1, MAX_ATTEMPTS) & col(
        "http_status"
    ).between(200, 299)
    content = (
        _parse_page_body(col("body"))
        if feed.paginated
        else _parse_array_body(col("body"), limit)
    )
    records = col("content.records")
    return responses.withColumn(
        "content", pushdown_barrier(when(is_successful, content))
    ).select(
        *responses.drop("body").columns,
        "content.total_count",
        array_size(records).alias("record_count"),
        records,
    )


def explode_records(parsed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode to one row per record: the variant `record` and its `record_position` among all response elements.

    With `keep_empty`, a failed or empty response produces one row in which both columns are null.
    """
    inline_fn = inline_outer if keep_empty else inline
    return parsed.select(*parsed.drop("records").columns, inline_fn("records"))


def extract_feed_records(
    responses: DataFrame, feed: Feed, limit: int | None = None
) -> DataFrame:
    """Extract all records, including invalid ones, from the deduplicated valid responses."""
    return explode_records(
        parse_responses(deduplicate_responses(responses), feed, limit)
    )


def extract_records_with_limits(
    responses: DataFrame, feed: Feed, limits: Sequence[int]
) -> DataFrame:
    """Like `extract_feed_records`, but add a `limits` column listing the given limits that would keep each record."""
    parsed = parse_responses(deduplicate_responses(responses), feed)
    response_cols = parsed.drop("records").columns
    matching_limits = F.filter(
        lit(list(limits)),
        lambda limit: col("ordinal") < _apply_count_limit(col("record_count"), limit),
    )
    exploded = parsed.select(
        *response_cols, posexplode("records").alias("ordinal", "element")
    )
    return exploded.select(*response_cols, "element.*", matching_limits.alias("limits"))
