"""Filter pages with allow and block rules on URL host and path.

The rules are compiled into one index file of sorted 64-bit xxhash digests, each stored with its full key. Executors
memory-map the file, so all tasks on a machine share one copy. Each URL batch is probed by vectorised binary search,
and hits are checked against the stored key to rule out collisions. Pages are not shuffled, so host skew adds no cost.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    assert_true,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    first,
    left,
    lit,
    max_by,
    octet_length,
    regexp_extract,
    right,
    size,
    split,
    struct,
    to_json,
    transform,
    xxhash64,
)

from demandlens.llm.arrays import concat_ranges
from demandlens.llm.text import ascii_lower, unwrap_rows, wrap_rows
from demandlens.operators.joins import salt
from demandlens.scratch import materialize, scratch_path
from demandlens.sources.files import Location

ALLOW, BLOCK = "allow", "block"
MAX_INDEX_BYTES = 128 << 20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SPARK_HASH_SEED = 42
_ENTRY_OVERHEAD_BYTES = 32


class DigestIndex:
    """A memory-mapped Arrow file of entries, sorted by the `digest` of their `key`."""

    def __init__(self, path: str) -> None:
        self.entries = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self.digests = self.entries["digest"].to_numpy()

    def find(self, keys: list[str]) -> tuple[np.ndarray, pa.RecordBatch]:
        """Look up `keys` and return the positions of those found, along with their index entries."""
        hashes = (
            xxhash.xxh64_intdigest(key.encode(), _SPARK_HASH_SEED) for key in keys
        )
        digests = np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)
        starts = np.searchsorted(self.digests, digests, side="left")
        counts = np.searchsorted(self.digests, digests, side="right") - starts
        positions = np.repeat(np.arange(len(keys)), counts)
        entries = self.entries.take(concat_ranges(starts, counts))
        is_match = pc.equal(entries["key"], pa.array(keys, pa.string()).take(positions))
        return positions[is_match.to_numpy(zero_copy_only=False)], entries.filter(
            is_match
        )


def _entries(rules: DataFrame) -> DataFrame:
    """Build (key, verdict, path_lengths) entries: one per rule, and one per host listing its rules' path lengths."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        ~host.contains("/")
        & ((path == "") | path.startswith("/"))
        & col("verdict").isin(ALLOW, BLOCK)
    )
    error_message = concat(
        lit("Malformed URL rule: "), to_json(struct("host", "path", "verdict"))
    )
    validated = rules.filter(assert_true(is_valid, error_message).isNull())
    rule_entries = validated.select(concat(host, path).alias("key"), "verdict")
    host_entries = validated.select(host.alias("key"), F.length(path).alias("length"))
    return (
        rule_entries.unionByName(host_entries, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.max("verdict").alias("verdict"),
            collect_set("length").alias("path_lengths"),
        )
    )


def _distribute_index(entries: DataFrame) -> str:
    """Write the index to shared storage for current and future executors to fetch, and return its file name."""
    spark = entries.sparkSession
    table = entries.withColumn("digest", xxhash64("key")).toArrow().sort_by("digest")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write(
            pa.record_batch(
                [column.combine_chunks() for column in table.columns],
                schema=table.schema,
            )
        )
    index_file = Location(spark, scratch_path(spark, "url-rules"))
    index_file.write_bytes(sink.getvalue().to_pybytes())
    spark.sparkContext.addFile(index_file.uri)
    return index_file.name


def _iter_domain_suffixes(host: str, longest: int) -> Iterator[str]:
    """Yield the host and its parent domains, skipping any longer than `longest` characters."""
    if len(host) <= longest:
        yield host
    suffix = host[-longest - 1 :]
    while "." in suffix:
        suffix = suffix.partition(".")[2]
        yield suffix


def _find_best_rules(
    index: DigestIndex, hosts: list[str], paths: list[str], longest: int
) -> pa.Array:
    """Find each URL's longest matching rule by probing for domain suffixes, then for their rules' path prefixes."""
    domains = [
        (host, domain)
        for host in set(hosts)
        for domain in _iter_domain_suffixes(host, longest)
    ]
    positions, entries = index.find([domain for _, domain in domains])
    prefixes: dict[str, list[tuple[str, int]]] = {}
    for position, lengths in zip(positions, entries["path_lengths"].to_pylist()):
        host, domain = domains[position]
        prefixes.setdefault(host, []).extend((domain, length) for length in lengths)
    for candidates in prefixes.values():
        candidates.sort(
            key=lambda candidate: (len(candidate[0]) + candidate[1], len(candidate[0])),
            reverse=True,
        )

    probes = [
        (row_index, domain + path[:length])
        for row_index, (host, path) in enumerate(zip(hosts, paths))
        for domain, length in prefixes.get(host, ())
        if length <= len(path)
    ]
    positions, entries = index.find([key for _, key in probes])
    matched_rows, first_hits = np.unique(
        np.array([i for i, _ in probes], np.int64)[positions], return_index=True
    )
    entry_indices = np.full(len(hosts), -1)
    entry_indices[matched_rows] = first_hits
    best_rules = entries.take(pa.array(entry_indices, mask=entry_indices < 0))
    return pa.StructArray.from_arrays(
        [best_rules["key"], best_rules["verdict"]], ["rule", "verdict"]
    )


def _probe_index(pages: DataFrame, entries: DataFrame, longest: int) -> DataFrame:
    file_name = _distribute_index(entries)

    @arrow_udf("rule string, verdict string")
    def find_best_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return _find_best_rules(
            DigestIndex(SparkFiles.get(file_name)),
            hosts.to_pylist(),
            paths.to_pylist(),
            longest,
        )

    return pages.withColumn("found", find_best_rule("host", "path"))


def _join_entries(pages: DataFrame, entries: DataFrame, longest: int) -> DataFrame:
    """Run the domain and path lookups as joins. Hosts and URLs are deduplicated first and salted to handle skew."""
    pages = pages.withColumn("salt", salt(to_json("row")))
    urls = pages.groupBy("host", "path").agg(collect_set("salt").alias("page_salts"))
    urls = urls.withColumn("salt", salt("path"))
    hosts = urls.groupBy("host").agg(collect_set("salt").alias("salts"))

    labels = split(right("host", lit(longest + 1)), r"\.")
    domains = transform(
        labels,
        lambda _, index: array_join(F.slice(labels, index + 1, size(labels)), "."),
    )
    host_hits = hosts.withColumn("key", explode(domains)).join(entries, "key")
    host_hits = host_hits.select(
        "host",
        col("key").alias("domain"),
        "path_lengths",
        explode("salts").alias("salt"),
    )

    prefixes = urls.join(host_hits, ["host", "salt"]).withColumn(
        "length", explode("path_lengths")
    )
    probes = prefixes.withColumn("key", concat("domain", left("path", "length")))
    matches = probes.filter(col("length") <= F.length("path")).join(
        entries.select("key", "verdict"), "key"
    )
    rule = struct(col("key").alias("rule"), "verdict")
    longest_rule = max_by(rule, struct(F.length("key"), F.length("domain")))
    best_rules = matches.groupBy("host", "path").agg(
        longest_rule.alias("found"), first("page_salts").alias("salt")
    )
    return pages.join(
        best_rules.withColumn("salt", explode("salt")), ["host", "path", "salt"], "left"
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(
        coalesce(col("url").cast("string"), lit("")), _HOST_AND_PATH_PATTERN, group
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Match the `url` column of `pages` against `rules`, adding `host`, `path`, `rule` and `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased; the path follows up to `?`
    or `#`. Both are empty if the URL is null or has no `://`. `rules` has the columns host, path and verdict. A rule
    matches its host and all subdomains by path prefix; a null path matches any path. The longest rule takes precedence,
    then the one with the longer host, then 'block'. If no rule matches, `rule` is null and the verdict is `default`.
    A rule with a missing host, a misplaced slash or a verdict other than 'allow' or 'block' raises an error.

    Duplicate pages are preserved, other columns pass through unless overwritten, and empty input gives empty output.
    If the index would exceed `max_index_bytes`, the lookup falls back to joins with the same results.
    """
    entries = materialize(_entries(rules))
    entry_bytes = octet_length("key") + 4 * size("path_lengths") + _ENTRY_OVERHEAD_BYTES
    index_bytes, longest = entries.agg(
        F.sum(entry_bytes), F.max(F.length("key"))
    ).first()
    lookup_fn = _probe_index if (index_bytes or 0) <= max_index_bytes else _join_entries
    annotated = lookup_fn(
        wrap_rows(
            pages, host=ascii_lower(_extract_url_part(1)), path=_extract_url_part(2)
        ),
        entries,
        longest or 0,
    )
    verdict = coalesce("found.verdict", lit(default))
    return unwrap_rows(
        annotated,
        host=col("host"),
        path=col("path"),
        rule=col("found.rule"),
        verdict=verdict,
    )
