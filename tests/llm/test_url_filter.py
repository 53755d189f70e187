"""Tests comparing URL filtering with brute force, for both the index and the join fallback for large rule sets."""

import re
from random import Random

import pyarrow as pa
import pytest
import xxhash
from pyspark.errors import SparkRuntimeException

from demandlens.llm.url_filter import MAX_INDEX_BYTES, DigestIndex, apply_url_rules
from tests.llm.support import (
    preserves_conflicting_columns,
    lower,
    physical_plan,
    with_conflicting_columns,
)
from tests.support.rows import collect_dicts, make_df, collect_sorted_tuples

RULES_SCHEMA = "host string, path string, verdict string"


def reference_url_verdict(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower(host)
    matching_rules = [
        (
            len(domain + (prefix or "")),
            len(domain),
            verdict,
            lower(domain) + (prefix or ""),
        )
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{lower(domain)}") and path.startswith(prefix or "")
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("max_index_bytes", [MAX_INDEX_BYTES, 0])
def test_longest_matching_rule_takes_precedence(spark, max_index_bytes):
    rng = Random(1)

    def generate_host():
        return ".".join(
            [*rng.choices(["a", "A", "ba", "É"], k=rng.randrange(4)), "example"]
        )

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/X", "/é", "/xy"], k=rng.randrange(4)))

    rules = [
        (generate_host(), generate_path() + "/", rng.choice(["allow", "block"]))
        for _ in range(60)
    ]
    rules += [
        ("a.example", None, "allow"),
        ("a.example", "", "block"),
        ("a.example", None, "allow"),
    ]
    urls = [
        f"https://{generate_host()}{generate_path()}{rng.choice(['', '?q=/x/', '#/x/', '?to=http://a.example'])}"
        for _ in range(900)
    ]
    urls += [
        None,
        None,
        "",
        "a.example/x",
        "://",
        "http://a.example:80/\n",
        f"http://{'a.' * 50_000}example{'/x' * 50_000}",
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, [(url, "old") for url in urls], "url string, verdict string")
    )
    result_rows = collect_dicts(
        apply_url_rules(
            pages_df,
            make_df(spark, rules, RULES_SCHEMA),
            max_index_bytes=max_index_bytes,
        )
    )
    assert len(result_rows) == len(urls) and preserves_conflicting_columns(
        result_rows[0]
    )
    for row in result_rows:
        assert (
            row["host"],
            row["path"],
            row["rule"],
            row["verdict"],
        ) == reference_url_verdict(row["url"], rules)


def test_index_resolves_hash_collisions_by_comparing_keys(tmp_path):
    def digest(key):
        return int.from_bytes(xxhash.xxh64_digest(key, 42), signed=True)

    # Simulate hash collisions by storing different keys under these digests.
    entries = {
        "key": ["impostor", "listed", "lookalike"],
        "digest": [digest("listed")] * 2 + [digest("unlisted")],
    }
    table = pa.table(entries).sort_by("digest")
    with pa.ipc.new_file(tmp_path / "index", table.schema) as writer:
        writer.write(table)
    positions, matches = DigestIndex(str(tmp_path / "index")).find(
        ["unlisted", "listed", "absent"]
    )
    assert (positions.tolist(), matches["key"].to_pylist()) == ([1], ["listed"])


def test_handles_empty_rules_and_pages_without_shuffle(spark):
    pages_df = make_df(spark, [("http://a.example/",)], "url string")
    rules_df = make_df(spark, [], RULES_SCHEMA)
    verdicts_df = apply_url_rules(pages_df, rules_df, default="block")
    assert collect_sorted_tuples(verdicts_df, "rule", "verdict") == [
        (None, "block")
    ] and "Exchange" not in physical_plan(verdicts_df)
    assert collect_sorted_tuples(apply_url_rules(pages_df.limit(0), rules_df)) == []


@pytest.mark.parametrize(
    "rule",
    [
        (None, "/", "block"),
        ("a/b", "/", "block"),
        ("a", "x", "block"),
        ("a", "/", "deny"),
    ],
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(SparkRuntimeException, match="Malformed URL rule"):
        apply_url_rules(
            make_df(spark, [], "url string"), make_df(spark, [rule], RULES_SCHEMA)
        )
