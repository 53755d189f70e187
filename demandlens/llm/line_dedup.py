"""Remove boilerplate lines that occur in many documents, using only built-in Spark functions.

The index is organized like an LSM tree: each run is a sorted table of line hashes and their document counts. A new
batch is anti-joined (sort-merge) against the lines already marked frequent in existing runs, and the remainder is
written as a level-0 run. When a level is full, its runs are compacted into a single run at the next level.
"""

import re
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from demandlens.functions.binding import let
from demandlens.llm.tables import join_skewed, workspace
from demandlens.llm.text import (
    WHITE_SPACE,
    ascii_lower,
    doc_id,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from demandlens.operators.joins import broadcast_if_small
from demandlens.scratch import materialize, get_checkpoint_dir
from demandlens.sources.files import Location

# Lines are keyed by two 64-bit hashes because a single hash would collide on a very large corpus.
_LINE_KEY = ["high", "low"]
_RUN_SCHEMA = "high long, low long, documents long"


def _text_hash() -> Column:
    return xxhash64(text_or_empty())


def _remove_lines(
    docs: DataFrame, dropped_lines: DataFrame, with_counts: bool
) -> DataFrame:
    rows = wrap_rows(docs, id=doc_id(), hash=_text_hash())
    join_condition = col("id").eqNullSafe(col("doc_id")) & (
        col("hash") == col("text_hash")
    )
    text = coalesce(col("row.text"), lit(""))
    dropped_indices = col("dropped")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), dropped_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    count_columns = {
        "n_lines": size(split(text, "\n")).cast("long"),
        "n_dropped": coalesce(array_size(dropped_indices), lit(0)).cast("long"),
    }
    return unwrap_rows(
        rows.join(broadcast_if_small(dropped_lines), join_condition, "left"),
        text=when(dropped_indices.isNull(), text).otherwise(
            let(split(text, "\n"), join_remaining_lines)
        ),
        **(count_columns if with_counts else {}),
    )


class IndexRun(NamedTuple):
    batches: range
    path: str


class LineIndex:
    """Incremental index of document counts per line, stored in `folder`. Concurrent writers are not supported.

    A line's key is the line with surrounding whitespace trimmed and ASCII letters lowercased. A key is frequent if it
    has at least `min_length` characters and occurs in at least `min_documents` documents. Use the same settings for
    the lifetime of a folder. Each run is named after its batch range and becomes visible only once fully written, so
    an interrupted job is safe to retry. Runs superseded by compaction are no longer read and may be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        min_length: int = 1,
        fanout: int = 4,
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark = spark
        self.folder = Location(spark, folder)
        self.min_documents = min_documents
        self.min_length = min_length
        self.fanout = fanout

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first. A run at level k covers `fanout` ** k batches."""
        matches = (
            re.fullmatch(r"(run-(\d+)-(\d+)-\w+)\.complete", name)
            for name in self.folder.names()
        )
        committed_runs = (
            IndexRun(range(int(m[2]), int(m[3])), f"{self.folder.path}/{m[1]}")
            for m in matches
            if m
        )
        active_runs: list[IndexRun] = []
        for run in sorted(
            committed_runs, key=lambda run: (run.batches.start, -run.batches.stop)
        ):
            if not active_runs or run.batches.start == active_runs[-1].batches.stop:
                active_runs.append(run)
        return active_runs

    def lines(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, text_hash, line, high, low) for each line whose key has at least `min_length` characters."""
        texts = docs.select(
            doc_id(),
            _text_hash().alias("text_hash"),
            split(text_or_empty(), "\n").alias("lines"),
        )
        lines = texts.select(
            "doc_id", "text_hash", posexplode("lines").alias("line", "key")
        )
        trimmed = lines.withColumn("key", btrim("key", lit(WHITE_SPACE)))
        keys = trimmed.filter(
            length(substring("key", 1, self.min_length)) == self.min_length
        )
        keys = keys.withColumn("key", ascii_lower(col("key")))
        return keys.withColumns(
            {"high": xxhash64("key"), "low": xxhash64(lit(1), "key")}
        ).drop("key")

    def add(self, lines: DataFrame, batch: int) -> None:
        """Index the `lines` of new documents. Batches are numbered from 0, and an already indexed batch is ignored."""
        runs = self.runs()
        next_batch = runs[-1].batches.stop if runs else 0
        if batch > next_batch:
            raise ValueError(f"Batch {next_batch} must be added before batch {batch}")
        if batch == next_batch:
            line_doc_pairs = lines.select(*_LINE_KEY, "doc_id", "text_hash").distinct()
            counts = line_doc_pairs.groupBy(*_LINE_KEY).agg(
                count("*").alias("documents")
            )
            already_frequent = self._read(runs).filter(
                col("documents") >= self.min_documents
            )
            # Referencing the count stops Spark from pushing the join below the aggregation, where hot keys cause skew.
            join_condition = [
                *(counts[name] == already_frequent[name] for name in _LINE_KEY),
                counts["documents"] > 0,
            ]
            self._write(
                counts.join(
                    already_frequent.hint("merge"), join_condition, "left_anti"
                ),
                batch,
                batch + 1,
            )
        self._compact()

    def frequent(self) -> DataFrame:
        """Return the hashes of frequent keys. `documents` is a lower bound because counting stops at the threshold."""
        return self._merged(self.runs()).filter(col("documents") >= self.min_documents)

    def clean(
        self, docs: DataFrame, lines: DataFrame, with_counts: bool = True
    ) -> DataFrame:
        """Remove the currently frequent `lines` from `docs`. See `drop_frequent_lines` for the output format."""
        with workspace(self.spark) as store:
            frequent_lines = join_skewed(
                lines, store(self.frequent()), _LINE_KEY, "documents"
            )
            dropped_lines = frequent_lines.groupBy("doc_id", "text_hash").agg(
                collect_set("line").alias("dropped")
            )
            return _remove_lines(docs, materialize(dropped_lines), with_counts)

    def _compact(self) -> None:
        while len(latest_runs := self.runs()[-self.fanout :]) == self.fanout:
            first_range = latest_runs[0].batches
            last_range = latest_runs[-1].batches
            if len(first_range) != len(last_range):
                break
            self._write(self._merged(latest_runs), first_range.start, last_range.stop)

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        counts = self._read(runs)
        return (
            counts
            if len(runs) == 1
            else counts.groupBy(*_LINE_KEY).agg(F.sum("documents").alias("documents"))
        )

    def _read(self, runs: list[IndexRun]) -> DataFrame:
        return self.spark.read.schema(_RUN_SCHEMA).parquet(*(run.path for run in runs))

    def _write(self, counts: DataFrame, start: int, stop: int) -> None:
        run_name = f"run-{start}-{stop}-{uuid4().hex}"
        counts.sortWithinPartitions(*_LINE_KEY).write.parquet(
            (self.folder / run_name).path
        )
        (self.folder / f"{run_name}.complete").write_text("")


def drop_frequent_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    batches: int = 4,
    with_counts: bool = True,
) -> DataFrame:
    """Remove every line whose key is frequent across `docs` (see `LineIndex`).

    Documents are added to a temporary index in `batches` batches; the batch count does not affect the result. All rows
    and columns are preserved: `text` holds the remaining lines, and `with_counts` adds `n_lines` and `n_dropped`.

    Null or empty text is treated as one empty line. Rows with the same doc_id and text count as one document and are
    cleaned identically; a null doc_id is treated as a regular ID. Long texts are not truncated, the count columns
    overwrite existing columns of the same name, and empty input returns no rows.
    """
    spark = docs.sparkSession
    with workspace(spark) as store, Location(
        spark, get_checkpoint_dir(spark)
    ).temporary_folder("lines") as folder:
        index = LineIndex(spark, folder.path, min_documents, min_length)
        lines = store(index.lines(docs))
        for batch in range(batches):
            index.add(
                lines.filter(
                    pmod(F.hash("doc_id", "text_hash"), lit(batches)) == batch
                ),
                batch,
            )
        return index.clean(docs, lines, with_counts)
