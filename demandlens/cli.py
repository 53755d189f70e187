"""Command-line interface with one subcommand per job, for use with a scheduler or spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from demandlens.feeds import FEED_NAMES, Feed, get_builtin_feed
from demandlens.operators.dictionary import Dictionary
from demandlens.operators.upsert import RunMetadata
from demandlens.plans import backups, marts, models
from demandlens.plans.daily import daily_run
from demandlens.plans.ingest import ingest
from demandlens.plans.loading import apply_loads, import_history
from demandlens.plans.onboarding import register_sources
from demandlens.plans.reconciliation import reconcile
from demandlens.queries.catalog import all_queries
from demandlens.session import build_session
from demandlens.sources.dataset import Dataset
from demandlens.sources.keywords import read_keywords_csv, starter_keywords
from demandlens.sources.landing import LandingZone
from demandlens.sources.live import HttpEndpoint, JobBoardClient
from demandlens.sources.registry import read_registry_csv
from demandlens.sources.warehouse import Warehouse
from demandlens.streaming.demand import demand_stream
from demandlens.streaming.ingest import ingest_stream
from demandlens.streaming.postings import listing_spells_stream, new_postings_stream
from demandlens.streaming.volume import load_volume_stream

Arguments = argparse.Namespace

MAX_DISPLAY_ROWS = 50


def _parse_feed(name: str) -> Feed:
    if name not in FEED_NAMES:
        raise argparse.ArgumentTypeError(f"choose one of {', '.join(FEED_NAMES)}")
    return get_builtin_feed(name)


def _resolve_feed(args: Arguments) -> Feed:
    return args.feed.named(args.source) if args.source else args.feed


def _parse_date_range(text: str) -> list[date]:
    start_text, _, end_text = text.partition("..")
    start = date.fromisoformat(start_text)
    end = date.fromisoformat(end_text or start_text)
    if end < start:
        raise argparse.ArgumentTypeError("the range ends before it starts")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def _load_keywords(warehouse: Warehouse, csv_path: str | None = None) -> DataFrame:
    """Load keywords from `csv_path` if given, otherwise from the warehouse, falling back to the starter keywords."""
    if csv_path:
        return read_keywords_csv(warehouse.spark, csv_path)
    published = models.read_published_keywords(warehouse)
    return starter_keywords(warehouse.spark) if published is None else published


def _read_encryption_key(args: Arguments) -> bytes:
    return bytes.fromhex(args.key_file.read_text())


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)


def _cmd_fetch(spark: SparkSession, args: Arguments) -> None:
    """Fetch a job board's current postings into the landing zone."""
    run_metadata = RunMetadata()
    run_df = spark.createDataFrame(
        [(run_metadata.run_id, run_metadata.received_at.date())],
        "run_id string, snapshot_date date",
    )
    client = JobBoardClient(HttpEndpoint(args.url))
    responses = (
        client.fetch_pages(run_df)
        if args.feed.paginated
        else client.fetch_arrays(run_df)
    )
    LandingZone(spark, args.landing).land(_resolve_feed(args), responses)


def _cmd_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest one feed's responses from the landing zone into its history."""
    ingest(
        Warehouse(spark, args.warehouse),
        LandingZone(spark, args.landing),
        _resolve_feed(args),
        args.days,
        args.limit,
    )


def _cmd_daily(spark: SparkSession, args: Arguments) -> None:
    """Ingest all feeds, update and validate the models, and write the report."""
    warehouse = Warehouse(spark, args.warehouse)
    daily_run(
        warehouse,
        LandingZone(spark, args.landing),
        _load_keywords(warehouse, args.keywords),
        args.days,
    )


def _cmd_import_history(spark: SparkSession, args: Arguments) -> None:
    """Import a dataset's snapshot tables into a new warehouse."""
    import_history(
        Warehouse(spark, args.warehouse), Dataset(spark, args.data).history()
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Apply a dataset's load batches and backfill the affected days of the demand table, if it exists."""
    warehouse = Warehouse(spark, args.warehouse)
    loads = Dataset(spark, args.data).loads()
    if warehouse.demand().is_built():
        _write_or_show(
            models.backfill(warehouse, loads, Dictionary(_load_keywords(warehouse))),
            args.output,
        )
    else:
        apply_loads(warehouse, loads)


def _cmd_register(spark: SparkSession, args: Arguments) -> None:
    """Store the source registry and create a history table for each new source."""
    register_sources(
        Warehouse(spark, args.warehouse), read_registry_csv(spark, args.registry)
    )


def _cmd_reconcile(spark: SparkSession, args: Arguments) -> None:
    """List the postings that differ between a feed's history and its responses in the landing zone."""
    feed = _resolve_feed(args)
    responses = LandingZone(spark, args.landing).read(feed, args.days)
    snapshots = Warehouse(spark, args.warehouse).snapshots(feed).read(args.days)
    _write_or_show(
        reconcile(responses, snapshots, feed).filter("status != 'same'"), args.output
    )


def _cmd_delete_day(spark: SparkSession, args: Arguments) -> None:
    """Delete one day from a feed's history and from all downstream tables."""
    warehouse = Warehouse(spark, args.warehouse)
    marts.delete_day(
        warehouse, _resolve_feed(args), args.day, Dictionary(_load_keywords(warehouse))
    )


def _cmd_build(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the models from the full history and validate them."""
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(
        models.build_models(
            warehouse, warehouse.history(), _load_keywords(warehouse, args.keywords)
        ),
        args.output,
    )


def _cmd_marts(spark: SparkSession, args: Arguments) -> None:
    """Update the staged history, the dimensions, the alert log and the daily sketches."""
    warehouse = Warehouse(spark, args.warehouse)
    marts.update_marts(warehouse, Dictionary(_load_keywords(warehouse)), args.days)


def _cmd_star(spark: SparkSession, args: Arguments) -> None:
    """Build the star schema, or update it incrementally for added, reloaded or deleted days."""
    warehouse = Warehouse(spark, args.warehouse)
    marts.update_star(
        warehouse, warehouse.history(), Dictionary(_load_keywords(warehouse)), args.days
    )


def _cmd_report(spark: SparkSession, args: Arguments) -> None:
    """Show the report for the latest day, or one of its sections."""
    report = models.latest_report(Warehouse(spark, args.warehouse))
    _write_or_show(
        report.sections()[args.section] if args.section else report.combined(),
        args.output,
    )


def _cmd_sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL over history, keywords, job_categories, tech_demand and each <feed>_staging."""
    warehouse = Warehouse(spark, args.warehouse)
    history = warehouse.history()
    tables = {
        "history": history,
        "keywords": _load_keywords(warehouse),
        "tech_demand": warehouse.demand().read(),
    }
    models.register_models(
        {**tables, **models.build_view_models(history, warehouse.feeds())}
    )
    _write_or_show(spark.sql(args.statement), args.output)


def _cmd_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a dataset or a warehouse."""
    _write_or_show(all_queries()[args.name](spark, args.data), args.output)


def _cmd_stream_feed(spark: SparkSession, args: Arguments) -> None:
    """Incrementally ingest one feed's responses that have landed since the last run."""
    responses = LandingZone(spark, args.landing).stream(
        _resolve_feed(args), args.batch_bytes
    )
    ingest_stream(
        Warehouse(spark, args.warehouse), _resolve_feed(args), responses, args.interval
    )


def _cmd_stream_table(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a table from the files added to a dataset since the last run."""
    warehouse = Warehouse(spark, args.warehouse)
    dataset = Dataset(spark, args.data, streaming=True)
    interval = args.interval
    if args.table == "tech_demand":
        demand_stream(
            warehouse, dataset.loads(), Dictionary(_load_keywords(warehouse)), interval
        )
    elif args.table == "new_postings":
        new_postings_stream(warehouse, dataset.loads(), warehouse.history, interval)
    elif args.table == "listing_spells":
        listing_spells_stream(warehouse, dataset.history(), interval=interval)
    else:
        load_volume_stream(warehouse, dataset.loads(), interval)


def _cmd_backup(spark: SparkSession, args: Arguments) -> None:
    """Write an encrypted backup of the history and verify it."""
    backups.back_up_history(
        Warehouse(spark, args.warehouse).history(),
        args.backup,
        _read_encryption_key(args),
    )


def _cmd_restore(spark: SparkSession, args: Arguments) -> None:
    """Restore a backup into a new warehouse."""
    backups.restore_history(
        Warehouse(spark, args.warehouse), args.backup, _read_encryption_key(args)
    )


_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--landing": {"required": True, "help": "folder of the landed answers"},
    "--data": {"required": True, "help": "folder of <table>.parquet inputs"},
    "--backup": {"required": True, "help": "folder of the backup"},
    "--key-file": {
        "required": True,
        "type": Path,
        "help": "local file with the AES key in hexadecimal",
    },
    "--feed": {"required": True, "type": _parse_feed, "metavar": "|".join(FEED_NAMES)},
    "--source": {
        "help": "a further source in the format of --feed, with a history of its own"
    },
    "--registry": {
        "required": True,
        "help": "the sources and their attribution terms as a CSV file",
    },
    "--url": {"required": True, "help": "address of the board's API"},
    "--day": {"required": True, "type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "--days": {
        "type": _parse_date_range,
        "metavar": "FIRST[..LAST]",
        "help": "only these days; all by default",
    },
    "--limit": {"type": int, "help": "trial load: records to take from each array"},
    "--keywords": {"help": "dictionary as a CSV file; by default the one last used"},
    "--output": {
        "help": "new folder for the whole result as Parquet; by default its first rows are shown"
    },
    "--section": {"choices": ["kpi", "top", "group", "coverage"]},
    "--interval": {
        "help": "keep polling, for example '5 minutes'; by default stop once caught up"
    },
    "--batch-bytes": {
        "type": int,
        "help": "work a backlog off in batches of about this size",
    },
    "statement": {},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "table": {
        "choices": ["tech_demand", "new_postings", "listing_spells", "load_volume"]
    },
}

_COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], None], list[str]]] = {
    "fetch": (_cmd_fetch, ["--feed", "--source", "--url", "--landing"]),
    "ingest": (
        _cmd_ingest,
        ["--feed", "--source", "--landing", "--warehouse", "--days", "--limit"],
    ),
    "daily": (_cmd_daily, ["--landing", "--warehouse", "--days", "--keywords"]),
    "import-history": (_cmd_import_history, ["--data", "--warehouse"]),
    "load": (_load, ["--data", "--warehouse", "--output"]),
    "register": (_cmd_register, ["--registry", "--warehouse"]),
    "reconcile": (
        _cmd_reconcile,
        ["--feed", "--source", "--landing", "--warehouse", "--days", "--output"],
    ),
    "delete-day": (_cmd_delete_day, ["--feed", "--source", "--day", "--warehouse"]),
    "build": (_cmd_build, ["--warehouse", "--keywords", "--output"]),
    "marts": (_cmd_marts, ["--warehouse", "--days"]),
    "star": (_cmd_star, ["--warehouse", "--days"]),
    "report": (_cmd_report, ["--warehouse", "--section", "--output"]),
    "sql": (_cmd_sql, ["statement", "--warehouse", "--output"]),
    "query": (_cmd_query, ["name", "--data", "--output"]),
    "stream-feed": (
        _cmd_stream_feed,
        [
            "--feed",
            "--source",
            "--landing",
            "--warehouse",
            "--interval",
            "--batch-bytes",
        ],
    ),
    "stream-table": (
        _cmd_stream_table,
        ["table", "--data", "--warehouse", "--interval"],
    ),
    "backup": (_cmd_backup, ["--warehouse", "--backup", "--key-file"]),
    "restore": (_cmd_restore, ["--warehouse", "--backup", "--key-file"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="demandlens", description="Job-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    args.job(SparkSession.getActiveSession() or build_session(), args)
