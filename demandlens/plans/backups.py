"""Back up and restore the history, the only table that cannot be rebuilt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, octet_length

from demandlens.plans.loading import import_history
from demandlens.schemas import SNAPSHOT_COLUMNS
from demandlens.sources.backup import read_backup, verify_restore, write_backup
from demandlens.sources.warehouse import Warehouse


def back_up_history(history: DataFrame, path: str, encryption_key: bytes) -> None:
    """Write an encrypted backup and verify that it decrypts to exactly the rows of `history`."""
    write_backup(history, path, encryption_key)
    verify_restore(history, read_backup(history.sparkSession, path, encryption_key))


def restore_history(warehouse: Warehouse, path: str, encryption_key: bytes) -> None:
    """Populate a new warehouse from a backup alone and verify that its snapshots match the backup exactly."""
    backup = read_backup(warehouse.spark, path, encryption_key)
    columns = ["feed", *SNAPSHOT_COLUMNS]
    import_history(warehouse, backup)
    verify_restore(backup.select(*columns), warehouse.history().select(*columns))


def run_restore_drill(
    history: DataFrame, path: str, encryption_key: bytes, target: Warehouse
) -> DataFrame:
    """Back up `history`, restore it to a table in `target`, verify that all columns match and return that table."""
    write_backup(history, path, encryption_key)
    restored = target.publish(
        "restored_history", read_backup(target.spark, path, encryption_key)
    )
    verify_restore(history, restored)
    return restored


def describe_history(history: DataFrame) -> DataFrame:
    """Return the row count, null run ID count, payload size in bytes and latest load time per feed and day."""
    return history.groupBy("feed", "snapshot_date").agg(
        count("*").alias("row_count"),
        count_if(isnull("run_id")).alias("null_run_ids"),
        F.sum(octet_length("payload")).alias("payload_bytes"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
