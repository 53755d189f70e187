"""CSV I/O for the manually maintained source registry."""

from pyspark.sql import DataFrame, SparkSession

from demandlens import schemas
from demandlens.sources.csv_files import read_csv, write_csv


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry CSV with the header source,name,homepage,attribution_required."""
    return read_csv(spark, path, schemas.REGISTRY_SCHEMA)


def write_registry_csv(registry: DataFrame, path: str) -> None:
    """Export a registry as CSV for editing. The output directory must not already exist."""
    write_csv(registry, path, schemas.REGISTRY_SCHEMA)
