"""CSV I/O with headers for small, manually maintained tables. Preserves spaces, quotes, newlines and empty strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV with the given schema, failing on a mismatched header or a malformed record."""
    # With a non-empty null marker, an empty field is read as null and a quoted one ("") as an empty string.
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue="\0")
    return reader.csv(str(path), multiLine=True, enforceSchema=False, mode="FAILFAST")


def write_csv(df: DataFrame, path: str, schema: str) -> None:
    df.select(*StructType.fromDDL(schema).names).write.options(**_CSV_OPTIONS).csv(
        str(path)
    )
