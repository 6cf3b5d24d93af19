"""CSV export of a whole table, with a header row, and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Reads map unquoted empty fields to NULL and quoted "" to ''; this sentinel never occurs in data.
_NULL_SENTINEL = "\u0000"


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Overwrite ``path`` with ``df`` as CSV with a header.

    Quotes, commas, newlines, tabs and surrounding spaces survive; NULL is an empty field and ''
    a quoted empty string. ``single_file`` funnels the table through one task, so it is off by
    default.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
    return path


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by :func:`export_csv` with the table's schema."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", _NULL_SENTINEL)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
