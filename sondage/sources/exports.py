"""Landed submission exports.

The form server's CSV exports land as files under a root folder, one folder level per landing
attribute: ``form_id=<id>/is_deleted=<bool>/export_mode=<full|incremental>/exported_at=<time>``.
Each file has a header row whose first column, ``seq``, is the landing order the lander stamped
on every line. Files of different form versions have different header layouts.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LANDING_FIELDS = StructType(
    [
        StructField("form_id", LongType()),
        StructField("is_deleted", BooleanType()),
        StructField("export_mode", StringType()),
        StructField("exported_at", TimestampNTZType()),
    ]
)
LANDING_COLUMNS = ["seq"] + LANDING_FIELDS.fieldNames()
FIRST_COLUMN = "seq"
_NULL_SENTINEL = "\u0000"
_RECORD = "_record"


def _reader(spark: SparkSession, columns: list[str], mode: str) -> DataFrameReader:
    """Reads export files with the given text columns. Lines are always parsed in full, so a line
    of another width is noticed whatever columns are used."""
    schema = StructType([StructField(c, StringType()) for c in columns] + list(LANDING_FIELDS.fields))
    return spark.read.schema(schema).options(
        multiLine=True, escape='"', nullValue=_NULL_SENTINEL, mode=mode, columnPruning=False
    )


def header_layouts(spark: SparkSession, landing_root: str) -> list[tuple[list[str], list[str]]]:
    """The distinct header layouts among the landed files, each with the files that have it."""
    records = (
        _reader(spark, [FIRST_COLUMN, _RECORD], "PERMISSIVE")
        .options(header=False, columnNameOfCorruptRecord=_RECORD)
        .csv(landing_root)
        .select(FIRST_COLUMN, _RECORD, F.col("_metadata.file_path").alias("file"))
        .where(F.col(FIRST_COLUMN) == FIRST_COLUMN)
    )
    layouts = []
    for r in records.groupBy(F.coalesce(_RECORD, FIRST_COLUMN).alias("header")).agg(F.collect_set("file").alias("files")).collect():
        names = next(csv.reader([r["header"]]))
        if len(set(names)) != len(names) or "" in names:
            raise ValueError(f"an export header repeats or omits column names: {names}")
        layouts.append((names, [unquote(f) for f in r["files"]]))  # Spark gives file names as URLs
    return layouts


def _merged_order(layouts: list[list[str]]) -> list[str]:
    """One column order consistent with every layout's own order (ties: first seen first)."""
    first_seen: dict[str, int] = {}
    after: dict[str, set[str]] = {}
    for names in sorted(layouts, key=len, reverse=True):
        for i, name in enumerate(names):
            first_seen.setdefault(name, len(first_seen))
            after.setdefault(name, set())
            if i:
                after[name].add(names[i - 1])
    order: list[str] = []
    pending = sorted(first_seen, key=first_seen.get)
    while pending:
        ready = [n for n in pending if after[n] <= set(order)] or pending[:1]
        order.append(ready[0])
        pending.remove(ready[0])
    return order


def scan_submissions(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every landed line, re-landed copies included, every export value as its exact text.

    Files are read once per header layout and lined up by column name; a column missing from a
    file is NULL for its lines. A line with fewer or more values than its file's header fails the
    job. Only the layouts and their file names reach the driver.
    """
    layouts = header_layouts(spark, landing_root)
    if not layouts:
        raise FileNotFoundError(f"no landed export file with a header under {landing_root}")
    parts = [
        _reader(spark, names, "FAILFAST").options(header=True, enforceSchema=False, basePath=landing_root).csv(files)
        for names, files in layouts
    ]
    lines = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    answers = [c for c in _merged_order([names for names, _ in layouts]) if c != FIRST_COLUMN]
    return lines.select(F.col(FIRST_COLUMN).cast("long"), *LANDING_FIELDS.fieldNames(), *[F.col(f"`{c}`") for c in answers])
