"""Submission tables as immutable Parquet snapshots.

Parquet has no MERGE or DELETE, and overwriting a path that the same plan reads destroys the input.
So every change writes a complete new snapshot, ``<root>/<table>/snapshot=<n>``, and readers take
the highest snapshot that has a ``_SUCCESS`` marker. Spark's file committer writes that marker
only after all files are in place, so a reader sees the old or the new table, never a mix. One
writer per table is assumed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from sondage.functions.names import check_table_name
from sondage.sources import fs

_SNAPSHOT = re.compile(r"snapshot=(\d+)$")


def _snapshots(spark: SparkSession, table_dir: str, complete_only: bool) -> list[int]:
    found = []
    for name, done in fs.list_dirs(spark, table_dir):
        m = _SNAPSHOT.search(name)
        if m and (done or not complete_only):
            found.append(int(m.group(1)))
    return sorted(found)


class SnapshotTable:
    """A named table under ``root`` whose versions are complete Parquet snapshots."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = check_table_name(name)
        self.dir = f"{root.rstrip('/')}/{self.name}"

    def exists(self) -> bool:
        """True when at least one complete snapshot of exactly this table exists."""
        return bool(_snapshots(self.spark, self.dir, True))

    def latest_path(self) -> str:
        done = _snapshots(self.spark, self.dir, True)
        if not done:
            raise FileNotFoundError(f"table {self.name} not found under {self.dir}")
        return f"{self.dir}/snapshot={done[-1]}"

    def read(self) -> DataFrame:
        """The latest complete snapshot; 'not found' when there is none."""
        return self.spark.read.parquet(self.latest_path())

    def publish(self, df: DataFrame) -> str:
        """Write ``df`` as the next snapshot and return its path.

        The new number is above every existing directory, complete or not, so an interrupted
        write is never reused and never read.
        """
        taken = _snapshots(self.spark, self.dir, False)
        n = (taken[-1] + 1) if taken else 1
        path = f"{self.dir}/snapshot={n}"
        df.write.mode("errorifexists").parquet(path)
        return path


def replace_table(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace a table's rows and schema with ``df``; returns the table read back."""
    table = SnapshotTable(spark, root, name)
    table.publish(df)
    return table.read()


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read all rows of the latest complete snapshot; fails with 'not found' when missing."""
    return SnapshotTable(spark, root, name).read()
