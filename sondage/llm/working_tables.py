"""Intermediate tables, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sondage.sources.tables import run_dir


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return it as read back.

    Cuts the plan and outlives lost executors, as every executor sees the folder.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
