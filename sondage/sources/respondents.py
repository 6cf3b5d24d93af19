"""The respondent ("segmentation") dataset: one interview per row, a column per model variable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sondage.sources import fs


def scan_segmentation(spark: SparkSession, path: str) -> DataFrame:
    """Read every Parquet data file of the dataset at ``path``; fails when there is none."""
    if not fs.list_files(spark, path, ".parquet") and not (
        path.endswith(".parquet") and fs.exists(spark, path)
    ):
        raise FileNotFoundError(f"no respondent data file at {path}")
    return spark.read.parquet(path)
