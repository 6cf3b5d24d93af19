"""Versioned model datasets: named versions, each a set of files, the newest being the default."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_version(dataset_versions: DataFrame, version: str | None = None) -> str:
    """The named version, checked to exist, or the one with the newest ``created_at``.

    Name order is not age order (v9 sorts after v10), so the latest is found by time.
    """
    if version is None:
        row = dataset_versions.agg(F.max_by("version", "created_at").alias("v")).first()
        if row is None or row["v"] is None:
            raise LookupError("the model dataset has no version")
        return row["v"]
    if dataset_versions.where(F.col("version") == F.lit(version)).limit(1).count() == 0:
        raise LookupError(f"model dataset version {version!r} not found")
    return version


def scan_version(dataset_versions: DataFrame, documents: DataFrame, version: str | None = None) -> DataFrame:
    """The files of ``version`` (default: the latest) with the version's ``created_at``."""
    chosen = resolve_version(dataset_versions, version)
    files = documents.where(F.col("version") == F.lit(chosen)).select("doc_id", "version", "file_name")
    stamp = dataset_versions.where(F.col("version") == F.lit(chosen)).select("version", "created_at")
    return files.join(stamp, "version", "left").select("doc_id", "version", "file_name", "created_at")
