"""Small file-system queries through Spark's own Hadoop file system layer.

Used for metadata only (existence, listings, a file's header line), never for rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, has a _SUCCESS marker) for every sub-directory of ``path``."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            out.append((status.getPath().getName(), bool(fs.exists(marker))))
    return out


def list_files(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """Every file under ``path`` (recursively) ending with ``suffix``, hidden folders skipped."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    it = fs.listFiles(hpath, True)
    out = []
    while it.hasNext():
        p = it.next().getPath()
        s = p.toString()
        rel = s[len(hpath.toString()):] if s.startswith(hpath.toString()) else s
        if any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            continue
        if s.endswith(suffix):
            out.append(s)
    return sorted(out)
