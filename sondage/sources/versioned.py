"""Run outputs stored under a tool version and a run time, keeping every earlier run.

Each run is its own folder ``version=<v>/run=<yyyy-MM-dd_HH-mm-ss>``. A completed run (one with
Spark's ``_SUCCESS`` marker) is never overwritten; a run that was interrupted before its marker
was written may be written again, and readers skip it until then.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sondage.sources import fs

RUN_FORMAT = "%Y-%m-%d_%H-%M-%S"


def run_label(run_ts: dt.datetime) -> str:
    """The run time as yyyy-MM-dd_HH-mm-ss."""
    return run_ts.strftime(RUN_FORMAT)


def write_versioned(spark: SparkSession, df: DataFrame, root: str, version: str, run_ts: dt.datetime) -> str:
    """Write ``df`` as run ``run_ts`` of ``version``; a completed run of that name is an error."""
    run = run_label(run_ts)
    target = f"{root.rstrip('/')}/version={version}/run={run}"
    if fs.exists(spark, f"{target}/_SUCCESS"):
        raise FileExistsError(f"run {run} of version {version} already exists at {target}")
    df.write.mode("overwrite").parquet(target)
    return target


def read_versioned(spark: SparkSession, root: str, data_schema: StructType) -> DataFrame:
    """Every completed run of every version, with ``version`` and ``run`` as text columns first."""
    parts = []
    for vdir, _ in fs.list_dirs(spark, root):
        if not vdir.startswith("version="):
            continue
        for rdir, done in fs.list_dirs(spark, f"{root.rstrip('/')}/{vdir}"):
            if rdir.startswith("run=") and done:
                path = f"{root.rstrip('/')}/{vdir}/{rdir}"
                parts.append(
                    spark.read.schema(data_schema).parquet(path).select(
                        F.lit(vdir[len("version="):]).alias("version"), F.lit(rdir[len("run="):]).alias("run"), "*"
                    )
                )
    if not parts:
        raise FileNotFoundError(f"no completed run under {root}")
    return reduce(lambda a, b: a.unionByName(b), parts)
