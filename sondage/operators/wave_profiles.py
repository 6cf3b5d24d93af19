"""Profiles of variables kept wave by wave, so that a new survey wave needs no second look at earlier ones.

A profile has exact counts and ranges, and HyperLogLog registers of the values: each distinct value falls into a register, which keeps the longest
run of leading zeros among its hashes. Registers are merged by their maximum, so the order in which waves come changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sondage.functions.sqltext import ident
from sondage.functions.text import value_text
from sondage.sources.snapshots import SnapshotTable

REGISTERS = 1 << 14  # standard error 0.8 per cent


def profile_waves(respondents: DataFrame, variables: list[str]) -> DataFrame:
    """One row per wave and variable: rows, empty ones, numeric range and ``registers`` of the distinct values."""
    cells = []
    for name in variables:
        kind, column = respondents.schema[name].dataType, F.col(ident(name))
        number = F.nanvl(column.cast("double"), F.lit(None)) if isinstance(kind, NumericType) else F.lit(None).cast("double")
        cells.append(F.struct(F.lit(name).alias("variable"), value_text(column, kind).alias("value"), number.alias("number")))
    hashed = respondents.select("wave", F.inline(F.array(*cells))).withColumn("hash", F.when(F.col("value").isNotNull(), F.xxhash64("value")))
    rank = F.expr("51 - length(bin(shiftrightunsigned(hash, 14))) + if(shiftrightunsigned(hash, 14) = 0, 1, 0)")
    slots = hashed.groupBy("wave", "variable", F.pmod("hash", F.lit(REGISTERS)).cast("int").alias("register")).agg(
        F.count("*").alias("n"), F.min("number").alias("low"), F.max("number").alias("high"), F.max(rank).cast("int").alias("rank"),
    )  # empty cells have no register
    return slots.groupBy("wave", "variable").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("register").isNull(), F.col("n"))), F.lit(0)).alias("n_null"), F.min("low").alias("min_value"),
        F.max("high").alias("max_value"), F.collect_list(F.when(F.col("register").isNotNull(), F.struct("register", "rank"))).alias("registers"),
    )


def store_profiles(table: SnapshotTable, delivered: DataFrame, variables: list[str]) -> None:
    """Add the profiles of the waves in ``delivered`` to the table; a wave that it has already is replaced."""
    profiles = profile_waves(delivered, variables)
    if table.exists():
        known = table.read()
        waves = delivered.select("wave").distinct()
        profiles = known.join(waves, "wave", "left_anti").unionByName(profiles)
    table.publish(profiles)


def running_profiles(profiles: DataFrame) -> DataFrame:
    """For each stored wave and variable, the profile of that wave and all earlier ones together."""
    upto = profiles.select(F.col("wave").alias("last"), "variable").join(profiles, "variable").where("wave <= last")  # as many rows as pairs of waves
    counts = upto.groupBy("last", "variable").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
    )
    merged = upto.select("last", "variable", F.inline("registers")).groupBy("last", "variable", "register").agg(F.max("rank").alias("rank"))
    sums = merged.groupBy("last", "variable").agg((REGISTERS - F.count("*")).alias("free"), F.sum(F.expr("pow(2D, -rank)")).alias("part"))
    estimate = F.expr(f"{0.7213 / (1 + 1.079 / REGISTERS) * REGISTERS**2} / (free + part)")
    few = (estimate <= 2.5 * REGISTERS) & (F.col("free") > 0)
    distinct = sums.select("last", "variable", F.round(F.when(few, REGISTERS * F.log(REGISTERS / F.greatest("free", F.lit(1)))).otherwise(estimate)).cast("long").alias("n_distinct_approx"))
    return counts.join(distinct, ["last", "variable"], "left").fillna(0, ["n_distinct_approx"]).withColumnRenamed("last", "wave").select(
        "wave", "variable", "n_rows", "n_null", "min_value", "max_value", "n_distinct_approx"
    )
