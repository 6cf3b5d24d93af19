"""Histories derived from landed lines: redeliveries, late arrivals and submission versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondage.functions.text import marked_text


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Every ``seq`` landed on two or more lines, with its form, pull and number of copies.

    A partial count per task collapses even a very large group of copies before the shuffle.
    """
    return (
        lines.groupBy("seq")
        .agg(F.count(F.lit(1)).alias("copies"), F.any_value("form_id").alias("form_id"), F.any_value("exported_at").alias("exported_at"))
        .where(F.col("copies") >= 2)
        .select("seq", "form_id", "exported_at", "copies")
    )


def late_lines(lines: DataFrame) -> DataFrame:
    """Live incremental lines modified before midnight of the day before their pull.

    An incremental pull asks for changes since midnight of the previous pull's day, so such a
    line was missed by the pull that should have carried it. Copies of one ``seq`` count once.
    """
    window_start = F.to_timestamp_ntz(F.date_format(F.date_sub(F.to_date("exported_at"), 1), "yyyy-MM-dd"))
    late = lines.where(
        (~F.coalesce(F.col("is_deleted"), F.lit(False)))
        & (F.col("export_mode") == "incremental")
        & (F.col("updated_at") < window_start)
    )
    lag = F.expr("timestampdiff(MICROSECOND, updated_at, exported_at)") / F.lit(3_600_000_000.0)
    return late.select("seq", "form_id", "id", "updated_at", "exported_at").distinct().withColumn("lag_hours", lag)


def submission_versions(lines: DataFrame, compared: list[str], bucket_seqs: int = 1_000_000) -> DataFrame:
    """Each id's distinct states in ``seq`` order, with the interval each was current.

    A line opens a new version when its deleted flag or any ``compared`` column differs from the
    previous line of the id (NULL equal to NULL). Re-landed copies share ``seq`` and every value,
    so a copy equals the line before it and never opens a version.

    No step groups all lines of an id: lines are split into buckets of ``bucket_seqs``
    consecutive ``seq`` values and compared within (id, bucket); the last state of the previous
    non-empty bucket comes from a per-(id, bucket) summary, version numbers add per-bucket
    offsets, and each version meets its successor through a join on (id, version_no). An id
    with a vast number of lines is thus spread over many tasks. States are compared by their SHA-256 digest, so that long
    answers aren't shuffled.
    """
    types = {f.name: f.dataType for f in lines.schema.fields}
    cells = [F.coalesce(marked_text(F.col(f"`{c}`"), types[c]), F.lit("-")) for c in compared]
    state = F.sha2(F.concat_ws("|", F.coalesce(F.col("is_deleted"), F.lit(False)).cast("string"), *cells), 256)
    one = lines.select(
        "id", "seq", "updated_at", "exported_at", "is_deleted", state.alias("_state"),
        F.floor(F.col("seq") / F.lit(bucket_seqs)).cast("long").alias("_b"),
    )
    in_bucket = Window.partitionBy("id", "_b").orderBy("seq")
    one = one.withColumn("_prev_in", F.lag("_state").over(in_bucket))
    across = Window.partitionBy("id").orderBy("_b")
    buckets = (
        one.groupBy("id", "_b")
        .agg(F.max_by("_state", "seq").alias("_last"))
        .withColumn("_prev_bucket", F.lag("_last").over(across))
        .drop("_last")
    )
    one = one.join(buckets, ["id", "_b"])
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_bucket"))
    one = one.withColumn("_new", F.when(prev.isNull(), 1).when(prev.eqNullSafe(F.col("_state")), 0).otherwise(1))
    one = one.withColumn("_run", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    offsets = (
        one.groupBy("id", "_b")
        .agg(F.sum("_new").alias("_k"))
        .withColumn("_off", F.coalesce(F.sum("_k").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .drop("_k")
    )
    firsts = (
        one.where(F.col("_new") == 1)
        .join(offsets, ["id", "_b"])
        .select(
            "id", (F.col("_off") + F.col("_run")).cast("int").alias("version_no"), F.col("seq").alias("first_seq"),
            "updated_at", F.coalesce(F.col("is_deleted"), F.lit(False)).alias("is_deleted"),
            F.col("exported_at").alias("valid_from"),
        )
    )
    successors = firsts.select("id", (F.col("version_no") - 1).alias("version_no"), F.col("valid_from").alias("valid_to"))
    return firsts.join(successors, ["id", "version_no"], "left")
