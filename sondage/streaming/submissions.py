"""Streaming sync of a form's submission table, its live typing and live segment counts.

Landed export lines are read as a file stream and cleaned with the same stateless projection as
in batch. Each micro-batch keeps, per id, its highest-``seq`` line (deleted lines included, as
tombstones) and commits that as its own folder ``lines/batch=<number>-<checkpoint>-<epoch>`` under the state root;
Spark's committer writes ``_SUCCESS`` last, so a batch is visible whole or not at all, and a
replayed epoch rewrites the same folder with the same rows. Readers take the highest ``seq`` per
id over all committed batches and hide tombstones, so the table depends neither on arrival
order, batch boundaries, restarts nor replays, and no line is dropped for lateness (there is no
watermark).

When a model is given, rows are typed as they arrive (typing is stateless per row) and counts
per (stratum, segment) are maintained per batch: only the batch's ids are looked up in the
earlier state (a semi join on the batch's ids, which the optimizer broadcasts when
the batch is small), their old group is retracted and
the new one added to the previous counts, committed as ``counts/epoch=<epoch>``.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sondage.operators import cleaning, scoring, sync
from sondage.operators.cleaning import FormField, submission_columns
from sondage.operators.models import Model
from sondage.sources import fs

_BATCH = re.compile(r"^batch=(\d+)-(.+-\d+)$")
EPOCH = re.compile(r"^epoch=(\d+)$")
_UPTO = re.compile(r"^upto=(\d+)$")
GROUP = ["stratum", "segment"]


@dataclass
class StreamTyping:
    """What live typing needs: the model and the multi-select choices to expand."""

    model: Model
    choices: dict[str, list[str]]


def committed(spark: SparkSession, root: str, pattern: re.Pattern, before: int | None = None) -> list[tuple[int, str]]:
    out = []
    for name, done in fs.list_dirs(spark, root):
        m = pattern.match(name)
        if m and done and (before is None or int(m.group(1)) < before):
            out.append((int(m.group(1)), f"{root.rstrip('/')}/{name}"))
    return sorted(out)


def batch_folder(spark: SparkSession, state_root: str, checkpoint: str, epoch: int) -> tuple[int, str]:
    """Number and folder under which the state keeps a checkpoint's micro-batch.

    Every checkpoint counts its micro-batches from 0, so a folder is named by checkpoint and count. Its number is above all that
    the state had when the micro-batch first came, so that it is read beside them and folded after them. A replay finds its folder again. The checkpoint is
    known by the id that Spark gives it, even if its folder was used before.
    """
    checkpoint_id = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
    used = [-1]
    for folder, pattern in (("lines", _BATCH), ("compacted", _UPTO), ("counts", EPOCH)):
        for name, _ in fs.list_dirs(spark, f"{state_root}/{folder}"):
            if m := pattern.match(name):
                if folder == "lines" and m.group(2) == f"{checkpoint_id}-{epoch}":
                    return int(m.group(1)), f"{state_root}/lines/{name}"
                used.append(int(m.group(1)))
    number = max(used) + 1
    return number, f"{state_root}/lines/batch={number}-{checkpoint_id}-{epoch}"


def state_lines(spark: SparkSession, state_root: str, before: int | None = None) -> DataFrame | None:
    """Committed rows (tombstones included): the newest compaction plus later batches,
    optionally only up to epochs below ``before``."""
    bases = committed(spark, f"{state_root}/compacted", _UPTO, None if before is None else before)
    upto = bases[-1][0] if bases else -1
    paths = [p for e, p in committed(spark, f"{state_root}/lines", _BATCH, before) if e > upto]
    if bases:
        paths = [bases[-1][1]] + paths
    if not paths:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [spark.read.parquet(p) for p in paths])


def typed_lines(rows: DataFrame, typing: StreamTyping | None) -> DataFrame:
    if typing is None:
        return rows
    df = rows
    for q, choices in typing.choices.items():
        df = scoring.expand_multiselect(df, q, choices)
    typed = scoring.type_rows(df, typing.model, F.col("location"), question_columns=rows.columns)
    return typed.select(*rows.columns, "stratum", "node_id", "route_status", "segment", "confidence")


def _count_deltas(spark: SparkSession, state_root: str, number: int, folder: str) -> DataFrame:
    live = ~F.coalesce(F.col("is_deleted"), F.lit(False))
    batch = spark.read.parquet(folder)
    new = batch.select(
        "id", F.col("seq").alias("new_seq"), F.col("stratum").alias("new_stratum"),
        F.col("segment").alias("new_segment"), live.alias("new_live"),
    )
    before = state_lines(spark, state_root, before=number)
    if before is None:
        return new.where("new_live").select(
            F.col("new_stratum").alias("stratum"), F.col("new_segment").alias("segment"), F.lit(1).alias("d")
        )
    old = sync.last_write_wins(
        before.join(new.select("id"), "id", "left_semi").select("id", "seq", *GROUP, live.alias("old_live"))
    )
    both = new.join(old, "id", "left")
    newer = F.col("seq").isNull() | (F.col("new_seq") > F.col("seq"))
    minus = both.where(newer & F.coalesce(F.col("old_live"), F.lit(False))).select(*GROUP, F.lit(-1).alias("d"))
    plus = both.where(newer & F.col("new_live")).select(
        F.col("new_stratum").alias("stratum"), F.col("new_segment").alias("segment"), F.lit(1).alias("d")
    )
    return minus.unionByName(plus)


def apply_batch(
    batch: DataFrame, number: int, folder: str, state_root: str, typing: StreamTyping | None = None, compact_every: int = 0
) -> None:
    """Commit one micro-batch of cleaned lines to its folder (and, with typing, the updated counts).

    With ``compact_every`` > 0 the state is folded after every that many micro-batches, so reads
    touch a bounded number of folders.
    """
    _commit_batch(batch, number, folder, state_root, typing)
    if compact_every > 0 and (number + 1) % compact_every == 0:
        compact(batch.sparkSession, state_root)


def _commit_batch(batch: DataFrame, number: int, folder: str, state_root: str, typing: StreamTyping | None) -> None:
    spark = batch.sparkSession
    cols = ["seq", "is_deleted"] + submission_columns(batch)
    if number not in dict(committed(spark, f"{state_root}/lines", _BATCH)):  # a replay leaves it as it is
        winners = sync.last_write_wins(batch).select(*cols)
        typed_lines(winners, typing).write.mode("overwrite").parquet(folder)
    if typing is None or number in dict(committed(spark, f"{state_root}/counts", EPOCH)):
        return
    deltas = _count_deltas(spark, state_root, number, folder)
    previous = committed(spark, f"{state_root}/counts", EPOCH, before=number)
    parts = deltas
    if previous:
        parts = spark.read.parquet(previous[-1][1]).select(*GROUP, F.col("n").alias("d")).unionByName(deltas)
    counts = parts.groupBy(*GROUP).agg(F.sum("d").cast("long").alias("n")).where(F.col("n") != 0)
    counts.write.mode("overwrite").parquet(f"{state_root}/counts/epoch={number}")


def cleaned_stream(
    spark: SparkSession, source_dir: str, schema: StructType, fields: list[FormField], form_id: int, max_files_per_trigger: int
) -> DataFrame:
    """One form's landed lines as a stream, cleaned as in batch."""
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    return cleaning.clean_submissions(lines.where(F.col("form_id") == F.lit(form_id)), fields)


def run_stream_sync(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    fields: list[FormField],
    form_id: int,
    state_root: str,
    checkpoint: str,
    typing: StreamTyping | None = None,
    max_files_per_trigger: int = 8,
    compact_every: int = 0,
) -> None:
    """Process every landed file not yet processed, then stop (``availableNow``).

    Progress is in ``checkpoint``; running again resumes after the last committed micro-batch.
    """
    cleaned = cleaned_stream(spark, source_dir, schema, fields, form_id, max_files_per_trigger)

    def commit(df: DataFrame, epoch: int) -> None:
        apply_batch(df, *batch_folder(df.sparkSession, state_root, checkpoint, epoch), state_root, typing, compact_every)

    query = (
        cleaned.writeStream.foreachBatch(commit)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_table(spark: SparkSession, state_root: str) -> DataFrame:
    """The synced table: highest ``seq`` per id over committed batches, tombstones hidden."""
    lines = state_lines(spark, state_root)
    if lines is None:
        raise FileNotFoundError(f"no committed micro-batch under {state_root}")
    last = sync.last_write_wins(lines)
    return last.where(~F.coalesce(F.col("is_deleted"), F.lit(False))).drop("is_deleted")


def current_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """The latest committed live counts per (stratum, segment)."""
    done = committed(spark, f"{state_root}/counts", EPOCH)
    if not done:
        raise FileNotFoundError(f"no committed counts under {state_root}")
    return spark.read.parquet(done[-1][1])


def compact(spark: SparkSession, state_root: str) -> str | None:
    """Fold the committed state into one folder, ``compacted/upto=<epoch>``, tombstones kept.

    Readers then read that folder plus later batches only, so the number of small folders a
    read touches stays bounded. Earlier folders are left in place.
    """
    done = committed(spark, f"{state_root}/lines", _BATCH)
    lines = state_lines(spark, state_root)
    if not done or lines is None:
        return None
    path = f"{state_root}/compacted/upto={done[-1][0]}"
    if fs.exists(spark, path):
        return path
    sync.last_write_wins(lines).write.mode("errorifexists").parquet(path)
    return path


def stream_inputs(
    spark: SparkSession, source_dir: str, data_dir: str, form_id: int, with_typing: bool
) -> tuple[StructType, list[FormField], StreamTyping | None]:
    """The landed files' schema, the form's definition and, with ``with_typing``, the latest stratified model."""
    from sondage.plans.common import STRATA, load_model, multiselect_choices, table

    fields = cleaning.form_definition(table(spark, data_dir, "form_fields"), form_id)
    schema = spark.read.parquet(source_dir).schema
    if not with_typing:
        return schema, fields, None
    model = load_model(spark, data_dir, None, STRATA)
    probe = cleaning.clean_submissions(spark.read.schema(schema).parquet(source_dir).limit(0), fields)
    return schema, fields, StreamTyping(model, multiselect_choices(spark, data_dir, model, probe.columns))


def stream_job(
    spark: SparkSession,
    source_dir: str,
    data_dir: str,
    form_id: int,
    state_root: str,
    checkpoint: str,
    with_typing: bool = False,
    max_files_per_trigger: int = 8,
    compact_every: int = 50,
) -> str:
    """Run the streaming sync of one form over landed Parquet export files.

    The form's definition, and with ``with_typing`` the latest stratified model and the choices
    of multi-select questions, come from the tables in ``data_dir``. Returns ``state_root``.
    """
    schema, fields, typing = stream_inputs(spark, source_dir, data_dir, form_id, with_typing)
    run_stream_sync(
        spark, source_dir, schema, fields, form_id, state_root, checkpoint, typing, max_files_per_trigger, compact_every
    )
    return state_root
