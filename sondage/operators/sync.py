"""Keeping a submission table in sync with landed export lines.

The table is keyed by ``id``; ``seq`` (landing order) decides between lines of one id. Top-1 per
id is a ``row_number() == 1`` window, which Spark runs as a partial group limit before the
shuffle, so an id with very many lines collapses to one row per map task before it moves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondage.functions.parse import ntz_literal
from sondage.operators.cleaning import submission_columns
from sondage.sources.csv_export import export_csv
from sondage.sources.snapshots import SnapshotTable
from sondage.sources.tables import store

KEY = "id"


def last_write_wins(df: DataFrame, key: str | list[str] = KEY, order: list[Column] | None = None) -> DataFrame:
    """One row per ``key``: the last by ``order`` (default: highest ``seq``)."""
    order = order if order is not None else [F.col("seq").desc()]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def filter_modified_since(df: DataFrame, cursor, form_id: int | None = None) -> DataFrame:
    """Lines modified at or after midnight of the cursor's day; no cursor keeps all.

    A NULL ``updated_at`` never qualifies under a cursor. The bound is a literal, so it reaches
    the Parquet scan when ``updated_at`` is a stored column.
    """
    out = df if form_id is None else df.where(F.col("form_id") == F.lit(form_id))
    if cursor is None:
        return out
    midnight = F.to_date(ntz_literal(cursor)).cast("timestamp_ntz")
    return out.where(F.col("updated_at") >= midnight)


def frame_of(is_deleted: Column) -> Column:
    """'deleted' for deleted lines, 'live' otherwise (a NULL flag counts as live)."""
    return F.when(F.coalesce(is_deleted, F.lit(False)), F.lit("deleted")).otherwise(F.lit("live"))


def split_deleted(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(live lines, deleted lines); together they hold every line exactly once."""
    flag = F.coalesce(F.col("is_deleted"), F.lit(False))
    return df.where(~flag), df.where(flag)


def upsert(target: DataFrame, batch: DataFrame, key: str = KEY) -> DataFrame:
    """Insert new ids; existing ids take the batch row whole, NULLs included, no recency check.

    Columns only in the target are kept for updated ids (a left join of the batch to them);
    columns only in the batch are NULL for untouched rows. Apply :func:`last_write_wins` to the
    batch first when it may repeat an id.
    """
    kept = target.join(batch.select(key), key, "left_anti")
    target_only = [c for c in target.columns if c not in batch.columns]
    updated = batch
    if target_only:
        updated = batch.join(target.select(key, *target_only), key, "left")
    return kept.unionByName(updated, allowMissingColumns=True)


def delete_by_key(table: DataFrame, ids: DataFrame, key: str = KEY) -> DataFrame:
    """Rows whose ``key`` is not listed; unknown ids and an empty list remove nothing."""
    return table.join(ids.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def high_watermark(table: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Latest ``updated_at`` (per ``group``); NULL when empty, meaning 'fetch everything'."""
    if group:
        return table.groupBy(*group).agg(F.max("updated_at").alias("cursor"))
    return table.agg(F.max("updated_at").alias("cursor"))


def _pull_epochs(lines: DataFrame, by: list[str]) -> DataFrame:
    """Per (form, pull): its mode and the last full pull at or before it (its epoch)."""
    pulls = lines.groupBy(*by, "exported_at").agg(F.max(F.col("export_mode") == "full").alias("is_full"))
    w = Window.partitionBy(*by).orderBy("exported_at").rowsBetween(Window.unboundedPreceding, 0)
    return pulls.withColumn("epoch", F.max(F.when(F.col("is_full"), F.col("exported_at"))).over(w))


def replay_pulls(lines: DataFrame) -> DataFrame:
    """The submission table after replaying every pull in ``exported_at`` order.

    A full pull replaces its form's table with its live lines; an incremental pull upserts its live
    lines, then deletes every id named by its deleted lines. Only pulls since each form's last full pull matter, and
    an id's row is decided by its latest pull, where a delete beats any upsert and otherwise the highest ``seq`` wins.

    The last full pulls, one per form, are looked up first and become part of the filter, so that lines are shuffled by id only.
    """
    full = lines.where((F.col("export_mode") == "full") & F.col("form_id").isNotNull()).groupBy("form_id").agg(F.max("exported_at").alias("pulled"))
    pulls = [(F.lit(r.form_id), ntz_literal(r.pulled)) for r in full.collect() if r.pulled]
    since = F.try_element_at(F.create_map(*[c for pull in pulls for c in pull]), F.col("form_id")) if pulls else F.lit(None)
    kept = lines.where(since.isNull() | (F.col("exported_at") >= since)).where(
        ~((F.col("export_mode") == "full") & F.coalesce(F.col("is_deleted"), F.lit(False)))
    )
    deleted = F.coalesce(F.col("is_deleted"), F.lit(False))
    winners = last_write_wins(
        kept.withColumn("_deleted", deleted),
        order=[F.col("exported_at").desc(), F.col("_deleted").desc(), F.col("seq").desc()],
    )
    return winners.where(~F.col("_deleted")).drop("_deleted")


def pull_counts(lines: DataFrame) -> DataFrame:
    """Per pull of one form: lines written, upserted, listed for deletion, and table size after.

    Counts are of input lines with distinct ``seq``. The size after each pull is a running sum of
    per-id state changes (present/absent) within the pull's epoch, which starts at its last
    full pull; an id's previous state is a ``lag`` over that id's own pulls.
    """
    epochs = _pull_epochs(lines, ["form_id"])
    # a row per form with its full pulls, of which there are a few a year
    full_pulls = epochs.where("is_full").groupBy("form_id").agg(F.collect_set("exported_at").alias("full_pulls"))
    deleted = F.coalesce(F.col("is_deleted"), F.lit(False))
    # Re-landed copies share seq and every value, so one row per seq remains.
    per_line = lines.select("form_id", "exported_at", "export_mode", "seq", "id", deleted.alias("deleted")).distinct()
    per_pull = per_line.groupBy("form_id", "exported_at").agg(
        F.count_if((F.col("export_mode") == "full") & ~F.col("deleted")).alias("n_written"),
        F.count_if((F.col("export_mode") != "full") & ~F.col("deleted")).alias("n_upserted"),
        F.count_if(F.col("deleted")).alias("n_delete_listed"),
    )
    events = (
        per_line.groupBy("form_id", "exported_at", "id")
        .agg(
            F.when(F.max(F.coalesce(F.col("export_mode") == "full", F.lit(False))), F.max((~F.col("deleted")).cast("int")))
            .otherwise(1 - F.max(F.col("deleted").cast("int")))
            .alias("state")
        )
        .join(full_pulls, "form_id", "left")
        .withColumn("epoch", F.expr("array_max(filter(full_pulls, p -> p <= exported_at))"))
    )
    w_id = Window.partitionBy("form_id", "epoch", "id").orderBy("exported_at")
    deltas = events.withColumn("delta", F.col("state") - F.coalesce(F.lag("state").over(w_id), F.lit(0)))
    per_pull_delta = deltas.groupBy("form_id", "exported_at").agg(F.sum("delta").alias("delta"))
    w_run = Window.partitionBy("form_id", "epoch").orderBy("exported_at").rowsBetween(Window.unboundedPreceding, 0)
    sizes = (
        epochs.join(per_pull_delta, ["form_id", "exported_at"], "left")
        .withColumn("n_rows_after", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w_run))
    )
    return sizes.join(per_pull, ["form_id", "exported_at"], "left").select(
        "form_id",
        "exported_at",
        F.when(F.col("is_full"), F.lit("full")).otherwise(F.lit("incremental")).alias("export_mode"),
        F.coalesce(F.col("n_written"), F.lit(0)).cast("long").alias("n_written"),
        F.coalesce(F.col("n_upserted"), F.lit(0)).cast("long").alias("n_upserted"),
        F.coalesce(F.col("n_delete_listed"), F.lit(0)).cast("long").alias("n_delete_listed"),
        F.col("n_rows_after").cast("long").alias("n_rows_after"),
    )


def apply_pulls(table: DataFrame, lines: DataFrame) -> DataFrame | None:
    """``table`` after the incremental pulls in ``lines``; None when they leave every row as it is.

    The latest pull with an id decides: a delete removes the row, otherwise the highest ``seq`` replaces it whole.
    """
    deleted = F.coalesce(F.col("is_deleted"), F.lit(False))
    order = [F.col("exported_at").desc(), deleted.desc(), F.col("seq").desc()]
    live, gone = split_deleted(store(last_write_wins(lines, order=order), "changes"))
    rows = live.select(*table.columns)
    if rows.exceptAll(table).isEmpty() and table.join(gone, KEY, "left_semi").isEmpty():
        return None
    return delete_by_key(upsert(table, rows), gone).select(*table.columns)


def publish_with_csv(table: SnapshotTable, rows: DataFrame, root: str) -> None:
    """Publish ``rows`` as the table's next snapshot, and export it as CSV beside the table."""
    path = table.publish(rows)
    number = path.rsplit("=", 1)[-1]
    export_csv(table.spark.read.parquet(path), f"{root.rstrip('/')}/{table.name}-{number}.csv")


@dataclass
class SyncResult:
    mode: str  # 'full', 'incremental' or 'unchanged'
    n_written: int = 0
    n_upserted: int = 0
    n_delete_listed: int = 0
    n_exported: int = 0
    snapshot: str | None = None


def sync_once(
    changes: DataFrame,
    table: SnapshotTable,
    csv_path: str,
    force: bool = False,
    single_file_csv: bool = False,
) -> SyncResult:
    """One sync of a submission table from cleaned change lines, as the form server sends them.

    A missing table, or ``force``, gives a full load of the live lines (last line per id).
    Otherwise the cursor is the table's latest ``updated_at``; lines modified since its day are
    upserted (last line per id), then every id of a deleted line is removed, and both changes
    are published as one new snapshot. A sync without changes writes nothing, not even the CSV.
    After any write the whole table is exported as CSV with a header.
    """
    spark = changes.sparkSession
    cols = submission_columns(changes)
    live, deleted = split_deleted(changes)
    if force or not table.exists():
        full = last_write_wins(live).select(*cols)
        path = table.publish(full)
        stored = spark.read.parquet(path)
        export_csv(stored, csv_path, single_file_csv)
        return SyncResult("full", n_written=live.count(), n_exported=stored.count(), snapshot=path)
    current = table.read()
    cursor = high_watermark(current).first()["cursor"]
    window_live = filter_modified_since(live, cursor)
    window_deleted = filter_modified_since(deleted, cursor)
    counts = changes.select(
        F.coalesce(F.col("is_deleted"), F.lit(False)).alias("d"), "updated_at"
    ).transform(lambda d: filter_modified_since(d, cursor)).agg(
        F.count_if(~F.col("d")).alias("live"), F.count_if(F.col("d")).alias("deleted")
    ).first()
    if counts["live"] == 0 and counts["deleted"] == 0:
        return SyncResult("unchanged")
    batch = last_write_wins(window_live).select(*cols)
    new_table = delete_by_key(upsert(current, batch), window_deleted)
    path = table.publish(new_table)
    stored = spark.read.parquet(path)
    export_csv(stored, csv_path, single_file_csv)
    return SyncResult(
        "incremental",
        n_upserted=counts["live"],
        n_delete_listed=counts["deleted"],
        n_exported=stored.count(),
        snapshot=path,
    )
