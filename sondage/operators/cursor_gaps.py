"""What a sync by modification-date cursor misses.

An incremental pull asks only for lines modified since the day of the latest date in the table, so what a pull brings depends on
all pulls before it. Here all pulls are replayed at once under assumed cursors; the tables that come out give new
cursors, which are assumed next. The cursor of a pull depends on earlier pulls only, so each pass settles at least one more pull, and
cursors that reproduce themselves are the true ones. In practice a few passes do, as most pulls hold the latest date anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondage.functions.parse import strict_long, strict_timestamp
from sondage.operators.cleaning import ID_COLUMN, LANDING_COLUMNS
from sondage.sources.tables import store

PULL = ["form_id", "exported_at"]


def _narrow(lines: DataFrame) -> DataFrame:
    """The lines that can still matter, since each form's last full pull, with a digest in place of the exported columns.

    The last full pulls, one per form, are broadcast: a shuffle by form would bring all whole lines of a large form to one task.
    """
    exported = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in lines.columns if c not in LANDING_COLUMNS]
    full = F.coalesce(F.col("export_mode") == "full", F.lit(False))
    deleted = F.coalesce("is_deleted", F.lit(False))
    last_full = lines.where(full).groupBy("form_id").agg(F.max("exported_at").alias("last_full"))
    kept = lines.join(F.broadcast(last_full), "form_id", "left").where("last_full is null or exported_at >= last_full").where(~(full & deleted))
    return kept.select(
        *PULL, full.alias("is_full"), "seq", deleted.alias("deleted"), strict_long(ID_COLUMN).alias("id"),
        strict_timestamp("date_de_modification").alias("updated_at"), F.sha2(F.to_json(F.struct(*exported)), 256).alias("state"),
    )


def _replay(lines: DataFrame) -> DataFrame:
    """Per form, id and pull that touches it: the row it leaves (null if it deletes), and the next pull that touches the id."""
    touched = lines.groupBy(*PULL, "id").agg(
        F.max("deleted").alias("deleted"), F.max_by(F.struct("updated_at", "state"), "seq").alias("row")
    )
    following = F.lead("exported_at").over(Window.partitionBy("form_id", "id").orderBy("exported_at"))
    return touched.select(*PULL, "id", F.expr("if(deleted, null, row)").alias("row"), following.alias("until"))


def _cursors(pulls: DataFrame, replayed: DataFrame) -> DataFrame:
    """The latest modification day in the table just before each pull; null for an empty table.

    Rows that came and went with the same pulls are one row here, so the join is of as many rows as there are pairs of pulls.
    """
    spans = replayed.where("row is not null").groupBy(*PULL, "until").agg(F.max("row.updated_at").alias("latest"))
    spans = spans.withColumnRenamed("exported_at", "since")
    held = pulls.join(spans, "form_id", "left").where("since is null or (since < exported_at and (until is null or until >= exported_at))")
    days = held.groupBy(PULL).agg(F.to_date(F.max("latest")).alias("day"))
    return pulls.join(days, PULL, "left")


def cursor_sync_gaps(lines: DataFrame) -> DataFrame:
    """Submissions on which a sync by cursor and a sync of every line end up different.

    ``lines`` are raw export lines of any number of forms, with their landing columns. Returns ``(form_id, id, status, true_updated_at,
    stored_updated_at)``; ``status`` is 'missing', 'undeleted' or 'outdated', as the stored table by cursor has it.
    """
    narrow = store(_narrow(lines), "pulled-lines")
    pulls = narrow.select(PULL).distinct()
    true = replayed = store(_replay(narrow), "replay")
    cursors = store(_cursors(pulls, true), "cursors")
    while True:
        # cursors hold a row per pull
        seen = narrow.join(F.broadcast(cursors), PULL).where("is_full or day is null or updated_at >= day").drop("day")
        replayed = store(_replay(seen), "replay")
        found = store(_cursors(pulls, replayed), "cursors")
        if found.exceptAll(cursors).isEmpty():
            break
        cursors = found

    def table(rows: DataFrame, name: str) -> DataFrame:
        return rows.where("until is null and row is not null").select("form_id", "id", F.col("row").alias(name))

    both = table(true, "wanted").join(table(replayed, "stored"), ["form_id", "id"], "full")
    status = F.expr("case when stored is null then 'missing' when wanted is null then 'undeleted' when stored.state <> wanted.state then 'outdated' end")
    out = both.select("form_id", "id", status.alias("status"), F.col("wanted.updated_at").alias("true_updated_at"), F.col("stored.updated_at").alias("stored_updated_at"))
    return out.where("status is not null")
