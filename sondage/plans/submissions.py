"""Jobs over landed submission export lines: cleaning, sync state, history and audits.

The export lines are one Parquet table (``submission_export``) with the landing attributes as
columns. Form-level parameters default to the busiest form of the survey (4821) and to the sync
dates the reports were designed around; pass others as keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sondage.functions.names import ANY_SUFFIX, MERGED_QUESTION_TYPES
from sondage.functions.parse import ntz_literal, strict_long, strict_timestamp
from sondage.operators import cleaning, sync
from sondage.operators import cursor_gaps as gaps
from sondage.operators.cleaning import form_definition, form_definitions, submission_columns
from sondage.plans.common import table
from sondage.sources.snapshots import SnapshotTable
from sondage.sources.tables import run_dir

FORM_ID = 4821
CURSOR = "2024-04-19 17:05:00"
CUTOFF = dt.datetime(2024, 4, 20, 0, 0, 0)
AS_OF = dt.datetime(2024, 5, 15, 6, 0, 0)
FULL_PULL = dt.datetime(2024, 2, 1, 6, 0, 0)


def export_lines(spark: SparkSession, data_dir: str, form_id: int | None = None) -> DataFrame:
    lines = table(spark, data_dir, "submission_export")
    return lines if form_id is None else lines.where(F.col("form_id") == F.lit(form_id))


def cleaned_lines(spark: SparkSession, data_dir: str, form_id: int = FORM_ID) -> DataFrame:
    """Lines of one form cleaned with that form's definition."""
    fields = form_definition(table(spark, data_dir, "form_fields"), form_id)
    return cleaning.clean_submissions(export_lines(spark, data_dir, form_id), fields)


def coalesce_duplicates(spark: SparkSession, data_dir: str, form_id: int = FORM_ID) -> DataFrame:
    """One form's lines with version-suffixed question columns folded into one per variable."""
    fields = form_definition(table(spark, data_dir, "form_fields"), form_id)
    return cleaning.coalesce_duplicates(export_lines(spark, data_dir, form_id), fields)


def drop_notes(spark: SparkSession, data_dir: str, pattern: str = "note") -> DataFrame:
    """All lines without the note columns."""
    return cleaning.drop_notes(export_lines(spark, data_dir), pattern)


def slugify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines with slugged column names."""
    return cleaning.slugify_columns(export_lines(spark, data_dir))


def cast_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines' standard columns parsed; unparsable non-empty values fail the job."""
    parsed = cleaning.cast_standard(cleaning.slugify_columns(export_lines(spark, data_dir)))
    return parsed.select(
        "seq", "id_du_formulaire", "date_de_creation", "date_de_modification",
        "latitude", "longitude", "altitude", "precision",
    )


def canonical_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines' standard columns parsed, with English aliases."""
    fr = cleaning.Frame.of(cleaning.slugify_columns(export_lines(spark, data_dir)))
    fr = cleaning.add_aliases(cleaning.parse_standard(fr))
    out = fr.to_df()
    return out.select(
        "seq", "id_du_formulaire", "version_du_formulaire", "date_de_creation", "date_de_modification",
        "cree_par", "created_at", "updated_at", "created_by", "id", "form_version",
    )


def clean_submissions(spark: SparkSession, data_dir: str, form_id: int = FORM_ID) -> DataFrame:
    """Every line of one form, cleaned."""
    return cleaned_lines(spark, data_dir, form_id)


def duplicate_question_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per form, the export columns that merge into each question variable, with priority.

    Only the export's schema and the forms' definitions are read.
    """
    exported = [(k, c) for k, c in enumerate(export_lines(spark, data_dir).columns) if c not in cleaning.LANDING_COLUMNS]
    variable = lambda name: F.regexp_extract(name, f"^(.+){ANY_SUFFIX}", 1).alias("variable")
    columns = spark.createDataFrame(exported, "place int, source_column string").select("place", "source_column", variable("source_column"))
    question = F.col("type").startswith("select") | F.col("type").isin(*MERGED_QUESTION_TYPES)
    asked = table(spark, data_dir, "form_fields").where(question).select("form_id", variable("name")).where("variable <> ''").distinct()
    in_turn = F.row_number().over(Window.partitionBy("form_id", "variable").orderBy("place"))
    return asked.join(columns, "variable").select("form_id", "source_column", "variable", in_turn.alias("priority"))


def _id_and_time(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "id": strict_long("id_du_formulaire"),
            "updated_at": strict_timestamp("date_de_modification"),
        }
    )


def split_deleted(spark: SparkSession, data_dir: str, form_id: int = FORM_ID) -> DataFrame:
    """One form's lines tagged as 'live' or 'deleted'."""
    lines = _id_and_time(export_lines(spark, data_dir, form_id))
    return lines.select("seq", "id", sync.frame_of(F.col("is_deleted")).alias("frame"))


def last_write_wins(spark: SparkSession, data_dir: str, form_id: int = FORM_ID) -> DataFrame:
    """Each id's last line in landing order, deleted lines included."""
    lines = _id_and_time(export_lines(spark, data_dir, form_id))
    return sync.last_write_wins(lines).select("id", "seq", "is_deleted", "updated_at")


def filter_modified_since(spark: SparkSession, data_dir: str, form_id: int = FORM_ID, cursor: str | None = CURSOR) -> DataFrame:
    """One form's cleaned lines modified since the cursor's day."""
    lines = cleaned_lines(spark, data_dir, form_id)
    return sync.filter_modified_since(lines, cursor).select("seq", "id", "updated_at", "is_deleted")


def change_set(spark: SparkSession, data_dir: str, form_id: int = FORM_ID, cursor: str = CURSOR) -> DataFrame:
    """The last line per id since the cursor's day, split into live and deleted."""
    window = sync.filter_modified_since(cleaned_lines(spark, data_dir, form_id), cursor)
    last = sync.last_write_wins(window)
    return last.select("id", "seq", "updated_at", sync.frame_of(F.col("is_deleted")).alias("frame"))


def _target_before(lines: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Each id's last line exported before ``cutoff``, absent when that line is a delete."""
    before = lines.where(F.col("exported_at") < ntz_literal(cutoff))
    last = sync.last_write_wins(before)
    return last.where(~F.coalesce(F.col("is_deleted"), F.lit(False)))


def upsert(spark: SparkSession, data_dir: str, form_id: int = FORM_ID, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Upsert the batch of lines exported since ``cutoff`` into the table as it stood before."""
    lines = cleaned_lines(spark, data_dir, form_id)
    target = _target_before(lines, cutoff).select("id", "seq", "updated_at", "spend", "water_source", "comments")
    after = lines.where(F.col("exported_at") >= ntz_literal(cutoff))
    live, _ = sync.split_deleted(after)
    batch = sync.last_write_wins(live).select("id", "seq", "updated_at", "spend", "water_source", "comments")
    return sync.upsert(target, batch)


def delete_by_key(spark: SparkSession, data_dir: str, form_id: int = FORM_ID, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Remove from the table as it stood before ``cutoff`` every id deleted since."""
    lines = cleaned_lines(spark, data_dir, form_id)
    target = _target_before(lines, cutoff).select("id", "seq", "updated_at")
    after = lines.where(F.col("exported_at") >= ntz_literal(cutoff))
    _, deleted = sync.split_deleted(after)
    return sync.delete_by_key(target, deleted)


def high_watermark(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Each form's sync cursor in its table as it stood before ``cutoff``.

    Every form with a line before the cutoff has at least one per-id winner, so one aggregation
    over the winners gives every form, with a NULL cursor when all its winners are deletes.
    """
    lines = _id_and_time(export_lines(spark, data_dir))
    before = lines.where(F.col("exported_at") < ntz_literal(cutoff))
    last = sync.last_write_wins(before)
    live = ~F.coalesce(F.col("is_deleted"), F.lit(False))
    cursors = last.groupBy("form_id").agg(F.max(F.when(live, F.col("updated_at"))).alias("cursor"))
    return cursors.select("form_id", "cursor", F.to_date("cursor").alias("cursor_day"))


def synced_submissions(spark: SparkSession, data_dir: str, form_id: int = FORM_ID) -> DataFrame:
    """What the form's submission table holds after every landed pull, without writing a table."""
    lines = cleaned_lines(spark, data_dir, form_id)
    return sync.replay_pulls(lines).select(*submission_columns(lines))


def sync_submissions(
    spark: SparkSession, data_dir: str, form_id: int = FORM_ID, root: str | None = None, name: str = "submissions", reload: bool = False
) -> DataFrame:
    """Bring the form's stored submission table up to date with the landed pulls, and read it back.

    A missing table, or ``reload``, or a full pull since the last sync, loads the table from the last full pull. Later pulls are then applied
    together, as one snapshot. The whole table is exported as CSV after each of the two steps that changed it. Up to which pull the
    table goes is stored beside its snapshots, after them: a sync that was interrupted is done again.
    """
    root = root or run_dir(spark, "table")
    table_ = SnapshotTable(spark, root, name)
    lines = cleaned_lines(spark, data_dir, form_id)
    pulls = export_lines(spark, data_dir, form_id)
    last_full, last = pulls.agg(F.expr("max(exported_at) filter (where export_mode = 'full')"), F.max("exported_at")).first()
    progress = SnapshotTable(spark, table_.dir, "progress")
    upto = progress.read().first()["upto"] if progress.exists() else None
    if last_full is not None and (upto is None or upto < last_full):
        reload = True
    later = lines if last_full is None else lines.where(F.col("exported_at") > ntz_literal(last_full))
    if reload or not table_.exists():
        loaded = lines.limit(0) if last_full is None else lines.where(F.col("exported_at") == ntz_literal(last_full))
        sync.publish_with_csv(table_, sync.replay_pulls(loaded).select(*submission_columns(lines)), root)
    changed = sync.apply_pulls(table_.read().select(*submission_columns(lines)), later)
    if changed is not None:
        sync.publish_with_csv(table_, changed, root)
    if last is not None and upto != last:
        progress.publish(spark.range(1).select(ntz_literal(last).alias("upto")))
    return table_.read()


def change_counts(spark: SparkSession, data_dir: str, form_id: int = FORM_ID) -> DataFrame:
    """Per pull of the form: rows written, upserted, listed for deletion and the size after."""
    lines = _id_and_time(export_lines(spark, data_dir, form_id))
    return sync.pull_counts(lines).drop("form_id")


def cursor_sync_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions of any form that a sync by modification-date cursor leaves missing, outdated or undeleted."""
    return gaps.cursor_sync_gaps(export_lines(spark, data_dir))


def answers_lost_in_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live submission, the answers hidden by another version's column of the same question.

    The answers are picked out before the last line of each submission is, so that no wide line is shuffled.
    """
    definitions = form_definitions(table(spark, data_dir, "form_fields"))
    lines = cleaning.answers_lost_in_merge(export_lines(spark, data_dir), definitions)
    lines = lines.select("form_id", "seq", "is_deleted", "lost", strict_long("id_du_formulaire").alias("id"))
    live, _ = sync.split_deleted(sync.last_write_wins(lines, key=["form_id", "id"]))
    return live.select("form_id", "id", F.explode("lost").alias("l")).select(
        "form_id", "id", "l.lost_column", "l.variable", "l.lost_answer", "l.kept_column", "l.kept_answer"
    )


def submissions_as_of(spark: SparkSession, data_dir: str, form_id: int = FORM_ID, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The form's table as it stood at ``as_of``: last line per id, deletes hidden."""
    lines = cleaned_lines(spark, data_dir, form_id)
    upto = lines.where(F.col("exported_at") <= ntz_literal(as_of))
    last = sync.last_write_wins(upto)
    return last.where(~F.coalesce(F.col("is_deleted"), F.lit(False))).select("id", "seq", "updated_at", "form_version")
