"""Jobs that write and read the submission table, its CSV export and versioned run outputs.

Writes go to a fresh folder under the session's shared folder (``spark.checkpoint.dir``) unless
a root is given, and each job returns what it reads back.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondage.functions.parse import ntz_literal

from sondage.operators import cleaning, sync
from sondage.operators.cleaning import submission_columns
from sondage.plans import typing as typing_jobs
from sondage.plans.common import table
from sondage.plans.submissions import FORM_ID, FULL_PULL, cleaned_lines, export_lines, synced_submissions
from sondage.sources.csv_export import export_csv as write_csv
from sondage.sources.csv_export import read_csv_export
from sondage.sources.snapshots import SnapshotTable, replace_table as replace_snapshot
from sondage.sources.tables import run_dir
from sondage.sources.versioned import read_versioned, write_versioned as write_run

TABLE_NAME = "submissions"


def replace_table(spark: SparkSession, data_dir: str, form_id: int = FORM_ID, full_pull: dt.datetime = FULL_PULL,
                  root: str | None = None, name: str = TABLE_NAME) -> DataFrame:
    """Full load of one pull (live lines, last per id) as the new content of a table."""
    lines = cleaned_lines(spark, data_dir, form_id)
    pull = lines.where(F.col("exported_at") == ntz_literal(full_pull))
    live, _ = sync.split_deleted(pull)
    rows = sync.last_write_wins(live).select(*submission_columns(lines))
    return replace_snapshot(spark, rows, root or run_dir(spark, "table"), name)


def scan_table(spark: SparkSession, data_dir: str, form_id: int = FORM_ID, root: str | None = None,
               name: str = TABLE_NAME) -> DataFrame:
    """Publish the synced table of one form, then read its latest complete snapshot."""
    root = root or run_dir(spark, "table")
    SnapshotTable(spark, root, name).publish(synced_submissions(spark, data_dir, form_id))
    return SnapshotTable(spark, root, name).read()


def export_csv(spark: SparkSession, data_dir: str, form_id: int = FORM_ID, out: str | None = None,
               single_file: bool = False) -> DataFrame:
    """Write the synced table of one form as CSV with a header and read it back."""
    tbl = synced_submissions(spark, data_dir, form_id)
    path = out or f"{run_dir(spark, 'export')}/{TABLE_NAME}.csv"
    write_csv(tbl, path, single_file)
    return read_csv_export(spark, path, tbl.schema)


def write_versioned(spark: SparkSession, data_dir: str, tool_version: str = "tt-2024.04",
                    runs: tuple[dt.datetime, ...] = (dt.datetime(2024, 4, 20, 10), dt.datetime(2024, 4, 21, 10)),
                    root: str | None = None) -> DataFrame:
    """Store the segment distribution once per run under the tool version; read all runs back."""
    root = root or run_dir(spark, "runs")
    dist = typing_jobs.segment_distribution(spark, data_dir)
    for ts in runs:
        write_run(spark, dist, root, tool_version, ts)
    return read_versioned(spark, root, dist.schema)


def all_forms_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every form's lines cleaned with that form's own definition, in one scan."""
    lines = export_lines(spark, data_dir)
    return cleaning.clean_by_form(lines, cleaning.form_definitions(table(spark, data_dir, "form_fields")))


def synced_all_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the table of all forms' submissions holds after every landed pull, without writing it."""
    cleaned = all_forms_cleaned(spark, data_dir)
    return sync.replay_pulls(cleaned).select("form_id", *submission_columns(cleaned))


def sync_all_forms(spark: SparkSession, data_dir: str, root: str | None = None, name: str = "all_submissions") -> DataFrame:
    """Every form's synced table in one job, published as one snapshot and read back."""
    table_ = SnapshotTable(spark, root or run_dir(spark, "table"), name)
    table_.publish(synced_all_forms(spark, data_dir))
    return table_.read()
