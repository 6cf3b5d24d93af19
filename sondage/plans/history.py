"""History jobs over landed export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sondage.operators import history
from sondage.operators.cleaning import submission_columns
from sondage.plans.submissions import FORM_ID, _id_and_time, cleaned_lines, export_lines


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines landed more than once, over all forms."""
    return history.redelivered_lines(export_lines(spark, data_dir))


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live incremental lines an incremental sync by modification date would miss."""
    return history.late_lines(_id_and_time(export_lines(spark, data_dir)))


def submission_versions(spark: SparkSession, data_dir: str, form_id: int = FORM_ID, bucket_seqs: int = 1_000_000) -> DataFrame:
    """Each submission's distinct states with their validity intervals."""
    lines = cleaned_lines(spark, data_dir, form_id)
    return history.submission_versions(lines, submission_columns(lines), bucket_seqs)
