"""Reports on the synced submission table: typing live submissions and following collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondage.operators import audit, scoring
from sondage.plans.common import STRATA, load_model, multiselect_choices, table
from sondage.plans.submissions import FORM_ID, synced_submissions


def type_submissions(spark: SparkSession, data_dir: str, submissions: DataFrame, version: str | None = None) -> DataFrame:
    """Each submission row typed like a respondent (its location as stratum), with the tool's
    defaults: dead ends resolved, threshold 0."""
    model = load_model(spark, data_dir, version, STRATA)
    df = submissions
    for q, choices in multiselect_choices(spark, data_dir, model, df.columns).items():
        df = scoring.expand_multiselect(df, q, choices)
    return scoring.type_rows(df, model, F.col("location"), question_columns=submissions.columns)


def score_submissions(spark: SparkSession, data_dir: str, form_id: int = FORM_ID) -> DataFrame:
    """Every live submission of the synced table typed with the latest stratified model."""
    typed = type_submissions(spark, data_dir, synced_submissions(spark, data_dir, form_id))
    return typed.select("id", "stratum", "node_id", "route_status", "segment", "confidence")


def enumerator_quality(spark: SparkSession, data_dir: str, form_id: int = FORM_ID) -> DataFrame:
    """Typing outcomes per enumerator login."""
    typed = type_submissions(spark, data_dir, synced_submissions(spark, data_dir, form_id))
    status = F.col("route_status")
    return typed.groupBy("created_by").agg(
        F.count(F.lit(1)).alias("n_submissions"),
        F.count("segment").alias("n_typed"),
        F.count_if(status == "deadend").alias("n_deadend"),
        F.count_if(status == "missing").alias("n_missing"),
        F.count_if(status == "no_model").alias("n_no_model"),
    )


def daily_segment_counts(spark: SparkSession, data_dir: str, form_id: int = FORM_ID) -> DataFrame:
    """Typed live submissions per creation day, stratum and segment."""
    typed = type_submissions(spark, data_dir, synced_submissions(spark, data_dir, form_id))
    return typed.groupBy(F.to_date("created_at").alias("day"), "stratum", "segment").agg(F.count(F.lit(1)).alias("n"))


def submission_answer_violations(spark: SparkSession, data_dir: str, form_id: int = FORM_ID) -> DataFrame:
    """Answers in the synced table that are not configured choices of their question."""
    tbl = synced_submissions(spark, data_dir, form_id)
    return audit.answers_outside_choices(tbl, table(spark, data_dir, "config_questions"), table(spark, data_dir, "config_choices"))
