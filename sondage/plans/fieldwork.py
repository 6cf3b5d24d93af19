"""Checks of the submissions of all forms against each other and against the segmentation survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondage.functions.names import variable_of
from sondage.operators import fieldwork
from sondage.operators.profiling import model_variables
from sondage.operators.representation import answer_drift, raked_shares
from sondage.plans.common import STRATA, load_model, table
from sondage.plans.reports import type_submissions
from sondage.plans.tables import synced_all_forms
from sondage.sources.tables import store

COMPARED = ("location", "spend", "hh_size", "age", "water_source", "decision_maker", "distance_km", "assets")
MARGINS = ("location", "water_source", "decision_maker")


def copied_interviews(spark: SparkSession, data_dir: str, min_equal: int = 5) -> DataFrame:
    """Submissions that repeat at least ``min_equal`` of eight answers of another one by the same enumerator on the same form."""
    rows = store(synced_all_forms(spark, data_dir).select("form_id", "id", "created_by", *COMPARED), "answers")
    alike = fieldwork.similar_interviews(rows, list(COMPARED), ["form_id", "created_by"], min_equal)
    return alike.select("form_id", "id", "created_by", "n_alike", "max_equal")


def impossible_journeys(spark: SparkSession, data_dir: str, max_kmh: float = 120) -> DataFrame:
    """Consecutive interviews under one enumerator login that lie too far apart for the time between them."""
    rows = synced_all_forms(spark, data_dir).select("id", "created_by", "created_at", "latitude", "longitude")
    return fieldwork.impossible_journeys(store(rows, "places"), max_kmh)


def field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's field answers to the model's questions have moved from the segmentation survey."""
    survey = table(spark, data_dir, "respondents").dropDuplicates(["respondent_id"])
    variables = model_variables([load_model(spark, data_dir, None, STRATA)], survey.columns)
    questions = table(spark, data_dir, "form_fields").where(F.col("type").startswith("select_multiple")).select("name").distinct().collect()
    rows = store(synced_all_forms(spark, data_dir).select("created_at", *variables), "answers")
    month = F.to_date(F.date_format("created_at", "yyyy-MM-01"))
    return answer_drift(rows, survey, variables, {variable_of(q.name) for q in questions}, month)


def population_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's share of the population, from field submissions weighted to the composition of the segmentation survey."""
    typed = type_submissions(spark, data_dir, synced_all_forms(spark, data_dir))
    sample = store(typed.where("segment is not null").select("stratum", "segment", *MARGINS), "sample")
    survey = table(spark, data_dir, "respondents").dropDuplicates(["respondent_id"])
    return raked_shares(sample, survey, ["stratum", "segment"], list(MARGINS))
