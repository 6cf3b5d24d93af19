"""Profiling jobs: the respondent data over the current models' variables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondage.operators import profiling as P
from sondage.operators.summaries import model_segments
from sondage.operators.wave_profiles import running_profiles, store_profiles
from sondage.plans.common import STRATA, load_model, table
from sondage.sources.respondents import scan_segmentation as read_respondents
from sondage.sources.snapshots import SnapshotTable
from sondage.sources.tables import run_dir, store


def scan_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The respondent dataset, every data file of it."""
    return read_respondents(spark, f"{data_dir.rstrip('/')}/respondents.parquet")


def _profile_inputs(spark: SparkSession, data_dir: str, version: str | None = None):
    model = load_model(spark, data_dir, version, STRATA)
    df = table(spark, data_dir, "respondents")
    return model, df, P.model_variables([model], df.columns)


def project_model_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents narrowed to the sorted model variables."""
    _, df, variables = _profile_inputs(spark, data_dir)
    return P.project_model_variables(df, variables)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each model variable with row counts."""
    _, df, variables = _profile_inputs(spark, data_dir)
    return P.distinct_values(P.value_counts(df, variables))


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model variable's guessed question type."""
    _, df, variables = _profile_inputs(spark, data_dir)
    return P.infer_types(spark, P.value_counts(df, variables), variables).select("variable", "type")


def variable_catalog_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The questions sheet: type, NULL count, distinct count and numeric range per variable."""
    _, df, variables = _profile_inputs(spark, data_dir)
    return P.question_catalog(spark, P.value_counts(df, variables), variables)


def variable_catalog_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The choices sheet: levels of the categorical variables with counts and shares."""
    _, df, variables = _profile_inputs(spark, data_dir)
    counts = store(P.value_counts(df, variables), "value-counts")  # read for the types and for the levels
    return P.choice_catalog(spark, counts, variables)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per model variable, in one pass."""
    _, df, variables = _profile_inputs(spark, data_dir)
    est = P.approx_distinct_values(df, variables)
    names = spark.createDataFrame([(v,) for v in variables], "variable string")
    return names.join(est, "variable", "left").select(
        "variable", F.coalesce(F.col("n_distinct_approx"), F.lit(0)).cast("long").alias("n_distinct_approx")
    )


def wave_profiles(spark: SparkSession, data_dir: str, waves: list[str] | None = None, root: str | None = None) -> DataFrame:
    """Running profiles of the model variables after each survey wave.

    The profiles of ``waves`` (default: all) are stored under ``root`` (default: a fresh shared folder) in place of earlier ones; other
    waves are taken from there without reading their respondents.
    """
    _, df, variables = _profile_inputs(spark, data_dir)
    stored = SnapshotTable(spark, root or run_dir(spark, "profiles"), "wave_profiles")
    store_profiles(stored, df if waves is None else df.where(F.col("wave").isin(waves)), variables)
    return running_profiles(stored.read())


def config_template(spark: SparkSession, df: DataFrame, model, variables: list[str]) -> DataFrame:
    """Template rows: questions (variable, type), choices (variable, value, n) and segments."""
    counts = store(P.value_counts(df, variables), "value-counts")
    questions = P.infer_types(spark, counts, variables).select(
        F.lit("questions").alias("sheet"), "variable", "type",
        F.lit(None).cast("string").alias("stratum"), F.lit(None).cast("string").alias("value"), F.lit(None).cast("long").alias("n"),
    )
    choices = P.choice_catalog(spark, counts, variables).select(
        F.lit("choices").alias("sheet"), "variable", F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("string").alias("stratum"), "value", "n",
    )
    segments = model_segments(spark, model).select(
        F.lit("segments").alias("sheet"), F.lit(None).cast("string").alias("variable"), F.lit(None).cast("string").alias("type"),
        "stratum", F.col("segment").alias("value"), F.lit(None).cast("long").alias("n"),
    )
    return questions.unionByName(choices).unionByName(segments)


def create_config_template(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Profile the respondents over the latest models and write the configuration template,
    named after the model version; returns the written rows."""
    resp = scan_segmentation(spark, data_dir)
    model = load_model(spark, data_dir, None, STRATA)
    variables = P.model_variables([model], resp.columns)
    rows = config_template(spark, resp, model, variables)
    root = out_root or run_dir(spark, "config-template")
    path = f"{root.rstrip('/')}/config_template_{model.version}"
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
