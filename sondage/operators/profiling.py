"""Profiling respondent data over a model's variables, for the configuration template.

All variables are profiled from one scan: the selected columns are unpivoted to
(variable, value-as-text) pairs and counted with a partial aggregation, so the shuffle carries
one row per distinct value and map task rather than one per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sondage.functions.text import value_text
from sondage.operators.models import Model
from sondage.operators.scoring import base_question

_WHOLE = r"^[+-]?[0-9]+(\.0+)?$"
_NUMERIC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MAX_SELECT_LEVELS = 50


def model_variables(models: list[Model], columns: list[str]) -> list[str]:
    """Sorted distinct data columns the models split on (``<q>_<choice>`` counts as q)."""
    return sorted({base_question(v, columns) for m in models for v in m.split_variables()})


def project_model_variables(df: DataFrame, variables: list[str]) -> DataFrame:
    """Only the model variables, in the given order; values unchanged."""
    return df.select(*[F.col(f"`{v}`") for v in variables])


def unpivot_values(df: DataFrame, variables: list[str]) -> DataFrame:
    """(variable, value) per cell, values as text; NULL and NaN give a NULL value."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(
        *[F.struct(F.lit(v).alias("variable"), value_text(F.col(f"`{v}`"), types[v]).alias("value")) for v in variables]
    )
    return df.select(F.inline(cells))


def value_counts(df: DataFrame, variables: list[str]) -> DataFrame:
    """Rows per (variable, value), the NULL value counting empty cells."""
    return unpivot_values(df, variables).groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))


def distinct_values(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("value").isNotNull())


def _variables_frame(spark: SparkSession, variables: list[str]) -> DataFrame:
    return spark.createDataFrame([(v,) for v in variables], StructType([StructField("variable", StringType())]))


def variable_stats(spark: SparkSession, counts: DataFrame, variables: list[str]) -> DataFrame:
    """Per variable, from the value counts in one aggregation: the guessed type, NULL/NaN
    rows, distinct values, answered rows and the numeric range.

    Type: 'integer' when every value is whole, else 'decimal' when every value is numeric, else
    'select_one' for 1 to 50 distinct values, else 'text' (also for a variable with no value).
    """
    value = F.col("value")
    stats = counts.groupBy("variable").agg(
        F.bool_and(F.when(value.isNotNull(), value.rlike(_WHOLE))).alias("whole"),
        F.bool_and(F.when(value.isNotNull(), value.rlike(_NUMERIC))).alias("numeric"),
        F.count(value).alias("levels"),
        F.sum(F.when(value.isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.sum(F.when(value.isNotNull(), F.col("n")).otherwise(0)).alias("answered"),
        F.min(value.try_cast("double")).alias("lo"),
        F.max(value.try_cast("double")).alias("hi"),
    )
    out = _variables_frame(spark, variables).join(stats, "variable", "left")
    levels = F.coalesce(F.col("levels"), F.lit(0))
    guessed = (
        F.when(levels == 0, F.lit("text"))
        .when(F.col("whole"), F.lit("integer"))
        .when(F.col("numeric"), F.lit("decimal"))
        .when(levels <= MAX_SELECT_LEVELS, F.lit("select_one"))
        .otherwise(F.lit("text"))
    )
    return out.withColumn("type", guessed).withColumn("levels", levels)


def infer_types(spark: SparkSession, counts: DataFrame, variables: list[str]) -> DataFrame:
    """Each variable's guessed question type (see :func:`variable_stats`)."""
    return variable_stats(spark, counts, variables).select("variable", "type", "levels")


def question_catalog(spark: SparkSession, counts: DataFrame, variables: list[str]) -> DataFrame:
    """Each variable's guessed type, NULL/NaN count, distinct count and numeric range."""
    numeric = F.col("type").isin("integer", "decimal")
    return variable_stats(spark, counts, variables).select(
        "variable",
        "type",
        F.coalesce(F.col("n_null"), F.lit(0)).cast("long").alias("n_null"),
        F.col("levels").cast("long").alias("n_distinct"),
        F.when(numeric, F.col("lo")).alias("min_value"),
        F.when(numeric, F.col("hi")).alias("max_value"),
    )


def choice_catalog(spark: SparkSession, counts: DataFrame, variables: list[str]) -> DataFrame:
    """Levels of each variable guessed 'select_one', with counts and shares of answered rows."""
    categorical = variable_stats(spark, counts, variables).where(F.col("type") == "select_one").select("variable", "answered")
    return distinct_values(counts).join(categorical, "variable").select(
        "variable", "value", "n", (F.col("n") / F.col("answered")).alias("share")
    )


def approx_distinct_values(df: DataFrame, variables: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each variable's distinct values in one pass (NULL/NaN excluded)."""
    return (
        unpivot_values(df, variables)
        .groupBy("variable")
        .agg(F.approx_count_distinct("value", rsd).alias("n_distinct_approx"))
    )
