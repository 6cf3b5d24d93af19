"""Checks and labels that tie respondent answers to the questionnaire configuration.

Configuration tables (questions, choices, segments) are small and are joined as they are; the
optimizer broadcasts them after measuring their size at run time and falls back to a shuffled
join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondage.functions.labels import label_in
from sondage.functions.tokens import answer_tokens
from sondage.operators.models import Model

SELECT_TYPES = ("select_one", "select_multiple")


class ConfigError(ValueError):
    """The configuration disagrees with the models or the data."""


def answer_cells(df: DataFrame, questions: list[tuple[str, str]], keys: list[str]) -> DataFrame:
    """(keys..., variable, value) per non-NULL answer; select_multiple answers give one row per
    distinct whitespace-separated token."""
    cells = []
    for variable, qtype in questions:
        c = F.col(f"`{variable}`")
        values = answer_tokens(c) if qtype == "select_multiple" else F.when(c.isNotNull(), F.array(c.cast("string")))
        cells.append(F.struct(F.lit(variable).alias("variable"), values.alias("values")))
    exploded = df.select(*keys, F.inline(F.array(*cells)))
    return exploded.select(*keys, "variable", F.explode("values").alias("value"))


def answers_outside_choices(df: DataFrame, questions: DataFrame, choices: DataFrame) -> DataFrame:
    """(variable, value, n_rows) for answers to select questions that are not configured
    choices, compared exactly."""
    qrows = questions.where(F.col("type").isin(*SELECT_TYPES)).select("variable", "type").collect()
    present = [(r["variable"], r["type"]) for r in qrows if r["variable"] in df.columns]
    if not present:
        schema = "variable string, value string, n_rows bigint"
        return df.sparkSession.createDataFrame([], schema)
    cells = answer_cells(df, sorted(set(present)), [])
    known = choices.select("variable", "value").distinct()
    return (
        cells.join(known, ["variable", "value"], "left_anti")
        .groupBy("variable", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def validate_config(
    spark: SparkSession,
    model: Model,
    columns: list[str],
    questions: DataFrame,
    choices: DataFrame,
    respondents: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Every inconsistency as (check, variable, value, n_rows).

    'variable_without_question': a split variable without a question, unless it is
    ``<q>_<choice>`` for a multi-select question q offering that choice.
    'level_without_choice': a level a model knows for a split variable that is not a choice.
    'answer_outside_choices': an observed answer to a select question that is not a choice.
    In ``strict`` mode any row raises :class:`ConfigError` listing them.
    """
    split_vars = model.split_variables()
    split = spark.createDataFrame([(v,) for v in split_vars], "variable string")
    direct = split.join(questions.select("variable"), "variable", "left_anti")
    multiple = questions.where(F.col("type") == "select_multiple").select("variable")
    as_choice = choices.join(multiple, "variable", "left_semi").select(
        F.concat_ws("_", "variable", "value").alias("variable")
    )
    no_question = direct.join(as_choice, "variable", "left_anti").select(
        F.lit("variable_without_question").alias("check"), "variable",
        F.lit(None).cast("string").alias("value"), F.lit(None).cast("long").alias("n_rows"),
    )
    level_rows = sorted(
        {(nd.variable, lv) for t in model.trees.values() for nd in t.nodes.values() if not nd.is_leaf for lv in nd.xlevels}
    )
    levels = spark.createDataFrame(level_rows, "variable string, value string")
    no_choice = levels.join(choices.select("variable", "value").distinct(), ["variable", "value"], "left_anti").select(
        F.lit("level_without_choice").alias("check"), "variable", "value", F.lit(None).cast("long").alias("n_rows")
    )
    outside = answers_outside_choices(respondents, questions, choices).select(
        F.lit("answer_outside_choices").alias("check"), "variable", "value", "n_rows"
    )
    out = no_question.unionByName(no_choice).unionByName(outside).distinct()
    if strict:
        found = out.orderBy("check", "variable", "value").collect()  # a row for each problem, not for each answer
        if found:
            listed = "; ".join(f"{r['check']} {r['variable']}={r['value']!r}" for r in found)
            raise ConfigError(f"configuration has {len(found)} problems: {listed}")
    return out


def label_answers(
    typed: DataFrame,
    variables: list[str],
    questions: DataFrame,
    choices: DataFrame,
    segments: DataFrame,
    language: str,
    key: str = "respondent_id",
) -> DataFrame:
    """One row per non-NULL coded answer, plus one per assigned segment, with labels in
    ``language``, else English, else the code itself."""
    cells = F.array(
        *[F.struct(F.lit(v).alias("variable"), F.col(f"`{v}`").cast("string").alias("value")) for v in variables],
        F.struct(F.lit("segment").alias("variable"), F.col("segment").alias("value")),
    )
    answers = typed.select(key, "stratum", F.inline(cells)).where(F.col("value").isNotNull())
    # labels are picked in the small tables, before they meet the answers
    label = lambda fallback, name: label_in(F.col("labels"), language, F.col(fallback)).alias(name)
    of_questions = questions.dropDuplicates(["variable"]).select("variable", label("variable", "question_label"))
    of_choices = choices.dropDuplicates(["variable", "value"]).select(F.lit(None).cast("string").alias("stratum"), "variable", "value", label("value", "value_label"))
    of_segments = segments.dropDuplicates(["stratum", "segment"]).select("stratum", F.lit("segment").alias("variable"), F.col("segment").alias("value"), label("segment", "value_label"))
    is_segment = F.col("variable") == "segment"
    of_values = of_choices.where(~is_segment).unionByName(of_segments).withColumnRenamed("stratum", "of_stratum")
    answers = answers.withColumn("of_stratum", F.when(is_segment, F.col("stratum")))
    same = F.lit(True)
    for c in ("of_stratum", "variable", "value"):
        same = same & answers[c].eqNullSafe(of_values[c])
    labelled = answers.join(of_values, same, "left").select(key, answers["variable"], answers["value"], "value_label").join(of_questions, "variable", "left")
    return labelled.select(
        key, "variable", "value", F.when(~is_segment, F.coalesce("question_label", "variable")).alias("question_label"),
        F.coalesce("value_label", "value").alias("value_label"),
    )
