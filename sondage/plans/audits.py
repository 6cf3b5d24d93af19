"""Audit jobs: decision paths, answer problems, labels and configuration checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondage.operators import audit, paths, scoring
from sondage.plans.common import STRATA, load_model, table
from sondage.plans.typing import respondents, typed_respondents


def _routed(spark: SparkSession, data_dir: str, resolve: bool = True):
    model = load_model(spark, data_dir, None, STRATA)
    df = respondents(spark, data_dir)
    typed = scoring.type_rows(df, model, F.col("location"), resolve_deadends=resolve)
    return model, df.columns, typed


def decision_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node each respondent visits, root to stop node, with answer and branch."""
    model, columns, typed = _routed(spark, data_dir)
    return paths.decision_path(typed, model, columns).select(
        "respondent_id", "stratum", F.col("path_step").alias("step"), F.col("path_node").alias("node_id"),
        F.col("path_variable").alias("variable"), "answer_number", "answer_text", "branch",
    )


def unavailable_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers used at factor-split nodes that were not among the levels still available."""
    model, columns, typed = _routed(spark, data_dir)
    return paths.unavailable_answers(typed, model, columns).select(
        "respondent_id", "stratum", "node_id", F.col("node_facts.variable").alias("variable"), "answer"
    )


def missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required questions left unanswered where each respondent's routing stopped."""
    _, _, typed = _routed(spark, data_dir)
    out = paths.missing_required(typed, table(spark, data_dir, "config_questions"), scoring.REQUIRED_TYPES)
    return out.select("respondent_id", "stratum", "node_id", "variable")


def deadend_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dead-end node, the answers that had no branch, with the segment they receive."""
    model, columns, typed = _routed(spark, data_dir)
    dead = typed.where(F.col("route_status") == "deadend")
    answer = paths.stop_answer_text(dead, model, columns)
    return dead.groupBy(
        "stratum", "node_id", answer.alias("answer"), F.col("node_facts.variable").alias("variable"),
        F.col("node_facts.segment").alias("segment"),
    ).agg(F.count(F.lit(1)).alias("n"))


def label_answers(spark: SparkSession, data_dir: str, language: str = "Français (fr)") -> DataFrame:
    """Coded answers and segments with labels in ``language`` (falling back to English)."""
    typed = typed_respondents(spark, data_dir)
    variables = ["location", "consent", "water_source", "decision_maker"]
    return audit.label_answers(
        typed, variables, table(spark, data_dir, "config_questions"), table(spark, data_dir, "config_choices"),
        table(spark, data_dir, "config_segments"), language,
    )


def validate_config(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Configuration checked against the latest models and the observed answers."""
    model = load_model(spark, data_dir, None, STRATA)
    df = respondents(spark, data_dir)
    return audit.validate_config(
        spark, model, df.columns, table(spark, data_dir, "config_questions"), table(spark, data_dir, "config_choices"),
        df, strict=strict,
    )


def multiselect_choice_counts(spark: SparkSession, data_dir: str, question: str = "assets") -> DataFrame:
    """How often each configured choice is selected among rows that answered the question.

    One global aggregation (partial per task) computes every choice's count at once; the single
    result row is then unpivoted.
    """
    choices = list(dict.fromkeys(
        r["value"] for r in table(spark, data_dir, "config_choices").where(F.col("variable") == F.lit(question)).select("value").collect()
    ))
    df = respondents(spark, data_dir)
    toks = F.split(F.col(f"`{question}`"), r"\s+")
    sums = df.agg(
        F.count(F.col(f"`{question}`")).alias("n_answered"),
        *[F.count_if(F.array_contains(toks, F.lit(c))).alias(f"c{i}") for i, c in enumerate(choices)],
    )
    cells = F.array(*[F.struct(F.lit(c).alias("choice"), F.col(f"c{i}").alias("n_selected")) for i, c in enumerate(choices)])
    return sums.select(F.inline(cells), "n_answered").select(
        "choice", F.col("n_selected").cast("long"), F.col("n_answered").cast("long")
    )


def respondent_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per respondent row summarising answer quality for fieldwork follow-up.

    ``n_outside_choices`` counts answers to configured select questions that are not choices
    (each distinct token of a multi-select answer counts once); ``unavailable`` is 1 when the
    answer at the stop node had no branch there; ``missing_required`` is 1 when routing stopped
    on an unanswered required question; ``n_off_path`` counts answers to model questions the
    row's path never asks. The configuration is small and enters as literals, so this is one
    projection over the respondent scan, with no shuffle.
    """
    model = load_model(spark, data_dir, None, STRATA)
    base = respondents(spark, data_dir)
    questions = table(spark, data_dir, "config_questions").select("variable", "type").collect()
    choices = table(spark, data_dir, "config_choices").select("variable", "value").collect()
    allowed: dict[str, list[str]] = {}
    for r in choices:
        allowed.setdefault(r["variable"], [])
        if r["value"] not in allowed[r["variable"]]:
            allowed[r["variable"]].append(r["value"])
    qtype = {r["variable"]: r["type"] for r in questions}
    typed = scoring.type_rows(base, model, F.col("location"))
    outside = []
    for q in sorted(qtype):
        if q not in base.columns or qtype[q] not in audit.SELECT_TYPES:
            continue
        known = F.array(*[F.lit(v) for v in allowed.get(q, [])]).cast("array<string>")
        col = F.col(q).cast("string")
        if qtype[q] == "select_multiple":
            bad = F.size(F.array_except(audit.answer_tokens(col), known))
        else:
            bad = F.when(col.isNotNull() & ~F.array_contains(known, col), 1).otherwise(0)
        outside.append(F.coalesce(bad, F.lit(0)))
    n_outside = sum(outside[1:], outside[0]) if outside else F.lit(0)
    required = [v for v, t in qtype.items() if t in scoring.REQUIRED_TYPES]
    stop_var = F.col("node_facts.variable")
    missing_required = ((F.col("route_status") == "missing") & stop_var.isin(required)).cast("int") if required else F.lit(0)
    answer = paths.stop_answer_text(typed, model, base.columns)
    unavailable = ((F.col("route_status") == "deadend") & answer.isNotNull()).cast("int")
    flagged = typed.withColumns(
        {
            "n_outside_choices": n_outside.cast("int"),
            "unavailable": F.coalesce(unavailable, F.lit(0)),
            "missing_required": F.coalesce(missing_required, F.lit(0)),
        }
    )
    off = scoring.enforce_relevance(flagged, scoring.model_questions(model, base.columns))
    return off.select(
        "respondent_id", "stratum", "route_status", "n_outside_choices", "unavailable", "missing_required",
        F.col("n_nulled").alias("n_off_path"),
    )
