"""Typing jobs over the respondent dataset: scoring, end-to-end typing and their summaries.

Every job scans the respondent table once; scoring is a map-only projection, and only the
summaries shuffle (a partial aggregation on a handful of keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sondage.functions.relevance import condition_funnel, relevance_predicate
from sondage.operators import scoring, summaries
from sondage.plans.common import STRATA, load_model, load_tree_file, multiselect_choices, table

RESPONDENT_KEYS = ["respondent_id"]


def respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "respondents")


def typed_respondents(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str | None = None,
    require: tuple[str, ...] = STRATA,
    resolve_deadends: bool = True,
    threshold: int | float = 0,
    screening: bool = False,
) -> DataFrame:
    """Respondents with the typing columns added; a split on a multi-select choice
    (``assets_phone``) reads the answer's tokens directly."""
    model = load_model(spark, data_dir, version, require)
    base = respondents(spark, data_dir)
    stratum, eligible = F.col("location"), None
    if screening:
        eligible, stratum = screening_columns(spark, data_dir)
    return scoring.type_rows(
        base, model, stratum, resolve_deadends=resolve_deadends, threshold=threshold, eligible=eligible,
    )


def screening_columns(spark: SparkSession, data_dir: str):
    """Eligibility and stratum columns from the screening settings.

    ``typing_group_relevant`` is the form condition for being typed (no setting: everyone);
    ``location_in_screening`` names the column holding the stratum (no setting: location).
    """
    settings = {r["key"]: r["value"] for r in table(spark, data_dir, "config_settings").collect()}
    condition = settings.get("typing_group_relevant")
    eligible = relevance_predicate(condition, respondents(spark, data_dir).schema) if condition else F.lit(True)
    stratum = F.col(f"`{settings.get('location_in_screening') or 'location'}`")
    return eligible, stratum


def score_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each respondent down its stratum's tree of the latest version (location matched
    exactly); segment only for rows that reach a leaf."""
    typed = typed_respondents(spark, data_dir, resolve_deadends=False)
    return typed.select("respondent_id", "stratum", "node_id", "route_status", "segment")


def score_segments(spark: SparkSession, data_dir: str, version: str = "v10", file_name: str = "cart_urban.json") -> DataFrame:
    """Route every respondent down one given tree, whatever its location."""
    model = load_tree_file(spark, data_dir, version, file_name)
    typed = scoring.type_rows(respondents(spark, data_dir), model, resolve_deadends=False)
    return typed.select("respondent_id", "node_id", "route_status", "segment")


def score_single_model(spark: SparkSession, data_dir: str, version: str = "v9") -> DataFrame:
    """Score with a version whose single model takes precedence over its stratum files."""
    typed = typed_respondents(spark, data_dir, version=version, require=())
    return typed.select("respondent_id", "stratum", "node_id", "route_status", "segment")


def resolve_deadends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-end rows take their stop node's majority segment."""
    typed = typed_respondents(spark, data_dir, resolve_deadends=True)
    return typed.select("respondent_id", "stratum", "node_id", "route_status", "segment")


def flag_low_confidence(spark: SparkSession, data_dir: str, threshold: int | float = 70) -> DataFrame:
    """Segment confidence, flagged when strictly below ``threshold`` percent."""
    typed = typed_respondents(spark, data_dir, threshold=threshold)
    return typed.select("respondent_id", "stratum", "node_id", "segment", "confidence", "low_confidence")


def type_respondents_with(
    spark: SparkSession,
    data_dir: str,
    *,
    version: str | None = None,
    screening: bool = False,
    resolve_deadends: bool = True,
    threshold: int | float = 0,
    merge_duplicate_questions: bool = True,
    skip_unavailable_choices: bool = False,
) -> DataFrame:
    """End-to-end typing with the typing tool's switches.

    ``merge_duplicate_questions`` counts a variable tested several times on a path as one
    question (off: every test is a question and nothing is saved). ``skip_unavailable_choices``
    adds ``n_unavailable``: 1 when the row's answer at its stop node is not among the choices
    still available there, which is where routing meets it. Answers off the path are nulled.
    """
    model = load_model(spark, data_dir, version, STRATA if version is None else ())
    base = respondents(spark, data_dir)
    df = base
    for q, choices in multiselect_choices(spark, data_dir, model, df.columns).items():
        df = scoring.expand_multiselect(df, q, choices)
    stratum, eligible = F.col("location"), None
    if screening:
        eligible, stratum = screening_columns(spark, data_dir)
    typed = scoring.type_rows(
        df, model, stratum, resolve_deadends=resolve_deadends, threshold=threshold, eligible=eligible,
        question_columns=base.columns,
    )
    if not merge_duplicate_questions:
        typed = typed.withColumns({"n_questions": F.col("n_asked"), "n_repeats_saved": F.lit(0)})
    questions = scoring.model_questions(model, base.columns)
    extra = []
    if skip_unavailable_choices:
        from sondage.operators.paths import stop_answer_text

        answer = stop_answer_text(typed, model, base.columns)
        typed = typed.withColumn(
            "n_unavailable",
            ((F.col("route_status") == "deadend") & answer.isNotNull()).cast("int"),
        )
        extra = ["n_unavailable"]
    typed = scoring.enforce_relevance(typed, questions)
    return typed.select(
        "respondent_id", "stratum", "node_id", "route_status", "segment", "confidence", "low_confidence",
        F.col("n_questions").cast("int").alias("n_questions"), F.col("n_repeats_saved").cast("int").alias("n_repeats_saved"),
        *questions, *extra,
    )


def type_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end typing with the tool's defaults: screening off, dead ends resolved, threshold
    0, duplicate questions merged, unavailable choices kept; answers off the path are nulled."""
    return type_respondents_with(spark, data_dir)


def type_screened_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typing with screening on: only eligible rows are typed, in their screening stratum."""
    typed = typed_respondents(spark, data_dir, screening=True)
    eligible, _ = screening_columns(spark, data_dir)
    return typed.select(
        "respondent_id", eligible.alias("eligible"), "stratum", "node_id", "route_status", "segment",
        "confidence", "low_confidence", "n_questions",
    )


def screen_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligibility and stratum from the screening settings."""
    eligible, stratum = screening_columns(spark, data_dir)
    return respondents(spark, data_dir).select("respondent_id", eligible.alias("eligible"), stratum.alias("stratum"))


SCREENING_STEPS = (
    "${consent} = 'yes'",
    "selected(${assets}, 'phone') or selected(${assets}, 'radio')",
    "not(selected(${water_source}, 'piped')) and ${distance_km} >= 5",
)


def screening_condition_funnel(spark: SparkSession, data_dir: str, conditions: tuple[str, ...] = SCREENING_STEPS) -> DataFrame:
    """How many respondents pass each form condition alone, and how many remain after each in turn."""
    return condition_funnel(respondents(spark, data_dir).dropDuplicates(RESPONDENT_KEYS), list(conditions))


def screening_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by declared location, screening location and eligibility."""
    eligible, _ = screening_columns(spark, data_dir)
    counts = respondents(spark, data_dir).groupBy("location", "screen_location", eligible.alias("eligible")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.withColumn("agrees", F.col("location") == F.col("screen_location"))


def configured_choices(spark: SparkSession, data_dir: str, question: str) -> list[str]:
    """Choice names of ``question`` in configuration order, each once."""
    rows = table(spark, data_dir, "config_choices").where(F.col("variable") == F.lit(question)).select("value").collect()
    return list(dict.fromkeys(r["value"] for r in rows))


def expand_multiselect(spark: SparkSession, data_dir: str, question: str = "assets") -> DataFrame:
    """One 0/1 column per configured choice of a multi-select question."""
    choices = configured_choices(spark, data_dir, question)
    df = scoring.expand_multiselect(respondents(spark, data_dir), question, choices)
    return df.select("respondent_id", *[f"{question}_{c}" for c in choices])


def segment_distribution(spark: SparkSession, data_dir: str, threshold: int | float = 70) -> DataFrame:
    """Respondents, doubtful respondents and dead ends per stratum and segment."""
    model = load_model(spark, data_dir, None, STRATA)
    df = respondents(spark, data_dir)
    typed = scoring.type_rows(df, model, F.col("location"), threshold=threshold)
    return summaries.segment_distribution(spark, typed, model)


def routing_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by stratum (as given), stop node and route status."""
    typed = typed_respondents(spark, data_dir, resolve_deadends=False)
    return typed.groupBy("stratum", "node_id", "route_status").agg(F.count(F.lit(1)).alias("n"))


def node_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows reaching and stopping at each node of the latest stratum trees."""
    model = load_model(spark, data_dir, None, STRATA)
    typed = scoring.type_rows(respondents(spark, data_dir), model, F.col("location"))
    return summaries.node_flow(spark, typed, model)


def questions_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions asked per respondent, a repeated variable counting once."""
    typed = typed_respondents(spark, data_dir)
    return typed.select(
        "respondent_id", "stratum", F.col("n_asked").cast("int"), F.col("n_questions").cast("int"),
        F.col("n_repeats_saved").cast("int"),
    )


def interview_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of distinct questions asked, per stratum, with shares."""
    typed = typed_respondents(spark, data_dir).where(F.col("stratum").isin(*STRATA))
    counts = typed.groupBy("stratum", F.col("n_questions").cast("int").alias("n_questions")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = counts.groupBy("stratum").agg(F.sum("n").alias("total"))
    return counts.join(totals, "stratum").select(
        "stratum", "n_questions", "n", (F.col("n") / F.col("total")).alias("share")
    )


def enforce_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to model questions off the row's path nulled, with how many were nulled."""
    model = load_model(spark, data_dir, None, STRATA)
    base = respondents(spark, data_dir)
    typed = scoring.type_rows(base, model, F.col("location"))
    questions = scoring.model_questions(model, base.columns)
    return scoring.enforce_relevance(typed, questions).select("respondent_id", *questions, "n_nulled")


def threshold_sweep(spark: SparkSession, data_dir: str, step: int = 10) -> DataFrame:
    """Flagged rows per stratum for thresholds 0, step, ..., 100.

    Rows are first reduced to counts per (stratum, largest count, node total); only those few
    groups are expanded over the thresholds.
    """
    typed = typed_respondents(spark, data_dir).where(
        F.col("segment").isNotNull() & F.col("stratum").isin(*STRATA)
    )
    groups = typed.groupBy(
        "stratum", F.col("node_facts.max_count").alias("m"), F.col("node_facts.n").alias("t")
    ).agg(F.count(F.lit(1)).alias("rows"))
    thresholds = F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(step))).alias("threshold")
    swept = groups.select("stratum", "m", "t", "rows", thresholds)
    return swept.groupBy("stratum", F.col("threshold").cast("int").alias("threshold")).agg(
        F.sum("rows").alias("n_typed"),
        F.sum(F.when(F.lit(100) * F.col("m") < F.col("threshold") * F.col("t"), F.col("rows")).otherwise(0)).alias("n_low"),
    )


def typing_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned segment against the study's segment, per stratum."""
    typed = typed_respondents(spark, data_dir).where(F.col("stratum").isin(*STRATA))
    counts = typed.groupBy("stratum", "study_segment", "segment").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("agree", F.col("study_segment") == F.col("segment"))


def compare_model_versions(spark: SparkSession, data_dir: str, old: str = "v9", new: str = "v10") -> DataFrame:
    """Segments two model versions assign to the same rows, typed in one projection."""
    old_model = load_model(spark, data_dir, old)
    new_model = load_model(spark, data_dir, new)
    df = respondents(spark, data_dir)
    a = scoring.type_rows(df, old_model, F.col("location")).select(*df.columns, F.col("segment").alias("old_segment"))
    b = scoring.type_rows(a, new_model, F.col("location")).select("old_segment", F.col("segment").alias("new_segment"))
    return b.groupBy("old_segment", "new_segment").agg(F.count(F.lit(1)).alias("n"))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each segment's respondents answered: per (stratum, segment, model question), the
    segment's rows, the rows answering, the mean of numeric answers (NaN not counted) and, for
    other questions, the most common answer (ties to the smallest text) and its share.

    Numeric and text answers are aggregated separately with partial aggregation; the most common
    answer is found with two small aggregations, never by collecting a group's answers.
    """
    model = load_model(spark, data_dir, None, STRATA)
    base = respondents(spark, data_dir)
    typed = scoring.type_rows(base, model, F.col("location"), question_columns=base.columns)
    typed = typed.where(F.col("segment").isNotNull() & F.col("stratum").isin(*STRATA))
    questions = scoring.model_questions(model, base.columns)
    types = {f.name: f.dataType for f in base.schema.fields}
    numeric = [q for q in questions if isinstance(types[q], NumericType)]
    text = [q for q in questions if q not in numeric]
    keys = ["stratum", "segment"]
    sizes = typed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    parts = []
    if numeric:
        cells = F.array(*[F.struct(F.lit(q).alias("variable"), F.col(q).cast("double").alias("x")) for q in numeric])
        num = typed.select(*keys, F.inline(cells)).where(F.col("x").isNotNull() & ~F.isnan("x"))
        parts.append(
            num.groupBy(*keys, "variable").agg(F.count(F.lit(1)).alias("n_answered"), F.avg("x").alias("mean_value"))
            .select(*keys, "variable", "n_answered", "mean_value",
                    F.lit(None).cast("string").alias("top_value"), F.lit(None).cast("double").alias("top_share"))
        )
    if text:
        cells = F.array(*[F.struct(F.lit(q).alias("variable"), F.col(q).cast("string").alias("v")) for q in text])
        counts = (
            typed.select(*keys, F.inline(cells)).where(F.col("v").isNotNull())
            .groupBy(*keys, "variable", "v").agg(F.count(F.lit(1)).alias("c"))
        )
        per_q = counts.groupBy(*keys, "variable").agg(F.sum("c").alias("n_answered"), F.max("c").alias("top_c"))
        top = (
            counts.join(per_q, [*keys, "variable"])
            .where(F.col("c") == F.col("top_c"))
            .groupBy(*keys, "variable", "n_answered", "top_c")
            .agg(F.min("v").alias("top_value"))
        )
        parts.append(
            top.select(*keys, "variable", "n_answered", F.lit(None).cast("double").alias("mean_value"), "top_value",
                       (F.col("top_c") / F.col("n_answered")).alias("top_share"))
        )
    profiles = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return sizes.join(profiles, keys).select(
        *keys, "variable", "n_rows", F.col("n_answered").cast("long").alias("n_answered"), "mean_value", "top_value", "top_share"
    )
