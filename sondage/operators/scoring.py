"""Typing respondents: routing every row down its stratum's tree in one projection.

A tree is compiled into one nested ``CASE`` expression that yields a route code
(``node_id * 4 + status``), so scoring is a map-only stage over the respondent scan, with no
join and no shuffle. Node facts (segment, counts, the questions on the path) come from a small
map literal built from the collected model. Both are generated as SQL expression text, one
``expr`` per tree, which keeps building them cheap for trees of any size. Routing is
three-valued on purpose: a NULL or NaN answer stops with 'missing' and an answer outside both
branches stops with 'deadend'; nothing falls through to the right branch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondage.functions.sqltext import ident, sql_double, sql_string
from sondage.functions.tokens import has_choice
from sondage.operators.models import Model, Tree

LEAF, MISSING, DEADEND = 0, 1, 2
REQUIRED_TYPES = ("integer", "decimal", "select_one", "text")


def base_question(variable: str, columns: list[str]) -> str:
    """The data column a split variable reads: itself, or q for a derived ``<q>_<choice>``."""
    if variable in columns:
        return variable
    candidates = [c for c in columns if variable.startswith(c + "_") and len(variable) > len(c) + 1]
    if not candidates:
        raise KeyError(f"model variable {variable!r} is neither a column nor a choice of one")
    return max(candidates, key=len)


def answer_sql(variable: str, columns: list[str]) -> str:
    """SQL for a split variable's answer; ``<q>_<choice>`` is 1/0 on q's tokens, NULL if q is."""
    if variable in columns:
        return ident(variable)
    q = base_question(variable, columns)
    return f"CAST(array_contains(split({ident(q)}, '\\\\s+'), {sql_string(variable[len(q) + 1:])}) AS INT)"


def route_sql(tree: Tree, columns: list[str]) -> str:
    """Nested CASE routing a row from the root; yields ``node_id * 4 + status``."""

    def build(k: int) -> str:
        nd = tree.nodes[k]
        if nd.is_leaf:
            return str(k * 4 + LEAF)
        left, right = build(2 * k), build(2 * k + 1)
        if nd.numeric:
            x = f"CAST({answer_sql(nd.variable, columns)} AS DOUBLE)"
            lt_side, ge_side = (left, right) if nd.ncat == -1 else (right, left)
            return (
                f"CASE WHEN {x} IS NULL OR isnan({x}) THEN {k * 4 + MISSING} "
                f"WHEN {x} < {sql_double(nd.threshold)} THEN {lt_side} ELSE {ge_side} END"
            )
        x = f"CAST({answer_sql(nd.variable, columns)} AS STRING)"
        goes_left = f"{x} IN ({', '.join(sql_string(v) for v in nd.left_levels)})" if nd.left_levels else "false"
        goes_right = f"{x} IN ({', '.join(sql_string(v) for v in nd.right_levels)})" if nd.right_levels else "false"
        return (
            f"CASE WHEN {x} IS NULL THEN {k * 4 + MISSING} WHEN {goes_left} THEN {left} "
            f"WHEN {goes_right} THEN {right} ELSE {k * 4 + DEADEND} END"
        )

    return build(1)


def per_stratum_sql(model: Model, stratum_sql: str, make: Callable[[Tree], str]) -> str:
    """``make(tree)`` for the row's stratum; NULL for a stratum without a tree."""
    if not model.stratified:
        return make(model.trees["all"])
    arms = " ".join(f"WHEN {stratum_sql} = {sql_string(s)} THEN {make(t)}" for s, t in sorted(model.trees.items()))
    return f"CASE {arms} END"


def _array_sql(values: list[str]) -> str:
    return f"CAST(array({', '.join(sql_string(v) for v in values)}) AS ARRAY<STRING>)"


def node_facts_sql(tree: Tree, columns: list[str]) -> str:
    """Map literal node_id -> facts about the node and the path from the root to it."""
    entries = []
    for k, nd in sorted(tree.nodes.items()):
        inner_on_path = [tree.nodes[p] for p in tree.path(k) if not tree.nodes[p].is_leaf]
        variables = [p.variable for p in inner_on_path]
        questions = sorted({base_question(v, columns) for v in variables})
        numeric = "NULL" if nd.is_leaf else ("true" if nd.numeric else "false")
        fields = ", ".join(
            [
                f"'segment', CAST({sql_string(nd.segment)} AS STRING)",
                f"'max_count', CAST({nd.max_count} AS BIGINT)",
                f"'n', CAST({nd.n} AS BIGINT)",
                f"'is_leaf', {'true' if nd.is_leaf else 'false'}",
                f"'variable', CAST({sql_string(nd.variable)} AS STRING)",
                f"'numeric', CAST({numeric} AS BOOLEAN)",
                f"'n_asked', {len(variables)}",
                f"'n_questions', {len(dict.fromkeys(variables))}",
                f"'path_questions', {_array_sql(questions)}",
                f"'path_variables', {_array_sql(variables)}",
                f"'depth', {len(tree.path(k)) - 1}",
                f"'levels', {_array_sql(nd.left_levels + nd.right_levels)}",
            ]
        )
        entries.append(f"CAST({k} AS BIGINT), named_struct({fields})")
    return f"map({', '.join(entries)})"


def node_facts(model: Model, stratum_col: str, node_col: str, columns: list[str]) -> Column:
    """Facts of (stratum, node): segment, counts, split variable and path summaries."""

    def lookup(tree: Tree) -> str:
        return f"try_element_at({node_facts_sql(tree, columns)}, {node_col})"

    return F.expr(per_stratum_sql(model, stratum_col, lookup))


def type_rows(
    df: DataFrame,
    model: Model,
    stratum: Column | None = None,
    *,
    resolve_deadends: bool = True,
    threshold: int | float = 0,
    eligible: Column | None = None,
    question_columns: list[str] | None = None,
) -> DataFrame:
    """Route every row and add the typing columns.

    Adds ``stratum`` (the given column as is; 'all' for a single model), ``node_id``,
    ``route_status`` ('leaf', 'deadend', 'missing', 'no_model', 'screened_out'), ``segment``,
    ``confidence`` (0-100), ``low_confidence`` (100 x largest count < threshold x node total,
    compared on counts), ``n_asked``, ``n_questions``, ``n_repeats_saved`` and ``node_facts``.
    Every input row gives exactly one output row. ``question_columns`` (default: the input's
    columns) are the answer columns that derived variables such as ``assets_phone`` map back to.
    """
    columns = df.columns
    base_cols = question_columns if question_columns is not None else columns
    s_col = F.lit("all") if not model.stratified else (stratum if stratum is not None else F.col("location"))
    typed = df.withColumn("stratum", s_col)
    code = F.expr(per_stratum_sql(model, "`stratum`", lambda t: route_sql(t, columns))).cast("long")
    if eligible is not None:
        typed = typed.withColumn("_eligible", eligible)
        code = F.when(F.col("_eligible"), code)
    typed = typed.withColumn("_route", code)
    route = F.col("_route")
    status_code = route.bitwiseAND(F.lit(3))
    unrouted = F.lit("no_model")
    if eligible is not None:
        unrouted = F.when(F.col("_eligible"), F.lit("no_model")).otherwise(F.lit("screened_out"))
    status = (
        F.when(route.isNull(), unrouted)
        .when(status_code == LEAF, F.lit("leaf"))
        .when(status_code == MISSING, F.lit("missing"))
        .otherwise(F.lit("deadend"))
    )
    typed = typed.withColumns({"node_id": F.shiftright(route, 2), "route_status": status})
    typed = typed.withColumn("node_facts", node_facts(model, "`stratum`", "`node_id`", base_cols))
    facts = F.col("node_facts")
    keeps_segment = (F.col("route_status") == "leaf") | (
        (F.col("route_status") == "deadend") if resolve_deadends else F.lit(False)
    )
    typed = typed.withColumn("segment", F.when(keeps_segment, facts["segment"]))
    has_seg = F.col("segment").isNotNull()
    n_q = F.coalesce(facts["n_questions"], F.lit(0))
    n_a = F.coalesce(facts["n_asked"], F.lit(0))
    return typed.withColumns(
        {
            "confidence": F.when(has_seg, F.lit(100.0) * facts["max_count"] / facts["n"]),
            "low_confidence": F.when(has_seg, F.lit(100) * facts["max_count"] < F.lit(threshold) * facts["n"]),
            "n_asked": n_a,
            "n_questions": n_q,
            "n_repeats_saved": n_a - n_q,
        }
    ).drop("_route", "_eligible")


def enforce_relevance(typed: DataFrame, questions: list[str]) -> DataFrame:
    """NULL each answer in ``questions`` whose variable is not split on along the row's path.

    Rows without a path ('no_model') lose all of them. ``n_nulled`` counts answers that were set
    (NaN included) and became NULL.
    """
    on_path = {q: F.array_contains(F.col("node_facts.path_questions"), F.lit(q)) for q in questions}
    kept = {q: F.when(on_path[q], F.col(ident(q))) for q in questions}
    nulled = [(F.col(ident(q)).isNotNull() & ~F.coalesce(on_path[q], F.lit(False))).cast("int") for q in questions]
    n_nulled = sum(nulled[1:], nulled[0]) if nulled else F.lit(0)
    return typed.withColumn("n_nulled", n_nulled.cast("int")).withColumns(kept)


def expand_multiselect(df: DataFrame, question: str, choices: list[str]) -> DataFrame:
    """One 0/1 column ``<question>_<choice>`` per choice; NULL answers give NULL columns."""
    return df.withColumns({f"{question}_{c}": has_choice(F.col(ident(question)), c) for c in choices})


def model_questions(model: Model, columns: list[str]) -> list[str]:
    """Data columns the model's split variables read, in table column order."""
    used = {base_question(v, columns) for v in model.split_variables()}
    return [c for c in columns if c in used]
