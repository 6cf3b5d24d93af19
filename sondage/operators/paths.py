"""Per-node views of routed rows: the decision path and the answers given along it.

A row's path is implied by its stop node (heap numbering: the ancestors of k are k >> j), so the
path is generated with ``sequence`` + ``posexplode`` on the routed row itself, with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondage.operators.models import Model
from sondage.functions.sqltext import sql_string
from sondage.operators.scoring import answer_sql, node_facts


def _answer_by_variable(model: Model, columns: list[str], variable_sql: str, kind: str) -> Column:
    """The row's answer to the split variable named by ``variable_sql`` (as double or text)."""
    target = "DOUBLE" if kind == "number" else "STRING"
    arms = " ".join(
        f"WHEN {variable_sql} = {sql_string(v)} THEN CAST({answer_sql(v, columns)} AS {target})"
        for v in model.split_variables()
    )
    return F.expr(f"CASE {arms} END") if arms else F.lit(None).cast(target.lower())


def decision_path(typed: DataFrame, model: Model, columns: list[str]) -> DataFrame:
    """One row per routed row and node on its path, root (step 0) to the stop node inclusive.

    ``answer_number`` holds the answer at numeric splits, ``answer_text`` at factor splits;
    ``branch`` is the side taken where routing continued and NULL at the stop node.
    """
    routed = typed.where(F.col("node_id").isNotNull())
    depth = F.col("node_facts.depth")
    steps = routed.select("*", F.posexplode(F.sequence(F.lit(0), depth)).alias("step", "_s"))
    here = F.expr("shiftright(node_id, cast(node_facts.depth - step as int))")
    steps = steps.withColumn("path_node", here)
    steps = steps.withColumn("step_facts", node_facts(model, "`stratum`", "`path_node`", columns))
    variable = F.col("step_facts.variable")
    numeric = F.col("step_facts.numeric")
    nxt = F.expr("shiftright(node_id, cast(node_facts.depth - step - 1 as int))")
    branch = F.when(F.col("step") < depth, F.when(nxt % 2 == 0, F.lit("left")).otherwise(F.lit("right")))
    return steps.select(
        "*",
        F.col("step").cast("int").alias("path_step"),
        variable.alias("path_variable"),
        F.when(numeric, _answer_by_variable(model, columns, "step_facts.variable", "number")).alias("answer_number"),
        F.when(~numeric, _answer_by_variable(model, columns, "step_facts.variable", "text")).alias("answer_text"),
        branch.alias("branch"),
    )


def unavailable_answers(typed: DataFrame, model: Model, columns: list[str]) -> DataFrame:
    """Rows whose ``answer`` at a factor split is not among the node's available levels.

    Such an answer has no branch, so it can only be found where routing came to a dead end.
    """
    dead = typed.where((F.col("route_status") == "deadend") & ~F.col("node_facts.numeric"))
    dead = dead.withColumn("answer", stop_answer_text(dead, model, columns))
    return dead.where(F.col("answer").isNotNull() & ~F.array_contains(F.col("node_facts.levels"), F.col("answer")))


def stop_answer_text(typed: DataFrame, model: Model, columns: list[str]) -> Column:
    """The exact text of the row's answer to its stop node's split variable."""
    return _answer_by_variable(model, columns, "node_facts.variable", "text")


def missing_required(typed: DataFrame, questions: DataFrame, required_types: tuple[str, ...]) -> DataFrame:
    """Rows that stopped on an unanswered required question (integer, decimal, select_one or
    text in the configuration); derived and unconfigured variables are not required."""
    required = questions.where(F.col("type").isin(*required_types)).select(F.col("variable").alias("_var")).distinct()
    stopped = typed.where(F.col("route_status") == "missing").withColumn("_var", F.col("node_facts.variable"))
    return stopped.join(required, "_var", "left_semi").withColumn("variable", F.col("_var")).drop("_var")
