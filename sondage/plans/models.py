"""Jobs over the model dataset: file selection, the node table and diagram edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondage.functions.labels import label_in
from sondage.operators import models as M
from sondage.plans.common import STRATA, table
from sondage.sources.versions import resolve_version
from sondage.sources.versions import scan_version as read_version

NODE_COLUMNS = [
    "doc_id", "version", "stratum", "node_id", "depth", "is_leaf", "variable", "ncat", "threshold",
    "left_levels", "right_levels", "class_counts", "n", "segment", "confidence",
]


def model_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file of every version with its stratum, status and whether the version is usable."""
    return M.classify_model_files(table(spark, data_dir, "cart_documents"))


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node table of every model document of every version."""
    return M.tree_nodes(table(spark, data_dir, "cart_documents")).select(*NODE_COLUMNS)


def scan_version(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """The files of ``version``, or of the newest version when none is named."""
    return read_version(table(spark, data_dir, "dataset_versions"), table(spark, data_dir, "cart_documents"), version)


def stratum_nodes(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Node table of the version's urban and rural trees (both required)."""
    docs = table(spark, data_dir, "cart_documents")
    chosen = resolve_version(table(spark, data_dir, "dataset_versions"), version)
    ids = M.choose_model_files(docs, chosen, STRATA)
    return M.tree_nodes(docs.where(F.col("doc_id").isin(list(ids.values()))))


def diagram_edges(nodes: DataFrame) -> DataFrame:
    """One row per non-root node: the parent's condition for reaching it and the child's size,
    majority segment and leaf flag."""
    child = nodes.select(
        "doc_id", "stratum", F.col("node_id").alias("child_id"), F.floor(F.col("node_id") / 2).cast("long").alias("parent_id"),
        F.col("n").alias("child_n"), F.col("segment").alias("child_segment"), F.col("is_leaf").alias("child_is_leaf"),
        F.col("class_counts").alias("child_counts"),
    ).where(F.col("child_id") > 1)
    parent = nodes.select(
        "doc_id", F.col("node_id").alias("parent_id"), "variable", "ncat", "threshold", "left_levels", "right_levels"
    )
    e = child.join(parent, ["doc_id", "parent_id"])
    is_left = F.col("child_id") % 2 == 0
    numeric = F.col("ncat").isin(-1, 1)
    less_goes_left = F.col("ncat") == -1
    operator = F.when(numeric, F.when(is_left == less_goes_left, F.lit("<")).otherwise(F.lit(">="))).otherwise(F.lit("in"))
    return e.select(
        "stratum", "child_id", "parent_id", "variable", operator.alias("operator"),
        F.when(numeric, F.col("threshold")).alias("threshold"),
        F.when(~numeric, F.when(is_left, F.col("left_levels")).otherwise(F.col("right_levels"))).alias("levels"),
        "child_n", "child_segment", "child_is_leaf", "child_counts",
    )


def cart_diagram_edges(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Diagram edges of the latest urban and rural trees."""
    return diagram_edges(stratum_nodes(spark, data_dir, version)).drop("child_counts")


def form_diagram_flow(
    spark: SparkSession, data_dir: str, threshold: int | float = 70, language: str = "English (en)", version: str | None = None
) -> DataFrame:
    """Diagram edges with question, choice and segment labels, leaves flagged below threshold."""
    edges = diagram_edges(stratum_nodes(spark, data_dir, version))
    questions = table(spark, data_dir, "config_questions").select("variable", F.col("labels").alias("q_labels")).dropDuplicates(["variable"])
    choices = table(spark, data_dir, "config_choices").select("variable", "value", F.col("labels").alias("c_labels")).dropDuplicates(["variable", "value"])
    segments = table(spark, data_dir, "config_segments").select(
        "stratum", F.col("segment").alias("child_segment"), F.col("labels").alias("s_labels")
    ).dropDuplicates(["stratum", "child_segment"])
    with_q = edges.join(questions, "variable", "left").join(segments, ["stratum", "child_segment"], "left")
    exploded = with_q.select("stratum", "child_id", F.posexplode_outer("levels").alias("pos", "level"), "variable")
    labelled = exploded.join(choices, (exploded.variable == choices.variable) & (exploded.level == choices.value), "left")
    choice_labels = (
        labelled.where(F.col("level").isNotNull())
        .groupBy("stratum", "child_id")
        .agg(F.sort_array(F.collect_list(F.struct("pos", label_in(F.col("c_labels"), language, F.col("level")).alias("label")))).alias("ls"))
        .select("stratum", "child_id", F.col("ls.label").alias("choice_labels"))
    )
    out = with_q.join(choice_labels, ["stratum", "child_id"], "left")
    leaf = F.col("child_is_leaf")
    max_count = F.array_max(F.col("child_counts"))
    return out.select(
        "stratum", "child_id", "parent_id",
        label_in(F.col("q_labels"), language, F.col("variable")).alias("question_label"),
        F.when(F.col("operator") == "in", F.coalesce(F.col("choice_labels"), F.array().cast("array<string>"))).alias("choice_labels"),
        F.when(leaf, label_in(F.col("s_labels"), language, F.col("child_segment"))).alias("segment_label"),
        F.when(leaf, F.lit(100) * max_count < F.lit(threshold) * F.col("child_n")).alias("low_confidence"),
    )
