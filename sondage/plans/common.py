"""Shared loading steps for the jobs: tables, models and configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondage.operators.models import Model, choose_files, collect_model, model_from_rows, tree_nodes
from sondage.sources.tables import read_table
from sondage.sources.versions import resolve_version

STRATA = ("urban", "rural")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def load_model(
    spark: SparkSession, data_dir: str, version: str | None = None, require: tuple[str, ...] = ()
) -> Model:
    """The trees of ``version`` (default: newest ``created_at``) as a collected model.

    One job: the version is resolved inside the plan and the node rows of its model files are
    collected together (a model is a few dozen rows).
    """
    versions = table(spark, data_dir, "dataset_versions")
    docs = table(spark, data_dir, "cart_documents")
    if version is None:
        latest = versions.agg(F.max_by("version", "created_at").alias("version"))
        of_version = docs.join(latest, "version", "left_semi")
    else:
        of_version = docs.where(F.col("version") == F.lit(version))
    rows = tree_nodes(of_version).collect()
    if not rows:
        chosen = resolve_version(versions, version)
        raise LookupError(f"version {chosen} has no model file")
    chosen = rows[0]["version"]
    doc_ids = choose_files([(r["doc_id"], r["stratum"]) for r in rows], chosen, require)
    return model_from_rows(rows, chosen, doc_ids)


def load_tree_file(spark: SparkSession, data_dir: str, version: str, file_name: str) -> Model:
    """One model file of a version, used as a single unstratified model."""
    docs = table(spark, data_dir, "cart_documents")
    rows = docs.where((F.col("version") == F.lit(version)) & (F.col("file_name") == F.lit(file_name))).select("doc_id").collect()
    if len(rows) != 1:
        raise LookupError(f"version {version} has {len(rows)} files named {file_name}")
    nodes = tree_nodes(docs.where(F.col("doc_id") == F.lit(rows[0]["doc_id"])))
    return collect_model(nodes, version, {"all": rows[0]["doc_id"]})


def multiselect_choices(spark: SparkSession, data_dir: str, model: Model, columns: list[str]) -> dict[str, list[str]]:
    """Configured choices of every multi-select question the model splits on by choice."""
    derived = {}
    for v in model.split_variables():
        if v not in columns:
            from sondage.operators.scoring import base_question

            derived.setdefault(base_question(v, columns), []).append(v)
    if not derived:
        return {}
    choices = table(spark, data_dir, "config_choices")
    rows = choices.where(F.col("variable").isin(list(derived))).select("variable", "value").distinct().collect()
    out: dict[str, list[str]] = {q: [] for q in derived}
    for r in sorted(rows, key=lambda r: (r["variable"], r["value"])):
        out[r["variable"]].append(r["value"])
    return out
