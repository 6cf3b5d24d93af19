"""From raw documents to training sequences: filter, clean, deduplicate, decontaminate and pack.

Each stage takes the session, the documents left so far and the data folder. A null text counts as an empty
document; further columns are passed on unread.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondage.llm.benchmark_leaks import benchmark_leaks
from sondage.llm.common_lines import drop_common_lines
from sondage.llm.near_duplicates import near_duplicates
from sondage.llm.packing import pack_documents
from sondage.llm.quality_rules import quality_rules
from sondage.llm.working_tables import keep
from sondage.sources.tables import read_table


def _columns(docs: DataFrame) -> list:
    """The columns of ``docs`` from an operator's ``row`` and ``text``."""
    return [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules(docs).where("kept").select(_columns(docs))


def without_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them have; ``n_chars``, if there, is counted anew.

    Documents that mostly consist of such lines are copies. They stay whole, so that the next stage finds them and keeps one of them.
    """
    out = drop_common_lines(docs, most_percent=50).select(_columns(docs))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Rows with a null id stay; rows that share an id stay or go together."""
    fate = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    return docs.join(fate.where("not kept"), "doc_id", "left_anti")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that give no benchmark item away."""
    leaks = benchmark_leaks(docs, read_table(spark, data_dir, "benchmark")).select("key").distinct()
    return docs.join(leaks, F.xxhash64(docs["doc_id"], docs["text"]) == leaks["key"], "left_anti")


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_common_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table; each result is written to the shared folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
