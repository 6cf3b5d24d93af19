"""CART model documents: which files are models, and their flattened node table.

Model files are JSON documents with ``nodes`` (``{node, var, ncat, index, counts}``; leaves have
``var`` '<leaf>'), ``ylevels`` (classes), ``xlevels`` (levels of each factor) and ``csplit`` (one
row per factor split: 1 = left, 3 = right, 2 = level not seen at the node), following rpart's
conventions: node k has children 2k (left) and 2k + 1 (right); ``ncat`` -1 sends ``x < index``
left, +1 sends ``x >= index`` left, and ``ncat`` > 1 is a factor split on ``csplit`` row
``index`` (1-based).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

LEAF = "<leaf>"

MODEL_SCHEMA = StructType(
    [
        StructField(
            "nodes",
            ArrayType(
                StructType(
                    [
                        StructField("node", LongType()),
                        StructField("var", StringType()),
                        StructField("ncat", IntegerType()),
                        StructField("index", DoubleType()),
                        StructField("counts", ArrayType(LongType())),
                    ]
                )
            ),
        ),
        StructField("ylevels", ArrayType(StringType())),
        StructField("xlevels", MapType(StringType(), ArrayType(StringType()))),
        StructField("csplit", ArrayType(ArrayType(IntegerType()))),
    ]
)


def file_stratum(file_name: Column) -> Column:
    """'all' for a single model, 'urban'/'rural' for stratum files, NULL for other files.

    The test is case-sensitive and on the whole name, folders included.
    """
    single = file_name.endswith("cart.json") & ~file_name.contains("urban") & ~file_name.contains("rural")
    return (
        F.when(single, F.lit("all"))
        .when(file_name.endswith("cart_urban.json"), F.lit("urban"))
        .when(file_name.endswith("cart_rural.json"), F.lit("rural"))
    )


def classify_model_files(documents: DataFrame) -> DataFrame:
    """Each file's stratum and status ('model', 'shadowed', 'duplicate', 'other'), and whether
    its version is usable: exactly one single model, or none and exactly one urban and one rural.
    """
    files = documents.select("doc_id", "version", "file_name", file_stratum(F.col("file_name")).alias("stratum"))
    per_version = files.groupBy("version").agg(
        F.count_if(F.col("stratum") == "all").alias("n_all"),
        F.count_if(F.col("stratum") == "urban").alias("n_urban"),
        F.count_if(F.col("stratum") == "rural").alias("n_rural"),
    )
    with_counts = files.join(per_version, "version", "left")
    n_same = (
        F.when(F.col("stratum") == "all", F.col("n_all"))
        .when(F.col("stratum") == "urban", F.col("n_urban"))
        .when(F.col("stratum") == "rural", F.col("n_rural"))
    )
    status = (
        F.when(F.col("stratum").isNull(), F.lit("other"))
        .when(n_same >= 2, F.lit("duplicate"))
        .when(F.col("stratum").isin("urban", "rural") & (F.col("n_all") == 1), F.lit("shadowed"))
        .otherwise(F.lit("model"))
    )
    usable = (F.col("n_all") == 1) | ((F.col("n_all") == 0) & (F.col("n_urban") == 1) & (F.col("n_rural") == 1))
    return with_counts.select(
        "doc_id", "version", "file_name", "stratum", status.alias("status"), usable.alias("version_usable")
    )


def _majority(counts: Column, ylevels: Column) -> Column:
    most = F.array_max(counts)
    return F.when(most > 0, F.try_element_at(ylevels, F.array_position(counts, most).cast("int")))


def tree_nodes(documents: DataFrame) -> DataFrame:
    """Flatten every model document into one row per (doc_id, node).

    Leaves have NULL variable, ncat, threshold and level lists. Numeric splits keep the cut
    point; factor splits list the levels sent left (code 1) and right (code 3) in xlevels order.
    ``segment`` is the class with the largest count (ties to the first of ylevels) and
    ``confidence`` that count as a percentage of the node's total; a node without counts has neither.
    """
    docs = documents.select(
        "doc_id", "version", file_stratum(F.col("file_name")).alias("stratum"), "body"
    ).where(F.col("stratum").isNotNull())
    parsed = docs.select(
        "doc_id", "version", "stratum", F.from_json("body", MODEL_SCHEMA).alias("m")
    )
    unreadable = F.raise_error(F.concat(F.lit("cannot read the nodes of model document "), F.col("doc_id").cast("string")))
    nodes = parsed.select(
        "doc_id", "version", "stratum",
        F.col("m.ylevels").alias("ylevels"), F.col("m.xlevels").alias("xlevels"),
        F.col("m.csplit").alias("csplit"), F.explode(F.coalesce("m.nodes", unreadable)).alias("nd"),
    )
    is_leaf = F.col("nd.var") == F.lit(LEAF)
    ncat = F.col("nd.ncat")
    numeric = ncat.isin(-1, 1)
    factor = ~is_leaf & ~numeric
    levels = F.try_element_at(F.col("xlevels"), F.col("nd.var"))
    codes = "try_element_at(csplit, CAST(nd.index AS INT))"

    def side(code: int) -> Column:
        return F.expr(f"filter(try_element_at(xlevels, nd.var), (x, i) -> try_element_at({codes}, i + 1) = {code})")

    counts = F.col("nd.counts")
    n = F.expr("aggregate(nd.counts, CAST(0 AS BIGINT), (acc, x) -> acc + x)")
    return nodes.select(
        "doc_id", "version", "stratum",
        F.col("nd.node").alias("node_id"),
        (F.length(F.bin(F.col("nd.node"))) - F.lit(1)).cast("int").alias("depth"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.col("nd.var")).alias("variable"),
        F.when(~is_leaf, ncat).alias("ncat"),
        F.when(~is_leaf & numeric, F.col("nd.index")).alias("threshold"),
        F.when(factor, side(1)).alias("left_levels"),
        F.when(factor, side(3)).alias("right_levels"),
        counts.alias("class_counts"),
        n.alias("n"),
        _majority(counts, F.col("ylevels")).alias("segment"),
        F.try_divide(F.lit(100.0) * F.array_max(counts), n).alias("confidence"),
        F.col("ylevels"),
        F.when(factor, levels).alias("xlevels"),
    )


@dataclass
class Node:
    node_id: int
    is_leaf: bool
    variable: str | None
    ncat: int | None
    threshold: float | None
    left_levels: list[str]
    right_levels: list[str]
    counts: list[int]
    segment: str | None
    xlevels: list[str] = field(default_factory=list)

    @property
    def n(self) -> int:
        return int(sum(self.counts))

    @property
    def max_count(self) -> int:
        return int(max(self.counts)) if self.counts else 0

    @property
    def numeric(self) -> bool:
        return self.ncat in (-1, 1)


@dataclass
class Tree:
    """One fitted tree: its nodes by heap number and its classes."""

    stratum: str
    doc_id: int
    ylevels: list[str]
    nodes: dict[int, Node] = field(default_factory=dict)

    def path(self, node_id: int) -> list[int]:
        """Heap numbers from the root to ``node_id`` inclusive."""
        out = []
        k = node_id
        while k >= 1:
            out.append(k)
            k //= 2
        return out[::-1]

    def split_variables(self) -> list[str]:
        return sorted({nd.variable for nd in self.nodes.values() if not nd.is_leaf and nd.variable})


@dataclass
class Model:
    """The trees in use for one model version, keyed by stratum ('all' for a single model)."""

    version: str
    trees: dict[str, Tree]

    @property
    def stratified(self) -> bool:
        return "all" not in self.trees

    def split_variables(self) -> list[str]:
        return sorted({v for t in self.trees.values() for v in t.split_variables()})


def choose_files(files: list[tuple[int, str]], version: str, require: tuple[str, ...] = ()) -> dict[str, int]:
    """doc_id per stratum of the files a version uses, from its (doc_id, stratum) pairs.

    A single model takes precedence over stratum files. Fails when two files share a stratum in
    use, when there is neither a single model nor both strata, or when a stratum in ``require``
    is missing.
    """
    by_stratum: dict[str, list[int]] = {}
    for doc_id, stratum in sorted(set(files)):
        by_stratum.setdefault(stratum, []).append(doc_id)
    if require:
        missing = [s for s in require if s not in by_stratum]
        if missing:
            raise LookupError(f"version {version} has no model for strata {missing}")
        chosen = {s: by_stratum[s] for s in require}
    elif "all" in by_stratum:
        chosen = {"all": by_stratum["all"]}
    elif "urban" in by_stratum and "rural" in by_stratum:
        chosen = {"urban": by_stratum["urban"], "rural": by_stratum["rural"]}
    else:
        raise LookupError(f"version {version} has neither a single model nor both stratum models")
    clashes = {s: ids for s, ids in chosen.items() if len(ids) > 1}
    if clashes:
        raise LookupError(f"version {version} has several model files for strata {sorted(clashes)}")
    return {s: ids[0] for s, ids in chosen.items()}


def choose_model_files(documents: DataFrame, version: str, require: tuple[str, ...] = ()) -> dict[str, int]:
    """:func:`choose_files` over the documents of ``version``; only file names are collected."""
    rows = (
        documents.where(F.col("version") == F.lit(version))
        .select("doc_id", file_stratum(F.col("file_name")).alias("stratum"))
        .where(F.col("stratum").isNotNull())
        .collect()
    )
    return choose_files([(r["doc_id"], r["stratum"]) for r in rows], version, require)


def model_from_rows(rows: list, version: str, doc_ids: dict[str, int]) -> Model:
    """Build the model from collected node-table rows of the chosen files."""
    stratum_of = {d: s for s, d in doc_ids.items()}
    trees: dict[str, Tree] = {}
    for r in rows:
        if r["doc_id"] not in stratum_of:
            continue
        s = stratum_of[r["doc_id"]]
        tree = trees.setdefault(s, Tree(stratum=s, doc_id=r["doc_id"], ylevels=list(r["ylevels"] or [])))
        tree.nodes[r["node_id"]] = Node(
            node_id=r["node_id"],
            is_leaf=bool(r["is_leaf"]),
            variable=r["variable"],
            ncat=r["ncat"],
            threshold=r["threshold"],
            left_levels=list(r["left_levels"] or []),
            right_levels=list(r["right_levels"] or []),
            counts=[int(c) for c in (r["class_counts"] or [])],
            segment=r["segment"],
            xlevels=list(r["xlevels"] or []),
        )
    for s, t in trees.items():
        if 1 not in t.nodes:
            raise ValueError(f"model {s} of version {version} has no root node")
        for nd in t.nodes.values():
            if not nd.is_leaf and (2 * nd.node_id not in t.nodes or 2 * nd.node_id + 1 not in t.nodes):
                raise ValueError(f"model {s} of version {version}: node {nd.node_id} lacks a child")
    missing = [s for s in doc_ids if s not in trees]
    if missing:
        raise ValueError(f"version {version}: model files for {missing} hold no nodes")
    return Model(version=version, trees=trees)


def collect_model(nodes: DataFrame, version: str, doc_ids: dict[str, int]) -> Model:
    """Bring the few nodes of the chosen files to the driver to compile scoring expressions."""
    rows = nodes.where(F.col("doc_id").isin(list(doc_ids.values()))).collect()
    return model_from_rows(rows, version, doc_ids)
