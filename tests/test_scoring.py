"""Routing statuses, ties, thresholds and model selection on made-up models and rows."""

import json

import pytest
from pyspark.sql import functions as F

from sondage.operators import models, scoring
from sondage.plans import common, typing

# Made-up model for the test: a numeric split on x (x < 10 left), then a factor split on c.
DOC = {
    "nodes": [
        {"node": 1, "var": "x", "ncat": -1, "index": 10, "counts": [50, 50]},
        {"node": 2, "var": "c", "ncat": 3, "index": 1, "counts": [30, 20]},
        {"node": 4, "var": "<leaf>", "counts": [21, 9]},
        {"node": 5, "var": "<leaf>", "counts": [9, 11]},
        {"node": 3, "var": "<leaf>", "counts": [20, 30]},
    ],
    "ylevels": ["A", "B"],
    "xlevels": {"c": ["p", "q", "r"]},
    "csplit": [[1, 3, 2]],
}
ROWS = "id long, stratum string, x double, c string"


def model_of(spark, docs: dict[str, dict]):
    rows = [(i + 1, "v1", f"cart_{s}.json" if s != "all" else "cart.json", json.dumps(d)) for i, (s, d) in enumerate(docs.items())]
    df = spark.createDataFrame(rows, "doc_id long, version string, file_name string, body string")
    collected = models.tree_nodes(df).collect()
    ids = models.choose_files([(r["doc_id"], r["stratum"]) for r in collected], "v1")
    return models.model_from_rows(collected, "v1", ids)


def typed(spark, data, threshold=0, resolve=True):
    m = model_of(spark, {"urban": DOC, "rural": DOC})
    df = spark.createDataFrame(data, ROWS)
    out = scoring.type_rows(df, m, F.col("stratum"), threshold=threshold, resolve_deadends=resolve)
    return {r["id"]: r.asDict() for r in out.collect()}


def test_every_status(spark):
    out = typed(spark, [
        (1, "urban", 3.0, "p"), (2, "urban", 3.0, "q"), (3, "urban", 3.0, "r"), (4, "urban", 3.0, None),
        (5, "urban", None, "p"), (6, "urban", float("nan"), "p"), (7, "urban", 10.0, None), (8, "Urban", 3.0, "p"),
        (9, None, 3.0, "p"), (10, "urban", 3.0, "P"),
    ])
    got = {i: (r["node_id"], r["route_status"], r["segment"]) for i, r in out.items()}
    assert got == {
        1: (4, "leaf", "A"), 2: (5, "leaf", "B"), 3: (2, "deadend", "A"), 4: (2, "missing", None),
        5: (1, "missing", None), 6: (1, "missing", None), 7: (3, "leaf", "B"), 8: (None, "no_model", None),
        9: (None, "no_model", None), 10: (2, "deadend", "A"),
    }


def test_deadends_keep_no_segment_unless_resolved(spark):
    out = typed(spark, [(1, "urban", 3.0, "r")], resolve=False)
    assert out[1]["route_status"] == "deadend" and out[1]["segment"] is None


def test_threshold_compares_counts_exactly(spark):
    # Leaf 4 sits at exactly 70 percent (21 of 30): not flagged at 70, flagged at 71.
    at70 = typed(spark, [(1, "urban", 3.0, "p"), (2, "urban", 3.0, "q")], threshold=70)
    assert at70[1]["confidence"] == pytest.approx(70.0) and at70[1]["low_confidence"] is False
    assert at70[2]["low_confidence"] is True
    assert typed(spark, [(1, "urban", 3.0, "p")], threshold=71)[1]["low_confidence"] is True
    assert typed(spark, [(1, "urban", 3.0, "p")], threshold=0)[1]["low_confidence"] is False


def test_missing_rows_have_no_confidence(spark):
    out = typed(spark, [(1, "urban", None, "p")], threshold=70)
    assert out[1]["confidence"] is None and out[1]["low_confidence"] is None


def test_ties_go_to_the_first_class(spark):
    tie = json.loads(json.dumps(DOC))
    tie["nodes"][4]["counts"] = [25, 25]
    m = model_of(spark, {"all": tie})
    out = scoring.type_rows(spark.createDataFrame([(1, "x", 50.0, "p")], ROWS), m).collect()[0]
    assert (out["stratum"], out["node_id"], out["segment"], out["confidence"]) == ("all", 3, "A", 50.0)


def test_numeric_split_with_ncat_plus_one_sends_high_values_left(spark):
    doc = json.loads(json.dumps(DOC))
    doc["nodes"][0]["ncat"] = 1
    m = model_of(spark, {"all": doc})
    out = {r["id"]: r["node_id"] for r in scoring.type_rows(spark.createDataFrame([(1, "", 10.0, "p"), (2, "", 9.9, "p")], ROWS), m).collect()}
    assert out == {1: 4, 2: 3}


def test_single_model_takes_precedence_and_duplicates_are_rejected():
    assert models.choose_files([(1, "urban"), (2, "rural"), (3, "all")], "v") == {"all": 3}
    assert models.choose_files([(1, "urban"), (2, "rural")], "v") == {"urban": 1, "rural": 2}
    with pytest.raises(LookupError, match="several"):
        models.choose_files([(1, "urban"), (2, "urban"), (3, "rural")], "v")
    with pytest.raises(LookupError, match="neither"):
        models.choose_files([(1, "urban")], "v")
    with pytest.raises(LookupError, match="no model for strata"):
        models.choose_files([(1, "all")], "v", ("urban", "rural"))


def test_model_file_names(spark):
    names = ["cart.json", "cart_urban.json", "x/cart_rural.json", "cart_urban_backup.json", "urban/cart.json", "m.csv", "CART.json"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = [r[0] for r in df.select(models.file_stratum(F.col("file_name"))).collect()]
    assert got == ["all", "urban", "rural", None, None, None, None]


def test_versions_resolve_by_time_not_name(spark, sf001):
    assert common.load_model(spark, sf001).version == "v10"
    with pytest.raises(LookupError, match="v99"):
        common.load_model(spark, sf001, "v99")
    with pytest.raises(LookupError, match="several"):
        common.load_model(spark, sf001, "v8", ("urban", "rural"))


def test_scoring_keeps_every_row_and_is_one_stage(spark, sf001):
    df = typing.typed_respondents(spark, sf001)
    assert df.count() == typing.respondents(spark, sf001).count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_node_inflow_balances(spark, sf001):
    flow = {(r["stratum"], r["node_id"]): r for r in typing.node_flow(spark, sf001).collect()}
    for (s, k), r in flow.items():
        children = [flow[(s, c)]["n_reached"] for c in (2 * k, 2 * k + 1) if (s, c) in flow]
        assert r["n_reached"] == r["n_stopped"] + sum(children)


def test_segment_distribution_counts_every_row(spark, sf001):
    dist = typing.segment_distribution(spark, sf001).collect()
    assert sum(r["n"] for r in dist) == typing.respondents(spark, sf001).count()
    assert {(r["stratum"], r["segment"]) for r in dist} >= {("urban", "U4"), ("rural", "R2")}


def test_typing_switches(spark, sf001):
    base = {r["respondent_id"]: r for r in typing.type_respondents(spark, sf001).collect()}
    unmerged = typing.type_respondents_with(spark, sf001, merge_duplicate_questions=False).collect()
    assert all(r["n_repeats_saved"] == 0 for r in unmerged)
    assert any(r["n_questions"] > base[r["respondent_id"]]["n_questions"] for r in unmerged)
    strict = typing.type_respondents_with(spark, sf001, resolve_deadends=False, threshold=70, skip_unavailable_choices=True).collect()
    assert all(r["segment"] is None for r in strict if r["route_status"] == "deadend")
    assert sum(r["n_unavailable"] for r in strict) == sum(1 for r in strict if r["route_status"] == "deadend")
    assert any(r["low_confidence"] for r in strict)
    screened = typing.type_respondents_with(spark, sf001, screening=True).collect()
    assert any(r["route_status"] == "screened_out" for r in screened)


def test_node_ids_are_64_bit(spark):
    m = model_of(spark, {"urban": DOC, "rural": DOC})
    typed = scoring.type_rows(spark.createDataFrame([(1, "urban", 3.0, "p")], ROWS), m, F.col("stratum"))
    assert typed.schema["node_id"].dataType.simpleString() == "bigint"


def test_model_file_statuses(spark):
    # Made-up file lists: v1 single model beside strata, v2 two urban files, v3 two single models, v4 clean strata.
    files = [
        (1, "v1", "cart.json"), (2, "v1", "cart_urban.json"), (3, "v1", "cart_rural.json"), (4, "v1", "notes.csv"),
        (5, "v2", "cart_urban.json"), (6, "v2", "old/cart_urban.json"), (7, "v2", "cart_rural.json"),
        (8, "v3", "cart.json"), (9, "v3", "backup/cart.json"), (10, "v3", "cart_urban.json"),
        (11, "v4", "cart_urban.json"), (12, "v4", "cart_rural.json"),
    ]
    df = spark.createDataFrame(files, "doc_id long, version string, file_name string")
    got = {r["doc_id"]: (r["stratum"], r["status"], r["version_usable"]) for r in models.classify_model_files(df).collect()}
    assert got == {
        1: ("all", "model", True), 2: ("urban", "shadowed", True), 3: ("rural", "shadowed", True), 4: (None, "other", True),
        5: ("urban", "duplicate", False), 6: ("urban", "duplicate", False), 7: ("rural", "model", False),
        8: ("all", "duplicate", False), 9: ("all", "duplicate", False), 10: ("urban", "model", False),
        11: ("urban", "model", True), 12: ("rural", "model", True),
    }
