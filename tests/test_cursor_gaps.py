"""Gaps of a sync by cursor, against applying every pull in order to plain dicts."""

import datetime as dt
import random

import pytest

from sondage.operators import cursor_gaps
from sondage.operators.cursor_gaps import cursor_sync_gaps
from sondage.plans import submissions

LANDING = ("seq", "form_id", "is_deleted", "export_mode", "exported_at")


def _tables(lines):
    """The tables of one form after every pull: with every line, and with those that a cursor asks for."""
    true, stored = {}, {}
    for pulled in sorted({r["exported_at"] for r in lines}):
        pull = sorted((r for r in lines if r["exported_at"] == pulled), key=lambda r: r["seq"])
        latest = max((r["date_de_modification"] for r in stored.values()), default=None)
        for table, since in ((true, ""), (stored, latest[:10] if latest else "")):
            full = pull[0]["export_mode"] == "full"
            if full:
                table.clear()
            own = [r for r in pull if full or r["date_de_modification"] >= since]
            table.update({int(r["id_du_formulaire"]): r for r in own if not r["is_deleted"]})
            for r in own:
                if r["is_deleted"] and not full:
                    table.pop(int(r["id_du_formulaire"]), None)
    return true, stored


def _expected(lines):
    out = set()
    time = lambda r: r and dt.datetime.fromisoformat(r["date_de_modification"])
    for form in {r["form_id"] for r in lines}:
        true, stored = _tables([r for r in lines if r["form_id"] == form])
        for k in true.keys() | stored.keys():
            a, b = true.get(k), stored.get(k)
            if a and b and all((a[c] or None) == (b[c] or None) for c in a if c not in LANDING):
                continue
            out.add((form, k, "missing" if not b else "undeleted" if not a else "outdated", time(a), time(b)))
    return out


def test_equals_pull_by_pull_on_landed_lines(spark, sf001):
    lines = [r.asDict() for r in submissions.export_lines(spark, sf001).collect()]
    expected = _expected(lines)
    assert {tuple(r) for r in submissions.cursor_sync_gaps(spark, sf001).collect()} == expected and expected


@pytest.mark.parametrize("seed", range(4))
def test_equals_pull_by_pull_on_random_lines(spark, seed):
    # lines made up so that deletes empty the table and late lines lower the cursor
    draw, rows = random.Random(seed), []
    for pull in range(12):
        for form in (1, 2):
            mode = "full" if (form, pull) == (2, 4) else "incremental"
            for _ in range(draw.choice([1, 2, 6])):
                day = dt.datetime(2024, 1, 1) + dt.timedelta(days=max(0, pull - draw.choice([0, 0, 1, 5])), hours=draw.randint(0, 23))
                line = (len(rows), form, draw.random() < 0.35, mode, dt.datetime(2024, 1, 1, 6) + dt.timedelta(days=pull), str(draw.randint(1, 6)), str(day), draw.choice([None, "", "x"]))
                rows += [line] * draw.choice([1, 1, 2])
    schema = "seq long, form_id long, is_deleted boolean, export_mode string, exported_at timestamp_ntz, id_du_formulaire string, date_de_modification string, answer string"
    df = spark.createDataFrame(rows, schema)
    assert {tuple(r) for r in cursor_sync_gaps(df).collect()} == _expected([r.asDict() for r in df.collect()])
    assert cursor_sync_gaps(df.limit(0)).collect() == []


def test_whole_lines_are_not_shuffled_by_form(spark, sf0001, monkeypatch):
    """A large form would be one task, even where tables are too large to be broadcast unasked."""
    plans = []
    stored = cursor_gaps.store

    def store(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, purpose)

    monkeypatch.setattr(cursor_gaps, "store", store)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        submissions.cursor_sync_gaps(spark, sf0001)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    of_lines = [p for p in plans if "comments_a1" in p]
    assert of_lines and not any("SortMergeJoin" in p for p in of_lines)
