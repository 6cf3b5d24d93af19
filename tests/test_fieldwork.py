"""Checks of submissions against each other and the survey, each beside a plain version that looks at every pair or value."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sondage.operators.fieldwork import _dealt_sets, impossible_journeys, similar_interviews
from sondage.operators.representation import answer_drift, raked_shares
from sondage.plans import fieldwork, tables


@pytest.fixture(scope="module")
def submissions(spark, sf001):
    return [r.asDict() for r in tables.synced_all_forms(spark, sf001).collect()]


def _given(v):
    return v is not None and v == v


def _alike(rows, answers, within, at_least):
    groups, out = defaultdict(list), {}
    for r in rows:
        if all(r[c] is not None for c in within):
            groups[tuple(r[c] for c in within)].append(r)
    for group in groups.values():
        for k, a in enumerate(group):
            equal = [sum(_given(a[c]) and a[c] == b[c] for c in answers) for j, b in enumerate(group) if j != k]
            if equal and max(equal) >= at_least:
                out[a["id"]] = (sum(e >= at_least for e in equal), max(equal))
    return out


def test_copied_interviews(spark, sf001, submissions):
    got = {r.id: (r.n_alike, r.max_equal) for r in fieldwork.copied_interviews(spark, sf001).collect()}
    assert got == _alike(submissions, fieldwork.COMPARED, ("form_id", "created_by"), 5)


@pytest.mark.parametrize("at_least", [1, 3, 5])
def test_similar_interviews(spark, at_least):
    # answers made up so that they are often missing, equal, or alike only when joined
    draw = random.Random(at_least)
    pick = lambda *values: draw.choice(values)
    rows = [
        (k, pick("a", "a", "b", "", None), pick("1|1=1:x", "1", None), pick("", "1", "1|1=1:x"), pick(0.0, -0.0, float("nan"), 2.0, None), pick(1, 2, None), pick("u", "v"))
        for k in range(150)
    ]
    df = spark.createDataFrame(rows, "id long, login string, a string, b string, c double, d long, e string")
    got = similar_interviews(df, ["a", "b", "c", "d", "e"], ["login"], at_least)
    assert got.columns == [*df.columns, "n_alike", "max_equal"]
    assert {r.id: (r.n_alike, r.max_equal) for r in got.collect()} == _alike([r.asDict() for r in df.collect()], "abcde", ["login"], at_least)
    assert similar_interviews(df.limit(0), ["a", "b"], ["login"], 1).collect() == []


def test_profiles_are_not_shuffled_for_each_set_of_answers(spark):
    """Of 8 answers, 93 sets hold 5 or more; 14 smaller ones bring together all who share one of them."""
    dealt = _dealt_sets(8, 5)
    assert len(dealt) == 14 and all(s & key == key for key, sets in dealt.items() for s in sets)
    assert sorted(s for sets in dealt.values() for s in sets) == [s for s in range(256) if s.bit_count() >= 5]
    answers = list("abcdefgh")
    df = spark.range(1).select("id", *[F.col("id").alias(a) for a in answers], F.lit("x").alias("login"))
    plan = similar_interviews(df, answers, ["login"], 5)._jdf.queryExecution().executedPlan().toString().splitlines()
    gathered = next(k for k, line in enumerate(plan) if "Exchange hashpartitioning(_gathered" in line)
    assert ["Generate explode" in line for line in plan[gathered:]].count(True) == 1 and any("_set" in line for line in plan[:gathered])


def _km(a, b):
    (p, q), (r, s) = [[math.radians(x["latitude"]), math.radians(x["longitude"])] for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def _journeys(rows, limit):
    out, logins = {}, defaultdict(list)
    for r in rows:
        if all(_given(r[c]) for c in ("created_by", "created_at", "latitude", "longitude")):
            logins[r["created_by"]].append(r)
    for own in logins.values():
        own.sort(key=lambda r: (r["created_at"], r["id"]))
        for a, b in zip(own, own[1:]):
            km, hours = _km(a, b), (b["created_at"] - a["created_at"]).total_seconds() / 3600
            if (km / hours > limit) if hours else km > 0:
                out[b["id"]] = (a["id"], pytest.approx(km, rel=1e-7), pytest.approx(hours * 60), pytest.approx(km / hours, rel=1e-7) if hours else None)
    return out


def test_impossible_journeys(spark, sf001, submissions):
    got = {r.id: tuple(r)[2:] for r in fieldwork.impossible_journeys(spark, sf001).collect()}
    assert got == _journeys(submissions, 120) and got


def test_journeys_across_hours_and_at_one_time(spark):
    at = lambda h, m=0: dt.datetime(2024, 1, 1) + dt.timedelta(hours=h, minutes=m)
    rows = [
        (1, "x", at(0, 59), 10.0, 10.0), (2, "x", at(1), 12.0, 10.0),  # 222 km in a minute, across an hour
        (3, "x", at(1), 12.0, 10.0), (5, "x", at(1), 12.5, 10.0),  # one place, then another at the same time
        (6, "x", at(90), 40.0, 10.0), (7, "x", at(90), float("nan"), 10.0), (8, "x", None, 0.0, 0.0), (9, None, at(90), 0.0, 0.0),
        (10, "y", at(5), 0.0, 180.0), (11, "y", at(5), 0.0, -180.0), (12, "x", at(-400_000), 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "id long, created_by string, created_at timestamp_ntz, latitude double, longitude double")
    got = {r.id: (r.previous_id, r.speed_kmh and round(r.speed_kmh)) for r in impossible_journeys(df, 120).collect()}
    assert got == {2: (1, 13343), 5: (3, None)}


def _distance(field, survey, numeric):
    if not field or not survey:
        return None
    p, q = Counter(field), Counter(survey)
    share = lambda counts, test: sum(n for v, n in counts.items() if test(v)) / sum(counts.values())
    if numeric:
        return max(abs(share(p, lambda v: v <= x) - share(q, lambda v: v <= x)) for x in {*p, *q})
    return sum(abs(p[v] / len(field) - q[v] / len(survey)) for v in {*p, *q}) / 2


def test_answer_drift(spark):
    # answers made up with blanks, repeated choices, values of one side only and a month without answers
    draw = random.Random(1)
    pick = lambda *values: draw.choice(values)
    make = lambda n, shift: [(pick(dt.date(2024, 1, 1), dt.date(2024, 2, 1), None), pick(*range(shift, 9), None), pick(0.5 + shift, 1e9, draw.random(), float("nan"), None), pick("a", "A", "b", " ", "", None), pick("x y", "y  x x", "x", "", None)) for _ in range(n)]
    kind = "month date, whole long, real double, word string, many string"
    field = spark.createDataFrame([*make(200, 2), (dt.date(2024, 3, 1), None, None, " ", None)], kind)
    survey = spark.createDataFrame(make(300, 0), kind)
    names = ["whole", "real", "word", "many"]

    def answers(rows, name):
        values = [r[name] for r in rows if _given(r[name]) and str(r[name]).strip()]
        return [frozenset(v.split()) for v in values] if name == "many" else values

    expected, a, b = {}, field.collect(), survey.collect()
    for month in {r.month for r in a}:
        for name in names:
            x, y = answers([r for r in a if r.month == month], name), answers(b, name)
            distance = _distance(x, y, name in ("whole", "real"))
            expected[month, name] = (len(x), len(y), distance if distance is None else pytest.approx(distance, abs=1e-12))
    got = answer_drift(field, survey, names, {"many"}, F.col("month")).collect()
    assert {(r.month, r.variable): tuple(r)[2:] for r in got} == expected and len(got) == 16
    assert {r.distance for r in answer_drift(field, survey.limit(0), names, {"many"}, F.col("month")).collect()} == {None}
    same = answer_drift(field, field, names, {"many"}, F.lit(None).cast("date")).collect()
    assert [r.distance for r in same] == [pytest.approx(0, abs=1e-12)] * 4


def test_field_drift(spark, sf001, submissions):
    got = fieldwork.field_drift(spark, sf001).collect()
    months = {r["created_at"] and r["created_at"].date().replace(day=1) for r in submissions}
    assert {r.month for r in got} == months and len(got) == len(months) * len({r.variable for r in got})
    assert sum(r.n_field for r in got if r.variable == "age") == sum(r["age"] is not None for r in submissions)


def test_raked_shares_meet_the_survey(spark):
    # answers made up so that some are missing, and some are known to one side only
    draw = random.Random(2)
    make = lambda n, *values: [(draw.choice("st"), draw.choice(values), draw.choice(["u", "v", "v", None])) for _ in range(n)]
    sample = spark.createDataFrame(make(300, "a", "b", "b", "only here", None), "segment string, x string, y string")
    survey = spark.createDataFrame(make(200, "a", "a", "b", "only there", None), "segment string, x string, y string")
    rows, people = sample.collect(), survey.collect()
    weights = [1.0] * len(rows)
    for _ in range(50):
        for m in ("x", "y"):
            occurring = {r[m] for r in rows} - {None}
            wanted = Counter(r[m] for r in people if r[m] in occurring)
            current = defaultdict(float)
            for r, w in zip(rows, weights):
                current[r[m]] += w
            known = sum(w for v, w in current.items() if v is not None)
            for k, r in enumerate(rows):
                if r[m] is not None and weights[k]:
                    weights[k] *= wanted[r[m]] / sum(wanted.values()) / (current[r[m]] / known)
    got = {r.segment: tuple(r)[1:] for r in raked_shares(sample, survey, ["segment"], ["x", "y"]).collect()}
    for s in "st":
        n = sum(r.segment == s for r in rows)
        weight = sum(w for r, w in zip(rows, weights) if r.segment == s)
        assert got[s] == (n, pytest.approx(n / 300), pytest.approx(weight / sum(weights)))
    for r in raked_shares(sample, sample, ["segment"], ["x", "y"]).collect():
        assert r.weighted_share == pytest.approx(r.raw_share)
    assert raked_shares(sample.limit(0), survey, ["segment"], ["x"]).collect() == []


def test_population_segments(spark, sf001):
    got = fieldwork.population_segments(spark, sf001).collect()
    assert sum(r.raw_share for r in got) == pytest.approx(1) and sum(r.weighted_share for r in got) == pytest.approx(1)
