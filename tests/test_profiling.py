"""Profiling: number text, one-scan plans, approximate distinct counts."""


from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sondage.functions.text import plain_number_text
from sondage.plans import profiling
from sondage.sources.tables import run_dir


def plain(x: float) -> str:
    """Python's shortest round-trip text, written without exponent."""
    r = repr(x)
    if "e" not in r and "E" not in r:
        return r
    from decimal import Decimal

    text = format(Decimal(r), "f")
    return text if "." in text else text + ".0"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e18, max_value=1e18), min_size=1, max_size=40))
def test_plain_number_text_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["t"] for r in df.select(plain_number_text(F.col("x")).alias("t")).collect()]
    for v, t in zip(values, got):
        assert "E" not in t and "e" not in t
        assert float(t) == v
        assert "." in t


def test_plain_number_text_examples(spark):
    df = spark.createDataFrame([(1e7,), (1e-4,), (120000.0,), (0.13,), (-2.5e-7,), (123456789012.5,)], "x double")
    got = [r[0] for r in df.select(plain_number_text(F.col("x"))).collect()]
    assert got == ["10000000.0", "0.0001", "120000.0", "0.13", "-0.00000025", "123456789012.5"]


def test_profiles_scan_respondents_once(spark, sf001):
    plan = profiling.variable_catalog_questions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("respondents.parquet") == 1


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {}
    for r in profiling.distinct_values(spark, sf001).collect():
        exact[r["variable"]] = exact.get(r["variable"], 0) + 1
    for r in profiling.approx_distinct_values(spark, sf001).collect():
        assert abs(r["n_distinct_approx"] - exact.get(r["variable"], 0)) <= 0.05 * exact.get(r["variable"], 0)


def test_config_template_is_written_under_the_model_version(spark, sf0001):
    df = profiling.create_config_template(spark, sf0001)
    assert any("config_template_v10" in f for f in df.inputFiles())
    assert {r["sheet"] for r in df.collect()} == {"questions", "choices", "segments"}


def test_wave_profiles_need_only_the_new_wave(spark, sf001):
    whole = {(r.wave, r.variable): r for r in profiling.wave_profiles(spark, sf001).collect()}
    root = run_dir(spark, "profiles")
    for wave in ("2024-W2", "2024-W1", "2024-W1", "2024-W3"):  # one comes late, and one twice
        step = profiling.wave_profiles(spark, sf001, [wave], root)
    assert {(r.wave, r.variable): r for r in step.collect()} == whole
    exact = profiling.variable_catalog_questions(spark, sf001).collect()
    respondents = spark.read.parquet(f"{sf001}/respondents.parquet")
    for r in exact:
        last = whole["2024-W3", r.variable]
        assert (last.n_rows, last.n_null) == (respondents.count(), r.n_null)
        assert abs(last.n_distinct_approx - r.n_distinct) <= 0.05 * r.n_distinct
    first = respondents.where("wave = '2024-W1' and not isnan(spend)").agg(F.min("spend"), F.max("spend")).first()
    assert tuple(first) == (whole["2024-W1", "spend"].min_value, whole["2024-W1", "spend"].max_value)
    assert whole["2024-W1", "water_source"].min_value is None
