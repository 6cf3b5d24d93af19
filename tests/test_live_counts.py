"""Live counts by keyed state, against typing the final table."""

import os
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from sondage.plans.submissions import export_lines
from sondage.sources.tables import run_dir
from sondage.streaming import live_counts as live
from sondage.streaming import submissions as stream

FORM = 4821


def test_counts_follow_the_table_over_restarts_and_replays(spark, sf001):
    root = run_dir(spark, "live")
    lines = export_lines(spark, sf001, FORM).where("seq % 2 = 0")
    for part in (1, 0, 2):  # later lines first
        lines.where(F.pmod(F.floor(F.col("seq") / 2), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{root}/landed")
        live.run_live_counts(spark, f"{root}/landed", sf001, FORM, f"{root}/live", max_files_per_trigger=1)
    stream.stream_job(spark, f"{root}/landed", sf001, FORM, f"{root}/state", f"{root}/checkpoint", with_typing=True)
    expected = Counter((r.stratum, r.segment) for r in stream.current_table(spark, f"{root}/state").select("stratum", "segment").collect())
    counts = lambda: {(r.stratum, r.segment): r.n for r in live.live_counts(spark, f"{root}/live").collect()}
    assert counts() == expected and len(expected) > 3
    # the stream stopped after it had written its last counts, but before it noted that the micro-batch was done
    folder = f"{root}/live/checkpoint/commits".replace("file:", "")
    last = max(int(name) for name in os.listdir(folder) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{folder}/{name}"):
            os.remove(f"{folder}/{name}")
    live.run_live_counts(spark, f"{root}/landed", sf001, FORM, f"{root}/live")
    assert counts() == expected


class State:
    """Keeps one submission's state for the test."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_changes_of_one_submission():
    state = State()

    def step(*lines):
        parts = [pd.DataFrame([line], columns=["id", "seq", "live", "stratum", "segment"]) for line in lines]
        return [tuple(r) for out in live.group_changes((1,), iter(parts), state) for r in out.itertuples(index=False)]

    assert step((1, 5, True, "urban", "U1"), (1, 4, True, "rural", "R1")) == [("urban", "U1", 1)]
    assert step((1, 5, True, "urban", "U1")) == [] == step((1, 3, False, "urban", "U1"))
    assert step((1, 6, True, "urban", None)) == [("urban", "U1", -1), ("urban", None, 1)]
    assert step((1, 7, True, "urban", None)) == []
    assert step((1, 8, False, "urban", None)) == [("urban", None, -1)]
    assert step((1, 9, False, None, None)) == [] and step((1, 10, True, None, None)) == [(None, None, 1)]


def test_neighbouring_submissions_share_one_call(spark, sf001, monkeypatch):
    lines = export_lines(spark, sf001, FORM)
    root = run_dir(spark, "live-blocks")
    lines.write.parquet(f"{root}/landed")
    calls = spark.sparkContext.accumulator(0)
    changes = live.group_changes

    def counted(key, parts, state):
        calls.add(1)
        yield from changes(key, parts, state)

    monkeypatch.setattr(live, "group_changes", counted)
    live.run_live_counts(spark, f"{root}/landed", sf001, FORM, f"{root}/live")
    assert 0 < calls.value < lines.select("id_du_formulaire").distinct().count() / 10


def test_changes_of_several_submissions_at_once():
    state = State()

    def step(*lines):
        part = pd.DataFrame(lines, columns=["id", "seq", "live", "stratum", "segment"])
        return {tuple(r) for out in live.group_changes((0,), iter([part]), state) for r in out.itertuples(index=False)}

    assert step((1, 1, True, "urban", "U1"), (2, 2, True, "urban", "U1"), (3, 3, False, "rural", "R1")) == {("urban", "U1", 2)}
    assert step((1, 5, True, "rural", "R1"), (2, 1, False, "urban", "U1"), (3, 6, True, "rural", "R1")) == {("urban", "U1", -1), ("rural", "R1", 2)}
    assert step((1, 7, True, "urban", "U1"), (2, 8, True, "rural", "R1")) == set()
