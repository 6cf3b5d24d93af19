"""Properties of the pull replay on random small change logs (made up for the test)."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from sondage.operators import sync

SCHEMA = "form_id long, seq long, id long, is_deleted boolean, export_mode string, exported_at timestamp_ntz, v string"
DAY0 = dt.datetime(2024, 2, 1, 6)


@st.composite
def change_logs(draw):
    n_pulls = draw(st.integers(1, 6))
    modes = [draw(st.sampled_from(["full", "incremental"])) for _ in range(n_pulls)]
    lines, seq = [], 0
    for p, mode in enumerate(modes):
        for _ in range(draw(st.integers(0, 6))):
            seq += 1
            deleted = False if mode == "full" else draw(st.booleans())
            lines.append((1, seq, draw(st.integers(1, 5)), deleted, mode, DAY0 + dt.timedelta(days=p), f"v{seq}"))
    copies = draw(st.lists(st.sampled_from(lines), max_size=3)) if lines else []
    return lines + copies


def by_hand(lines):
    table = {}
    pulls = sorted({r[5] for r in lines})
    for p in pulls:
        pull = [r for r in lines if r[5] == p]
        live = {}
        for r in sorted((r for r in pull if not r[3]), key=lambda r: r[1]):
            live[r[2]] = r[6]
        if pull[0][4] == "full":
            table = dict(live)
            continue
        table.update(live)
        for r in pull:
            if r[3]:
                table.pop(r[2], None)
    return table


@settings(max_examples=15, deadline=None)
@given(change_logs())
def test_replay_matches_applying_each_pull(spark, lines):
    df = spark.createDataFrame(lines, SCHEMA)
    got = {r["id"]: r["v"] for r in sync.replay_pulls(df).collect()}
    assert got == by_hand(lines)
    again = {r["id"]: r["v"] for r in sync.replay_pulls(df.unionByName(df)).collect()}
    assert again == got
    if lines:
        sizes = sync.pull_counts(df).orderBy("exported_at").collect()
        assert sizes[-1]["n_rows_after"] == len(got)
