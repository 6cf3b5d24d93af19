"""Lines that many documents share are dropped, counted against plain Python."""

import random

import numpy as np
import pytest

from sondage.llm.common_lines import build_shard, drop_common_lines, find_slots


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_minimal_perfect_hash_gives_each_key_its_own_slot(n):
    a, b = np.random.default_rng(n).integers(0, 2**63, (2, n), dtype=np.uint64)
    levels, slots = build_shard(a, b)
    assert sorted(slots.tolist()) == list(range(n))
    assert (find_slots(levels, a, b) == slots).all()
    assert sum(map(len, levels)) <= n  # under eight bits a key


def test_lines_of_many_documents_are_dropped(spark):
    draw = random.Random(3)
    lines = ["Home | About", " home | ABOUT\t", "é", "É", "", "  ", "rare", "x" * 50] + [f"own {k}" for k in range(30)]
    rows = [(k % 55, "\n".join(draw.choices(lines, k=draw.randint(1, 12))), None, "a") for k in range(60)]
    rows += [(None, None, 1, "b"), (None, "", 1, "b"), (70, "Home | About\r\nleft", 1, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_dropped int, `row` string")

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))

    counts = {}
    for _, text, *_ in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            counts[k] = counts.get(k, 0) + 1
    expected = []
    for i, text, a, b in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if not key(x) or counts[key(x)] < 10]
        expected.append((i, a, b, "\n".join(kept), len(own), len(own) - len(kept)))
    out = drop_common_lines(docs, least_documents=10, shards=3).collect()
    found = [(r["row"].doc_id, r["row"].n_dropped, r["row"]["row"], r.text, r.n_lines, r.n_dropped) for r in out]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert any(n for *_, n in expected)


def test_no_documents(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
