"""Groups of near-duplicate documents agree with comparing all pairs."""

import random
import re

import sondage.llm.near_duplicates as near_duplicates_module
from sondage.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, component_id string, signature long"


def _set(text, size):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def _expected(rows, size, percent):
    sets = {i: _set(t, size) for i, t, *_ in rows if i is not None}
    top = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if sets[a] and top[b] < top[a] and 100 * shared >= percent * len(sets[a] | sets[b]):
                    top[a], changed = top[b], True
    return {i: (len(sets[i]), top[i]) for i in sets}


def test_groups_match_all_pairs(spark):
    draw = random.Random(5)
    rows, words = [], [f"w{k}" for k in range(400)]
    for _ in range(12):
        base = [draw.choice(words) for _ in range(draw.choice([6, 40, 150]))]
        for _ in range(draw.choice([1, 2, 12])):
            own = [w if draw.random() > 0.04 else draw.choice(words) for w in base]
            rows.append((len(rows), " ".join(own).replace("w1", draw.choice(["w1", "W1"])), "x", 1))
    rows += [(len(rows) + k, t, None, None) for k, t in enumerate([None, "", " \n", "one", "ONE\t", "one two", rows[0][1]])]
    for size, percent in ((2, 80), (5, 80)):
        out = near_duplicates(spark.createDataFrame(rows, SCHEMA), words=size, percent=percent).collect()
        expected = _expected(rows, size, percent)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in out) and len(out) == len(rows)


def test_large_group_with_members_just_below_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 64)  # lists of several blocks
    draw = random.Random(8)
    base = [f"b{k}" for k in range(90)]
    texts = []
    for k in range(330):
        own, size = list(base), draw.choice([0.02, 0.12, 0.2])
        texts.append([w if draw.random() > size else f"x{draw.randrange(10**6)}" for w in own])
    for k in range(0, 330, 11):  # partners that only a member far from the centre is close to
        texts.append([f"y{k}"] + texts[k][1:])
    draw.shuffle(texts)
    rows = [(k, " ".join(t), None, None) for k, t in enumerate(texts)]
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA), words=2).collect()
    expected = _expected(rows, 2, 80)
    assert len({top for _, top in expected.values()}) > 50
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == expected


def test_null_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "a b c d e f", "x", 1), (3, "a b c d e f", "x", 1), (3, "a b c d e f", "x", 1), (4, "a b c d e f", "x", 1)]
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in out) == [(0, 0, True), (3, 3, True), (3, 3, True), (4, 3, False)]
    empty = near_duplicates(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["doc_id", "n_shingles", "component_id", "kept"] and not empty.collect()
