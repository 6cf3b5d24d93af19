"""Spelling variants against a comparison of every word with every other."""

import random
from collections import Counter

from sondage.llm import spelling_variants as module
from sondage.llm.spelling_variants import near_words, spelling_variants


def _near(a, b):
    """Whether one edit makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _expected(words, letters=6, least=5, factor=5):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= letters and n >= least}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {w: min(own, key=lambda v: (-counts[v], v), default=None) for w, own in near.items()}
    form = {w: f if f is not None and counts[f] >= factor * counts[w] else None for w, f in form.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_matches_comparing_all_words(spark, monkeypatch):
    draw = random.Random(3)
    stems = ["".join(draw.choices("abé", k=draw.randint(5, 9))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "😀" * 7, "b" * 3000, "b" * 3001]
    words = [None, "", "short"]
    for k, stem in enumerate(stems):
        words += [stem] * (5 ** draw.randint(1, 4) + draw.randint(0, 3))
        for _ in range(4):
            at = draw.randrange(len(stem))
            words += [draw.choice([stem[:at] + stem[at + 1 :], stem[:at] + "a" + stem[at:], stem[:at] + "b" + stem[at + 1 :]])] * draw.choice([4, 5, 30])
    draw.shuffle(words)
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    expected = _expected(words)
    assert {tuple(r) for r in spelling_variants(table).collect()} == expected
    assert max(len({w for w, f, *_ in expected if f == x}) for _, x, *_ in expected if x) > 1 and any(f != r for _, f, r, *_ in expected if f)
    counted = spark.createDataFrame([(w, n) for w, _, _, n, _, _ in expected], "word string, n long")
    pairs = sorted((w, v) for w, *_ in expected for v, *_ in expected if _near(w, v))
    for most in (1, 7, 2048):  # crowded halves are compared cell by cell, each pair once
        assert sorted((r.word, r.near) for r in near_words(counted, most_words=most).collect()) == pairs
    assert spelling_variants(table.limit(0)).collect() == []


def test_pairs_across_blocks(spark):
    words = [f"common{k:04d}" for k in range(700)]
    counted = spark.createDataFrame([(w, 9) for w in words], "word string, n long").coalesce(1)
    assert module.BLOCK < len(words)
    assert near_words(counted).count() == sum(_near(a, b) for a in words for b in words)
