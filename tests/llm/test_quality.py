"""Quality rules against plain Python, and the compression score on texts it has not seen."""

import random
import re
from collections import Counter

import numpy as np

from sondage.llm.compression_quality import fit_quality, score_quality
from sondage.llm.quality_rules import quality_rules


def _measures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    inside = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_rules_match_plain_counts(spark):
    draw = random.Random(4)
    parts = ["the", "of", "a", "b", "é😀", "#", "<b>", "\n", "\t", "\x0b", "\xa0", "word", "other"]
    texts = [None, "", " \n ", "one"] + [draw.choice([" ", " ", "\n"]).join(draw.choices(parts[: draw.randint(2, 13)], k=draw.randint(1, 60))) for _ in range(500)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "id int, text string, n_words string")
    out = {r["row"].id: r for r in quality_rules(docs).collect()}
    assert len(out) == len(texts)
    for k, text in enumerate(texts):
        n, chars, symbols, lines, repeated = _measures(text)
        r = out[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated), repr(text)
        assert r.base_failed == (n < 10 or 100 * repeated > 20 * n) and r.kept == (not r.broken) and not (r.base_failed and r.kept)
        assert r.text == text
    clean = "The cat sat on the mat and looked at the birds in the tree for a while before it slept."
    junk = " ".join(f"{w}$$$" for w in clean.split())
    assert [r.broken for r in quality_rules(spark.createDataFrame([(clean,), (junk,)], "text string").coalesce(1)).collect()] == [[], ["symbols"]]
    assert quality_rules(docs.limit(0)).collect() == []
    other = "Утром мы вышли из дома и пошли через лес к реке, где уже ждала лодка с рыбаками. " * 4
    assert quality_rules(spark.createDataFrame([(" ".join(dict.fromkeys(other.split())),)], "text string")).first().broken == []


def test_score_tells_held_out_texts_apart(spark):
    draw = random.Random(8)
    parts = ["ba", "ne", "ti", "or", "um", "sel", "ka"]
    word = lambda: "".join(draw.choices(parts, k=draw.randint(1, 3)))
    good = lambda: " ".join(word() for _ in range(draw.randint(20, 900)))
    bad = lambda: " ".join(word().upper() + "!!" for _ in range(draw.randint(20, 900)))
    rows = [(k, (good if k % 3 else bad)(), int(k % 3 > 0), 0.5) for k in range(900)]
    rows += [(900, None, 1, 0.5), (901, "", 0, None), (902, "unlabelled", None, 0.5)]
    table = spark.createDataFrame(rows, "id int, text string, quality int, score double")
    model = fit_quality(table, table.where("id % 5 > 0"), id_column="id")
    out = {r["row"].id: r for r in score_quality(table, model).collect()}
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out.values())
    held_out = [r for k, r in out.items() if k < 900 and k % 5 == 0]
    assert np.mean([(r.score > 0.5) == r["row"].quality for r in held_out]) > 0.97
    assert score_quality(table.limit(0), model).collect() == []
