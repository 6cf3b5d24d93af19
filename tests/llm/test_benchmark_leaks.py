"""Benchmark items are found inside documents, whatever the document's length."""

import random

from sondage.llm.benchmark_leaks import benchmark_leaks


def test_items_are_found_and_verified(spark):
    draw = random.Random(1)
    words = [f"{a}{b}" for a in "kmnprst" for b in ("a", "e", "i", "o", "u", "é", "an", "en")]
    say = lambda n: " ".join(draw.choice(words) + draw.choice(words) for _ in range(n))
    items = [(k, say(n)) for k, n in enumerate([9, 15, 22, 40, 41, 90, 300])] + [(50, None), (51, ""), (52, "two words"), (None, say(20)), (0, None)]
    docs, expected = [], set()
    for k in range(60):
        item, text = draw.choice(items[:7])
        how = draw.choice(["none", "whole", "changed", "half"])
        own = text.split()
        if how == "changed":
            own = ", ".join(own).upper().replace(", ", ",\n").split("\n")
        if how == "half":
            own = own[: len(own) // 2]
        docs.append((k, f"{say(draw.choice([0, 3, 500, 4000]))} {' '.join(own) if how != 'none' else ''} {say(draw.choice([0, 9, 700]))}", "x"))
        if how in ("whole", "changed"):
            expected.add((k, item))
    docs += [(100, None, "x"), (101, "", "x"), (102, "Two, words", "x"), (None, items[3][1], "x"), (3, say(50), "x")]
    expected |= {(102, 52), (None, 3)}
    d = spark.createDataFrame(docs, "doc_id long, text string, tokens string")
    b = spark.createDataFrame(items, "item_id long, text string")
    out = benchmark_leaks(d, b).collect()
    assert {(r.doc_id, r.item_id) for r in out} == expected and len(out) == len(expected)
    assert all(r.n_shared * 100 >= 80 * r.n_item for r in out)
    assert benchmark_leaks(d, b.limit(0)).collect() == [] == benchmark_leaks(d.limit(0), b).collect()


def test_short_items_are_found_as_words_in_a_row(spark):
    """Against looking for every item's words at every place of every document."""
    draw = random.Random(3)
    say = lambda n: " ".join(draw.choice("a b c é".split()) for _ in range(n))
    items = [(k, say(1 + k % 5)) for k in range(12)] + [(20, "..."), (21, "B,  A!")]
    docs = [(k, say(draw.choice([0, 1, 2, 3, 9])).replace(" ", draw.choice([" ", ", ", "\n"])).upper()) for k in range(80)] + [(80, None), (None, "a b c")]
    words = lambda text: "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    has = lambda text, item: item and any(text[k : k + len(item)] == item for k in range(len(text)))
    expected = {(d, i) for d, text in docs for i, item in items if has(words(text), words(item))}
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
