"""Licence notices are found as headers, as parts of licence texts, and next to other words."""

import random
import re
from pathlib import Path

from sondage.llm import license_notices as notices

MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
    "subject to the following conditions:"
)
BSD = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
GPL = (
    "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
    "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\n"
)
CASES = [
    (MIT, {"MIT"}),
    (BSD, {"BSD-3-Clause"}),
    (GPL.format(3), {"GPL-3.0"}),
    (GPL.format(2), {"GPL-2.0"}),
    ("Copyright 2024 The Authors. Released under the MIT License.", {"MIT"}),
    ("The weather was fine on the day we left for the hills. Released under the MIT License.", {"MIT"}),
    ("The licence of the software was a matter of some debate, and the terms of the agreement were not known.", set()),
    ("1. Definitions.\n\nTerms and conditions", set()),
    (None, set()),
]


def test_headers_texts_and_single_sentences(spark):
    found = notices.license_notices(spark.createDataFrame(list(enumerate(t for t, _ in CASES)), "doc_id long, text string"))
    assert {r.row.doc_id: {n.license for n in r.notices} for r in found.collect()} == {k: names for k, (_, names) in enumerate(CASES)}


def _by_hand(text):
    """Every passage that reaches the threshold, as (licence, dice, passage), by comparing it with every template."""
    words = lambda t: re.findall(r"[^\W_]+", t.lower())
    pairs = lambda t: set(zip(words(t), words(t)[1:]))
    paragraphs = re.split(r"\n[ \t\r]*\n", text)
    found = []
    for passage in {text, *paragraphs, *text.split("\n"), *(s for p in paragraphs for s in re.split(r"(?<=[.!?])(?<! v\.)\s+", p))}:
        own, best = pairs(passage), (0, "", 0)
        for name in sorted(notices.TEMPLATES):
            for template in notices.TEMPLATES[name]:
                shared = len(own & pairs(template))
                dice = 2 * shared / (len(own) + len(pairs(template)))
                if dice > best[0]:
                    best = (dice, name, shared)
        if 100 * best[0] >= 70:
            at = text.index(passage)
            found.append(((best[2], best[0], len(passage), -at), at, at + len(passage), (best[1], round(best[0], 9), passage)))
    return {n for rank, a, b, n in found if not any(r > rank and c < b and a < d for r, c, d, _ in found)}


def test_equals_comparing_all_passages_with_all_templates(spark):
    draw = random.Random(9)
    parts = [t for known in notices.TEMPLATES.values() for t in known if len(t) < 3000]
    texts = []
    for _ in range(60):
        chosen = [" ".join(w for w in draw.choice(parts).split(" ") if draw.random() < draw.choice([1, 1, 0.9, 0.7])) for _ in range(draw.randint(1, 3))]
        texts.append(draw.choice(["\n\n", "\n", " "]).join([*chosen, "Other words, not about licences."]))
    found = notices.license_notices(spark.createDataFrame(list(enumerate(texts)), "k int, text string")).collect()
    for r in found:
        assert {(n.license, round(n.dice, 9), n.passage) for n in r.notices} == _by_hand(texts[r.row.k])
    assert notices.license_notices(spark.createDataFrame([], "k int, text string")).collect() == []


def test_two_clause_text_is_told_from_three_clauses(spark):
    text = Path(notices.__file__).with_name("license_texts").joinpath("BSD-3-Clause.txt").read_text()
    two = re.sub(r"\n3\. .*?\n\n", "\n", text, flags=re.S).replace("<year>, <copyright holder>", "2024, The Authors")
    found = notices.license_notices(spark.createDataFrame([(2, two), (3, text)], "k int, text string")).collect()
    assert {r.row.k: [n.license for n in r.notices] for r in found} == {2: ["BSD-2-Clause"], 3: ["BSD-3-Clause"]}


def test_whole_licence_texts_name_their_licence_only(spark):
    files = sorted(Path(notices.__file__).with_name("license_texts").glob("*.txt"))
    found = notices.license_notices(spark.createDataFrame([(f.stem, f.read_text()) for f in files], "name string, text string"))
    texts = {f.stem: f.read_text() for f in files}
    for r in found.collect():
        assert texts[r.row.name] in {n.passage for n in r.notices}
        assert [(n.license, n.dice) for n in r.notices] == [(r.row.name, 1.0)]
