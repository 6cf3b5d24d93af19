"""Texts with many copies reach near-duplicate removal whole, and leave it as one document."""

import corpus_pipeline

SCHEMA = "doc_id long, text string"
COPY = "A first line of some words.\nA second line of other words."


def _left(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    lines = corpus_pipeline.without_common_lines(spark, docs, "")
    return {r.doc_id: r.text for r in lines.collect()}, {r.doc_id: r.text for r in corpus_pipeline.without_near_duplicates(spark, lines, "").collect()}


def test_one_of_many_exact_copies_is_left(spark):
    own = [(5, "Its own line."), (40, "Another line, which is longer than the common one.\na second line of other words. ")]
    lines, last = _left(spark, [(k, COPY) for k in range(30, 10, -1)] + own)
    assert lines[40] == "Another line, which is longer than the common one." and set(lines.values()) == {COPY, "Its own line.", lines[40]}
    assert last == {11: COPY, 5: "Its own line.", 40: lines[40]}


def test_one_of_many_near_copies_is_left(spark):
    shared = [f"Line {k} tells what happened on day {k} of the long journey over the hills." for k in range(12)]
    rows = [(k, "\n".join([*shared, f"Told again by {k}."])) for k in range(20)]
    lines, last = _left(spark, rows)
    assert lines == dict(rows) and last == {0: rows[0][1]}
