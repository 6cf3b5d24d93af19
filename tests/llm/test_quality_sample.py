"""Copies of a text don't fill the bounded samples that quality is learnt from."""

from sondage.llm.compression_quality import fit_quality, score_quality


def test_many_copies_leave_room_for_other_texts(spark):
    texts = [(f"{'A well told story' if k % 2 else 'buy cheap now'} number {k}", k % 2) for k in range(60)]
    bounds = {"most_pieces": 10, "most_texts": 20}
    models = []
    for copies in (1, 30):
        rows = spark.createDataFrame([(k, *t) for k, t in enumerate(texts * copies)], "doc_id long, text string, quality int")
        models.append(fit_quality(rows.drop("quality"), rows.drop("text"), **bounds))
    assert models[0] == models[1] and models[0].slope


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(k, f"some text {k}") for k in range(9)] + [(9, None), (None, "x")], "doc_id long, text string")
    for labels, score in (([], 0.5), ([(k, 1) for k in range(10)], 1.0), ([(k, 0) for k in range(10)], 0.0)):
        model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        found = [r.score for r in score_quality(docs, model).collect()]
        assert len(found) == 11 and max(abs(s - score) for s in found) < 1e-9
    assert score_quality(docs.limit(0), model).collect() == []
