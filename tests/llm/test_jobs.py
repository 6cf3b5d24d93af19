"""Every job returns a row for each document, and the pipeline's stages act on what they are given."""

import hashlib

import pytest

import corpus_pipeline
from sondage.llm import jobs

PER_DOCUMENT = [
    jobs.token_files, jobs.documents_without_common_lines, jobs.document_secrets, jobs.document_licenses, jobs.document_quality,
    jobs.document_personal_data, jobs.near_duplicate_documents, jobs.rule_verdicts,
]


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda f: f.__name__)
def test_a_row_for_each_document(spark, sf0001, job):
    ids = [r.doc_id for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").collect()]
    assert sorted(r.doc_id for r in job(spark, sf0001).collect()) == sorted(ids)


def test_scores_of_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    held_out = [r for r in jobs.document_quality(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    right = sum(r.predicted == labels[r.doc_id] for r in held_out) / len(held_out)
    assert right > 0.95


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    words = [hashlib.md5(str(k).encode()).hexdigest()[:5] for k in range(80)]
    clean = "the cat and the dog " + " ".join(f"{w} of" for w in words)
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").first().text
    made = [(900, clean), (901, clean + " end"), (902, "$$$ " * 50), (903, clean[::-1] + " the of and the in is to " + item), (None, " the ".join(words)), (904, None)]
    made += [(910 + k, f"Same footer\nthe of and to in {hashlib.sha512(str(k).encode()).hexdigest()} a b c d e f g h") for k in range(12)]
    rows = [(k, t, "en", None, 0) for k, t in made]
    left = docs.unionByName(spark.createDataFrame(rows, docs.schema.simpleString()[7:-1].replace(":", " ")))
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, left, sf0001)
        assert out.columns == docs.columns
        left = spark.createDataFrame(out.collect(), out.schema)
        seen[name] = {r.doc_id: r for r in left.collect()}
    assert not {902, 904} & seen["quality rules"].keys() and {900, 901, 903, None, 910} <= seen["quality rules"].keys()
    assert "footer" not in seen["line dedup"][910].text and seen["line dedup"][910].n_chars == len(seen["line dedup"][910].text)
    assert 900 in seen["near duplicates"] and 901 not in seen["near duplicates"] and None in seen["near duplicates"]
    assert 903 in seen["near duplicates"] and 903 not in seen["benchmark decontamination"] and None in seen["benchmark decontamination"]
    packed = corpus_pipeline.sequences(spark, left, sf0001).collect()
    assert {r.doc_id for r in packed} == seen["benchmark decontamination"].keys()
