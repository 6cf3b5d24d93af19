"""Byte-pair ids equal those of the tokenizer library, and decode to the same text."""

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sondage.llm.byte_pairs import OffsetTable, PairEncoder, decode_ids, encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ENCODER, TABLE, LIBRARY = PairEncoder(FILE, most_words=200), OffsetTable(FILE), Tokenizer.from_file(FILE)
PARTS = ["a", "aa", "the", "ing", "'s", "'", "12", "٣", ".", "...", "é", "ß", "😀", "漢字", "_", "-", " ", " ", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", "　", "́", "<|endoftext|>"]


def _expected(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PARTS) | st.text(max_size=4) | st.text("abcdeinorst", max_size=30), max_size=14).map("".join))
def test_ids_equal_merging_by_rank(text):
    ids = np.frombuffer(ENCODER.encode(text), "<u4")
    assert ids.tolist() == _expected(text)
    assert TABLE.decode(ids.astype(np.int64), np.array([0, len(ids)])) == [LIBRARY.decode(ids.tolist(), skip_special_tokens=False)] == [text]


def test_long_pieces_take_linear_time():
    for text in ("a" * 400_000, "ab" * 3000 + "é" * 3000 + "=" * 5000, " " * 70_000 + "x"):
        ids = np.frombuffer(ENCODER.encode(text), "<u4")
        assert TABLE.decode(ids.astype(np.int64), np.array([0, len(ids)])) == [text]
        assert len(text) > 50_000 or ids.tolist() == _expected(text)


def test_a_cut_inside_a_letter_decodes_as_the_library_does():
    ids = _expected("😀漢")[:-1]
    assert TABLE.decode(np.array(ids), np.array([0, len(ids)])) == [LIBRARY.decode(ids, skip_special_tokens=False)]


def test_tables_keep_every_row(spark):
    draw = random.Random(5)
    texts = [None, "", " ", *["".join(draw.choices(PARTS, k=draw.choice([1, 9, 4000]))) for _ in range(60)]]
    docs = spark.createDataFrame([(k % 50, t, "x") for k, t in enumerate(texts)] + [(None, "a b", None)], "id int, text string, ids string").repartition(3)
    coded = encode_texts(docs, FILE)
    rows = decode_ids(coded, FILE).collect()
    assert sorted((r["row"]["row"].id or -1, r.text) for r in rows) == sorted((r.id or -1, r.text or "") for r in docs.collect())
    assert all(r["row"].ids == _expected(r.text) for r in rows)
    assert decode_ids(encode_texts(docs.limit(0), FILE), FILE).collect() == []
    assert decode_ids(spark.createDataFrame([(1, None), (2, [])], "k int, ids array<int>"), FILE).select("text").distinct().collect() == [("",)]
