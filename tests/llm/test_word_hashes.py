"""Vectorised word hashes agree with splitting each text in plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sondage.llm.word_hashes import shingle_hashes, shingle_sets, slices, word_hashes

SPLIT = re.compile("[^\x20\x09-\x0d]+")


def _words(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in SPLIT.findall(text or "")]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.none() | st.text(alphabet="aAbB \n\té x", max_size=30), max_size=8), st.integers(1, 5))
def test_equal_words_and_shingles_have_equal_hashes(texts, size):
    array = pa.array(texts, pa.string())
    hashes, first = word_hashes(array)
    words = [_words(t) for t in texts]
    assert np.diff(first).tolist() == [len(w) for w in words]
    flat = [w for ws in words for w in ws]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))
    grams, begin = shingle_hashes(array, size)
    expected = [[tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, min(len(w), 1)))] for w in words]
    assert np.diff(begin).tolist() == [len(e) for e in expected]
    flat = [g for e in expected for g in e]
    assert len(set(zip(flat, grams.tolist()))) == len(set(flat)) == len(set(grams.tolist()))
    assert [len(s) for s in shingle_sets(array, size)] == [len(set(e)) for e in expected]


def test_a_word_longer_than_a_working_chunk_is_hashed_whole():
    long = "x" * 700_000
    hashes, _ = word_hashes(pa.array([long + "a b", "b " + long + "b", long + "a"]))
    assert hashes[0] == hashes[4] and hashes[1] == hashes[2] and hashes[0] != hashes[3]


def test_slices_cover_every_row_once():
    batch = pa.record_batch({"t": pa.array(["a" * n for n in (5, 0, 100, 3, 3, 3)])})
    parts = list(slices(batch, "t", 10))
    assert [x for p in parts for x in p.column("t").to_pylist()] == batch.column("t").to_pylist()
    assert max(p.num_rows for p in parts) > 1
