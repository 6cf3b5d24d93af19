"""Token ids equal those of whole texts; token files and packed sequences give every id back."""

import os
import random
import uuid
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sondage.llm.packing import Packer, pack_documents
from sondage.llm.token_files import BLOCK, decode_block, encode_block, frequency_table, read_token_files, token_checksums, write_token_files
from sondage.llm.token_ids import TextEncoder
from sondage.sources.tables import shared_dir

FILES = {n: os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json")}
ENCODERS = {n: TextEncoder(p, most_words=300) for n, p in FILES.items()}
LIBRARY = {n: Tokenizer.from_file(p) for n, p in FILES.items()}
WORDS = ["the", "The", "it's", "don't", "école", "ß", "İstanbul", "ΟΔΟΣ", "é", "́", "x.", "12,5", "<|endoftext|>", "😀", "\x1c", " ", "　", "\x85", "漢字"]


def _ids(name, text):
    return LIBRARY[name].encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS + [" ", " ", " ", "\n", "\t", ""]) | st.text(max_size=4), max_size=12).map("".join), max_size=5))
def test_word_by_word_equals_whole_texts(texts):
    for name, own in ENCODERS.items():
        assert [np.frombuffer(x, np.uint32).tolist() for x in own.encode(texts)] == [_ids(name, t) for t in texts]


@pytest.mark.parametrize("n", [1, 1023, 1025, 40_000])
def test_blocks_decode_to_the_same_ids(n):
    ids = (np.random.default_rng(n).pareto(0.6, n) * 3 % 49_000).astype(np.uint32)
    symbols, frequencies = frequency_table(ids)
    assert frequencies.sum() == 1 << 18 and frequencies.min() > 0
    checkpoint, words = encode_block(np.searchsorted(symbols, ids), frequencies)
    assert (decode_block(n, checkpoint, words, symbols, frequencies) == ids).all()
    assert n < BLOCK and (n < 40_000 or len(words) < 2 * n)


def _docs(spark):
    draw = random.Random(2)
    rows = [(k, " ".join(draw.choices(WORDS, k=draw.choice([0, 1, 30, 3000]))), "x") for k in range(90)]
    rows += [(None, "a b", None), (90, None, None), (91, "", None), (5, "again", None)]
    draw.shuffle(rows)
    return rows, spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)


def test_token_files_round_trip(spark):
    rows, docs = _docs(spark)
    path = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(docs, path, FILES["word_bpe_49k.json"])
    out = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.id for r in out] == [None, *sorted(r[0] for r in rows if r[0] is not None)]
    texts = defaultdict(list)
    for key, text, _ in rows:
        texts[key].append([*_ids("word_bpe_49k.json", text or ""), 1])
    at = 0
    for r in out:
        assert r.start == at and r.tokens in texts[r.id]
        at += len(r.tokens)
    sums = read_token_files(spark, path, token_checksums, "id long, start long, n_tokens long, ids_crc32 long").collect()
    assert {(r.start, r.n_tokens, r.ids_crc32) for r in sums} == {(r.start, len(r.tokens), zlib.crc32(np.array(r.tokens, np.uint32).tobytes())) for r in out}
    empty = f"{path}-empty"
    write_token_files(docs.limit(0), empty, FILES["word_bpe_49k.json"])
    assert read_token_files(spark, empty).collect() == []


def test_packed_pieces_cover_every_id_once(spark):
    rows, docs = _docs(spark)
    pieces = pack_documents(docs.where("doc_id <> 5"), FILES["byte_bpe_50k.json"], size=256, windows=4).collect()
    texts = {k: np.array([*_ids("byte_bpe_50k.json", t or ""), 1], np.uint32) for k, t, _ in rows if k not in (5, None)}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(texts[p.doc_id][p.start : p.start + p.length].tobytes()) and p.doc_tokens == len(texts[p.doc_id])
        by_doc[p.doc_id].append((p.start, p.length))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for found, full in ((by_doc, lambda k, n: n == len(texts[k])), (by_sequence, lambda k, n: n <= 256 and n & (n - 1) == 0)):
        for key, own in found.items():
            at = 0
            for start, n in sorted(own):
                assert start == at and n > 0
                at += n
            assert full(key, at)
    assert by_doc.keys() == texts.keys()
    assert pack_documents(docs.limit(0), FILES["byte_bpe_50k.json"]).collect() == []


def test_a_piece_goes_where_it_leaves_least_room():
    packer = Packer(16, 2)
    done = [s for doc, n in (("a", 9), ("b", 12), ("c", 3), ("d", 9), ("e", 33)) for s in packer.add(doc, n)]
    assert done == [[("b", 0, 12), ("c", 0, 3), ("d", 0, 1)], [("e", 0, 16)], [("e", 16, 16)]]
    assert sum(n for s in packer.close() for _, _, n in s) == 9 + 8 + 1
