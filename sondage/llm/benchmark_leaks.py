"""Finding benchmark items inside documents, so that tests stay unseen.

A short item inside a long document has a tiny share of the document's text, which MinHash signatures
of whole documents can't show. So items are partitioned by size: an item with up to L = 2**c shingles
belongs to class c, and for each class in use documents are cut into windows of 2L shingles that
start every L. Wherever the item stands, one window holds all of it and is at most four times its size.
Windows and items that agree in any coordinate of their signatures are candidates; they are verified by
counting which share of the item's shingles the window has.

Documents are read once and only windows that may match are shuffled: two bit maps of fixed size, of all
items' signature coordinates and of all their shingles, are sent to the executors to tell them apart.

An item with fewer words than a shingle is looked up as a whole: documents are searched for its words in a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondage.llm.word_hashes import mix, shingle_hashes, slices, word_hashes
from sondage.llm.working_tables import keep

COORDINATES = 64
MAP_BITS = 1 << 24

#: Byte values that separate words: all of ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))


def _shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(_lower(texts), words, PUNCTUATION)


def _block_minimums(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.empty((len(starts), COORDINATES), np.uint64)
    for k, m in enumerate(_MULTIPLIERS):
        out[:, k] = np.minimum.reduceat(hashes * m, starts)
    return out


def _tokens(minimums: np.ndarray, size_class: int) -> np.ndarray:
    """A hash of each (class, coordinate, value)."""
    return mix(minimums + (np.arange(COORDINATES, dtype=np.uint64) + np.uint64(COORDINATES * size_class)) * np.uint64(0x9E3779B97F4A7C15))


def _bit(values: np.ndarray) -> np.ndarray:
    return (values % np.uint64(MAP_BITS)).astype(np.int64)


def _item_reader(words: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, begin = _shingles(batch.column("text"), words)
            lengths = np.diff(word_hashes(_lower(batch.column("text")), PUNCTUATION)[1])
            for item, length, a, b in zip(batch.column("item").to_pylist(), lengths, begin[:-1], begin[1:]):
                if length >= words:
                    own = np.unique(hashes[a:b])
                    size_class = int(len(own) - 1).bit_length()
                    tokens = _tokens(_block_minimums(own, np.zeros(1, np.int64)), size_class)[0]
                    yield pa.record_batch(
                        [pa.array([item], pa.int64()), pa.array([size_class], pa.int32()), pa.array([len(own)], pa.int64()),
                         pa.array([tokens.view(np.int64)], pa.list_(pa.int64())), pa.array([own.view(np.int64)], pa.list_(pa.int64()))],
                        names=["item", "size_class", "n_item", "tokens", "item_shingles"],
                    )

    return read


def _short_item_reader(words: int):
    """Items of fewer than ``words`` words: how many, and a hash of them all."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(word_hashes(_lower(batch.column("text")), PUNCTUATION)[1])
            for length in range(1, words):
                own = batch.filter(pa.array(lengths == length))
                values = _shingles(own.column("text"), length)[0].view(np.int64)
                yield pa.record_batch([own.column("item"), pa.array(np.full(len(values), length, np.int32)), pa.array(values)], names=["item", "length", "value"])

    return read


def _short_item_searcher(value_map, lengths: list[int]):
    """Every document's runs of words that may be a short item, each once."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for length in lengths:
                    hashes, begin = _shingles(part.column("text"), length)
                    at = np.flatnonzero(value_map.value[_bit(hashes)])
                    owner = np.searchsorted(begin, at, side="right") - 1
                    found = np.unique(np.rec.fromarrays([owner, hashes[at]], names="owner,value"))
                    rows = pa.array(found.owner)
                    yield pa.record_batch(
                        [part.column("key").take(rows), part.column("id").take(rows), pa.array(np.full(len(found), length, np.int32)), pa.array(found.value.view(np.int64))],
                        names=["key", "id", "length", "value"],
                    )

    return search


def _bit_map(values: DataFrame) -> np.ndarray:
    """A map of MAP_BITS bits, set for every value of the only column."""
    slot = F.pmod(F.col(values.columns[0]), F.lit(MAP_BITS))
    words = values.select((slot / 64).cast("int").alias("at"), F.expr("shiftleft(1L, cast(pmod(value, 64) as int))").alias("bit"))
    out = np.zeros(MAP_BITS // 64, np.int64)
    for at, bits in words.groupBy("at").agg(F.bit_or("bit")).collect():
        out[at] = bits
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def _searcher(token_map, shingle_map, classes: list[int], words: int, percent: int):
    """Windows with a coordinate of some item and enough shingles of items for the smallest of the class."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, begin = _shingles(part.column("text"), words)
                if not len(hashes):
                    continue
                known = np.concatenate(([0], np.cumsum(shingle_map.value[_bit(hashes)])))
                length, lows = 1 << classes[0], None
                for c in range(classes[0], classes[-1] + 1):
                    blocks = -(-np.diff(begin) // length)
                    first = np.concatenate(([0], np.cumsum(blocks)))
                    owner = np.repeat(np.arange(len(blocks)), blocks)
                    number = np.arange(first[-1]) - first[:-1][owner]
                    starts = begin[:-1][owner] + number * length
                    if lows is None:
                        lows = _block_minimums(hashes, starts)
                    else:  # a block is two of the class before, or the last one alone
                        left = before[:-1][owner] + 2 * number
                        right = np.minimum(left + 1, before[1:][owner] - 1)
                        lows = np.minimum(lows[left], lows[right])
                    if c in classes:
                        ends = np.minimum(starts + 2 * length, begin[1:][owner])
                        least = percent * (length // 2 + 1) / 100
                        rows = np.flatnonzero(known[ends] - known[starts] >= least)
                        following = np.minimum(rows + 1, first[1:][owner[rows]] - 1)
                        tokens = _tokens(np.minimum(lows[rows], lows[following]), c)
                        found = token_map.value[_bit(tokens)]
                        hit = np.flatnonzero(found.any(axis=1))
                        if len(hit):
                            own = [np.unique(hashes[starts[r] : ends[r]]) for r in rows[hit]]
                            yield pa.record_batch(
                                [part.column("key").take(pa.array(owner[rows[hit]])), part.column("id").take(pa.array(owner[rows[hit]])),
                                 pa.array([t[f].view(np.int64) for t, f in zip(tokens[hit], found[hit])], pa.list_(pa.int64())),
                                 pa.array([s[shingle_map.value[_bit(s)]].view(np.int64) for s in own], pa.list_(pa.int64()))],
                                names=["key", "id", "tokens", "shingles"],
                            )
                    before, length = first, 2 * length

    return search


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """``(key, <id_column>, <item_column>, n_shared, n_item)`` for each item that a document gives away.

    That is the case when a stretch of the document has at least ``percent`` per cent of the item's
    ``n_item`` distinct ``words``-word shingles. Case, punctuation and line breaks don't count. ``key`` is
    ``xxhash64(id, text)`` of the document, which also tells apart rows with a null or repeated id.

    Null and empty texts match nothing. An item of fewer than ``words`` words counts as one shingle: it matches every document
    that has exactly these words in a row, so leave out items that are everyday words. Repeated items are reported once, items without an id not at all.
    """
    spark = docs.sparkSession
    tests = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).cast("string").alias("text")).where("item is not null")
    items = keep(
        tests.mapInArrow(_item_reader(words), "item long, size_class int, n_item long, tokens array<long>, item_shingles array<long>"),
        "benchmark-items",
    )
    short = keep(tests.mapInArrow(_short_item_reader(words), "item long, length int, value long"), "short-benchmark-items")
    text = F.col(text_column).cast("string")
    texts = docs.select(F.xxhash64(F.col(id_column), text).alias("key"), F.col(id_column).cast("long").alias("id"), text.alias("text"))
    send = lambda values: spark.sparkContext.broadcast(_bit_map(values))

    classes = sorted(r[0] for r in items.select("size_class").distinct().collect()) or [0]
    maps = [send(items.select(F.explode(c).alias("value"))) for c in ("tokens", "item_shingles")]
    windows = texts.mapInArrow(_searcher(*maps, classes, words, percent), "key long, id long, tokens array<long>, shingles array<long>")
    posted = items.select("item", "n_item", "item_shingles", F.explode("tokens").alias("token"))
    shared = F.size(F.array_intersect("shingles", "item_shingles")).cast("long")
    found = (
        windows.withColumn("token", F.explode("tokens")).join(posted, "token")
        .select("key", "id", "item", "n_item", shared.alias("n_shared"))
        .where(F.col("n_shared") * 100 >= percent * F.col("n_item"))
    )
    lengths = sorted(r[0] for r in short.select("length").distinct().collect())
    if lengths:
        runs = texts.mapInArrow(_short_item_searcher(send(short.select("value")), lengths), "key long, id long, length int, value long")
        one = F.lit(1).cast("long")
        found = found.unionByName(runs.join(short, ["length", "value"]).select("key", "id", "item", one.alias("n_item"), one.alias("n_shared")))
    return found.groupBy("key", "id", "item").agg(F.max("n_shared").alias("n_shared"), F.max("n_item").alias("n_item")).select(
        "key", F.col("id").alias(id_column), F.col("item").alias(item_column), "n_shared", "n_item"
    )
