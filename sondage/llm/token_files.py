"""Documents as compressed token ids, by a range asymmetric numeral system (rANS).

A file is a Parquet table with a row per segment, a few million ids of whole documents in id order. The ids
of a segment share one table of frequencies. They are coded in blocks that don't depend on each other:
a block interleaves many coders, so that numpy advances them together, and starts with a checkpoint, the
state of each coder, and a checksum of its ids. Any block can be decoded from its own bytes and the table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sondage.llm.token_ids import encoder
from sondage.llm.word_hashes import slices

SCALE = 18  # frequencies add up to 2**SCALE
CODERS = 1024
BLOCK = 1 << 18
SEGMENT = 1 << 22

_LOW, _WORD = np.uint64(1 << 31), np.uint64(32)
_FULL = np.uint64((1 << SCALE) - 1)
_SCALE = np.uint64(SCALE)

FILE_SCHEMA = (
    "part int, segment int, start_in_part long, ids array<long>, lengths array<long>, symbols binary, frequencies binary, "
    "blocks array<struct<n_ids:long,crc32:long,checkpoint:binary,words:binary>>"
)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, scaled to add up to 2**SCALE with none at zero."""
    symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) > 1 << SCALE:
        raise ValueError(f"more than {1 << SCALE} distinct ids")
    spare = (1 << SCALE) - len(symbols)
    scaled = 1 + counts * spare // max(counts.sum(), 1)
    if len(symbols):
        scaled[np.argmax(scaled)] += (1 << SCALE) - scaled.sum()
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def encode_block(places: np.ndarray, frequencies: np.ndarray) -> tuple[bytes, bytes]:
    """Checkpoint and code words of a block, given each id's place in the table."""
    f = frequencies.astype(np.uint64)
    below = np.concatenate(([0], np.cumsum(f)[:-1])).astype(np.uint64)
    state, words = np.full(CODERS, _LOW), []
    for at in range((len(places) - 1) // CODERS * CODERS, -1, -CODERS):
        own = places[at : at + CODERS]
        x, fx = state[: len(own)], f[own]
        full = (x >> np.uint64(63 - SCALE)) >= fx
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        high = x // fx
        state[: len(own)] = (high << _SCALE) + (x - high * fx) + below[own]
    return state.tobytes(), np.concatenate(words[::-1] or [np.zeros(0, np.uint32)]).tobytes()


def decode_block(n: int, checkpoint: bytes, words: bytes, symbols: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block."""
    f = frequencies.astype(np.uint64)
    below = np.concatenate(([0], np.cumsum(f)[:-1])).astype(np.uint64)
    owner = np.repeat(np.arange(len(f)), frequencies)
    state, read, at = np.frombuffer(checkpoint, np.uint64).copy(), np.frombuffer(words, np.uint32), 0
    out = np.empty(n, np.int64)
    for k in range(0, n, CODERS):
        x = state[: min(CODERS, n - k)]
        slot = x & _FULL
        own = owner[slot.astype(np.int64)]
        out[k : k + len(x)] = own
        x = f[own] * (x >> _SCALE) + slot - below[own]
        empty = np.flatnonzero(x < _LOW)
        x[empty] = (x[empty] << _WORD) | read[at : at + len(empty)]
        at += len(empty)
        state[: len(x)] = x
    return symbols[out]


def _segment(part: int, number: int, start: int, keys: list, coded: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(coded), np.uint32)
    symbols, frequencies = frequency_table(ids)
    places = np.searchsorted(symbols, ids)
    blocks = []
    for k in range(0, len(ids), BLOCK):
        checkpoint, words = encode_block(places[k : k + BLOCK], frequencies)
        own = ids[k : k + BLOCK]
        blocks.append({"n_ids": len(own), "crc32": zlib.crc32(own.tobytes()), "checkpoint": checkpoint, "words": words})
    return {
        "part": part, "segment": number, "start_in_part": start, "ids": keys, "lengths": [len(c) // 4 for c in coded],
        "symbols": symbols.tobytes(), "frequencies": frequencies.tobytes(), "blocks": blocks,
    }


_BLOCKS = pa.list_(pa.struct([("n_ids", pa.int64()), ("crc32", pa.int64()), ("checkpoint", pa.binary()), ("words", pa.binary())]))
_FILE = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("start_in_part", pa.int64()), ("ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("symbols", pa.binary()), ("frequencies", pa.binary()), ("blocks", _BLOCKS),
])


def _writer(tokenizer: str, end_id: int):
    end = np.array([end_id], np.uint32).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encode = TaskContext.get().partitionId(), encoder(tokenizer).encode
        number, start, held, keys, coded = 0, 0, 0, [], []

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_segment(part, number, start, keys, coded)], schema=_FILE)

        for batch in batches:
            for piece in slices(batch, "text"):
                for key, ids in zip(piece.column("id").to_pylist(), encode(piece.column("text").to_pylist())):
                    keys.append(key)
                    coded.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= SEGMENT:
                        yield row()
                        number, start, held, keys, coded = number + 1, start + held, 0, [], []
        if keys:
            yield row()

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = 1) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of the documents' ids.

    ``tokenizer`` is a file of the tokenizers library, which every executor can read. Null texts count as empty ones. Rows
    with a null id come first; rows that repeat an id follow each other.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange(parts, "id").sortWithinPartitions("id")
    ordered.mapInArrow(_writer(tokenizer, end_id), FILE_SCHEMA).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            symbols, frequencies = (np.frombuffer(row[c], np.uint32) for c in ("symbols", "frequencies"))
            ids = []
            for b in row["blocks"]:
                own = decode_block(b["n_ids"], b["checkpoint"], b["words"], symbols, frequencies)
                if zlib.crc32(own.tobytes()) != b["crc32"]:
                    raise ValueError(f"damaged block in part {row['part']}, segment {row['segment']}")
                ids.append(own)
            ends = np.cumsum(row["lengths"])
            values = pa.array(np.concatenate(ids).astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), values)
            starts = pa.array(ends - row["lengths"] + row["start"])
            yield pa.record_batch([pa.array(row["ids"], pa.int64()), starts, lists], names=["id", "start", "tokens"])


def read_token_files(spark, path: str, then=None, schema: str = "id long, start long, tokens array<int>") -> DataFrame:
    """``(id, start, tokens)`` of every document; ``start`` counts the ids of all documents before it.

    Each block's checksum is verified. ``then`` may turn the Arrow batches of these columns into others, of ``schema``,
    where they are decoded.
    """
    table = spark.read.parquet(path)
    size = table.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part
    starts = size.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).cast(LongType()).alias("before"))
    segments = table.join(starts, "part").withColumn("start", F.col("start_in_part") + F.col("before")).drop("before", "start_in_part")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return then(_read(batches)) if then else _read(batches)

    return segments.mapInArrow(read, schema)


def token_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, start, n_tokens, ids_crc32)`` from ``(id, start, tokens)``, for :func:`read_token_files`."""
    for batch in batches:
        tokens = batch.column("tokens")
        ids, at = tokens.values.to_numpy().astype(np.uint32), tokens.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(at[:-1], at[1:])]
        yield pa.record_batch(
            [batch.column("id"), batch.column("start"), pa.array(np.diff(at), pa.int64()), pa.array(sums, pa.int64())],
            names=["id", "start", "n_tokens", "ids_crc32"],
        )
