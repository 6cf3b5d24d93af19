"""Dropping lines that many documents share, such as menus, notices and signatures.

Distinct line keys are counted once and stored in shards. A shard holds a minimal perfect hash, which
gives every key of the shard its own slot, and two compact arrays over the slots: a fingerprint and
the number of documents with that line. Documents are gathered in blocks, and each distinct key of a
block is looked up in its shard, so a line that stands in a third of all documents is asked for once
a block. Line texts are never joined or shuffled on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondage.llm.word_hashes import mix, slices
from sondage.llm.working_tables import keep

BLOCK_BYTES = 16 << 20
WHITE = b" \t\n\v\f\r"
INDEX_SCHEMA = "shard int, n_lines long, levels array<binary>, fingerprints binary, counts binary, count_type string"


def line_key(line: bytes) -> bytes:
    """What makes two lines the same: white space at both ends and the case of A-Z don't count."""
    return line.strip(WHITE).lower()


def _hash(key: bytes) -> int:
    return xxhash.xxh3_128_intdigest(key)


def _halves(hashes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(h.to_bytes(16, "little") for h in hashes), np.uint64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


def _slot(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(a + np.uint64(level) * b) % np.uint64(size)).astype(np.int64)


def build_shard(a: np.ndarray, b: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Levels of a minimal perfect hash over distinct keys, and each key's slot.

    A key settles on the first level where no other key wants its place; its slot is the number of
    settled places before it. Each level is a bit map of twice as many places as keys still unsettled.
    """
    levels, slots, base = [], np.zeros(len(a), np.int64), 0
    left = np.arange(len(a))
    while len(left):
        size = -(-2 * len(left) // 8) * 8
        place = _slot(a[left], b[left], len(levels), size)
        alone = np.bincount(place, minlength=size) == 1
        settled = alone[place]
        slots[left[settled]] = base + (np.cumsum(alone) - 1)[place[settled]]
        base += int(alone.sum())
        levels.append(np.packbits(alone).tobytes())
        left = left[~settled]
    return levels, slots


def find_slots(levels: list[bytes], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The slot of each key; -1 for keys that certainly aren't in the shard."""
    slots, base = np.full(len(a), -1), 0
    left = np.arange(len(a))
    for level, packed in enumerate(levels):
        alone = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        place = _slot(a[left], b[left], level, len(alone))
        settled = alone[place]
        slots[left[settled]] = base + (np.cumsum(alone) - 1)[place[settled]]
        base += int(alone.sum())
        left = left[~settled]
    return slots


def _fingerprint(b: np.ndarray) -> np.ndarray:
    return (b >> np.uint64(32)).astype(np.uint32)


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(table.column(c).to_numpy().astype(np.int64).view(np.uint64) for c in ("a", "b"))


def _read_keys(least_chars: int):
    """Each document's distinct line keys, as two 64-bit halves with the document's block."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                blocks, hashes = [], []
                for block, text in zip(part.column("block").to_pylist(), part.column("text").to_pylist()):
                    keys = {line_key(x) for x in (text or "").encode().split(b"\n")}
                    own = [_hash(k) for k in keys if len(k) >= least_chars and len(k.decode()) >= least_chars]
                    hashes += own
                    blocks += [block] * len(own)
                a, b = _halves(hashes)
                out = {"block": pa.array(blocks, pa.int32()), "a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))}
                yield pa.record_batch(list(out.values()), names=list(out))

    return read


def _build(table: pa.Table) -> pa.Table:
    a, b = _columns(table)
    levels, slots = build_shard(a, b)
    n = table.column("n").to_numpy()
    fingerprints = np.empty(len(a), np.uint32)
    fingerprints[slots] = _fingerprint(b)
    counts = np.empty(len(a), np.min_scalar_type(int(n.max())))
    counts[slots] = n
    row = {
        "shard": [table.column("shard")[0].as_py()], "n_lines": [len(a)], "levels": [levels],
        "fingerprints": [fingerprints.tobytes()], "counts": [counts.tobytes()], "count_type": [counts.dtype.str],
    }
    kinds = [pa.int32(), pa.int64(), pa.list_(pa.binary()), pa.binary(), pa.binary(), pa.string()]
    return pa.table({k: pa.array(v, t) for (k, v), t in zip(row.items(), kinds)})


def _prober(least_documents: int):
    """The asked keys whose lines stand in ``least_documents`` documents or more."""

    def probe(asked: pa.Table, index: pa.Table) -> pa.Table:
        asked = asked.drop_columns("shard")
        if not index.num_rows or not asked.num_rows:
            return asked.slice(0, 0)
        row = index.to_pylist()[0]
        a, b = _columns(asked)
        slots = find_slots(row["levels"], a, b)
        known = (slots >= 0) & (np.frombuffer(row["fingerprints"], np.uint32)[slots] == _fingerprint(b))
        counts = np.frombuffer(row["counts"], np.dtype(row["count_type"]))[slots]
        return asked.filter(pa.array(known & (counts >= least_documents)))

    return probe


def _dropper(most_percent: int):
    """Each document of a block without the common lines, unless they make up more than ``most_percent`` per cent of it."""

    def drop(docs: pa.Table, common: pa.Table) -> pa.Table:
        a, b = _columns(common)
        known = {(int(y) << 64) | int(x) for x, y in zip(a, b)}
        texts, lines, dropped = [], [], []
        for value in docs.column("text"):
            own = (value.as_py() or "").encode().split(b"\n")
            kept = [x for x in own if _hash(line_key(x)) not in known] if known else own
            if 100 * (sum(map(len, own)) - sum(map(len, kept))) > most_percent * sum(map(len, own)):
                kept = own
            texts.append(b"\n".join(kept).decode())
            lines.append(len(own))
            dropped.append(len(own) - len(kept))
        return pa.table([docs.column("row"), pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                        names=["row", "text", "n_lines", "n_dropped"])

    return drop


def drop_common_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_documents: int = 10,
    least_chars: int = 1,
    shards: int | None = None,
    most_percent: int = 100,
) -> DataFrame:
    """Drop every line whose key at least ``least_documents`` documents have.

    Returns ``row`` (a struct of all columns of ``docs`` but the text), ``text`` (the lines left, in
    order), ``n_lines`` (before dropping) and ``n_dropped``, for every row of ``docs``.

    A null or empty text has one empty line. Keys shorter than ``least_chars`` characters, so by
    default blank lines, always stay. Rows that repeat an id count as documents of their own.

    A document of which common lines make up more than ``most_percent`` per cent, by bytes, keeps them all: it is a copy of other documents
    rather than a text with a footer, and would leave a fragment. Near-duplicate removal can then tell what it is. By default none is.

    ``shards``, the session's number of shuffle partitions unless given, splits the line index; raise it with the data. Documents are
    gathered in blocks of about ``BLOCK_BYTES``, however many there are.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.col(text_column).cast("string")
    rest = [F.col(c) for c in docs.columns if c != text_column]
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(4 * shards, size // BLOCK_BYTES)
    placed = docs.select(
        F.struct(*rest).alias("row"), text.alias("text"),
        F.pmod(F.xxhash64(F.col(id_column), text), F.lit(blocks)).cast("int").alias("block"),
    )
    shard = F.pmod("a", F.lit(shards)).cast("int").alias("shard")
    asked = keep(placed.select("block", "text").mapInArrow(_read_keys(least_chars), "block int, a long, b long").groupBy("block", "a", "b").agg(F.count("*").alias("n")), "line-keys")
    index = keep(
        asked.groupBy("a", "b").agg(F.sum("n").alias("n")).select(shard, "a", "b", "n")
        .groupBy("shard").applyInArrow(_build, INDEX_SCHEMA),
        "line-index",
    )
    common = keep(
        asked.select(shard, "block", "a", "b").groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(_prober(least_documents), "block int, a long, b long"),
        "common-lines",
    )
    schema = type(placed.schema)([placed.schema["row"]]).add("text", "string").add("n_lines", "long").add("n_dropped", "long")
    return placed.groupBy("block").cogroup(common.groupBy("block")).applyInArrow(_dropper(most_percent), schema)
