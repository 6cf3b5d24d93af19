"""Packing documents into training sequences of a fixed length, online and in bounded space.

Each partition keeps a fixed number of open windows. A document's whole windows are emitted as they are; what
remains goes to the window that it leaves the least room in. If it fits none, the fullest window is
completed with its beginning and emitted, and the rest opens a window. At the end the open windows are merged,
and the last one is cut at powers of two, which need no padding. So no sequence is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondage.llm.token_ids import encoder
from sondage.llm.word_hashes import slices

PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Places ``(document, start, length)`` pieces; finished sequences are lists of them."""

    def __init__(self, size: int, windows: int):
        self.size, self.windows = size, windows
        self.open: list[tuple[int, list]] = []  # used length and pieces

    def add(self, doc, length: int) -> Iterator[list]:
        start = 0
        while length - start >= self.size:
            yield [(doc, start, self.size)]
            start += self.size
        if start == length:
            return
        rest = length - start
        fits = [k for k, (used, _) in enumerate(self.open) if used + rest <= self.size]
        if fits:
            k = max(fits, key=lambda k: self.open[k][0])
            used, pieces = self.open.pop(k)
            pieces.append((doc, start, rest))
            if used + rest == self.size:
                yield pieces
            else:
                self.open.append((used + rest, pieces))
        elif len(self.open) < self.windows:
            self.open.append((rest, [(doc, start, rest)]))
        else:
            k = max(range(len(self.open)), key=lambda k: self.open[k][0])
            used, pieces = self.open.pop(k)
            head = self.size - used
            yield [*pieces, (doc, start, head)]
            self.open.append((rest - head, [(doc, start + head, rest - head)]))

    def close(self) -> Iterator[list]:
        left = [p for _, pieces in sorted(self.open, key=lambda w: -w[0]) for p in pieces]
        total, self.open = sum(n for _, _, n in left), []
        while total:
            room = min(self.size, 1 << (total.bit_length() - 1))
            total -= room
            out = []
            while room:
                doc, start, n = left.pop(0)
                if n > room:
                    left.insert(0, (doc, start + room, n - room))
                out.append((doc, start, min(n, room)))
                room -= out[-1][2]
            yield out


def _packer(tokenizer: str, end_id: int, size: int, windows: int):
    end = np.array([end_id], np.uint32).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, packer = encoder(tokenizer).encode, Packer(size, windows)
        sequence = TaskContext.get().partitionId() << 40

        def table(done: list[list]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for pieces in done:
                offset = 0
                for (key, ids), start, n in pieces:
                    rows.append((key, start, n, zlib.crc32(ids[4 * start : 4 * (start + n)]), len(ids) // 4, sequence, offset))
                    offset += n
                sequence += 1
            columns = list(zip(*rows)) or [()] * 7
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for part in slices(batch, "text"):
                coded = encode(part.column("text").to_pylist())
                docs = zip(part.column("id").to_pylist(), coded)
                yield table([s for key, ids in docs for s in packer.add((key, ids + end), len(ids) // 4 + 1)])
        yield table(list(packer.close()))

    return pack


def pack_documents(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = 1, size: int = 2048, windows: int = 32
) -> DataFrame:
    """Where each document's token ids stand: ``(<id_column>, start, length, ids_crc32, doc_tokens, sequence_id, offset)`` per piece.

    A document's ids end with ``end_id``; each id is in exactly one piece. Sequences have ``size`` ids (a power of two), or a
    smaller power of two for the last ones of a partition. Nothing is shuffled; a partition holds ``windows`` open sequences.
    Null texts count as empty ones, which have the end id alone. Null and repeated ids are packed row by row.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(_packer(tokenizer, end_id, size, windows), PIECES).withColumnRenamed("id", id_column)
