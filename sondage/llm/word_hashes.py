"""64-bit hashes of the words and word shingles of many texts at once, with numpy.

Words are runs of bytes other than space and ``\\t`` to ``\\r``; A-Z count as a-z. A word's hash is a
polynomial of its bytes modulo 2**64, taken from running sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = (_U(0xBF58476D1CE4E5B9), _U(0x94D049BB133111EB))
_NEXT = _U(0xD6E8FEB86659FD93)
_CHUNK = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> _U(30))) * _MIX[0]
    x = (x ^ (x >> _U(27))) * _MIX[1]
    return x ^ (x >> _U(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and of its inverse, up to ``size``."""
    top = max(_CHUNK * 2, 1 << int(size).bit_length())
    if top not in _powers:
        inverse = pow(_BASE, -1, 2**64)
        tables = []
        for base in (_BASE, inverse):
            p = np.full(top, base, dtype=np.uint64)
            p[0] = 1
            tables.append(np.multiply.accumulate(p))
        if top > _CHUNK * 2:
            return tables[0], tables[1]
        _powers[top] = (tables[0], tables[1])
    return _powers[top]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins and ends in it."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in reading order, and each text's first word (one more at the end).

    ``breaks`` tells for each byte value whether it separates words.
    """
    raw, offsets = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = np.empty(len(raw) + 1, dtype=bool)
    np.logical_not(breaks[raw], out=inside[:-1])
    inside[-1] = False
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    begins[1:] = begins[1:] | ~inside[1:-1]
    stops = np.flatnonzero(begins)  # every place where a word begins or a gap goes on
    ends = np.append(stops, len(raw))[np.searchsorted(stops, starts, side="right")]
    first = np.searchsorted(starts, offsets)
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _CHUNK, side="right")))
        low, high = int(starts[at]), int(ends[to - 1])
        power, inverse = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_LETTER[raw[low:high]] * power[: high - low], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * inverse[s]
        at = to
    return mix(out), first


def shingle_hashes(texts: pa.Array, size: int, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text, and each text's first (one more at the end).

    A text with fewer words gives one hash, of all its words; a text without words gives none.
    """
    words, first = word_hashes(texts, breaks)
    counts = np.diff(first)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(shingles)))
    owner = np.repeat(np.arange(len(counts)), shingles)
    position = first[:-1][owner] + np.arange(begin[-1]) - begin[:-1][owner]
    short = counts[owner] < size
    out = np.zeros(len(position), dtype=np.uint64)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    for k in range(size):
        step = padded[position + k]
        if short.any():
            step = np.where(counts[owner] > k, step, _U(0))
        out = mix(out * _NEXT + step)
    return out, begin


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, in ascending order."""
    hashes, begin = shingle_hashes(texts, size)
    return [np.unique(hashes[a:b]) for a, b in zip(begin[:-1], begin[1:])]


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive parts of about ``most_bytes`` of text; a longer text is a part of its own."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(text))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
