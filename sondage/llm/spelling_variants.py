"""Grouping the spelling variants of frequent words.

Two words are near if one inserted, deleted or replaced letter makes one of the other. Then what they share at the beginning and
at the end covers all but one letter of the longer word, so they share a whole first or last half. Words are dealt out by their halves;
words with a half in common are laid out as padded matrices of code points, and blocks of them are compared densely, all rows of one
with all rows of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondage.llm.working_tables import keep

BLOCK = 256  # words
_PADS = 0x110000, 0x110001  # no code points; two, so that padding never matches


def _code_points(words: list[str], length: np.ndarray, pad: int) -> np.ndarray:
    width = int(length.max())
    out = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
    return np.where(np.arange(width) < length[:, None], out, np.uint32(pad))


def common_beginnings(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many columns each row of ``a`` shares with each row of ``b``, from the first column on."""
    alike = np.ones((len(a), len(b)), bool)
    out = np.zeros(alike.shape, np.int32)
    for k in range(min(a.shape[1], b.shape[1])):
        alike &= a[:, k, None] == b[None, :, k]
        if not alike.any():
            break
        out += alike
    return out


class _Block:
    """Consecutive rows of a table of words sorted by tile, as matrices from both ends of the words."""

    def __init__(self, table: pa.Table, tiles: np.ndarray, at: int, to: int):
        part = table.slice(at, to - at)
        words = part["word"].to_pylist()
        self.at, self.tile = at, tiles[at:to]
        self.length, self.size, self.cell = (part[c].to_numpy() for c in ("length", "size", "cell"))
        self.last_half, self.crossing = (part[c].to_numpy() for c in ("last_half", "crossing"))
        self.ends = [[_code_points(w, self.length, pad) for pad in _PADS] for w in (words, [w[::-1] for w in words])]

    def near(self, other: _Block) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of near words of the same tile, one from each block; each pair of words in one tile only."""
        first, last = (common_beginnings(a[0], b[1]) for a, b in zip(self.ends, other.ends))
        size = self.size[:, None]
        found = (first + last >= size - 1) & (self.tile[:, None] == other.tile)
        found &= np.maximum(self.length[:, None], other.length) == size  # shorter pairs have tiles of their own
        found &= ~self.last_half[:, None] | (first < size // 2)  # others share their first half
        found &= ~self.crossing[:, None] | (self.cell[:, None] != other.cell)
        if other is self:
            found = np.triu(found, 1)
        a, b = np.nonzero(found)
        return a + self.at, b + other.at


def _near_words(table: pa.Table) -> pa.RecordBatch:
    """Near words of a table that holds whole tiles, sorted by size and tile: each pair both ways."""
    tiles = table["tile"].combine_chunks().dictionary_encode().indices.to_numpy()
    length = table["length"].to_numpy()
    blocks, at, pairs = [], 0, [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    while at < len(tiles):
        to = min(at + BLOCK, len(tiles))
        while to > at + 1 and (to - at) * int(length[at:to].max()) > 1 << 20:  # very long words
            to = at + (to - at) // 2
        block = _Block(table, tiles, at, to)
        blocks = [b for b in blocks if b.tile[-1] == block.tile[0]] + [block]
        pairs += [b.near(block) for b in blocks]
        at = to
    a, b = (np.concatenate(p) for p in zip(*pairs))
    word, n = table["word"].combine_chunks(), table["n"].combine_chunks()
    one, two = np.concatenate((a, b)), np.concatenate((b, a))
    return pa.record_batch([word.take(pa.array(one)), word.take(pa.array(two)), n.take(pa.array(two))], names=["word", "near", "near_n"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tile = batch.column("tile")
        begin = int(np.flatnonzero(np.asarray(tile.dictionary_encode().indices) == len(tile.unique()) - 1)[0])  # the last tile may go on
        if begin or (rest and rest[-1].column("tile")[-1] != tile[-1]):
            yield _near_words(pa.Table.from_batches([*rest, batch.slice(0, begin)]))
            rest = []
        rest.append(batch.slice(begin))
    if rest:
        yield _near_words(pa.Table.from_batches(rest))


def near_words(counted: DataFrame, most_words: int = 2048) -> DataFrame:
    """``(word, near, near_n)`` for every ordered pair of near words in ``counted``, which has distinct words and a long ``n``.

    Halves that more than ``most_words`` words share are dealt into cells of about that many, and each pair of cells becomes a tile, so no task
    holds them all; their words are copied once per cell.
    """
    halves = []
    for longer in (0, 1):  # the longer word of a pair may have one letter more
        size = F.col("length") + longer
        half = f"int((length + {longer}) div 2)"
        halves += [F.struct(size.alias("size"), F.lit(last).alias("last_half"), F.expr(text).alias("half"))
                   for last, text in ((False, f"left(word, {half})"), (True, f"right(word, {half})"))]
    posted = counted.select("word", "n", F.length("word").alias("length")).withColumn("key", F.explode(F.array(*halves))).select("word", "n", "length", "key.*")
    key = ["size", "last_half", "half"]
    crowded = posted.groupBy(key).count().where(F.col("count") > most_words).withColumn("cells", F.ceil(F.col("count") / most_words).cast("int")).drop("count")
    dealt = posted.join(crowded, key, "left").withColumn("cells", F.coalesce("cells", F.lit(1)))
    dealt = dealt.withColumn("cell", F.expr("int(pmod(xxhash64(word), cells))")).withColumn("other", F.explode(F.expr("sequence(0, cells - 1)")))
    tiles = dealt.select(
        "word", "n", "length", "size", "last_half", "cell", F.expr("cell <> other").alias("crossing"),
        F.concat_ws(" ", "size", "last_half", F.least("cell", "other"), F.greatest("cell", "other"), "half").alias("tile"),
    )
    return tiles.repartition("size", "tile").sortWithinPartitions("size", "tile").mapInArrow(_compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to. Every step at least multiplies the count, so chains are short; each pass halves them."""
    found = keep(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = keep(found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if found.where("moved").isEmpty():
            return found.select("word", "root")
        found = found.drop("moved")


def spelling_variants(words: DataFrame, word_column: str = "word", least_letters: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """The frequent words among ``words`` (one row per occurrence) with the word that each is a variant of.

    ``(word, form, root, n, n_near, form_n)``: ``form`` is the most frequent near word (ties: the first in code-point order), if it occurs at
    least ``factor`` times as often, else null; ``root`` is where following the forms ends, the word itself where it has none. Words
    shorter than ``least_letters`` or rarer than ``least_count`` are left out, and so are nulls. ``factor`` must be over 1.
    """
    if factor <= 1 or least_letters < 2:
        raise ValueError("factor must be over 1 and least_letters at least 2")
    word = F.col(word_column).cast("string").alias("word")
    counted = keep(words.select(word).where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "words")
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    joined = counted.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.expr(f"if(-best.col1 >= {factor} * n, best, null)").alias("best"))
    joined = keep(joined.select("word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n")), "variants")
    roots = _roots(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
