"""Byte-pair encoding of texts without merging pairs one by one, and decoding through an offset table.

An Aho-Corasick automaton of all tokens finds the longest token at every byte of a word. Tokens are taken
from left to right, longest first. A token may follow another only if no merge of the vocabulary would have crossed
the border between them; if no token fits, the last one is taken back and a shorter one tried. The borders that hold
are kept in a table of token pairs, and no byte of a word is given up twice, so the time grows with the length of the word.
The tokens found are exactly those that merging pairs in order of their rank would leave.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from sondage.llm.word_hashes import slices

#: A single space between two words; the space begins a piece of its own with the word after it.
_GAP = re.compile(r"(?<=\S) (?=\S)")
#: Pieces of the commonest shapes. Other texts are cut by the vocabulary's own rule, which knows all letters and apostrophes.
_PIECES = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[!-&(-/:-@\[-`{-~]+|\n(?=[!-~])")


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """The tokens of a byte-level vocabulary file, as bytes, and how merges made them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, model = _byte_letters(), spec["model"]
        if (spec.get("normalizer"), model["type"], model.get("ignore_merges", False)) != (None, "BPE", False):
            raise ValueError(f"not a plain byte-level BPE vocabulary: {path}")
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = {k: bytes(letters[c] for c in name) for name, k in ids.items() if name not in self.special}
        self.bytes |= {k: name.encode() for name, k in self.special.items()}
        size = max(self.bytes) + 1
        self.rank, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            token, pair = ids[a + b], (ids[a], ids[b])
            self.merges[pair] = rank
            if self.left[token] < 0:
                self.rank[token], (self.left[token], self.right[token]) = rank, pair

    def border_holds(self, a: int, b: int, before: float = float("inf")) -> bool:
        """Whether no merge of a rank under ``before`` joins bytes of ``a`` with bytes of ``b`` when both stand side by side.

        Undoes the merges inside both tokens, latest first. Two parts that touch the border were neighbours until the first of
        them was merged away from it; a merge of the two with a lower rank would have come first. Merges of
        one rank run from left to right.
        """
        while True:
            if self.merges.get((a, b), before) < before:
                return False
            if self.rank[a] > self.rank[b]:
                before, a = self.rank[a], self.right[a]
            elif self.rank[b] >= 0:
                before, b = self.rank[b] + 1, self.left[b]
            else:
                return True


class PairEncoder:
    """Token ids of texts, as merging byte pairs by rank gives them.

    Remembers up to ``most_words`` words and as many token pairs; a full memory starts anew, which changes no result.
    """

    def __init__(self, path: str, most_words: int = 250_000):
        self.vocabulary = vocabulary = Vocabulary(path)
        self.cut = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.most_words = most_words
        self.words: dict[str, bytes] = {}
        self.borders: dict[tuple[int, int], bool] = {}
        self.special = re.compile("|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) or r"(?!)")
        self.length = {k: len(b) for k, b in vocabulary.bytes.items()}
        # tokens that merging can leave: single bytes, and those whose halves stand until their own merge
        self.tokens: dict[str, int] = {}
        for k in sorted(set(vocabulary.bytes) - set(vocabulary.special.values()), key=lambda k: vocabulary.rank[k]):
            a, b = vocabulary.left[k], vocabulary.right[k]
            if a < 0 or vocabulary.border_holds(a, b, vocabulary.rank[k]):
                self.tokens[vocabulary.bytes[k].decode("latin-1")] = k
        self.automaton = ahocorasick.Automaton()
        for name, k in sorted(self.tokens.items()):
            self.automaton.add_word(name, (len(name) - 1, k))
        self.automaton.make_automaton()
        self.longest = max(map(len, self.tokens))
        self.shorter: dict[int, int | None] = {}  # the longest token that a token begins with
        for name, k in self.tokens.items():
            self.shorter[k] = next((self.tokens[name[:n]] for n in range(len(name) - 1, 0, -1) if name[:n] in self.tokens), None)

    def _longest(self, text: str) -> int:
        """The longest token that the text begins with."""
        n = self.automaton.longest_prefix(text[: self.longest])
        while text[:n] not in self.tokens:
            n -= 1
        return self.tokens[text[:n]]

    def piece(self, text: str) -> list[int]:
        """Ids of one piece, which merges don't cross; bytes are given as the letters U+0000 to U+00FF."""
        if text in self.tokens:
            return [self.tokens[text]]
        longest = {end - reach: token for end, (reach, token) in self.automaton.iter_long(text)}
        out: list[int] = []
        given_up: set[int] = set()
        length, shorter, borders, size = self.length, self.shorter, self.borders, len(text)
        at, token = 0, longest[0]
        while True:
            while token is not None:
                if at + length[token] not in given_up:
                    if not out:
                        break
                    pair = (out[-1], token)
                    holds = borders.get(pair)
                    if holds is None:
                        holds = borders[pair] = self.vocabulary.border_holds(*pair)
                    if holds:
                        break
                token = shorter[token]
            if token is None:
                given_up.add(at)
                last = out.pop()
                at, token = at - length[last], shorter[last]
                continue
            out.append(token)
            at += length[token]
            if at == size:
                return out
            token = longest.get(at)
            if token is None:
                token = longest[at] = self._longest(text[at : at + self.longest])

    def _pieces(self, text: str) -> bytes:
        """Ids of text that holds no special token, piece by piece."""
        pieces = _PIECES.findall(text)
        if sum(map(len, pieces)) != len(text):
            pieces = [text[a:b] for _, (a, b) in self.cut(text)]
        known = self.words.get(pieces[0][1:]) if len(pieces) > 1 and pieces[0][0] == " " else None
        ids = [k for p in pieces[known is not None :] for k in self.piece(p.encode().decode("latin-1"))]
        return (known or b"") + array("I", ids).tobytes()

    def _plain(self, text: str) -> bytes:
        """Ids of text that holds no special token; words are remembered with the space before them."""
        head, *parts = text.split(" ")
        new = set(parts).difference(self.words)
        if head != head.strip() or any(p != p.strip() or not p for p in new):  # wider gaps
            head, *parts = _GAP.split(text)
            return b"".join([self._pieces(head) if head else b"", *[self.words.get(p) or self._pieces(" " + p) for p in parts]])
        if len(self.words) + len(new) > self.most_words:
            self.words.clear()
            new = set(parts)
        for part in sorted(new, key=len):
            self.words[part] = self._pieces(" " + part)
        return (self._pieces(head) if head else b"") + b"".join(map(self.words.__getitem__, parts))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers; names of special tokens become those tokens."""
        if len(self.borders) >= self.most_words:
            self.borders.clear()
        out, at = [], 0
        for found in self.special.finditer(text):
            out += [self._plain(text[at : found.start()]), np.array([self.vocabulary.special[found[0]]], "<u4").tobytes()]
            at = found.end()
        return b"".join([*out, self._plain(text[at:])])


class OffsetTable:
    """All tokens' bytes in one array, and where each begins; decoding copies from it."""

    def __init__(self, path: str):
        tokens = Vocabulary(path).bytes
        names = [tokens.get(k, b"") for k in range(max(tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(names), np.uint8)
        self.begin = np.concatenate(([0], np.cumsum([len(n) for n in names])))

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """The texts whose ids stand in ``ids`` one after another; text k's from ``first[k]`` up to ``first[k + 1]``.

        Bytes that are no whole character, as at a cut, become U+FFFD. An id outside the vocabulary raises ``IndexError``.
        """
        begin = self.begin[ids]
        length = self.begin[ids + 1] - begin
        end = np.concatenate(([0], np.cumsum(length)))
        raw = self.bytes[np.arange(end[-1]) + np.repeat(begin - end[:-1], length)].tobytes()
        cuts = end[first].tolist()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


_loaded: dict[tuple[type, str], PairEncoder | OffsetTable] = {}


def _shared(kind: type, path: str):
    """The process's own encoder or table for a vocabulary file, kept between tasks."""
    if (kind, path) not in _loaded:
        _loaded[kind, path] = kind(path)
    return _loaded[kind, path]


def _with(placed: DataFrame, column: str) -> StructType:
    return StructType([placed.schema["row"], *StructType.fromDDL(column).fields])


def encode_texts(docs: DataFrame, vocabulary: str, text_column: str = "text") -> DataFrame:
    """``row`` (a struct of all columns of ``docs`` but the text) and ``ids``, the token ids of the whole text.

    ``vocabulary`` is the path of a byte-level BPE file, readable on every executor. Null and empty texts have no ids. Every
    row is returned; nothing is shuffled, and a task holds about 4 MB of text, or one text that is longer.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = _shared(PairEncoder, vocabulary).encode
        for part in chain.from_iterable(slices(b, "text") for b in batches):
            coded = [one(t) for t in part.column("text").to_pylist()]
            begin = np.concatenate(([0], np.cumsum([len(c) // 4 for c in coded]))).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(coded), "<i4"))
            yield pa.record_batch([part.column("row"), pa.ListArray.from_arrays(pa.array(begin), ids)], names=["row", "ids"])

    rest = F.struct(*[F.col(c) for c in docs.columns if c != text_column])
    placed = docs.select(rest.alias("row"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    return placed.mapInArrow(encode, _with(placed, "ids array<int>"))


def decode_ids(coded: DataFrame, vocabulary: str, ids_column: str = "ids") -> DataFrame:
    """``row`` (a struct of all columns of ``coded``) and ``text``, the text that the ids stand for.

    Null ids give an empty text. Special tokens are written with their names.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _shared(OffsetTable, vocabulary)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                lists = part.column("ids")
                first = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())))
                texts = table.decode(lists.flatten().to_numpy(), first)
                yield pa.record_batch([part.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    placed = coded.select(F.struct(*coded.columns).alias("row"), F.coalesce(F.col(ids_column), F.expr("cast(array() as array<int>)")).alias("ids"))
    return placed.mapInArrow(decode, _with(placed, "text string"))
