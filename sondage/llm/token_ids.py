"""Token ids of whole texts by a public tokenizer, with the ids of frequent words kept at hand."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: Words that tokenize alike on their own and in a line of words, whatever the tokenizer's normaliser does.
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: The same with signs after them, which every tokenizer here splits off.
_ENDED = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)")
_GAP = re.compile(r"(?<=\S) (?=\S)")


class TextEncoder:
    """Encodes texts word by word; gives the ids that encoding each whole text would give.

    Both kinds of vocabulary let no token span a single space between two words, so a text falls into
    words that are encoded once and looked up afterwards. ``spaces`` tells that a word's tokens include
    the space before it, as in vocabularies without word ends; texts are then cut only at spaces that have
    other characters on both sides. About
    ``most_words`` words are remembered; a full memory keeps those of the latest texts, among them all frequent ones.
    """

    def __init__(self, path: str, most_words: int = 1_200_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.most_words = most_words
        self.ids: dict[str, bytes] = {}
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.spaces = not any(name.endswith("</w>") for name in names)
        table = np.zeros(max(names.values()) + 1, np.int64)
        for name, k in names.items():  # bytes of a token, or whether it ends a word
            table[k] = len(name) if self.spaces else name.endswith("</w>")
        self.reach = table

    def _raw(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32).tobytes() for x in found]

    def _learn(self, words: set[str]) -> None:
        """Encode words, with the space before them if it is theirs, and remember them."""
        before = " " if self.spaces else ""
        plain, ended, other = set(), [], []
        for w in words:
            if _PLAIN.fullmatch(w):
                plain.add(w)
            elif found := _ENDED.fullmatch(w):
                ended.append((w, *found.groups()))
            else:
                other.append(w)
        self.ids.update(zip(other, self._raw([before + w for w in other])))
        plain |= {w for _, w, _ in ended if w not in self.ids}
        own = list(plain)
        for k in range(0, len(own), 500):
            part = own[k : k + 500]
            ids = np.frombuffer(self._raw([before + " ".join(part)])[0], np.uint32)
            width = [len(w.encode()) + 1 for w in part] if self.spaces else [1] * len(part)
            ends = np.searchsorted(np.cumsum(self.reach[ids]), np.cumsum(width)) + 1
            for w, a, b in zip(part, chain([0], ends[:-1].tolist()), ends.tolist()):
                self.ids[w] = ids[a:b].tobytes()
        signs = list({end for *_, end in ended})
        signs = dict(zip(signs, self._raw(signs)))
        for w, word, end in ended:
            self.ids[w] = self.ids[word] + signs[end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        out = []
        for k in range(0, len(texts), 500):
            # without spaces in tokens, a line break does what a space does
            own = [(t if self.spaces else t.replace("\n", " ")).split(" ") for t in texts[k : k + 500]]
            heads = [b""] * len(own)
            if self.spaces:  # the first word has no space before it
                heads = self._raw([p.pop(0) for p in own])
            seen = set(chain.from_iterable(own))
            new = seen.difference(self.ids)
            wide: set[str] = set()
            if self.spaces and any(w != w.strip() or not w for w in new):  # these are never remembered
                for j, text in enumerate(texts[k : k + 500]):
                    if any(w != w.strip() or not w for w in own[j]):
                        head, *own[j] = _GAP.split(text)
                        heads[j] = self._raw([head])[0]
                seen = set(chain.from_iterable(own))
                new = seen.difference(self.ids)
                wide = {w for w in new if w != w.strip()}
            if len(self.ids) + len(new) > self.most_words:
                self.ids = {w: self.ids[w] for w in seen - new}
            self._learn(new)
            out += [head + b"".join(map(self.ids.__getitem__, p)) for head, p in zip(heads, own)]
            for w in wide:
                del self.ids[w]
        return out


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The process's own encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
