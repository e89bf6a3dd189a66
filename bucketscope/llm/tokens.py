"""Token ids of whole text columns, by a vocabulary file of the ``tokenizers`` library.

The vocabularies used here never join characters across white space, so a text's ids are its words' ids
in a row. Each distinct word is encoded once and looked up afterwards, which is several times faster than
encoding running text and gives the same ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from bucketscope.llm.words import spread, words_of

MAX_WORDS = 1 << 20
LONG_WORD = 64
_loaded: dict[str, WordTokenizer] = {}


class WordTokenizer:
    """Encodes texts word by word and remembers up to ``MAX_WORDS`` words."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.slots = np.zeros(0, dtype=np.int64)
        self.starts = np.zeros(0, dtype=np.int64)
        self.counts = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in words]
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids = np.fromiter((i for word in found for i in word), dtype=np.uint32, count=counts.sum())
        at = np.searchsorted(self.keys, keys)
        self.slots = np.insert(self.slots, at, np.arange(len(self.starts), len(self.starts) + len(keys)))
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text followed by ``end_id``, and where each text's ids start (one more entry than texts)."""
        words = words_of(texts)
        hashes = words.hashes
        long = np.flatnonzero(words.end - words.begin > LONG_WORD)
        inverse, unique = pd.factorize(hashes)
        if len(self.keys) > MAX_WORDS:
            self._forget()
        at = np.minimum(np.searchsorted(self.keys, unique), max(0, len(self.keys) - 1))
        new = np.flatnonzero(self.keys[at] != unique) if len(self.keys) else np.arange(len(unique))
        if len(new):
            new = new[np.argsort(unique[new])]
            where = np.empty(len(unique), dtype=np.int64)
            where[inverse] = np.arange(len(inverse))
            data = words.data.tobytes()
            begin, end = words.begin[where[new]].tolist(), words.end[where[new]].tolist()
            self._learn(unique[new], [data[b:e].decode() for b, e in zip(begin, end)])
        slots = self.slots[np.searchsorted(self.keys, unique)][inverse]
        starts, counts, ids = self.starts[slots], self.counts[slots], self.ids
        if len(long):  # few, and kept out of the hashed lookup
            data = words.data
            found = [
                self.tokenizer.encode(data[words.begin[i] : words.end[i]].tobytes().decode(), add_special_tokens=False).ids
                for i in long
            ]
            counts[long] = [len(x) for x in found]
            starts[long] = len(ids) + np.cumsum(counts[long]) - counts[long]
            ids = np.concatenate([ids, np.array([i for x in found for i in x], dtype=np.uint32)])
        before = np.concatenate([[0], np.cumsum(counts)])[words.first] + np.arange(len(words.first))
        out = np.full(before[-1], end_id, dtype=np.uint32)
        keep = np.ones(len(out), dtype=bool)
        keep[before[1:] - 1] = False
        out[keep] = ids[spread(starts, counts)]
        return out, before


def tokenizer_at(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, loaded once in each Python worker."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
