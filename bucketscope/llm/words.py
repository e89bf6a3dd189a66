"""Words of whole text columns as flat numpy arrays, for use inside Spark's Arrow batches.

A word is a maximal run of characters other than ASCII white space. Words are told apart by a 64-bit
hash of their UTF-8 bytes, so that windows, shingles and counts work on integers instead of strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # the arrays made of a slice take some 40 times its size
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit of the result depends on every input bit."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def constants(count: int, seed: int) -> np.ndarray:
    """``count`` odd 64-bit multipliers that depend only on ``seed``."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


_BYTE = constants(256, 1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of several texts, one after the other; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, to bound the arrays made of them."""
    if not batch.num_rows:
        return
    text = batch.column(column).cast(pa.large_string())
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
    part = (offsets[1:] - offsets[0]) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        yield batch.slice(start, stop - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def words_of(texts: pa.Array) -> Words:
    """Find and hash all words of ``texts``; null and blank texts have none."""
    data, offsets = text_bytes(texts)
    solid = ~_SPACE[data]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    opens[filled] = solid[filled]
    closes[filled[1:] - 1] = solid[filled[1:] - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(begin, offsets)
    if not len(begin):
        return Words(data, begin, end, np.zeros(0, dtype=np.uint64), first)
    lengths = end - begin
    starts = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(lengths.max(), _BASE, dtype=np.uint64))
    places = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    hashes = np.add.reduceat(_BYTE[data[solid]] * powers[places], starts)
    return Words(data, begin, end, mix(hashes), first)


def grams(hashes: np.ndarray, size: int, seed: int = 2) -> np.ndarray:
    """Hash each run of ``size`` consecutive words, whichever text they belong to."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for shift, factor in enumerate(constants(size, seed)):
        total += hashes[shift : shift + count] * factor
    return mix(total)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
