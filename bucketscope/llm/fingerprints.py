"""Document fingerprints from prefix polynomial hashes.

The hash of every prefix of a text is kept in an array, modulo the prime 2^31 - 1 and for two bases. Any two
spans can then be compared in constant time, and binary search finds how far two texts agree from given
places. A fingerprint holds the length and hash of the whole text and the lowest hashes of its short spans,
so that fingerprints alone tell how much text two documents share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketscope.llm.tables import read_documents
from bucketscope.llm.words import mix

PRIME = np.uint64((1 << 31) - 1)
BASES = (1_103_515_245, 1_341_592_653)
SPAN = 20
KEPT = 32
_powers: dict[int, np.ndarray] = {}


def reduced(values: np.ndarray) -> np.ndarray:
    """``values`` modulo ``PRIME``, for values below 2^63."""
    values = (values & PRIME) + (values >> np.uint64(31))
    values = (values & PRIME) + (values >> np.uint64(31))
    return np.where(values >= PRIME, values - PRIME, values)


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, by doubling an array that is kept."""
    known = _powers.get(base, np.ones(1, dtype=np.uint64))
    while len(known) < count:
        step = np.uint64(pow(base, len(known), int(PRIME)))
        known = np.concatenate([known, reduced(known * step)])
    if len(known) <= 1 << 20:
        _powers[base] = known
    return known[:count]


class PrefixHashes:
    """Prefix hashes of one text; positions are code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.sums = []
        for base in BASES:
            terms = codes * powers(base, self.length)
            terms = (terms & PRIME) + (terms >> np.uint64(31))
            self.sums.append(np.concatenate([np.zeros(1, dtype=np.uint64), reduced(np.cumsum(terms))]))

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """The hash of a span; it does not depend on where the span starts."""
        prime = int(PRIME)
        return tuple((int(sums[end]) - int(sums[start])) * pow(base, -start, prime) % prime for base, sums in zip(BASES, self.sums))

    def spans(self, length: int) -> np.ndarray:
        """The hashes of all spans of ``length`` code points, by their first base."""
        sums = self.sums[0]
        differences = reduced(sums[length:] + PRIME - sums[:-length])
        return reduced(differences * powers(pow(BASES[0], -1, int(PRIME)), len(differences)))

    def extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points from ``start`` on equal those of ``other`` from ``other_start`` on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """Length, hash and lowest span hashes, as hexadecimal digits; equal texts have equal fingerprints."""
        whole = "".join(f"{part:08x}" for part in self.span(0, self.length))
        lowest = np.zeros(0, dtype=np.uint32)
        if self.length:
            hashes = np.sort((mix(self.spans(min(SPAN, self.length))) >> np.uint64(32)).astype(np.uint32))
            lowest = hashes[np.append(True, hashes[1:] != hashes[:-1])][:KEPT]
        return f"{self.length:012x}{whole}{lowest.astype('>u4').tobytes().hex()}"


def likeness(one: str, two: str) -> float:
    """The share of short spans that two texts have in common, from 0 to 1, estimated from their fingerprints."""
    if one == two:
        return 1.0
    left, right = ({text[place : place + 8] for place in range(28, len(text), 8)} for text in (one, two))
    lowest = sorted(left | right)[:KEPT]
    if not lowest:
        return 0.0
    common = sum(item in left and item in right for item in lowest) / len(lowest)
    return 2 * common / (1 + common)


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Deal documents out in ranges of ``doc_id``, each with the first document of the next range.

    Returns rows of ``part``, ``guest`` (whether the row belongs to the next range), ``doc_id`` and the
    compressed ``text``, sorted within partitions. The last range gets the first document.
    """
    shares = [number / parts for number in range(1, parts)]
    cuts = docs.select(F.percentile_approx("doc_id", shares or [0.5], 10_000)).first()[0] or []
    cuts = np.unique(np.array(cuts, dtype=np.int64))

    def place(batches):
        for batch in batches:
            numbers = np.searchsorted(cuts, batch.column("doc_id").to_numpy(), side="right")
            yield pa.RecordBatch.from_pydict({"part": numbers, "doc_id": batch.column("doc_id")})

    ranges = docs.select("doc_id").mapInArrow(place, "part long, doc_id long").groupBy("part").agg(F.min("doc_id").alias("first"))
    filled = sorted(ranges.collect())  # one row a range
    starts = np.array([row.first for row in filled], dtype=np.int64)

    def deal(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            numbers = np.searchsorted(starts, ids, side="right") - 1
            texts = pa.array([zstandard.compress((text.as_py() or "").encode(), 1) for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_pydict({"part": numbers, "guest": np.zeros(len(ids), dtype=bool), "doc_id": ids, "text": texts})
            first = np.flatnonzero(ids == starts[numbers])
            guests = {"part": (numbers[first] - 1) % len(starts), "guest": np.ones(len(first), dtype=bool)}
            yield pa.RecordBatch.from_pydict(guests | {"doc_id": ids[first], "text": texts.take(pa.array(first))})

    dealt = docs.mapInArrow(deal, "part long, guest boolean, doc_id long, text binary")
    return dealt.repartition("part").sortWithinPartitions("part", "guest", "doc_id")


def fingerprints(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint every document and a version of it whose second half comes from the next document.

    The next document is the one with the next higher ``doc_id``; the first follows the last. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (likeness to the edited text and to the next document) and ``edited_from``, the first code
    point that the edit changed. A null text is empty. Rows with equal ``doc_id`` follow each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4

    def texts(batches) -> Iterator[tuple[int, bool, int, str]]:
        for batch in batches:
            for part, guest, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                yield part, guest, doc_id, zstandard.decompress(text).decode()

    def compare(batches):
        rows, last = [], None
        for part, guest, doc_id, text in texts(batches):
            if last is None or last[0] != part or not last[1]:
                hashes = PrefixHashes(text)
                mark = hashes.fingerprint()
            if last and last[0] == part and not last[1]:
                _, _, last_id, last_text, last_hashes, last_mark = last
                half = len(last_text) // 2
                edited = last_text[: len(last_text) - half] + text[:half]
                edited_hashes = PrefixHashes(edited)
                edited_mark = edited_hashes.fingerprint()
                rows.append(
                    {
                        "doc_id": last_id,
                        "n_chars": len(last_text),
                        "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                        "fingerprint": last_mark,
                        "edited_fingerprint": edited_mark,
                        "near_edited": likeness(last_mark, edited_mark),
                        "near_next": likeness(last_mark, mark),
                        "edited_from": last_hashes.extension(0, edited_hashes, 0),
                    }
                )
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows = []
            last = part, guest, doc_id, text, hashes, mark
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string"
    schema += ", near_edited double, near_next double, edited_from long"
    return with_next(docs, parts).mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, its edited version and their likeness."""
    return fingerprints(read_documents(spark, data_dir))
