"""Removing passages that an earlier document already holds.

A window is ``WINDOW`` consecutive words. Words covered by a window that also occurs in a document with a
smaller id are removed. Equal windows have the same minimiser, the lowest hash of ``PHRASE`` words in a row, so
consecutive windows that share one travel together, as one packed run of words, to the bucket of that minimiser.
There, sorting brings all equal windows together. A single frequent word would bring a large part of all windows to
its bucket, so minimisers are phrases, and common ones rank behind all others.

Windows repeated within one batch are settled before anything is sent: only those of the smallest document
go on. A passage that a third of all documents share thus costs its bucket one run a batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketscope.llm.phrases import common_phrases, ranks
from bucketscope.llm.tables import compressed_text, map_groups, read_documents
from bucketscope.llm.words import constants, grams, mix, slices, spread, words_of

WINDOW = 50
PHRASE = 5
BUCKET_BYTES = 4 << 20
BATCH_BYTES = 6 << 20
WORD_BYTES = 5  # of a word's hash; windows are equal if all their words are


def folded(values: np.ndarray, size: int, join) -> np.ndarray:
    """Combine each run of ``size`` values from runs of half the length, for a ``join`` of two shifted arrays."""
    result, covered, step = None, 0, 1
    while step <= size:
        if size & step:
            result = values if result is None else join(result[: len(values) - covered], values[covered:], covered)
            covered += step
        step *= 2
        if step <= size:
            values = join(values[: -(step // 2)], values[step // 2 :], step)
    return result


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    factors = constants(2 * size + 1, 5)
    return folded(words, size, lambda one, two, place: mix(one[: len(two)] * factors[place] + two[: len(one)]))


def phrase_hashes(words: np.ndarray, size: int) -> np.ndarray:
    return grams(words, min(PHRASE, size)) >> np.uint64(1)


def minimisers(words: np.ndarray, size: int, common: np.ndarray) -> np.ndarray:
    return folded(ranks(phrase_hashes(words, size), common), size - min(PHRASE, size) + 1, lambda one, two, _: np.minimum(one[: len(two)], two[: len(one)]))


def repeated(words: np.ndarray, starts: np.ndarray, docs: np.ndarray, size: int) -> np.ndarray:
    """Which windows, by place in ``words`` and document, also occur in a smaller document.

    Windows are sorted by hash, and neighbours with equal hashes are compared word by word.
    """
    if not len(starts):
        return np.zeros(0, dtype=bool)
    hashes = window_hashes(words, size)[starts]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    same = np.append(False, hashes[1:] == hashes[:-1])
    pairs = np.flatnonzero(same)
    for shift in range(size):
        equal = words[starts[order[pairs]] + shift] == words[starts[order[pairs - 1]] + shift]
        if not equal.all():
            same[pairs[~equal]] = False
            pairs = pairs[equal]
    group = np.cumsum(~same) - 1
    lowest = np.minimum.reduceat(docs[order], np.flatnonzero(~same))
    out = np.empty(len(starts), dtype=bool)
    out[order] = docs[order] > lowest[group]
    return out


def covered_spans(docs: np.ndarray, places: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Join windows that start next to each other, given in order, into spans of words."""
    breaks = np.append(True, (docs[1:] != docs[:-1]) | (places[1:] != places[:-1] + 1)) if len(docs) else np.zeros(0, dtype=bool)
    first = np.flatnonzero(breaks)
    last = np.append(first[1:], len(docs)) - 1 if len(first) else first
    return {"doc_id": docs[first], "start": places[first], "end": places[last] + size}


def repeated_spans(docs: DataFrame, size: int = WINDOW, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The word ranges (``doc_id``, ``start``, ``end``) that windows of smaller documents cover; they may overlap."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = np.uint64(total // bucket_bytes + 1)

    def phrases(texts):
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            yield phrase_hashes(words_of(part.column("text")).hashes, size)

    common = common_phrases(docs, total, phrases, 3 * size // 2 * WORD_BYTES, bucket_bytes)

    def deal(batches):
        for batch in (part for whole in batches for part in slices(whole, size=BATCH_BYTES)):
            words = words_of(batch.column("text"))
            counts = np.diff(words.first)
            owner = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
            starts = spread(words.first[:-1], np.maximum(counts - size + 1, 0))
            if not len(starts):
                continue
            ids, hashes = batch.column("doc_id").to_numpy(), words.hashes
            settled = repeated(hashes, starts, ids[owner], size)
            places = starts - words.first[owner]
            found = covered_spans(ids[owner[settled]], places[settled], size)
            none = pa.nulls(len(found["start"]), pa.binary())
            yield pa.RecordBatch.from_pydict({"bucket": -1 - found["doc_id"] % 65536, "words": none, "runs": none} | found)
            owner, starts, places = owner[~settled], starts[~settled], places[~settled]
            lowest = minimisers(hashes, size, common)[starts]
            breaks = np.append(True, (lowest[1:] != lowest[:-1]) | (starts[1:] != starts[:-1] + 1) | (owner[1:] != owner[:-1]))
            first = np.flatnonzero(breaks)
            lengths = np.diff(np.append(first, len(starts)))
            bucket = (mix(lowest[first]) % buckets).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            first, lengths, bucket = first[order], lengths[order], bucket[order]
            runs = np.stack([ids[owner[first]], places[first], lengths], axis=1)
            ends = np.flatnonzero(np.append(bucket[1:] != bucket[:-1], True)) + 1
            rows = {"bucket": bucket[ends - 1], "words": [], "runs": []}
            for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
                packed = hashes[spread(starts[first[start:end]], lengths[start:end] + size - 1)]
                packed = packed.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]
                rows["words"].append(zstandard.compress(packed.tobytes(), 3))
                rows["runs"].append(runs[start:end].tobytes())
            none = pa.nulls(len(ends), pa.int64())
            yield pa.RecordBatch.from_pydict(rows | {"doc_id": none, "start": none, "end": none})

    def compare(group):
        if group["bucket"][0].as_py() < 0:
            return group.select(["doc_id", "start", "end"])
        packed = b"".join(zstandard.decompress(x.as_py()) for x in group["words"])
        words = np.zeros((len(packed) // WORD_BYTES, 8), dtype=np.uint8)
        words[:, :WORD_BYTES] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, WORD_BYTES)
        words = words.view(np.uint64).ravel()
        ids, places, lengths = np.frombuffer(b"".join(x.as_py() for x in group["runs"]), dtype=np.int64).reshape(-1, 3).T
        begins = np.cumsum(lengths + size - 1) - lengths - size + 1
        owner = np.repeat(np.arange(len(ids)), lengths)
        again = repeated(words, spread(begins, lengths), ids[owner], size)
        return pa.table(covered_spans(ids[owner[again]], spread(places, lengths)[again], size))

    # settled spans pass through under negative buckets
    schema = "bucket long, words binary, runs binary, doc_id long, start long, end long"
    dealt = docs.mapInArrow(deal, schema)
    return map_groups(dealt, ["bucket"], compare, "doc_id long, start long, end long")


def remove_repeats(docs: DataFrame, size: int = WINDOW, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` of the words left, ``n_words`` and ``n_removed``.

    Words are runs of characters other than ASCII white space, and are joined by one blank. Windows are
    judged on the input, not on what is left. A null text has no words. Repeated rows of a document count once and
    get the same result each; rows with one ``doc_id`` must have one text. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    spans = repeated_spans(docs, size, bucket_bytes).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches):
        for batch in (whole.slice(start, 1000) for whole in batches for start in range(0, whole.num_rows, 1000)):
            rows = []
            for doc_id, text, starts, ends in zip(*(column.to_pylist() for column in batch.columns)):
                words, kept, done = zstandard.decompress(text).split(), [], 0
                for start, end in sorted(zip(starts or [], ends or [])):
                    kept += words[done:start]
                    done = max(done, end)
                kept += words[done:]
                rows.append((doc_id, b" ".join(kept).decode(), len(words), len(words) - len(kept)))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["doc_id", "text", "n_words", "n_removed"])

    joined = compressed_text(docs).join(spans, "doc_id", "left")
    return joined.mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier ones already hold, with a digest of what is left."""
    kept = remove_repeats(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
