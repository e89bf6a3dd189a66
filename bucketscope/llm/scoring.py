"""Scoring documents with a stupid-backoff language model counted over all of them.

A word's score is the share of its context's occurrences that the word follows. If the n-gram occurs nowhere
else, the context is shortened by a word for a factor of ``BACKOFF``. An occurrence never counts for itself.

The counts are tables of n-gram hashes, partitioned by hash. Documents are dealt into shares of a few
megabytes; each share sends every partition its distinct n-grams with their counts, and gets back how often
they occur in all shares. So frequent n-grams cost each share one entry, and no table is held whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketscope.llm.tables import compressed_text, map_groups, plain_text, read_documents
from bucketscope.llm.words import grams, words_of

ORDER = 3
BACKOFF = 0.4
SHARE_BYTES = 8 << 20
TABLE_BYTES = 4 << 20
KEY_BITS = 40  # within a partition, so that the rare n-grams that share a key stay as rare at any size


def packed(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, all first bytes before all second ones and so on."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1).T).view("<u8").ravel()


def ngrams(texts: pa.Array, order: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of ``KEY_BITS + bits`` bits of the n-grams that end at each word, by length from 0 to ``order``.

    Also returns which of them lie within the word's document, and where each document's words start.
    """
    words = words_of(texts)
    count = len(words.hashes)
    place = np.arange(count) - np.repeat(words.first[:-1], np.diff(words.first))
    keys = np.zeros((order + 1, count), dtype=np.uint64)
    for length in range(1, order + 1):
        keys[length, length - 1 :] = grams(words.hashes, length, 6 + length) >> np.uint64(64 - KEY_BITS - bits)
    return keys, place >= np.arange(-1, order)[:, None], words.first


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``log_score`` and ``mean_log_score``.

    ``log_score`` sums the natural logarithms of the words' scores. Null texts and texts without words have
    a sum of 0 and no mean. Repeated rows are documents of their own. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, int(size // TABLE_BYTES).bit_length())
    share = F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(size // SHARE_BYTES + 1))

    dealt = compressed_text(docs.select(share.alias("share"), "doc_id", "text")).withColumnRenamed("text", "data")

    def count(group):
        keys, inside, _ = ngrams(plain_text(group["data"]), order, bits)
        keys, counts = np.unique(keys[inside], return_counts=True)
        tables, starts = np.unique(keys >> np.uint64(KEY_BITS), return_index=True)
        rows = {"share": np.full(len(tables), group["share"][0].as_py()), "part": tables.astype(np.int64), "keys": [], "counts": []}
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
            rows["keys"].append(packed(np.diff(keys[start:end], prepend=keys[start] >> np.uint64(KEY_BITS) << np.uint64(KEY_BITS))))
            rows["counts"].append(packed(counts[start:end]))
        return pa.table(rows, pa.schema([("share", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))

    counted = map_groups(dealt, ["share"], count, "share long, part long, keys binary, counts binary")

    def add(group):
        keys = [np.cumsum(unpacked(x.as_py())) for x in group["keys"]]
        counts = np.concatenate([unpacked(x.as_py()) for x in group["counts"]])
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(which, counts)[which]
        ends = np.cumsum([len(x) for x in keys])[:-1]
        return pa.table({"share": group["share"], "part": group["part"], "doc_id": pa.nulls(len(keys), pa.int64()), "data": [packed(x) for x in np.split(totals, ends)]})

    columns = "share long, part long, doc_id long, data binary"
    totals = map_groups(counted, ["part"], add, columns)
    texts = dealt.select("share", F.lit(-1).cast("long").alias("part"), "doc_id", "data")

    def score(group):
        part = group["part"].to_numpy()
        own = group.filter(pa.array(part < 0))
        keys, inside, first = ngrams(plain_text(own["data"]), order, bits)
        counts = np.zeros(keys.shape)
        if inside.any():
            tables = group.filter(pa.array(part >= 0)).sort_by("part")
            seen = np.concatenate([unpacked(x.as_py()) for x in tables["data"]]).astype(np.float64)
            counts[inside] = seen[np.unique(keys[inside], return_inverse=True)[1]]
        words = keys.shape[1]
        logs = np.full(words, np.log(BACKOFF) - np.log(max(counts[0, 0], 1)) if words else 0.0)
        for length in range(1, order + 1):
            context = np.append(0.0, counts[length - 1, :-1]) if length > 1 else counts[0]
            known = inside[length] & (counts[length] > 1)
            logs = np.where(inside[length], logs + np.log(BACKOFF) * (length > 1), logs)
            logs[known] = np.log((counts[length, known] - 1) / np.maximum(context[known] - 1, 1))
        sums = np.append(0.0, np.cumsum(logs))
        n_words = np.diff(first)
        total = np.diff(sums[first])
        mean = pa.array(total / np.maximum(n_words, 1), mask=n_words == 0)
        return pa.table({"doc_id": own["doc_id"], "n_words": n_words, "log_score": total, "mean_log_score": mean})

    return map_groups(texts.union(totals), ["share"], score, "doc_id long, n_words long, log_score double, mean_log_score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable every document is from all the others."""
    return score_documents(read_documents(spark, data_dir))
