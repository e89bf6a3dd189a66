"""Near-duplicate documents: a similarity join on word shingles with Bayesian pruning.

Documents are similar if the sets of their five-word shingles have a Jaccard similarity of 0.8 or more.

1. Each distinct text gets ``HASHES`` MinHash values; exact copies are one row from here on.
2. Texts that agree in a whole band of values are candidates.
3. Within each bucket of candidates, pairs are compared a few values at a time. A pair is dropped as soon as,
   by the values seen, its similarity reaches the threshold with a probability below ``TOLERANCE``.
4. The pairs left join texts into clusters, within which shingle sets are compared exactly.

Pairs are never written out. A bucket or cluster is cut into blocks, each pair of blocks is one unit of work,
and a unit returns counts and as many links as hold its texts together.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketscope.llm.components import components
from bucketscope.llm.tables import map_groups, read_documents, written
from bucketscope.llm.words import constants, grams, mix, slices, words_of

SHINGLE = 5
THRESHOLD = 0.8
HASHES, BAND, STEP = 128, 5, 16
TOLERANCE = 1e-6
BLOCK = 512


def shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's start.

    A text with fewer words has one shingle, all of it; a text without words has none.
    """
    words = words_of(texts)
    first, counts = words.first, np.diff(words.first)
    hashes = grams(np.concatenate([words.hashes, np.zeros(size - 1, dtype=np.uint64)]), size)
    factors = constants(size, 2)
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.hashes[first[text] : first[text + 1]]
        hashes[first[text]] = mix((own * factors[: len(own)]).sum(keepdims=True))[0]
    sizes = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    place = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
    return hashes[place < np.repeat(sizes, counts)], np.concatenate([[0], np.cumsum(sizes)])


def minhashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``HASHES`` MinHash values of 16 bits for each set of shingles; no set may be empty."""
    low, out = (hashes >> np.uint64(32)).astype(np.uint32), np.empty((len(starts), HASHES), dtype=np.uint16)
    factors = (constants(2 * HASHES, 3) >> np.uint64(32)).astype(np.uint32).reshape(2, -1)
    for number in range(HASHES):
        least = np.minimum.reduceat(low * (factors[0, number] | np.uint32(1)) + factors[1, number], starts)
        out[:, number] = least ^ (least >> np.uint32(16))
    return out


@lru_cache
def needed_matches(threshold: float, tolerance: float = TOLERANCE) -> tuple[int, ...]:
    """The fewest equal values after each step with which a pair may still reach ``threshold``.

    With any similarity equally likely at first, ``m`` equal values of ``n`` leave the chance that
    at most ``m`` of ``n + 1`` draws succeed at the threshold's rate.
    """
    limits = []
    for n in range(STEP, HASHES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        limits.append(m)
    return tuple(limits)


def likely_pairs(left: np.ndarray, right: np.ndarray, one: np.ndarray, two: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs ``left[one[i]]``, ``right[two[i]]`` survive the comparison of ever more MinHash values."""
    alive, equal = np.arange(len(one)), np.zeros(len(one), dtype=np.int64)
    for start, least in zip(range(0, HASHES, STEP), needed_matches(threshold)):
        part = slice(start, start + STEP)
        equal = equal + (left[one[alive], part] == right[two[alive], part]).sum(axis=1)
        alive, equal = alive[equal >= least], equal[equal >= least]
    return alive


def forest(count: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The lowest of the nodes ``0 .. count - 1`` that each is connected to by the given links."""
    root = np.arange(count)
    while True:
        lowest = root.copy()
        np.minimum.at(lowest, root[one], root[two])
        np.minimum.at(lowest, root[two], root[one])
        lowest = lowest[lowest[root]]
        if (lowest == root).all():
            return root
        root = lowest


def block_pairs(members: DataFrame, block: int = BLOCK) -> DataFrame:
    """Give each row of a group of ``n`` rows to every pair of blocks that needs it.

    Adds ``one`` and ``two``, the pair, and ``own``, the row's block. Groups of up to ``block`` rows stay whole.
    """
    blocks = F.ceil(F.col("n") / block).cast("int")
    dealt = members.withColumn("own", F.pmod(F.hash("doc_id", F.lit(7)), blocks))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")}).drop("other", "n")


def unit_pairs(unit: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows that a unit of work compares: within one block, or between its two."""
    if unit["one"][0].as_py() == unit["two"][0].as_py():
        return np.triu_indices(unit.num_rows, 1)
    inside = unit["own"].to_numpy() == unit["one"][0].as_py()
    one, two = np.meshgrid(np.flatnonzero(inside), np.flatnonzero(~inside), indexing="ij")
    return one.ravel(), two.ravel()


def intersections(sets: list[np.ndarray], one: np.ndarray, two: np.ndarray, columns: int = 4096) -> np.ndarray:
    """The number of common elements of ``sets[one[i]]`` and ``sets[two[i]]``."""
    if len(one) <= 4 * len(sets):
        return np.array([len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in zip(one.tolist(), two.tolist())], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    elements, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    shared = counts[elements] > 1
    owner, elements = owner[shared], (np.cumsum(counts > 1) - 1)[elements[shared]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int((counts > 1).sum()), columns):
        inside = (elements >= start) & (elements < start + columns)
        has = np.zeros((len(sets), columns), dtype=np.float32)
        has[owner[inside], elements[inside] - start] = 1
        common += has @ has.T
    return common[one, two].astype(np.int64)


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``links``.

    ``links`` counts the other documents that are similar to it, and ``class_id`` is the smallest ``doc_id``
    that it is connected to by such links, itself if none. Null texts and texts without words are similar
    to nothing. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Rows may be repeated, as in a
    corpus loaded twice, and then count once, but a ``doc_id`` must not stand for several texts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def sketch(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            hashes, starts = shingles(batch.column("text"))
            filled = np.flatnonzero(np.diff(starts))
            if len(filled):
                texts = batch.column("text").take(pa.array(filled))
                values = minhashes(hashes, starts[:-1][filled])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(filled)),
                        "copy": [xxhash.xxh3_128_digest(text.as_py()) for text in texts],
                        "values": [row.tobytes() for row in values],
                    }
                )

    sketches = written(docs.mapInArrow(sketch, "doc_id long, copy binary, values binary"), "sketches")
    each = [F.min("doc_id").alias("first"), F.count_distinct("doc_id").alias("copies"), F.any_value("values").alias("values")]
    copies = written(sketches.groupBy("copy").agg(*each), "copies")
    texts = copies.select(F.col("first").alias("doc_id"), "values")

    def bands(batches):
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("values").to_pylist()), dtype=np.uint16).reshape(-1, HASHES)
            count = HASHES // BAND
            parts = values[:, : count * BAND].reshape(-1, count, BAND).astype(np.uint64)
            keys = mix((mix(parts) * constants(BAND, 4)).sum(axis=2) + np.arange(count, dtype=np.uint64))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": np.repeat(batch.column("doc_id").to_numpy(), count), "bucket": keys.ravel().view(np.int64)}
            )

    banded = texts.mapInArrow(bands, "doc_id long, bucket long")
    marks = [F.bit_xor(F.xxhash64("doc_id", F.lit(seed))).alias(f"mark{seed}") for seed in (0, 1)]
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("n"), *marks).where("n > 1")
    buckets = buckets.groupBy("n", "mark0", "mark1").agg(F.min("bucket").alias("bucket"))  # equal buckets count once
    units = block_pairs(banded.join(buckets.select("bucket", "n"), "bucket")).join(texts, "doc_id")

    def prune(unit):
        ids = unit["doc_id"].to_numpy()
        values = np.frombuffer(b"".join(unit["values"].to_pylist()), dtype=np.uint16).reshape(-1, HASHES)
        one, two = unit_pairs(unit)
        alive = likely_pairs(values, values, one, two, threshold)
        root = forest(len(ids), one[alive], two[alive])
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    clusters = components(map_groups(units, ["bucket", "one", "two"], prune, "a long, b long"))
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    members = written(clusters.join(sizes, "component").withColumnRenamed("node", "doc_id"), "members")
    weights = copies.select(F.col("first").alias("doc_id"), "copies")
    units = block_pairs(members.join(weights, "doc_id").join(docs, "doc_id").dropDuplicates(["doc_id"]))

    def verify(unit):
        ids, copies = unit["doc_id"].to_numpy(), unit["copies"].to_numpy()
        hashes, starts = shingles(unit["text"].combine_chunks())
        sets = [np.unique(hashes[start:stop]) for start, stop in zip(starts, starts[1:])]
        sizes = np.array([len(x) for x in sets])
        one, two = unit_pairs(unit)
        fits = np.minimum(sizes[one], sizes[two]) >= threshold * np.maximum(sizes[one], sizes[two])
        one, two = one[fits], two[fits]
        common = intersections(sets, one, two)
        similar = common >= threshold * (sizes[one] + sizes[two] - common) - 1e-9
        one, two = one[similar], two[similar]
        links = np.bincount(one, copies[two], len(ids)) + np.bincount(two, copies[one], len(ids))
        linked = np.flatnonzero(links)
        root = forest(len(ids), one, two)
        return pa.table({"a": ids[linked], "b": ids[root[linked]], "links": links[linked].astype(np.int64)})

    links = written(map_groups(units, ["component", "one", "two"], verify, "a long, b long, links long"), "similar")
    classes = components(links.where("a != b")).toDF("first", "class_id")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("others"))
    firsts = written(copies.drop("values").join(classes, "first", "left").join(counts, "first", "left"), "classes")
    found = sketches.select("doc_id", "copy").distinct().join(firsts, "copy")
    found = found.select(
        "doc_id",
        F.coalesce("class_id", "first").alias("class_id"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    blank = docs.select("doc_id").distinct().join(found.select("doc_id"), "doc_id", "left_anti")
    return found.union(blank.select("doc_id", "doc_id", F.lit(0).cast("long")))


def keep_one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with all their columns, without repeated rows and those similar to one with a smaller ``doc_id``."""
    extra = similar_documents(docs, threshold).where("doc_id != class_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of similar documents of every document."""
    return similar_documents(read_documents(spark, data_dir))
