"""Phrases that are too common to decide where windows of text meet.

Equal windows meet in the bucket of the phrase that ranks first among theirs. A phrase that a large part of all texts hold would
fill its bucket, so such phrases rank behind all others. They are found in a sample, which only decides
where windows meet, never what is found there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 1 / 1000, 16 << 20  # share of the input that is counted, and its least size in bytes
LAST = np.uint64(1 << 63)  # added to the hash of a common phrase


def common_phrases(docs: DataFrame, total: int, hashes: Callable[[pa.Array], Iterable[np.ndarray]], run_bytes: int, bucket_bytes: int) -> np.ndarray:
    """Hashes of phrases that would bring several times ``bucket_bytes`` to one bucket, in order.

    ``hashes`` gives those of a column of texts, below ``LAST``; each phrase brings ``run_bytes`` to its bucket, and ``total`` is the size of all texts.
    Only the lowest eighth of all hashes is counted, as higher ones hardly ever rank first. The result is small beside
    the input: a phrase in it stands for more than ``bucket_bytes`` of runs.
    """
    share = min(1.0, max(SAMPLE[0], SAMPLE[1] / max(total, 1)))

    def count(batches):
        for batch in batches:
            for found in hashes(batch.column("text")):
                values, counts = np.unique(found[found < LAST >> np.uint64(4)], return_counts=True)
                yield pa.RecordBatch.from_pydict({"phrase": values.astype(np.int64), "found": counts})

    counts = docs.select("text").sample(share, 7).mapInArrow(count, "phrase long, found long").groupBy("phrase").agg(F.sum("found").alias("found"))
    common = counts.where(F.col("found") * run_bytes > 4 * share * bucket_bytes).select("phrase").toPandas()["phrase"]
    return np.sort(common.to_numpy(dtype=np.uint64))


def ranks(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """``hashes``, with those of common phrases behind all others."""
    if len(common):
        places = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        hashes = np.where(common[places] == hashes, hashes | LAST, hashes)
    return hashes
