"""Shared Spark steps: written intermediate tables, key ranges and groups within sorted partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from bucketscope.session import scratch_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` below ``spark.checkpoint.dir`` and read it back.

    The table outlives lost executors, is computed once however often it is used, and its size on disk
    tells Spark whether a join may broadcast it.
    """
    path = scratch_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a sorted stream of batches into tables that each hold all rows of one key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
        change = columns[0][1:] != columns[0][:-1]
        for column in columns[1:]:
            change = change | (column[1:] != column[:-1])
        cuts = [0, *(change.nonzero()[0] + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            key = tuple(column[start] for column in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def map_groups(frame: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``work`` to all rows of each key, with many small groups sharing one Arrow stream."""

    def run(batches):
        for group in sorted_groups(batches, keys):
            result = work(group)
            if result is not None:
                yield from result.to_batches()

    return frame.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def compressed_text(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` as zstandard binaries, for shuffles of whole texts; a null text becomes empty."""
    place = docs.columns.index("text")
    kinds = [f"`{name}` {'binary' if name == 'text' else kind}" for name, kind in docs.dtypes]

    def run(batches):
        for batch in batches:
            texts = [zstandard.compress((text.as_py() or "").encode(), 1) for text in batch.column("text")]
            yield batch.set_column(place, "text", pa.array(texts, pa.binary()))

    return docs.mapInArrow(run, ", ".join(kinds))


def plain_text(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The texts behind the binaries of ``compressed_text``."""
    return pa.array([zstandard.decompress(text.as_py()).decode() for text in texts], pa.large_string())
