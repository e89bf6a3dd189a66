"""Access-log operators: read selection, de-duplication of redelivered records, size lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketscope.functions.columns import is_read, request_time


def read_requests(requests: DataFrame) -> DataFrame:
    """Reads: operation containing 'get' in any case, with a non-null, non-empty key.

    Status is not checked (failed reads count) and the key '-' of bucket-level operations
    passes here; it is dropped later by the lookup of object keys.
    """
    return requests.filter(
        is_read(F.col("operation")) & F.col("key").isNotNull() & (F.col("key") != "")
    )


def distinct_requests(requests: DataFrame, id_column: str = "requestid") -> DataFrame:
    """One row per request id (any copy): a record delivered twice is the identical line twice.

    Request ids are unique per record, so the de-duplication shuffle is evenly spread.
    When only fields parsed from the line are present, ``distinct()`` gives the same
    rows as a hash aggregate.
    """
    return requests.dropDuplicates([id_column])


def attach_object_size(reads: DataFrame, objects: DataFrame) -> DataFrame:
    """Give each read the current size of the object it names; drop reads of unknown keys.

    An inner equi-join on ``key``. Objects have one row per key, so the join never fans
    out. A hot key (one object drawing a large share of all reads) concentrates in one
    shuffle partition of the read side; adaptive execution splits such a partition and
    replicates the matching object rows (``spark.sql.adaptive.skewJoin.enabled``).
    """
    return reads.join(objects.select("key", "size"), "key", "inner")


def parse_request_time(logs: DataFrame) -> DataFrame:
    """Add ``log_ts``: the bracketed request time without its offset, read as UTC."""
    return logs.withColumn("log_ts", request_time(F.col("requestdatetime")))
