"""Tables made of separate writes, each of which counts only once it is recorded.

Every write goes to a folder of its own, and its key and folder are then added to a small log. Readers see
recorded writes only, so a write that failed midway leaves nothing behind that anyone reads and can simply
be repeated, while a repeated write of a recorded key is left out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

_LOG = "commits"


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
            return None
        raise


def committed(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder of each recorded key, in order of the keys: one entry per write, whatever its size."""
    log = read_table_or_none(spark, f"{root}/{_LOG}")
    return {} if log is None else {key: f"{root}/{folder}" for key, folder in sorted(log.select("key", "folder").collect())}


def commit(df: DataFrame, root: str, key: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` under ``key`` unless that is recorded already; returns the folder that holds it."""
    spark = df.sparkSession
    done = committed(spark, root)
    if key in done:
        return done[key]
    folder = f"write={uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{root}/{folder}")
    record = spark.createDataFrame([(key, folder)], "key string, folder string")
    record.coalesce(1).write.mode("append").parquet(f"{root}/{_LOG}")
    return f"{root}/{folder}"
