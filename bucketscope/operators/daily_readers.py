"""A daily table of who read each bucket, as sketches that can be merged.

A sketch holds a few kilobytes however many readers there were, and merging one twice changes nothing. New days,
late records and repeated loads are therefore simply added to the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketscope.operators.commits import commit, committed

SKETCH_BITS = 14  # a standard error of 0.7%


def add_readers(reads: DataFrame, root: str) -> None:
    """Add the readers of ``reads`` (``bucket_name``, ``remoteip``, ``log_ts``) to the daily table below ``root``."""
    known = reads.where(F.col("log_ts").isNotNull() & F.col("remoteip").isNotNull())
    readers = F.hll_sketch_agg("remoteip", F.lit(SKETCH_BITS)).alias("readers")
    commit(known.groupBy("bucket_name", F.to_date("log_ts").alias("day")).agg(readers), root, uuid.uuid4().hex)


def weekly_readers(spark: SparkSession, root: str) -> DataFrame:
    """Active, new, returning and lost readers per bucket and week, from the daily table alone.

    New readers are what a week adds to all readers so far, and lost ones what the week before adds to this week's.
    """
    folders = [*committed(spark, root).values()]
    days = spark.read.schema("bucket_name string, day date, readers binary").parquet(*folders)
    weeks = days.groupBy("bucket_name", F.to_date(F.date_trunc("week", "day")).alias("week_start")).agg(F.hll_union_agg("readers").alias("readers"))
    span = weeks.groupBy("bucket_name").agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    every = span.select("bucket_name", F.explode(F.sequence("first", "last", F.expr("interval 7 days"))).alias("week_start"))
    weeks = every.join(weeks, ["bucket_name", "week_start"], "left")

    order = Window.partitionBy("bucket_name").orderBy("week_start")
    ever = F.hll_union_agg("readers").over(order.rowsBetween(Window.unboundedPreceding, 0))
    both = F.hll_union_agg("readers").over(order.rowsBetween(-1, 0))
    estimates = weeks.select(
        "bucket_name", "week_start", *[F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias(name) for name, sketch in (("active_readers", F.col("readers")), ("_ever", ever), ("_both", both))]
    )
    added = F.col("_ever") - F.lag("_ever", 1, 0).over(order)
    new = F.greatest(F.least(added, "active_readers"), F.lit(0))
    counted = estimates.withColumn("new_readers", new).withColumn("returning_readers", F.col("active_readers") - F.col("new_readers"))
    return counted.withColumn("lost_readers", F.greatest(F.col("_both") - F.col("active_readers"), F.lit(0))).drop("_ever", "_both")
