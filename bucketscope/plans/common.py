"""Shared inputs of the jobs: parsed listings, objects, requests and reads of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketscope.operators.inventory import bucket_objects, objects_from_listing
from bucketscope.operators.requests import distinct_requests, read_requests
from bucketscope.sources import tables
from bucketscope.sources.access_log import parsed_requests
from bucketscope.sources.inventory_csv import read_inventory

def inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed listing rows (line 1 of every file skipped)."""
    return read_inventory(tables.inventory_lines(spark, data_dir))


def objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One object per key of current rows: key, size, lastmodified_ts."""
    return objects_from_listing(inventory(spark, data_dir))


def objects_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """One object per (bucket, key) of current rows: bucket, key, size, storageclass, lastmodified_ts."""
    return bucket_objects(inventory(spark, data_dir))


def requests(
    spark: SparkSession, data_dir: str, fields: tuple[str, ...], keep: tuple[str, ...] = ("log_file", "line_no"), since: Column | None = None
) -> DataFrame:
    """Log lines that fit the grammar, with the named fields and ``request_ts`` (UTC), from ``since`` on if given."""
    lines = tables.access_lines(spark, data_dir)
    if since is None:
        return parsed_requests(lines, fields, keep)
    return parsed_requests(lines.filter(delivered_since(since)), fields, keep).filter(F.col("request_ts") >= since)


def delivered_since(since: Column) -> Column:
    """Log files that can hold requests from ``since`` on, by the delivery time in their names; others need no parsing.

    The day before is included, as request times are local clock times. Files named otherwise are kept.
    """
    name = F.substring_index("log_file", "/", -1)
    return ~name.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}-") | (name >= F.date_format(since - F.make_dt_interval(F.lit(1)), "yyyy-MM-dd"))


def unique_requests(spark: SparkSession, data_dir: str, fields: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per request id among lines that fit the grammar (redeliveries dropped).

    A record delivered twice is the identical line twice, so without the per-file
    columns its parsed fields are identical too: a plain ``distinct`` removes the copies.
    It runs as a hash aggregate that also drops copies map-side, where de-duplicating on
    the id alone would sort every request. With ``keep`` columns (which differ between
    copies) the first copy per id is kept instead.
    """
    fields = tuple(dict.fromkeys(("requestid",) + tuple(fields)))
    parsed = requests(spark, data_dir, fields, keep)
    if keep:
        return distinct_requests(parsed)
    return parsed.distinct()


def reads(
    spark: SparkSession, data_dir: str, fields: tuple[str, ...] = (), keep: tuple[str, ...] = ("log_file", "line_no"), since: Column | None = None
) -> DataFrame:
    """Read requests (every line, copies included) with ``log_ts``, operation and key, from ``since`` on if given."""
    wanted = tuple(dict.fromkeys(("operation", "key") + tuple(fields)))
    parsed = requests(spark, data_dir, wanted, keep, since).withColumnRenamed("request_ts", "log_ts")
    return read_requests(parsed)


def day(ts_column: str = "request_ts"):
    return F.to_date(F.col(ts_column))
