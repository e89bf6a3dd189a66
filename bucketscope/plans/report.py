"""The prefix usage and cost report and its building-block jobs.

For each folder prefix, up to five levels deep: how many bytes are stored, how much was
read in the last 1/7/14/21/30/60/90 days, and what that storage and those reads would
cost in each storage class. Every job reads the raw tables under ``data_dir``.

Plan of the combined jobs (scans each input once):

1. listing rows -> current rows -> one object per key (partial + final aggregation);
2. log lines -> reads -> one row per key with windowed counts and first/last read;
3. left-join 1 and 2 on key (both sides one row per key: no fan-out, no skew);
4. expand each object to its prefixes and aggregate everything in one group-by;
5. zero-fill, format, price, filter and sort.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketscope.functions.columns import DEFAULT_MAX_DEPTH, utc_literal, window_start
from bucketscope.functions.pricing import DEFAULT_PRICES, PRICED_CLASSES, PriceList
from bucketscope.operators import costs, inventory as inv, prefixes as pfx, skew
from bucketscope.operators.requests import read_requests as read_filter
from bucketscope.plans import common
from bucketscope.sources import tables
from bucketscope.sources.access_log import parse_access_log as parse_log_lines
from bucketscope.sources.access_log import parsed_requests
from bucketscope.sources.inventory_csv import read_inventory as parse_listing


# ----------------------------------------------------------------------------- sources
def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows as eight strings, with file_name and line_no."""
    return parse_listing(tables.inventory_lines(spark, data_dir))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log rows as the 24 typed log columns, with log_file and line_no."""
    return parse_log_lines(tables.access_lines(spark, data_dir))


# ---------------------------------------------------------------- inventory operators
def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.current_versions(common.inventory(spark, data_dir))


def type_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.type_inventory(inv.current_versions(common.inventory(spark, data_dir)))


def latest_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.objects(spark, data_dir)


def explode_prefixes(spark: SparkSession, data_dir: str, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Every folder prefix (up to ``max_depth`` levels) of each current object key."""
    keys = inv.current_versions(common.inventory(spark, data_dir)).select("key").distinct()
    return pfx.explode_prefixes(keys, max_depth).select("key", "prefix_level", "prefix")


# ------------------------------------------------------------------- request operators
def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.reads(spark, data_dir).select("log_file", "line_no", "log_ts", "operation", "key")


def attach_object_size(spark: SparkSession, data_dir: str, hot_share: float = 0.01) -> DataFrame:
    """Each read with the current size of its object; reads of unknown keys are dropped.

    Keys drawing at least ``hot_share`` of all reads are spread over several tasks
    (``operators.skew``).
    """
    reads = read_requests(spark, data_dir)
    hot = skew.hot_keys(reads.select("key"), "key", hot_share)
    objects = common.objects(spark, data_dir).select("key", "size")
    joined = skew.salted_join(reads, objects, "key", hot, ("log_file", "line_no"))
    return joined.select("log_file", "line_no", "log_ts", "operation", "key", "size")


def read_requests_of(lines: DataFrame) -> DataFrame:
    """Reads (log_file, line_no, log_ts, operation, key) of a DataFrame of log lines."""
    parsed = parsed_requests(lines, ("operation", "key")).withColumnRenamed("request_ts", "log_ts")
    return read_filter(parsed).select("log_file", "line_no", "log_ts", "operation", "key")


# -------------------------------------------------------------------- prefix roll-ups
def _object_prefixes(spark: SparkSession, data_dir: str, max_depth: int | None = DEFAULT_MAX_DEPTH) -> DataFrame:
    return pfx.explode_prefixes(common.objects(spark, data_dir), max_depth)


def prefix_sizes(spark: SparkSession, data_dir: str, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    return pfx.prefix_sizes(_object_prefixes(spark, data_dir, max_depth))


def prefix_modified_range(spark: SparkSession, data_dir: str, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    return pfx.prefix_modified_range(_object_prefixes(spark, data_dir, max_depth))


def _read_prefix_stats(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | None,
    windows: Sequence[int],
    max_depth: int,
    keep_unread: bool,
    recent_only: bool = False,
) -> DataFrame:
    """Eagerly aggregated per-prefix statistics (see the module docstring).

    ``recent_only`` leaves out reads before the longest window, for jobs without read dates.
    """
    since = window_start(utc_literal(as_of), max(windows)) if recent_only else None
    reads = common.reads(spark, data_dir, keep=(), since=since)
    key_stats = pfx.key_read_stats(reads, as_of, windows)
    objects = common.objects(spark, data_dir)
    if keep_unread:
        joined = pfx.objects_with_reads(objects, key_stats, windows)
    else:
        joined = pfx.objects_with_reads(objects, key_stats, windows).filter(F.col("latest_log_ts").isNotNull())
    return pfx.prefix_stats(joined, max_depth, windows)


def prefix_access_range(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, max_depth: int = DEFAULT_MAX_DEPTH
) -> DataFrame:
    """First and last read under each prefix, for prefixes with reads of current objects."""
    stats = _read_prefix_stats(spark, data_dir, as_of, (), max_depth, keep_unread=False)
    return stats.select("prefix", "first_log_ts", "latest_log_ts")


def trailing_request_counts(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | None = None,
    windows: Sequence[int] = pfx.DEFAULT_WINDOWS,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    stats = _read_prefix_stats(spark, data_dir, as_of, windows, max_depth, keep_unread=False)
    return stats.select("prefix", *[f"op_count_{w}d" for w in windows])


def trailing_request_bytes(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | None = None,
    windows: Sequence[int] = pfx.DEFAULT_WINDOWS,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    stats = _read_prefix_stats(spark, data_dir, as_of, windows, max_depth, keep_unread=False)
    return stats.select("prefix", *[f"op_bytes_{w}d" for w in windows])


def combine_prefix_stats(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | None = None,
    windows: Sequence[int] = pfx.DEFAULT_WINDOWS,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Sizes, windowed reads and date ranges in one row per prefix, unread prefixes kept."""
    stats = _read_prefix_stats(spark, data_dir, as_of, windows, max_depth, keep_unread=True)
    return pfx.format_date_ranges(stats).select(*pfx.combined_columns(windows))


# ---------------------------------------------------------------------------- costs
def storage_costs(spark: SparkSession, data_dir: str, prices: PriceList = DEFAULT_PRICES, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    return costs.storage_costs(prefix_sizes(spark, data_dir, max_depth), prices)


def retrieval_costs(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | None = None,
    windows: Sequence[int] = pfx.DEFAULT_WINDOWS,
    prices: PriceList = DEFAULT_PRICES,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    stats = _read_prefix_stats(spark, data_dir, as_of, windows, max_depth, keep_unread=True, recent_only=True)
    return stats.select("prefix", *costs.retrieval_cost_columns(windows, prices))


def request_costs(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | None = None,
    windows: Sequence[int] = pfx.DEFAULT_WINDOWS,
    prices: PriceList = DEFAULT_PRICES,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    stats = _read_prefix_stats(spark, data_dir, as_of, windows, max_depth, keep_unread=True, recent_only=True)
    return stats.select("prefix", *costs.request_cost_columns(windows, prices))


def storage_only_report(
    spark: SparkSession, data_dir: str, min_dollars: float = 10.0, prices: PriceList = DEFAULT_PRICES, max_depth: int = DEFAULT_MAX_DEPTH
) -> DataFrame:
    """Prefixes costing at least ``min_dollars`` a month in the standard class, largest first."""
    priced = costs.with_gib(prefix_sizes(spark, data_dir, max_depth)).withColumn(
        "inv_total_dollar_standard", F.col("inv_total_gb") * F.lit(prices.storage["standard"])
    )
    return costs.order_report(costs.min_cost_filter(priced, min_dollars))


def storage_class_recommendation(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | None = None,
    window: int = 30,
    prices: PriceList = DEFAULT_PRICES,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """The cheapest class per prefix given its reads in the window, and the saving."""
    stats = _read_prefix_stats(spark, data_dir, as_of, (window,), max_depth, keep_unread=True, recent_only=True)
    return costs.cheapest_class(stats.select("prefix", "prefix_level", "inv_total_bytes", f"op_count_{window}d", f"op_bytes_{window}d"), window, prices).select(
        "prefix", "prefix_level", "cost_standard", "best_class", "best_cost", "saving"
    )


def prefix_cost_report(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | None = None,
    windows: Sequence[int] = pfx.DEFAULT_WINDOWS,
    prices: PriceList = DEFAULT_PRICES,
    max_depth: int = DEFAULT_MAX_DEPTH,
    min_dollars: float = 10.0,
) -> DataFrame:
    """The full report: 83 columns per prefix costing at least ``min_dollars``, largest first."""
    stats = _read_prefix_stats(spark, data_dir, as_of, windows, max_depth, keep_unread=True)
    return build_report(stats, windows, prices, min_dollars)


def build_report(stats: DataFrame, windows: Sequence[int] = pfx.DEFAULT_WINDOWS, prices: PriceList = DEFAULT_PRICES, min_dollars: float = 10.0) -> DataFrame:
    """Format, price, filter and order per-prefix statistics into the report's columns."""
    formatted = costs.with_gib(pfx.format_date_ranges(stats))
    head = [
        "prefix",
        "prefix_level",
        "inv_total_bytes",
        "inv_total_gb",
        "first_s3_logs_date",
        "latest_s3_logs_date",
        "first_s3_inventory_date",
        "latest_s3_inventory_date",
    ]
    window_cols = [c for w in windows for c in (f"op_count_{w}d", f"op_bytes_{w}d")]
    priced = formatted.select(
        *head,
        *costs.storage_cost_columns(prices),
        *window_cols,
        *costs.interleaved_cost_columns(windows, prices),
    )
    return costs.order_report(costs.min_cost_filter(priced, min_dollars))


def report_columns(windows: Sequence[int] = pfx.DEFAULT_WINDOWS) -> list[str]:
    cols = ["prefix", "prefix_level", "inv_total_bytes", "inv_total_gb", "first_s3_logs_date", "latest_s3_logs_date",
            "first_s3_inventory_date", "latest_s3_inventory_date"]
    cols += [f"inv_total_dollar_{c}" for c in costs.STORAGE_CLASSES]
    cols += [c for w in windows for c in (f"op_count_{w}d", f"op_bytes_{w}d")]
    for w in windows:
        for c in PRICED_CLASSES:
            cols += [f"op_bytes_{w}d_dollar_{c}", f"op_count_{w}d_dollar_{c}"]
    return cols
