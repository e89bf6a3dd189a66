"""Folder-prefix roll-ups: expansion of keys to prefixes, sizes, date ranges and windowed reads.

Two ways to compute the windowed read statistics are offered:

* step by step, as the report defines them: join every read to its object, expand each
  read to its prefixes, then aggregate (``explode_prefixes`` + ``trailing_request_*``);
* eagerly aggregated: first reduce the reads to one row per key (``key_read_stats``),
  join that to the objects, expand per object and aggregate once (``prefix_stats``).

Both give the same numbers. The eager form expands objects instead of requests, moves
one row per key through the join instead of one per request, and is immune to a hot key
taking a large share of all reads: partial aggregation collapses it before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bucketscope.functions.columns import DEFAULT_MAX_DEPTH, key_prefixes, utc_literal, window_start

# Trailing window lengths of the report, in days.
DEFAULT_WINDOWS = (1, 7, 14, 21, 30, 60, 90)


def as_of_column(as_of: dt.datetime | str | None) -> Column:
    """The reporting instant: a given UTC instant, or the query's current time."""
    return F.current_timestamp() if as_of is None else utc_literal(as_of)


def explode_prefixes(df: DataFrame, max_depth: int | None = DEFAULT_MAX_DEPTH, key: str = "key") -> DataFrame:
    """One row per row of ``df`` and folder prefix of its key: adds prefix_level, prefix.

    Levels run from 1 to ``min(max(n - 1, 1), max_depth)`` for a key of n segments; null
    keys give no rows. The expansion is a generator inside the same stage: no shuffle.
    """
    return (
        df.filter(F.col(key).isNotNull())
        .select("*", F.inline(key_prefixes(F.col(key), max_depth)))
    )


def prefix_sizes(object_prefixes: DataFrame) -> DataFrame:
    """Total stored bytes per prefix: prefix, prefix_level, inv_total_bytes."""
    return object_prefixes.groupBy("prefix", "prefix_level").agg(F.sum("size").alias("inv_total_bytes"))


def prefix_modified_range(object_prefixes: DataFrame) -> DataFrame:
    """Oldest and newest modification time of the objects under each prefix."""
    return object_prefixes.groupBy("prefix").agg(
        F.min("lastmodified_ts").alias("inv_first_ts"),
        F.max("lastmodified_ts").alias("inv_latest_ts"),
    )


def prefix_access_range(read_prefixes: DataFrame, time_column: str = "log_ts") -> DataFrame:
    """First and last read under each prefix over all history."""
    return read_prefixes.groupBy("prefix").agg(
        F.min(time_column).alias("first_log_ts"),
        F.max(time_column).alias("latest_log_ts"),
    )


def _in_window(ts: Column, as_of: Column, days: int) -> Column:
    return ts >= window_start(as_of, days)


def trailing_request_counts(
    read_prefixes: DataFrame,
    as_of: dt.datetime | str | None = None,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    time_column: str = "log_ts",
) -> DataFrame:
    """Reads per prefix at or after ``as_of`` minus W days, for each W (no upper bound)."""
    now = as_of_column(as_of)
    ts = F.col(time_column)
    return read_prefixes.groupBy("prefix").agg(
        *[F.count_if(_in_window(ts, now, w)).alias(f"op_count_{w}d") for w in windows]
    )


def trailing_request_bytes(
    read_prefixes: DataFrame,
    as_of: dt.datetime | str | None = None,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    time_column: str = "log_ts",
) -> DataFrame:
    """Object bytes per prefix summed once per read in each trailing window (0 if none)."""
    now = as_of_column(as_of)
    ts = F.col(time_column)
    return read_prefixes.groupBy("prefix").agg(
        *[
            F.coalesce(F.sum(F.when(_in_window(ts, now, w), F.col("size")).otherwise(F.lit(0))), F.lit(0)).alias(
                f"op_bytes_{w}d"
            )
            for w in windows
        ]
    )


def key_read_stats(
    reads: DataFrame,
    as_of: dt.datetime | str | None = None,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    time_column: str = "log_ts",
    by: Sequence[str] = ("key",),
) -> DataFrame:
    """Reduce reads to one row per key: first and last read, and reads per trailing window."""
    now = as_of_column(as_of)
    ts = F.col(time_column)
    return reads.groupBy(*by).agg(
        F.min(ts).alias("first_log_ts"),
        F.max(ts).alias("latest_log_ts"),
        *[F.count_if(_in_window(ts, now, w)).alias(f"op_count_{w}d") for w in windows],
    )


def objects_with_reads(objects: DataFrame, key_stats: DataFrame, windows: Sequence[int] = DEFAULT_WINDOWS, by: Sequence[str] = ("key",)) -> DataFrame:
    """Left-join per-key read statistics to the objects and derive bytes read per window.

    Both sides have one row per key, so the join cannot fan out or skew. Bytes read in a
    window are the read count times the object's current size: the size is constant per
    key, so this equals summing the size once per read.
    """
    joined = objects.join(key_stats, list(by), "left")
    return joined.select(
        "*",
        *[(F.col(f"op_count_{w}d") * F.col("size")).alias(f"op_bytes_{w}d") for w in windows],
    )


def prefix_stats(
    objects_reads: DataFrame,
    max_depth: int | None = DEFAULT_MAX_DEPTH,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    by: Sequence[str] = (),
) -> DataFrame:
    """One aggregation per prefix of everything the report needs (sizes, ranges, windows).

    Counts and bytes are zero, never null, for prefixes without reads; read dates stay
    null. Partial aggregation runs before the shuffle, so a top-level prefix holding a
    large share of all objects is collapsed map-side.
    """
    expanded = explode_prefixes(objects_reads, max_depth)
    aggs = [
        F.sum("size").alias("inv_total_bytes"),
        F.min("lastmodified_ts").alias("inv_first_ts"),
        F.max("lastmodified_ts").alias("inv_latest_ts"),
        F.min("first_log_ts").alias("first_log_ts"),
        F.max("latest_log_ts").alias("latest_log_ts"),
    ]
    for w in windows:
        aggs.append(F.coalesce(F.sum(f"op_count_{w}d"), F.lit(0)).alias(f"op_count_{w}d"))
        aggs.append(F.coalesce(F.sum(f"op_bytes_{w}d"), F.lit(0)).alias(f"op_bytes_{w}d"))
    return expanded.groupBy(*by, "prefix", "prefix_level").agg(*aggs)


def fill_idle_prefixes(df: DataFrame, windows: Sequence[int] = DEFAULT_WINDOWS) -> DataFrame:
    """Zero the window counts and bytes of prefixes that were never read (dates stay null)."""
    names = [f"op_{kind}_{w}d" for w in windows for kind in ("count", "bytes")]
    return df.fillna(0, subset=[n for n in names if n in df.columns])


def format_date_ranges(df: DataFrame) -> DataFrame:
    """Render the read and modification ranges as ``yyyy-MM-dd`` strings."""
    names = {
        "first_log_ts": "first_s3_logs_date",
        "latest_log_ts": "latest_s3_logs_date",
        "inv_first_ts": "first_s3_inventory_date",
        "inv_latest_ts": "latest_s3_inventory_date",
    }
    out = df
    for source, target in names.items():
        out = out.withColumn(target, F.date_format(F.col(source), "yyyy-MM-dd"))
    return out.drop(*names.keys())


def combine_prefix_stats(
    sizes: DataFrame,
    activity: DataFrame,
    access_range: DataFrame,
    modified_range: DataFrame,
    windows: Sequence[int] = DEFAULT_WINDOWS,
) -> DataFrame:
    """Join the four per-prefix aggregates, keeping prefixes that were never read.

    ``activity`` holds the ``op_count_Wd`` and ``op_bytes_Wd`` columns. Each side has one
    row per prefix, so none of the three left joins can fan out.
    """
    joined = (
        sizes.join(activity, "prefix", "left")
        .join(access_range, "prefix", "left")
        .join(modified_range, "prefix", "left")
    )
    return format_date_ranges(fill_idle_prefixes(joined, windows))


def combined_columns(windows: Sequence[int] = DEFAULT_WINDOWS) -> list[str]:
    cols = [
        "prefix",
        "prefix_level",
        "inv_total_bytes",
        "first_s3_logs_date",
        "latest_s3_logs_date",
        "first_s3_inventory_date",
        "latest_s3_inventory_date",
    ]
    for w in windows:
        cols += [f"op_count_{w}d", f"op_bytes_{w}d"]
    return cols
