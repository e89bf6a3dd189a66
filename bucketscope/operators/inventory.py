"""Inventory operators: current rows, typing and reduction to one object per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketscope.functions.columns import iso_instant, numeric_long


def is_current(df: DataFrame):
    """Current rows: ``islatest`` exactly 'true' and ``isdeletemarker`` exactly 'false'."""
    return (F.col("islatest") == "true") & (F.col("isdeletemarker") == "false")


def current_versions(inventory: DataFrame) -> DataFrame:
    """Keep listing rows that are the latest version of an object and not a delete marker.

    The flags are compared case-sensitively as text: 'TRUE', ' true', empty and null fail.
    Rows from every snapshot are kept, repeated lines stay repeated.
    """
    return inventory.filter(is_current(inventory))


def type_inventory(current: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no", "key")) -> DataFrame:
    """Typed sizes and last-modified instants for (current) listing rows.

    ``size`` becomes a long (null when missing or not a number) and ``lastmodified_ts`` the
    UTC instant of ``lastmodifieddate``. Filter before typing: delete markers have no size.
    """
    return current.select(
        *keep,
        numeric_long(F.col("size")).alias("size"),
        iso_instant(F.col("lastmodifieddate")).alias("lastmodified_ts"),
    )


def latest_objects(typed: DataFrame, by: tuple[str, ...] = ("key",), carry: tuple[str, ...] = ()) -> DataFrame:
    """One object per ``by`` group with the size (and ``carry`` columns) of its newest row.

    ``lastmodified_ts`` is the greatest modification time; ``size`` is the size of a row
    with that time (any of them on ties, null if that row's size is missing). The group-by
    aggregates partially before its shuffle, so a key listed thousands of times (a hot
    rewrite loop, or many snapshots) costs one row per partition on the wire.
    """
    ts = F.col("lastmodified_ts")
    if not carry:
        # A plain long value keeps this a hash aggregate (a struct value would sort).
        return typed.groupBy(*by).agg(F.max_by("size", ts).alias("size"), F.max(ts).alias("lastmodified_ts"))
    value = F.struct(F.col("size"), *[F.col(c) for c in carry])
    reduced = typed.groupBy(*by).agg(F.max_by(value, ts).alias("_latest"), F.max(ts).alias("lastmodified_ts"))
    return reduced.select(
        *by,
        F.col("_latest.size").alias("size"),
        *[F.col(f"_latest.{c}").alias(c) for c in carry],
        "lastmodified_ts",
    )


def objects_from_listing(inventory: DataFrame) -> DataFrame:
    """Objects keyed by ``key`` alone (bucket and version ignored): key, size, lastmodified_ts."""
    typed = type_inventory(current_versions(inventory), keep=("key",))
    return latest_objects(typed)


def bucket_objects(inventory: DataFrame) -> DataFrame:
    """Objects keyed by (bucket, key): bucket, key, size, storageclass, lastmodified_ts."""
    typed = type_inventory(current_versions(inventory), keep=("bucket", "key", "storageclass"))
    return latest_objects(typed, by=("bucket", "key"), carry=("storageclass",))
