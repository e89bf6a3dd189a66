"""Snapshot-aware inventory jobs: what each manifested snapshot holds and how it changes.

A snapshot is one manifest of ``inventory_manifests``: the listing of one bucket at the
time written in its manifest key, made of the data files the manifest lists. Lines of
files no manifest lists belong to no snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketscope.functions.columns import DEFAULT_MAX_DEPTH, iso_instant, numeric_long, top_prefix, utc_literal
from bucketscope.operators import inventory as inv
from bucketscope.operators import prefixes as pfx
from bucketscope.operators.moves import match_moves
from bucketscope.plans import common
from bucketscope.sources import manifests as mf
from bucketscope.sources import tables


def _snapshot_rows(spark: SparkSession, data_dir: str, newest_only: bool = False) -> DataFrame:
    """Listing rows with manifest_key, snapshot_bucket and snapshot_time of their snapshot."""
    manifests = tables.inventory_manifests(spark, data_dir)
    files = mf.snapshot_files(manifests)
    if newest_only:
        files = files.join(mf.newest_snapshots(manifests).select("manifest_key"), "manifest_key", "left_semi")
    return mf.snapshot_rows(common.inventory(spark, data_dir), files)


def _snapshot_current(rows: DataFrame) -> DataFrame:
    """Per snapshot and (bucket, key): the latest-modified current row."""
    current = rows.filter(inv.is_current(rows)).withColumn("lastmodified_ts", iso_instant(F.col("lastmodifieddate")))
    reduced = current.groupBy("manifest_key", "snapshot_bucket", "snapshot_time", "bucket", "key").agg(
        F.max_by(F.struct("versionid", "size", "lastmodifieddate"), "lastmodified_ts").alias("_r")
    )
    return reduced.select(
        "manifest_key", "snapshot_bucket", "snapshot_time", "bucket", "key",
        F.col("_r.versionid").alias("versionid"), F.col("_r.size").alias("size_text"),
        F.col("_r.lastmodifieddate").alias("lastmodifieddate"),
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys added, removed or changed between consecutive snapshots of each bucket.

    Each snapshot's current rows are emitted twice, as the newer side of their own pair
    and as the older side of the next snapshot's pair, and one aggregation per
    (pair, bucket, key) compares the two sides: one scan, no self-join.
    """
    manifests = tables.inventory_manifests(spark, data_dir)
    order = mf.with_previous_snapshot(manifests)
    order = order.withColumn(
        "next_snapshot_time",
        F.lead("snapshot_time").over(Window.partitionBy("bucket").orderBy("snapshot_time", "manifest_key")),
    )
    current = _snapshot_current(_snapshot_rows(spark, data_dir)).join(
        order.select("manifest_key", "previous_snapshot_time", "next_snapshot_time"), "manifest_key"
    )
    state = F.struct("versionid", "size_text", "lastmodifieddate")
    roles = F.filter(
        F.array(
            F.when(F.col("previous_snapshot_time").isNotNull(), F.struct(
                F.lit("new").alias("role"), F.col("snapshot_time").alias("pair_time"),
                F.col("previous_snapshot_time").alias("pair_previous"))),
            F.when(F.col("next_snapshot_time").isNotNull(), F.struct(
                F.lit("old").alias("role"), F.col("next_snapshot_time").alias("pair_time"),
                F.col("snapshot_time").alias("pair_previous"))),
        ),
        lambda r: r.isNotNull(),
    )
    sides = current.select("snapshot_bucket", "bucket", "key", state.alias("state"), F.explode(roles).alias("r"))
    pairs = sides.groupBy("snapshot_bucket", F.col("r.pair_time").alias("snapshot_time"),
                          F.col("r.pair_previous").alias("previous_snapshot_time"), "bucket", "key").agg(
        F.first(F.when(F.col("r.role") == "new", F.col("state")), ignorenulls=True).alias("new"),
        F.first(F.when(F.col("r.role") == "old", F.col("state")), ignorenulls=True).alias("old"),
    )
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old").eqNullSafe(F.col("new")), "modified")
    )
    return pairs.select(
        "bucket", "snapshot_time", "previous_snapshot_time", "key", change.alias("change"),
        numeric_long(F.col("old.size_text")).alias("old_size"), numeric_long(F.col("new.size_text")).alias("new_size"),
    ).filter(F.col("change").isNotNull())


def moved_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removed and added keys that are one object moved or renamed between two snapshots, so that moves don't pass for churn."""
    return match_moves(snapshot_changes(spark, data_dir))


def snapshot_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket and snapshot: objects, bytes, non-current versions, markers, growth.

    One scan and three aggregations: per version of a key, per key, per snapshot.
    """
    manifests = tables.inventory_manifests(spark, data_dir)
    rows = _snapshot_rows(spark, data_dir)
    current = (F.col("islatest") == "true") & (F.col("isdeletemarker") == "false")
    noncurrent = (F.col("islatest") == "false") & (F.col("isdeletemarker") == "false")
    size = numeric_long(F.col("size"))
    ts = iso_instant(F.col("lastmodifieddate"))
    per_version = rows.groupBy("manifest_key", "bucket", "key", "versionid").agg(
        F.max(F.when(current, F.lit(1))).alias("_cur"),
        F.max(F.when(current, ts)).alias("_cur_ts"),
        F.max_by(F.when(current, size), F.when(current, ts)).alias("_cur_size"),
        F.max(F.when(noncurrent, F.lit(1))).alias("_nc"),
        F.max(F.when(noncurrent, size)).alias("_nc_size"),
        F.max(F.when(F.col("isdeletemarker") == "true", F.lit(1))).alias("_dm"),
    )
    per_key = per_version.groupBy("manifest_key", "bucket", "key").agg(
        F.max_by("_cur_size", "_cur_ts").alias("_size"),
        (F.max("_cur") == 1).alias("_current"),
        F.count("_nc").alias("_nc"),
        F.sum(F.when(F.col("_nc") == 1, F.col("_nc_size"))).alias("_nc_bytes"),
        F.count("_dm").alias("_dm"),
    )
    per_snapshot = per_key.groupBy("manifest_key").agg(
        F.count_if(F.col("_current")).alias("objects"),
        F.sum(F.when(F.col("_current"), F.col("_size"))).alias("total_bytes"),
        F.sum("_nc").alias("noncurrent_versions"),
        F.sum("_nc_bytes").alias("noncurrent_bytes"),
        F.sum("_dm").alias("delete_markers"),
    )
    snaps = mf.with_previous_snapshot(manifests)
    joined = snaps.join(per_snapshot, "manifest_key", "left")
    joined = joined.fillna(0, subset=["objects", "total_bytes", "noncurrent_versions", "noncurrent_bytes", "delete_markers"])
    prev_bytes = F.lag("total_bytes").over(Window.partitionBy("bucket").orderBy("snapshot_time", "manifest_key"))
    return joined.select(
        "bucket", "snapshot_time", "objects", "total_bytes", "noncurrent_versions", "noncurrent_bytes",
        "delete_markers", (F.col("total_bytes") - prev_bytes).alias("bytes_change"),
    )


def noncurrent_versions_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes kept in non-current versions per bucket and top-level folder, newest snapshot."""
    rows = _snapshot_rows(spark, data_dir, newest_only=True)
    nc = rows.filter((F.col("islatest") == "false") & (F.col("isdeletemarker") == "false"))
    versions = nc.groupBy("snapshot_bucket", "key", "versionid").agg(
        F.first(numeric_long(F.col("size")), ignorenulls=True).alias("size"),
        F.min(iso_instant(F.col("lastmodifieddate"))).alias("lastmodified_ts"),
    )
    return versions.groupBy(F.col("snapshot_bucket").alias("bucket"), top_prefix(F.col("key")).alias("top_prefix")).agg(
        F.count(F.lit(1)).alias("noncurrent_versions"),
        F.sum("size").alias("noncurrent_bytes"),
        F.min("lastmodified_ts").alias("oldest_noncurrent"),
    )


def delete_marker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket: delete markers hiding objects in the newest snapshot, and expired markers."""
    manifests = tables.inventory_manifests(spark, data_dir)
    rows = _snapshot_rows(spark, data_dir, newest_only=True)
    data = F.col("isdeletemarker") == "false"
    per_version = rows.groupBy("snapshot_bucket", "key", "versionid").agg(
        F.max(F.when((F.col("isdeletemarker") == "true") & (F.col("islatest") == "true"), F.lit(1))).alias("_marker"),
        F.max(F.when(data, F.lit(1))).alias("_data"),
        F.max(F.when(data, numeric_long(F.col("size")))).alias("_size"),
    )
    per_key = per_version.groupBy("snapshot_bucket", "key").agg(
        F.max("_marker").alias("_marker"),
        F.max("_data").alias("_has_data"),
        F.sum(F.when(F.col("_data") == 1, F.col("_size"))).alias("_hidden"),
    ).filter(F.col("_marker") == 1)
    markers = per_key.groupBy("snapshot_bucket").agg(
        F.count(F.lit(1)).alias("latest_markers"),
        F.count_if(F.col("_has_data").isNull()).alias("expired_markers"),
        F.sum("_hidden").alias("hidden_bytes"),
    )
    buckets = mf.newest_snapshots(manifests).select(F.col("bucket").alias("snapshot_bucket"))
    out = buckets.join(markers, "snapshot_bucket", "left")
    out = out.fillna(0, subset=["latest_markers", "expired_markers", "hidden_bytes"])
    return out.select(F.col("snapshot_bucket").alias("bucket"), "latest_markers", "expired_markers", "hidden_bytes")


def stale_listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects the prefix report counts although no bucket's newest snapshot lists them as current.

    One scan: every listing row learns from the (small) file list whether its file
    belongs to a newest snapshot, then one aggregation per key decides.
    """
    manifests = tables.inventory_manifests(spark, data_dir)
    newest_files = mf.snapshot_files(manifests).join(
        mf.newest_snapshots(manifests).select("manifest_key"), "manifest_key", "left_semi"
    ).select("file_name").distinct().withColumn("_newest", F.lit(True))
    rows = common.inventory(spark, data_dir).join(newest_files, "file_name", "left")
    typed = inv.current_versions(rows).select(
        "key", numeric_long(F.col("size")).alias("size"), iso_instant(F.col("lastmodifieddate")).alias("lastmodified_ts"),
        "_newest",
    )
    objects = typed.groupBy("key").agg(
        F.max_by("size", "lastmodified_ts").alias("size"),
        F.max("lastmodified_ts").alias("lastmodified_ts"),
        F.max("_newest").alias("_live"),
    )
    return objects.filter(F.col("_live").isNull()).select("key", "size", "lastmodified_ts")


def latest_snapshot_prefix_sizes(spark: SparkSession, data_dir: str, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Stored bytes per prefix counting only each bucket's newest snapshot."""
    rows = _snapshot_rows(spark, data_dir, newest_only=True)
    objects = inv.latest_objects(inv.type_inventory(inv.current_versions(rows), keep=("key",)))
    expanded = pfx.explode_prefixes(objects, max_depth)
    return expanded.groupBy("prefix", "prefix_level").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").alias("inv_total_bytes")
    )


def storage_growth_forecast(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, horizon_days: int = 90) -> DataFrame:
    """Least-squares line of each bucket's stored bytes over its snapshots, and its forecast."""
    manifests = tables.inventory_manifests(spark, data_dir)
    current = _snapshot_current(_snapshot_rows(spark, data_dir))
    # Distinct keys per snapshot: the latest-modified current row over the snapshot's buckets.
    per_key = current.withColumn("_ts", iso_instant(F.col("lastmodifieddate"))).groupBy("manifest_key", "key").agg(
        F.max_by(numeric_long(F.col("size_text")), "_ts").alias("size")
    )
    totals = per_key.groupBy("manifest_key").agg(F.sum("size").alias("total_bytes"))
    snaps = mf.snapshots(manifests).join(totals, "manifest_key", "left").fillna(0, subset=["total_bytes"])
    t = (F.unix_seconds("snapshot_time") - F.unix_seconds(utc_literal(as_of))) / F.lit(86400.0)
    fit = snaps.withColumn("_t", t).withColumn("_y", F.col("total_bytes").cast("double")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.regr_slope("_y", "_t").alias("slope_bytes_per_day"),
        F.regr_intercept("_y", "_t").alias("_b"),
    )
    return fit.select(
        "bucket", "snapshots", "slope_bytes_per_day",
        (F.col("_b") + F.col("slope_bytes_per_day") * F.lit(float(horizon_days))).alias("forecast_bytes"),
    )
