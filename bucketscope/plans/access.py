"""Access-log analytics: parse quality, delivery lag, traffic, errors, egress and sessions.

Every job parses ``access_lines`` once with the single-regex parser and extracts only the
fields it needs. "Requests" are lines fitting the log grammar; where a job counts
requests rather than lines, records delivered twice (same request id) count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketscope.functions.columns import http_status, is_read, top_prefix, utc_literal, window_start
from bucketscope.operators.sessions import sessions
from bucketscope.plans import common
from bucketscope.sources import tables
from bucketscope.sources.access_log import parse_fields

# Log file names carry their delivery time: logs/{bucket}/{yyyy-MM-dd-HH-mm-ss}-{id}.
_DELIVERY_TIME = r"(\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2})-[^/]*$"


def delivery_time(log_file):
    stamp = F.regexp_extract(log_file, _DELIVERY_TIME, 1)
    return F.try_to_timestamp(F.concat(stamp, F.lit(" +0000")), F.lit("yyyy-MM-dd-HH-mm-ss Z"))


def log_parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines, lines that parse, in short or long form, and lines that do not."""
    parsed = parse_fields(tables.access_lines(spark, data_dir), fields=(), keep=("log_file",))
    return parsed.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("long_form").alias("parsed"),
        F.count_if(F.col("long_form").isNull()).alias("unparsed"),
        F.count_if(~F.col("long_form")).alias("short_form"),
        F.count_if(F.col("long_form")).alias("long_form"),
    )


def log_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request date: how long records took from request to delivered log file."""
    reqs = common.requests(spark, data_dir, fields=(), keep=("log_file",)).filter(F.col("request_ts").isNotNull())
    lag = F.unix_seconds(delivery_time(F.col("log_file"))) - F.unix_seconds(F.col("request_ts"))
    return (
        reqs.select(F.to_date("request_ts").alias("request_date"), lag.alias("lag"))
        .groupBy("request_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("lag").alias("min_lag"),
            F.max("lag").alias("max_lag"),
            F.avg("lag").alias("avg_lag"),
            F.count_if(F.col("lag") > 3600).alias("late_1h"),
        )
    )


def daily_operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes sent and errors per request date, bucket and operation."""
    reqs = common.unique_requests(spark, data_dir, ("bucket_name", "operation", "bytessent", "httpstatus"))
    return (
        reqs.groupBy(F.to_date("request_ts").alias("request_date"), "bucket_name", "operation")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("bytessent"), F.lit(0)).alias("bytes_sent"),
            F.count_if(http_status(F.col("httpstatus")) >= 400).alias("errors"),
        )
    )


def error_rate_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client and server error rates per top-level folder of the requested keys."""
    reqs = common.unique_requests(spark, data_dir, ("key", "httpstatus"))
    reqs = reqs.filter((F.col("key") != "-") & (F.col("key") != ""))
    status = http_status(F.col("httpstatus"))
    agg = reqs.groupBy(top_prefix(F.col("key")).alias("top_prefix")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
    )
    return agg.withColumn("error_rate", (F.col("client_errors") + F.col("server_errors")) / F.col("requests"))


def top_requesters(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The requesters sending the most bytes out of each bucket (ties by requester)."""
    reqs = common.unique_requests(spark, data_dir, ("bucket_name", "requester", "bytessent"))
    per = reqs.groupBy("bucket_name", "requester").agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytessent"), F.lit(0)).alias("bytes_sent")
    )
    ranked = per.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("bucket_name").orderBy(F.desc("bytes_sent"), F.asc("requester"))),
    )
    return ranked.filter(F.col("rank") <= top).select("bucket_name", "rank", "requester", "requests", "bytes_sent")


def hot_objects_topk(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, days: int = 30, top: int = 100) -> DataFrame:
    """The most-read keys over the trailing window (every delivered line counts)."""
    # The window has no end, so a key read in it also has its last read there.
    recent = common.reads(spark, data_dir, keep=(), since=window_start(utc_literal(as_of), days)).filter(F.col("key") != "-")
    per_key = recent.groupBy("key").agg(F.count(F.lit(1)).alias("reads_30d"), F.max("log_ts").alias("last_read"))
    best = per_key.orderBy(F.desc("reads_30d"), F.asc("key")).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("reads_30d"), F.asc("key"))))
    return ranked.select("rank", "key", "reads_30d", "last_read")


def orphan_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads of keys that are no stored object, per bucket (broken links, deleted, typos).

    Reads are reduced to one row per (bucket, key) before the anti-join with the objects,
    so a hot key costs one row per partition, not one per read.
    """
    reads = common.reads(spark, data_dir, fields=("bucket_name", "httpstatus"), keep=()).filter(F.col("key") != "-")
    per_key = reads.groupBy("bucket_name", "key").agg(
        F.count(F.lit(1)).alias("reads"), F.count_if(F.col("httpstatus") == "404").alias("not_found")
    )
    orphans = per_key.join(common.objects(spark, data_dir).select("key"), "key", "left_anti")
    return orphans.groupBy("bucket_name").agg(
        F.sum("reads").alias("reads"), F.count(F.lit(1)).alias("distinct_keys"), F.sum("not_found").alias("not_found")
    )


def unread_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level folder: stored objects and bytes never read during the log span."""
    read_keys = common.reads(spark, data_dir, keep=()).select("key").distinct()
    objects = common.objects(spark, data_dir)
    flagged = objects.join(read_keys.withColumn("_read", F.lit(True)), "key", "left")
    unread = F.col("_read").isNull()
    return flagged.groupBy(top_prefix(F.col("key")).alias("top_prefix")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(unread).alias("unread_objects"),
        F.coalesce(F.sum(F.when(unread, F.col("size"))), F.lit(0)).alias("unread_bytes"),
    )


def partial_read_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: how much of the object successful downloads actually transferred."""
    reqs = common.unique_requests(spark, data_dir, ("operation", "key", "httpstatus", "bytessent", "objectsize"))
    downloads = reqs.filter(
        (F.col("operation") == "REST.GET.OBJECT")
        & F.col("httpstatus").isin("200", "206")
        & F.col("bytessent").isNotNull()
        & F.col("objectsize").isNotNull()
    )
    agg = downloads.groupBy("key").agg(
        F.count(F.lit(1)).alias("downloads"),
        F.count_if(F.col("httpstatus") == "206").alias("partial"),
        F.sum("bytessent").alias("bytes_sent"),
        F.sum("objectsize").alias("object_bytes"),
    )
    return agg.withColumn(
        "ratio", F.when(F.col("object_bytes") != 0, F.col("bytes_sent").cast("double") / F.col("object_bytes"))
    )


def access_tiering(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Objects as hot/warm/cool/cold by their last read, with counts and bytes per tier."""
    last = common.reads(spark, data_dir, keep=()).groupBy("key").agg(F.max("log_ts").alias("last_read"))
    objects = common.objects(spark, data_dir).join(last, "key", "left")
    now = utc_literal(as_of)
    lr = F.col("last_read")
    tier = (
        F.when(lr.isNull(), "cold")
        .when(lr > window_start(now, 7), "hot")
        .when(lr > window_start(now, 30), "warm")
        .when(lr > window_start(now, 90), "cool")
        .otherwise("cold")
    )
    return objects.groupBy(tier.alias("tier")).agg(F.count(F.lit(1)).alias("objects"), F.sum("size").alias("total_bytes"))


def lifecycle_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lifecycle transitions and expirations per bucket (service-initiated records)."""
    reqs = common.unique_requests(spark, data_dir, ("bucket_name", "operation", "objectsize"))
    transition = F.col("operation").startswith("S3.TRANSITION")
    expire = F.col("operation").startswith("S3.EXPIRE")
    return (
        reqs.filter(transition | expire)
        .groupBy("bucket_name", F.to_date("request_ts").alias("request_date"))
        .agg(
            F.count_if(transition).alias("transitions"),
            F.count_if(expire).alias("expirations"),
            F.coalesce(F.sum(F.when(expire, F.col("objectsize"))), F.lit(0)).alias("expired_bytes"),
        )
    )


def anonymous_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful requests made without credentials, per bucket and top-level folder."""
    reqs = common.unique_requests(spark, data_dir, ("bucket_name", "requester", "operation", "key", "httpstatus", "remoteip"))
    status = http_status(F.col("httpstatus"))
    anon = reqs.filter((F.col("requester") == "-") & F.col("operation").startswith("REST.") & status.between(200, 399))
    return anon.groupBy("bucket_name", top_prefix(F.col("key")).alias("top_prefix")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("remoteip").alias("distinct_ips"),
        F.min("request_ts").alias("first_seen"),
        F.max("request_ts").alias("last_seen"),
    )


# TLS versions below 1.3 as the log writes them.
OLD_TLS = ("TLSv1", "TLSv1.1", "TLSv1.2")


def legacy_auth_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requesters still using signature version 2 or TLS below 1.3, per bucket."""
    reqs = common.unique_requests(spark, data_dir, ("bucket_name", "requester", "sigv", "tlsversion"))
    long_form = reqs.filter(F.col("sigv").isNotNull())
    sigv2 = F.col("sigv") == "SigV2"
    old_tls = F.col("tlsversion").isin(*OLD_TLS)
    return (
        long_form.filter(sigv2 | old_tls)
        .groupBy("bucket_name", "requester")
        .agg(
            F.count_if(sigv2).alias("sigv2_requests"),
            F.count_if(old_tls).alias("old_tls_requests"),
            F.max("request_ts").alias("last_seen"),
        )
    )


def write_activity_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful writes, multipart parts and deletes per bucket and top-level folder."""
    reqs = common.unique_requests(spark, data_dir, ("bucket_name", "operation", "key", "httpstatus", "objectsize"))
    ok = http_status(F.col("httpstatus")) < 300
    op = F.col("operation")
    put = op.isin("REST.PUT.OBJECT", "REST.COPY.OBJECT")
    part = op == "REST.PUT.PART"
    delete = op == "REST.DELETE.OBJECT"
    return (
        reqs.filter(ok & (put | part | delete))
        .groupBy("bucket_name", top_prefix(F.col("key")).alias("top_prefix"))
        .agg(
            F.count_if(put).alias("puts"),
            F.count_if(part).alias("parts"),
            F.count_if(delete).alias("deletes"),
            F.coalesce(F.sum(F.when(put, F.col("objectsize"))), F.lit(0)).alias("put_bytes"),
        )
    )


def requester_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each requester's activity split into sessions at idle gaps over ``gap_seconds``."""
    reqs = common.unique_requests(spark, data_dir, ("requester", "bucket_name"))
    reqs = reqs.filter((F.col("requester") != "-") & F.col("request_ts").isNotNull())
    found = sessions(reqs, "requester", "request_ts", "bucket_name", gap_seconds)
    return found.select("requester", "session_start", "session_end", "requests", F.col("places").alias("buckets"))


def hourly_request_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and reads by weekday (1 = Monday) and hour of day, in UTC."""
    reqs = common.unique_requests(spark, data_dir, ("operation",)).filter(F.col("request_ts").isNotNull())
    return reqs.groupBy(
        (F.weekday("request_ts") + 1).alias("weekday"), F.hour("request_ts").alias("hour")
    ).agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_read(F.col("operation"))).alias("reads"))


def _dense_daily(per_day: DataFrame, value: str) -> DataFrame:
    """Fill every calendar date between a bucket's first and last date (0 where absent).

    Each daily row also emits the empty days up to the bucket's next active day, so the
    calendar comes from the daily rows alone (one pass, no join back).
    """
    nxt = F.lead("request_date").over(Window.partitionBy("bucket_name").orderBy("request_date"))
    spans = per_day.withColumn("_next", nxt)
    last = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("request_date"))
    days = spans.select(
        "bucket_name", F.col("request_date").alias("_day"), F.col(value).alias("_v"),
        F.explode(F.sequence(F.col("request_date"), last)).alias("request_date"),
    )
    return days.select(
        "bucket_name", "request_date",
        F.when(F.col("request_date") == F.col("_day"), F.col("_v")).otherwise(F.lit(0)).alias(value),
    )


def bucket_daily_egress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes sent per bucket and day, with a trailing seven-day moving average."""
    reqs = common.unique_requests(spark, data_dir, ("bucket_name", "bytessent")).filter(F.col("request_ts").isNotNull())
    per_day = reqs.groupBy("bucket_name", F.to_date("request_ts").alias("request_date")).agg(
        F.coalesce(F.sum("bytessent"), F.lit(0)).alias("bytes_sent")
    )
    dense = _dense_daily(per_day, "bytes_sent")
    week = Window.partitionBy("bucket_name").orderBy(F.unix_date("request_date")).rangeBetween(-6, 0)
    return dense.withColumn("avg_7d", F.sum("bytes_sent").over(week) / F.lit(7.0))


def daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per bucket and day from its first to its last date, days without any included."""
    reqs = common.unique_requests(spark, data_dir, ("bucket_name",)).filter(F.col("request_ts").isNotNull())
    per_day = reqs.groupBy("bucket_name", F.to_date("request_ts").alias("request_date")).agg(F.count(F.lit(1)).alias("requests"))
    return _dense_daily(per_day, "requests")


def access_anomaly_days(spark: SparkSession, data_dir: str, history: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose request count departs by ``threshold`` standard deviations from the previous days."""
    dense = daily_requests(spark, data_dir)
    prior = Window.partitionBy("bucket_name").orderBy("request_date").rowsBetween(-history, -1)
    stats = dense.select(
        "bucket_name",
        "request_date",
        "requests",
        F.count(F.lit(1)).over(prior).alias("_n"),
        F.avg("requests").over(prior).alias("mean_28d"),
        F.stddev_pop("requests").over(prior).alias("stddev_28d"),
    ).filter(F.col("_n") == history)
    z = F.when(F.col("stddev_28d") != 0, (F.col("requests") - F.col("mean_28d")) / F.col("stddev_28d"))
    return stats.select(
        "bucket_name", "request_date", "requests", "mean_28d", "stddev_28d", z.alias("z"),
        F.coalesce(F.abs(z) >= F.lit(threshold), F.lit(False)).alias("flagged"),
    )


def distinct_readers_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct client addresses reading each bucket per day (HyperLogLog++)."""
    reads = common.reads(spark, data_dir, fields=("bucket_name", "remoteip"), keep=()).filter(F.col("log_ts").isNotNull())
    return reads.groupBy("bucket_name", F.to_date("log_ts").alias("request_date")).agg(
        F.approx_count_distinct("remoteip", rsd).alias("readers")
    )


def latency_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of total request time per operation."""
    reqs = common.unique_requests(spark, data_dir, ("operation", "totaltime"))
    timed = reqs.filter(F.col("totaltime").rlike(r"^[0-9]+$")).withColumn("_ms", F.col("totaltime").try_cast("long"))
    timed = timed.filter(F.col("_ms").isNotNull())
    pct = F.percentile_approx("_ms", [0.5, 0.95, 0.99], accuracy)
    agg = timed.groupBy("operation").agg(F.count(F.lit(1)).alias("requests"), pct.alias("_p"))
    return agg.select(
        "operation", "requests",
        F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"),
    )


def heavy_hitter_keys_approx(spark: SparkSession, data_dir: str, share: float = 0.01, tracked: int = 8192) -> DataFrame:
    """Keys taking at least ``share`` of all reads, with approximate counts from one pass.

    A frequent-items sketch that tracks n items is off by at most 3.5 / n of the reads it
    saw. Sketches are merged in groups of keys first, so no task receives those of all
    others. Keys short of ``share`` by no more than that error may appear too.
    """
    reads = common.reads(spark, data_dir, keep=())
    parts = reads.groupBy(F.pmod(F.xxhash64("key"), F.lit(64)).alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k_accumulate(key, {tracked})").alias("sketch")
    )
    whole = parts.agg(F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    top = whole.select("n", F.inline(F.expr(f"approx_top_k_estimate(sketch, {int(2 / share)})")))
    least = F.col("n") * F.lit(share - 3.5 / tracked)
    return top.filter(F.col("count") >= least).select(F.col("item").alias("key"), F.col("count").alias("est_reads"))
