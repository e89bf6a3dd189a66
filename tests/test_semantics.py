"""The report's deliberate semantics, each pinned on a small made-up input."""

import datetime as dt

from pyspark.sql import functions as F

from bucketscope.plans import report

from builders import HEADER, listing, log_line, write_tables

T = "T00:00:00.000Z"


def _folder(spark, tmp_path, rows, logs=None):
    return write_tables(spark, str(tmp_path), {"inv/f.csv": [HEADER] + rows}, {"logs/b/2026-12-31-00-00-00-A": logs or ["x"]})


def test_prefix_shapes(spark, tmp_path):
    keys = ["f", "a/f", "a/b/", "/f", "a//f", "1/2/3/4/5/6/f"]
    folder = _folder(spark, tmp_path, [listing("b", k, "v", "true", "false", 1, "2026-01-01" + T) for k in keys])
    got = sorted((r.key, r.prefix_level, r.prefix) for r in report.explode_prefixes(spark, folder).collect())
    want = sorted([
        ("f", 1, "f"), ("a/f", 1, "a"), ("a/b/", 1, "a"), ("a/b/", 2, "a/b"), ("/f", 1, ""),
        ("a//f", 1, "a"), ("a//f", 2, "a/"),
        ("1/2/3/4/5/6/f", 1, "1"), ("1/2/3/4/5/6/f", 2, "1/2"), ("1/2/3/4/5/6/f", 3, "1/2/3"),
        ("1/2/3/4/5/6/f", 4, "1/2/3/4"), ("1/2/3/4/5/6/f", 5, "1/2/3/4/5"),
    ])
    assert got == want


def test_flags_are_case_sensitive_and_key_alone_identifies(spark, tmp_path):
    rows = [
        listing("b1", "k", "v1", "TRUE", "false", 5, "2026-01-01" + T),
        listing("b1", "k", "v2", " true", "false", 6, "2026-01-02" + T),
        listing("b1", "k", "v3", "true", "False", 7, "2026-01-03" + T),
        listing("b1", "k", "v4", "true", "false", 8, "2026-01-04" + T),
        listing("b2", "k", "v5", "true", "false", 9, "2026-01-05" + T),
    ]
    folder = _folder(spark, tmp_path, rows)
    objects = report.latest_objects(spark, folder).collect()
    assert [(r.key, r.size) for r in objects] == [("k", 9)]
    assert report.current_versions(spark, folder).count() == 2


def test_dash_key_is_a_read_but_matches_no_object_and_future_reads_count(spark, tmp_path):
    rows = [listing("b", "a/x", "v", "true", "false", 100, "2026-01-01" + T)]
    logs = [
        log_line("30/Dec/2026:00:00:00 +0000", "REST.GET.BUCKET", "-", rid="r1"),
        log_line("05/Jan/2027:00:00:00 +0000", "REST.GET.OBJECT", "a/x", rid="r2"),
        log_line("01/Jan/2027:00:00:00 -0500", "rest.get.object", "a/x", rid="r3", status="500"),
    ]
    folder = _folder(spark, tmp_path, rows, logs)
    reads = report.read_requests(spark, folder)
    assert reads.count() == 3
    assert report.attach_object_size(spark, folder).count() == 2
    counts = report.trailing_request_counts(spark, folder, dt.datetime(2027, 1, 1)).filter(F.col("prefix") == "a").collect()[0]
    assert [counts[f"op_count_{w}d"] for w in (1, 7, 14, 21, 30, 60, 90)] == [2] * 7


def test_ten_dollar_threshold_in_bytes(spark, tmp_path):
    rows = [
        listing("b", "keep.bin", "v", "true", "false", 488064465455, "2026-01-01" + T),
        listing("b", "drop.bin", "v", "true", "false", 488064465454, "2026-01-01" + T),
    ]
    folder = _folder(spark, tmp_path, rows)
    assert [r.prefix for r in report.storage_only_report(spark, folder).collect()] == ["keep.bin"]


def test_equal_sizes_order_by_prefix(spark, tmp_path):
    rows = [listing("b", k, "v", "true", "false", 500 * 2**30, "2026-01-01" + T) for k in ("z.bin", "m.bin", "a.bin")]
    folder = _folder(spark, tmp_path, rows)
    assert [r.prefix for r in report.prefix_cost_report(spark, folder, as_of=dt.datetime(2027, 1, 1)).collect()] == [
        "a.bin", "m.bin", "z.bin"
    ]


def test_no_logs_gives_zero_counts_and_null_dates(spark, tmp_path):
    folder = _folder(spark, tmp_path, [listing("b", "big.bin", "v", "true", "false", 600 * 2**30, "2026-01-01" + T)])
    row = report.prefix_cost_report(spark, folder).collect()[0]
    assert row.first_s3_logs_date is None and row.latest_s3_logs_date is None
    assert row.op_count_90d == 0 and row.op_bytes_90d == 0 and row.op_count_1d_dollar_standard_ia == 0.0
