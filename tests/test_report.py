import datetime as dt

import pytest
from pyspark.sql import functions as F

from bucketscope.operators import inventory as inv, prefixes as pfx
from bucketscope.operators.requests import attach_object_size
from bucketscope.plans import common, report

from builders import GIB, HEADER, listing, log_line, write_tables

AS_OF = dt.datetime(2025, 7, 31)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    t = "T00:00:00.000Z"
    inventory = {
        "inv/demo/data/1.csv": [
            HEADER,
            listing("demo", "a/b/x.bin", "v1", "true", "false", 100 * GIB, "2025-01-01" + t),
            listing("demo", "a/b/x.bin", "v2", "true", "false", 600 * GIB, "2025-03-01" + t),
            listing("demo", "a/b/x.bin", "v3", "false", "false", 900 * GIB, "2025-04-01" + t),
            listing("demo", "a/y.bin", "v1", "true", "false", 500 * GIB, "2025-02-01" + t),
            listing("demo", "a/y.bin", "v2", "true", "true", None, "2025-05-01" + t),
            listing("demo", "root.bin", "v1", "true", "false", 455 * GIB, "2025-01-15" + t),
            listing("demo", "small/z.bin", "v1", "true", "false", 454 * GIB, "2025-01-20" + t),
        ]
    }
    logs = {
        "logs/demo/2025-07-31-00-00-00-AAAA": [
            log_line("30/Jul/2025:00:00:00 +0000", "REST.GET.OBJECT", "a/b/x.bin", rid="r1"),
            log_line("29/Jul/2025:23:59:59 -0500", "REST.COPY.OBJECT_GET", "a/b/x.bin", rid="r2"),
            log_line("21/Jul/2025:12:00:00 +0000", "REST.GET.OBJECT", "a/y.bin", status="403", rid="r3"),
            log_line("01/Jan/2025:00:00:00 +0000", "REST.GET.OBJECT", "a/y.bin", rid="r4"),
            log_line("30/Jul/2025:12:00:00 +0000", "REST.HEAD.OBJECT", "a/y.bin", rid="r5"),
            log_line("30/Jul/2025:12:00:00 +0000", "REST.GET.OBJECT", "gone/q.bin", rid="r6"),
            log_line("30/Jul/2025:12:00:00 +0000", "REST.GET.BUCKET", "-", rid="r7"),
        ]
    }
    return write_tables(spark, folder, inventory, logs)


def test_golden_report(spark, golden):
    rows = report.prefix_cost_report(spark, golden, as_of=AS_OF).collect()
    assert [r.prefix for r in rows] == ["a", "a/b", "root.bin"]
    a, ab, root = rows
    assert (a.prefix_level, a.inv_total_bytes) == (1, 1100 * GIB)
    assert (a.first_s3_logs_date, a.latest_s3_logs_date) == ("2025-01-01", "2025-07-30")
    assert (a.first_s3_inventory_date, a.latest_s3_inventory_date) == ("2025-02-01", "2025-03-01")
    assert [a[f"op_count_{w}d"] for w in (1, 7, 14, 21, 30, 60, 90)] == [1, 2, 3, 3, 3, 3, 3]
    assert [a[f"op_bytes_{w}d"] // GIB for w in (1, 7, 14)] == [600, 1200, 1700]
    assert a.inv_total_dollar_standard == pytest.approx(24.2)
    assert a.inv_total_dollar_standard_ia == pytest.approx(14.08)
    assert a.inv_total_dollar_glacier_deep_archive == pytest.approx(1.408)
    assert a.op_bytes_7d_dollar_glacier_deep_archive == pytest.approx(24)
    assert a.op_count_7d_dollar_glacier_deep_archive == pytest.approx(0.000202)
    assert a.op_count_7d_dollar_glacier_flexible_retrieval == pytest.approx(0.000102)
    assert a.op_bytes_7d_dollar_glacier_instant_retrieval == pytest.approx(36)
    assert (ab.latest_s3_logs_date, ab.first_s3_logs_date) == ("2025-07-30", "2025-07-29")
    assert [ab[f"op_count_{w}d"] for w in (1, 7, 14)] == [1, 2, 2]
    assert root.first_s3_logs_date is None and root.op_count_90d == 0
    assert root.inv_total_dollar_standard == pytest.approx(10.01)
    assert report.prefix_cost_report(spark, golden, as_of=AS_OF).columns == report.report_columns()


def test_storage_only_report_threshold_and_order(spark, golden):
    rows = report.storage_only_report(spark, golden).collect()
    assert [r.prefix for r in rows] == ["a", "a/b", "root.bin"]


def test_eager_plan_equals_step_by_step(spark, sf001):
    """The single-pass report statistics equal the per-request composition of the operators."""
    as_of = dt.datetime(2027, 1, 1)
    objects = common.objects(spark, sf001)
    reads = common.reads(spark, sf001)
    sized = attach_object_size(reads, objects)
    read_prefixes = pfx.explode_prefixes(sized)
    object_prefixes = pfx.explode_prefixes(objects)
    activity = pfx.trailing_request_counts(read_prefixes, as_of).join(pfx.trailing_request_bytes(read_prefixes, as_of), "prefix")
    step = pfx.combine_prefix_stats(
        pfx.prefix_sizes(object_prefixes), activity, pfx.prefix_access_range(read_prefixes), pfx.prefix_modified_range(object_prefixes)
    ).select(*pfx.combined_columns())
    eager = report.combine_prefix_stats(spark, sf001, as_of)
    assert step.count() == eager.count()
    assert step.exceptAll(eager).count() == 0 and eager.exceptAll(step).count() == 0


def test_report_properties(spark, sf001):
    stats = report.combine_prefix_stats(spark, sf001).toPandas()
    windows = (1, 7, 14, 21, 30, 60, 90)
    for lo, hi in zip(windows, windows[1:]):
        assert (stats[f"op_count_{lo}d"] <= stats[f"op_count_{hi}d"]).all()
        assert (stats[f"op_bytes_{lo}d"] <= stats[f"op_bytes_{hi}d"]).all()
    objects = common.objects(spark, sf001).agg(F.sum("size")).collect()[0][0]
    assert stats[stats.prefix_level == 1].inv_total_bytes.sum() == objects
    by_prefix = stats.set_index("prefix")
    for prefix, level, total in stats[["prefix", "prefix_level", "inv_total_bytes"]].itertuples(index=False):
        if level > 1:
            parent = prefix.rsplit("/", 1)[0] if "/" in prefix else prefix
            assert by_prefix.loc[parent, "inv_total_bytes"] >= total


def test_repeated_listing_rows_change_nothing(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/inventory_lines.parquet")
    from bucketscope.sources.inventory_csv import read_inventory

    once = inv.objects_from_listing(read_inventory(lines))
    twice = inv.objects_from_listing(read_inventory(lines.unionByName(lines)))
    assert once.exceptAll(twice).count() == 0 and twice.count() == once.count()


def test_report_plan_scans_each_input_once(spark, sf001):
    plan = report.prefix_cost_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("inventory_lines.parquet") == 1
    assert plan.count("access_lines.parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_register_and_publish_views(spark, golden):
    from bucketscope.sources.catalog import publish_report, register_sources

    register_sources(spark, golden, "t_inventory", "t_access_log")
    assert spark.sql("SELECT count(*) FROM t_inventory").collect()[0][0] == 7
    assert spark.sql("SELECT count(*) FROM t_access_log WHERE operation LIKE '%GET%'").collect()[0][0] == 6
    publish_report(report.prefix_cost_report(spark, golden, as_of=AS_OF), "t_report")
    assert [r[0] for r in spark.sql("SELECT prefix FROM t_report").collect()] == ["a", "a/b", "root.bin"]
