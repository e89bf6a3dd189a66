import datetime as dt

import pandas as pd
import pytest
from bucketscope.plans import access, common

from builders import AS_OF, log_line, write_tables


def test_requester_sessions_on_data(spark, sf001):
    out = access.requester_sessions(spark, sf001).toPandas()
    reqs = common.unique_requests(spark, sf001, ("requester", "bucket_name")).toPandas()
    reqs = reqs[(reqs.requester != "-") & reqs.request_ts.notna()].sort_values(["requester", "request_ts"])
    sessions = 0
    for _, g in reqs.groupby("requester"):
        gaps = g.request_ts.diff().dt.total_seconds()
        sessions += 1 + int((gaps > 1800).sum())
    assert len(out) == sessions
    assert out.requests.sum() == len(reqs)


def test_daily_egress_and_anomalies_dense(spark, sf001):
    egress = access.bucket_daily_egress(spark, sf001).toPandas()
    for _, g in egress.groupby("bucket_name"):
        g = g.sort_values("request_date")
        days = pd.to_datetime(g.request_date)
        assert (days.diff().dropna().dt.days == 1).all()
        values = g.bytes_sent.tolist()
        want = [sum(values[max(0, i - 6): i + 1]) / 7 for i in range(len(values))]
        assert g.avg_7d.tolist() == pytest.approx(want)
    anomalies = access.access_anomaly_days(spark, sf001).toPandas()
    assert (anomalies.flagged == (anomalies.z.abs() >= 3).fillna(False)).all()


def test_heavy_hitters_within_error_and_distinct_readers_close(spark, sf001):
    hh = access.heavy_hitter_keys_approx(spark, sf001).toPandas()
    reads = common.reads(spark, sf001, fields=("bucket_name", "remoteip"), keep=()).toPandas()
    counts = reads.key.value_counts()
    n = len(reads)
    # Counts are estimates: every key with 1% of the reads appears, none short of it by a tenth does.
    assert set(counts[counts >= 0.01 * n].index) <= set(hh.key) <= set(counts[counts >= 0.009 * n].index)
    assert hh.key.is_unique
    assert (hh.est_reads - hh.key.map(counts)).abs().max() <= 0.001 * n
    readers = access.distinct_readers_approx(spark, sf001).toPandas()
    reads["request_date"] = reads.log_ts.dt.date
    exact = reads.dropna(subset=["log_ts"]).groupby(["bucket_name", "request_date"]).remoteip.nunique()
    merged = readers.set_index(["bucket_name", "request_date"]).readers
    rel = (merged - exact.reindex(merged.index)).abs() / exact.reindex(merged.index)
    assert (rel <= 0.15).all() and (rel <= 0.05).mean() >= 0.95


def test_topk_and_tiering_small(spark, workdir):
    logs = {
        "logs/demo/2026-12-31-00-00-00-AAAA": [
            log_line("30/Dec/2026:00:00:00 +0000", "REST.GET.OBJECT", "k1", rid="a1", sent="100"),
            log_line("30/Dec/2026:00:00:00 +0000", "REST.GET.OBJECT", "k1", rid="a1", sent="100"),
            log_line("29/Dec/2026:00:00:00 +0000", "REST.GET.OBJECT", "k2", rid="a2", requester="u2", sent="-"),
        ]
    }
    folder = write_tables(spark, workdir, {"f": ["h"]}, logs)
    top = access.top_requesters(spark, folder).collect()
    assert [(r.requester, r.requests, r.bytes_sent) for r in top] == [("u1", 1, 100), ("u2", 1, 0)]
    hot = access.hot_objects_topk(spark, folder, AS_OF).collect()
    assert [(r.rank, r.key, r.reads_30d) for r in hot] == [(1, "k1", 2), (2, "k2", 1)]


def test_latency_percentiles_within_rank_tolerance(spark, sf001):
    out = access.latency_percentiles_approx(spark, sf001).toPandas().set_index("operation")
    reqs = common.unique_requests(spark, sf001, ("operation", "totaltime")).toPandas()
    reqs = reqs[reqs.totaltime.str.fullmatch(r"[0-9]+")]
    reqs["ms"] = reqs.totaltime.astype("int64")
    for operation, g in reqs.groupby("operation"):
        values = sorted(g.ms)
        n = len(values)
        assert out.loc[operation, "requests"] == n
        for column, q in (("p50", 0.50), ("p95", 0.95), ("p99", 0.99)):
            v = out.loc[operation, column]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # Some rank held by the value lies within 0.01 * n of q * n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (operation, column)
