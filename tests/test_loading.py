import hashlib
from bucketscope.plans import snapshots

from builders import HEADER, listing, write_tables


def _snapshot_fixture(spark, folder):
    t = "T00:00:00.000Z"
    files = {
        "inv/b/1.csv": [HEADER, listing("b", "k1", "v1", "true", "false", 10, "2026-01-01" + t),
                        listing("b", "k2", "v1", "true", "false", 20, "2026-01-01" + t)],
        "inv/b/2.csv": [HEADER, listing("b", "k1", "v2", "true", "false", 11, "2026-01-05" + t),
                        listing("b", "k3", "v1", "true", "false", 30, "2026-01-05" + t),
                        listing("b", "k2", "v2", "true", "true", "", "2026-01-06" + t),
                        "not,a,valid,line"],
        "inv/c/1.csv": [HEADER, listing("c", "k1", "", "true", "false", 5, "2026-01-02" + t)],
        "inv/x/stray.csv": [HEADER, listing("x", "k9", "", "true", "false", 1, "2026-01-02" + t)],
    }
    manifests = [
        {"manifest_key": "inventory/b/daily-full/2026-01-04T01-00Z/manifest.json", "bucket": "b", "files": [("inv/b/1.csv", 1, None)]},
        {"manifest_key": "inventory/b/daily-full/2026-01-11T01-00Z/manifest.json", "bucket": "b", "files": [("inv/b/2.csv", 1, None)]},
        {"manifest_key": "inventory/c/daily-full/2026-01-04T01-00Z/manifest.json", "bucket": "c", "files": [("inv/c/1.csv", 1, None)]},
    ]
    return write_tables(spark, folder, files, {"l": ["x"]}, manifests)


def test_growth_counts_a_current_row_with_an_unreadable_time(spark, workdir):
    # Made-up listing: one current row carries a modification time that does not parse.
    files = {"inv/b/1.csv": [HEADER, listing("b", "k1", "v1", "true", "false", 10, "2026-01-01T00:00:00.000Z"),
                             listing("b", "k2", "v1", "true", "false", 20, "not-a-time")]}
    manifests = [{"manifest_key": "inventory/b/daily-full/2026-01-04T01-00Z/manifest.json", "bucket": "b", "files": [("inv/b/1.csv", 1, None)]}]
    folder = write_tables(spark, workdir, files, {"l": ["x"]}, manifests)
    row = snapshots.snapshot_growth(spark, folder).collect()[0]
    assert row.objects == 2
