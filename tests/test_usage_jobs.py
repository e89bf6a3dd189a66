"""Jobs on delivered files, daily reads and object age, on small made-up listings and logs."""

import datetime as dt
import gzip
import os

import pytest
from bucketscope.plans import report
from bucketscope.sources.delivered_files import inventory_file_lines

from builders import AS_OF, GIB, HEADER, listing, log_line, write_tables


def _lines(spark, rows):
    return spark.createDataFrame([("f", n, line) for n, line in enumerate(rows)], "log_file string, line_no bigint, line string")


def _write_files(folder, files):
    for name, lines in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", newline="") as out:
            out.write("".join(line + "\n" for line in lines))


def test_every_job_reads_delivered_files_in_place(spark, workdir):
    t = "2026-12-01T00:00:00.000Z"
    inventory = {
        "inventory/b+1/data/1.csv": [HEADER, listing("b", "a/x", "v", "true", "false", 900 * GIB, t), listing("b", "a/\u0001y", "v", "true", "false", 5, t)],
        # A blank first line is skipped like any other, and the next line is data.
        "inventory/b+1/data/2.csv": ["", listing("b", "c/d/é", "v", "true", "false", 800 * GIB, t)],
        "inventory/b+1/data/3.csv": [HEADER],
    }
    reads = [log_line(f"{day}/Dec/2026:00:00:00 +0000", "REST.GET.OBJECT", key, rid=f"r{day}") for day, key in ((30, "a/x"), (20, "c/d/é"), (21, "a/x"))]
    logs = {"logs/b/1": reads[:2], "logs/b/2": [*reads[2:], "junk"]}
    as_tables, as_files = os.path.join(workdir, "tables"), os.path.join(workdir, "files")
    write_tables(spark, as_tables, inventory, logs)
    _write_files(as_files, inventory | logs | {"inventory/b+1/manifest.json": ["{}", '"not","listed"']})
    want = report.prefix_cost_report(spark, as_tables, AS_OF)
    got = report.prefix_cost_report(spark, as_files, AS_OF)
    assert got.count() == 3 and got.collect() == want.collect()
    rows = {(row.file_name, row.key) for row in report.read_inventory(spark, as_files).collect()}
    assert rows == {(row.file_name, row.key) for row in report.read_inventory(spark, as_tables).collect()}


def test_lines_of_split_files_are_numbered_along_the_file(spark, workdir):
    lines = [f"{number}" * (number % 7) for number in range(3000)]
    _write_files(workdir, {"inventory/1.csv": lines, "inventory/2.csv": lines[:5]})
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = inventory_file_lines(spark, os.path.join(workdir, "inventory")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    for name, want in (("inventory/1.csv", lines), ("inventory/2.csv", lines[:5])):
        own = sorted((row.line_no, row.line) for row in rows if row.file_name == name)
        assert own[0][0] == 1 and [line for _, line in own] == want and len({number for number, _ in own}) == len(want)
