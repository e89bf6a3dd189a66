"""Builders of small input tables for tests: listing CSV lines, log lines and manifests.

All names, keys and values built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

HEADER = "Bucket,Key,VersionId,IsLatest,IsDeleteMarker,Size,LastModifiedDate,StorageClass"
GIB = 2**30
# The instant at which the windows of the test data end.
AS_OF = dt.datetime(2027, 1, 1)


def csv_line(*fields) -> str:
    def q(v):
        return '"' + str(v).replace("\\", "\\\\").replace('"', '\\"') + '"'

    return ",".join(q(v) for v in fields)


def listing(bucket, key, version, latest, marker, size, modified, cls="STANDARD") -> str:
    return csv_line(bucket, key, version, latest, marker, "" if size is None else size, modified, cls)


def log_line(when: str, operation: str, key: str, status="200", bucket="demo", requester="u1", rid="r1", ip="192.0.2.1", sent="512", size="1024", total="9", long_form=True) -> str:
    line = (
        f'own {bucket} [{when}] {ip} {requester} {rid} {operation} {key} "GET /{key} HTTP/1.1" {status} - {sent} {size} '
        f'{total} 8 "-" "cli/1.0 (linux)" -'
    )
    if long_form:
        line += " h1 SigV4 c1 AuthHeader demo.example.com TLSv1.3"
    return line


def write_tables(spark, folder: str, inventory_files: dict[str, list[str]], log_files: dict[str, list[str]], manifests=None) -> str:
    """Write inventory_lines, access_lines (and optionally inventory_manifests) Parquet tables."""
    inv = [(name, i + 1, line) for name, lines in inventory_files.items() for i, line in enumerate(lines)]
    logs = [(name, i + 1, line) for name, lines in log_files.items() for i, line in enumerate(lines)]
    spark.createDataFrame(inv, "file_name string, line_no bigint, line string").write.mode("overwrite").parquet(
        os.path.join(folder, "inventory_lines.parquet")
    )
    spark.createDataFrame(logs, "log_file string, line_no bigint, line string").write.mode("overwrite").parquet(
        os.path.join(folder, "access_lines.parquet")
    )
    if manifests is not None:
        schema = (
            "manifest_key string, source_bucket string, destination_bucket string, manifest_version string, "
            "creation_timestamp timestamp, file_format string, file_schema string, "
            "files array<struct<key: string, size: bigint, md5_checksum: string>>"
        )
        rows = [
            (m["manifest_key"], m["bucket"], "dest", "2016-11-30", dt.datetime(2026, 1, 1), "CSV", "Bucket, Key", m["files"])
            for m in manifests
        ]
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, "inventory_manifests.parquet"))
    return folder
