"""Delivery checks of inventory files: line counts, byte sizes and MD5 digests per file."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DIGEST_SCHEMA = "file_name string, delivered_lines bigint, delivered_size bigint, delivered_md5 string"


def _stream_md5(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Line count, byte length and MD5 of each file's lines, each followed by '\\n'.

    Rows arrive sorted by (file_name, line_no) within the partition, so one running
    digest per file suffices and memory stays bounded by one Arrow batch, however large
    a file is.
    """
    out: dict[str, list] = {"file_name": [], "delivered_lines": [], "delivered_size": [], "delivered_md5": []}
    current, digest, lines, size = None, None, 0, 0

    def close():
        out["file_name"].append(current)
        out["delivered_lines"].append(lines)
        out["delivered_size"].append(size)
        out["delivered_md5"].append(digest.hexdigest())

    for pdf in batches:
        for name, text in zip(pdf["file_name"], pdf["line"]):
            if name != current:
                if current is not None:
                    close()
                current, digest, lines, size = name, hashlib.md5(), 0, 0
            data = text.encode("utf-8", "surrogatepass") + b"\n"
            digest.update(data)
            lines += 1
            size += len(data)
        if len(out["file_name"]) >= 1024:
            yield pd.DataFrame(out)
            out = {k: [] for k in out}
    if current is not None:
        close()
    if out["file_name"]:
        yield pd.DataFrame(out)


def file_digests(lines: DataFrame) -> DataFrame:
    """Per delivered file: line count, byte length and MD5 (lower-case hex), in one pass.

    A digest is inherently sequential, so each file's lines go to one task; they are
    hash-partitioned by file and sorted by line number, then hashed as they stream by.
    """
    ordered = lines.select("file_name", "line_no", "line").repartition("file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    return ordered.select("file_name", "line").mapInPandas(_stream_md5, _DIGEST_SCHEMA)


def delivery_status(listed: DataFrame, delivered: DataFrame) -> DataFrame:
    """Compare listed files (file_name, manifest_key, listed_size, listed_md5) with delivered
    statistics (file_name, delivered_lines, delivered_size, delivered_md5).

    Status, first rule that applies: unlisted, missing, size_mismatch, unchecked,
    checksum_mismatch, ok.
    """
    both = listed.join(delivered, "file_name", "full_outer")
    status = (
        F.when(F.col("manifest_key").isNull(), "unlisted")
        .when(F.col("delivered_lines").isNull() | (F.col("delivered_lines") == 0), "missing")
        .when(F.col("listed_size") != F.col("delivered_size"), "size_mismatch")
        .when(F.col("listed_md5").isNull(), "unchecked")
        .when(F.lower(F.col("listed_md5")) != F.col("delivered_md5"), "checksum_mismatch")
        .otherwise("ok")
    )
    return both.select(
        "file_name",
        "manifest_key",
        "listed_size",
        "listed_md5",
        F.coalesce(F.col("delivered_lines"), F.lit(0)).alias("delivered_lines"),
        F.coalesce(F.col("delivered_size"), F.lit(0)).alias("delivered_size"),
        "delivered_md5",
        status.alias("status"),
    )
