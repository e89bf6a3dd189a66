"""Writes that fail, repeat or hold no rows neither lose nor hide stored data. All rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bucketscope.operators import commits
from bucketscope.sources.access_log import parsed_requests

TIME = "2026-01-01T00:00:00.000Z"


def _manifest(bucket: str, time: str, *files: str) -> dict:
    return {"manifest_key": f"inventory/{bucket}/daily-full/{time}/manifest.json", "bucket": bucket, "files": [(f, 1, None) for f in files]}


def test_a_failed_write_is_repeated_and_a_recorded_one_is_not(spark, workdir):
    root = f"{workdir}/table"
    broken = spark.range(100).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("made up"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        commits.commit(broken, root, "1")
    assert commits.committed(spark, root) == {}
    path = commits.commit(spark.range(100), root, "1")
    assert spark.read.parquet(path).count() == 100
    assert commits.commit(spark.range(5), root, "1") == path
    assert spark.read.parquet(path).count() == 100 and list(commits.committed(spark, root)) == ["1"]


def test_log_lines_are_rewritten_once(spark):
    lines = spark.createDataFrame([("f", 1, "x")], "log_file string, line_no long, line string")
    plan = parsed_requests(lines, ("operation", "key"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
