"""Named views over the parsed inputs and the published report, for ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bucketscope.sources import tables
from bucketscope.sources.access_log import parse_access_log
from bucketscope.sources.inventory_csv import read_inventory


def register_sources(spark: SparkSession, data_dir: str, inventory_view: str = "inventory", logs_view: str = "access_log") -> None:
    """Expose the parsed listing rows and log rows as temporary views, without copying.

    The views are lazy: every query over them parses the raw lines again, so they always
    reflect the files as they are now.
    """
    read_inventory(tables.inventory_lines(spark, data_dir)).createOrReplaceTempView(inventory_view)
    parse_access_log(tables.access_lines(spark, data_dir)).createOrReplaceTempView(logs_view)


def publish_report(report: DataFrame, name: str) -> None:
    """Create or replace the named view of a report; it is recomputed on each read."""
    report.createOrReplaceTempView(name)
