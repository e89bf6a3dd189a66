"""Loading the raw input tables.

The jobs receive three tables, stored as Parquet files named after the table:

* ``inventory_lines``     -- one row per text line of a delivered inventory CSV file.
* ``inventory_manifests`` -- one row per delivered inventory snapshot of one bucket.
* ``access_lines``        -- one row per text line of a delivered access-log file.

In place of the two line tables, the data folder may hold the delivered files themselves, in
``inventory/`` and ``logs/``; every job then reads those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bucketscope.operators.commits import read_table_or_none
from bucketscope.session import configure_session
from bucketscope.sources.delivered_files import inventory_file_lines, log_file_lines

INVENTORY_LINES = "inventory_lines"
INVENTORY_MANIFESTS = "inventory_manifests"
ACCESS_LINES = "access_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; Parquet gives column pruning and filter pushdown for free."""
    configure_session(spark)
    return spark.read.parquet(table_path(data_dir, name))


def inventory_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table_or_none(configure_session(spark), table_path(data_dir, INVENTORY_LINES))
    return inventory_file_lines(spark, f"{data_dir.rstrip('/')}/inventory") if lines is None else lines


def inventory_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, INVENTORY_MANIFESTS)


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table_or_none(configure_session(spark), table_path(data_dir, ACCESS_LINES))
    return log_file_lines(spark, f"{data_dir.rstrip('/')}/logs") if lines is None else lines
