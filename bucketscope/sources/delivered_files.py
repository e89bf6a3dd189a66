"""Reading folders of inventory CSV and access log files as the storage service delivers them.

Both give the text lines that the parsers take. Files may be gzip-compressed (by their
``.gz`` ending) and lie in sub-folders; plain ones are split over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each part of a file from where it starts.

    A line takes a byte at least, so numbers grow along the file, and only its first line has number 1.
    """
    last, before = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        files, starts = batch.column("file_name").to_numpy(zero_copy_only=False), batch.column("start").to_numpy()
        changes = np.flatnonzero((files[1:] != files[:-1]) | (starts[1:] != starts[:-1])) + 1
        first = np.concatenate([[0 if (files[0], starts[0]) != last else -before], changes])
        places = np.arange(batch.num_rows) - np.repeat(first, np.diff(np.append(np.maximum(first, 0), batch.num_rows)))
        last, before = (files[-1], starts[-1]), int(places[-1]) + 1
        yield pa.RecordBatch.from_arrays([batch.column("file_name"), pa.array(starts + places + 1), batch.column("line")], ["file_name", "line_no", "line"])


def _object_name(folder: str) -> Column:
    """The path of a file from the parent of ``folder`` on, which is its object's name if folders mirror the bucket."""
    base = folder.rstrip("/").rpartition("/")[2]
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.concat(F.lit(f"{base}/"), F.substring_index(path, f"/{base}/", -1))


def inventory_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every inventory file below ``folder`` (file_name, line_no, line), manifests left out.

    ``line_no`` is 1 for a file's first line and grows along the file, with gaps where the file was split.
    """
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).where(~F.col("_metadata.file_name").startswith("manifest."))
    start = F.col("_metadata.file_block_start").alias("start")
    return lines.select(_object_name(folder).alias("file_name"), start, F.col("value").alias("line")).mapInArrow(_numbered, "file_name string, line_no long, line string")


def log_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the access log files below ``folder`` (log_file, line_no, line); numbers are unique but have gaps."""
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return lines.select(_object_name(folder).alias("log_file"), F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
