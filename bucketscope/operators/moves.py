"""Finding removed and added keys that are one object under another name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bucketscope.functions.columns import SEPARATOR


def match_moves(changes: DataFrame) -> DataFrame:
    """Pair each removed key with at most one added key of the same bucket, snapshot and size (neither null nor 0).

    ``changes`` has the columns of ``snapshot_changes``. Keys with the same name in another folder ('moved') are paired
    first, then the rest with another name in the same folder ('renamed'). Where several keys fit each other, the
    first removed one in order of the key goes with the first added one, the second with the second, and so on.
    """
    name = F.substring_index("key", SEPARATOR, -1)
    folder = F.left("key", F.length("key") - F.length(name))
    size = F.when(F.col("change") == "removed", F.col("old_size")).when(F.col("change") == "added", F.col("new_size"))
    left = changes.select("bucket", "snapshot_time", "key", "change", size.alias("size"), name.alias("name"), folder.alias("folder")).where("size != 0")
    pairs = []
    for how, same in (("moved", "name"), ("renamed", "folder")):
        group = ["bucket", "snapshot_time", "size", same]
        fitting = Window.partitionBy(*group)
        in_order = Window.partitionBy(*group, "change").orderBy("key")
        partners = F.least(F.count_if(F.col("change") == "removed").over(fitting), F.count_if(F.col("change") == "added").over(fitting))
        ranked = left.withColumn("partners", partners).withColumn("place", F.row_number().over(in_order))
        sides = [F.max(F.when(F.col("change") == change, F.col("key"))).alias(column) for change, column in (("removed", "old_key"), ("added", "new_key"))]
        paired = ranked.where("place <= partners").groupBy(*group, "place").agg(*sides)
        pairs.append(paired.select("bucket", "snapshot_time", "old_key", "new_key", F.lit(how).alias("how"), "size"))
        left = ranked.where("place > partners").drop("partners", "place")
    return pairs[0].union(pairs[1])
