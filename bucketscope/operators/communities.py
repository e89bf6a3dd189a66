"""Groups of readers that use the same folders, by labels passed between the two."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketscope.session import checkpoint_root

VOTES = 1_000_000  # whole numbers, so that the order of adding up changes no result


def shared_use(uses: DataFrame, most_rounds: int = 20) -> DataFrame:
    """Put every reader and folder of ``uses`` (``reader``, ``folder``, ``reads``; each pair once) into a community.

    Returns ``uses`` with ``reader_community`` and ``folder_community``, each named after one of its readers. Every reader
    starts alone. In each round a folder joins the community that its readers use it most for, then a reader the one
    that most of its use goes to; of equal ones, the first by name. A reader has one vote in all, spread over its folders by reads, so one
    that reads everything says little about any of them, and a folder that everybody reads counts less. No round lowers
    the use inside communities, so this settles, mostly within a few rounds.
    """
    checkpoint_root(uses.sparkSession)
    share = F.col("reads") / F.col("reader_reads")
    votes = uses.join(uses.groupBy("reader").agg(F.sum("reads").alias("reader_reads")), "reader").withColumn("share", share)
    votes = votes.join(votes.groupBy("folder").agg(F.sum("share").alias("popularity")), "folder")
    vote = F.round(VOTES * F.col("share") / F.sqrt(F.round("popularity", 6) + 1e-6)).cast("long")
    votes = votes.select("reader", "folder", "reads", vote.alias("vote")).checkpoint()

    readers = votes.select("reader", F.col("reader").alias("reader_community")).distinct()
    for _ in range(most_rounds):
        folders = _chosen(votes.join(readers, "reader"), "folder", "reader_community", "folder_community")
        joined = _chosen(votes.join(folders, "folder"), "reader", "folder_community", "reader_community").checkpoint()
        moved = joined.join(readers, ["reader", "reader_community"], "left_anti")
        readers, settled = joined, moved.isEmpty()
        if settled:
            break
    folders = _chosen(votes.join(readers, "reader"), "folder", "reader_community", "folder_community")
    return votes.drop("vote").join(readers, "reader").join(folders, "folder")


def _chosen(votes: DataFrame, voter: str, label: str, name: str) -> DataFrame:
    """The ``label`` with the most votes for each ``voter``, the first by name among equal ones."""
    summed = votes.groupBy(voter, label).agg(F.sum("vote").alias("vote"))
    return summed.groupBy(voter).agg(F.min(F.struct(-F.col("vote"), F.col(label).alias("label"))).getField("label").alias(name))
