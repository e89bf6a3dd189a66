"""Mixing sources to target weights by temperature, with DataFrame operations only.

A source's weight is its share of all tokens raised to an exponent and normalised: 1 keeps the natural mix,
0 treats all sources alike. The exponent is the smallest at which no source is repeated more often than
allowed, or the one at which the weights have a given entropy. Weights become rows by permuting each source
block by block: whole passes over a source, then as many documents of one more pass as its budget has tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketscope.llm.tables import read_documents, written

MAX_REPEATS = 2.0
BLOCKS = 4096
_GRID, _PASSES = 16, 6


def word_count(text: Column) -> Column:
    """The number of words between blanks, the measure of size unless a token count is given; null has none."""
    words = F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"\S++\s*+", "w"))
    return words.cast("long")


def mixing_exponent(sources: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> float:
    """Find the exponent for ``sources`` (``source``, ``tokens``) between 0 and 1.

    Each pass tries evenly spaced exponents at once and narrows the bracket to the two between which the
    target is met. Repeats are relative to the least repeated source, which is passed over once.
    """
    total = sources.agg(F.sum("tokens")).first()[0]
    logs = written(sources.where("tokens > 0").select(F.log(F.col("tokens") / F.lit(total)).alias("share")), "shares")
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        step = (high - low) / _GRID
        tries = F.array(*[F.lit(low + step * number) for number in range(_GRID + 1)])
        tried = logs.withColumn("exponent", F.explode(tries)).withColumn("scaled", F.col("exponent") * F.col("share"))
        weight, repeats = F.exp("scaled"), F.col("scaled") - F.col("share")
        tried = tried.groupBy("exponent").agg(
            (F.log(F.sum(weight)) - F.sum(weight * F.col("scaled")) / F.sum(weight)).alias("entropy"),
            F.exp(F.max(repeats) - F.min(repeats)).alias("repeats"),
        )
        # both measures fall as the exponent rises
        wanted = F.col("repeats") <= max_repeats + 1e-9 if entropy is None else F.col("entropy") <= entropy + 1e-12
        first = tried.where(wanted).agg(F.min("exponent")).first()[0]
        if first is None or first <= low:
            return high if first is None else low
        low, high = first - step, first
    return high


def mix_sources(
    docs: DataFrame, tokens: Column | None = None, max_repeats: float = MAX_REPEATS, entropy: float | None = None, seed: int = 0
) -> DataFrame:
    """``docs`` with as many copies of each row as its source's weight asks for.

    Adds ``mix_pass``, the pass over its source that a copy belongs to, from 0, and ``mix_key``, by which
    sorting interleaves all sources at random. Every document occurs at least once: the budget is the
    smallest at which the least repeated source is passed over in full. Rows without a source are a source
    of their own. Rows without text have no tokens and take up no budget. A repeated row counts as a document of
    its own, and all its repeats get equally many copies. ``docs`` needs ``doc_id``,
    ``text`` and ``source``; columns that already have one of the added names are replaced.
    """
    docs = docs.drop("mix_pass", "mix_key")
    place = F.xxhash64("doc_id", F.lit(seed))
    block = F.shiftrightunsigned(place, 64 - (BLOCKS - 1).bit_length())
    size = word_count(F.col("text")) if tokens is None else tokens
    sizes = written(docs.select("source", place.alias("place"), block.alias("block"), size.alias("tokens")), "sizes")
    blocks = written(sizes.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    exponent, largest = mixing_exponent(sources, max_repeats, entropy), sources.agg(F.max("tokens")).first()[0]
    repeats = F.pow(F.col("tokens") / F.lit(largest), F.lit(exponent - 1)) + 1e-9
    budgets = sources.select(
        F.col("source").alias("of"), F.floor(repeats).alias("passes"), (repeats % 1 * F.col("tokens")).alias("budget")
    )

    same = F.col("source").eqNullSafe(F.col("of"))
    through = F.sum("tokens").over(Window.partitionBy("source").orderBy("block"))  # at most BLOCKS rows a source
    over = blocks.withColumn("through", through).join(budgets, same).where("through > budget")
    last = over.groupBy("of", "passes").agg(
        F.min("block").alias("last"),
        F.min_by(F.col("budget") - F.col("through") + F.col("tokens"), "block").alias("left"),
    )
    within = sizes.join(last, same & (F.col("block") == F.col("last")))
    used = F.sum("tokens").over(Window.partitionBy("source").orderBy("place"))  # one block of each source
    ends = within.withColumn("used", used).where("used > left").groupBy("of", "passes").agg(F.min("place").alias("end"))
    plan = written(ends.withColumn("last", F.shiftrightunsigned("end", 64 - (BLOCKS - 1).bit_length())), "mix")

    early = (block < F.col("plan.last")) | ((block == F.col("plan.last")) & (place < F.col("plan.end")))
    copies = F.coalesce(F.col("plan.passes") + early.cast("int"), F.lit(1)).cast("int")
    mixed = docs.alias("docs").join(plan.alias("plan"), F.col("docs.source").eqNullSafe(F.col("plan.of")), "left")
    mixed = mixed.select("docs.*", F.explode(F.sequence(F.lit(0), copies - 1)).alias("mix_pass"))
    return mixed.withColumn("mix_key", F.xxhash64("doc_id", "mix_pass", F.lit(seed)))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents to train on, without their texts: every copy with its source, pass and place in the mix."""
    return mix_sources(read_documents(spark, data_dir)).select("doc_id", "source", "mix_pass", "mix_key")
