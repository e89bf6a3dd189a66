"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn. Turns can be
kept, deleted, given another role or inserted. What matters of a turn for this fits in one letter, for its role
and its fault, so a conversation of any length becomes a short string, and equal strings are decided once.

Every way to repair a string has one integer weight: the high digits are its cost, and the digits below spell
its edits, the first edit highest and zeros behind the last. The smallest weight is thus the cheapest repair,
and the first in alphabetical order among equally cheap ones. It is found from the last turn to the first, for each role that
may come before. Long strings are decided in blocks of ``BLOCK`` turns, which keeps the integers small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 64
BLANKS = " \t\n\v\f\r"
KEEP, RENAME, DELETE, INSERT = 0, 3, 4, 3  # costs of the edits
TRUNCATED = 3  # added for a truncated turn that stays
# What may follow the start, a system, a user and an assistant turn, as numbers of these; a conversation may end at the first and last.
FOLLOWING = ({1, 2}, {2}, {3}, {2})
NEXT = (2, 2, 3, 2)  # the role that an inserted or renamed turn takes
ROLES = ("", "system", "user", "assistant")
LETTERS = "0DIKR"  # edits by their digit; digits are in alphabetical order
SOUND, CUT_OFF, REPEATED, BLANK = range(4)
NEVER = 1 << 60  # above any cost
_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


@lru_cache(maxsize=100_000)
def block_repairs(turns: bytes, after: tuple[int, ...], last: bool) -> tuple[tuple[int, str], ...]:
    """Cost and edits of the best repair of a block, for each role before it; ``after`` are the costs of what follows."""
    width = 3 * (3 * len(turns) + 2)  # at most two insertions before each turn and at the end, three bits for each edit
    top, letters = width - 3, (1 << width) - 1

    def edit(letter: str, cost: int, rest: int) -> int:
        return ((rest >> width) + cost << width) | (LETTERS.index(letter) << top) | ((rest & letters) >> 3)

    def with_insertions(weights: list[int]) -> list[int]:
        for _ in range(2):
            weights = [min(weight, edit("I", INSERT, weights[NEXT[role]])) for role, weight in enumerate(weights)]
        return weights

    weights = [cost << width for cost in after]
    if last:
        weights = with_insertions(weights)
    for turn in reversed(turns):
        fault, own = divmod(turn - 65, 4)
        extra = TRUNCATED * (fault == CUT_OFF)
        choices = []
        for role in range(4):
            ways = [edit("D", DELETE, weights[role])]
            if fault < REPEATED:
                ways.append(edit("R", RENAME + extra, weights[NEXT[role]]))
                if own in FOLLOWING[role]:
                    ways.append(edit("K", KEEP + extra, weights[own]))
            choices.append(min(ways))
        weights = with_insertions(choices)
    spelled = str.maketrans("1234", LETTERS[1:], "0")
    return tuple((weight >> width, f"{weight & letters:o}".translate(spelled)) for weight in weights)


def walk(role: int, turns: Iterable[int], edits: str) -> int:
    """The role of the last turn left, if ``edits`` are applied to ``turns`` after a turn of ``role``."""
    turns = iter(turns)
    for letter in edits:
        own = 0 if letter == "I" else (next(turns) - 65) % 4
        if letter != "D":
            role = own if letter == "K" else NEXT[role]
    return role


def best_repair(turns: bytes) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; the alphabetically first edits decide ties."""
    after, blocks = (0, NEVER, NEVER, 0), []
    for start in reversed(range(0, max(len(turns), 1), BLOCK)):
        block = turns[start : start + BLOCK]
        floor = min(after)
        repairs = block_repairs(block, tuple(min(cost - floor, NEVER) for cost in after), not blocks)
        after = tuple(cost + floor for cost, _ in repairs)
        blocks.append((block, [edits for _, edits in repairs]))
    role, audit = 0, []
    for block, edits in reversed(blocks):
        audit.append(edits[role])
        role = walk(role, block, edits[role])
    return after[0], "".join(audit)


def turn_letter(role: Column, trimmed: Column, repeated: Column) -> Column:
    """One letter for a turn's role and first fault, as ``block_repairs`` reads them."""
    fault = F.when(trimmed == "", BLANK).when(repeated, REPEATED).when(F.right(trimmed, F.lit(1)).isin(*".!?"), SOUND).otherwise(CUT_OFF)
    initial = F.substring(role, 1, 1)
    return fault * 4 + F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0) + 65


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the letters of neighbouring turns of a conversation, and count their turn numbers."""
    number = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_numpy()
        numbered = batch.column("turn").is_valid().to_numpy(zero_copy_only=False)
        turns, letters = batch.column("turn").fill_null(0).to_numpy(), batch.column("letter").to_numpy().astype(np.uint8)
        starts = np.append(True, ids[1:] != ids[:-1])
        fresh = numbered & (starts | np.append(True, (turns[1:] != turns[:-1]) | ~numbered[:-1]))
        first = np.flatnonzero(starts)
        ends = np.append(first[1:], len(ids))
        none = np.add.reduceat(fresh.astype(np.int64), first) == 0
        yield pa.RecordBatch.from_pydict(
            {
                "conv_id": ids[first],
                "part": batch.column("part").take(pa.array(first)),
                "number": np.arange(number, number + len(first)),
                "letters": pa.array([letters[start:end].tobytes() for start, end in zip(first, ends)], pa.binary()),
                "n_turns": np.add.reduceat(fresh.astype(np.int64), first),
                "low": pa.array(np.minimum.reduceat(np.where(numbered, turns, np.iinfo(np.int64).max), first), mask=none),
                "high": pa.array(turns[ends - 1], mask=none),
            }
        )
        number += len(first)


def decide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The report rows of conversations whose pieces arrive in order."""

    def report(conv_id: int, letters: list[bytes], low: int | None, high: int | None, n_turns: int) -> dict:
        turns = b"".join(letters)
        faults, roles = np.divmod(np.frombuffer(turns, dtype=np.uint8) - 65, 4)
        blank, duplicate, truncated = (int((faults == fault).sum()) for fault in (BLANK, REPEATED, CUT_OFF))
        legal = int(np.isin(roles[:-1] * 4 + roles[1:], [1 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2]).sum())
        cost, audit = best_repair(turns)
        gaps = 0 if low is None else high - low + 1 - n_turns
        counts = {"blank": blank, "duplicate": duplicate, "truncated": truncated, "illegal": len(turns) - 1 - legal}
        return {"conv_id": conv_id, "gaps": gaps} | counts | {"cost": cost, "audit": audit}

    last = None
    for batch in batches:
        rows = []
        for conv_id, letters, n_turns, low, high in zip(*(column.to_pylist() for column in batch.columns)):
            if last and last[0] == conv_id:
                last[1].append(letters)
                last[4] += n_turns - (low is not None and low == last[3])
                last[2], last[3] = (low if last[2] is None else last[2]), (last[3] if high is None else high)
                continue
            if last:
                rows.append(report(*last))
            last = [conv_id, [letters], low, high, n_turns]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)
    if last:
        yield pa.RecordBatch.from_pylist([report(*last)])


def plain_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` without nulls in the last two, and a digest of both as ``mark``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    mark = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.where("conv_id is not null")
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"), mark.alias("mark"))


def structure_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults of every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and its best repair.

    ``gaps`` counts missing turn numbers. A turn counts for its first fault: ``blank``, ``duplicate`` (role and text
    occurred before) or ``truncated`` (no final mark). ``illegal`` counts neighbours whose roles may not follow each other.
    ``audit`` spells the edits in order: K keeps a turn, R gives it another role, D deletes it, I inserts
    an empty one. Blank and duplicate turns must go.

    Turns are taken in order of ``turn`` (nulls first), then by a digest of role and text. Null roles and texts are empty. Rows without ``conv_id`` are
    left out, other columns ignored. ``conversations`` (``conv_id``) adds those without turns, with nothing to report.
    """
    rows = plain_turns(turns)
    trimmed = F.rtrim(F.col("text"), F.lit(BLANKS))
    rows = rows.select("conv_id", "turn", "mark", "role", F.right(trimmed, F.lit(1)).alias("ending"))
    repeated = F.row_number().over(Window.partitionBy("conv_id", "mark").orderBy(F.col("turn").asc_nulls_first())) > 1
    rows = rows.select("conv_id", "turn", "mark", repeated.alias("repeated"), "role", "ending")
    rows = rows.select("conv_id", "turn", "mark", turn_letter(F.col("role"), F.col("ending"), F.col("repeated")).alias("letter"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "mark"]
    # Ranges of turns, so that a very long conversation is read by many tasks.
    parts = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "letter", F.spark_partition_id().alias("part"))
    joined = parts.mapInArrow(pieces, "conv_id long, part int, number long, letters binary, n_turns long, low long, high long")
    joined = joined.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
    report = joined.select("conv_id", "letters", "n_turns", "low", "high").mapInArrow(decide, _REPORT)
    if conversations is None:
        return report
    ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
    return ids.join(report, "conv_id", "left").fillna(0).fillna("", "audit")


def edited(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, str, str]]:
    """Apply edits to turns: each conversation's ``audit`` comes first. Gives id, place from 1, role and text; place 0 starts a conversation."""
    conv_id, audit, at, place, before = None, "", 0, 0, 0

    def inserted():
        nonlocal at, place, before
        while audit[at : at + 1] == "I":
            at, place, before = at + 1, place + 1, NEXT[before]
            yield conv_id, place, ROLES[before], ""

    for batch in batches:
        for row_id, edits, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            yield from inserted()
            if edits is not None:
                conv_id, audit, at, place, before = row_id, edits, 0, 0, 0
                yield conv_id, 0, "", ""
                continue
            letter, at = audit[at], at + 1
            if letter == "D":
                continue
            before = "-sua".index(role[0]) if letter == "K" else NEXT[before]
            place += 1
            yield conv_id, place, role if letter == "K" else ROLES[before], text
    yield from inserted()


def with_edits(turns: DataFrame, report: DataFrame) -> DataFrame:
    """Each conversation's edits, then its turns in order, for one task to read as a stream."""
    rows = plain_turns(turns).withColumn("audit", F.lit(None).cast("string"))
    columns = ["conv_id", "audit", "role", "text"]
    edits = report.select("conv_id", "audit", *[F.lit(None).cast(kind).alias(name) for name, kind in rows.dtypes if name not in ("conv_id", "audit")])
    order = ["conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "mark"]
    return rows.unionByName(edits).repartition("conv_id").sortWithinPartitions(*order).select(columns)


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The turns left and inserted: ``conv_id``, ``turn`` (numbered from 1), ``role`` and ``text``."""

    def run(batches):
        rows = []
        for row in edited(batches):
            if row[1]:
                rows.append(row)
            if len(rows) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["conv_id", "turn", "role", "text"])
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["conv_id", "turn", "role", "text"])

    return with_edits(turns, report).mapInArrow(run, "conv_id long, turn long, role string, text string")


def repaired_digests(turns: DataFrame, report: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each repaired conversation: its turns as ``role:text``, one a line. Texts are not held."""

    def run(batches):
        rows, digest = [], None
        for conv_id, place, role, text in edited(batches):
            if not place:
                if digest:
                    rows[-1]["repaired_sha256"] = digest.hexdigest()
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows = []
                digest = hashlib.sha256()
                rows.append({"conv_id": conv_id, "repaired_sha256": ""})
                continue
            digest.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
        if rows:
            rows[-1]["repaired_sha256"] = digest.hexdigest()
            yield pa.RecordBatch.from_pylist(rows)

    return with_edits(turns, report).mapInArrow(run, "conv_id long, repaired_sha256 string")
