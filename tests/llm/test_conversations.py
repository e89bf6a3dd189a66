"""Operators on conversations, each against a plain version. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import pytest

from bucketscope.llm.prefix_tree import median_first, prefix_tree
from bucketscope.llm.structure_repair import best_repair, repaired_digests, repaired_turns, structure_report

SCHEMA = "conv_id long, turn long, role string, text string, length long, key string"


def plain_tree(rows, extra=()):
    """Every beginning of every conversation, kept in dictionaries."""
    turns = {conv_id: [] for conv_id in extra}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv_id: tuple(row[2:] for row in sorted(found)) for conv_id, found in turns.items()}
    nodes, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append(conv_id)
    for path in sorted(nodes, key=len, reverse=True):
        leaves[path] += not children[path]
        if path:
            saved[path] += (len(nodes[path]) - 1) * len(path[-1][1])
            for counter, value in ((children, 1), (leaves, leaves[path]), (saved, saved[path])):
                counter[path[:-1]] += value
    result = set()
    for path, members in nodes.items():
        ends = ",".join(str(conv_id) for conv_id in members if paths[conv_id] == path)
        above = nodes[path[:-1]][0] if path else None
        result.add((members[0], len(path), above, len(members), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return result


@pytest.fixture(scope="module")
def chats():
    """Conversations with common beginnings, copies, nulls, repeated turns and one of 500 turns."""
    rng = random.Random(5)
    rows = []
    for conv_id in range(-3, 120):
        for turn in range(rng.randint(1, 5)):
            role = rng.choice(["user", "assistant", "assistant", None])
            rows.append((conv_id, rng.choice([turn, turn, turn, None]), role, rng.choice(["hi", "é \U0001f600", "", None]), 1, "x"))
    rows += [(conv_id, turn, "user", f"same {turn}", 1, "x") for conv_id in range(200, 300) for turn in range(3)]
    rows += [(999, turn, "user", f"long {turn}", 1, "x") for turn in range(500)]
    return [*rows, *rows[:20], (None, 1, "user", "of no conversation", 1, "x")]


@pytest.mark.parametrize("shard_turns", [1, 40, 200_000])
def test_prefix_tree(spark, chats, shard_turns):
    extra = [5, 1000, 1001]
    turns = spark.createDataFrame(chats, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(conv_id,) for conv_id in extra], "conv_id long")
    got = prefix_tree(turns, ids, shard_turns).collect()
    want = plain_tree(chats, extra)
    assert len(got) == len(want) and {tuple(row) for row in got} == want


def test_prefix_tree_of_nothing(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_median_first():
    order = list(median_first(11))
    assert order[0] == 5 and sorted(order) == list(range(11))


ALLOWED = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
FULL = {"u": "user", "a": "assistant"}


def plain_repair(turns):
    """Cheapest edits by search over whole edit strings, for turns of role, text and fault; with the turns left."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, before, left = heapq.heappop(heap)
        if at == len(turns) and before in ("", "a"):
            return cost, audit, list(left)
        if (at, before) in seen:
            continue
        seen.add((at, before))
        taken = [role for role in "ua" if (before, role) in ALLOWED]
        for role in taken:
            heapq.heappush(heap, (cost + 3, audit + "I", at, role, (*left, (FULL[role], ""))))
        if at == len(turns):
            continue
        role, text, fault = turns[at]
        heapq.heappush(heap, (cost + 4, audit + "D", at + 1, before, left))
        if fault not in ("blank", "duplicate"):
            extra = 3 * (fault == "truncated")
            if (before, role[:1]) in ALLOWED:
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[:1], (*left, (role, text))))
            for other in taken:
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, other, (*left, (FULL[other], text))))


def plain_report(rows):
    """Report and repaired turns of each conversation, one at a time."""
    found = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            role, text = role or "", text or ""
            mark = hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest()
            found[conv_id].append((turn is not None, turn or 0, mark, role, text))
    report, repaired = set(), {}
    for conv_id, turns in found.items():
        turns.sort()
        faulty, seen = [], set()
        for *_, role, text in turns:
            solid = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = "blank" if not solid else "duplicate" if (role, text) in seen else "" if solid[-1] in ".!?" else "truncated"
            seen.add((role, text))
            faulty.append((role, text, fault))
        numbers = {turn for known, turn, *_ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults = Counter(fault for *_, fault in faulty)
        illegal = sum(one[0][:1] + two[0][:1] not in ("su", "ua", "au") for one, two in zip(faulty, faulty[1:]))
        cost, audit, repaired[conv_id] = plain_repair(faulty)
        report.add((conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit))
    return report, repaired


@pytest.fixture(scope="module")
def broken():
    """Conversations of random roles and texts, many without a final mark, blank or repeated, and a long one."""
    rng = random.Random(6)
    rows = []
    for conv_id in [*range(-5, 200), *[500] * 40]:
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None])
            text = rng.choice(["yes.", "no!", f"n {turn}?  ", f"{conv_id} cut", " \n", "", None, "é.", "\u00a0"])
            rows.append((conv_id, rng.choice([turn, turn, 2 * turn, None]), role, text, 1, "x"))
    return [*rows, *rows[:30], (None, 1, "user", "of no conversation", 1, "x")]


def test_structure_repair(spark, broken):
    turns = spark.createDataFrame(broken, SCHEMA).repartition(5)
    want, want_turns = plain_report(broken)
    report = structure_report(turns)
    rows = report.collect()
    assert len(rows) == len(want) and {tuple(row) for row in rows} == want
    repaired = defaultdict(list)
    for row in repaired_turns(turns, report).orderBy("conv_id", "turn").collect():
        repaired[row.conv_id].append((row.role, row.text))
        assert row.turn == len(repaired[row.conv_id])
    assert repaired == {conv_id: left for conv_id, left in want_turns.items() if left}
    digests = {conv_id: hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest() for conv_id, left in want_turns.items()}
    assert dict(map(tuple, repaired_digests(turns, report).collect())) == digests


def test_structure_of_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert structure_report(none).isEmpty()
    ids = spark.createDataFrame([(3,), (3,), (None,)], "conv_id long")
    assert [tuple(row) for row in structure_report(none, ids).collect()] == [(3, 0, 0, 0, 0, 0, 0, "")]
    assert repaired_turns(none, structure_report(none, ids)).isEmpty()


def test_blocks_change_no_repair():
    rng = random.Random(7)
    faults = ["", "truncated", "duplicate", "blank"]
    for length in (0, 1, 63, 64, 65, 200, 333):
        turns = [(rng.choice(["tool", "system", "user", "assistant"]), "", rng.choice(faults[:2] * 3 + faults)) for _ in range(length)]
        letters = bytes(65 + 4 * faults.index(fault) + "tsua".index(role[0]) for role, _, fault in turns)
        assert best_repair(letters) == plain_repair(turns)[:2]
