"""Moves, level shifts, heavy folders and returning readers, each against a plain version."""

import datetime as dt
import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F
from bucketscope.operators.moves import match_moves
from bucketscope.plans import common

from builders import log_line, write_tables


def test_moves_are_paired_one_to_one(spark):
    rng = random.Random(3)
    keys = sorted({"/".join(rng.choices(["a", "b", "c", "d", "é", ""], k=rng.randint(1, 3))) for _ in range(200)})
    time = dt.datetime(2026, 12, 24)
    rows = []
    for key in keys:
        size, change = rng.choice([1, 1, 2, 0, None]), rng.choice(["removed", "added", "modified"])
        rows.append((rng.choice("xxy"), time, key, change, None if change == "added" else size, None if change == "removed" else size))
    pairs, used = [], set()

    def parts(key):
        name = key.rpartition("/")[2]
        return name, key[: len(key) - len(name)]

    for how, part in (("moved", 0), ("renamed", 1)):
        # Code points sort like UTF-8 bytes.
        for old, new in itertools.product(sorted(rows, key=lambda row: row[2]), repeat=2):
            fits = old[0] == new[0] and (old[3], new[3]) == ("removed", "added") and old[4] == new[5] and old[4] and parts(old[2])[part] == parts(new[2])[part]
            if fits and not {(old[0], old[2]), (new[0], new[2])} & used:
                used |= {(old[0], old[2]), (new[0], new[2])}
                pairs.append((old[0], time, old[2], new[2], how, old[4]))
    changes = spark.createDataFrame(rows, "bucket string, snapshot_time timestamp, key string, change string, old_size long, new_size long")
    assert {"moved", "renamed"} == {pair[4] for pair in pairs}
    assert sorted(map(tuple, match_moves(changes).collect())) == sorted(pairs)


def plain_runs(values, shortest, penalty):
    """The best of all ways to cut a short series."""
    count = len(values)
    each = penalty * math.log(count) * sum((one - two) ** 2 for one, two in zip(values, values[1:])) / (count - 1) / 2
    best = None
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, count), size) for size in range(count // shortest)):
        runs = [values[start:end] for start, end in zip((0, *cuts), (*cuts, count))]
        if all(len(run) >= shortest for run in runs):
            cost = sum(sum((value - sum(run) / len(run)) ** 2 for value in run) for run in runs) + each * len(runs)
            best = min(best or (math.inf,), (round(cost, 6), len(runs), [0, *cuts]))
    return best[2]


def test_windows_skip_files_delivered_before_them(spark, workdir):
    """The second file is named as delivered in time, the last as no log file; only the first needs no parsing."""
    line = log_line("20/Dec/2026:00:00:00 +0000", "REST.GET.OBJECT", "a")
    names = ["logs/b/2026-12-18-23-59-59-0123456789ABCDEF", "logs/b/2026-12-19-00-00-00-0123456789ABCDEF", "logs/b/one"]
    write_tables(spark, workdir, {"f": ["header"]}, {name: [line] for name in names})
    kept = common.reads(spark, workdir, since=F.lit(dt.datetime(2026, 12, 20))).select("log_file").collect()
    assert sorted(row.log_file for row in kept) == names[1:]
