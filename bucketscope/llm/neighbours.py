"""Approximate nearest neighbours by inner product, over stable projections in a kd-tree.

Vectors are projected to a few dimensions with random normal weights. For a pair at distance ``d``, the
squared distance of the projections divided by ``d`` squared then follows a chi-square law, whatever the
vectors are. So candidates are verified in order of projected distance, until one that could still improve
the result would have to lie further out than all but ``1 - CERTAINTY`` of that law.

Inner products become distances by giving every vector one more component, which makes all lengths equal.
The upper levels of the tree are fitted to a sample and cut the table into cells; each cell is a tree of its
own in one task. A query first searches its own cell and then those that the stopping test can't exclude.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketscope.llm.tables import map_groups, written
from bucketscope.llm.words import spread

NEIGHBOURS = 20
DIMENSIONS = 10
CERTAINTY = 0.98
SAMPLE_VECTORS = 50_000
CELL_ROWS = 8192
LEAF_ROWS = 256
QUERY_ROWS = 2048


def chi_square_quantile(chance: float, dimensions: int) -> float:
    """The value that a chi-square variable with an even number of dimensions stays below with ``chance``."""
    low, high = 0.0, 100.0 * dimensions
    for _ in range(100):
        middle = (low + high) / 2
        term, above = math.exp(-middle / 2), 0.0
        for number in range(dimensions // 2):
            above += term
            term *= middle / 2 / (number + 1)
        low, high = (middle, high) if 1 - above < chance else (low, middle)
    return high


def split(points: np.ndarray, rows: int) -> list[np.ndarray]:
    """Halve ``points`` at the median of their widest dimension until at most ``rows`` are left in each part."""
    parts, done = [np.arange(len(points))], []
    while parts:
        part = parts.pop()
        if len(part) <= rows:
            done.append(part)
            continue
        own = points[part]
        order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(part) // 2)
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return done


def box_distances(points: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    out = np.zeros((len(points), len(lows)))
    for axis in range(points.shape[1]):
        place = points[:, axis, None]
        out += np.maximum(np.maximum(lows[:, axis] - place, place - highs[:, axis]), 0) ** 2
    return out


class CellTree:
    """The vectors of one cell in leaves of near projections; equal vectors are kept once, with their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, points: np.ndarray):
        order = np.lexsort((ids, *vectors.T[::-1]))
        firsts = np.flatnonzero(np.append(True, (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1)))
        self.ids, self.starts = ids[order], np.append(firsts, len(ids))
        self.vectors, points = vectors[order[firsts]], points[order[firsts]]
        self.leaves = split(points, LEAF_ROWS)
        self.lows = np.stack([points[leaf].min(axis=0) for leaf in self.leaves])
        self.highs = np.stack([points[leaf].max(axis=0) for leaf in self.leaves])

    def candidates(self, leaf: np.ndarray, rows: np.ndarray, ids, vectors, bounds, slack, count: int):
        """Query row, id and product of whatever in a leaf may be among the ``count`` best."""
        products = vectors[rows] @ self.vectors[leaf].T
        least = bounds[rows]
        if len(leaf) > count + 1:  # one more, as a query may find itself
            least = np.maximum(least, np.partition(products, -count - 1, axis=1)[:, -count - 1])
        row, kind = np.nonzero(products >= (least - slack[rows])[:, None])
        row, kind = rows[row], leaf[kind]
        products = np.add.reduce(vectors[row] * self.vectors[kind], axis=1)  # summed alike wherever a row stands
        copies = np.minimum(self.starts[kind + 1] - self.starts[kind], count + 1)
        found = self.ids[spread(self.starts[kind], copies)]
        row, products = np.repeat(row, copies), np.repeat(products, copies)
        other = found != ids[row]
        return row[other], found[other], products[other]

    def search(self, ids, vectors, points, bounds, longest: float, count: int, limit: float):
        """Row, id and product of the ``count`` best of the cell for each query, best first.

        ``bounds`` are the lowest products of interest. ``longest`` is the largest squared length in the table.
        """
        lengths = np.add.reduce(vectors**2, axis=1)
        slack = 1e-12 * np.sqrt(lengths * longest)
        distances = box_distances(points, self.lows, self.highs)
        ranks = np.argsort(np.argsort(distances, axis=1), axis=1)
        best = [np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)]
        start, width = 0, 1
        while start < len(self.leaves):
            reach = limit * np.maximum(lengths + longest - 2 * (bounds - slack), 0)
            near = (ranks >= start) & (ranks < start + width) & (distances <= reach[:, None])
            if not near.any() and (distances > reach[:, None])[ranks >= start].all():
                break
            found = [best]
            for leaf in np.flatnonzero(near.any(axis=0)).tolist():
                found.append(self.candidates(self.leaves[leaf], np.flatnonzero(near[:, leaf]), ids, vectors, bounds, slack, count))
            row, other, product = (np.concatenate(column) for column in zip(*found))
            order = np.lexsort((other, -product, row))
            row, other, product = row[order], other[order], product[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            last = rank == count - 1
            bounds = bounds.copy()
            bounds[row[last]] = np.maximum(bounds[row[last]], product[last])
            best = [column[rank < count] for column in (row, other, product)]
            start, width = start + width, width * 2
        return best


class Cells:
    """The upper levels of the tree: planes that cut the projected space into ``2 ** depth`` cells."""

    def __init__(self, sample: np.ndarray, depth: int):
        dimensions = sample.shape[1]
        self.depth, self.axes, self.values = depth, np.zeros(1 << depth, dtype=np.int64), np.zeros(1 << depth)
        self.lows, self.highs = np.full((1, dimensions), -np.inf), np.full((1, dimensions), np.inf)
        parts = [sample]
        for level in range(depth):
            lows, highs = np.repeat(self.lows, 2, axis=0), np.repeat(self.highs, 2, axis=0)
            halves = []
            for number, part in enumerate(parts):
                axis = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
                value = float(np.median(part[:, axis])) if len(part) else 0.0
                self.axes[(1 << level) + number], self.values[(1 << level) + number] = axis, value
                highs[2 * number, axis] = lows[2 * number + 1, axis] = value
                halves += [part[part[:, axis] <= value], part[part[:, axis] > value]]
            parts, self.lows, self.highs = halves, lows, highs

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axes[node]] > self.values[node])
        return node - (1 << self.depth)


def usable(vectors: DataFrame, length: int) -> DataFrame:
    """Vectors of the given length, in double precision, that are finite and not zero; one for each ``vec_id``."""
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where((F.size("vector") == length) & finite & F.exists("vector", lambda x: x != 0))
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")).where("vec_id is not null")


def query_groups(wanted: DataFrame) -> DataFrame:
    """In how many ``groups`` the queries that reach each cell are dealt; the cell is copied once for each."""
    return wanted.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_ROWS / 16).cast("int").alias("groups"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, certainty: float = CERTAINTY) -> DataFrame:
    """The ``count`` vectors with the largest inner product with each query, other than itself.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id. Vectors that are null, zero, not finite or not as long as most
    are left out of both tables. Of rows with one ``vec_id``, the vector that sorts first counts, so a table loaded
    twice gives the same result. Other columns are ignored. A neighbour is missed with a chance of at most ``1 - certainty``.
    """
    spark = vectors.sparkSession
    lengths = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    length = usual.length if usual else 1
    vectors, queries = usable(vectors, length), usable(queries, length)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, longest = vectors.agg(F.count("*"), F.max(square)).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not rows:
        return spark.createDataFrame([], schema)
    weights = np.random.default_rng(0).standard_normal((length + 1, DIMENSIONS))
    limit = chi_square_quantile(certainty, DIMENSIONS)

    def project(values: np.ndarray, level: bool) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest - (values**2).sum(axis=1), 0)) if level else np.zeros(len(values))
        return np.column_stack([values, rest]) @ weights

    def matrix(column, width: int) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(-1, width)

    share = SAMPLE_VECTORS / rows
    sample = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit("cells")), F.lit(1 << 20)) < share * (1 << 20)).select("vector").toArrow()
    sample = sample["vector"].combine_chunks().flatten().to_numpy().reshape(-1, length)
    depth = max(0, min(math.ceil(math.log2(rows / CELL_ROWS)), int(math.log2(max(len(sample), 1) / 16)) if len(sample) > 16 else 0))
    cells = Cells(project(sample, True), depth)

    def place(level: bool):
        def run(batches):
            for batch in batches:
                if batch.num_rows:
                    values = batch.column("vector").flatten().to_numpy().reshape(-1, length)
                    points = project(values, level)
                    columns = {"id": batch.column("vec_id"), "vector": [x.tobytes() for x in values], "point": [x.tobytes() for x in points]}
                    yield pa.RecordBatch.from_pydict(columns | {"cell": cells.of(points)})

        return run

    placed = "id long, vector binary, point binary, cell long"
    table = written(vectors.mapInArrow(place(True), placed), "vectors")
    asked = written(queries.mapInArrow(place(False), placed), "queries")
    parts = table.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL_ROWS)).cast("int").alias("parts"))
    parts = written(parts, "cells")

    def search(unit):
        bound = unit["bound"].to_numpy()
        known, wanted = unit.filter(pa.array(np.isnan(bound))), unit.filter(pa.array(~np.isnan(bound)))
        if not known.num_rows or not wanted.num_rows:
            return None
        tree = CellTree(known["id"].to_numpy(), matrix(known["vector"], length), matrix(known["point"], DIMENSIONS))
        found = []
        for start in range(0, wanted.num_rows, QUERY_ROWS):
            some = wanted.slice(start, QUERY_ROWS)
            ids, bounds = some["id"].to_numpy(), some["bound"].to_numpy()
            row, other, product = tree.search(
                ids, matrix(some["vector"], length), matrix(some["point"], DIMENSIONS), bounds, longest, count, limit
            )
            found.append(pa.table({"query_id": ids[row], "vec_id": other, "score": product}))
        return pa.concat_tables(found)

    def searched(wanted: DataFrame) -> DataFrame:
        shares = parts.join(query_groups(wanted), "cell")
        dealt = table.join(shares, "cell").withColumn("part", F.pmod(F.hash("id"), F.col("parts")))
        dealt = dealt.withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).withColumn("bound", F.lit(None).cast("double"))
        wanted = wanted.join(shares, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        wanted = wanted.withColumn("group", F.pmod(F.hash("id"), F.col("groups"))).select(dealt.columns)
        found = map_groups(dealt.union(wanted), ["cell", "part", "group"], search, "query_id long, vec_id long, score double")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= count)

    near = written(searched(asked.withColumn("bound", F.lit(float("-inf")))), "near")
    bounds = near.where(F.col("rank") == count).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))

    def visit(batches):
        for batch in batches:
            if batch.num_rows:
                values, points = matrix(batch.column("vector"), length), matrix(batch.column("point"), DIMENSIONS)
                bound = batch.column("bound").to_numpy()
                reach = limit * np.maximum((values**2).sum(axis=1) + longest * (1 + 1e-9) - 2 * bound, 0)
                close = box_distances(points, cells.lows, cells.highs) <= reach[:, None]
                close[np.arange(len(values)), batch.column("cell").to_numpy()] = False
                row, cell = np.nonzero(close)
                kept = batch.select(["id", "vector", "point"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(cell), pa.array(bound[row])], [*kept.schema.names, "cell", "bound"])

    rest = asked.join(bounds, "id", "left").fillna(float("-inf"), ["bound"]).mapInArrow(visit, placed + ", bound double")
    every = near.drop("rank").union(searched(rest).drop("rank"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
