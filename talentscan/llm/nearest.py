"""Nearest neighbours by inner product, with a vantage-point tree per shard of the vectors.

Vectors get one more coordinate that gives them all the same length. Then the
largest inner product is the smallest distance, and the triangle inequality can
rule out whole branches of a tree. Branches are pruned by the current worst
distance times ``reach``: 1 keeps the search exact, less makes it faster and
approximate.

The vectors are grouped around pivots. A query first searches the group of its
nearest pivot, and then only those others that can hold something nearer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentscan.llm.grams import draw_limit
from talentscan.session import checkpoint_root

SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 8_192, 8_192, 512
#: Vectors that others are grouped around, at most; they are sent to every task.
MAX_PIVOTS = 1_024
#: Rounding error that pruning and preselection allow for.
ROUNDING = 1e-9


class VantageTree:
    """Splits points by their distance from a vantage point until LEAF_ROWS are left."""

    def __init__(self, points: np.ndarray, rows: np.ndarray | None = None) -> None:
        self.rows = np.arange(len(points)) if rows is None else rows
        self.vantage = None
        if len(self.rows) > LEAF_ROWS:
            vantage = points[self.rows[len(self.rows) // 2]]
            distances = np.linalg.norm(points[self.rows] - vantage, axis=1)
            radius = np.median(distances)
            inside = distances <= radius
            if inside.all():  # more than half of the points are copies of each other
                inside = distances < radius
            if inside.any():
                self.vantage = vantage
                self.inner, self.outer = (VantageTree(points, self.rows[side]) for side in (inside, ~inside))
                self.inner_reach = distances[inside].max()
                self.outer_from = distances[~inside].min()

    def search(self, queries: np.ndarray, active: np.ndarray, worst: np.ndarray, reach: float, visit) -> None:
        """Calls ``visit(rows, queries)`` for every leaf that may hold a point nearer than ``worst``."""
        if self.vantage is None:
            visit(self.rows, active)
            return
        away = np.linalg.norm(queries[active] - self.vantage, axis=1)
        near_inner = away - self.inner_reach < self.outer_from - away
        for first in (True, False):
            for branch, gap, order in (
                (self.inner, away - self.inner_reach, near_inner),
                (self.outer, self.outer_from - away, ~near_inner),
            ):
                chosen = (order == first) & (gap <= worst[active] * reach + ROUNDING)
                if chosen.any():
                    branch.search(queries, active[chosen], worst, reach, visit)


def nearest_rows(
    queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int, reach: float, known: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its id, and ids and inner products of its ``k`` nearest other points, ties to smaller ids.

    Points below the ``known`` score of a query may be left out.
    """
    lengths = (points**2).sum(axis=1)
    longest = lengths.max()
    raised = np.column_stack([points, np.sqrt(np.maximum(longest - lengths, 0))])
    raised_queries = np.column_stack([queries, np.zeros(len(queries))])
    base = (queries**2).sum(axis=1) + longest
    best = np.repeat(known[:, None], k, axis=1)
    worst = np.sqrt(np.maximum(base - 2 * known, 0))
    kept: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in queries]

    def visit(rows: np.ndarray, active: np.ndarray) -> None:
        for part in np.array_split(active, len(active) // 1024 + 1):
            scores = queries[part] @ points[rows].T
            scores[query_ids[part][:, None] == ids[rows][None, :]] = -np.inf
            pool = np.concatenate([best[part], scores], axis=1)
            best[part] = np.partition(pool, pool.shape[1] - k, axis=1)[:, -k:]
            least = best[part].min(axis=1)
            worst[part] = np.sqrt(np.maximum(base[part] - 2 * least, 0))
            at, found = np.nonzero(scores >= np.maximum(least - ROUNDING, -1e300)[:, None])
            for query, found_rows in zip(part, np.split(found, np.searchsorted(at, np.arange(1, len(part))))):
                if len(found_rows):
                    kept[query].append(rows[found_rows])

    VantageTree(raised).search(raised_queries, np.arange(len(queries)), worst, reach, visit)
    for i, parts in enumerate(kept):
        if parts:
            rows = np.concatenate(parts)
            exact = (points[rows] * queries[i]).sum(axis=1)
            order = np.lexsort((ids[rows], -exact))[:k]
            yield int(query_ids[i]), ids[rows][order], exact[order]


def _distinct(vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The places of the vectors without repeated rows."""
    if len(np.unique(ids)) == len(ids):
        return np.arange(len(ids))
    return np.sort(np.unique(np.column_stack([ids.view(np.float64), vectors]).view(np.int64), axis=0, return_index=True)[1])


class Pivots:
    """Vectors that others are grouped around, each with the number of its group.

    Distances are those between vectors raised to the length ``longest``.
    """

    def __init__(self, vectors: Sequence[Sequence[float]], longest: float) -> None:
        self.longest = longest
        groups = defaultdict(list)
        for cell, vector in enumerate(vectors):
            groups[len(vector)].append((cell, vector))
        self.of_width = {width: tuple(np.array(column) for column in zip(*group)) for width, group in groups.items()}

    def _heights(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))

    def measured(self, vectors: pa.ListArray, raised: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each dimension that has pivots: the rows, the groups, and the distance of each row to each pivot."""
        starts, widths = vectors.offsets.to_numpy()[:-1], np.diff(vectors.offsets.to_numpy())
        for width in np.intersect1d(widths, list(self.of_width)).tolist():
            cells, pivots = self.of_width[width]
            rows = np.flatnonzero(widths == width)
            found = vectors.values.to_numpy(zero_copy_only=False)[starts[rows][:, None] + np.arange(width)]
            inner, lengths = found @ pivots.T, (found**2).sum(axis=1)
            if raised:
                inner, lengths = inner + np.outer(self._heights(found), self._heights(pivots)), np.full(len(rows), self.longest**2)
            yield rows, cells, np.sqrt(np.maximum(lengths[:, None] + self.longest**2 - 2 * inner, 0))


def _placed(pivots: Pivots):
    """Adds the group of each vector, that of its nearest pivot or -1 without one, and its distance from the pivot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, away = np.full(len(batch), -1, np.int32), np.zeros(len(batch))
            for rows, cells, distances in pivots.measured(batch.column("vector"), raised=True):
                nearest = distances.argmin(axis=1)
                cell[rows], away[rows] = cells[nearest], distances[np.arange(len(rows)), nearest]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)], [*batch.schema.names, "cell", "away"])

    return run


def _routed(pivots: Pivots, reaches: np.ndarray, reach: float, first: bool):
    """Adds the groups that each query searches: first that of its nearest pivot, later all others that may hold nearer vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [[-1] if first else [] for _ in range(len(batch))]
            known = batch.column("known").to_numpy()
            lengths = np.array([np.dot(v, v) for v in (np.array(v.as_py()) for v in batch.column("vector"))])
            worst = np.sqrt(np.maximum(lengths + pivots.longest**2 - 2 * known, 0)) * reach + 1e-6 * pivots.longest
            for rows, cells, distances in pivots.measured(batch.column("vector"), raised=False):
                own = np.arange(len(cells)) == distances.argmin(axis=1)[:, None]
                wanted = own if first else ~own & (distances - reaches[cells] <= worst[rows][:, None])
                for row, some in zip(rows.tolist(), wanted):
                    chosen[row] = cells[some].tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    return run


def _searched(k: int, reach: float):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if vectors.num_rows and queries.num_rows:
            width = vectors.column("width")[0].as_py()
            points, asked = (
                np.array(t.column("vector").combine_chunks().flatten(), np.float64).reshape(-1, width) for t in (vectors, queries)
            )
            ids, asked_ids = (t.column("id").to_numpy() for t in (vectors, queries))
            known, kept, kept_asked = queries.column("known").to_numpy(), _distinct(points, ids), _distinct(asked, asked_ids)
            points, ids, asked, asked_ids, known = points[kept], ids[kept], asked[kept_asked], asked_ids[kept_asked], known[kept_asked]
            # So many rows hold k different ids, also if the most repeated ids come first.
            rows = min(len(ids), k * int(np.unique(ids, return_counts=True)[1].max()))
            for query, found, scores in nearest_rows(asked, asked_ids, points, ids, max(k, rows), reach, known):
                out["query_id"].append(np.full(len(found), query))
                out["vec_id"].append(found)
                out["score"].append(scores)
        kinds = (pa.int64(), pa.int64(), pa.float64())
        columns = [pa.array(np.concatenate(v) if v else [], kind) for v, kind in zip(out.values(), kinds)]
        return pa.table(columns, names=list(out))

    return run


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, reach: float = 1.0, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, itself excluded.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to
    the smaller id. Vectors that are null, all zero, or hold a null or
    non-finite component take no part, on either side; nor do rows without an
    id. Vectors meet only queries of their own dimension. Rows that share an id
    count as one, with the best of their scores.

    Vectors are grouped around one pivot for each SHARD_ROWS of them, MAX_PIVOTS
    at most. Groups are dealt into shards of about SHARD_ROWS, and the queries
    that need a group into blocks of about BLOCK_ROWS; each pair of a shard and a
    block is one bounded task, whose tree prunes for the whole block at once.
    Only ``k`` rows a query leave a task.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>").alias("vector")
        rows = rows.select(F.col(id_column).cast("long").alias("id"), vector).filter("id is not null and vector is not null")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.filter(finite & F.exists("vector", lambda x: x != 0)).withColumn("width", F.size("vector"))

    points, asked = usable(vectors), usable(queries).withColumn("known", F.lit(float("-inf")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = points.agg(F.count(F.lit(1)), F.sqrt(F.max(squares))).first()
    wanted = min(MAX_PIVOTS, -(-count // SHARD_ROWS))
    drawn = []
    if wanted > 1:  # copies of one vector share a hash and become one pivot
        some = points.select("vector", F.xxhash64("vector").alias("draw")).filter(F.col("draw") <= draw_limit(4 * wanted / count))
        drawn = [row.vector for row in some.distinct().orderBy("draw").limit(wanted).collect()]
    pivots = Pivots(drawn, longest or 0.0)
    schema = T.StructType([*points.schema, T.StructField("cell", T.IntegerType()), T.StructField("away", T.DoubleType())])
    points = points.mapInArrow(_placed(pivots), schema).checkpoint()
    sizes, reaches = {}, np.zeros(len(drawn))
    for cell, size, away in points.groupBy("cell").agg(F.count(F.lit(1)), F.max("away")).collect():  # one row a pivot
        sizes[cell] = size
        if cell >= 0:
            reaches[cell] = away

    def searched(asked: DataFrame, first: bool) -> DataFrame:
        schema = T.StructType([*asked.schema, T.StructField("cells", T.ArrayType(T.IntegerType()))])
        sent = asked.mapInArrow(_routed(pivots, reaches, reach, first), schema).withColumn("cell", F.explode("cells")).drop("cells")
        needed = sent.groupBy("cell").count().collect()
        plan = [(cell, -(-sizes[cell] // SHARD_ROWS), -(-asking // BLOCK_ROWS)) for cell, asking in needed if cell in sizes]
        plan = F.broadcast(spark.createDataFrame(plan, "cell int, shards int, blocks int"))  # one row a pivot

        def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
            rows = rows.join(plan, "cell").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
            return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("shards", "blocks")

        keys = ["width", "cell", "shard", "block"]
        left, right = dealt(points, "shard", "block").groupBy(*keys), dealt(sent, "block", "shard").groupBy(*keys)
        return left.cogroup(right).applyInArrow(_searched(k, reach), "query_id long, vec_id long, score double")

    def ranked(found: DataFrame) -> DataFrame:
        found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        return found.select("query_id", "rank", "vec_id", "score")

    found = ranked(searched(asked, first=True))
    if len(drawn) > 1:
        found = found.checkpoint()
        least = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
        asked = asked.join(least, "id", "left").withColumn("known", F.coalesce("least", "known")).drop("least")
        found = ranked(found.drop("rank").unionByName(searched(asked, first=False)))
    return found
