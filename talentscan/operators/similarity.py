"""Exact nearest neighbours between players without comparing every pair.

1. Players with identical feature vectors form one group. Inside a group
   every distance is 0, so a player's same-group neighbours are the group's
   smallest other ids; only the six smallest ids of each group are kept, by a
   salted top-k, however large the group.
2. Distinct vectors are gathered in cells around some of them, the pivots, and
   each is compared with the others of its cell. A better neighbour can lie in
   another cell only if that cell's bounding box comes as near as the farthest
   neighbour found so far, so only such cells are searched as well. Every search
   returns a vector's few nearest in one cell, never all pairs.
3. Each player merges the nearest same-group and other-group candidates and
   keeps the closest, ties broken by the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentscan.operators import ranking
from talentscan.session import checkpoint_root

#: Distances that a task holds at once.
_AT_ONCE = 500_000
#: More vectors than this are dealt out over several tasks for each cell.
_VISITORS = 200_000
_FOUND = "vid long, u_vid long, u_first long, distance double"


def _slices(rows: int, width: int) -> Iterator[slice]:
    step = max(1, _AT_ONCE // max(width, 1))
    return (slice(start, start + step) for start in range(0, rows, step))


def _length(differences: Iterator[np.ndarray]) -> np.ndarray:
    """Euclidean length, summed in the order of the dimensions, so that a box is never farther than what it holds."""
    total = 0.0
    for difference in differences:
        total = total + difference * difference
    return np.sqrt(total)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _length(a[:, None, i] - b[None, :, i] for i in range(a.shape[1]))


def _nearest_in_cell(dims: Sequence[str], k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Finds the ``k`` nearest vectors of one cell for each searching vector, none farther than its ``far``."""

    def search(seekers: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("first_id")  # of equal distances, argmin takes the first
        ids, firsts, vectors = cell["vid"].to_numpy(), cell["first_id"].to_numpy(), cell[dims].to_numpy()
        found = []
        for part in _slices(len(seekers), len(cell)):
            some = seekers.iloc[part]
            own, far = some["vid"].to_numpy(), some["far"].to_numpy()
            distances = _distances(some[dims].to_numpy(), vectors)
            distances[own[:, None] == ids[None, :]] = np.inf
            rows = np.arange(len(some))
            for _ in range(min(k, len(cell))):
                best = distances.argmin(axis=1)
                distance = distances[rows, best]
                near = np.isfinite(distance) & (distance <= far)
                found.append(pd.DataFrame({"vid": own[near], "u_vid": ids[best[near]], "u_first": firsts[best[near]], "distance": distance[near]}))
                distances[rows, best] = np.inf
        return pd.concat(found) if found else pd.DataFrame({"vid": [], "u_vid": [], "u_first": [], "distance": []})

    return search


def _nearest_vectors(groups: DataFrame, dims: Sequence[str], cell_dims: Sequence[str], k: int, per_cell: int) -> DataFrame:
    """The ``k`` nearest other vectors of each that has at most ``k`` members: (vid, u_vid, distance)."""
    dims, cell_dims = list(dims), list(cell_dims)
    count = groups.count()
    # Vectors in the order of their hashes are as good as drawn at random.
    pivots = groups.orderBy("vid").limit(math.ceil(count / per_cell)).select(*cell_dims).toPandas().to_numpy()

    @F.pandas_udf("int")
    def nearest_pivot(*columns: pd.Series) -> pd.Series:
        vectors = np.column_stack(columns)
        cells = [_distances(vectors[part], pivots).argmin(axis=1) for part in _slices(len(vectors), len(pivots))]
        return pd.Series(np.concatenate(cells) if cells else [], dtype="int32")

    placed = groups.withColumn("cell", nearest_pivot(*cell_dims)).checkpoint()
    bounds = [bound(d).alias(f"{bound.__name__}_{d}") for bound in (F.min, F.max) for d in dims]
    boxes = placed.groupBy("cell").agg(*bounds).toPandas()  # one row for each pivot
    cells, lows, highs = boxes["cell"].to_numpy(), boxes[[f"min_{d}" for d in dims]].to_numpy(), boxes[[f"max_{d}" for d in dims]].to_numpy()

    @F.pandas_udf("array<int>")
    def other_cells(own: pd.Series, far: pd.Series, *columns: pd.Series) -> pd.Series:
        """The other cells whose bounding boxes come as near as ``far``."""
        vectors, near = np.column_stack(columns), []
        for part in _slices(len(vectors), len(cells)):
            some = vectors[part]
            gaps = (np.maximum(np.maximum(lows[None, :, i] - some[:, None, i], some[:, None, i] - highs[None, :, i]), 0.0) for i in range(len(dims)))
            reached = (_length(gaps) <= far.to_numpy()[part, None]) & (own.to_numpy()[part, None] != cells[None, :])
            near += [cells[row] for row in reached]
        return pd.Series(near, dtype=object)

    search = _nearest_in_cell(dims, k)
    seekers = placed.filter(F.col("members") <= k).select("cell", "vid", *dims)
    seekers = seekers.toDF(*seekers.columns)  # columns of its own, which Spark can tell from those of the cells
    everywhere = F.lit(float("inf"))
    at_home = seekers.withColumn("far", everywhere).groupBy("cell").cogroup(placed.groupBy("cell")).applyInPandas(search, _FOUND).checkpoint()
    reach = at_home.groupBy("vid").agg(F.when(F.count(F.lit(1)) >= k, F.max("distance")).alias("far"))
    seekers = seekers.join(reach, "vid", "left").withColumn("far", F.coalesce("far", everywhere))
    tasks = 1 + count // _VISITORS
    visits = seekers.withColumn("cell", F.explode(other_cells("cell", "far", *dims))).withColumn("task", F.pmod("vid", F.lit(tasks)).cast("int"))
    visited = placed.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    away = visits.groupBy("cell", "task").cogroup(visited.groupBy("cell", "task")).applyInPandas(search, _FOUND)
    nearest = Window.partitionBy("vid").orderBy("distance", "u_first")  # at most k rows for each cell searched
    ranked = at_home.unionByName(away).withColumn("place", F.row_number().over(nearest))
    return ranked.filter(F.col("place") <= k).select("vid", "u_vid", "distance")


def nearest_neighbours(
    points: DataFrame,
    dims: Sequence[str],
    cell_dims: Sequence[str],
    k: int = 5,
    id_col: str = "player_id",
    per_cell: int = 1000,
) -> DataFrame:
    """The ``k`` nearest other points of every point: (id, neighbor_rank, neighbor_id, distance).

    Cells of about ``per_cell`` vectors are formed by nearness in ``cell_dims``; they change the work, not the result.
    """
    checkpoint_root(points.sparkSession)
    keyed = points.select(id_col, *dims).withColumn("vid", F.xxhash64(F.struct(*dims)))
    groups = keyed.groupBy("vid", *dims).agg(F.count(F.lit(1)).alias("members"), F.min(id_col).alias("first_id")).checkpoint()
    # The k + 1 smallest ids of each group: enough for any member's same-group neighbours.
    smallest = ranking.top_k_per_group(
        keyed.select("vid", id_col), ["vid"], [F.col(id_col).asc()], k + 1, id_col, "member_rank"
    ).select("vid", F.col(id_col).alias("member_id"), "member_rank")
    members = smallest.filter(F.col("member_rank") <= k).select(F.col("vid").alias("u_vid"), F.col("member_id").alias("neighbor_id"))
    # The k nearest vectors, by distance and smallest id, hold the k nearest points: each brings at least one.
    cross = _nearest_vectors(groups, dims, cell_dims, k, per_cell).join(members, "u_vid")
    closest = Window.partitionBy("vid").orderBy("distance", "neighbor_id")
    cross = cross.withColumn("place", F.row_number().over(closest)).filter(F.col("place") <= k)
    same = (
        keyed.select(id_col, "vid")
        .join(smallest, "vid")
        .filter(F.col("member_id") != F.col(id_col))
        .select(id_col, F.col("member_id").alias("neighbor_id"), F.lit(0.0).alias("distance"))
    )
    other = keyed.select(id_col, "vid").join(cross, "vid").select(id_col, "neighbor_id", "distance")
    # At most 2k candidates per point: a per-point window over a bounded set.
    order = Window.partitionBy(id_col).orderBy(F.col("distance").asc(), F.col("neighbor_id").asc())
    ranked = same.unionByName(other).withColumn("neighbor_rank", F.row_number().over(order))
    return ranked.filter(F.col("neighbor_rank") <= k).select(
        id_col, F.col("neighbor_rank").cast("int"), "neighbor_id", "distance"
    )
