"""Models: clusters checked by brute force, the value model by held-out accuracy."""

import math

import numpy as np
import pandas as pd


def test_neighbours_with_duplicates_and_outliers(spark):
    from talentscan.operators.similarity import nearest_neighbours

    rng = np.random.default_rng(5)
    rows = []
    for pid in range(300):
        if pid < 120:
            a, b, c = 0.0, 0.0, 0.0  # a large group of identical points
        elif pid < 125:
            a, b, c = 40.0 + pid, -30.0, 2.0  # far outliers
        else:
            a, b, c = (float(v) for v in rng.normal(0, 1, 3))
        rows.append((pid, a, b, c))
    df = spark.createDataFrame(rows, "player_id long, a double, b double, c double")
    got = {(r.player_id, r.neighbor_rank): (r.neighbor_id, r.distance) for r in nearest_neighbours(
        df, ["a", "b", "c"], ["a", "b"], 5).collect()}
    pts = np.array([[r[1], r[2], r[3]] for r in rows])
    for i in range(len(rows)):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(axis=1))
        order = sorted((d[j], j) for j in range(len(rows)) if j != i)[:5]
        for rank, (dist, j) in enumerate(order, start=1):
            nid, gd = got[(i, rank)]
            assert math.isclose(gd, dist, abs_tol=1e-9)
            assert nid == j or math.isclose(d[nid], dist, abs_tol=1e-12)


def test_neighbours_are_found_across_cells_from_few_comparisons(spark):
    from talentscan.operators import similarity

    points = np.random.default_rng(8).normal(0, 1, (1500, 4)).round(1)  # rounded, so that many distances are equal
    names = ["a", "b", "c", "d"]
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "player_id long, a double, b double, c double, d double")
    found = similarity.nearest_neighbours(df, names, names, 5, per_cell=40)
    got = {(r.player_id, r.neighbor_rank): r.neighbor_id for r in found.collect()}
    for i, p in enumerate(points):
        total = 0.0
        for d in range(4):
            total = total + (points[:, d] - p[d]) ** 2
        order = [j for j in np.lexsort((np.arange(len(points)), np.sqrt(total))) if j != i][:5]
        assert [got[i, rank] for rank in range(1, 6)] == order
    # Rows that pass between the steps stay few: a search returns the nearest of a cell, not its pairs.
    cell = pd.DataFrame(points, columns=names).assign(vid=range(1500), first_id=range(1500))
    assert len(similarity._nearest_in_cell(names, 5)(cell.assign(far=np.inf), cell)) == 5 * 1500
