"""Scoring rates corrected for how easily goals come in each competition.

A player's goals depend on the player and on the league. Each player gets a rate
and each competition a factor, such that the expected goals, rate x factor x
games' length, add up to the actual goals for every player and every
competition. Players' rates follow directly from the factors, so only the
factors, one for each competition, are searched for.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscan.config import DEFAULT, ScoringConfig
from talentscan.session import checkpoint_root

#: A made-up player who ties all competitions together: minutes and goals in each of them.
LINK_MINUTES, LINK_GOALS = 900, 10
#: Expected and actual goals of each competition agree within this share.
TOLERANCE = 1e-10
MAX_ROUNDS = 60


def scoring_record(current: DataFrame) -> DataFrame:
    """Goals and played ``nineties`` (minutes / 90) of each player in each competition, from games with known counters."""
    played = current.filter("minutes_played > 0 and goals >= 0 and player_id is not null and competition_id is not null")
    return played.groupBy("player_id", "competition_id").agg(
        F.sum("goals").alias("goals"), (F.sum("minutes_played") / 90).alias("nineties")
    )


def _shared_goals(scorers: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Goals that players are expected to score in one competition, split by how much they play in the others."""
    factor = F.array(*[F.lit(float(f)) for f in factors])
    expected = F.transform("played", lambda x: F.struct(x["at"].alias("at"), (x["nineties"] * F.get(factor, x["at"])).alias("share")))
    weighed = scorers.select("goals", expected.alias("shares")).withColumn(
        "total", F.aggregate("shares", F.lit(0.0), lambda total, x: total + x["share"])
    )
    pairs = F.flatten(F.transform("shares", lambda a: F.transform(
        "shares", lambda b: F.struct(a["at"].alias("a"), b["at"].alias("b"), (F.col("goals") * a["share"] * b["share"] / F.col("total") ** 2).alias("goals"))
    )))
    found = np.zeros((len(factors), len(factors)))
    for a, b, goals in weighed.select(F.explode(pairs).alias("pair")).groupBy("pair.a", "pair.b").agg(F.sum("pair.goals")).collect():
        found[a, b] = goals
    return found


def competition_factors(record: DataFrame) -> DataFrame:
    """How easily goals come in each competition: ``competition_id`` and ``factor``, with a geometric mean of 1.

    Newton's method on the factors' logarithms; each round is one aggregation
    over players with goals, and brings back one number for each pair of
    competitions. A round that makes the fit worse is replaced by plain scaling,
    which always improves it. Competitions are a short, fixed list.
    """
    spark = record.sparkSession
    totals = record.groupBy("competition_id").agg(F.sum("goals").alias("goals"), F.sum("nineties").alias("nineties"))
    totals = totals.orderBy("competition_id").collect()
    if not totals:
        return spark.createDataFrame([], "competition_id string, factor double")
    place = F.create_map(*[F.lit(x) for i, row in enumerate(totals) for x in (row.competition_id, i)])
    actual = np.array([row.goals for row in totals], float) + LINK_GOALS
    link = [(float(LINK_GOALS * len(totals)), [(i, LINK_MINUTES / 90) for i in range(len(totals))])]
    scorers = record.groupBy("player_id").agg(
        F.sum("goals").cast("double").alias("goals"), F.collect_list(F.struct(place[F.col("competition_id")].alias("at"), "nineties")).alias("played")
    )
    checkpoint_root(spark)
    scorers = scorers.filter("goals > 0").select("goals", "played").union(
        spark.createDataFrame(link, "goals double, played array<struct<at:int,nineties:double>>")
    ).checkpoint()

    tried = np.log(actual / (np.array([row.nineties for row in totals]) + LINK_MINUTES / 90))
    best, best_error, scaled = tried, np.inf, tried
    for _ in range(MAX_ROUNDS):
        shared = _shared_goals(scorers, np.exp(tried))
        expected = shared.sum(axis=1)
        error = np.abs(expected / actual - 1).max()
        if error >= best_error:
            tried, best_error = scaled, np.inf
            continue
        best, best_error, scaled = tried, error, tried + np.log(actual / expected)
        if error <= TOLERANCE:
            factors = np.exp(best - best.mean())
            rows = [(row.competition_id, float(factor)) for row, factor in zip(totals, factors)]
            return spark.createDataFrame(rows, "competition_id string, factor double")
        # Scaling all factors alike changes nothing, so that direction is held fixed.
        curvature = np.diag(expected) - shared + actual.mean() / len(actual)
        tried = tried - np.linalg.solve(curvature, expected - actual)
    raise RuntimeError(f"competition factors still differ by {best_error} after {MAX_ROUNDS} rounds")


def adjusted_rates(record: DataFrame, factors: DataFrame) -> DataFrame:
    """Each player's goals per 90 minutes in a competition of factor 1, as ``adjusted_goals_p90``."""
    weighed = record.join(F.broadcast(factors), "competition_id")  # one row for each competition
    rate = F.sum("goals") / F.sum(F.col("factor") * F.col("nineties"))
    return weighed.groupBy("player_id").agg(rate.alias("adjusted_goals_p90"))


def league_adjusted_scores(scores: DataFrame, rates: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Scores with the adjusted goal rate in place of the plain one; NULL without such a rate."""
    change = F.col("adjusted_goals_p90") - F.col("goals_p90")
    return scores.join(rates, "player_id", "left").select(
        "player_id", "goals_p90", "adjusted_goals_p90", "gem_score",
        (F.col("gem_score") + F.lit(config.weights.goals_p90) * change).alias("adjusted_score"),
    )
