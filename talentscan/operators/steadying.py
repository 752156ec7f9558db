"""Rates drawn towards the average where a player has few minutes.

A player's true rate is taken to vary around the attackers' mean. How much it
varies is estimated from all of them: by what their goals scatter more than
chance would make them. The fewer minutes a player has, the more the mean counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscan.config import DEFAULT, ScoringConfig
from talentscan.operators.scoring import SCORING_SQL


def steady_rates(profiles: DataFrame, totals: DataFrame, counter: str, name: str, config: ScoringConfig = DEFAULT) -> DataFrame:
    """The steadied rate per 90 minutes of every attacker with minutes and a known ``counter``, as column ``name``."""
    attackers = profiles.filter(F.col("position") == config.position).select("player_id")
    known = totals.filter(f"total_minutes > 0 and {counter} is not null").join(attackers, "player_id", "left_semi")
    known = known.select("player_id", F.col(counter).cast("double").alias("g"), (F.col("total_minutes") / 90).alias("e"))
    count, nineties, gg, ge, ee = known.agg(F.sum("g"), F.sum("e"), F.sum(F.col("g") ** 2), F.sum(F.col("g") * F.col("e")), F.sum(F.col("e") ** 2)).first()
    if not nineties:
        return known.select("player_id", F.lit(None).cast("double").alias(name))
    mean = count / nineties
    spread = max(0.0, (gg - 2 * mean * ge + mean**2 * ee - mean * nineties) / ee)
    steady = (mean**2 + spread * F.col("g")) / (mean + spread * F.col("e")) if mean else F.lit(0.0)
    return known.select("player_id", steady.alias(name))


def steadied_scores(scores: DataFrame, goals: DataFrame, assists: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Scores with steadied goal and assist rates in place of the plain ones; NULL if a rate is missing."""
    joined = scores.join(goals, "player_id", "left").join(assists, "player_id", "left")
    change = F.lit(config.weights.goals_p90) * (F.col("steady_goals_p90") - F.col("goals_p90")) + F.lit(config.weights.assists_p90) * (
        F.col("steady_assists_p90") - F.col("assists_p90")
    )
    return joined.select(
        "player_id", "gem_score", "steady_goals_p90", "steady_assists_p90", (F.col("gem_score") + change).alias("steady_score")
    )


def _steady_sql(counter: str, name: str) -> str:
    return f"""{name}_known AS (
  SELECT t.player_id, t.{counter}::DOUBLE AS g, t.total_minutes / 90 AS e
  FROM player_totals t JOIN player_profiles p ON t.player_id = p.player_id
  WHERE p.position = 'Attack' AND t.total_minutes > 0 AND t.{counter} IS NOT NULL),
{name}_mean AS (SELECT sum(g) / sum(e) AS m FROM {name}_known),
{name}_spread AS (SELECT any_value(m) AS m, greatest(0, (sum((g - m * e) * (g - m * e)) - any_value(m) * sum(e)) / sum(e * e)) AS v FROM {name}_known, {name}_mean),
{name}_rates AS (SELECT player_id, CASE WHEN m = 0 THEN 0 ELSE (m * m + v * g) / (m + v * e) END AS rate FROM {name}_known, {name}_spread)"""


# Reference SQL (DuckDB).
STEADIED_SCORES_SQL = (
    "WITH " + SCORING_SQL + ", " + _steady_sql("total_goals", "goals") + ", " + _steady_sql("total_assists", "assists") + """
SELECT s.player_id, s.gem_score, g.rate AS steady_goals_p90, a.rate AS steady_assists_p90,
  s.gem_score + 5 * (g.rate - s.goals_p90) + 3 * (a.rate - s.assists_p90) AS steady_score
FROM gem_scores s LEFT JOIN goals_rates g ON s.player_id = g.player_id LEFT JOIN assists_rates a ON s.player_id = a.player_id"""
)
