"""Player-grain aggregates over current appearances.

Every rate, count and bonus the scouting rules need comes from one
aggregation of the appearance rows by player. The aggregation combines
partially on each input partition, so a player with a huge number of rows
costs one partial row per partition in the shuffle, not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscan.config import DEFAULT, ScoringConfig
from talentscan.functions.scoring import per_90


def in_competitions(df: DataFrame, codes=None) -> DataFrame:
    """Rows played in the given competitions (the European ones by default), codes matched exactly."""
    return df.filter(F.col("competition_id").isin(*(codes or DEFAULT.european_codes)))


def player_totals(current: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """One row per player with appearances: sums, means, counts and active years.

    Unused outputs are pruned by the optimizer, so callers select what they need.
    """
    return current.groupBy("player_id").agg(
        F.sum("minutes_played").alias("total_minutes"),
        F.count_distinct(F.year("date")).alias("distinct_years"),
        F.count(F.lit(1)).alias("appearances"),
        F.sum("goals").alias("total_goals"),
        F.sum("assists").alias("total_assists"),
        F.avg("yellow_cards").alias("mean_yellows"),
        F.avg("red_cards").alias("mean_reds"),
        F.sum("yellow_cards").alias("total_yellows"),
        F.sum("red_cards").alias("total_reds"),
        F.count_if(F.col("competition_id").isin(*config.european_codes)).alias("european_appearances"),
    )


def with_rates(totals: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Adds the four per-90 rates to player totals.

    Card rates follow ``config.card_rate``: ``"mean"`` divides the mean card
    count per game by career minutes; ``"per90"`` divides total cards.
    """
    minutes = F.col("total_minutes")
    if config.card_rate == "mean":
        yellows, reds = F.col("mean_yellows"), F.col("mean_reds")
    elif config.card_rate == "per90":
        yellows, reds = F.col("total_yellows"), F.col("total_reds")
    else:
        raise ValueError(f"unknown card_rate {config.card_rate!r}")
    return totals.select(
        "*",
        per_90(F.col("total_goals"), minutes).alias("goals_p90"),
        per_90(F.col("total_assists"), minutes).alias("assists_p90"),
        per_90(yellows, minutes).alias("yellows_p90"),
        per_90(reds, minutes).alias("reds_p90"),
    )


def per90_rates(current: DataFrame) -> DataFrame:
    """Goals and assists per 90 minutes for every player with appearances."""
    return with_rates(player_totals(current)).select("player_id", "total_minutes", "goals_p90", "assists_p90")


def card_rates(current: DataFrame, mode: str = "mean") -> DataFrame:
    """Yellow and red card rates per player, by the chosen rule."""
    config = ScoringConfig(card_rate=mode)
    return with_rates(player_totals(current, config), config).select("player_id", "yellows_p90", "reds_p90")


def career_totals(current: DataFrame) -> DataFrame:
    """Career goals, assists, minutes and appearance count per player."""
    return player_totals(current).select(
        "player_id", "total_goals", "total_assists", "total_minutes", "appearances"
    )


def european_appearance_counts(current: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Appearances in the European competitions, zero-minute rows included."""
    return player_totals(current, config).select(
        "player_id", "european_appearances", F.col("appearances").alias("total_appearances")
    )


# Reference SQL (DuckDB): player totals over current appearances.
PLAYER_TOTALS_SQL = r"""
player_totals AS (
  SELECT player_id,
    CAST(sum(minutes_played) AS BIGINT) AS total_minutes,
    CAST(count(DISTINCT year(date)) AS BIGINT) AS distinct_years,
    CAST(count(*) AS BIGINT) AS appearances,
    CAST(sum(goals) AS BIGINT) AS total_goals,
    CAST(sum(assists) AS BIGINT) AS total_assists,
    avg(yellow_cards) AS mean_yellows,
    avg(red_cards) AS mean_reds,
    CAST(sum(yellow_cards) AS BIGINT) AS total_yellows,
    CAST(sum(red_cards) AS BIGINT) AS total_reds,
    CAST(count(*) FILTER (WHERE competition_id IN ('CL', 'CLQ', 'EL', 'ELQ', 'ECLQ', 'USC', 'UCOL')) AS BIGINT)
      AS european_appearances
  FROM current_appearances GROUP BY player_id
)"""

PER90_RATES_SQL = r"""
SELECT player_id, total_minutes,
  total_goals / NULLIF(total_minutes, 0) * 90 AS goals_p90,
  total_assists / NULLIF(total_minutes, 0) * 90 AS assists_p90
FROM player_totals"""

CARD_RATES_SQL = r"""
SELECT player_id,
  mean_yellows / NULLIF(total_minutes, 0) * 90 AS yellows_p90,
  mean_reds / NULLIF(total_minutes, 0) * 90 AS reds_p90
FROM player_totals"""

CARD_RATES_PER90_SQL = r"""
SELECT player_id,
  total_yellows / NULLIF(total_minutes, 0) * 90 AS yellows_p90,
  total_reds / NULLIF(total_minutes, 0) * 90 AS reds_p90
FROM player_totals"""

CAREER_TOTALS_SQL = r"""
SELECT player_id, total_goals, total_assists, total_minutes, appearances FROM player_totals"""

EUROPEAN_APPEARANCE_COUNTS_SQL = r"""
SELECT player_id, european_appearances, appearances AS total_appearances FROM player_totals"""
