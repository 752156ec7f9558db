"""Answers for clubs: who could replace a player for less money, and which clubs bring talent on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentscan.operators.scoring import SCORING_SQL


def cheaper_replacements(scored: DataFrame) -> DataFrame:
    """For each player, the best one of the same sub-position who costs less and scores no worse.

    Players without a score, sub-position or market value take no part. Ties go
    to the lower value, then to the smaller id. Players are first reduced to the
    best one per sub-position and value, so the running maximum over cheaper
    values sees one row per distinct price, not one per player.
    """
    rows = scored.select("player_id", "sub_position", "gem_score", "market_value_in_eur").na.drop()
    prices = ["sub_position", "market_value_in_eur"]
    best = rows.groupBy(*prices).agg(
        F.max(F.struct("gem_score", (-F.col("market_value_in_eur")).alias("low"), (-F.col("player_id")).alias("id"))).alias("best")
    )
    cheaper = Window.partitionBy("sub_position").orderBy("market_value_in_eur").rowsBetween(Window.unboundedPreceding, -1)
    offers = best.select(*prices, F.max("best").over(cheaper).alias("offer"))
    good = F.col("offer.gem_score") >= F.col("gem_score")
    return rows.join(offers, prices).select(
        "player_id",
        "gem_score",
        "market_value_in_eur",
        F.when(good, -F.col("offer.id")).alias("replacement_id"),
        F.when(good, F.col("offer.gem_score")).alias("replacement_score"),
        F.when(good, -F.col("offer.low")).alias("replacement_value"),
    )


def club_pipeline_strength(scored: DataFrame, current: DataFrame, clubs: DataFrame) -> DataFrame:
    """Clubs ranked by the scores of eligible players, each shared out by minutes played for a club.

    Former clubs count like the current one. Clubs whose strengths agree to six
    decimals share a rank.
    """
    scores = scored.select("player_id", "gem_score").na.drop()
    minutes = current.groupBy("player_id", "player_club_id").agg(F.coalesce(F.sum("minutes_played"), F.lit(0)).alias("minutes"))
    career = F.sum("minutes").over(Window.partitionBy("player_id"))  # one row per club of a player
    shares = minutes.join(scores, "player_id").withColumn("share", F.try_divide("minutes", career)).filter("minutes > 0")
    strengths = shares.groupBy(F.col("player_club_id").alias("club_id")).agg(
        F.count(F.lit(1)).alias("players"), F.sum(F.col("gem_score") * F.col("share")).alias("strength")
    )
    named = strengths.join(clubs.select("club_id", F.col("name").alias("club_name")), "club_id", "left")
    # One row per club: the list of clubs does not grow with the games.
    rank = F.rank().over(Window.orderBy(F.round("strength", 6).desc()))
    return named.select("club_id", "club_name", "players", "strength", rank.cast("bigint").alias("club_rank"))


# Reference SQL (DuckDB).
CHEAPER_REPLACEMENTS_SQL = "WITH " + SCORING_SQL + """,
priced AS (
  SELECT g.player_id, g.gem_score, s.sub_position, s.market_value_in_eur
  FROM gem_scores g JOIN scored s ON g.player_id = s.player_id
  WHERE g.gem_score IS NOT NULL AND s.sub_position IS NOT NULL AND s.market_value_in_eur IS NOT NULL
)
SELECT a.player_id, a.gem_score, a.market_value_in_eur, b.player_id AS replacement_id,
  b.gem_score AS replacement_score, b.market_value_in_eur AS replacement_value
FROM priced a LEFT JOIN priced b
  ON a.sub_position = b.sub_position AND b.market_value_in_eur < a.market_value_in_eur AND b.gem_score >= a.gem_score
QUALIFY row_number() OVER (
  PARTITION BY a.player_id ORDER BY b.gem_score DESC, b.market_value_in_eur, b.player_id) = 1"""

CLUB_PIPELINE_STRENGTH_SQL = "WITH " + SCORING_SQL + """,
minutes AS (
  SELECT player_id, player_club_id, sum(minutes_played) AS minutes FROM current_appearances GROUP BY ALL
),
shares AS (
  SELECT *, minutes / sum(minutes) OVER (PARTITION BY player_id) AS share FROM minutes
),
strengths AS (
  SELECT player_club_id AS club_id, count(*) AS players, sum(gem_score * share) AS strength
  FROM shares JOIN gem_scores USING (player_id) WHERE minutes > 0 AND gem_score IS NOT NULL GROUP BY ALL
)
SELECT club_id, name AS club_name, players, strength, rank() OVER (ORDER BY round(strength, 6) DESC) AS club_rank
FROM strengths LEFT JOIN clubs USING (club_id)"""
