"""Career history and league summaries over current appearances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentscan.config import DEFAULT, EUROPEAN_COMPETITIONS, STANDARD_RUN_DATE, ScoringConfig
from talentscan.functions import scoring as S
from talentscan.operators.ingest import CURRENT_APPEARANCES_SQL, PLAYER_PROFILES_SQL
from talentscan.operators.scoring import SCORING_SQL


def season_of(date) -> Column:
    """Season starting year: July to June, so 2020-05-01 is season 2019."""
    return F.when(F.month(date) >= 7, F.year(date)).otherwise(F.year(date) - 1)


def season_player_stats(current: DataFrame) -> DataFrame:
    """Games, sums and goals per 90 per player and season."""
    dated = current.filter(F.col("date").isNotNull())
    per_season = dated.groupBy("player_id", season_of(F.col("date")).alias("season")).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("minutes_played").alias("minutes"),
        F.sum("goals").alias("goals"),
        F.sum("assists").alias("assists"),
    )
    return per_season.withColumn("goals_p90", S.per_90(F.col("goals"), F.col("minutes")))


def rolling_form(current: DataFrame, games: int = 5) -> DataFrame:
    """Goals per 90 over each dated game and the player's previous ``games - 1`` games.

    All games of a player, at most some hundreds in a career, are sorted together
    once, so a task holds no more than one copy of its games.
    """
    dated = current.filter(F.col("date").isNotNull())
    frame = Window.partitionBy("player_id").orderBy("date", "appearance_id").rowsBetween(1 - games, 0)
    windowed = dated.select(
        "appearance_id",
        "player_id",
        "date",
        F.count(F.lit(1)).over(frame).cast("int").alias("window_games"),
        F.coalesce(F.sum("minutes_played").over(frame), F.lit(0)).alias("window_minutes"),
        F.coalesce(F.sum("goals").over(frame), F.lit(0)).alias("window_goals"),
    )
    return windowed.select(
        "appearance_id",
        "player_id",
        "date",
        "window_games",
        "window_minutes",
        "window_goals",
        S.per_90(F.col("window_goals"), F.col("window_minutes")).alias("form_p90"),
    )


def inactive_players(current: DataFrame, raw_players: DataFrame, as_of: dt.date | str, days: int = 180) -> DataFrame:
    """Known players whose latest game on or before ``as_of`` is more than ``days`` ago."""
    on = S.as_date(as_of)
    last = (
        current.filter(F.col("date").isNotNull() & (F.col("date") <= on))
        .groupBy("player_id")
        .agg(F.max("date").alias("last_game"))
    )
    known = raw_players.select(F.col("player_id").cast("bigint").alias("player_id"))
    present = last.join(known, "player_id", "left_semi")
    since = S.days_between(F.col("last_game"), on)
    return present.select("player_id", "last_game", since.alias("days_since")).filter(F.col("days_since") > days)


def age_curve(profiles: DataFrame, current: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Attackers' scoring rate by age at the time of each game.

    Appearances are first summed per (player, game date), so the join with
    profiles sees at most one row per player and day.
    """
    attackers = profiles.filter(
        (F.col("position") == config.position) & F.col("date_of_birth").isNotNull()
    ).select("player_id", "date_of_birth")
    per_day = (
        current.filter(F.col("date").isNotNull())
        .groupBy("player_id", "date")
        .agg(
            F.count(F.lit(1)).alias("_games"),
            F.sum("minutes_played").alias("_minutes"),
            F.sum("goals").alias("_goals"),
        )
    )
    aged = per_day.join(attackers, "player_id").withColumn(
        "age_at_game", S.age_at(F.col("date_of_birth"), F.col("date"))
    )
    curve = aged.groupBy("age_at_game").agg(
        F.count_distinct("player_id").alias("players"),
        F.sum("_games").alias("games"),
        F.sum("_minutes").alias("minutes"),
        F.sum("_goals").alias("goals"),
    )
    return curve.withColumn("goals_p90", S.per_90(F.col("goals"), F.col("minutes")))


def competition_summary(current: DataFrame, competitions: DataFrame) -> DataFrame:
    """Volume and scoring per competition code found in the appearances.

    The competitions table is a fixed list of a few dozen codes, so it is
    broadcast to the aggregated rows.
    """
    per_code = current.groupBy("competition_id").agg(
        F.count_distinct("game_id").alias("games"),
        F.count(F.lit(1)).alias("appearances"),
        F.count_distinct("player_id").alias("players"),
        F.sum("minutes_played").alias("minutes"),
        F.sum("goals").alias("goals"),
    )
    names = competitions.select("competition_id", "name", "type")
    return per_code.join(F.broadcast(names), "competition_id", "left").select(
        "competition_id",
        "name",
        "type",
        "games",
        "appearances",
        "players",
        "minutes",
        "goals",
        F.col("competition_id").isin(*EUROPEAN_COMPETITIONS).alias("is_european"),
    )


def competition_group(competition_id, competition_type, codes=EUROPEAN_COMPETITIONS):
    """'european' for the European codes, else league, cup or other by competition type."""
    return (
        F.when(competition_id.isin(*codes), F.lit("european"))
        .when(competition_type == "domestic_league", F.lit("league"))
        .when(competition_type == "domestic_cup", F.lit("cup"))
        .otherwise(F.lit("other"))
    )


def competition_minutes_share(eligible: DataFrame, current: DataFrame, competitions: DataFrame) -> DataFrame:
    """Each eligible player's minutes by competition group, and their share.

    Minutes are summed per (player, competition) before joining, and the
    fixed competitions table is broadcast.
    """
    per_code = current.groupBy("player_id", "competition_id").agg(F.sum("minutes_played").alias("_m"))
    kinds = competitions.select("competition_id", F.col("type").alias("_type"))
    grouped = (
        per_code.join(eligible.select("player_id"), "player_id", "left_semi")
        .join(F.broadcast(kinds), "competition_id", "left")
        .groupBy("player_id", competition_group(F.col("competition_id"), F.col("_type")).alias("competition_group"))
        .agg(F.coalesce(F.sum("_m"), F.lit(0)).alias("minutes"))
    )
    # At most four groups per player: the per-player total is a tiny window.
    total = F.sum("minutes").over(Window.partitionBy("player_id"))
    return grouped.select(
        "player_id", "competition_group", "minutes", F.try_divide(F.col("minutes"), total).alias("minutes_share")
    )


def club_squad_value(profiles: DataFrame, clubs: DataFrame) -> DataFrame:
    """Squad size and known market value per current club.

    The clubs table is a fixed reference list, broadcast to the aggregate.
    """
    per_club = profiles.groupBy("current_club_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.count("market_value_in_eur").alias("valued_players"),
        F.sum("market_value_in_eur").alias("total_value"),
    )
    names = clubs.select(F.col("club_id").alias("current_club_id"), F.col("name").alias("club_name"))
    return per_club.join(F.broadcast(names), "current_club_id", "left").select(
        "current_club_id",
        "club_name",
        "players",
        "valued_players",
        "total_value",
        F.try_divide(F.col("total_value"), F.col("valued_players")).alias("mean_value"),
    )


# Reference SQL (DuckDB).
SEASON_PLAYER_STATS_SQL = "WITH " + CURRENT_APPEARANCES_SQL + """
SELECT player_id, CAST(CASE WHEN month(date) >= 7 THEN year(date) ELSE year(date) - 1 END AS INTEGER) AS season,
  count(*) AS games, sum(minutes_played) AS minutes, sum(goals) AS goals, sum(assists) AS assists,
  sum(goals) / NULLIF(sum(minutes_played), 0) * 90 AS goals_p90
FROM current_appearances WHERE date IS NOT NULL GROUP BY ALL"""

ROLLING_FORM_SQL = "WITH " + CURRENT_APPEARANCES_SQL + """
, w AS (
  SELECT appearance_id, player_id, date,
    CAST(count(*) OVER f AS INTEGER) AS window_games,
    coalesce(sum(minutes_played) OVER f, 0) AS window_minutes,
    coalesce(sum(goals) OVER f, 0) AS window_goals
  FROM current_appearances WHERE date IS NOT NULL
  WINDOW f AS (PARTITION BY player_id ORDER BY date, appearance_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT *, window_goals / NULLIF(window_minutes, 0) * 90 AS form_p90 FROM w"""

INACTIVE_PLAYERS_SQL = "WITH " + CURRENT_APPEARANCES_SQL + f"""
SELECT player_id, max(date) AS last_game, CAST(datediff('day', max(date), DATE '{STANDARD_RUN_DATE}') AS INTEGER)
  AS days_since
FROM current_appearances
WHERE date IS NOT NULL AND date <= DATE '{STANDARD_RUN_DATE}'
  AND player_id IN (SELECT CAST(player_id AS BIGINT) FROM players)
GROUP BY player_id HAVING datediff('day', max(date), DATE '{STANDARD_RUN_DATE}') > 180"""

AGE_CURVE_SQL = "WITH " + CURRENT_APPEARANCES_SQL + "," + PLAYER_PROFILES_SQL + """
SELECT CAST(floor(datediff('day', p.date_of_birth, a.date) / 365.25::DOUBLE) AS BIGINT) AS age_at_game,
  count(DISTINCT a.player_id) AS players, count(*) AS games, sum(a.minutes_played) AS minutes,
  sum(a.goals) AS goals, sum(a.goals) / NULLIF(sum(a.minutes_played), 0) * 90 AS goals_p90
FROM current_appearances a JOIN player_profiles p ON a.player_id = p.player_id
WHERE p.position = 'Attack' AND p.date_of_birth IS NOT NULL AND a.date IS NOT NULL
GROUP BY 1"""

COMPETITION_SUMMARY_SQL = "WITH " + CURRENT_APPEARANCES_SQL + """
SELECT a.competition_id, c.name, c.type, count(DISTINCT a.game_id) AS games, count(*) AS appearances,
  count(DISTINCT a.player_id) AS players, sum(a.minutes_played) AS minutes, sum(a.goals) AS goals,
  a.competition_id IN ('CL', 'CLQ', 'EL', 'ELQ', 'ECLQ', 'USC', 'UCOL') AS is_european
FROM current_appearances a LEFT JOIN competitions c ON a.competition_id = c.competition_id
GROUP BY a.competition_id, c.name, c.type"""

CLUB_SQUAD_VALUE_SQL = "WITH " + PLAYER_PROFILES_SQL + """
SELECT p.current_club_id, c.name AS club_name, count(*) AS players, count(p.market_value_in_eur) AS valued_players,
  sum(p.market_value_in_eur) AS total_value,
  sum(p.market_value_in_eur) / NULLIF(count(p.market_value_in_eur), 0) AS mean_value
FROM player_profiles p LEFT JOIN clubs c ON p.current_club_id = c.club_id
GROUP BY p.current_club_id, c.name"""

COMPETITION_MINUTES_SHARE_SQL = "WITH " + SCORING_SQL + """
, per AS (
  SELECT a.player_id,
    CASE WHEN a.competition_id IN ('CL', 'CLQ', 'EL', 'ELQ', 'ECLQ', 'USC', 'UCOL') THEN 'european'
         WHEN c.type = 'domestic_league' THEN 'league' WHEN c.type = 'domestic_cup' THEN 'cup' ELSE 'other' END
      AS competition_group,
    coalesce(sum(a.minutes_played), 0) AS minutes
  FROM current_appearances a LEFT JOIN competitions c ON a.competition_id = c.competition_id
  WHERE a.player_id IN (SELECT player_id FROM eligible_players)
  GROUP BY ALL)
SELECT player_id, competition_group, minutes,
  minutes / NULLIF(sum(minutes) OVER (PARTITION BY player_id), 0) AS minutes_share
FROM per"""
