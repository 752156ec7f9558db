"""Typing raw rows and reducing them to one trustworthy version.

Scrapes repeat rows, correct earlier ones and sometimes hold two conflicting
profiles for one player. These operators type the raw text leniently, keep
the latest version of each appearance and quarantine conflicting profiles.
Both reductions are single aggregations, so copies collapse map-side before
any shuffle even when one key holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscan.functions.parsing import lenient_date, lenient_int, lenient_number

PLAYER_COLUMNS = (
    "player_id",
    "name",
    "date_of_birth",
    "position",
    "sub_position",
    "foot",
    "height_in_cm",
    "contract_expiration_date",
    "market_value_in_eur",
    "highest_market_value_in_eur",
    "current_club_id",
    "current_club_name",
    "country_of_citizenship",
    "image_url",
    "url",
)

APPEARANCE_COLUMNS = (
    "appearance_id",
    "game_id",
    "player_id",
    "player_club_id",
    "date",
    "player_name",
    "competition_id",
    "goals",
    "assists",
    "minutes_played",
    "yellow_cards",
    "red_cards",
    "scraped_at",
)


def typed_players(raw: DataFrame) -> DataFrame:
    """One typed row per raw profile row; bad text becomes NULL, no row is dropped."""
    return raw.select(
        F.col("player_id").try_cast("bigint").alias("player_id"),
        F.col("name"),
        lenient_date("date_of_birth").alias("date_of_birth"),
        F.col("position"),
        F.col("sub_position"),
        F.col("foot"),
        lenient_int("height_in_cm").alias("height_in_cm"),
        lenient_date("contract_expiration_date").alias("contract_expiration_date"),
        lenient_number("market_value_in_eur").alias("market_value_in_eur"),
        lenient_number("highest_market_value_in_eur").alias("highest_market_value_in_eur"),
        F.col("current_club_id").try_cast("bigint").alias("current_club_id"),
        F.col("current_club_name"),
        F.col("country_of_citizenship"),
        F.col("image_url"),
        F.col("url"),
    )


def typed_appearances(raw: DataFrame) -> DataFrame:
    """One typed row per raw appearance row, repeats and corrections kept; bad text becomes NULL."""
    text = {name for name, kind in raw.dtypes if kind == "string"}
    counters = ("goals", "assists", "minutes_played", "yellow_cards", "red_cards")
    return raw.select(
        F.col("appearance_id"),
        F.col("game_id").try_cast("bigint").alias("game_id"),
        F.col("player_id").try_cast("bigint").alias("player_id"),
        F.col("player_club_id").try_cast("bigint").alias("player_club_id"),
        lenient_date("date").alias("date"),
        F.col("player_name"),
        F.col("competition_id"),
        *[(lenient_int(c) if c in text else F.col(c).cast("int")).alias(c) for c in counters],
        F.col("scraped_at").try_cast("timestamp").alias("scraped_at"),
    )


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """The row with the greatest ``version`` for each ``key``.

    Rows equal in key and version must be identical. Implemented as one
    aggregation of ``max(struct(version, ...))``: partial aggregation keeps
    one row per key per input partition before the shuffle, so exact copies
    and stale versions never cross the network in bulk.
    """
    rest = [c for c in df.columns if c not in (key, version)]
    latest = df.groupBy(key).agg(F.max(F.struct(version, *rest)).alias("_v"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in df.columns])


def current_appearances(typed: DataFrame, columns=None) -> DataFrame:
    """One row per appearance_id: its latest scrape, counters unchanged.

    ``columns`` narrows the rows before the reduction (the id and scrape time
    are always kept). Rows equal in id and scrape time are identical, so the
    result is the same, and the scan reads only the columns a job needs.
    """
    if columns is not None:
        keep = ["appearance_id", "scraped_at", *[c for c in columns if c not in ("appearance_id", "scraped_at")]]
        typed = typed.select(*keep)
    return latest_version(typed, "appearance_id", "scraped_at")


def player_profiles(typed: DataFrame) -> DataFrame:
    """Distinct typed profiles, leaving out ids that still have conflicting rows.

    A player id is kept when its smallest and largest full rows are equal,
    which holds exactly when all of its rows are identical (NULLs equal).
    """
    rest = [c for c in typed.columns if c != "player_id"]
    row = F.struct(*rest)
    agg = typed.groupBy("player_id").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.filter(F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        *[F.col("player_id") if c == "player_id" else F.col(f"_lo.{c}").alias(c) for c in typed.columns]
    )


# Reference SQL (DuckDB) for the ingest steps, as common table expressions.
TYPED_PLAYERS_SQL = r"""
typed_players AS (
  SELECT CAST(player_id AS BIGINT) AS player_id, name,
    TRY_CAST(regexp_extract(trim(date_of_birth), '^(\d{4}-\d{1,2}-\d{1,2})(\D|$)', 1) AS DATE) AS date_of_birth,
    position, sub_position, foot,
    CASE WHEN regexp_full_match(trim(height_in_cm), '[+-]?(\d+\.?\d*|\.\d+)')
         THEN TRY_CAST(trunc(TRY_CAST(trim(height_in_cm) AS DOUBLE)) AS INTEGER) END AS height_in_cm,
    TRY_CAST(regexp_extract(trim(contract_expiration_date), '^(\d{4}-\d{1,2}-\d{1,2})(\D|$)', 1) AS DATE)
      AS contract_expiration_date,
    CASE WHEN regexp_full_match(trim(market_value_in_eur), '[+-]?(\d+\.?\d*|\.\d+)')
         THEN TRY_CAST(trim(market_value_in_eur) AS DOUBLE) END AS market_value_in_eur,
    CASE WHEN regexp_full_match(trim(highest_market_value_in_eur), '[+-]?(\d+\.?\d*|\.\d+)')
         THEN TRY_CAST(trim(highest_market_value_in_eur) AS DOUBLE) END AS highest_market_value_in_eur,
    CAST(current_club_id AS BIGINT) AS current_club_id, current_club_name, country_of_citizenship, image_url, url
  FROM players
)"""

PLAYER_PROFILES_SQL = TYPED_PLAYERS_SQL + r""",
distinct_profiles AS (SELECT DISTINCT * FROM typed_players),
player_profiles AS (
  SELECT * FROM distinct_profiles
  WHERE player_id IN (SELECT player_id FROM distinct_profiles GROUP BY player_id HAVING count(*) = 1)
)"""

TYPED_APPEARANCES_SQL = r"""
typed_appearances AS (
  SELECT appearance_id, CAST(game_id AS BIGINT) AS game_id, CAST(player_id AS BIGINT) AS player_id,
    CAST(player_club_id AS BIGINT) AS player_club_id,
    TRY_CAST(regexp_extract(trim(date), '^(\d{4}-\d{1,2}-\d{1,2})(\D|$)', 1) AS DATE) AS date,
    player_name, competition_id,
    CAST(goals AS INTEGER) AS goals, CAST(assists AS INTEGER) AS assists,
    CAST(minutes_played AS INTEGER) AS minutes_played, CAST(yellow_cards AS INTEGER) AS yellow_cards,
    CAST(red_cards AS INTEGER) AS red_cards, CAST(scraped_at AS TIMESTAMP) AS scraped_at
  FROM appearances
)"""

CURRENT_APPEARANCES_SQL = TYPED_APPEARANCES_SQL + r""",
current_appearances AS (
  SELECT * FROM typed_appearances
  QUALIFY row_number() OVER (PARTITION BY appearance_id ORDER BY scraped_at DESC) = 1
)"""

TYPED_PLAYERS_QUERY_SQL = "WITH " + TYPED_PLAYERS_SQL + " SELECT * FROM typed_players"
TYPED_APPEARANCES_QUERY_SQL = "WITH " + TYPED_APPEARANCES_SQL + " SELECT * FROM typed_appearances"
CURRENT_APPEARANCES_QUERY_SQL = "WITH " + CURRENT_APPEARANCES_SQL + " SELECT * FROM current_appearances"
