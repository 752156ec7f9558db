"""In-game event log: deduplication, card kinds and reconciliation with appearances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentscan.functions.parsing import lenient_date
from talentscan.operators.ingest import CURRENT_APPEARANCES_SQL

EVENT_COLUMNS = (
    "game_event_id",
    "date",
    "game_id",
    "minute",
    "type",
    "club_id",
    "player_id",
    "description",
    "player_in_id",
    "player_assist_id",
)

# Description phrases, checked in this order ignoring case, and the card kind each names.
CARD_PHRASES = (
    ("second yellow", "second_yellow"),
    ("red card", "red"),
    ("yellow card", "yellow"),
)


def card_kind(event_type, description):
    """The card a 'Cards' event describes; NULL for other events or no match."""
    text = F.lower(description)
    kind = None
    for phrase, label in CARD_PHRASES:
        kind = (F.when if kind is None else kind.when)(text.contains(phrase), F.lit(label))
    return F.when(event_type == "Cards", kind)


def typed_events(raw: DataFrame) -> DataFrame:
    """Typed event rows with card kind and whether the minute is known."""
    return raw.select(
        "game_event_id",
        lenient_date("date").alias("date"),
        F.col("game_id").cast("bigint").alias("game_id"),
        F.col("minute").cast("int").alias("minute"),
        "type",
        F.col("club_id").cast("bigint").alias("club_id"),
        F.col("player_id").cast("bigint").alias("player_id"),
        "description",
        F.col("player_in_id").cast("bigint").alias("player_in_id"),
        F.col("player_assist_id").cast("bigint").alias("player_assist_id"),
        card_kind(F.col("type"), F.col("description")).alias("card_kind"),
        (F.col("minute") != -1).alias("minute_known"),
    )


def clean_game_events(raw: DataFrame) -> DataFrame:
    """One typed row per event id; repeated rows of an id are identical copies.

    The deduplication aggregates with a partial step per input partition, so
    a burst of copies of one event collapses before the shuffle.
    """
    return typed_events(raw.dropDuplicates(["game_event_id"]))


def card_events_per_player(events: DataFrame) -> DataFrame:
    """Card events per player by kind, NULL kinds counted apart."""
    cards = events.filter(F.col("type") == "Cards")
    kind = F.col("card_kind")
    return cards.groupBy("player_id").agg(
        F.count_if(kind == "yellow").alias("yellows"),
        F.count_if(kind == "second_yellow").alias("second_yellows"),
        F.count_if(kind == "red").alias("reds"),
        F.count_if(kind.isNull()).alias("unclassified"),
    )


def card_reconciliation(current: DataFrame, events: DataFrame) -> DataFrame:
    """Games where a player's card counters disagree with the logged card events.

    Events are aggregated to (game, player) before the join, so the join is
    between two tables of at most one row per key pair.
    """
    kind = F.col("card_kind")
    logged = events.filter(F.col("type") == "Cards").groupBy("game_id", "player_id").agg(
        F.count_if(kind.isin("yellow", "second_yellow")).alias("event_yellows"),
        F.count_if(kind.isin("red", "second_yellow")).alias("event_reds"),
    )
    apps = current.select(
        "game_id", "player_id", F.col("yellow_cards").alias("app_yellows"), F.col("red_cards").alias("app_reds")
    )
    joined = apps.join(logged, ["game_id", "player_id"], "left").select(
        "game_id",
        "player_id",
        "app_yellows",
        F.coalesce("event_yellows", F.lit(0)).alias("event_yellows"),
        "app_reds",
        F.coalesce("event_reds", F.lit(0)).alias("event_reds"),
    )
    differs = ~F.col("app_yellows").eqNullSafe(F.col("event_yellows")) | ~F.col("app_reds").eqNullSafe(
        F.col("event_reds")
    )
    return joined.filter(differs)


def goal_reconciliation(current: DataFrame, events: DataFrame) -> DataFrame:
    """Games where a player's goal counter disagrees with the logged goals (own goals excluded)."""
    own_goal = F.coalesce(F.lower(F.col("description")).contains("own goal"), F.lit(False))
    logged = (
        events.filter((F.col("type") == "Goals") & ~own_goal)
        .groupBy("game_id", "player_id")
        .agg(F.count(F.lit(1)).alias("event_goals"))
    )
    apps = current.select("game_id", "player_id", F.col("goals").alias("app_goals"))
    joined = apps.join(logged, ["game_id", "player_id"], "left").select(
        "game_id", "player_id", "app_goals", F.coalesce("event_goals", F.lit(0)).alias("event_goals")
    )
    return joined.filter(~F.col("app_goals").eqNullSafe(F.col("event_goals")))


def minute_band(minute):
    """15-minute bands of regular time, stoppage time after 90, unknown below 1."""
    band = F.when(minute < 1, F.lit("unknown"))
    for low in range(1, 90, 15):
        band = band.when(minute <= low + 14, F.lit(f"{low:02d}-{low + 14:02d}"))
    return band.otherwise(F.lit("90+"))


def goals_by_minute_band(events: DataFrame) -> DataFrame:
    """Goal events per minute band and their share of all goals."""
    goals = events.filter(F.col("type") == "Goals")
    per_band = goals.groupBy(minute_band(F.col("minute")).alias("band")).agg(F.count(F.lit(1)).alias("goals"))
    # At most eight bands, so the total is a window over a tiny table.
    total = F.sum("goals").over(Window.partitionBy())
    return per_band.select("band", "goals", (F.col("goals") / total).cast("double").alias("share"))


def substitution_summary(events: DataFrame) -> DataFrame:
    """Times each player was substituted off and on, in one pass over the events."""
    subs = events.filter(F.col("type") == "Substitutions")
    roles = F.array(
        F.struct(F.col("player_id").alias("pid"), F.lit(1).alias("off"), F.lit(0).alias("on")),
        F.struct(F.col("player_in_id").alias("pid"), F.lit(0).alias("off"), F.lit(1).alias("on")),
    )
    long = subs.select(F.explode(roles).alias("r")).filter(F.col("r.pid").isNotNull())
    return long.groupBy(F.col("r.pid").alias("player_id")).agg(
        F.sum("r.off").cast("bigint").alias("subbed_off"), F.sum("r.on").cast("bigint").alias("subbed_on")
    )


def assist_pairs(events: DataFrame) -> DataFrame:
    """Goals per (assisting player, scorer) pair; the pair is ordered."""
    assisted = events.filter((F.col("type") == "Goals") & F.col("player_assist_id").isNotNull())
    return assisted.groupBy(
        F.col("player_assist_id").alias("assist_player_id"), F.col("player_id").alias("scorer_player_id")
    ).agg(F.count(F.lit(1)).alias("goals"))


# Reference SQL (DuckDB) for the event queries.
CLEAN_GAME_EVENTS_SQL = r"""
clean_game_events AS (
  SELECT game_event_id,
    TRY_CAST(regexp_extract(trim(date), '^(\d{4}-\d{1,2}-\d{1,2})(\D|$)', 1) AS DATE) AS date,
    CAST(game_id AS BIGINT) AS game_id, CAST(minute AS INTEGER) AS minute, type, CAST(club_id AS BIGINT) AS club_id,
    CAST(player_id AS BIGINT) AS player_id, description, CAST(player_in_id AS BIGINT) AS player_in_id,
    CAST(player_assist_id AS BIGINT) AS player_assist_id,
    CASE WHEN type = 'Cards' THEN
      CASE WHEN contains(lower(description), 'second yellow') THEN 'second_yellow'
           WHEN contains(lower(description), 'red card') THEN 'red'
           WHEN contains(lower(description), 'yellow card') THEN 'yellow' END END AS card_kind,
    minute <> -1 AS minute_known
  FROM (SELECT * FROM game_events QUALIFY row_number() OVER (PARTITION BY game_event_id) = 1)
)"""

CLEAN_GAME_EVENTS_QUERY_SQL = "WITH " + CLEAN_GAME_EVENTS_SQL + " SELECT * FROM clean_game_events"

CARD_EVENTS_PER_PLAYER_SQL = "WITH " + CLEAN_GAME_EVENTS_SQL + """
SELECT player_id, count(*) FILTER (WHERE card_kind = 'yellow') AS yellows,
  count(*) FILTER (WHERE card_kind = 'second_yellow') AS second_yellows,
  count(*) FILTER (WHERE card_kind = 'red') AS reds,
  count(*) FILTER (WHERE card_kind IS NULL) AS unclassified
FROM clean_game_events WHERE type = 'Cards' GROUP BY player_id"""

CARD_RECONCILIATION_SQL = "WITH " + CLEAN_GAME_EVENTS_SQL + "," + CURRENT_APPEARANCES_SQL + """
, logged AS (
  SELECT game_id, player_id,
    count(*) FILTER (WHERE card_kind IN ('yellow', 'second_yellow')) AS event_yellows,
    count(*) FILTER (WHERE card_kind IN ('red', 'second_yellow')) AS event_reds
  FROM clean_game_events WHERE type = 'Cards' GROUP BY game_id, player_id)
SELECT a.game_id, a.player_id, a.yellow_cards AS app_yellows, coalesce(l.event_yellows, 0) AS event_yellows,
  a.red_cards AS app_reds, coalesce(l.event_reds, 0) AS event_reds
FROM current_appearances a LEFT JOIN logged l ON a.game_id = l.game_id AND a.player_id = l.player_id
WHERE a.yellow_cards IS DISTINCT FROM coalesce(l.event_yellows, 0)
   OR a.red_cards IS DISTINCT FROM coalesce(l.event_reds, 0)"""

GOAL_RECONCILIATION_SQL = "WITH " + CLEAN_GAME_EVENTS_SQL + "," + CURRENT_APPEARANCES_SQL + """
, logged AS (
  SELECT game_id, player_id, count(*) AS event_goals FROM clean_game_events
  WHERE type = 'Goals' AND NOT coalesce(contains(lower(description), 'own goal'), false)
  GROUP BY game_id, player_id)
SELECT a.game_id, a.player_id, a.goals AS app_goals, coalesce(l.event_goals, 0) AS event_goals
FROM current_appearances a LEFT JOIN logged l ON a.game_id = l.game_id AND a.player_id = l.player_id
WHERE a.goals IS DISTINCT FROM coalesce(l.event_goals, 0)"""

GOALS_BY_MINUTE_BAND_SQL = "WITH " + CLEAN_GAME_EVENTS_SQL + """
, banded AS (
  SELECT CASE WHEN minute < 1 THEN 'unknown' WHEN minute <= 15 THEN '01-15' WHEN minute <= 30 THEN '16-30'
    WHEN minute <= 45 THEN '31-45' WHEN minute <= 60 THEN '46-60' WHEN minute <= 75 THEN '61-75'
    WHEN minute <= 90 THEN '76-90' ELSE '90+' END AS band
  FROM clean_game_events WHERE type = 'Goals')
SELECT band, count(*) AS goals, count(*) / sum(count(*)) OVER () AS share FROM banded GROUP BY band"""

SUBSTITUTION_SUMMARY_SQL = "WITH " + CLEAN_GAME_EVENTS_SQL + """
, roles AS (
  SELECT player_id AS pid, 1 AS off, 0 AS "on" FROM clean_game_events WHERE type = 'Substitutions'
  UNION ALL
  SELECT player_in_id, 0, 1 FROM clean_game_events WHERE type = 'Substitutions' AND player_in_id IS NOT NULL)
SELECT pid AS player_id, sum(off) AS subbed_off, sum("on") AS subbed_on FROM roles WHERE pid IS NOT NULL GROUP BY pid"""

ASSIST_PAIRS_SQL = "WITH " + CLEAN_GAME_EVENTS_SQL + """
SELECT player_assist_id AS assist_player_id, player_id AS scorer_player_id, count(*) AS goals
FROM clean_game_events WHERE type = 'Goals' AND player_assist_id IS NOT NULL
GROUP BY player_assist_id, player_id"""
