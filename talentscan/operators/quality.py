"""Data quality: column profiles, duplicate profiles and orphan appearances."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from talentscan.functions.parsing import lenient_date, lenient_number
from talentscan.operators.ingest import CURRENT_APPEARANCES_SQL

# Columns checked against a lenient parser: (table, column) -> rule.
PARSE_RULES = {
    ("players", "date_of_birth"): "date",
    ("players", "contract_expiration_date"): "date",
    ("appearances", "date"): "date",
    ("player_valuations", "date"): "date",
    ("game_events", "date"): "date",
    ("players", "height_in_cm"): "number",
    ("players", "market_value_in_eur"): "number",
    ("players", "highest_market_value_in_eur"): "number",
}


def _long_values(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivots a table to (table_name, column_name, value as text, is_text)."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                (F.unix_micros(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name))
                .cast("string")
                .alias("value"),
                F.lit(isinstance(f.dataType, StringType)).alias("is_text"),
            )
            for f in df.schema.fields
        ]
    )
    return df.select(F.lit(table_name).alias("table_name"), F.explode(pairs).alias("p")).select(
        "table_name", "p.*"
    )


def data_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null, blank, unparseable and distinct counts for every column of several tables.

    All tables are unpivoted to (table, column, value) rows and counted per
    distinct value in one aggregation: a value repeated in a third of the
    rows collapses to one row in the map-side partial aggregation, and the
    parse rules then run once per distinct value. A second aggregation
    folds the distinct values into one row per (table, column), with zeros
    for the columns of an empty table.
    """
    frames = [_long_values(name, df) for name, df in tables.items()]
    long = frames[0]
    for frame in frames[1:]:
        long = long.unionByName(frame)
    per_value = long.groupBy("table_name", "column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("is_text") & F.col("value").isNotNull() & (F.trim(F.col("value")) == "")
    invalid = F.lit(False)
    for (table, column), rule in PARSE_RULES.items():
        parsed = lenient_date(F.col("value")) if rule == "date" else lenient_number(F.col("value"))
        bad = F.col("value").isNotNull() & ~blank & parsed.isNull()
        invalid = F.when((F.col("table_name") == table) & (F.col("column_name") == column), bad).otherwise(invalid)
    flagged = per_value.select(
        "table_name", "column_name", "value", "n", blank.alias("_blank"), invalid.alias("_invalid")
    )
    counted = flagged.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("_blank"), F.col("n"))), F.lit(0)).alias("blank_count"),
        F.coalesce(F.sum(F.when(F.col("_invalid"), F.col("n"))), F.lit(0)).alias("invalid_count"),
        F.count("value").alias("distinct_count"),
    )
    names = [(name, column) for name, df in tables.items() for column in df.columns]
    listed = long.sparkSession.createDataFrame(names, "table_name string, column_name string")
    return listed.join(counted, ["table_name", "column_name"], "left").na.fill(0)


def duplicate_player_profiles(raw: DataFrame) -> DataFrame:
    """Player ids with more than one profile row, and whether those rows conflict.

    Full rows are counted first (copies collapse map-side), then per id.
    """
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy("player_id").agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.filter(F.col("row_count") > 1).select(
        F.col("player_id").cast("bigint").alias("player_id"),
        "row_count",
        "distinct_rows",
        (F.col("distinct_rows") > 1).alias("conflicting"),
    )


def orphan_appearances(current: DataFrame, raw_players: DataFrame) -> DataFrame:
    """Players who appear in games but have no profile row.

    Appearances are aggregated per player before the anti-join with profile ids.
    """
    per_player = current.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("appearance_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("minutes_played").alias("total_minutes"),
    )
    known = raw_players.select(F.col("player_id").cast("bigint").alias("player_id"))
    return per_player.join(known, "player_id", "left_anti").select(
        "player_id", "appearance_rows", "first_date", "last_date", "total_minutes"
    )


# Reference SQL (DuckDB).
DUPLICATE_PLAYER_PROFILES_SQL = """
SELECT player_id, count(*) AS row_count, count(DISTINCT p) AS distinct_rows, count(DISTINCT p) > 1 AS conflicting
FROM (SELECT player_id, players AS p FROM players) GROUP BY player_id HAVING count(*) > 1"""

ORPHAN_APPEARANCES_SQL = "WITH " + CURRENT_APPEARANCES_SQL + """
SELECT player_id, count(*) AS appearance_rows, min(date) AS first_date, max(date) AS last_date,
  sum(minutes_played) AS total_minutes
FROM current_appearances WHERE player_id NOT IN (SELECT player_id FROM players)
GROUP BY player_id"""


def _profile_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_text in columns:
        rule = PARSE_RULES.get((table, name))
        v = f'"{name}"'
        blank = f"({v} IS NOT NULL AND trim({v}) = '')" if is_text else "false"
        if rule == "date":
            bad = (
                rf"TRY_CAST(regexp_extract(trim({v}), '^(\d{{4}}-\d{{1,2}}-\d{{1,2}})(\D|$)', 1) AS DATE) IS NULL"
            )
        elif rule == "number":
            bad = rf"NOT regexp_full_match(trim({v}), '[+-]?(\d+\.?\d*|\.\d+)')"
        else:
            bad = None
        invalid = f"count(*) FILTER (WHERE {v} IS NOT NULL AND NOT {blank} AND {bad})" if bad else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,"
            f" count(*) - count({v}) AS null_count, count(*) FILTER (WHERE {blank}) AS blank_count,"
            f" {invalid} AS invalid_count, count(DISTINCT {v}) AS distinct_count FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


# Raw column layout of the scraped tables: (name, is text), in table order.
RAW_COLUMNS = {
    "competitions": [("competition_id", True), ("name", True), ("type", True), ("country_name", True),
                     ("confederation", True)],
    "clubs": [("club_id", False), ("name", True), ("domestic_competition_id", True), ("country_name", True),
              ("squad_size", False), ("stadium_seats", False)],
    "players": [("player_id", False), ("name", True), ("first_name", True), ("last_name", True),
                ("date_of_birth", True), ("country_of_citizenship", True), ("position", True),
                ("sub_position", True), ("foot", True), ("height_in_cm", True), ("contract_expiration_date", True),
                ("market_value_in_eur", True), ("highest_market_value_in_eur", True), ("current_club_id", False),
                ("current_club_name", True), ("last_season", False), ("image_url", True), ("url", True)],
    "appearances": [("appearance_id", True), ("game_id", False), ("player_id", False), ("player_club_id", False),
                    ("date", True), ("player_name", True), ("competition_id", True), ("goals", False),
                    ("assists", False), ("minutes_played", False), ("yellow_cards", False), ("red_cards", False),
                    ("scraped_at", False)],
    "player_valuations": [("player_id", False), ("date", True), ("market_value_in_eur", False),
                          ("current_club_id", False), ("player_club_domestic_competition_id", True)],
    "game_events": [("game_event_id", True), ("date", True), ("game_id", False), ("minute", False), ("type", True),
                    ("club_id", False), ("player_id", False), ("description", True), ("player_in_id", False),
                    ("player_assist_id", False)],
}

DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_profile_sql(t, cols) for t, cols in RAW_COLUMNS.items())
