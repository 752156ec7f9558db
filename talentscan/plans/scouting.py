"""Scouting jobs: from the stored raw tables to cohort, scores and report.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame. ``as_of`` is the one run date for age, contract and stamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from talentscan.config import DEFAULT, DOCUMENTED, STANDARD_RUN_DATE, ScoringConfig
from talentscan.operators import ingest, players, scoring
from talentscan.sources.tables import read_table

RunDate = dt.date | str


def load_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed profiles with conflicting ids quarantined."""
    return ingest.player_profiles(ingest.typed_players(read_table(spark, tables_dir, "players")))


# Appearance columns the player aggregates read.
SCORING_COLUMNS = (
    "player_id",
    "date",
    "competition_id",
    "goals",
    "assists",
    "minutes_played",
    "yellow_cards",
    "red_cards",
)


def load_current_appearances(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """The latest version of every scraped appearance, optionally only some columns.

    Name the columns a job needs: the reduction keeps whole rows, so the
    optimizer cannot prune columns through it on its own.
    """
    typed = ingest.typed_appearances(read_table(spark, tables_dir, "appearances"))
    return ingest.current_appearances(typed, columns)


def scored(
    spark: SparkSession,
    tables_dir: str,
    as_of: RunDate = STANDARD_RUN_DATE,
    config: ScoringConfig = DEFAULT,
    current: DataFrame | None = None,
) -> DataFrame:
    """The fused scoring plan for one run date (see ``scoring.scored_players``).

    Pass ``current`` (with at least the scoring columns) when the caller also
    needs the appearance rows, so both share one reduction of the appearances.
    """
    cohort = scoring.cohort_members(load_profiles(spark, tables_dir), as_of, config)
    if current is None:
        current = load_current_appearances(spark, tables_dir, SCORING_COLUMNS)
    return scoring.scored_players(cohort, current, as_of, config)


def typed_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw profiles with lenient types; no row dropped."""
    return ingest.typed_players(read_table(spark, tables_dir, "players"))


def typed_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw appearance rows with a leniently parsed game date; no row dropped."""
    return ingest.typed_appearances(read_table(spark, tables_dir, "appearances"))


def current_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest scrape of every appearance id, every column."""
    return load_current_appearances(spark, tables_dir)


def per90_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals and assists per 90 minutes for every player with appearances."""
    return players.per90_rates(load_current_appearances(spark, tables_dir, SCORING_COLUMNS))


def card_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean-based card rates: mean cards per game over career minutes, times 90."""
    return players.card_rates(load_current_appearances(spark, tables_dir, SCORING_COLUMNS), "mean")


def card_rates_per90(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cards per 90 minutes played."""
    return players.card_rates(load_current_appearances(spark, tables_dir, SCORING_COLUMNS), "per90")


def career_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career goals, assists, minutes and appearance count per player."""
    return players.career_totals(load_current_appearances(spark, tables_dir, SCORING_COLUMNS))


def european_appearance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearances in the European competitions and in total, per player."""
    return players.european_appearance_counts(load_current_appearances(spark, tables_dir, SCORING_COLUMNS))


def cohort_players(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """Attackers aged 16 to 23 on the run date."""
    return scoring.cohort_players(load_profiles(spark, tables_dir), as_of)


def age_bands(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """The cohort split into the youth band and the older band."""
    return scoring.age_bands(cohort_players(spark, tables_dir, as_of))


def playing_time(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """Minutes, active calendar years and minutes per active year of cohort players with games."""
    cohort = cohort_players(spark, tables_dir, as_of)
    return scoring.playing_time(cohort, load_current_appearances(spark, tables_dir, SCORING_COLUMNS))


def eligible_players(
    spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE, min_minutes: float = 450.0
) -> DataFrame:
    """Cohort players averaging at least ``min_minutes`` per active year."""
    cohort = cohort_players(spark, tables_dir, as_of)
    config = ScoringConfig(min_minutes=min_minutes)
    return scoring.eligible_players(cohort, load_current_appearances(spark, tables_dir, SCORING_COLUMNS), config)


def youth_exemption(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """Youth-band cohort players plus older players who pass the minutes rule."""
    cohort = cohort_players(spark, tables_dir, as_of)
    return scoring.youth_exemption(cohort, load_current_appearances(spark, tables_dir, SCORING_COLUMNS))


def profile_bonuses(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """The four 0/1 bonuses of every cohort player."""
    cohort = cohort_players(spark, tables_dir, as_of)
    return scoring.profile_bonuses(cohort, load_current_appearances(spark, tables_dir, SCORING_COLUMNS), as_of)


def feature_table(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """The eight scoring features of every eligible player."""
    return scoring.feature_table(scored(spark, tables_dir, as_of))


def gem_scores(
    spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Features and weighted score of every eligible player, before export cleaning."""
    return scoring.gem_scores(scored(spark, tables_dir, as_of, config))


def gem_scores_documented(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """The score under the documented formula (cards per 90, height above 183 cm)."""
    return scoring.documented_scores(scored(spark, tables_dir, as_of, DOCUMENTED))


def report(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """The cleaned 19-column report for one run date, without writing it."""
    return scoring.scouting_report(scored(spark, tables_dir, as_of), as_of)


def cohort_appearances(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """Every current appearance of a cohort player, with age and game year."""
    cohort = cohort_players(spark, tables_dir, as_of)
    current = load_current_appearances(
        spark, tables_dir, ("player_id", "date", "competition_id", "minutes_played", "goals", "assists")
    )
    return scoring.cohort_appearances(cohort, current)


def match_features(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """Per-game rows of eligible players with their rates and profile attributes."""
    current = load_current_appearances(spark, tables_dir, SCORING_COLUMNS)
    return scoring.match_features(scored(spark, tables_dir, as_of, current=current), current)
