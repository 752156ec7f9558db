"""Event-log jobs: cleaned events, card and goal reconciliation, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentscan.operators import events
from talentscan.plans.scouting import load_current_appearances
from talentscan.sources.tables import read_table


def load_clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated, typed event log."""
    return events.clean_game_events(read_table(spark, tables_dir, "game_events"))


def clean_game_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per event id, with the card kind read from the description."""
    return load_clean_events(spark, tables_dir)


def card_events_per_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow, second-yellow, red and unclassified card events per player."""
    return events.card_events_per_player(load_clean_events(spark, tables_dir))


def card_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games where a player's card counters disagree with the logged card events."""
    current = load_current_appearances(spark, tables_dir, ("game_id", "player_id", "yellow_cards", "red_cards"))
    return events.card_reconciliation(current, load_clean_events(spark, tables_dir))


def goal_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games where a player's goal counter disagrees with the logged goals (own goals excluded)."""
    current = load_current_appearances(spark, tables_dir, ("game_id", "player_id", "goals"))
    return events.goal_reconciliation(current, load_clean_events(spark, tables_dir))


def goals_by_minute_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goal events per 15-minute band, stoppage time and unknown minutes apart."""
    return events.goals_by_minute_band(load_clean_events(spark, tables_dir))


def substitution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each player was substituted off and on."""
    return events.substitution_summary(load_clean_events(spark, tables_dir))


def assist_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals per (assisting player, scorer) pair."""
    return events.assist_pairs(load_clean_events(spark, tables_dir))
