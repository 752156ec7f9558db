"""Recruitment jobs: whom to sign instead, how far to trust a score, and what to expect of a career."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentscan.config import STANDARD_RUN_DATE
from talentscan.operators import careers, identities, network, players, recruitment, scoring, steadying, tradeoffs
from talentscan.plans.events import assist_pairs
from talentscan.plans.scouting import SCORING_COLUMNS, RunDate, load_current_appearances, load_profiles, scored
from talentscan.session import checkpoint_root
from talentscan.sources.tables import read_table


def cheaper_replacements(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """For each eligible player, the best one of the same sub-position who costs less and scores no worse."""
    checkpoint_root(spark)
    players = scored(spark, tables_dir, as_of).select("player_id", "sub_position", "gem_score", "market_value_in_eur")
    return recruitment.cheaper_replacements(players.checkpoint())


def club_pipeline_strength(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """Clubs ranked by the eligible young attackers who played for them."""
    games = load_current_appearances(spark, tables_dir, ["player_id", "player_club_id", "minutes_played"])
    return recruitment.club_pipeline_strength(scored(spark, tables_dir, as_of), games, read_table(spark, tables_dir, "clubs"))


def best_tradeoffs(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """Eligible players whom nobody beats on score, price and age together."""
    return tradeoffs.best_tradeoffs(scored(spark, tables_dir, as_of))


def steadied_scores(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """Scores whose goal and assist rates are drawn towards the attackers' average where minutes are few."""
    current = load_current_appearances(spark, tables_dir, SCORING_COLUMNS)
    checkpoint_root(spark)
    totals, profiles = players.player_totals(current).checkpoint(), load_profiles(spark, tables_dir)
    rates = [steadying.steady_rates(profiles, totals, f"total_{c}", f"steady_{c}_p90") for c in ("goals", "assists")]
    eligible = scoring.scored_players(scoring.cohort_members(profiles, as_of), None, as_of, totals=totals)
    return steadying.steadied_scores(scoring.gem_scores(eligible), *rates)


def career_survival(spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE) -> DataFrame:
    """How many careers outlast each year, by position."""
    return careers.career_survival(load_profiles(spark, tables_dir), load_current_appearances(spark, tables_dir, ("player_id", "date")), as_of)


def same_person_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of player ids that may be one person."""
    return identities.same_person_profiles(load_profiles(spark, tables_dir))


def assist_network_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much scorers depend on each player."""
    return network.assist_network_influence(assist_pairs(spark, tables_dir))
