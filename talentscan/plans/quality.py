"""Data quality jobs to judge a weekly scrape before scoring it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentscan.operators import quality
from talentscan.plans.scouting import load_current_appearances
from talentscan.sources.tables import TABLES, load_tables, read_table


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, blank, unparseable and distinct counts for every column of the six tables."""
    return quality.data_quality_report(load_tables(spark, tables_dir, TABLES))


def duplicate_player_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player ids with several profile rows, and whether those rows conflict."""
    return quality.duplicate_player_profiles(read_table(spark, tables_dir, "players"))


def orphan_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players who appear in games but have no profile, with their rows and dates."""
    return quality.orphan_appearances(
        load_current_appearances(spark, tables_dir, ("player_id", "date", "minutes_played")),
        read_table(spark, tables_dir, "players"),
    )
