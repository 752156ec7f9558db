"""Readers for the scraped tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentscan.session import work_dir
from talentscan.sources.csv import read_csv_text

TABLES = ("players", "appearances", "player_valuations", "game_events", "competitions", "clubs")


def table_path(tables_dir: str, name: str) -> str:
    """Where a table is stored under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table. Parquet columns are pruned and filters pushed down by the optimizer.

    ``fmt="csv"`` reads ``<name>.csv`` (a file or folder of headered CSV) with
    every field as text, bound by header name.
    """
    if fmt == "csv":
        return read_csv_text(spark, f"{tables_dir.rstrip('/')}/{name}.csv")
    return spark.read.parquet(table_path(tables_dir, name))


def load_tables(
    spark: SparkSession, tables_dir: str, names=TABLES, views: bool = False, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Several raw tables by name, optionally registered as temporary views."""
    frames = {name: read_table(spark, tables_dir, name, fmt) for name in names}
    if views:
        for name, df in frames.items():
            df.createOrReplaceTempView(name)
    return frames


def staged_csv(spark: SparkSession, tables_dir: str, names=("players", "appearances")) -> str:
    """Copies tables stored as ``<name>.csv`` to Parquet in a new folder, and returns that folder.

    Every field stays text, so any job can read the folder and types the fields
    itself. The text is parsed once, however often a job reads the table.
    """
    folder = work_dir(spark, "from_csv")
    for name in names:
        read_table(spark, tables_dir, name, fmt="csv").write.parquet(table_path(folder, name))
    return folder
