"""Publishing the report: full replacement and date-partitioned refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from talentscan.sources import versions


def publish(df: DataFrame, destination: str, fmt: str = "parquet", view: str | None = None) -> None:
    """Replaces everything at ``destination`` with the rows of ``df``.

    No row of an earlier, longer run survives a shorter one, and a run that
    fails leaves the earlier rows in place. Name a catalog ``view`` to let any
    Spark reader see the current report as a table of that name; inside this
    library, ``read_published`` reads it by path. Views need the parquet format.
    """
    versions.replace_whole(df, destination, fmt)
    if view:
        versions.show(df, destination, view)


def read_published(spark: SparkSession, destination: str, fmt: str = "parquet") -> DataFrame:
    """The rows currently published at ``destination``."""
    return versions.read_whole(spark, destination, fmt)


def refresh_partition(
    df: DataFrame, store: str, run_date: dt.date | str, partition_col: str = "date", view: str | None = None
) -> None:
    """Replaces the run date's rows in ``store`` with ``df``, which holds no other date, and leaves other dates alone.

    An empty ``df`` empties its own date. A run that fails changes nothing. The
    catalog ``view`` shows all dates to any Spark reader; ``read_store`` reads them by path.
    """
    stamp = run_date.isoformat() if isinstance(run_date, dt.date) else str(dt.date.fromisoformat(run_date))
    versions.replace_parts(df, store.rstrip("/"), partition_col, [stamp])
    if view:
        versions.show(df, store.rstrip("/"), view, partition_col)


def read_store(spark: SparkSession, store: str, like: DataFrame, partition_col: str = "date") -> DataFrame:
    """All dates of the store, with the column order and types of ``like``."""
    stored = versions.read_parts(spark, store.rstrip("/"), partition_col)
    if stored is None:
        return spark.createDataFrame([], like.schema)
    return stored.select(*[stored[f.name].cast(f.dataType).alias(f.name) for f in like.schema])
