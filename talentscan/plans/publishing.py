"""The weekly job and its outputs: CSV export, full-replace publish, dated store.

Output folders default to fresh folders under the session's shared
checkpoint root; pass explicit paths in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentscan.config import STANDARD_RUN_DATE
from talentscan.operators.scoring import SCOUTING_REPORT_SQL, report_sql
from talentscan.plans.scouting import RunDate, report
from talentscan.session import work_dir
from talentscan.sources import csv, sinks
from talentscan.sources.tables import staged_csv


def scouting_report(
    spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE, output: str | None = None
) -> DataFrame:
    """Runs the weekly job for one run date and writes the report as a headered CSV folder.

    Returns the written report, read back with its typed columns.
    """
    out = output or work_dir(spark, "scouting_report")
    csv.write_csv(report(spark, tables_dir, as_of), out)
    return csv.read_report(spark, out)


def report_csv_roundtrip(
    spark: SparkSession, tables_dir: str, as_of: RunDate = STANDARD_RUN_DATE, folder: str | None = None
) -> DataFrame:
    """Exports the report to CSV and loads it back by header name, as the dashboard does."""
    out = folder or work_dir(spark, "report_csv")
    csv.write_csv(report(spark, tables_dir, as_of), out)
    return csv.read_report(spark, out)


def publish_report(
    spark: SparkSession,
    tables_dir: str,
    earlier: RunDate = "2026-06-01",
    as_of: RunDate = STANDARD_RUN_DATE,
    destination: str | None = None,
    view: str = "published_scouting_report",
) -> DataFrame:
    """Publishes an earlier run, then replaces it entirely with the run for ``as_of``.

    Returns the catalog view ``view`` as any Spark reader sees it afterwards.
    """
    dest = destination or work_dir(spark, "published_report")
    for day in (earlier, as_of):
        sinks.publish(report(spark, tables_dir, day), dest, view=view)
    return spark.table(view)


def weekly_job_from_csv(
    spark: SparkSession,
    exports_dir: str,
    as_of: RunDate = STANDARD_RUN_DATE,
    output: str | None = None,
    destination: str | None = None,
    view: str = "scouting_report_from_csv",
) -> DataFrame:
    """The weekly job over headered CSV exports of players and appearances.

    Writes the report as a CSV folder, then replaces the published report with
    it. Returns the catalog view ``view`` as any Spark reader sees it afterwards.
    """
    report_rows = scouting_report(spark, staged_csv(spark, exports_dir), as_of, output)
    sinks.publish(report_rows, destination or work_dir(spark, "published_report"), view=view)
    return spark.table(view)


def weekly_refresh(
    spark: SparkSession,
    tables_dir: str,
    run_dates: tuple[RunDate, ...] = ("2026-06-01", "2026-06-08", "2026-06-01"),
    store: str | None = None,
    view: str = "weekly_scouting_reports",
) -> DataFrame:
    """Refreshes a date-partitioned report store once per run date, in order.

    Returns the catalog view ``view`` as any Spark reader sees it afterwards.
    """
    path = store or work_dir(spark, "report_store")
    for day in run_dates:
        sinks.refresh_partition(report(spark, tables_dir, day), path, day, view=view)
    return spark.table(view)


# Reference SQL (DuckDB): what each job's output holds afterwards.
SCOUTING_REPORT_CSV_SQL = SCOUTING_REPORT_SQL
PUBLISH_REPORT_SQL = SCOUTING_REPORT_SQL
WEEKLY_REFRESH_SQL = (
    "SELECT * FROM (" + report_sql("2026-06-01") + ") UNION ALL SELECT * FROM (" + report_sql("2026-06-08") + ")"
)
