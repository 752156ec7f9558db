"""The command line runs the weekly job for a run date."""

from pyspark.sql import functions as F

from talentscan.__main__ import main
from talentscan.session import work_dir
from talentscan.sources import csv, sinks
from talentscan.sources.tables import read_table

from .conftest import tables_dir


def test_report_refresh_and_publish_commands(spark):
    tables = tables_dir("sf0.001")
    out = work_dir(spark, "cli-report")
    assert main(["report", "--tables", tables, "--output", out, "--as-of", "2026-12-31"]) == 0
    report = csv.read_report(spark, out).collect()
    assert report and all(r.date == "2026-12-31" for r in report)

    store = work_dir(spark, "cli-store")
    assert main(["refresh", "--tables", tables, "--output", store, "--as-of", "2026-06-01"]) == 0
    assert main(["refresh", "--tables", tables, "--output", store, "--as-of", "2026-06-08"]) == 0
    like = csv.read_report(spark, out)
    dates = {r.date for r in sinks.read_store(spark, store, like).select("date").distinct().collect()}
    assert dates == {"2026-06-01", "2026-06-08"}

    dest = work_dir(spark, "cli-published")
    assert main(["publish", "--tables", tables, "--output", dest, "--as-of", "2026-12-31"]) == 0
    assert sinks.read_published(spark, dest).count() == len(report)


def test_report_from_csv_equals_the_one_from_parquet(spark):
    tables, exported = tables_dir("sf0.001"), work_dir(spark, "cli-csv")
    counters = ("goals", "assists", "minutes_played", "yellow_cards", "red_cards")
    for name in ("players", "appearances"):
        rows = read_table(spark, tables, name)
        # Made-up damage, as exports have it: missing counters become text, others get decimals.
        rows = rows.withColumns({c: F.coalesce(F.col(c).cast("double").cast("string"), F.lit("n/a")) for c in counters if c in rows.columns})
        csv.write_csv(rows, f"{exported}/{name}.csv")
    stored = {}
    for fmt, folder in (("parquet", tables), ("csv", exported)):
        stored[fmt] = work_dir(spark, f"cli-{fmt}")
        assert main(["publish", "--tables", folder, "--format", fmt, "--output", stored[fmt], "--as-of", "2026-12-31"]) == 0
    reports = [sorted(map(str, sinks.read_published(spark, path).collect())) for path in stored.values()]
    assert reports[0] and reports[0] == reports[1]
