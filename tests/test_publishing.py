"""Sinks: CSV round trip, full-replace publish and the date-partitioned store."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from talentscan.plans import  scouting
from talentscan.session import work_dir
from talentscan.sources import sinks
from .conftest import tables_dir


def test_csv_roundtrip_keeps_text_exactly(spark):
    from talentscan.sources.csv import read_csv_text, write_csv

    # Made-up rows with commas, quotes, Unicode, an empty text and a NULL.
    rows = [(1, 'a "quoted", name', "Ünïcødé"), (2, "", None), (3, "  padded  ", " x")]
    df = spark.createDataFrame(rows, "id bigint, name string, club string")
    out = work_dir(spark, "csv-test")
    write_csv(df, out, quote_all=False)
    write_csv(df, out + "-quoted", quote_all=True)
    assert sorted(r.name for r in read_csv_text(spark, out + "-quoted", ["name"]).collect() if r.name) == [
        "  padded  ",
        'a "quoted", name',
    ]
    back = read_csv_text(spark, out, ["id", "name", "club"]).collect()
    assert sorted((r.id, r.name, r.club) for r in back) == [
        ("1", 'a "quoted", name', "Ünïcødé"),
        ("2", "", None),
        ("3", "  padded  ", " x"),
    ]


def test_publish_leaves_no_stale_rows(spark):
    dest = work_dir(spark, "publish-test")
    sinks.publish(spark.range(10).toDF("player_id"), dest)
    sinks.publish(spark.range(3).toDF("player_id"), dest)
    assert sorted(r.player_id for r in sinks.read_published(spark, dest).collect()) == [0, 1, 2]


def test_failed_publish_leaves_the_previous_report(spark):
    dest = work_dir(spark, "publish-failure")
    sinks.publish(spark.range(4).toDF("player_id"), dest)
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error("made to fail")).otherwise(F.col("id")).alias("player_id"))
    with pytest.raises(Exception, match="made to fail"):
        sinks.publish(broken, dest)
    assert sinks.read_published(spark, dest).count() == 4


def test_refresh_replaces_only_its_date_and_empty_run_clears_it(spark):
    store = work_dir(spark, "store-test")
    day = spark.range(4).select(F.col("id").alias("player_id"), F.lit(1.0).alias("gem_score"))
    a = day.withColumn("date", F.lit("2026-06-01"))
    b = day.limit(2).withColumn("date", F.lit("2026-06-08"))
    sinks.refresh_partition(a, store, "2026-06-01")
    sinks.refresh_partition(b, store, "2026-06-08")
    sinks.refresh_partition(a.limit(1), store, "2026-06-01")
    counts = {r.date: r["count"] for r in sinks.read_store(spark, store, a).groupBy("date").count().collect()}
    assert counts == {"2026-06-01": 1, "2026-06-08": 2}
    sinks.refresh_partition(a.filter("false"), store, "2026-06-01")
    counts = {r.date: r["count"] for r in sinks.read_store(spark, store, a).groupBy("date").count().collect()}
    assert counts == {"2026-06-08": 2}


def _failing(spark, date=None):
    rows = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error("made to fail")).otherwise(F.col("id")).alias("player_id"))
    return rows.withColumn("date", F.lit(date)) if date else rows


def test_any_reader_sees_the_latest_report_under_one_name(spark):
    dest, reader = work_dir(spark, "publish-view"), spark.newSession()
    for rows in (5, 2):
        sinks.publish(spark.range(rows).toDF("player_id"), dest, view="latest_test_report")
        assert reader.table("latest_test_report").count() == rows
    with pytest.raises(Exception, match="made to fail"):
        sinks.publish(_failing(spark), dest, view="latest_test_report")
    assert reader.table("latest_test_report").count() == 2
    with pytest.raises(AnalysisException):  # no mix of versions for those who read the folder
        reader.read.parquet(dest)


def test_failed_refresh_leaves_its_date_readable(spark):
    store, reader = work_dir(spark, "store-view"), spark.newSession()
    view = "dated_test_reports"

    def seen():
        return {r.date: r["count"] for r in reader.table(view).groupBy("date").count().collect()}

    day = spark.range(3).toDF("player_id")
    sinks.refresh_partition(day.withColumn("date", F.lit("2026-06-01")).limit(0), store, "2026-06-01", view=view)
    assert seen() == {}
    for date in ("2026-06-01", "2026-06-08"):
        sinks.refresh_partition(day.withColumn("date", F.lit(date)), store, date, view=view)
    with pytest.raises(Exception, match="made to fail"):
        sinks.refresh_partition(_failing(spark, "2026-06-01"), store, "2026-06-01", view=view)
    assert seen() == {"2026-06-01": 3, "2026-06-08": 3}
    sinks.refresh_partition(day.withColumn("date", F.lit("2026-06-08")).limit(0), store, "2026-06-08", view=view)
    assert seen() == {"2026-06-01": 3} and reader.table(view).schema["date"].dataType.typeName() == "string"


def test_report_has_unique_players_and_no_nulls(spark):
    df = scouting.report(spark, tables_dir("odd"))
    rows = df.collect()
    assert len({r.player_id for r in rows}) == len(rows)
    assert all(v is not None for r in rows for v in r)
