"""Lenient parsing never raises and reads exactly the documented forms, with ANSI on or off."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from talentscan.functions import parsing, scoring

DATES = [
    ("2004-03-05 00:00:00", dt.date(2004, 3, 5)),
    ("2004-3-5", dt.date(2004, 3, 5)),
    ("2004-03-05junk", dt.date(2004, 3, 5)),
    ("  2004-03-05  ", dt.date(2004, 3, 5)),
    ("2004-03-05T00:00:00Z", dt.date(2004, 3, 5)),
    ("2025-06-30 00:00:00.0", dt.date(2025, 6, 30)),
    ("2025-06-30", dt.date(2025, 6, 30)),
    ("2004-02-30", None),
    ("2001-02-30 00:00:00", None),
    ("2004", None),
    ("12004-01-01", None),
    ("2004-03-051", None),
    ("", None),
    ("x", None),
    (None, None),
]

INTEGERS = [
    ("183", 183),
    ("183.0", 183),
    (" 183 ", 183),
    ("1.9", 1),
    ("-1.9", -1),
    (".5", 0),
    ("x", None),
    ("1e2", None),
    ("3000000000", None),
    ("", None),
    ("n/a", None),
    (None, None),
]

NUMBERS = [("1500000", 1500000.0), ("1500000.0", 1500000.0), (" 12 ", 12.0), ("1e5", None), ("", None), (None, None)]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def _column(spark, values, kind="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")


def test_lenient_date(ansi):
    df = _column(ansi, [v for v, _ in DATES]).select("i", parsing.lenient_date("v").alias("d"))
    got = {r.i: r.d for r in df.collect()}
    assert [got[i] for i in range(len(DATES))] == [want for _, want in DATES]


def test_lenient_int(ansi):
    df = _column(ansi, [v for v, _ in INTEGERS]).select("i", parsing.lenient_int("v").alias("n"))
    got = {r.i: r.n for r in df.collect()}
    assert [got[i] for i in range(len(INTEGERS))] == [want for _, want in INTEGERS]


def test_lenient_number(ansi):
    df = _column(ansi, [v for v, _ in NUMBERS]).select("i", parsing.lenient_number("v").alias("n"))
    got = {r.i: r.n for r in df.collect()}
    assert [got[i] for i in range(len(NUMBERS))] == [want for _, want in NUMBERS]


def test_height_cut_off_on_text(ansi):
    df = _column(ansi, ["182.5", "183.0", "tall"]).select("i", (parsing.lenient_int("v") > 182).alias("tall"))
    got = {r.i: r.tall for r in df.collect()}
    assert [got[0], got[1], got[2]] == [False, True, None]


def test_division_and_log_never_raise(ansi):
    df = ansi.createDataFrame([(1, 0, -1.0), (1, 2, -2.0), (3, 3, 0.0)], "t long, m long, v double")
    got = df.select(
        scoring.per_90(F.col("t"), F.col("m")).alias("rate"), scoring.log_value(F.col("v")).alias("log")
    ).collect()
    assert [r.rate for r in got] == [None, 45.0, 90.0]
    assert [r.log for r in got] == [None, None, 0.0]


def test_any_real_date_with_any_suffix_parses_back(spark):
    suffixes = st.sampled_from(["", " 00:00:00", "T12:30:00Z", " 00:00:00.0", "junk"])
    entries = st.lists(
        st.tuples(st.dates(dt.date(1000, 1, 1), dt.date(9999, 12, 31)), suffixes, st.booleans(), st.booleans()),
        min_size=1,
        max_size=200,
    )

    @settings(max_examples=5, deadline=None)
    @given(entries)
    def check(rows):
        texts = []
        for day, suffix, short, padded in rows:
            text = f"{day.year:04d}-{day.month}-{day.day}" if short else day.isoformat()
            texts.append(("  " + text + suffix + " ") if padded else text + suffix)
        df = _column(spark, texts).select("i", parsing.lenient_date("v").alias("d"))
        got = {r.i: r.d for r in df.collect()}
        assert [got[i] for i in range(len(rows))] == [day for day, *_ in rows]

    check()
