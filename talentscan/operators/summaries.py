"""Typical scores over any span of weekly reports, from one small stored summary per report.

A summary cuts the sorted scores of a run date into parts of equal size and
keeps each part's highest score and its number of scores. Summaries merge by
putting their parts together: for each date at most one part is cut by the
answer, so the error is at most one part in PARTS, whatever the span.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentscan.functions import scoring as S
from talentscan.operators import ranking
from talentscan.sources import versions

#: Parts of a summary; quantiles err by less than 1 / PARTS of all scores.
PARTS = 128
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def score_summaries(scores: DataFrame) -> DataFrame:
    """For each ``as_of``, at most PARTS rows with the highest score of a part (``top``) and its number of ``scores``.

    Takes ``as_of``, ``player_id`` and ``gem_score``; NULL scores are left out.
    """
    present = scores.select("as_of", "player_id", "gem_score").filter("gem_score is not null")
    ranked = ranking.rank_within(present, ["as_of"], [F.col("gem_score").asc(), F.col("player_id").asc()], "place")
    sizes = present.groupBy("as_of").agg(F.count(F.lit(1)).alias("size"))
    part = F.floor((F.col("place") - 1) * F.least(F.lit(PARTS), "size") / F.col("size"))
    return ranked.join(sizes, "as_of").groupBy("as_of", part.alias("part")).agg(
        F.max("gem_score").alias("top"), F.count(F.lit(1)).alias("scores")
    )


def store_summaries(summaries: DataFrame, path: str, run_dates: Sequence[dt.date]) -> None:
    """Replaces the stored summaries of ``run_dates``, also of those without scores, and leaves other dates alone."""
    filled = {row.as_of.isoformat() for row in summaries.select("as_of").distinct().collect()}
    for dates, rows in ((filled, summaries), ({day.isoformat() for day in run_dates} - filled, summaries.filter("false"))):
        if dates:
            versions.replace_parts(rows, path, "as_of", sorted(dates))


def quantiles_over_spans(spark: SparkSession, path: str, run_dates: Sequence[dt.date]) -> DataFrame:
    """Number and quantiles of the scores in every span of consecutive run dates, from stored summaries alone.

    Spans without any score are left out. The work grows with the number of run
    dates, not with that of players.
    """
    kind = "first_date date, last_date date, scores long, " + ", ".join(f"{name} double" for name in QUANTILES)
    stored = versions.read_parts(spark, path, "as_of")
    if stored is None:
        return spark.createDataFrame([], kind)
    dates = F.array(*[S.as_date(day) for day in sorted(run_dates)])
    parts = stored.select(F.col("as_of").cast("date").alias("as_of"), "top", "scores")
    parts = parts.withColumn("first_date", F.explode(F.filter(dates, lambda day: day <= F.col("as_of"))))
    parts = parts.withColumn("last_date", F.explode(F.filter(dates, lambda day: day >= F.col("as_of"))))
    merged = parts.groupBy("first_date", "last_date", "top").agg(F.sum("scores").alias("scores"))
    span = Window.partitionBy("first_date", "last_date")  # at most PARTS rows for each of its dates
    counted = merged.withColumns({"upto": F.sum("scores").over(span.orderBy("top")), "all": F.sum("scores").over(span)})
    return counted.groupBy("first_date", "last_date").agg(
        F.max("all").alias("scores"), *[F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("top"))).alias(name) for name, q in QUANTILES.items()]
    )
