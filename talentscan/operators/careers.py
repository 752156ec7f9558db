"""How long careers last, with players who are still active counted as such.

A plain mean would count unfinished careers as short ones. The survival curve
lets every player count for as many years as are known, and no further.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentscan.config import STANDARD_RUN_DATE
from talentscan.functions import scoring as S
from talentscan.operators.ingest import CURRENT_APPEARANCES_SQL, PLAYER_PROFILES_SQL


def career_survival(profiles: DataFrame, current: DataFrame, as_of: dt.date | str, idle_days: int = 365) -> DataFrame:
    """For each position and career year: players who got that far, careers that ended in it, and the share that outlasts it.

    A career runs from the first to the last dated game up to ``as_of``, and has
    ended if the last one is more than ``idle_days`` old.
    """
    on = S.as_date(as_of)
    spans = current.filter(F.col("date") <= on).groupBy("player_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    lengths = spans.select(
        "player_id",
        F.floor(S.days_between(F.col("first"), F.col("last")) / 365.25).cast("int").alias("career_year"),
        (S.days_between(F.col("last"), on) > idle_days).alias("over"),
    ).join(profiles.select("player_id", "position"), "player_id")
    counted = lengths.groupBy("position", "career_year").agg(F.count(F.lit(1)).alias("players"), F.count_if("over").alias("ended"))
    years = counted.groupBy("position").agg(F.max("career_year").alias("longest"))
    years = years.select("position", F.explode(F.sequence(F.lit(0), "longest")).alias("career_year"))
    # From here on there is one row for each position and year.
    filled = years.join(counted, (years["position"].eqNullSafe(counted["position"])) & (years["career_year"] == counted["career_year"]), "left").select(
        years["position"], years["career_year"], *[F.coalesce(c, F.lit(0)).alias(c) for c in ("players", "ended")]
    )
    by_year = Window.partitionBy("position").orderBy("career_year")
    at_risk = F.sum("players").over(by_year.rowsBetween(0, Window.unboundedFollowing))
    return filled.withColumn("at_risk", at_risk).select(
        "position", "career_year", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(by_year).alias("survival")
    )


# Reference SQL (DuckDB).
CAREER_SURVIVAL_SQL = "WITH " + CURRENT_APPEARANCES_SQL + "," + PLAYER_PROFILES_SQL + f""",
spans AS (SELECT player_id, min(date) AS first, max(date) AS last FROM current_appearances WHERE date <= DATE '{STANDARD_RUN_DATE}' GROUP BY player_id),
lengths AS (
  SELECT p.position, CAST(floor(datediff('day', first, last) / 365.25::DOUBLE) AS INTEGER) AS years, datediff('day', last, DATE '{STANDARD_RUN_DATE}') > 365 AS over
  FROM spans s JOIN player_profiles p ON s.player_id = p.player_id),
grid AS (SELECT position, unnest(range(0, longest + 1)) AS career_year FROM (SELECT position, max(years) AS longest FROM lengths GROUP BY position)),
counted AS (
  SELECT g.position, g.career_year, count(*) AS at_risk, count(*) FILTER (WHERE years = career_year AND over) AS ended
  FROM grid g JOIN lengths l ON g.position = l.position AND l.years >= g.career_year GROUP BY g.position, g.career_year)
SELECT position, career_year, at_risk, ended,
  product(1 - ended / at_risk::DOUBLE) OVER (PARTITION BY position ORDER BY career_year) AS survival FROM counted"""
