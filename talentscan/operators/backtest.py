"""Whether high scores of the past were followed by rising market values.

A fair answer may use only what was known at the time. Every scraped row holds
from the first run date after its scrape until a later version replaces it. So
the rows are turned into changes, added at one run date and taken back at
another, and the totals of all run dates are running sums of few numbers per
player: the appearances are read once, and not multiplied by the dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentscan.config import DEFAULT, FEATURES, ScoringConfig
from talentscan.functions import scoring as S
from talentscan.operators import ranking

_COUNTERS = ("minutes_played", "goals", "assists", "yellow_cards", "red_cards")


def _dates(run_dates: Sequence[dt.date]) -> Column:
    return F.array(*[S.as_date(day) for day in sorted(set(run_dates))])


def scraped_before(day: Column) -> Column:
    """Whether a row was known when the day began."""
    return F.col("scraped_at") < day.cast("timestamp")


def known_totals(
    typed: DataFrame,
    run_dates: Sequence[dt.date],
    config: ScoringConfig = DEFAULT,
    seen: Callable[[Column], Column] = scraped_before,
    among: DataFrame | None = None,
) -> DataFrame:
    """``players.player_totals`` at every run date (``as_of``), from the latest versions among the rows seen on that day.

    Takes typed appearances with all their versions. ``seen`` tells whether a
    row counts on a given day; once it does, it must count on all later days.
    ``among`` narrows the result to the players it lists.
    """
    dates = _dates(run_dates)
    known = typed.select(
        "appearance_id", "player_id", F.year("date").alias("year"), F.col("competition_id").isin(*config.european_codes).alias("european"),
        *_COUNTERS, "scraped_at", F.get(F.filter(dates, seen), F.lit(0)).alias("as_of"),
    ).filter("as_of is not null")
    facts = ["player_id", "year", "european", *_COUNTERS]
    latest = known.groupBy("appearance_id", "as_of").agg(F.max(F.struct("scraped_at", *facts)).alias("row"))
    versions = Window.partitionBy("appearance_id").orderBy("as_of")  # at most one row for each run date
    latest = latest.withColumn("row", F.max("row").over(versions)).withColumn("replaced", F.lead("as_of").over(versions))
    both = F.array(F.struct("as_of", F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("as_of"), F.lit(-1).alias("sign")))
    changes = latest.select("row.*", F.explode(both).alias("change")).select(*facts, "change.*").filter("as_of is not null")

    sign = F.col("sign")
    sums = {"appearances": sign, "european_appearances": F.when(F.col("european"), sign).otherwise(0)}
    for counter in _COUNTERS:
        sums |= {counter: sign * F.coalesce(counter, F.lit(0)), f"{counter}_known": F.when(F.col(counter).isNotNull(), sign).otherwise(0)}
    yearly = changes.groupBy("player_id", "year", "as_of").agg(*[F.sum(total).alias(name) for name, total in sums.items()])
    if among is not None:
        yearly = yearly.join(among.select("player_id"), "player_id", "left_semi")

    # A year counts from the run date that brings its first appearance to the one that takes back its last.
    within_year = Window.partitionBy("player_id", "year").orderBy("as_of")
    yearly = yearly.withColumn("played", (F.sum("appearances").over(within_year) > 0).cast("int"))
    begun = F.col("played") - F.coalesce(F.lag("played").over(within_year), F.lit(0))
    yearly = yearly.withColumn("years", F.when(F.col("year").isNotNull(), begun).otherwise(0))
    steps = yearly.groupBy("player_id", "as_of").agg(*[F.sum(name).alias(name) for name in [*sums, "years"]])
    so_far = Window.partitionBy("player_id").orderBy("as_of")  # at most one row for each run date
    running = steps.select(
        "player_id", "as_of", F.lead("as_of").over(so_far).alias("until"), *[F.sum(name).over(so_far).alias(name) for name in [*sums, "years"]]
    ).filter("appearances > 0")

    def total(counter: str) -> Column:
        return F.when(F.col(f"{counter}_known") > 0, F.col(counter))

    holds = F.filter(dates, lambda day: (day >= F.col("as_of")) & (F.col("until").isNull() | (day < F.col("until"))))
    return running.select(
        "player_id",
        F.explode(holds).alias("as_of"),
        total("minutes_played").alias("total_minutes"),
        F.col("years").alias("distinct_years"),
        "appearances",
        total("goals").alias("total_goals"),
        total("assists").alias("total_assists"),
        F.try_divide(total("yellow_cards"), F.col("yellow_cards_known")).alias("mean_yellows"),
        F.try_divide(total("red_cards"), F.col("red_cards_known")).alias("mean_reds"),
        total("yellow_cards").alias("total_yellows"),
        total("red_cards").alias("total_reds"),
        "european_appearances",
    )


def values_in_force(points: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Each player's latest valuation on or before each day (``day``, ``valuation_date``, ``market_value_in_eur``), where there is one."""
    dates = _dates(days)
    first = F.get(F.filter(dates, lambda day: day >= F.col("valuation_date")), F.lit(0)).alias("day")
    latest = points.select("*", first).filter("day is not null").groupBy("player_id", "day").agg(
        F.max(F.struct("valuation_date", "market_value_in_eur")).alias("last")
    )
    until = F.lead("day").over(Window.partitionBy("player_id").orderBy("day"))  # at most one row for each day
    held = latest.withColumn("until", until).withColumn(
        "day", F.explode(F.filter(dates, lambda day: (day >= F.col("day")) & (F.col("until").isNull() | (day < F.col("until")))))
    )
    return held.select("player_id", "day", "last.*")


def with_growth(scores: DataFrame, points: DataFrame, run_dates: Sequence[dt.date], days: int = 365) -> DataFrame:
    """The scored players whose market value is known before and after, with its ``growth``.

    ``scores`` holds ``as_of``, ``player_id`` and ``gem_score``. Growth is the
    logarithm of the value ``days`` later over the value on the run date; only
    players with a new valuation in between count.
    """
    after = [day + dt.timedelta(days=days) for day in run_dates]
    values = values_in_force(points, [*run_dates, *after]).filter("market_value_in_eur > 0")
    before = values.select("player_id", F.col("day").alias("as_of"), F.col("market_value_in_eur").alias("value_before"))
    later = values.select(
        "player_id", F.date_sub("day", days).alias("as_of"), F.col("valuation_date").alias("after_date"), F.col("market_value_in_eur").alias("value_after")
    )
    grown = scores.filter("gem_score is not null").join(before, ["player_id", "as_of"]).join(later, ["player_id", "as_of"])
    return grown.filter("after_date > as_of").withColumn("growth", F.log(F.col("value_after") / F.col("value_before")))


def growth_by_score(grown: DataFrame) -> DataFrame:
    """Mean growth after each run date, by fifth of the score.

    Fifth 5 has the highest scores; equal scores share a fifth, so a fifth may be missing.
    """
    ranked = ranking.lower_within(grown, ["as_of"], "gem_score", "player_id")
    fifth = (1 + F.floor(5 * F.col("lower") / F.col("size"))).cast("int")
    return ranked.groupBy("as_of", fifth.alias("score_fifth")).agg(
        F.count(F.lit(1)).alias("players"), F.avg("gem_score").alias("mean_score"), F.avg("growth").alias("mean_growth")
    )


def weights_from_growth(grown: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """What each scoring feature is worth in later growth, beside its weight in the score.

    A linear regression over all run dates, in which a feature's weight times its
    deviation is held small. It needs only the covariances of the features, so
    one aggregation serves it. A feature that never varies gets 0; without players there are no rows.
    """
    columns = [*FEATURES, "growth"]
    places = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    found = grown.agg(F.count(F.lit(1)), *[F.covar_pop(columns[i], columns[j]) for i, j in places]).first()
    rows = []
    if found[0]:
        shared = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(places, found[1:]):
            shared[i, j] = shared[j, i] = value
        deviation = np.sqrt(np.diag(shared)[:-1])
        varied = np.flatnonzero(deviation > 0)
        scale = deviation[varied]
        alike = shared[np.ix_(varied, varied)] / np.outer(scale, scale)
        worth = np.zeros(len(FEATURES))
        worth[varied] = np.linalg.solve(alike + np.eye(len(varied)) / found[0], shared[varied, -1] / scale) / scale
        in_score = dict(config.weights.items())
        rows = [(feature, float(weight), float(in_score[feature])) for feature, weight in zip(FEATURES, worth)]
    return grown.sparkSession.createDataFrame(rows, "feature string, growth_weight double, score_weight double")


def restatements(then: DataFrame, now: DataFrame) -> DataFrame:
    """Players whose eligibility or score on a run date differs between two sets of scores, and how."""
    keys = ["as_of", "player_id"]
    then = then.select(*keys, F.col("gem_score").alias("score_then"), F.lit(True).alias("was"))
    now = now.select(*keys, F.col("gem_score").alias("score_now"), F.lit(True).alias("is"))
    a, b = F.col("score_then"), F.col("score_now")
    moved = (F.abs(a - b) > 1e-9) | (a.isNull() != b.isNull())
    status = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").when(moved, "changed")
    return then.join(now, keys, "full").select(*keys, status.alias("status"), "score_then", "score_now").filter("status is not null")
