"""Partial sums of current appearances, kept up to date batch by batch.

The appearances of each batch are stored once, in a part of their own, and never
rewritten. For each batch, player and calendar year the partials hold row counts,
sums and non-NULL counts. Where a batch holds an appearance that an earlier one held
too, its partials take back what the earlier version added. Parts are named by the
number of their batch, so a replayed batch replaces its own parts. Player totals are
a roll-up of all partials, with the same values as aggregating the appearances directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscan.config import DEFAULT, ScoringConfig
from talentscan.operators.ingest import latest_version
from talentscan.sources import versions
from talentscan.sources.store import BUCKET_COLUMN, store_bucket

BATCH_COLUMN = "batch"
COUNTERS = ("goals", "assists", "minutes_played", "yellow_cards", "red_cards")
_COUNTED = ("appearance_id", "scraped_at", "player_id", "date", "competition_id", *COUNTERS)


def bucket_partials(stored: DataFrame, config: ScoringConfig = DEFAULT, sign: Column | int = 1) -> DataFrame:
    """Partials of stored appearances; rows with a ``sign`` of -1 are taken away instead of added."""
    sums = []
    for c in COUNTERS:
        sums += [F.sum(F.col(c) * sign).alias(f"{c}_sum"), F.sum(F.col(c).isNotNull().cast("int") * sign).alias(f"{c}_n")]
    return stored.groupBy("player_id", F.year("date").alias("year")).agg(
        F.sum(F.lit(1) * sign).alias("rows"),
        *sums,
        F.sum(F.when(F.col("competition_id").isin(*config.european_codes), F.lit(1) * sign).otherwise(0)).alias("european"),
    )


def add_batch(spark: SparkSession, store_path: str, partials_path: str, batch: DataFrame, number: int) -> None:
    """Stores the appearances of a batch and what they change in the totals."""
    rows = latest_version(batch, "appearance_id", "scraped_at").withColumn(BUCKET_COLUMN, store_bucket(F.col("appearance_id")))
    versions.replace_part(rows, store_path, BATCH_COLUMN, number)
    earlier = [part for part in versions.current_folders(spark, store_path) if int(part) < number]
    fresh = versions.read_parts(spark, store_path, BATCH_COLUMN, [number])
    stored = versions.read_parts(spark, store_path, BATCH_COLUMN, earlier)
    if stored is None:
        versions.replace_part(bucket_partials(fresh), partials_path, BATCH_COLUMN, number)
        return
    # Equal hashes of different ids do no harm: such rows are added and taken away again.
    key = F.xxhash64("appearance_id").alias("key")
    first, last = fresh.agg(F.min(BUCKET_COLUMN), F.max(BUCKET_COLUMN)).first()
    stored = stored.filter(F.col(BUCKET_COLUMN).between(first, last)).select(*_COUNTED, key)
    fresh = fresh.select(*_COUNTED, key)
    before = latest_version(stored.join(fresh.select("key"), "key", "left_semi"), "appearance_id", "scraped_at").persist()
    again = fresh.join(before.select("key"), "key", "left_semi").select(*before.columns)
    after = latest_version(before.unionByName(again), "appearance_id", "scraped_at")
    added, taken = fresh.unionByName(after), before.unionByName(again)
    changes = added.withColumn("sign", F.lit(1)).unionByName(taken.withColumn("sign", F.lit(-1)))
    versions.replace_part(bucket_partials(changes, sign=F.col("sign")), partials_path, BATCH_COLUMN, number)
    before.unpersist()


def current_appearances(spark: SparkSession, store_path: str) -> DataFrame:
    """The latest version of each appearance stored by ``add_batch``."""
    stored = versions.read_parts(spark, store_path, BATCH_COLUMN).drop(BATCH_COLUMN, BUCKET_COLUMN)
    return latest_version(stored, "appearance_id", "scraped_at")


def _total(c: str) -> F.Column:
    """Sum over partials, NULL when the player has no non-NULL value."""
    return F.when(F.sum(f"{c}_n") > 0, F.sum(f"{c}_sum"))


def player_totals_from_partials(partials: DataFrame) -> DataFrame:
    """The columns of ``players.player_totals``, rolled up from partials."""
    sums = [c for c in partials.columns if c not in ("player_id", "year", BATCH_COLUMN)]
    years = partials.groupBy("player_id", "year").agg(*[F.sum(c).alias(c) for c in sums])
    # A correction can take the last game out of a year, or away from a player.
    return years.filter("rows > 0").groupBy("player_id").agg(
        _total("minutes_played").alias("total_minutes"),
        F.count_distinct("year").alias("distinct_years"),
        F.sum("rows").alias("appearances"),
        _total("goals").alias("total_goals"),
        _total("assists").alias("total_assists"),
        F.try_divide(F.sum("yellow_cards_sum"), F.sum("yellow_cards_n")).alias("mean_yellows"),
        F.try_divide(F.sum("red_cards_sum"), F.sum("red_cards_n")).alias("mean_reds"),
        _total("yellow_cards").alias("total_yellows"),
        _total("red_cards").alias("total_reds"),
        F.sum("european").alias("european_appearances"),
    )


def career_totals_from_partials(partials: DataFrame) -> DataFrame:
    """Career goals, assists, minutes and appearances per player from partials."""
    return player_totals_from_partials(partials).select(
        "player_id", "total_goals", "total_assists", "total_minutes", "appearances"
    )
