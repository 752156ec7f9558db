"""Players whom nobody beats on score, price and age together.

Sorted by price, then age, then falling score, a player can be beaten only by
an earlier one. So it is enough to know the best score among earlier players of
each age. Rows are range-partitioned in that order, and the best scores of
earlier partitions, one row for each partition and age, are carried into the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentscan.operators.scoring import SCORING_SQL
from talentscan.session import checkpoint_root

_TRIPLE = ["market_value_in_eur", "age", "gem_score"]


def best_tradeoffs(scored: DataFrame) -> DataFrame:
    """Players with a score and a value for whom no other is at least as good in all three and better in one.

    Players equal in all three don't beat each other. Ages are whole years of a
    cohort, so there are few of them.
    """
    spark = scored.sparkSession
    checkpoint_root(spark)
    players = scored.select("player_id", *_TRIPLE).dropna(subset=_TRIPLE).checkpoint()
    order = [F.col("market_value_in_eur").asc(), F.col("age").asc(), F.col("gem_score").desc()]
    ranged = players.select(_TRIPLE).distinct().repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
    offers = ranged.withColumn("part", F.spark_partition_id()).checkpoint()

    tops = offers.groupBy("part", "age").agg(F.max("gem_score").alias("top"))
    ages = sorted({row.age for row in tops.select("age").distinct().collect()})
    if not ages:
        return players.select("player_id", "gem_score", "market_value_in_eur", "age")
    up_to = [F.max(F.when(F.col("age") <= age, F.col("gem_score"))) for age in ages]
    per_part = tops.withColumnRenamed("top", "gem_score").groupBy("part").agg(*[top.alias(f"top_{age}") for top, age in zip(up_to, ages)])
    parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    carried = per_part.select("part", *[F.max(f"top_{age}").over(parts).alias(f"carried_{age}") for age in ages])

    before = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = offers.select("*", *[top.over(before).alias(f"earlier_{age}") for top, age in zip(up_to, ages)]).join(F.broadcast(carried), "part")
    best = F.lit(None).cast("double")
    for age in ages:
        best = F.when(F.col("age") == age, F.greatest(f"earlier_{age}", f"carried_{age}")).otherwise(best)
    unbeaten = found.filter(best.isNull() | (best < F.col("gem_score"))).select(_TRIPLE)
    return players.join(unbeaten, _TRIPLE).select("player_id", "gem_score", "market_value_in_eur", "age")


# Reference SQL (DuckDB).
BEST_TRADEOFFS_SQL = "WITH " + SCORING_SQL + """,
offers AS (
  SELECT g.player_id, g.gem_score, s.market_value_in_eur, s.age FROM gem_scores g JOIN scored s ON g.player_id = s.player_id
  WHERE g.gem_score IS NOT NULL AND s.market_value_in_eur IS NOT NULL)
SELECT * FROM offers b WHERE NOT EXISTS (
  SELECT 1 FROM offers a WHERE a.gem_score >= b.gem_score AND a.market_value_in_eur <= b.market_value_in_eur AND a.age <= b.age
    AND (a.gem_score > b.gem_score OR a.market_value_in_eur < b.market_value_in_eur OR a.age < b.age))"""
