"""People who may be listed under several player ids, found by similar names.

Names are compared by their sets of three-letter pieces. Two sets that share
enough pieces must also share one of their rarest few, so only names with a rare
piece in common are compared. That is done once for each different name, however
many players bear it (and each birth date, where known); players are joined to
the similar names at the end.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentscan.session import work_dir

SIMILAR_FROM = 0.6


def name_pieces(name: str | None) -> list[str]:
    """The sorted distinct runs of three characters in the words of a name, without accents and case."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name or "") if not unicodedata.combining(c)).lower()
    padded = [f"  {word} " for word in plain.split()]
    return sorted({word[i : i + 3] for word in padded for i in range(len(word) - 2)})


@F.pandas_udf(T.ArrayType(T.StringType()))
def _pieces(names: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in names:
        yield batch.map(name_pieces)


def with_keys(names: DataFrame, similar_from: float = SIMILAR_FROM) -> DataFrame:
    """Describes each different name for ``similar_names``.

    ``keys`` are its rarest pieces, of which any similar name has one among its
    own keys, and ``marks`` is a number with one bit set per piece, where
    several pieces may share a bit.
    """
    pieces = names.select("name", F.explode("pieces").alias("piece"))
    counts = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("names"))
    rarest = pieces.join(counts, "piece").groupBy("name").agg(F.array_sort(F.collect_list(F.struct("names", "piece"))).alias("by_rarity"))
    size = F.size("by_rarity")
    reach = size - F.ceil(size * similar_from - 1e-9) + 1
    bits = F.aggregate("pieces", F.lit(0).cast("long"), lambda all, piece: all.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(piece), F.lit(64)).cast("int"))))
    described = rarest.select("name", F.col("by_rarity.piece").alias("pieces"), F.slice("by_rarity.piece", F.lit(1), reach.cast("int")).alias("keys"))
    return described.withColumn("marks", bits)


def similar_names(names: DataFrame, others: DataFrame, same: Sequence[str] = (), similar_from: float = SIMILAR_FROM) -> DataFrame:
    """All pairs of a name and an other name whose pieces agree at least that much, with equal values in the ``same`` columns.

    Both tables come from ``with_keys`` and may have further columns. Sets that
    are similar differ in few pieces, and so in few marks: most pairs that only
    share a key are left out by comparing two numbers.
    """
    small = ["name", "marks", F.size("pieces").alias("size"), *same, F.explode("keys").alias("key")]
    a, b = names.select(*small).alias("a"), others.select(*small).alias("b")
    sizes, most_apart = F.col("a.size") + F.col("b.size"), (1 - similar_from) / (1 + similar_from)
    met = F.bit_count(F.col("a.marks").bitwiseXOR(F.col("b.marks"))) <= sizes * most_apart + 1e-9
    for column in ("key", *same):
        met &= F.col(f"a.{column}") == F.col(f"b.{column}")
    close = a.join(b, met).select(F.col("a.name").alias("name"), F.col("b.name").alias("other"), *[f"a.{c}" for c in same]).distinct()
    one = names.select("name", F.col("pieces").alias("one")).distinct()
    two = others.select(F.col("name").alias("other"), F.col("pieces").alias("two")).distinct()
    shared = F.size(F.array_intersect("one", "two"))
    similarity = shared / (F.size("one") + F.size("two") - shared)
    found = close.join(one, "name").join(two, "other").select("name", "other", *same, similarity.alias("similarity"))
    return found.filter(F.col("similarity") >= similar_from)


def same_person_profiles(profiles: DataFrame, similar_from: float = SIMILAR_FROM) -> DataFrame:
    """Pairs of player ids with similar names whose birth dates are equal or not both known.

    Names without words take no part. Where both birth dates are known, only
    names of players born on the same day are compared; the few players without
    a birth date are compared with all.
    """
    spark, folder = profiles.sparkSession, work_dir(profiles.sparkSession, "identities")
    named = profiles.select("player_id", F.col("date_of_birth").alias("born"), _pieces("name").alias("pieces")).filter(F.size("pieces") > 0)
    named.select("player_id", "born", "pieces", F.array_join("pieces", "|").alias("name")).write.parquet(f"{folder}/players")
    players = spark.read.parquet(f"{folder}/players")
    with_keys(players.select("name", "pieces").distinct(), similar_from).write.parquet(f"{folder}/names")
    names = spark.read.parquet(f"{folder}/names")

    one = players.select(F.col("player_id").alias("player_id_a"), F.col("born").alias("born_a"), "name")
    two = players.select(F.col("player_id").alias("player_id_b"), F.col("born").alias("born_b"), F.col("name").alias("other"))
    ordered = F.col("player_id_a") < F.col("player_id_b")

    dated = names.join(players.filter("born is not null").select("name", "born").distinct(), "name")
    born_alike = similar_names(dated, dated, ["born"], similar_from)
    first = one.withColumnRenamed("born_a", "born").join(born_alike, ["name", "born"])
    known = first.join(two.withColumnRenamed("born_b", "born"), ["other", "born"]).filter(ordered)

    undated = names.join(players.filter("born is null").select("name").distinct(), "name")
    first = one.filter("born_a is null").join(similar_names(undated, names, similar_from=similar_from), "name")
    # Two players without a birth date meet twice, once from either side.
    unknown = first.join(two, "other").filter(ordered | (F.col("born_b").isNotNull() & (F.col("player_id_a") > F.col("player_id_b"))))
    ids = F.least("player_id_a", "player_id_b"), F.greatest("player_id_a", "player_id_b")
    return known.select("player_id_a", "player_id_b", "similarity", F.lit(True).alias("same_birth_date")).union(
        unknown.select(*ids, "similarity", F.lit(False))
    )
