"""A stored table of current appearances, kept up to date by merging scrape batches.

Without a table format that supports MERGE, the store is a Parquet folder
partitioned by a bucket derived from the appearance id (its game id, in
ranges), so an appearance and all its corrections always live in the same
bucket. A merge rewrites only the buckets its batch touches:

1. list the buckets of the batch and read only their files,
2. union them with the batch and keep the latest version of each id,
3. write the result to a new folder, then
4. name that folder as the current one of those buckets.

A merge that stops before the last step leaves the store as it was.

Keeping the latest version is associative and idempotent: merging a batch
twice changes nothing, and how rows are split into batches does not matter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscan.operators.ingest import latest_version
from talentscan.sources import versions

BUCKET_COLUMN = "store_bucket"
GAMES_PER_BUCKET = 50_000


def store_bucket(appearance_id: Column, games_per_bucket: int = GAMES_PER_BUCKET) -> Column:
    """Bucket of an appearance id ``GAMEID_PLAYERID``: its game id range, -1 if unreadable."""
    game = F.split(appearance_id, "_").getItem(0).try_cast("bigint")
    return F.coalesce(F.floor(game / F.lit(games_per_bucket)), F.lit(-1))


def write_base(batch: DataFrame, path: str) -> None:
    """Creates the store from a first batch, one row per appearance id."""
    merge_batch(batch.sparkSession, path, batch)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The stored appearances without the bucket column."""
    return read_buckets(spark, path).drop(BUCKET_COLUMN)


def read_buckets(spark: SparkSession, path: str, buckets: Iterable[int] | None = None) -> DataFrame:
    """The stored appearances of some buckets, or of all, with the bucket column."""
    stored = versions.read_parts(spark, path, BUCKET_COLUMN, buckets)
    if stored is None:
        raise ValueError(f"no appearances stored at {path}")
    return stored


def merge_batch(spark: SparkSession, path: str, batch: DataFrame) -> list[int]:
    """Inserts unknown ids and replaces stored rows only by later versions; returns the buckets it touched.

    The first merge into a path that holds no store yet creates it. A batch
    without rows changes nothing.
    """
    bucket = store_bucket(F.col("appearance_id"))
    touched = [row[0] for row in batch.select(bucket).distinct().collect()]
    if not touched:
        return touched
    stored = versions.read_parts(spark, path, BUCKET_COLUMN, touched)
    rows = batch if stored is None else stored.select(*batch.columns).unionByName(batch)
    merged = latest_version(rows, "appearance_id", "scraped_at").withColumn(BUCKET_COLUMN, bucket)
    versions.replace_parts(merged, path, BUCKET_COLUMN, touched)
    return touched
