"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentscan.llm.running import with_running_totals
from talentscan.session import checkpoint_root

#: Bytes that a stored document takes besides its text.
ROW_BYTES = 8


def balanced_shards(
    documents: DataFrame, shards: int, size: Column, id_column: str = "doc_id", tie: Column | None = None
) -> DataFrame:
    """Cuts the documents, in the order of their ids, into ``shards`` runs of nearly equal size.

    Global prefix sums of ``size`` place every document, and it goes to the
    shard in which its middle byte falls, so a shard misses its equal share by
    no more than one document. Adds ``shard`` (from 0) and ``slot``, the
    document's position inside its shard; columns of those names are replaced.
    Null sizes count as 0. Documents without an id come first, and ``tie``
    orders rows that share an id.

    Only ids, ties and sizes are sorted and summed. The documents themselves
    move once, to meet their places; rows equal in all three take consecutive ones.
    """
    key = F.struct(
        F.col(id_column).alias("id_"),
        (F.lit(0) if tie is None else tie).alias("tie_"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size_"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("id_", "tie_", "size_")]
    checkpoint_root(documents.sparkSession)
    narrow = documents.select(key.alias("key_")).select("key_.*").checkpoint()  # so that the range sampling reads no texts
    placed, total, _ = with_running_totals(narrow, order, "size_")

    def shard_of(before: Column, size: Column) -> Column:
        middle = (before * 2 + size).cast("decimal(38,0)") * shards / max(2 * total, 1)
        return F.least(F.floor(middle), F.lit(shards - 1)).cast("int")

    starts = placed.groupBy(shard_of(F.col("before_"), F.col("size_")).alias("shard_")).agg(F.min("position_").alias("start_"))
    first = placed.groupBy(F.struct("id_", "tie_", "size_").alias("key_")).agg(
        F.min("before_").alias("before_"), F.min("position_").alias("position_")
    )
    copy = F.row_number().over(Window.partitionBy("key_").orderBy("key_")) - 1
    rows = documents.select(F.struct(*documents.columns).alias("row_"), key.alias("key_")).withColumn("copy_", copy)
    rows = rows.join(first, "key_")
    rows = rows.withColumn("shard_", shard_of(F.expr("before_ + copy_ * key_.size_"), F.col("key_.size_")))
    rows = rows.join(F.broadcast(starts), "shard_")  # one row per shard
    kept = [F.col("row_").getField(c).alias(c) for c in documents.columns if c not in ("shard", "slot")]
    return rows.select(*kept, F.col("shard_").alias("shard"), F.expr("position_ + copy_ - start_").alias("slot"))
