"""Running totals over a whole table in a global order, without a task that sees all rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentscan.session import checkpoint_root


def _within_partition(amount: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total, rows = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            values = batch.column(amount).to_numpy(zero_copy_only=False).astype(np.int64)
            sums = np.cumsum(values) + total
            columns = [
                *batch.columns,
                pa.array(np.full(len(values), part, np.int64)),
                pa.array(sums - values),
                pa.array(np.arange(rows, rows + len(values))),
            ]
            if len(values):
                total, rows = int(sums[-1]), rows + len(values)
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "part_", "before_", "position_"])

    return run


def with_running_totals(rows: DataFrame, order: Sequence[Column], amount: str) -> tuple[DataFrame, int, int]:
    """Adds ``before_``, the sum of ``amount`` over all earlier rows, and ``position_``, their number.

    Rows are range-partitioned and sorted by ``order``, summed inside each
    partition and written to the shared checkpoint folder, so that later reads
    see the same partitions. The totals of the partitions, one row each, then
    shift the local sums. Also returns the total amount and number of rows.
    ``amount`` is a long column without nulls.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    schema = T.StructType([*rows.schema.fields, *[T.StructField(c, T.LongType()) for c in ("part_", "before_", "position_")]])
    local = ranged.mapInArrow(_within_partition(amount), schema).checkpoint()
    totals = local.groupBy("part_").agg(F.sum(amount), F.count(F.lit(1))).orderBy("part_").collect()
    offsets, amount_before, rows_before = [], 0, 0
    for part, part_amount, part_rows in totals:
        offsets.append((part, amount_before, rows_before))
        amount_before, rows_before = amount_before + part_amount, rows_before + part_rows
    offsets = spark.createDataFrame(offsets, "part_ long, amount_ long, rows_ long")
    placed = local.join(F.broadcast(offsets), "part_")
    placed = placed.withColumns({"before_": F.expr("before_ + amount_"), "position_": F.expr("position_ + rows_")})
    return placed.drop("part_", "amount_", "rows_"), amount_before, rows_before
