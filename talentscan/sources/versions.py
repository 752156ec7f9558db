"""Stored tables that are replaced, whole or part by part, with no moment in which rows are missing.

New rows go to a folder of their own. Only then does one small file in the
table's log name that folder as the current one. A reader sees the old rows or
the new ones, and a run that stops halfway changes nothing. One job at a time
may write a table. Folders that are no longer current stay in place, for readers
that still use them; ``current_folders`` tells which ones are in use.

Readers that don't know this layout use a view of the catalog, which ``show``
points at the current rows. Everything lies in a folder that Spark's readers skip,
so reading the table's path directly fails instead of mixing versions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "part string, number long, folder string"
LOG, DATA = "_versions/log", "_versions/data"
#: The one part of a table that is always replaced whole.
WHOLE = "whole"


def _log(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{path}/{LOG}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def current_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder below ``path`` that holds each part now; parts without rows are left out."""
    latest = _log(spark, path).groupBy("part").agg(F.max_by("folder", "number").alias("folder"))
    return {row.part: row.folder for row in latest.filter("folder is not null").collect()}


def new_folder(spark: SparkSession, path: str) -> tuple[int, str]:
    """The number and folder of the next version of a table."""
    number = (_log(spark, path).agg(F.max("number")).first()[0] or 0) + 1
    return number, f"{DATA}/version={number:08d}-{uuid.uuid4().hex}"


def switch(spark: SparkSession, path: str, parts: Iterable[str], number: int, folder: str | None) -> None:
    """Makes ``folder`` the current one of the given parts, by adding one file to the log; None empties them."""
    rows = spark.createDataFrame([(part, number, folder) for part in parts], LOG_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(f"{path}/{LOG}")


def replace_whole(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replaces all rows of the table."""
    number, folder = new_folder(df.sparkSession, path)
    df.write.format(fmt).save(f"{path}/{folder}")
    switch(df.sparkSession, path, [WHOLE], number, folder)


def read_whole(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current rows of a table that is replaced whole."""
    return spark.read.format(fmt).load(f"{path}/{current_folders(spark, path)[WHOLE]}")


def replace_parts(df: DataFrame, path: str, column: str, parts: Iterable[int | str]) -> None:
    """Replaces the given parts, of which ``df`` holds rows of each, and leaves the others alone.

    A ``df`` without any row empties the parts. Rows are gathered by part before they are
    written, so that a part has few files; large parts are still written by several tasks.
    """
    number, folder = new_folder(df.sparkSession, path)
    written = Observation()
    gathered = df.observe(written, F.count(F.lit(1)).alias("rows")).hint("rebalance", F.col(column))
    gathered.write.partitionBy(column).parquet(f"{path}/{folder}")
    switch(df.sparkSession, path, map(str, parts), number, folder if written.get["rows"] else None)


def replace_part(df: DataFrame, path: str, column: str, part: int | str) -> None:
    """Replaces one part by all rows of ``df``, which need not hold the column."""
    number, folder = new_folder(df.sparkSession, path)
    df.write.parquet(f"{path}/{folder}/{column}={part}")
    switch(df.sparkSession, path, [str(part)], number, folder)


def read_parts(spark: SparkSession, path: str, column: str, parts: Iterable[int | str] | None = None) -> DataFrame | None:
    """The current rows of the given parts, or of all; None if there are none. Only their files are read."""
    folders = current_folders(spark, path)
    wanted = folders if parts is None else [part for part in map(str, parts) if part in folders]
    paths = [f"{path}/{folders[part]}/{column}={part}" for part in wanted]
    if not paths:
        return None
    return spark.read.option("basePath", f"{path}/{DATA}").parquet(*paths).drop("version")


def show(like: DataFrame, path: str, view: str, column: str | None = None) -> None:
    """Points the catalog view ``view`` at the current rows, with the columns and types of ``like``.

    Give the ``column`` that splits the table into parts, or none if it is
    replaced whole. The catalog swaps the view in one step.
    """
    spark = like.sparkSession
    folders = current_folders(spark, path)
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in like.schema)
    if column is None:
        rows = f"parquet.`{path}/{folders[WHOLE]}`"
    elif folders:
        current = " OR ".join(f"(version = '{folder.split('version=')[1]}' AND `{column}` = '{part}')" for part, folder in sorted(folders.items()))
        rows = f"parquet.`{path}/{DATA}` WHERE {current}"
    else:
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in like.schema)
        rows = "VALUES (1) WHERE false"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {rows}")
