"""Rows from a CSV member of many zip archives, parsed on the executors.

Archives do not split, so parallelism comes from their number: the binary
file source packs whole archives into tasks by size, and each task opens its
archives and streams the named member in bounded chunks. Other members are
never read. Fields keep their exact text: only an unquoted empty field is
NULL, so text such as ``NA`` stays text.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

CHUNK_ROWS = 20_000
#: Python's reader refuses fields beyond 131,072 characters unless it is told otherwise.
LONGEST_FIELD = 2**31 - 1


def _member_rows(content: bytes, member: str, columns: Sequence[str]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(LONGEST_FIELD)
    with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(member) as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
        reader = csv.reader(text, quoting=csv.QUOTE_NOTNULL)
        header = next(reader)
        positions = [header.index(c) for c in columns]
        chunk = []
        for record in reader:
            chunk.append([record[i] for i in positions])
            if len(chunk) >= CHUNK_ROWS:
                yield pd.DataFrame(chunk, columns=list(columns), dtype=object)
                chunk = []
        if chunk:
            yield pd.DataFrame(chunk, columns=list(columns), dtype=object)


def read_zipped_csv(spark: SparkSession, path: str, member: str, columns: Sequence[str]) -> DataFrame:
    """One text row per CSV record of ``member`` in every archive under ``path``.

    ``path`` may be a folder or a glob. Columns are bound by header name.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    names = list(columns)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                yield from _member_rows(bytes(content), member, names)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    return archives.select("content").mapInPandas(parse, schema)
