"""Headered CSV in and out, bound by column name.

Exports quote fields, double inner quotes and keep surrounding spaces (Spark
trims them by default when writing). On reading, only an unquoted
empty field is NULL; a quoted empty field stays an empty string, so text
survives a round trip exactly. Every file's header is checked against the
first one, so a file with its columns in another order fails loudly instead
of shifting values into the wrong column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The reader's spelling of NULL. No text field holds a NUL character, so only
# unquoted empty fields (which the parser reports as this value) become NULL.
_NULL_SPELLING = "\u0000"


def read_csv_text(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, multi_line: bool = False
) -> DataFrame:
    """Every field as text, columns selected by header name; extra columns are ignored.

    Files are split across tasks unless ``multi_line`` is set, which is only
    needed when quoted fields contain line breaks.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("nullValue", _NULL_SPELLING)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    if columns is None:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return df.select(*columns)


def write_csv(df: DataFrame, path: str, quote_all: bool = True) -> None:
    """Overwrites ``path`` with a headered CSV folder, inner quotes doubled."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", quote_all)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_typed_csv(spark: SparkSession, path: str, schema: Mapping[str, str]) -> DataFrame:
    """Reads a CSV folder by header name and casts each column to its type."""
    text = read_csv_text(spark, path, list(schema))
    return text.select(*[F.col(name).cast(kind).alias(name) for name, kind in schema.items()])


# Column types of the published report, in order.
REPORT_SCHEMA = {
    "player_id": "bigint",
    "goals_p90": "double",
    "assists_p90": "double",
    "yellows_p90": "double",
    "reds_p90": "double",
    "euro_bonus": "double",
    "ambi_bonus": "double",
    "height_bonus": "double",
    "contract_bonus": "double",
    "gem_score": "double",
    "market_value_in_eur": "double",
    "name": "string",
    "sub_position": "string",
    "age": "bigint",
    "height_in_cm": "int",
    "image_url": "string",
    "current_club_name": "string",
    "url": "string",
    "date": "string",
}


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """An exported report folder with its typed columns, as a dashboard loads it."""
    return read_typed_csv(spark, path, REPORT_SCHEMA)
