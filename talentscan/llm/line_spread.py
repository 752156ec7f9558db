"""Boilerplate lines, told by how many sites carry them.

A HyperLogLog sketch per line estimates its number of distinct sites. Lines
estimated near the threshold are counted exactly before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscan.session import checkpoint_root, work_dir

#: Sketches of 2**10 registers err by about 3 percent; estimates within three errors are counted exactly.
SKETCH_BITS = 10
NEAR = 0.1
#: Stripped from both ends of a line; carriage returns are left over from other systems' line ends.
WHITE_SPACE = " \t\r\x0b\x0c\u00a0\u3000"


def line_hashes(text: Column) -> Column:
    """The hash of each line of a text without the white space around it; null for a blank line."""
    bare = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return F.transform(bare, lambda line: F.when(line != "", F.xxhash64(line)))


def _written(lines: DataFrame) -> DataFrame:
    """The lines as a stored table, whose size Spark knows: few are sent to all tasks, so no common line gathers in one."""
    path = work_dir(lines.sparkSession, "lines")
    lines.write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def widespread_lines(documents: DataFrame, site: str, min_sites: int, text_column: str = "text") -> DataFrame:
    """The hashes (column ``line``) of the lines that occur on at least ``min_sites`` distinct sites.

    Documents without a site count as one site. Repeats on one site do not
    count. Lines of a single site are set aside by a plain minimum and maximum
    before any sketch is made. Sketches merge in the partial aggregation, so a
    line that a third of all documents carry costs one small row per task.
    """
    lines = documents.select(
        F.explode(F.array_distinct(line_hashes(F.col(text_column)))).alias("line"), F.xxhash64(site).alias("site")
    ).filter("line is not null")
    if min_sites < 2:
        return lines.select("line").distinct()
    shared = lines.groupBy("line").agg(F.min("site").alias("a"), F.max("site").alias("b")).filter("a <> b").select("line")
    shared = _written(shared)
    checkpoint_root(documents.sparkSession)
    spread = lines.join(shared, "line", "left_semi").groupBy("line")
    spread = spread.agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites")).checkpoint()
    low, high = min_sites * (1 - NEAR) - 1, min_sites * (1 + NEAR) + 1
    near = _written(spread.filter(F.col("sites").between(low, high)).select("line"))
    counted = lines.join(near, "line", "left_semi").distinct().groupBy("line").count()
    return spread.filter(F.col("sites") > high).select("line").union(counted.filter(F.col("count") >= min_sites).select("line"))


def without_boilerplate(
    documents: DataFrame, site: str = "source", min_sites: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents with widespread lines cut from their text, and ``lines_removed``, how many went.

    All other lines stay as they are, in their order; a text of nothing but
    boilerplate becomes empty, and a null text stays null. Rows that share an id
    lose the same lines.
    """
    widespread = _written(widespread_lines(documents, site, min_sites, text_column))
    # Rows without an id are told apart by their text. Rows that meet by chance do no harm: only widespread lines are cut.
    key = F.when(F.col(id_column).isNull(), F.xxhash64(text_column)).otherwise(F.xxhash64(id_column)).alias("id_")
    carried = documents.select(key, F.explode(F.array_distinct(line_hashes(F.col(text_column)))).alias("line"))
    carried = carried.join(widespread, "line", "left_semi").groupBy("id_").agg(F.collect_set("line").alias("cut_"))
    rows = documents.select(F.struct(*documents.columns).alias("row_"), key)
    rows = rows.join(carried, "id_", "left")
    text = F.col("row_").getField(text_column)
    lines = F.arrays_zip(F.split(text, "\n").alias("line"), line_hashes(text).alias("hash"))
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("cut_", x["hash"]), F.lit(False)))
    cleaned = F.when(F.col("cut_").isNull(), text).otherwise(F.array_join(kept["line"], "\n"))
    removed = F.when(F.col("cut_").isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    return rows.select(
        *[(cleaned if c == text_column else F.col("row_").getField(c)).alias(c) for c in documents.columns if c != "lines_removed"],
        F.coalesce(removed, F.lit(0)).alias("lines_removed"),
    )
