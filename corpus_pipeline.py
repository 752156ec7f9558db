"""From raw documents to balanced training shards, one stage after the other.

Each stage takes the session, the documents that the stage before it left, and
the folder of the tables, and returns a DataFrame. Every result is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscan.llm import queries, sharding, toxicity
from talentscan.llm.decontamination import benchmark_hits
from talentscan.llm.near_duplicates import near_duplicates
from talentscan.session import work_dir
from talentscan.sources.tables import read_table


def _set_apart(docs: DataFrame) -> DataFrame:
    """The documents with names for all further columns that no operator gives to its own results."""
    return docs.toDF(*[c if c in ("doc_id", "text", "source") else f"given_{i}_" for i, c in enumerate(docs.columns)])


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the toxicity lexicon does not reject."""
    model = queries.toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    given = _set_apart(docs)
    kept = toxicity.with_evidence(given, model).filter(F.col("score") < queries.TOXIC_FROM)
    return kept.select(given.columns).toDF(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every near-duplicate group, and all that have no duplicate or no text.

    Rows are told apart by id and text together, so rows that share only an id
    are documents of their own. Rows equal in both are copies, of which one stays.
    """
    folder, given, key = work_dir(spark, "near_duplicates"), _set_apart(docs), F.xxhash64("doc_id", "text").alias("row_key")
    keyed, groups = given.select("*", key), near_duplicates(given.select(key, "text"), id_column="row_key")
    # Written, so that Spark knows their size before it joins the texts with them.
    groups.filter("id <> component_id").select(F.col("id").alias("row_key")).write.parquet(f"{folder}/others")
    keyed.filter("text <> ''").groupBy("row_key").count().filter("count > 1").select("row_key").write.parquet(f"{folder}/repeated")
    others, repeated = (spark.read.parquet(f"{folder}/{name}") for name in ("others", "repeated"))
    left = keyed.join(others, "row_key", "left_anti")
    if not repeated.isEmpty():
        left = left.join(repeated, "row_key", "left_anti").unionByName(left.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]))
    return left.select(given.columns).toDF(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in which no benchmark passage occurs."""
    given = _set_apart(docs)
    hits = benchmark_hits(given, read_table(spark, tables_dir, "benchmark"))
    return hits.filter(F.size("spans") == 0).select(given.columns).toDF(*docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target weight asks for, which may be never."""
    given = _set_apart(docs)
    drawn = queries.mix_documents(given, queries.text_words()).filter("copies > 0")
    return drawn.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(given.columns).toDF(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their place in contiguous shards of nearly equal size."""
    return sharding.balanced_shards(docs, queries.SHARDS, queries.text_bytes(), tie=F.xxhash64("text"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mix", mixed_to_weights),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; the results lie in a new folder below ``spark.checkpoint.dir``."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
