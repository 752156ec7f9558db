"""The corpus jobs over stored tables: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscan.llm import alignment, host_trust, language, mixing, quality, sharding, toxicity
from talentscan.llm.decontamination import benchmark_hits, hit_words
from talentscan.llm.line_spread import without_boilerplate
from talentscan.llm.near_duplicates import near_duplicates
from talentscan.llm.nearest import nearest_neighbours
from talentscan.llm.page_text import main_texts
from talentscan.session import checkpoint_root
from talentscan.sources.tables import read_table

SHARDS = 24
#: Sources, in the order of their names, weigh these in turn.
SOURCE_WEIGHTS = (3, 1, 2)
#: The mix holds this share of all words, and no source or document more than this many times its own.
MIX_SHARE, MIX_COPIES = 1.5, 2
TOXIC_FROM = 0.3
#: Lines on this many sources or more are boilerplate.
BOILERPLATE_SOURCES = 5
#: Hosts and paths that editors have decided on.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def text_bytes(text: str = "text") -> Column:
    """The size of a stored document: its UTF-8 text and a fixed part."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + sharding.ROW_BYTES


def text_words(text: str = "text") -> Column:
    """The number of words between ASCII whitespace."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fold_of(id_column: str, folds: int) -> Column:
    """Deals documents into folds by a checksum of their id."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 contiguous shards of nearly equal size."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", text_bytes().alias("size"), F.crc32("text").alias("text_crc32"), F.lit("bytes").alias("law")
    )
    placed = sharding.balanced_shards(documents, SHARDS, F.col("size"), tie=F.col("text_crc32"))
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The lexicon learned from the labelled documents outside the held-out quarter."""
    labels = labels.select("doc_id", "toxic").filter(fold_of("doc_id", 4) != 2)
    return toxicity.fit(documents, labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a quarter of the labels is held out for testing."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity_model(documents, read_table(spark, tables_dir, "labels"))
    return toxicity.with_evidence(documents, model).select(
        "doc_id",
        (fold_of("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "evidence",
    )


def mix_quotas(capacities: dict[tuple, int]) -> dict:
    """The words wanted of each source, from the words of each membership pattern of one source."""
    sizes = {pattern[0]: size for pattern, size in capacities.items()}
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, name in enumerate(names)}
    return mixing.capped_shares(sizes, weights, MIX_SHARE * sum(sizes.values()), MIX_COPIES)


def mix_documents(documents: DataFrame, size: Column) -> DataFrame:
    """The documents with ``copies``, how often the mix takes each."""
    return mixing.draw(documents, F.array("source"), size, [F.col("doc_id"), size], mix_quotas, MIX_COPIES)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    checkpoint_root(spark)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", text_words().alias("size")).checkpoint()
    sizes = {(row.source,): row.total for row in documents.groupBy("source").agg(F.sum("size").alias("total")).collect()}
    targets = mix_quotas(sizes)
    targets = spark.createDataFrame(
        [(name, sizes[name,], target) for name, target in targets.items()], "source string, source_size long, target double"
    )
    drawn = mix_documents(documents, F.col("size"))
    rows = drawn.join(F.broadcast(targets), drawn["source"].eqNullSafe(targets["source"]))  # one row per source
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark passages, and of which items."""
    hits = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), ["doc_id"])
    return hits.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one its group keeps."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of the labels is held out for testing."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit(documents.filter(fold_of("doc_id", 5) != 0), F.col("doc_id"))
    found = language.identified(documents.select("doc_id", "text"), model)
    return found.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources carry."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return without_boilerplate(documents, min_sites=BOILERPLATE_SOURCES)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned without labels."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = quality.scored(documents, quality.fit(documents, F.col("doc_id")))
    return found.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).cast("int").alias("quality"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with the rule that fits its address, and the verdict of that rule or of its host's links."""
    return host_trust.judged(read_table(spark, tables_dir, "pages"), URL_RULES)


def token_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how well the corpus supports the matches.

    ``tokenizers`` is the folder of the vocabulary files, the value of TOKENIZER_DIR by default.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = alignment.aligned(
        read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", ["doc_id"]
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    supported = alignment.with_link_support(found.withColumn("groups_sha256", digest).drop("groups"))
    return supported.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = main_texts(read_table(spark, tables_dir, "pages"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
