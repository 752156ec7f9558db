"""Stages of the corpus pipeline on a small table."""

from pyspark.sql import functions as F

import corpus_pipeline
from talentscan.sources.tables import read_table
from tests.conftest import tables_dir


def test_further_columns_keep_their_values(spark):
    folder = tables_dir("sf0.001")
    names = ["score", "evidence", "n_words", "spans", "items", "copies"]
    docs = read_table(spark, folder, "documents").select("*", *[F.lit(f"my {name}").alias(name) for name in names])
    for stage in (corpus_pipeline.without_toxic, corpus_pipeline.without_benchmark_passages, corpus_pipeline.mixed_to_weights):
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        assert [tuple(r) for r in left.select(names).distinct().collect()] == [tuple(f"my {name}" for name in names)]


def test_rows_that_share_an_id_are_told_apart(spark):
    # Made-up texts; ids 2 and 3 are repeated, with another and with the same text.
    story, other, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, story), (2, story), (2, other), (3, third), (3, third), (None, other + " more"), (None, None), (None, None), (5, ""), (5, "")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, row_key string")
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    texts = sorted((r.text or "")[:2] for r in left.collect())
    assert texts == ["", "", "", "", "a0", "b0", "c0"]


def test_all_stages_follow_each_other(spark):
    folder = tables_dir("sf0.001")
    shards = corpus_pipeline.run(spark, folder)
    documents = read_table(spark, folder, "documents")
    assert set(documents.columns) <= set(shards.columns) and 0 < shards.count()
    assert shards.join(documents, ["doc_id", "text"], "left_anti").count() == 0
    empty = documents.filter("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
