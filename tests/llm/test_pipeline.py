"""The stages of the corpus pipeline, one after another, on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, odd_docs, tmp_path_factory):
    """Tables made up for this test."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = odd_docs.select("doc_id", "text", "lang", F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"),
                           F.lit(0.5).alias("score"), F.lit("own").alias("findings"))   # names that stages use themselves
    passage = " ".join(f"item{i}" for i in range(12))
    leak = spark.createDataFrame([(i, text, "en", "s", 1, 0.5, "own") for i, text in [
        (50, "before it " + passage), (None, "no id but " + passage), (None, "no id but password=correcthorse9"),
        (51, "one text with secret: abcdefgh12"), (51, "another text of the same id")]], docs.schema)
    docs.unionByName(leak).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(f"item{i}" for i in range(12))), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(7, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = corpus_pipeline.materialize(out, "stage")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    everything = {*range(1, 17), 50, 51, None}
    assert kept["quality"] == everything
    assert kept["near_duplicates"] == everything - {5, 8, 9, 10}
    assert kept["benchmark_passages"] == kept["secrets"] == everything - {5, 8, 9, 10, 50}
    text = {r.doc_id: r for r in docs.collect()}
    assert "hunter2" not in text[11].text and text[11].n_chars == len(text[11].text) and text[1].text is None
    texts = [r.text or "" for r in docs.collect()]
    assert "no id but [removed]" in texts and "another text of the same id" in texts and not any("item3" in t or "abcdefgh12" in t for t in texts)
    assert {(r.score, r.findings) for r in docs.collect()} == {(0.5, "own")}
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count() and tokens.filter("doc_id = 2").first().n_tokens == 0


def test_one_row_of_each_group_stays(spark, tmp_path):
    """Repeated rows, copies without an id, and an id that two texts share."""
    text, other = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    rows = [(3, text), (2, text), (2, text), (None, text), (None, other), (None, other), (3, "a text of its own that shares its id"), (4, None), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents")
    got = corpus_pipeline.keep_one_of_each(spark, spark.read.parquet(f"{tmp_path}/documents"), "").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(2, text), (None, other), rows[6], (4, None), (4, None)]))


def test_rows_keep_their_numbers_however_files_are_split(spark, tmp_path):
    spark.range(0, 20_000, 1, 3).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 512).alias("text")).write.option("parquet.block.size", 100_000).parquet(f"{tmp_path}/documents")
    seen = []
    for size in ("10k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows = corpus_pipeline._numbered(spark.read.parquet(f"{tmp_path}/documents")).select("number", "doc.doc_id")
        seen.append((rows.rdd.getNumPartitions(), sorted(map(tuple, rows.collect()))))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert seen[0][0] > seen[1][0] and seen[0][1] == seen[1][1] and len({n for n, _ in seen[0][1]}) == 20_000


def test_short_items_drop_only_what_they_make_up(spark, tmp_path):
    """Items and texts are made up for this test."""
    long = " ".join(f"item{i}" for i in range(12))
    spark.createDataFrame([(1, "The"), (2, "new york"), (2, long)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "the whole of the text is clean"), (2, "In New York!"), (3, "the"), (4, "a day in new york"), (5, f"the {long}"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path)).collect()} == {1, 4, 6}


def test_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
