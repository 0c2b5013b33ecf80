"""Exact copies, draws by importance, and phrases, against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

import brute
from conftest import order, pairs
from scrubframe.llm import copies, jobs, phrases, resampling
from scrubframe.sources.tables import load


def test_copies_equal_plain_groups(spark, odd_docs, sf_small):
    for docs in (odd_docs, load(spark, sf_small, "documents")):
        got = copies.find_copies(docs, largest=True).collect()
        assert order((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == order(brute.equal_texts(pairs(docs)))
        assert order((r.text_sha256, r.keep_id) for r in got if r.kept) == order({(r.text_sha256, r.keep_id) for r in got})


def test_large_group_of_copies_spans_partitions(spark):
    docs = spark.range(0, 30_000, 1, 12).select(F.col("id").alias("key"), F.when(F.col("id") % 3 > 0, "the same text").otherwise(F.concat(F.lit("text "), F.col("id") % 5000)).alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spread = copies.find_copies(docs, key="key")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = spread.groupBy("text_sha256").agg(F.count("*").alias("n"), F.min("key").alias("least"), F.first("group_size").alias("size"), F.countDistinct("keep_id", "group_size").alias("same"),
                                            F.min("keep_id").alias("keep"), F.count_if("kept").alias("kept")).collect()
    assert len(got) == 5001 and max(r.n for r in got) == 20_000
    assert all(r.n == r["size"] and r.same == 1 and r.keep == r.least and r.kept == 1 for r in got)
    places = spark.read.parquet(*spread.inputFiles()).filter("group_size > 100").groupBy("part").count().collect()
    assert len(places) > 1 and max(r["count"] for r in places) < 15_000


def test_copies_of_normalised_texts(spark, no_docs):
    docs = spark.createDataFrame([(1, "One  Two"), (2, "one two"), (3, "one\ttwo "), (4, "one")], "doc_id long, text string")
    same = lambda text: F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    assert order((r.doc_id, r.keep_id, r.kept) for r in copies.find_copies(docs, normalise=same).collect()) == [(1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True)]
    assert copies.find_copies(no_docs).count() == 0


def test_draw_equals_plain_weights(spark, odd_docs, no_docs, sf_small):
    items = load(spark, sf_small, "benchmark")
    texts = [r.text for r in items.collect()]
    for docs in (odd_docs, load(spark, sf_small, "documents")):
        got = resampling.resample(docs, items).select("doc_id", "n_features", "weight", "score", "rank").collect()
        want = brute.resampled(pairs(docs), texts)
        assert order(r[:4] for r in got) == order(r[:4] for r in want)
        assert order((r[0], r[4]) for r in got if r[4]) == order((r[0], r[4]) for r in want if r[4])
    assert resampling.resample(no_docs, items).count() == 0
    assert resampling.resample(odd_docs, no_docs).filter("weight IS NULL").count() == 0


def test_weights_from_bit_planes_are_exact():
    some = np.random.default_rng(7)
    counts, gains = some.integers(0, 2**20, (9, 77)) * (some.random((9, 77)) < 0.3), some.integers(-9000, 9000, 77)
    assert (resampling.exact_weights(counts, gains) == counts @ gains).all()


def test_pairs_of_words_as_features(spark):
    docs = spark.createDataFrame([(1, "a b a b"), (2, "a"), (3, None)], "doc_id long, text string")
    assert order(resampling.weigh(docs, np.ones(100, int), longest=2).collect()) == [(1, 4, 7, 7), (2, 1, 1, 1), (3, 0, 0, 0)]


@pytest.fixture(scope="module")
def phrase_docs(spark):
    chance = random.Random(3)
    words = ["a", "b", "The", "the", "new", "york", "Times", "é", "日本", "x-y"]
    text = lambda: "".join(chance.choice(words) + chance.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(chance.randrange(60)))
    rows = [(chance.choice(["en", "de", None]), text() + chance.choice(["", " new york times square ", "bell\x07 jar"])) for _ in range(300)]
    return spark.createDataFrame([*rows, ("en", None), ("fr", ""), ("fr", "alone")], "lang string, text string").repartition(5)


@pytest.mark.parametrize("least", [2, 12, 60])
def test_phrases_equal_plain_counts(phrase_docs, monkeypatch, least):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 2000)
    rows = [tuple(r) for r in phrase_docs.collect()]
    assert order(phrases.mine_phrases(phrase_docs, least=least, most=150).collect()) == order(brute.collocations(rows, least, most=150))


def test_phrases_of_documents(spark, odd_docs, no_docs, sf_small):
    for docs in (odd_docs, load(spark, sf_small, "documents")):
        rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
        assert order(phrases.mine_phrases(docs, least=20).collect()) == order(brute.collocations(rows, 20))
    assert phrases.mine_phrases(no_docs).count() == 0


def test_shards_list_only_phrases_that_are_frequent():
    # All pairs of these made-up words are frequent, but hardly any longer phrase is.
    vocabulary = [f"w{i}" for i in range(12)]
    ids = np.append(0, np.random.default_rng(5).integers(1, 13, 20_000)).astype(np.int32)
    words = pa.array([{"lang": "en", "word": w} for w in vocabulary])
    shard = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([phrases._packed(ids)]), phrases._one_list(words)], ["shard", "ids", "words"])
    offered = pa.Table.from_batches(phrases._offer_phrases(5)(iter([shard])))
    parts = [row for part in set(offered["part"].to_pylist())
             for row in phrases._keep_frequent(100)(offered.filter(pc.equal(offered["part"], part))).select(["part", "keys"]).to_pylist()]
    listed = pa.RecordBatch.from_arrays([shard["ids"], shard["words"], phrases._one_list(pa.array(parts))], ["ids", "words", "parts"])
    found = pa.Table.from_batches(phrases._count_frequent(5)(iter([listed]))).to_pylist()
    text = [vocabulary[i - 1] for i in ids[1:]]
    counts = Counter(" ".join(text[i:i + k]) for k in range(1, 6) for i in range(len(text) - k + 1))
    assert {row["phrase"]: row["n"] for row in found} == {phrase: n for phrase, n in counts.items() if n >= 100}


def test_scores_beyond_64_bits(spark, monkeypatch):
    counts = spark.createDataFrame([("en", "a", 3 * 10**12), ("en", "b", 2 * 10**12 + 7), ("en", "a b", 10**12 + 1)], "lang string, phrase string, f long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: (counts, spark.createDataFrame([("en", 10**14 + 3)], "lang string, n long")))
    assert phrases.mine_phrases(counts).first().score == 1000 * (10**12 + 1) * (10**14 + 3) // (3 * 10**12 * (2 * 10**12 + 7))


def test_jobs_cover_their_whole_tables(spark, sf_small):
    n = load(spark, sf_small, "documents").count()
    assert jobs.equal_documents(spark, sf_small).count() == jobs.benchmark_like_documents(spark, sf_small).count() == n
    assert jobs.document_phrases(spark, sf_small).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
