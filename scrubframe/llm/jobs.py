"""Ready-made jobs over a folder of corpus tables.

Each takes ``(spark, data_dir)`` and reads ``documents``, ``embeddings``,
``pages``, ``benchmark`` or ``labels`` from there.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from scrubframe.llm import (articles, compression, contamination, copies, licenses, neighbours, phrases, quality, resampling, secrets,
                            shards, similar, tokens)
from scrubframe.session import output_root
from scrubframe.sources.tables import load

RANKS = "byte_bpe_50k.tiktoken"


def rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def id_rest(n: int):
    """A remainder of each document's id that does not depend on its order."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and places, and a digest of the places
    of the three basic kinds.  Each folder has a ledger of its own, so that a
    later run scans only new texts, and all of them for new rules."""
    ledger = f"{output_root(spark).rstrip('/')}/secret-ledger/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    found = secrets.scan_versions(load(spark, data_dir, "documents"), ledger)
    spell = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    base = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in base],
                        F.sha2(spell(F.filter("findings", lambda f: f["kind"].isin(*base))), 256).alias("base_sha256"), spell("findings").alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = load(spark, data_dir, "embeddings")
    index, centre = neighbours.build_index(vectors)
    return neighbours.nearest(index, centre, vectors.filter("vec_id % 20 = 0"), k=20)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document: where named phrases stand, and labels."""
    docs = load(spark, data_dir, "documents")
    found = F.coalesce("licenses", F.array().cast(licenses.LICENSES))
    phrases = F.filter("licenses", lambda x: x["phrase"])
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(F.transform(c, lambda x: x["label"]))), ",")
    return (licenses.count_words(docs).join(licenses.find_licenses(docs), "row", "left").withColumn("licenses", found)
            .select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                    F.array_min(F.transform(phrases, lambda x: x["start"])).alias("first_word"),
                    F.array_max(F.transform(phrases, lambda x: x["start"])).alias("last_word"),
                    labels(phrases).alias("base_labels"), labels("licenses").alias("labels"),
                    F.coalesce(F.array_max(F.transform("licenses", lambda x: x["share"])), F.lit(0.0)).alias("score")))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, in runs of ten words."""
    found = contamination.find_passages(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    return compression.score_texts(load(spark, data_dir, "documents"), id_rest(7) == 2)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return articles.extract_articles(load(spark, data_dir, "pages"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar.similar_groups(load(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = load(spark, data_dir, "documents")
    model = quality.train(docs, load(spark, data_dir, "labels"), id_rest(5) != 0)
    return (quality.score(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(id_rest(5) == 0, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of equal counts, equal texts together."""
    placed = shards.even_shards(load(spark, data_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of their bytes."""
    return tokens.token_digests(load(spark, data_dir, "documents"), rank_file())


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with exactly equal texts, of which the largest id stays."""
    return copies.find_copies(load(spark, data_dir, "documents"), largest=True)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resampling.resample(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases.mine_phrases(load(spark, data_dir, "documents"))
