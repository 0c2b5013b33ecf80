"""Draw documents that resemble a target collection, by importance weights.

Each feature (a run of words) falls into one of some thousand buckets.  A
bucket's gain says how much more frequent it is in the target than in the
corpus; a document's weight is the sum of gains over its features.  Weights are
whole numbers and exact: bucket counts are cut into bit planes, which meet the
gains' bit planes by AND and a count of the set bits.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from scrubframe.functions.ranks import with_position
from scrubframe.llm.words import NOT_ALPHANUMERIC, pieces, run_fits, split_words, word_strings
from scrubframe.session import materialize

#: Rows whose bucket counts are held at once.
ROWS_AT_ONCE = 64


def _features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of each feature, and each text's number of words."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    single, text_of = word_strings(words), words.text_of()
    of, bucket = [], []
    for k in range(1, longest + 1):
        n = max(0, len(words) - k + 1)
        fits = np.flatnonzero(run_fits(words, k))
        run = single if k == 1 else pc.binary_join_element_wise(*[single[i:i + n].take(fits) for i in range(k)], pa.scalar(" ", pa.large_string()))
        coded = run.dictionary_encode()
        known = np.array([zlib.crc32(w.as_buffer()) % buckets for w in coded.dictionary], np.int64)
        of.append(text_of[fits])
        bucket.append(known[coded.indices.to_numpy()])
    return np.concatenate(of), np.concatenate(bucket), words.counts()


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                total += np.bincount(_features(piece["text"], longest, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy(int)] = found["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log-ratio of each bucket's shares in target and corpus, rounded down; every count is one higher than found."""
    whole, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * whole / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def bit_planes(values: np.ndarray) -> list[np.ndarray]:
    """One row of packed bits per row of ``values`` for each binary digit, lowest first."""
    def pack(bits):
        packed = np.packbits(bits.astype(bool), axis=-1)
        return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)
    return [pack(values >> d & 1) for d in range(int(values.max(initial=0)).bit_length())]


def exact_weights(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """The sum of ``gains`` over each row of bucket ``counts``."""
    signed = [(1, bit_planes(np.maximum(gains, 0))), (-1, bit_planes(np.maximum(-gains, 0)))]
    total = np.zeros(len(counts), np.int64)
    for d, held in enumerate(bit_planes(counts)):
        for sign, planes in signed:
            for e, plane in enumerate(planes):
                total += sign * (np.bitwise_count(held & plane).sum(axis=1, dtype=np.int64) << (d + e))
    return total


def weigh(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", longest: int = 1) -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight`` of every row's whole ``text``."""
    buckets = len(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in (p.slice(at, ROWS_AT_ONCE) for p in pieces(batch, "text") for at in range(0, len(p), ROWS_AT_ONCE)):
                of, bucket, n_words = _features(piece["text"], longest, buckets)
                counts = np.bincount(of * buckets + bucket, minlength=len(piece) * buckets).reshape(len(piece), buckets)
                yield pa.RecordBatch.from_arrays([piece["key"], pa.array(n_words), pa.array(counts.sum(axis=1)), pa.array(exact_weights(counts, gains))],
                                                 ["key", "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(f"`{key}`").alias("key"), "text")
            .mapInArrow(run, f"key {kind}, n_words long, n_features long, weight long").withColumnRenamed("key", key))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", percent: int = 10, least_words: int = 20,
             longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents, likelier ones first, without replacement.

    Returns ``key``, ``n_features``, ``weight``, ``score`` and ``rank`` for
    every row: documents with the highest scores are drawn, and ``rank``
    numbers them from 1 (null: not drawn).  The score adds to the weight a
    Gumbel-distributed number that depends on ``seed`` and ``key`` alone, so
    that the draw follows the weights and can be repeated.

    Documents of fewer than ``least_words`` words are never drawn.  Null and
    empty texts have no features and weight 0; a null key counts as an empty
    one in the random number.  Repeated rows are drawn one by one, other
    columns are ignored, texts may be of any length, and with no rows, or no
    target texts, the result is defined all the same.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    weighed = materialize(weigh(docs.select(F.col(f"`{key}`").alias("id"), "text"), gains, "id", longest)
                          .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "weights")
    drawn = weighed.filter(F.col("n_words") >= least_words).count() * percent // 100
    order = weighed.withColumn("out", F.col("n_words") < least_words).withColumn("down", -F.col("score"))
    return (with_position(order, ["out", "down", "id"], name="place")
            .select(F.col("id").alias(key), "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank")))
