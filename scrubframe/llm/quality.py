"""A quality classifier: a linear support vector machine over n-gram indicators
that are scaled by their naive Bayes log-count ratios.

An n-gram is a run of one to three bytes of the text.  Each counts once in a
text, weighs as much as its frequency differs between the classes, and the
hinge-loss model over these weights is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from scrubframe.llm import words as W

BITS = 18


class Indicators:
    """The distinct hashed n-grams of one text after another."""

    def __init__(self):
        self.last = np.zeros(1 << BITS, np.int64)

    def of(self, data: np.ndarray) -> np.ndarray:
        x = data.astype(np.uint64)
        runs = [x + np.uint64(1), (x[:-1] << np.uint64(8) | x[1:]) + np.uint64(1 << 9), (x[:-2] << np.uint64(16) | x[1:-1] << np.uint64(8) | x[2:]) + np.uint64(1 << 17)]
        grams = (W.mix(np.concatenate(runs)) >> np.uint64(64 - BITS)).astype(np.int64)
        at = np.arange(len(grams))
        self.last[grams] = at
        return grams[self.last[grams] == at]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for piece in (p for b in batches for p in W.pieces(b, "text")):
        data, offsets = W.utf8(piece["text"])
        yield piece, [data[a:z] for a, z in zip(offsets[:-1], offsets[1:])]


@dataclass
class Model:
    """Weight of each n-gram, the constant, and the curve from margin to probability."""

    weights: np.ndarray
    constant: float
    slope: float
    shift: float

    def margin(self, grams: np.ndarray, squares: np.ndarray) -> float:
        return float(self.weights[grams].sum() / np.sqrt(squares[grams].sum() + 1e-12)) + self.constant


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """How much more often each n-gram is in good texts than in bad ones."""
    counts = [np.ones(1 << BITS), np.ones(1 << BITS)]
    for grams, y in zip(texts, good):
        counts[int(y)][grams] += 1
    return np.log((counts[1] / (good.sum() + 2)) / (counts[0] / ((~good).sum() + 2)))


def descend(texts: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0, rounds: int = 12,
            seed: int = 1) -> tuple[np.ndarray, float]:
    """Weights and constant of the hinge-loss model, one dual variable at a time."""
    x = [ratios[g] / np.sqrt((ratios[g]**2).sum() + 1e-12) for g in texts]
    y = np.where(good, 1.0, -1.0)
    # Both classes weigh the same, however rare one is.
    most = cost * len(y) / 2 / np.where(good, max(1, good.sum()), max(1, (~good).sum()))
    dual, weights, constant = np.zeros(len(y)), np.zeros(len(ratios)), 0.0
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(y)):
            slack = y[i] * (weights[texts[i]] @ x[i] + constant) - 1
            new = min(max(dual[i] - slack / 2, 0.0), most[i])   # each x has length 1, and the constant adds 1
            if new != dual[i]:
                step = (new - dual[i]) * y[i]
                weights[texts[i]] += step * x[i]
                constant += step
                dual[i] = new
    return weights, constant


def probability_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the margins' classes,
    with targets a little inside 0 and 1."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30)))
        w, e = p * (1 - p) + 1e-9, p - target
        h = np.array([[(w * margins**2).sum() + 1e-3, (w * margins).sum()], [(w * margins).sum(), w.sum() + 1e-3]])
        step = np.linalg.solve(h, [(e * margins).sum() + 1e-3 * a, e.sum()])
        a, b = a - np.clip(step[0], -2, 2), b - np.clip(step[1], -2, 2)
    return float(a), float(b)


def fit(texts: list[np.ndarray], good: np.ndarray) -> tuple[Model, np.ndarray]:
    """The model, and the squared ratios that scale a text to length 1."""
    ratios = log_count_ratios(texts, good)
    squares = ratios**2
    # A fifth of the texts, unseen by a first model, gives the curve.
    aside = np.arange(len(texts)) % 5 == 0
    pick = lambda mask: ([t for t, m in zip(texts, mask) if m], good[mask])
    if len(texts) >= 50 and all(len(set(pick(m)[1].tolist())) == 2 for m in (aside, ~aside)):
        own = log_count_ratios(*pick(~aside))
        w, c = descend(*pick(~aside), own)
        first = Model(w * own, c, 1, 0)
        slope, shift = probability_curve(np.array([first.margin(t, own**2) for t in pick(aside)[0]]), pick(aside)[1])
    else:
        slope, shift = 2.0, 0.0
    w, c = descend(texts, good, ratios)
    return Model(w * ratios, c, slope, shift), squares


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the model of all rows, or none without both classes."""
    held = list(batches)
    if not held:
        return
    found = pa.Table.from_batches(held).sort_by("doc_id")
    good = found["quality"].to_numpy() == 1
    if good.all() or not good.any():
        return
    lists = found["grams"].combine_chunks()
    flat, ends = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
    model, squares = fit([flat[a:z] for a, z in zip(ends[:-1], ends[1:])], good)
    yield pa.RecordBatch.from_pylist([{"weights": model.weights, "squares": squares, "constant": model.constant, "slope": model.slope, "shift": model.shift}],
                                     pa.schema([("weights", pa.list_(pa.float64())), ("squares", pa.list_(pa.float64())),
                                                ("constant", pa.float64()), ("slope", pa.float64()), ("shift", pa.float64())]))


def train(docs: DataFrame, labels: DataFrame, trainable: Column, most: int = 8_000) -> tuple[Model, np.ndarray] | None:
    """Fit on at most ``most`` labelled documents, picked by a hash of their id
    among the labels where ``trainable`` holds.  None without both classes."""
    spark = docs.sparkSession
    chosen = (labels.filter(trainable & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).toArrow())
    if len(set(chosen["quality"].to_pylist())) < 2:
        return None

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Indicators()
        for piece, texts in _texts(batches):
            yield pa.RecordBatch.from_arrays([piece["doc_id"], piece["quality"], pa.array([own.of(t).astype(np.int32) for t in texts], pa.list_(pa.int32()))],
                                             ["doc_id", "quality", "grams"])

    # The sample meets in one task, so that only the model reaches Spark's driver.
    fitted = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .join(F.broadcast(spark.createDataFrame(chosen).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))), "doc_id")
              .mapInArrow(grams, "doc_id long, quality int, grams array<int>").repartition(1)
              .mapInArrow(_fit_rows, "weights array<double>, squares array<double>, constant double, slope double, shift double").toArrow())
    if not len(fitted):
        return None
    row = fitted.combine_chunks().to_batches()[0]
    return (Model(row["weights"].flatten().to_numpy(), *[row[c][0].as_py() for c in ("constant", "slope", "shift")]), row["squares"].flatten().to_numpy())


def score(docs: DataFrame, model: tuple[Model, np.ndarray] | None) -> DataFrame:
    """All columns of ``docs`` and ``score``, the probability of good quality.

    A null text counts as empty.  Without a model every text scores 0.5.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def estimate(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, fitted = Indicators(), held.value
        for column in texts:
            batch, out = pa.RecordBatch.from_arrays([column], ["text"]), []
            for _, parts in _texts([batch]):
                if fitted is None:
                    out += [0.5] * len(parts)
                    continue
                m, squares = fitted
                out += [1 / (1 + np.exp(-np.clip(m.slope * m.margin(own.of(t), squares) + m.shift, -30, 30))) for t in parts]
            yield pa.array(out, pa.float64())

    return docs.withColumn("score", estimate(F.coalesce("text", F.lit(""))))
