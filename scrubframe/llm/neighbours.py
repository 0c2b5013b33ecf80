"""Nearest neighbours by inner product over randomly rotated one-bit codes.

Each vector, less the mean of all, is turned by a random rotation and kept as
one sign bit per dimension with two scalars.  From these the inner product with
any query is estimated with an error bound.  Only vectors whose upper bound
reaches a query's current k-th best are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

INDEX = "vec_id long, code binary, length double, fit double, vector array<float>"


def rotation(dim: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def clean_vectors(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared: neither null
    nor zero, with finite components only."""
    v = F.col(f"`{column}`").cast("array<float>")
    fine = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    return vectors.select(F.col(f"`{key}`").cast("long").alias("vec_id"), v.alias("vector")).filter("vec_id IS NOT NULL AND vector IS NOT NULL").filter(fine)


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def build_index(vectors: DataFrame, key: str = "vec_id", column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The codes of every comparable row, and the mean they are centred on.

    All vectors must have the length of most of them; an empty table gives an
    empty index.
    """
    rows = clean_vectors(vectors, key, column)
    found = rows.groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    dim = found["dim"] if found else 0
    if not dim:
        return rows.sparkSession.createDataFrame([], INDEX), np.zeros(0)
    rows = rows.filter(F.size("vector") == dim)
    centre = np.array(rows.agg(F.array(*[F.avg(F.col("vector")[i]) for i in range(dim)])).first()[0])
    turn = rotation(dim)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (b for b in batches if len(b)):
            rest = _matrix(b["vector"], dim) - centre
            length = np.linalg.norm(rest, axis=1)
            turned = rest @ turn / np.maximum(length, 1e-300)[:, None]
            bits = np.packbits(turned > 0, axis=1)
            # The inner product of a vector's direction with that of its code.
            fit = np.abs(turned).sum(1) / np.sqrt(dim)
            yield pa.RecordBatch.from_arrays(
                [b["vec_id"], pa.array([r.tobytes() for r in bits], pa.binary()), pa.array(length), pa.array(np.where(length > 0, fit, 1.0)),
                 b["vector"]], ["vec_id", "code", "length", "fit", "vector"])

    return rows.mapInArrow(encode, INDEX), centre


def exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Row by row inner products in double precision, added up in the order of
    the dimensions, so that equal vectors score exactly alike."""
    out = np.zeros(len(vectors))
    for i in range(vectors.shape[1]):
        out += queries[:, i].astype(np.float64) * vectors[:, i]
    return out


class _Best:
    """The k best rows of each query so far."""

    def __init__(self, n: int, k: int):
        self.k, self.least = k, np.full(n, -np.inf)
        self.query, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(x) for x in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        new = np.ones(len(ids), bool)      # a repeated row counts once
        new[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1]) | (score[1:] != score[:-1])
        query, ids, score = query[new], ids[new], score[new]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.least = self.least.copy()
        self.least[query[last]] = score[last]
        keep = rank < self.k
        self.query, self.id, self.score = query[keep], ids[keep], score[keep]


def best_of_sample(ids: np.ndarray, queries: np.ndarray, sample: pa.Table, k: int) -> _Best:
    """Each query's best rows in a sample, which the search starts from."""
    best = _Best(len(ids), k)
    if len(sample):
        v, own = _matrix(sample["vector"].combine_chunks(), queries.shape[1]), sample["vec_id"].to_numpy()
        for at in range(0, len(ids), 1024):
            score = queries[at:at + 1024] @ v.T
            score[ids[at:at + 1024, None] == own] = -np.inf
            top = np.argpartition(-score, min(k, len(own)) - 1, axis=1)[:, :k]
            i, j = np.repeat(np.arange(len(score)), top.shape[1]), top.ravel()
            i, j = i[np.isfinite(score[i, j])] + at, j[np.isfinite(score[i, j])]
            best.add(i, own[j], exact_scores(queries[i], v[j]))
    return best


def _search(queries, centre: np.ndarray, margin: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q_ids, q, start = queries.value
        best = copy(start)
        dim = q.shape[1]
        turned = (q @ rotation(dim)).astype(np.float32) / np.float32(np.sqrt(dim))
        q_length, base, rough = np.linalg.norm(q, axis=1), q @ centre, q.astype(np.float32)
        for b in batches:
            for at in range(0, len(b), 1024):
                p = b.slice(at, 1024)
                ids, v = p["vec_id"].to_numpy(), _matrix(p["vector"], dim)
                bits = np.unpackbits(np.frombuffer(b"".join(p["code"].to_pylist()), np.uint8).reshape(len(p), -1), axis=1, count=dim)
                norms = np.linalg.norm(v, axis=1)
                length, fit = p["length"].to_numpy(), p["fit"].to_numpy()
                estimate = turned @ (bits.astype(np.float32) * 2 - 1).T * (length / fit).astype(np.float32) + base[:, None].astype(np.float32)
                error = margin * length * np.sqrt(np.maximum(0, 1 - fit**2)) / fit / np.sqrt(max(1, dim - 1))
                upper = estimate + np.outer(q_length, error).astype(np.float32) + np.float32(1e-5)
                i, j = np.nonzero(upper >= best.least.astype(np.float32)[:, None])
                for s in range(0, len(i), 100_000):
                    a, c = i[s:s + 100_000], j[s:s + 100_000]
                    # Single precision is enough to leave out most of them.
                    near = np.einsum("ij,ij->i", rough[a], v[c]) >= best.least[a] - 1e-4 * q_length[a] * norms[c]
                    a, c = a[near & (q_ids[a] != ids[c])], c[near & (q_ids[a] != ids[c])]
                    score = exact_scores(q[a], v[c])
                    good = score >= best.least[a]
                    best.add(a[good], ids[c[good]], score[good])
        yield pa.RecordBatch.from_arrays([pa.array(q_ids[best.query]), pa.array(best.id), pa.array(best.score)], ["query_id", "vec_id", "score"])

    return search


def nearest(index: DataFrame, centre: np.ndarray, queries: DataFrame, k: int = 20, margin: float = 2.0,
            per_pass: int = 32_768, sample: int = 8_192, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The ``k`` rows of the index with the largest inner product for each query.

    Queries are searched in passes of about ``per_pass``, which bounds what is
    sent to the executors; each pass reads the whole index.  ``margin`` is the
    width of the error bound in standard deviations: 2 misses about one true
    neighbour in a hundred.  Each query starts from its best among ``sample`` rows of
    the index.  Rows with the query's own id are left out, ties go
    to the smaller id.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``.  Queries and rows that cannot be compared take no part, repeated
    ids count once, and an empty table gives an empty result.
    """
    spark = index.sparkSession
    wanted = clean_vectors(queries, key, column).filter(F.size("vector") == len(centre)).dropDuplicates(["vec_id"])
    passes = max(1, -(-wanted.count() // per_pass)) if len(centre) else 0
    some = index.select("vec_id", "vector").dropDuplicates(["vec_id"]).orderBy(F.xxhash64("vec_id")).limit(sample).toArrow()
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    for n in range(passes):
        own = wanted.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == n).orderBy("vec_id").toArrow()
        if len(own):
            ids, q = own["vec_id"].to_numpy(), _matrix(own["vector"].combine_chunks(), len(centre)).astype(np.float64)
            packed = spark.sparkContext.broadcast((ids, q, best_of_sample(ids, q, some, k)))
            found = found.union(index.mapInArrow(_search(packed, centre, margin), found.schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
