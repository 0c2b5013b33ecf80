"""Benchmark passages inside documents, by Wu-Manber multi-pattern search.

The patterns are runs of consecutive benchmark words.  The search looks at the
last two words of each possible place: a shift table says how far the next
pattern end can be, so most places are never looked at.  Where the shift is
zero, the hash of the last words picks a bucket of patterns, a hash of the whole
run thins it out, and the words themselves are compared.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from scrubframe.llm import words as W

_BITS = 20
#: Places are searched side by side, a stretch of so many words each.
_STRETCH = 256


class Patterns:
    """Shift table and buckets for patterns of one length in words."""

    def __init__(self, length: int, owners: dict[bytes, set[int]]):
        self.length, self.block = length, min(2, length)
        self.texts = sorted(owners)
        self.owners = [np.array(sorted(owners[t])) for t in self.texts]
        hashes = W.word_hashes(W.split_words(pa.array([t.decode() for t in self.texts]), W.NOT_ALPHANUMERIC)).reshape(-1, length)
        most = length - self.block + 1
        self.shift = np.full(1 << _BITS, most, np.uint8 if most < 256 else np.int64)
        for end in range(self.block, length + 1):
            at = self._slot(W.run_hashes(hashes[:, end - self.block:end].ravel(), self.block)[::self.block])
            np.minimum.at(self.shift, at, length - end)
        whole = W.run_hashes(hashes.ravel(), length)[::length]
        order = np.argsort(whole, kind="stable")
        self.whole, self.nth = whole[order], order

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _BITS)).astype(np.int64)

    def places(self, words: W.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the pattern number of each occurrence."""
        n, b = self.length, self.block
        if len(hashes) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        slots = self._slot(W.run_hashes(hashes, b))
        # A place is the number of its last word.
        begin, stop = words.first[:-1] + n - 1, words.first[1:]
        parts = np.maximum(0, -(-(stop - begin) // _STRETCH))
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        at = np.repeat(begin, parts) + nth * _STRETCH
        until = np.minimum(at + _STRETCH, np.repeat(stop, parts))
        hits = []
        while len(at):
            shift = self.shift[slots[at - b + 1]].astype(np.int64)
            hits.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            live = at < until
            at, until = at[live], until[live]
        first = np.sort(np.concatenate(hits)) - n + 1 if hits else np.zeros(0, np.int64)
        run = np.zeros(len(first), np.uint64)
        for i in range(n):
            run = W.mix(run * W._PRIME + hashes[first + i])
        found = np.minimum(np.searchsorted(self.whole, run), len(self.whole) - 1)
        same = self.whole[found] == run
        first, found = first[same], self.nth[found[same]]
        equal = np.fromiter((b" ".join(words.word(i) for i in range(a, a + n)) == self.texts[p]
                             for a, p in zip(first.tolist(), found.tolist())), bool, len(first))
        return first[equal], found[equal]


def patterns(items: list[tuple[int, str | None]], length: int) -> list[Patterns]:
    """Search tables for every run of ``length`` words of the items; an item of
    fewer words, but not none, is one run."""
    by_length: dict[int, dict[bytes, set[int]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        w = W.split_words(pa.array([text], pa.string()), W.NOT_ALPHANUMERIC)
        own = [w.word(i) for i in range(len(w))]
        n = min(length, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            by_length[n][b" ".join(own[i:i + n])].add(item)
    return [Patterns(n, owners) for n, owners in sorted(by_length.items())]


def _search(tables, last: bool):
    """Add what ``tables`` finds to what earlier passes found."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in W.pieces(b, "text")):
            w = W.split_words(piece["text"], W.NOT_ALPHANUMERIC)
            hashes, text_of = W.word_hashes(w), w.text_of()
            edge = np.zeros(len(w) + 1, np.int64)
            items: dict[int, set[int]] = defaultdict(set)
            for t in tables.value:
                first, found = t.places(w, hashes)
                np.add.at(edge, first, 1)
                np.add.at(edge, first + t.length, -1)
                for d, p in set(zip(text_of[first].tolist(), found.tolist())):
                    items[d].update(t.owners[p].tolist())
            hit = np.cumsum(edge[:-1]) > 0
            covered, found = [], []
            for i, (a, z, words, ids) in enumerate(zip(w.first[:-1], w.first[1:], piece["covered"], piece["items"])):
                own = np.flatnonzero(hit[a:z])
                covered.append(np.union1d(own, words.as_py()).astype(np.int32) if len(words) else own.astype(np.int32))
                found.append(sorted(items[i].union(ids.as_py())) if i in items else ids.as_py())
            yield pa.RecordBatch.from_arrays(
                [piece["key"], pa.nulls(len(piece), pa.string()) if last else piece["text"], pa.array(w.counts(), pa.int64()),
                 pa.array(covered, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.int64()))],
                ["key", "text", "n_words", "covered", "items"])

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10, key: str = "doc_id",
                  items_per_pass: int = 50_000) -> DataFrame:
    """The benchmark items that occur in every document, and how many of its
    words they cover.

    ``docs`` needs a whole-number ``key`` and ``text``, ``benchmark`` ``item_id``
    and ``text``; other columns are ignored, null texts have no words, and
    repeated rows are answered one by one.  The benchmark is searched in passes
    of about ``items_per_pass`` items, which bounds the tables sent to the
    executors; the usual benchmark needs one.  Returns ``key``, ``n_words``,
    ``n_hit`` and ``items`` (sorted ids).
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").filter("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    passes = max(1, -(-items.count() // items_per_pass))
    out = docs.select(F.col(f"`{key}`").cast("long").alias("key"), "text",
                      F.array().cast("array<int>").alias("covered"), F.array().cast("array<long>").alias("items"))
    for n in range(passes):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).collect()
        tables = spark.sparkContext.broadcast(patterns([tuple(r) for r in own], length))
        out = out.mapInArrow(_search(tables, n == passes - 1),
                             "key long, text string, n_words long, covered array<int>, items array<long>")
    return out.select(F.col("key").alias(key), "n_words", F.size("covered").cast("long").alias("n_hit"), "items")
