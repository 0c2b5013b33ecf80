"""Groups of near-equal texts by an exact similarity join in Jaccard space.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least ``PERCENT``; groups are what links connect.  Most texts are as far
as can be from any other, so pivots are drawn where texts do meet:

1. Of each set, the shingles with the smallest hashes are kept: so many that two
   documents that link must have several kept ones in common.  Documents with
   too few shared ones drop out.  Those that share one of their rarest form a
   region, and its smallest member is the region's pivot.
2. Each member's distance to its pivots is computed; near ones link to it.
3. Members further out are compared with those whose distance to the pivot
   differs by no more than the linking distance: the triangle inequality rules
   out all others.  Regions are cut into windows of that width, with boundary
   documents copied to the next window, and each outer document serves in turn
   as the pivot of its window.

No link between different sets is lost; equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from scrubframe.llm import words as W
from scrubframe.session import materialize

#: Bits of the filter that finds the documents whose sets are needed.
_FILTER = 1 << 23
#: Percent of a set that linked documents must share among their kept shingles.
SHARED = 5
#: Places over which the rows of one window are spread.
PLACES = 16


def document_sets(piece: pa.RecordBatch, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text in a batch.  A text of
    fewer than k words, but not none, has its whole sequence as one shingle."""
    w = W.split_words(piece["text"], W.WHITE_SPACE)
    hashes = W.word_hashes(w)
    runs = W.run_hashes(hashes, k)
    for a, z in zip(w.first[:-1], w.first[1:]):
        if z - a >= k:
            yield np.unique(runs[a:z - k + 1])
        else:
            yield W.run_hashes(hashes[a:z], z - a) if z > a else np.zeros(0, np.uint64)


def _describe(k: int, percent: int):
    """Size, identity and smallest shingles of each document's set.

    Linked sets of n and m shingles have at least ``percent`` of the larger in
    common.  So if each keeps the share that it may miss and ``SHARED`` more,
    at least ``SHARED`` of the smaller one is common to what both keep.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in W.pieces(b, "text")):
            nodes, sizes, small = [], [], []
            for s in document_sets(piece, k):
                n = len(s)
                sizes.append(n)
                nodes.append(int(W.mix(np.array([W.mix(s).sum() + np.uint64(n)], np.uint64)).view(np.int64)[0]))
                small.append(s[:n - -(-percent * n // 100) - (-SHARED * n // 100)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], piece["row"], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(small, pa.list_(pa.int64()))],
                ["doc_id", "row", "node", "size", "small"])

    return describe


def _sets(k: int, wanted):
    """The whole sets of rows that pass the filter."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for b in batches:
            slot = b["row"].to_numpy().view(np.uint64) % np.uint64(_FILTER)
            b = b.filter(pa.array((bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1))
            for piece in W.pieces(b, "text"):
                yield pa.RecordBatch.from_arrays(
                    [piece["row"], pa.array([s.view(np.int64) for s in document_sets(piece, k)], pa.list_(pa.int64()))], ["row", "shingles"])

    return sets


def row_filter(rows: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds every ``row`` (and a few others)."""
    slot = F.pmod("row", F.lit(_FILTER))
    out = np.zeros(_FILTER // 64, np.uint64)
    found = (rows.groupBy(F.shiftright(slot, 6).alias("at"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(row, {_FILTER}) % 64 as int))")).alias("bits")).toArrow())
    out[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def _join_window(percent: int):
    """Link the outer documents of one window to all its members.

    Members that are connected already count as one: an outer document is
    paired with one of them, so the pairs grow with the members only.
    """
    def join(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        outer = group[group.outer].drop_duplicates("node")
        inner = group[~group.outer].drop_duplicates("node")
        pairs = []
        if len(outer) and len(inner):
            sizes = np.array([len(s) for s in inner.shingles])
            value, at = np.unique(np.concatenate(inner.shingles.to_list()), return_inverse=True)
            starts, nodes, far = np.concatenate(([0], np.cumsum(sizes)[:-1])), inner.node.to_numpy(), inner.distance.to_numpy()
            part = np.where(inner.near, -1, np.arange(len(inner)))   # those near the pivot are connected
            for node, own, distance in zip(outer.node, outer.shingles, outer.distance):
                common = np.add.reduceat(np.isin(value, own, assume_unique=True)[at].astype(np.int64), starts)
                near = (100 * common >= percent * (sizes + len(own) - common)) & (nodes != node) & (np.abs(far - distance) <= 1.001 - percent / 100)
                parts, one = np.unique(part[near], return_index=True)
                pairs += [(node, other) for other in nodes[near][one]]
                if len(parts) > 1:
                    part[np.isin(part, parts)] = parts[0]
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return join


def _regions(members: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``shingle`` and ``node`` where nodes meet that can still link.

    ``members`` has a row for each kept ``shingle`` of a ``node``, and ``sizes``
    the ``size`` of each node's set.
    """
    meet = members.groupBy("shingle").count().filter("count > 1").select("shingle")
    members = materialize(members.join(meet, "shingle"), "similar-shared")
    # The partner may be smaller, and then needs to share less.
    least = F.greatest(F.lit(1), F.ceil(F.col("size") * percent * SHARED / 10_000 - 1e-9))
    able = members.groupBy("node").agg(F.count("*").alias("shared")).join(sizes, "node").filter(F.col("shared") >= least)
    members = members.join(able, "node")
    # With so many in common, one is left when each node's most crowded go.
    crowd = members.groupBy("shingle").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    rarest = Window.partitionBy("node").orderBy("crowd", "shingle")
    again = Window.partitionBy("node")
    return (members.join(crowd, "shingle").withColumn("nth", F.row_number().over(rarest)).withColumn("shared", F.count("*").over(again))
            .filter(F.col("nth") <= F.col("shared") - least + 1).select("shingle", "node"))


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that connect all linked nodes; ``members`` has ``shingle`` and ``node``."""
    pivots = members.groupBy("shingle").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).filter("pivot < last").drop("last")
    pairs = members.join(pivots, "shingle").select("pivot", "node").distinct()
    own = sets.select("node", "shingles")
    common = F.size(F.array_intersect("shingles", "centre"))
    all_ = F.size("shingles") + F.size("centre") - common
    cells = materialize(
        pairs.join(own, "node").join(own.select(F.col("node").alias("pivot"), F.col("shingles").alias("centre")), "pivot")
        .select("pivot", "node", F.size("shingles").alias("size"), (1 - common / all_).alias("distance"),
                (100 * common >= percent * all_).alias("near")), "similar-cells")
    near = cells.filter("near AND pivot != node").select(F.col("pivot").alias("a"), F.col("node").alias("b"))

    width = 1.001 - percent / 100
    window = F.floor(F.col("distance") / width)
    # A window may hold a large share of all rows, so its rows meet facts about
    # it in several places: each place has a copy of the facts.
    key = ["pivot", "window", "place"]
    place = F.pmod(F.xxhash64("node"), F.lit(PLACES)).cast("int").alias("place")
    copied = lambda facts: facts.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))))
    outer = cells.filter("NOT near").withColumn("window", window).select("*", place)
    # Enough parts that a task compares some hundred thousand shingles.
    busy = outer.groupBy("pivot", "window").agg(F.ceil(F.sum("size") / 300_000).alias("outer_parts"))
    inner = (cells.filter("pivot != node").withColumn("window", F.explode(F.array(window - 1, window, window + 1))).select("*", place)
             .join(copied(busy.select("pivot", "window")), key))
    parts = copied(busy.join(inner.groupBy("pivot", "window").agg(F.ceil(F.sum("size") / 300_000).alias("inner_parts")), ["pivot", "window"]))
    part = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = (outer.join(parts, key).withColumn("i", part("outer_parts")).withColumn("j", every("inner_parts")).withColumn("outer", F.lit(True))
             .select("pivot", "window", "i", "j", "node", "distance", "near", "outer")
             .unionByName(inner.join(parts, key).withColumn("i", every("outer_parts")).withColumn("j", part("inner_parts"))
                          .withColumn("outer", F.lit(False)).select("pivot", "window", "i", "j", "node", "distance", "near", "outer")))
    far = dealt.join(own, "node").groupBy("pivot", "window", "i", "j").applyInPandas(_join_window(percent), "a long, b long")
    return near.union(far).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every linked node; equal roots are connected."""
    links = materialize(links.union(links.select("b", "a")), "similar-links")
    roots = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root"))
    roots = materialize(roots, "similar-roots")
    while True:
        lower = (links.join(roots, links.b == roots.node).groupBy("a").agg(F.min("root").alias("lower")))
        step = roots.join(lower, roots.node == lower.a).select("node", "root", F.least("root", "lower").alias("next"))
        jump = roots.select(F.col("node").alias("next"), F.col("root").alias("beyond"))
        step = materialize(step.join(jump, "next", "left").select("node", "root", F.coalesce("beyond", "next").alias("next")), "similar-roots")
        if not step.filter("next != root").limit(1).count():
            return roots
        roots = step.select("node", F.col("next").alias("root"))


def similar_groups(docs: DataFrame, k: int = 4, percent: int = 85) -> DataFrame:
    """The group of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links
    lead to, a row per row.  Null and wordless texts have empty sets and link
    with nothing.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), "text")
    described = materialize(rows.mapInArrow(_describe(k, percent), "doc_id long, row long, node long, size long, small array<long>"), "similar-documents")
    filled = described.filter("size > 0")
    owners = filled.groupBy("node").agg(F.min("row").alias("row"), F.min("doc_id").alias("first"), F.first("size").alias("size"))
    members = (filled.join(owners.select("node", "row"), ["node", "row"]).dropDuplicates(["node"])
               .select("node", F.explode("small").alias("shingle")))
    members = materialize(_regions(members, owners.select("node", "size"), percent), "similar-regions")
    needed = members.select("node").distinct().join(owners, "node").select("node", "row")
    bits = spark.sparkContext.broadcast(row_filter(needed))
    sets = materialize(rows.select("row", "text").mapInArrow(_sets(k, bits), "row long, shingles array<long>")
                       .join(needed, "row").dropDuplicates(["node"]), "similar-sets")
    roots = components(_links(members, sets, percent))
    named = owners.join(roots, "node")
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = named.join(smallest, "root").select("node", "component_id")
    alone = owners.select("node", F.col("first").alias("own"))
    groups = alone.join(linked, "node", "left").select("node", F.coalesce("component_id", "own").alias("component_id"))
    return (described.drop("small", "row").join(groups, "node", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
