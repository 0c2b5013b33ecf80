"""Even shards that keep linked documents together, by balanced label propagation.

Documents start on arbitrary shards.  In each round every document with links
looks at the shards of its neighbours and asks to move to the one that holds
most of them.  Quotas for each pair of shards let about as many in as go out.
Last, the documents are put in the order of their shards and cut into equal
runs, which makes the counts even to within one and moves few documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from scrubframe.session import materialize


def _quotas(asked: np.ndarray, sizes: np.ndarray, most: float) -> np.ndarray:
    """The share of the asked moves between each two shards to grant."""
    swaps = np.minimum(asked, asked.T).astype(float)
    rest = asked - swaps
    room = np.maximum(0, most - sizes)
    wanted = rest.sum(0)
    granted = swaps + rest * np.minimum(1, room / np.maximum(1, wanted))
    return granted / np.maximum(1, asked)


def propagate(members: DataFrame, shards: int, rounds: int = 4, slack: float = 0.2) -> DataFrame:
    """``row`` and ``shard`` after some rounds.

    ``members`` has ``row`` (unique), ``shard`` to start from and ``links``, an
    array of keys; documents that share a key are neighbours.  Votes are counted
    per key and shard first, so a key that most documents share costs no more
    than one that few do.
    """
    labels = members.select("row", "shard")
    ends = members.select("row", F.explode("links").alias("link"))
    shared = ends.groupBy("link").count().filter("count > 1").select("link")
    ends = materialize(ends.join(shared, "link"), "shard-links")
    for n in range(rounds):
        sizes = np.zeros(shards)
        for r in labels.groupBy("shard").count().collect():
            sizes[r["shard"]] = r["count"]
        votes = ends.join(labels, "row").groupBy("link", "shard").agg(F.count("*").alias("votes"))
        # Among equal shards all neighbours prefer the same one.
        choice = lambda *c: F.struct("votes", F.xxhash64(*c, "shard").alias("tie"), "shard")
        liked = votes.groupBy("link").agg(F.collect_list(F.struct("shard", "votes")).alias("likes"))
        wish = (ends.join(liked, "link").select("row", "link", F.inline("likes"))
                .groupBy("row", "shard").agg(F.sum("votes").alias("votes"), F.min("link").alias("link"))
                .groupBy("row").agg(F.max(choice("link")).alias("best"), F.min("link").alias("link")).select("row", "link", F.col("best.shard").alias("to")))
        moves = materialize(wish.join(labels, "row").filter("shard != to"), "shard-moves")
        asked = np.zeros((shards, shards))
        for r in moves.groupBy("shard", "to").count().collect():
            asked[r["shard"], r["to"]] = r["count"]
        if not asked.any():
            break
        grant = _quotas(asked, sizes, sizes.sum() / shards * (1 + slack))
        share = F.element_at(F.array(*[F.lit(float(g)) for g in grant.ravel()]), (F.col("shard") * shards + F.col("to") + 1).cast("int"))
        # Neighbours draw the same lot, so that they move together.
        lot = F.pmod(F.xxhash64("link", F.lit(n)), F.lit(1 << 20)) / F.lit(1 << 20)
        granted = moves.filter(lot < share).select("row", "to")
        labels = materialize(labels.join(granted, "row", "left").select("row", F.coalesce("to", "shard").alias("shard")), "shard-labels")
    return labels


def positions(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``position``, gapless from 0 in the given order."""
    spark = rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id counts up inside each sorted range, with the range in its high bits.
    placed = materialize(rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn("_at", F.monotonically_increasing_id()), "shard-order")
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn("position", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_part", "_before", "_at"))


def even_shards(docs: DataFrame, shards: int = 16, links: list[Column] | None = None) -> DataFrame:
    """A shard and a slot for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``.  ``links`` are expressions over its
    columns; rows with an equal, non-null value are linked (by default, rows
    with equal texts).  Returns ``doc_id``, ``size`` (UTF-8 bytes of the text
    and 1), ``text_crc32``, ``shard`` and ``slot``, which counts from 0 in each
    shard.  Shard counts differ by one at most.  Null texts count as
    empty, and repeated rows are placed one by one.
    """
    links = links or [F.sha2(F.coalesce("text", F.lit("")), 256)]
    keys = F.array(*[F.xxhash64(F.lit(i), c) for i, c in enumerate(links)])
    known = F.array(*[c.isNotNull() for c in links])
    text = F.coalesce("text", F.lit(""))
    base = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.filter(keys, lambda k, i: F.get(known, i)).alias("links")), "shard-rows")
    start = base.select("row", "links", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"))
    placed = base.join(propagate(start, shards), "row").withColumn("near", F.coalesce(F.get("links", F.lit(0)), F.col("row"))).drop("links")
    total = base.count()
    cut = F.expr(f"cast(position * {shards} div {max(1, total)} as int)")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return (positions(placed.withColumnRenamed("shard", "wanted"), ["wanted", "near", "row"])
            .withColumn("shard", cut).withColumn("slot", F.col("position") - first)
            .select("doc_id", "size", "text_crc32", "shard", "slot"))
