"""Exact copies, found by sorting all texts by their content."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from scrubframe.session import materialize

#: Characters of a text that choose its partition.  Splitters are sampled and
#: sent to the driver, so they hold no whole texts.
SPLITTER_CHARS = 32


def find_copies(docs: DataFrame, key: str = "doc_id", largest: bool = False,
                normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """For each row, which row of its group of equal texts stays.

    Returns ``key``, ``keep_id`` (the ``key`` of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).
    Texts are equal when ``normalise`` makes them the same; the smallest key
    of equal texts stays, or the ``largest``.

    Rows are range-partitioned and sorted by content, so that equal texts are
    neighbours, and each text is compared in full with the one before it.  The
    key takes part in the order, so a large group is spread over several
    partitions; only the first and last group of a partition can go on in
    another, and these are added up in a table of two rows a partition.

    A null text counts as empty.  A null key stays only where no other row has
    the text.  Of fully repeated rows exactly one is kept.  Other columns are
    ignored, texts may be of any length, and no rows give no rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    text = normalise(F.coalesce("text", F.lit("")))
    key_order = F.col("id").desc_nulls_last() if largest else F.col("id").asc_nulls_last()
    rows = docs.select(F.col(f"`{key}`").alias("id"), text.alias("text"))
    place = [F.substring("text", 1, SPLITTER_CHARS), F.xxhash64("text")]
    runs = (rows.repartitionByRange(*place, key_order).sortWithinPartitions(*place, "text", key_order)
            .select("id", "text", F.sha2("text", 256).alias("text_sha256"))
            .mapInArrow(_mark_runs, f"id {kind}, text_sha256 string, keep_id {kind}, group_size long, first boolean, edge boolean, part int"))
    runs = materialize(runs, "equal-texts")
    whole = (runs.filter("edge AND first").groupBy("text_sha256")
             .agg(F.sum("group_size").alias("whole_size"), F.min_by(F.struct("keep_id"), "part").alias("whole_keep"), F.min("part").alias("first_part")))
    # At most two rows a partition.
    return (runs.join(F.broadcast(whole), "text_sha256", "left")
            .select(F.col("id").alias(key),
                    F.when(F.col("first_part").isNull(), F.col("keep_id")).otherwise(F.col("whole_keep.keep_id")).alias("keep_id"),
                    F.coalesce("whole_size", "group_size").alias("group_size"),
                    (F.col("first") & (F.coalesce("first_part", "part") == F.col("part"))).alias("kept"), "text_sha256"))


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the runs of equal texts in a sorted partition.

    Rows of a run that has not ended are held without their texts.
    """
    part = TaskContext.get().partitionId()
    held, last, edge = [], None, True
    for batch in batches:
        if not len(batch):
            continue
        text, batch = batch["text"], batch.select(["id", "text_sha256"])
        differs = np.concatenate(([last is not None and last != text[0]], pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)))
        starts, last = np.flatnonzero(differs), text[-1]
        if not len(starts):
            held.append(batch)
            continue
        yield _run_rows([*held, batch.slice(0, starts[0])], np.zeros(1, int), edge, part)
        if len(starts) > 1:
            yield _run_rows([batch.slice(starts[0], starts[-1] - starts[0])], starts[:-1] - starts[0], False, part)
        held, edge = [batch.slice(starts[-1])], False
    if held:
        yield _run_rows(held, np.zeros(1, int), True, part)


def _run_rows(rows: list[pa.RecordBatch], starts: np.ndarray, edge: bool, part: int) -> pa.RecordBatch:
    """The rows of the runs that begin at ``starts``, with each run's first key and its size."""
    rows = pa.concat_batches(rows)
    sizes = np.diff(np.append(starts, len(rows)))
    first = np.zeros(len(rows), bool)
    first[starts] = True
    return pa.RecordBatch.from_arrays(
        [rows["id"], rows["text_sha256"], rows["id"].take(pa.array(np.repeat(starts, sizes))), pa.array(np.repeat(sizes, sizes)),
         pa.array(first), pa.array(np.full(len(rows), edge)), pa.array(np.full(len(rows), part, np.int32))],
        ["id", "text_sha256", "keep_id", "group_size", "first", "edge", "part"])
