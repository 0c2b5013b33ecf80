"""Positions and exact quantiles without funnelling a group into one task.

A window ``row_number() over (partition by g order by k)`` sends every row of
a group to one task, and the built-in ``percentile`` merges every distinct
value of a group in one task.  Both break when one group holds a large share
of the table.  :func:`with_position` instead range-partitions the rows on
``(group, order)``, so a large group is spread over many tasks, numbers the
rows inside each task, and adds the counts of earlier tasks, which come from
a small per-task table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .names import c, fresh_name


def _as_cols(names: Sequence[str | Column]) -> list[Column]:
    return [c(n) if isinstance(n, str) else n for n in names]


def with_position(df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = (),
                  name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add the 0-based rank of each row within its group, in ``order_by`` order.

    Rows that tie on ``order_by`` get distinct, arbitrary positions.  The
    order columns should therefore be unique per group when positions must be
    reproducible; ties never matter for quantiles.
    """
    return _ranked(df, order_by, group_by, name, num_partitions)[0]


def _ranked(df: DataFrame, order_by: Sequence[str], group_by: Sequence[str],
            name: str, num_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    group_by, order_by = list(group_by), list(order_by)
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid, mid = fresh_name(df, "_pid"), fresh_name(df, "_mid")
    first, before = fresh_name(df, "_first"), fresh_name(df, "_before")
    keys = _as_cols(group_by + order_by)
    ranged = (df.repartitionByRange(num_partitions, *keys)
                .sortWithinPartitions(*keys)
                .withColumn(pid, F.spark_partition_id())
                .withColumn(mid, F.monotonically_increasing_id()))
    # The ranked rows feed both the per-task counts and the final join.  A
    # recomputation could sample different range bounds (upstream shuffles do
    # not fix row order), so both must read one written copy.
    ranged = materialize(ranged, "ranked")
    # One row per (task, group): a table the size of the partition count plus
    # the group count, never of the data.
    per_task = ranged.groupBy(pid, *group_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min(mid).alias(first))
    w = (Window.partitionBy(*_as_cols(group_by)) if group_by else Window.partitionBy())
    offsets = per_task.select(pid, *group_by, first, "_n").withColumn(
        before,
        F.coalesce(F.sum("_n").over(w.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).drop("_n")
    joined = ranged.join(offsets, on=[pid, *group_by], how="inner")
    ranked_rows = (joined.withColumn(name, (F.col(before) + F.col(mid) - F.col(first)).cast("long"))
                         .drop(pid, mid, first, before, "_n"))
    return ranked_rows, per_task.select(*group_by, "_n")


def quantile_ranks(n: Column, p: float) -> tuple[Column, Column, Column]:
    """For ``n`` values and probability ``p``: the two 0-based ranks around
    ``(n - 1) * p`` and the weight of the upper one (linear interpolation)."""
    pos = (n - 1) * F.lit(float(p))
    lo = F.floor(pos).cast("long")
    hi = F.ceil(pos).cast("long")
    return lo, hi, pos - lo


def running_totals(values: DataFrame, group_by: Sequence[str], value: str, name: str = "before") -> DataFrame:
    """Distinct values per group with ``n``, how often each occurs, and the
    number of smaller values in its group; nulls come first.

    A value is one row however frequent it is, so neither a large group nor a
    dominant value ends up in one task.
    """
    group_by = list(group_by)
    spark = values.sparkSession
    keys = _as_cols([*group_by, value])
    counted = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    # Range bounds are sampled, so both uses must read one written copy.
    counted = materialize(counted.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)
                                 .withColumn("_pid", F.spark_partition_id()), "value_counts")
    groups = _as_cols(group_by)
    upto = lambda *by: Window.partitionBy(*groups, *by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counted.groupBy(*groups, "_pid").agg(F.sum("n").alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(upto("_pid")), F.lit(0))).drop("_n"))
    return (counted.withColumn(name, F.coalesce(F.sum("n").over(upto("_pid", c(value))), F.lit(0)))
            .join(offsets, ["_pid", *group_by]).withColumn(name, F.col(name) + F.col("_offset")).drop("_pid", "_offset"))


def exact_quantiles(values: DataFrame, group_by: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Exact linear-interpolated quantiles of ``value`` per group.

    ``values`` holds one row per value (nulls are ignored).  The result has
    the group columns plus ``q0, q1, ...`` for each probability; groups
    without values are absent.
    """
    vals = values.select(*[c(g) for g in group_by], c(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    return quantiles_of(running_totals(vals, group_by, "_v"), group_by, "_v", probs)


def quantiles_of(totals: DataFrame, group_by: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """:func:`exact_quantiles` of values that :func:`running_totals` has counted."""
    group_by = list(group_by)
    sizes = totals.groupBy(*_as_cols(group_by)).agg(F.sum("n").alias("_size"))
    placed = totals.join(sizes, group_by) if group_by else totals.crossJoin(F.broadcast(sizes))
    # The value at a rank is the smallest one with more values up to it.
    at = lambda rank: F.min(F.when(F.col("before") + F.col("n") > rank, c(value)))
    ranks = [quantile_ranks(F.col("_size"), p) for p in probs]
    found = placed.groupBy(*_as_cols(group_by)).agg(
        F.first("_size").alias("_size"), *[at(r[k]).alias(f"_{i}_{k}") for i, r in enumerate(ranks) for k in (0, 1)])
    between = lambda i, w: F.col(f"_{i}_0") + (F.col(f"_{i}_1") - F.col(f"_{i}_0")) * w
    return (found.where(F.col("_size").isNotNull())
            .select(*_as_cols(group_by), *[between(i, r[2]).alias(f"q{i}") for i, r in enumerate(ranks)]))
