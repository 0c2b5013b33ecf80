"""An index of row positions: which keys stand where in a table's file order.

A page, or the row at one position, needs the rows before it counted.  The
index counts them once, per stretch of some thousand rows: each stretch has its
first and last key and the number of rows before it.  After that a page reads
the stretch it lies in, which the scan finds by its keys, and sorts no more
than that.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import c, check_column
from ..functions.ranks import running_totals
from ..functions.values import without_nan

#: Rows in a stretch; more where a single key has more.
STRETCH_ROWS = 10_000


def index_rows(df: DataFrame, order_by: str = "_row", stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """The index of ``df`` in ``order_by`` order, nulls first: ``first_key,
    last_key, has_null, before, n`` of each stretch.

    Rows that share a key are in one stretch.  The index holds for the table
    as it is; write it next to the table to use it again.
    """
    check_column(df, order_by)
    totals = running_totals(without_nan(df.select(c(order_by).alias("key"))), [], "key")
    return (totals.groupBy(F.floor(F.col("before") / stretch_rows).alias("_stretch"))
            .agg(F.min("key").alias("first_key"), F.max("key").alias("last_key"), F.max(F.col("key").isNull()).alias("has_null"),
                 F.min("before").alias("before"), F.sum("n").alias("n")).drop("_stretch"))


def row_count(index: DataFrame) -> int:
    """How many rows the indexed table has."""
    return index.agg(F.max(F.col("before") + F.col("n"))).first()[0] or 0


@dataclass
class Stretch:
    """Keys that hold some positions, and the number of rows before the first of them."""

    first_key: object
    last_key: object
    has_null: bool
    before: int

    def holds(self, key: Column) -> Column:
        within = F.lit(False) if self.first_key is None else key.between(F.lit(self.first_key), F.lit(self.last_key))
        return key.isNull() | within if self.has_null else within


def find_stretch(index: DataFrame, start: int, stop: int) -> Stretch:
    """The stretch that holds the 0-based positions from ``start`` up to ``stop``."""
    hit = index.where((F.col("before") < stop) & (F.col("before") + F.col("n") > start))
    found = hit.agg(F.min("first_key"), F.max("last_key"), F.max("has_null"), F.min("before")).first()
    return Stretch(found[0], found[1], bool(found[2]), found[3] or 0)
