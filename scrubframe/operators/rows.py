"""Row filters: missing values, outliers, duplicates, deletion and paging.

"File order" is the order of an explicit column (``order_by``), never the
physical order of a partition.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import c, check_column, data_columns, fresh_name
from ..functions.ranks import exact_quantiles
from ..functions.values import is_missing, is_numeric_type, without_nan
from .positions import find_stretch, index_rows, row_count

PAGE_SIZE = 50


def remove_nulls(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is null or NaN."""
    check_column(df, column)
    return without_nan(df.where(~is_missing(df, column)))


def fences_of(df: DataFrame, column: str, k: float = 1.5, max_rows: int | None = None) -> DataFrame:
    """One row ``(q1, q3, lower_fence, upper_fence)``; nulls when the column
    has no values.  Quartiles interpolate linearly at rank (n - 1) * p.
    ``max_rows``, when known, bounds the table size and lets small tables
    skip a counting pass."""
    check_column(df, column)
    if not is_numeric_type(df.schema[column].dataType):
        raise ValueError(f"column {column!r} is not numeric")
    vals = without_nan(df.select(c(column).cast("double").alias("v")))
    q = exact_quantiles(vals, [], "v", [0.25, 0.75]).agg(
        F.max("q0").alias("q1"), F.max("q1").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return q.select("q1", "q3", (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
                    (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"))


def filter_fences(df: DataFrame, column: str, lower, upper) -> DataFrame:
    """Keep rows whose ``column`` is missing or within ``[lower, upper]``."""
    clean = without_nan(df)
    if lower is None or upper is None:
        return clean
    v = c(column)
    return clean.where(v.isNull() | v.between(F.lit(lower), F.lit(upper)))


def remove_outliers(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Drop rows whose ``column`` lies strictly outside the ``k``-IQR fences
    computed once on the input; rows where it is missing stay."""
    fences = fences_of(df, column, k)
    clean = without_nan(df)
    v = c(column)
    # ``fences`` is one row.
    joined = clean.crossJoin(F.broadcast(fences.select("lower_fence", "upper_fence")))
    keep = (v.isNull() | F.col("lower_fence").isNull()
            | ((v >= F.col("lower_fence")) & (v <= F.col("upper_fence"))))
    return joined.where(keep).select(*[c(n) for n in df.columns])


def dedup_by_column(df: DataFrame, column: str, order_by: str = "_row") -> DataFrame:
    """Keep the first row in ``order_by`` order for each value of ``column``;
    nulls form one group.

    A min over ``struct(order, row)`` per key is partially aggregated before
    the shuffle, so a key that fills a third of the table is reduced to one
    row per task first.
    """
    check_column(df, column)
    check_column(df, order_by)
    clean = without_nan(df)
    others = [n for n in df.columns if n != order_by]
    key = fresh_name(df, "_key")
    first = fresh_name(df, "_first")
    picked = (clean.select(c(column).alias(key), F.struct(c(order_by), *[c(n) for n in others]).alias("_r"))
                   .groupBy(key).agg(F.min("_r").alias(first)))
    return picked.select(*[F.col(f"{first}.{_q(n)}").alias(n) for n in df.columns])


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def dedup_rows(df: DataFrame, order_by: str = "_row") -> DataFrame:
    """Keep the first copy in ``order_by`` order of each fully identical row
    (data columns equal, null equal to null, NaN equal to null)."""
    check_column(df, order_by)
    clean = without_nan(df)
    cols = data_columns(df, order_by)
    out = clean.groupBy(*[c(n) for n in cols]).agg(F.min(c(order_by)).alias(order_by))
    return out.select(*[c(n) for n in df.columns])


def delete_row(df: DataFrame, position: int, order_by: str = "_row", index: DataFrame | None = None) -> DataFrame:
    """Drop the row at a 0-based ``position`` in ``order_by`` order.

    Raises ``IndexError`` when the position is outside the table.  With the
    table's ``index`` (see :mod:`.positions`) only one stretch of rows is read
    to find the row's key; without one, the index is made first.
    """
    check_column(df, order_by)
    index = index_rows(df, order_by) if index is None else index
    n = row_count(index)
    if position < 0 or position >= n:
        raise IndexError(f"row {position} is outside a table of {n} rows")
    held = find_stretch(index, position, position + 1)
    clean = without_nan(df)
    hit = clean.where(held.holds(c(order_by))).select(c(order_by).alias("_k")).orderBy("_k").offset(position - held.before).first()
    return clean.where(~c(order_by).eqNullSafe(F.lit(hit["_k"])))


def resolve_page(page_param, n_rows: int, size: int = PAGE_SIZE) -> tuple[int, int]:
    """``(page, num_pages)`` for a raw page parameter and a row count.

    The parameter, trimmed of white space, must be an optional sign and ASCII
    digits, else page 1; a number below 1 or above the page count gives the
    last page.
    """
    num_pages = max(1, math.ceil(n_rows / size))
    text = None if page_param is None else str(page_param).strip()
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        page = 1
    else:
        page = int(text)
    if page < 1 or page > num_pages:
        page = num_pages
    return page, num_pages


def page(df: DataFrame, page_param, order_by: str = "_row", size: int = PAGE_SIZE, index: DataFrame | None = None) -> DataFrame:
    """One page of ``size`` rows in ``order_by`` order with its 1-based
    ``position``, ``page_number`` and ``num_pages``.

    With the table's ``index`` (see :mod:`.positions`) only the stretch of rows
    that holds the page is read; without one, the index is made first.
    """
    check_column(df, order_by)
    index = index_rows(df, order_by) if index is None else index
    page_no, num_pages = resolve_page(page_param, row_count(index), size)
    start = (page_no - 1) * size
    held = find_stretch(index, start, start + size)
    # Rows that share a key are told apart by their content.
    order = [c(order_by), *[F.hash(c(x)) for x in df.columns if x != order_by]]
    rows = without_nan(df).where(held.holds(c(order_by))).orderBy(*order).offset(start - held.before).limit(size)
    # At most ``size`` rows reach this window.
    w = Window.orderBy(*order)
    return rows.select(
        (F.lit(start) + F.row_number().over(w)).cast("long").alias("position"),
        F.lit(page_no).cast("int").alias("page_number"),
        F.lit(num_pages).cast("int").alias("num_pages"),
        *[c(x) for x in df.columns])
