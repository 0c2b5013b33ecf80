"""Filling missing values with a column statistic.

Each statistic is one row computed by a distributed aggregate and attached to
every row with a broadcast cross join: the broadcast side is a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import c, check_column
from ..functions.ranks import exact_quantiles
from ..functions.values import is_fractional_type, is_numeric_type, nan_to_null, without_nan


def _require_numeric(df: DataFrame, column: str) -> None:
    check_column(df, column)
    if not is_numeric_type(df.schema[column].dataType):
        raise ValueError(f"column {column!r} is not numeric")


def _values(df: DataFrame, column: str) -> Column:
    col = c(column)
    return nan_to_null(col) if is_fractional_type(df.schema[column].dataType) else col


def mean_of(df: DataFrame, column: str) -> DataFrame:
    """One row, ``fill``: the mean of the non-null values (null if none)."""
    _require_numeric(df, column)
    return df.agg(F.avg(_values(df, column).cast("double")).alias("fill"))


def median_of(df: DataFrame, column: str) -> DataFrame:
    """One row, ``fill``: the exact median of the non-null values (null if none)."""
    _require_numeric(df, column)
    q = exact_quantiles(df.select(_values(df, column).cast("double").alias("v")), [], "v", [0.5])
    return q.agg(F.max("q0").alias("fill"))


def mode_of(df: DataFrame, column: str) -> DataFrame:
    """One row, ``fill``: the most frequent non-null value, the smallest
    winning ties (null if the column has no values).

    The per-value counts are partially aggregated before the shuffle, and the
    pick is a max over ``(count, -value)`` written as a min over a struct.
    """
    check_column(df, column)
    v = _values(df, column)
    counts = (df.select(v.alias("v")).where(F.col("v").isNotNull())
                .groupBy("v").agg(F.count(F.lit(1)).alias("n")))
    best = counts.agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("v").alias("v"))).alias("b"))
    return best.select(F.col("b.v").alias("fill"))


def _attach_fill(df: DataFrame, column: str, stat: DataFrame, cast: str | None) -> DataFrame:
    clean = without_nan(df)
    col = c(column).cast(cast) if cast else c(column)
    stat_col = F.col("_fill").cast(cast) if cast else F.col("_fill")
    # ``stat`` is a single row, so this broadcast is bounded.
    joined = clean.crossJoin(F.broadcast(stat.select(F.col("fill").alias("_fill"))))
    return joined.select(*[F.coalesce(col, stat_col).alias(n) if n == column else c(n)
                           for n in df.columns])


def fill_with(df: DataFrame, column: str, value, cast: str | None = None) -> DataFrame:
    """Fill the missing cells of ``column`` with a literal ``value``."""
    check_column(df, column)
    clean = without_nan(df)
    col = c(column).cast(cast) if cast else c(column)
    fill = F.lit(value).cast(cast) if cast else F.lit(value)
    if value is None:
        fill = fill.cast(clean.schema[column].dataType if not cast else cast)
    return clean.select(*[F.coalesce(col, fill).alias(n) if n == column else c(n) for n in df.columns])


def fill_mean(df: DataFrame, column: str) -> DataFrame:
    """Fill missing cells of a numeric column with its mean; the column
    becomes double and no value is rounded."""
    return _attach_fill(df, column, mean_of(df, column), "double")


def fill_median(df: DataFrame, column: str) -> DataFrame:
    """Fill missing cells (null or NaN) of a numeric column with its exact
    median; the column becomes double."""
    return _attach_fill(df, column, median_of(df, column), "double")


def fill_mode(df: DataFrame, column: str) -> DataFrame:
    """Fill missing cells of any column with its most frequent value; the
    smallest value wins ties, and an all-null column stays null."""
    return _attach_fill(df, column, mode_of(df, column), None)
