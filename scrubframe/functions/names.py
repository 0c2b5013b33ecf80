"""Column name handling.

Column names come from user files: they may hold dots, spaces or
backticks, and Spark resolves names without regard to case.  Every
reference to a user column goes through :func:`c` so that it is quoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name for use in Spark expressions."""
    return "`" + name.replace("`", "``") + "`"


def c(name: str) -> Column:
    """A column reference that is safe for any name."""
    return F.col(quote(name))


def data_columns(df: DataFrame, order_by: str | None) -> list[str]:
    """All column names but the order column, in table order."""
    return [n for n in df.columns if n != order_by]


def check_column(df: DataFrame, name: str) -> None:
    """Raise ``ValueError`` unless ``name`` is a column of ``df`` (case-sensitive)."""
    if name not in df.columns:
        raise ValueError(f"unknown column: {name!r}")


def fresh_name(df: DataFrame, base: str) -> str:
    """A helper column name that collides with no column of ``df``."""
    taken = {n.lower() for n in df.columns}
    name, i = base, 0
    while name.lower() in taken:
        i += 1
        name = f"{base}_{i}"
    return name
