"""Value rules: what counts as missing, numeric, boolean or a date.

These constants fix how raw text cells are read.  They follow the usual
conventions of delimited-file readers so that files behave the same here
as in common desktop tools.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .names import c

# Cell texts that read as a missing value (exact, case-sensitive match).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Delimiter candidates in tie-breaking order; underscore and hyphen are not
# candidates by default because snake_case headers would win.
DELIMITERS = (",", ";", "\t", "|")
# The wider list, for callers who want hyphen and underscore to compete.
DELIMITERS_WIDE = (",", ";", "\t", "|", "_", "-")

# An optional sign and ASCII digits.  ``$`` would also match before a last line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+(?![\s\S])"
# An optional sign, digits with at most one dot and at least one digit, and an
# optional exponent.  '.25' and '1e3' pass; '1,5', '$3', ' 4', '1d' and 'NaN' fail.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?(?![\s\S])"
# Texts that read as booleans.
BOOLEAN_TEXTS = ("True", "False", "TRUE", "FALSE", "true", "false")
TRUE_TEXTS = ("True", "TRUE", "true")

# Datetime formats tried in this order when a column's format is guessed.
DATETIME_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy", "d/M/yyyy")

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def is_numeric_type(dt: T.DataType) -> bool:
    """Numeric for the cleaning rules; booleans are categorical."""
    return isinstance(dt, NUMERIC_TYPES)


def is_fractional_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def missing_to_null(col: Column, tokens=MISSING_TOKENS) -> Column:
    """Null for a cell whose text is one of the missing tokens."""
    return F.when(~col.isin(*tokens), col)


def parse_number(col: Column) -> Column:
    """Text to double when it matches :data:`NUMBER_PATTERN`, else null."""
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double"))


# Digits that each part of a datetime format takes.
DATETIME_PARTS = {"yyyy": "[0-9]{4}", "MM": "[0-9]{2}", "M": "[0-9]{1,2}", "dd": "[0-9]{2}", "d": "[0-9]{1,2}",
                  "HH": "[0-9]{2}", "mm": "[0-9]{2}", "ss": "[0-5][0-9]"}


def parse_datetime(col: Column, fmt: str) -> Column:
    """Text to ``timestamp_ntz`` when all of it matches ``fmt`` as a valid date
    or time, else null.

    The session's time zone plays no part.  ``fmt`` is made of the parts in
    :data:`DATETIME_PARTS` and other characters that are no letters.
    """
    pieces = re.findall(r"([A-Za-z])(\1*)|([^A-Za-z]+)", fmt)
    parts = [a + b for a, b, _ in pieces if a]
    if not {"yyyy"} <= set(parts) <= set(DATETIME_PARTS):
        raise ValueError(f"unsupported datetime format: {fmt!r}")
    pattern = "\\A" + "".join(f"({DATETIME_PARTS[a + b]})" if a else re.escape(text) for a, b, text in pieces) + "\\z"

    def part(letter: str, default: int) -> Column:
        at = next((i for i, p in enumerate(parts, 1) if p[0] == letter), None)
        return F.lit(default) if at is None else F.regexp_extract(col, pattern, at).try_cast("int")

    # No calendar has a year 0.
    return F.when(col.rlike(pattern) & ~col.rlike(pattern.replace("([0-9]{4})", "0000")), F.try_make_timestamp_ntz(
        part("y", 1), part("M", 1), part("d", 1), part("H", 0), part("m", 0), part("s", 0)))


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def without_nan(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every float and double column."""
    exprs = []
    changed = False
    for f in df.schema.fields:
        if is_fractional_type(f.dataType):
            exprs.append(nan_to_null(c(f.name)).alias(f.name))
            changed = True
        else:
            exprs.append(c(f.name))
    return df.select(*exprs) if changed else df


def is_missing(df: DataFrame, name: str) -> Column:
    """True for a null cell, or a NaN cell in a float column."""
    col = c(name)
    if is_fractional_type(df.schema[name].dataType):
        return col.isNull() | F.isnan(col)
    return col.isNull()
