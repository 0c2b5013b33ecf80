"""From the file catalog and raw lines to typed, per-file cell tables.

The long form ``(file_id, record_no, column_no, column_name, value)`` holds
every uploaded file at once, so a profile of all files is one grouped job
rather than one job per file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import BOOLEAN_TEXTS, DELIMITERS, INTEGER_PATTERN, NUMBER_PATTERN, TRUE_TEXTS
from ..session import materialize as write_table
from . import lines as L


def accepted_title(title: Column) -> Column:
    """Titles that name a CSV file: ending in '.csv', case and trailing
    spaces counting."""
    return title.endswith(".csv")


def upload_outcomes(uploads: DataFrame, delimiters: DataFrame, oversized: DataFrame | None = None) -> DataFrame:
    """One row per upload: ``(file_id, accepted, reason)`` where the reason is
    'not_csv', else 'no_content' (no line 0), else 'record_too_large' (for files
    in ``oversized``), else 'ok'."""
    has = delimiters.select("file_id", F.lit(True).alias("_has"))
    j = uploads.select("file_id", "title").join(has, "file_id", "left").withColumn("_large", F.lit(None))
    if oversized is not None:
        j = j.drop("_large").join(oversized.select("file_id", F.lit(True).alias("_large")).distinct(), "file_id", "left")
    reason = (F.when(~accepted_title(F.col("title")), F.lit("not_csv"))
               .when(F.col("_has").isNull(), F.lit("no_content"))
               .when(F.col("_large").isNotNull(), F.lit("record_too_large"))
               .otherwise(F.lit("ok")))
    return j.select("file_id", (reason == "ok").alias("accepted"), reason.alias("reason"))


@dataclass
class StoredFiles:
    """The parsed form of every stored file, built lazily from raw lines.

    ``oversized`` lists records too long for one row (see
    :func:`.lines.large_records`); their files are not parsed."""

    lines: DataFrame
    delimiters: DataFrame
    parsed: DataFrame
    headers: DataFrame
    cells: DataFrame
    oversized: DataFrame | None = None

    @classmethod
    def from_lines(cls, lines: DataFrame, block_lines: int = L.BLOCK_LINES,
                   candidates=DELIMITERS, materialize: bool = True, max_record_chars: int = L.MAX_RECORD_CHARS) -> "StoredFiles":
        """Parse ``lines``.  With ``materialize`` the parsed records and the
        records are written once as a table in the checkpoint folder, so
        that every profile built on them reads the parse result instead of
        repeating it, and a lost executor recomputes from that copy."""
        delims = L.detect_delimiters(lines, candidates)
        oversized: list = []
        if not materialize:
            parsed = L.parsed_records(lines, delims, block_lines, candidates, None, oversized, max_record_chars)
        else:
            cached: list = []
            parsed = L.parsed_records(lines, delims, block_lines, candidates, cached, oversized, max_record_chars)
            parsed = write_table(parsed, "parsed_records")
            for frame in cached:
                frame.unpersist()
        return cls(lines, delims, parsed, L.headers(parsed), L.cells(parsed), oversized[0])

    @classmethod
    def from_records(cls, records: DataFrame) -> "StoredFiles":
        """Files kept as parsed records: ``(file_id, record_no, cells, delimiter)``,
        the header as record -1."""
        parsed = records.select("file_id", (F.col("record_no") + 1).alias("ordinal"), (F.col("record_no") + 1).alias("start_line"), "cells")
        delims = records.where(F.col("record_no") == -1).select("file_id", "delimiter")
        return cls(records, delims, parsed, L.headers(parsed), L.cells(parsed))

    def record_counts(self) -> DataFrame:
        """``(file_id, n_rows)`` data records per file (header excluded)."""
        return (self.parsed.groupBy("file_id")
                    .agg(F.count_if(F.col("ordinal") > 0).cast("long").alias("n_rows")))


def manifest(uploads: DataFrame, files: StoredFiles) -> DataFrame:
    """Accepted files with ``(file_id, delimiter, n_rows, n_columns)``."""
    ok = upload_outcomes(uploads, files.delimiters, files.oversized).where(F.col("accepted")).select("file_id")
    return (ok.join(files.delimiters, "file_id")
              .join(files.record_counts(), "file_id", "left")
              .join(files.headers.select("file_id", "n_columns"), "file_id", "left")
              .select("file_id", "delimiter",
                      F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                      F.coalesce("n_columns", F.lit(0)).cast("int").alias("n_columns")))


def _may_be_number(v: Column) -> Column:
    """No number begins with a character after "9", which spares most texts the patterns."""
    return v < ":"


def _is_integer(v: Column) -> Column:
    # The pattern comes first: a cast that fails costs far more.
    return _may_be_number(v) & v.rlike(INTEGER_PATTERN) & v.try_cast("long").isNotNull()


def _is_number(v: Column) -> Column:
    return _may_be_number(v) & v.rlike(NUMBER_PATTERN)


def _kinds(value: Column) -> list[Column]:
    """Aggregates over the cells of a column: ``n_values``, and ``_kinds``, a bit
    for each kind of value met: integers 1, other numbers 2, booleans 4, texts 8."""
    kind = (F.when(value.isNull(), F.lit(None)).when(_is_integer(value), 1).when(_is_number(value), 2)
             .when(value.isin(*BOOLEAN_TEXTS), 4).otherwise(8))
    return [F.count(value).alias("n_values"), F.bit_or(kind).alias("_kinds")]


def _narrowest() -> Column:
    kinds = F.col("_kinds")
    return (F.when(kinds.isNull(), F.lit("double")).when(kinds == 1, F.lit("bigint")).when(kinds <= 3, F.lit("double"))
             .when(kinds == 4, F.lit("boolean")).otherwise(F.lit("string")).alias("data_type"))


def infer_types(cells: DataFrame) -> DataFrame:
    """Narrowest type per ``(file_id, column_no)`` over non-null values:
    bigint, else double, else boolean, else string; 'double' when a column
    has no values.  Also ``n_values``."""
    g = cells.groupBy("file_id", "column_no", "column_name").agg(*_kinds(F.col("value")))
    return g.select("file_id", F.col("column_no").cast("int"), "column_name", _narrowest(), F.col("n_values").cast("long"))


def column_types(files: StoredFiles) -> DataFrame:
    """:func:`infer_types` of all stored files.  Records meet their headers only
    after they have been summed up, so no record is moved."""
    cells = L.data_records(files.parsed).select("file_id", F.posexplode("cells").alias("column_no", "_cell"))
    found = cells.select("file_id", "column_no", L.missing_to_null_cell(F.col("_cell")).alias("value")).groupBy("file_id", "column_no").agg(*_kinds(F.col("value")))
    columns = (files.headers.join(files.record_counts().where(F.col("n_rows") > 0), "file_id", "left_semi")
               .select("file_id", F.posexplode("header").alias("column_no", "column_name")))
    return (columns.join(found, ["file_id", "column_no"], "left")
            .select("file_id", "column_no", "column_name", _narrowest(), F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values")))


def typed_key(value: Column, data_type: Column) -> Column:
    """A text key that compares cells by their inferred type: numbers by
    value, booleans case-insensitively, strings exactly."""
    num = value.try_cast("double")
    # Doubles alone would merge neighbouring numbers of many digits.
    exact = value.try_cast("decimal(38,18)")
    return (F.when(value.isNull(), F.lit(None).cast("string"))
             .when(data_type == "bigint", value.try_cast("long").cast("string"))
             .when(data_type == "double", F.when(F.abs(exact) >= 1, exact.cast("string")).otherwise((num + F.lit(0.0)).cast("string")))
             .when(data_type == "boolean", value.isin(*TRUE_TEXTS).cast("string"))
             .otherwise(value))


def typed_cells(files: StoredFiles, types: DataFrame | None = None, accepted: DataFrame | None = None) -> DataFrame:
    """Cells with their column's inferred type, a numeric value for numeric
    columns, and a typed comparison key; of ``accepted`` files only, if given."""
    types = column_types(files) if types is None else types
    numeric = F.col("data_type").isin("bigint", "double")
    return L.cells(files.parsed, accepted, types).select(
        "file_id", "record_no", "column_no", "column_name", "value", "data_type",
        F.when(numeric, F.col("value").try_cast("double")).alias("num"),
        typed_key(F.col("value"), F.col("data_type")).alias("key"))
