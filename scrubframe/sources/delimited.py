"""Delimited files on storage, and stored files as typed tables.

:func:`lines_from_folder` reads a folder of delimited text files into the raw
line form ``(file_id, path, line_no, line)`` that
:class:`scrubframe.sources.ingest.StoredFiles` parses, so files on storage
get the same delimiter detection, quote-aware multi-line records and typing
as stored uploads.  Line numbers come from each split's byte offset and the
read order inside the split, ranked per file by range partitioning, so a
large file is numbered by many tasks.

:func:`stored_file_table` turns one parsed file into an ordinary typed
DataFrame with a ``_row`` order column, ready for the table operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranks import with_position
from ..functions.values import BOOLEAN_TEXTS, INTEGER_PATTERN, TRUE_TEXTS, parse_number
from . import lines as L
from .ingest import StoredFiles, infer_types


def lines_from_folder(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Every line of every file under ``path`` matching ``glob``:
    ``(file_id, path, line_no, line)`` with 0-based line numbers.

    Lines are split on line feeds only; a carriage return before it is
    dropped later by the parser.  ``file_id`` is a 64-bit hash of the path.
    """
    raw = (spark.read.option("lineSep", "\n").option("pathGlobFilter", glob)
                .option("recursiveFileLookup", "true").text(path)
                .select(F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_block_start").alias("_blk"),
                        F.monotonically_increasing_id().alias("_seq"),
                        F.col("value").alias("line")))
    numbered = with_position(raw, ["_blk", "_seq"], ["path"], name="line_no")
    return numbered.select(F.xxhash64("path").alias("file_id"), "path", "line_no", "line")


def column_names(header: list[str]) -> list[str]:
    """Usable, distinct column names for a header: a blank name becomes
    ``_c<i>``, and a repeated name gets ``_<i>`` after its position."""
    out, seen = [], set()
    for i, h in enumerate(header):
        name = h if h is not None and h.strip() else f"_c{i}"
        if name.lower() in seen:
            name = f"{name}_{i}"
        seen.add(name.lower())
        out.append(name)
    return out


def _typed(value: Column, data_type: str) -> Column:
    if data_type == "bigint":
        return F.when(value.rlike(INTEGER_PATTERN), value.try_cast("long"))
    if data_type == "double":
        return parse_number(value)
    if data_type == "boolean":
        return F.when(value.isin(*BOOLEAN_TEXTS), value.isin(*TRUE_TEXTS))
    return value


def stored_file_table(files: StoredFiles, file_id: int, order_by: str = "_row") -> DataFrame:
    """One parsed file as a typed table: ``order_by`` is the record number,
    then one column per header cell with its inferred type.

    Only the header and the column types (one row per column) reach the
    driver; the records are selected in place, without a shuffle.
    """
    hdr = files.headers.where(F.col("file_id") == file_id).first()
    if hdr is None:
        raise ValueError(f"no stored file {file_id}")
    names = column_names(list(hdr["header"]))
    types = {r["column_no"]: r["data_type"] for r in
             infer_types(files.cells.where(F.col("file_id") == file_id)).collect()}
    recs = L.data_records(files.parsed).where(F.col("file_id") == file_id)
    cols = [_typed(L.missing_to_null_cell(F.get(F.col("cells"), i)), types.get(i, "double")).alias(n)
            for i, n in enumerate(names)]
    return recs.select(F.col("record_no").alias(order_by), *cols)
