"""Writing cleaned versions and exports, and reading them back.

Outputs are folders of part files written by the executors; nothing is
gathered into one file on the driver.  CSV is written with double-quote
quoting and doubled quotes, cells are never trimmed, and missing values are
written as empty cells.  JSON is one object per line with null keys kept.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import c, data_columns
from ..functions.ranks import with_position
from ..functions.values import without_nan
from ..session import path_exists

CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "emptyValue": '""', "nullValue": "", "encoding": "UTF-8",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def _ordered(df: DataFrame, order_by: str | None) -> DataFrame:
    clean = without_nan(df)
    if order_by and order_by in df.columns:
        # A global sort is range-partitioned: part files hold consecutive rows.
        return clean.orderBy(c(order_by)).drop(order_by)
    return clean


def write_csv(df: DataFrame, path: str, delimiter: str = ",", order_by: str | None = "_row") -> Observation:
    """Write ``df`` as delimited text with a header, in ``order_by`` order
    without the order column.  An existing ``path`` is an error.  Returns an
    observation holding the written row count."""
    if path_exists(df.sparkSession, path):
        raise FileExistsError(path)
    obs = Observation("csv_write")
    out = _ordered(df, order_by).observe(obs, F.count(F.lit(1)).alias("rows"))
    (out.write.mode("errorifexists")
        .options(**CSV_WRITE_OPTIONS).option("sep", delimiter).csv(path))
    return obs


def write_json(df: DataFrame, path: str, order_by: str | None = "_row") -> Observation:
    """Write ``df`` as JSON lines, keeping null keys and non-ASCII text.  An
    existing ``path`` is an error."""
    if path_exists(df.sparkSession, path):
        raise FileExistsError(path)
    obs = Observation("json_write")
    out = _ordered(df, order_by).observe(obs, F.count(F.lit(1)).alias("rows"))
    (out.write.mode("errorifexists")
        .option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path))
    return obs


def _positioned(df: DataFrame) -> DataFrame:
    """Number rows read from files written in order: by file, split and
    read order, which is the written order."""
    keyed = df.select("*", F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.file_block_start").alias("_blk"),
                      F.monotonically_increasing_id().alias("_seq"))
    return with_position(keyed, ["_file", "_blk", "_seq"], name="position").drop("_file", "_blk", "_seq")


def read_csv_back(spark: SparkSession, path: str, schema: T.StructType, delimiter: str = ",") -> DataFrame:
    """Read a written CSV folder with empty cells as null, cast to
    ``schema``, with ``position`` the 0-based written order."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.options(**CSV_READ_OPTIONS).option("sep", delimiter).schema(text_schema).csv(path))
    typed = raw.select(*[c(f.name).try_cast(f.dataType).alias(f.name) if not isinstance(f.dataType, T.StringType)
                         else c(f.name) for f in schema.fields])
    pos = _positioned(typed)
    return pos.select("position", *[c(f.name) for f in schema.fields])


def read_json_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    raw = spark.read.schema(schema).json(path)
    pos = _positioned(raw)
    return pos.select("position", *[c(f.name) for f in schema.fields])


def data_schema(df: DataFrame, order_by: str | None) -> T.StructType:
    return T.StructType([df.schema[n] for n in data_columns(df, order_by)])


def write_version(df: DataFrame, path: str, delimiter: str, order_by: str | None = "_row",
                  record_path: str | None = None) -> dict:
    """Save a cleaned table as a new CSV version in ``delimiter`` and record
    its counts.  An existing ``path`` is an error.  The record
    ``(path, delimiter, n_rows, n_columns, written_at)`` is appended to
    ``record_path`` when given, and returned."""
    obs = write_csv(df, path, delimiter, order_by)
    record = {"path": path, "delimiter": delimiter, "n_rows": int(obs.get["rows"]),
              "n_columns": len(data_columns(df, order_by)),
              "written_at": datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)}
    if record_path:
        (df.sparkSession.createDataFrame([record], "path string, delimiter string, n_rows bigint, "
                                                   "n_columns int, written_at timestamp_ntz")
           .write.mode("append").parquet(record_path))
    return record
