"""The manifest of stored files, kept current without parsing old lines again.

Every block of lines has a stored summary: what it does to the quote state and
how many records begin in it (see :func:`.lines.block_summaries`).  New lines,
late ones included, change only the summaries of their own blocks; a file's
record count then follows from its summaries in order.  Lines are never taken
back, so a summary is out of date exactly where its block has more lines than
were summarised.  That makes the store safe to use again after a stop at any
point: what was not stored yet is found and done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, path_exists
from . import lines as L

SUMMARIES = "file_id long, blk long, n_lines long, a boolean, b boolean, na long, nb long, lla long, llb long"
HEADERS = "file_id long, n_lines long, delimiter string, n_columns int"
BLOCK = ["file_id", "blk"]


def _stored(lines: DataFrame, path: str, schema: str) -> DataFrame:
    spark = lines.sparkSession
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _latest(stored: DataFrame, key: list[str]) -> DataFrame:
    """The row of each key that saw the most lines."""
    others = [c for c in stored.columns if c not in key]
    return stored.groupBy(*key).agg(F.max(F.struct("n_lines", *[c for c in others if c != "n_lines"])).alias("_r")).select(*key, "_r.*")


def file_counts(lines: DataFrame, store: str, block_lines: int = L.BLOCK_LINES) -> DataFrame:
    """``(file_id, delimiter, n_rows, n_columns)`` of every file with a line 0.

    ``lines`` has all lines so far, each once: ``(file_id, line_no, line)``.
    ``store`` is the folder of the summaries, to which this run adds those of
    the blocks that have new lines; only these are parsed.
    """
    blk = L.block_of(F.col("line_no"), block_lines).alias("blk")
    # Counting reads no text.
    held = materialize(lines.groupBy("file_id", blk).agg(F.count("*").alias("n_lines")), "block_lines")
    known = _latest(_stored(lines, f"{store}/summaries", SUMMARIES), BLOCK)
    new = materialize(held.join(known.select(*BLOCK, F.col("n_lines").alias("_seen")), BLOCK, "left")
                      .where(F.col("_seen").isNull() | (F.col("_seen") < F.col("n_lines"))).select(*BLOCK, "n_lines"), "new_blocks")
    delimiters = L.detect_delimiters(lines)
    of_blocks = lambda blocks: lines.select("file_id", "line_no", "line", blk).join(blocks.select(*BLOCK), BLOCK, "left_semi").drop("blk")
    fresh = materialize(L.block_summaries(L.scan_lines(of_blocks(new), delimiters, block_lines)).join(new, BLOCK)
                        .select(*[F.col(f.name).cast(f.dataType) for f in known.schema]), "new_summaries")
    summaries = known.join(new, BLOCK, "left_anti").unionByName(fresh)
    starts = materialize(L.block_starts(summaries), "block_starts")

    # The header lies in the blocks before which at most one record begins.
    sizes = held.groupBy("file_id").agg(F.sum("n_lines").alias("n_lines"))
    first = starts.where(F.col("C") <= 1)
    changed = first.join(new, BLOCK, "left_semi").select("file_id").distinct()
    parsed = L.parsed_records(of_blocks(first.join(changed, "file_id", "left_semi")), delimiters, block_lines)
    headers = (L.headers(parsed).join(delimiters, "file_id").join(sizes, "file_id")
               .select("file_id", "n_lines", "delimiter", "n_columns"))
    # Summaries mark blocks as done, so they are stored last.
    headers.write.mode("append").parquet(f"{store}/headers")
    fresh.write.mode("append").parquet(f"{store}/summaries")
    shape = _latest(_stored(lines, f"{store}/headers", HEADERS), ["file_id"])
    counts = starts.groupBy("file_id").agg(F.sum("n_here").alias("n_records"))
    return (delimiters.join(counts, "file_id", "left").join(shape.select("file_id", "n_columns"), "file_id", "left")
            .select("file_id", "delimiter", F.greatest(F.coalesce("n_records", F.lit(0)) - 1, F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_columns", F.lit(0)).cast("int").alias("n_columns")))
