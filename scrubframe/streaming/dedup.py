"""Exactly-once, deduplicated ingestion of an event stream.

A stream of Parquet files is read with Structured Streaming, repeated
deliveries are dropped on the event key with ``dropDuplicates`` (its state
lives in the state store, partitioned by key), and the result is appended to
a Parquet sink.  The checkpoint records which files were processed and which
keys were seen, so a stopped job restarts where it left off without losing or
doubling events.  There is no watermark: an event counts however late it
arrives, which is why the seen keys are never evicted from state.

Final results are then aggregates over the sink, which holds each event once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..session import is_file, output_root

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_location(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """``(sink, checkpoint)`` folders of a named stream over ``source``.

    The folders are keyed by the source path, so the same job over the same
    source resumes from its checkpoint while another source starts afresh."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    base = f"{output_root(spark).rstrip('/')}/streams/{name}-{tag}"
    return f"{base}/sink", f"{base}/checkpoint"


def ingest_deduplicated(spark: SparkSession, source: str, keys: list[str], sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Process every file now available under ``source`` into ``sink``, each
    key once, and return the sink as a batch DataFrame.

    Runs with an ``availableNow`` trigger: all pending input is processed in
    one or more micro-batches and the query stops.  Calling it again later
    processes only files that arrived since.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, None) in (None, ""):
        # Seen keys grow with the data; RocksDB keeps them off the JVM heap.
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    schema = spark.read.parquet(source).schema
    # A file counts however old it is when it arrives.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, source):
        # A table stored as one file: stream its folder, admitting only files
        # of that name.
        folder, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        source = folder
    stream = reader.parquet(source).dropDuplicates(keys)
    query = (stream.writeStream.format("parquet").outputMode("append")
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True)
                   .start(sink))
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
            raise TimeoutError(f"stream over {source} did not finish in {timeout_s} s")
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream over {source} failed: {exc}")
    return spark.read.schema(schema).parquet(sink)


def source_schema(spark: SparkSession, source: str):
    return spark.read.parquet(source).schema
