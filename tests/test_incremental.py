"""File counts kept current from stored summaries, and records too long for one row."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from scrubframe.sources import ingest, lines as L
from scrubframe.sources.incremental import file_counts

import brute_force as B

LINES = "file_id long, line_no long, line string"


def _want(rows):
    return {f: (d, len(data), len(header)) for f, (d, header, data) in B.parse_files(rows).items()}


def test_counts_follow_lines_in_any_order(spark, tmp_path):
    """Files, with quotes left open here and there, are made up for the test."""
    chance = random.Random(2)
    some = ["a,b", "1,2", '"x', 'y",2', "", '"q ""in"" q",3', 'odd"quote,1', "z"]
    files = {f: [chance.choice(["a;b;c", "a,b", '"long', 'name,"two'])] + [chance.choice(some) for _ in range(chance.randrange(40))] for f in range(12)}
    rows = [(f, i, line) for f, text in files.items() for i, line in enumerate(text)]
    chance.shuffle(rows)
    store, seen, stored = str(tmp_path / "store"), [], 0
    for part in range(3):
        new = rows[part * len(rows) // 3:(part + 1) * len(rows) // 3]
        seen += new
        lines = spark.createDataFrame(seen, LINES)
        for _ in range(1 + part // 2):   # the last run finds nothing to do
            got = {r.file_id: (r.delimiter, r.n_rows, r.n_columns) for r in file_counts(lines, store, block_lines=5).collect()}
        full = ingest.StoredFiles.from_lines(lines, block_lines=5, materialize=False)
        delimiter = {r.file_id: r.delimiter for r in full.delimiters.collect()}
        n_rows, n_columns = ({r[0]: r[1] for r in t.collect()} for t in (full.record_counts(), full.headers.select("file_id", "n_columns")))
        assert got == {f: (d, n_rows.get(f, 0), n_columns.get(f, 0)) for f, d in delimiter.items()}
        blocks = {(f, i // 5) for f, i, _ in new} | {(f, i // 5) for f, i, _ in seen if (f, 0) in {(g, j) for g, j, _ in new}}
        added = spark.read.parquet(f"{store}/summaries").count()
        assert added - stored <= len(blocks)
        stored = added
    assert got == _want(rows)


def test_stop_between_the_two_tables(spark, sf_small, tmp_path):
    raw = spark.read.parquet(os.path.join(sf_small, "csv_lines.parquet")).dropDuplicates(["file_id", "line_no"])
    done, stopped = str(tmp_path / "done"), str(tmp_path / "stopped")
    first = sorted(map(tuple, file_counts(raw, done, block_lines=50).collect()))
    spark.read.parquet(f"{done}/headers").write.parquet(f"{stopped}/headers")
    assert sorted(map(tuple, file_counts(raw, stopped, block_lines=50).collect())) == first
    assert {r[0]: tuple(r[1:]) for r in first} == _want([tuple(r) for r in raw.select("file_id", "line_no", "line").collect()])


@pytest.mark.parametrize("stored", [True, False])
def test_a_record_too_long_for_one_row_is_reported(spark, stored):
    """An unclosed quote makes the rest of file 2 one record."""
    files = {1: ["a,b", '"1', '2",3', "4,5"], 2: ["a,b", "1,2", '"open', *["more text"] * 100], 3: ["x"]}
    raw = spark.createDataFrame([(f, i, line) for f, text in files.items() for i, line in enumerate(text)], LINES)
    parsed = ingest.StoredFiles.from_lines(raw, block_lines=4, materialize=stored, max_record_chars=500)
    assert [tuple(r) for r in parsed.oversized.collect()] == [(2, 2, 101, 6 + 100 * 10)]
    assert {r.file_id: r.n_rows for r in parsed.record_counts().collect()} == {1: 2, 3: 0}
    catalog = spark.createDataFrame([(f, "f.csv") for f in files], "file_id long, title string")
    assert {r.file_id for r in ingest.manifest(catalog, parsed).collect()} == {1, 3}
    assert {r.file_id: r.reason for r in ingest.upload_outcomes(catalog, parsed.delimiters, parsed.oversized).collect()} == {1: "ok", 2: "record_too_large", 3: "ok"}
    whole = ingest.StoredFiles.from_lines(raw, block_lines=4, materialize=stored)
    assert whole.oversized.isEmpty() and whole.record_counts().where("file_id = 2").first().n_rows == 2
