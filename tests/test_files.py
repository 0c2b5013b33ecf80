"""Parsing stored files from raw lines, checked against a character-level
parser, plus dialect cases built in the test."""

from __future__ import annotations

import os

import pytest

from scrubframe.operators import catalog, files as F_ops
from scrubframe.sources import ingest, lines as L

import brute_force as B


def _raw(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "csv_lines.parquet"))


def _rows(raw):
    return [tuple(r) for r in raw.select("file_id", "line_no", "line").collect()]


def _uploads(spark, data_dir):
    u = spark.read.parquet(os.path.join(data_dir, "uploads.parquet"))
    return u, [(r.file_id, r.title) for r in u.select("file_id", "title").collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def parsed(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    raw = _raw(spark, data_dir)
    # Small blocks make records and quote state cross block boundaries.
    files = ingest.StoredFiles.from_lines(raw, block_lines=5)
    uploads, titles = _uploads(spark, data_dir)
    return files, _rows(raw), uploads, titles


def _sort(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_cells_match_brute_force(parsed):
    files, rows, _, _ = parsed
    got = _sort(tuple(r) for r in files.cells.collect())
    assert got == _sort(B.cells_rows(rows))


def test_delimiters_match(parsed):
    files, rows, _, _ = parsed
    want = {f: B.delimiter(lines[0]) for f, lines in B.file_texts(rows).items()}
    assert {r.file_id: r.delimiter for r in files.delimiters.collect()} == want


def test_manifest_matches(parsed):
    files, rows, uploads, titles = parsed
    got = {r.file_id: (r.delimiter, r.n_rows, r.n_columns) for r in ingest.manifest(uploads, files).collect()}
    assert got == B.manifest(rows, titles)


def test_types_match(parsed):
    files, rows, _, _ = parsed
    got = {(r.file_id, r.column_no): (r.column_name, r.data_type, r.n_values)
           for r in ingest.infer_types(files.cells).collect()}
    want = {k: v for k, v in B.inferred_types(rows).items() if v[2] > 0 or k in got}
    assert {k: v for k, v in got.items()} == {k: v for k, v in want.items() if k in got}


def test_types_without_moving_records(parsed):
    files = parsed[0]
    types = ingest.column_types(files)
    assert _sort(map(tuple, types.collect())) == _sort(map(tuple, ingest.infer_types(files.cells).collect()))


def test_malformed_match(parsed):
    files, rows, _, _ = parsed
    got = {tuple(r) for r in catalog.malformed_records(files).collect()}
    assert got == B.malformed(rows)


def test_profiles_match(parsed):
    files, rows, uploads, titles = parsed
    man = ingest.manifest(uploads, files)
    got = {r.file_id: (r.n_rows, r.n_columns, r.null_cells, r.duplicate_records)
           for r in F_ops.profile_files(files, man).collect()}
    assert got == B.file_profiles(rows, titles)


def test_file_plans_match(parsed):
    files, rows, uploads, titles = parsed
    man = ingest.manifest(uploads, files)
    accepted = {r.file_id for r in man.collect()}
    got = _sort(tuple(r) for r in F_ops.suggest_plans(files, man).collect())
    assert got == _sort(B.file_plans(rows, accepted))


def test_plans_of_large_files_match(parsed):
    files, rows, uploads, _ = parsed
    man = ingest.manifest(uploads, files)
    got = _sort(tuple(r) for r in F_ops.suggest_plans(files, man, most=20).collect())
    assert got == _sort(B.file_plans(rows, {r.file_id for r in man.collect()}))


def _lines_df(spark, files):
    rows = [(f, i, line) for f, text in files.items() for i, line in enumerate(text)]
    return spark.createDataFrame(rows, "file_id long, line_no long, line string")


def test_dialects(spark):
    files = {
        1: ["a;b;c", "1;2;3"],
        2: ["a\tb\tc", "1\t2\t3"],
        3: ["a|b|c", "1|2|3"],
        4: ["a,b;c", "1,2;3"],
        5: ["solo", "7"],
        6: ["o_key,o_val", "1,2"],
        7: ["n", "7", "NA", "null", ""],
        8: ["x", ".2", "3"],
        9: ["t,u", "True,yes", "False,no"],
        10: ["d", "2024-01-02"],
        11: ['"q","r"', '"he said ""hi""","  padded  "', '"line one', 'line two",z'],
        12: ["h1,h2"],
        13: ["﻿a,b\r", "1,2\r", "", "3,4"],
    }
    raw = _lines_df(spark, files)
    sf = ingest.StoredFiles.from_lines(raw, block_lines=2, materialize=False)
    delims = {r.file_id: r.delimiter for r in sf.delimiters.collect()}
    assert delims == {1: ";", 2: "\t", 3: "|", 4: ",", 5: ",", 6: ",", 7: ",", 8: ",", 9: ",", 10: ",",
                      11: ",", 12: ",", 13: ","}
    wide = L.detect_delimiters(raw.where("file_id = 6"), candidates=(",", ";", "\t", "|", "_", "-"))
    assert wide.first().delimiter == "_"
    types = {(r.file_id, r.column_name): r.data_type for r in ingest.infer_types(sf.cells).collect()}
    assert types[(7, "n")] == "bigint"
    assert types[(8, "x")] == "double"
    assert types[(9, "t")] == "boolean" and types[(9, "u")] == "string"
    assert types[(10, "d")] == "string"
    cells = {(r.file_id, r.record_no, r.column_name): r.value for r in sf.cells.collect()}
    assert cells[(11, 0, "q")] == 'he said "hi"'
    assert cells[(11, 0, "r")] == "  padded  "
    assert cells[(11, 1, "q")] == "line one\nline two"
    assert cells[(13, 1, "a")] == "3"
    assert [cells[(7, i, "n")] for i in range(3)] == ["7", None, None]
    counts = {r.file_id: r.n_rows for r in sf.record_counts().collect()}
    assert counts[12] == 0 and counts[7] == 3 and counts[13] == 2


def test_upload_outcomes(spark):
    # Catalog titles made up for the test.
    uploads = spark.createDataFrame(
        [(1, "a.csv"), (2, "b.CSV"), (3, "c.csv "), (4, "d.txt"), (5, "e.csv")], "file_id long, title string")
    raw = _lines_df(spark, {1: ["a", "1"], 2: ["a"], 3: ["a"], 4: ["a"]})
    sf = ingest.StoredFiles.from_lines(raw, materialize=False)
    got = {r.file_id: r.reason for r in ingest.upload_outcomes(uploads, sf.delimiters).collect()}
    assert got == {1: "ok", 2: "not_csv", 3: "not_csv", 4: "not_csv", 5: "no_content"}


def test_duplicate_uploads(spark):
    # Small files made up for the test.
    base = {1: ["a,b", "1,2", "3,4"], 2: ["a,b", "1,2", "3,4"], 3: ["a,b", "3,4", "1,2"],
            4: ["a;b", "1;2", "3;4"], 5: ["a,b", "1,2", "3,4"], 6: ["x"]}
    uploads = spark.createDataFrame([(f, f"f{f}.csv") for f in base], "file_id long, title string")
    sf = ingest.StoredFiles.from_lines(_lines_df(spark, base), materialize=False)
    man = ingest.manifest(uploads, sf)
    got = {(r.file_id, r.original_file_id, r.copies) for r in F_ops.duplicate_uploads(sf, man).collect()}
    # File 4 parses to the same cells with another delimiter; 3 has its rows swapped.
    assert got == {(1, 1, 4), (2, 1, 4), (4, 1, 4), (5, 1, 4)}


def test_duplicate_uploads_match_parsed_content(parsed):
    files, rows, uploads, titles = parsed
    man = ingest.manifest(uploads, files)
    got = {r.file_id: r.original_file_id for r in F_ops.duplicate_uploads(files, man).collect()}
    content = {}
    accepted = {r.file_id for r in man.collect()}
    for f, (_, header, data) in B.parse_files(rows).items():
        if f in accepted:
            cols, _ = B.typed_table(header, data)
            content.setdefault((tuple(header), tuple(tuple(c[i] for c in cols) for i in range(len(data)))),
                               []).append(f)
    want = {f: min(g) for g in content.values() if len(g) > 1 for f in g}
    assert got == want
