"""Round trips of CSV versions and JSON exports."""

from __future__ import annotations

import os
import tempfile

import pytest

from scrubframe.sources import writers

# Cells chosen to break naive writers: quotes, delimiters, padding, line
# breaks, non-ASCII text, NaN and nulls.
ROWS = [
    (0, 'he said "hi"', 1.5, 3),
    (1, "semi;colon, comma", float("nan"), None),
    (2, "  padded  ", None, 7),
    (3, "two\nlines", -0.25, 9),
    (4, "ünïcødé ✓ 😀", 1e7, 11),
    (5, None, 2.0, 13),
]
SCHEMA = "_row long, text string, x double, n long"


def _source(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def _expected():
    out = []
    for i, (_, t, x, n) in enumerate(ROWS):
        out.append((i, t, None if (x is not None and x != x) else x, n))
    return out


@pytest.mark.parametrize("delimiter", [",", ";", "\t", "|"])
def test_csv_round_trip(spark, delimiter):
    df = _source(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    record = writers.write_version(df, path, delimiter)
    assert record["n_rows"] == 6 and record["n_columns"] == 3
    back = writers.read_csv_back(spark, path, writers.data_schema(df, "_row"), delimiter)
    got = sorted(tuple(r) for r in back.collect())
    assert got == _expected()


def test_existing_path_is_an_error(spark):
    df = _source(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    writers.write_csv(df, path)
    with pytest.raises(FileExistsError):
        writers.write_csv(df, path)


def test_json_round_trip_keeps_nulls(spark):
    df = _source(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="json-"), "out")
    writers.write_json(df, path)
    lines = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".json"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                lines.extend(fh.read().splitlines())
    assert len(lines) == 6
    assert all('"text"' in ln and '"x"' in ln and '"n"' in ln for ln in lines)
    assert any("ünïcødé ✓ 😀" in ln for ln in lines)
    back = writers.read_json_back(spark, path, writers.data_schema(df, "_row"))
    assert sorted(tuple(r) for r in back.collect()) == _expected()
