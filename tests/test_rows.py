"""Row operators and fills on a six-row table with ties, copies and nulls,
and their independence from how the input is partitioned."""

from __future__ import annotations

import math

import pytest

from scrubframe.operators import impute, rows

DATA = [(0, "a", 1, 1.0, "y"), (1, "b", 2, 2.0, "x"), (2, "b", 2, 2.0, "x"),
        (3, None, None, 3.0, "y"), (4, None, 3, float("nan"), None), (5, "c", 100, 4.0, None)]
SCHEMA = "_row long, name string, score long, `size.cm` double, grade string"


@pytest.fixture(params=[1, 3, 6])
def table(spark, request):
    return spark.createDataFrame(DATA, SCHEMA).repartition(request.param)


def _rows(df):
    return sorted(r["_row"] for r in df.collect())


def test_fills(table):
    mean = {r["_row"]: r.score for r in impute.fill_mean(table, "score").collect()}
    assert mean[3] == pytest.approx(21.6)
    med = {r["_row"]: r.score for r in impute.fill_median(table, "score").collect()}
    assert med[3] == 2.0
    mode = {r["_row"]: r.grade for r in impute.fill_mode(table, "grade").collect()}
    assert mode[4] == "x" and mode[5] == "x"
    nan_filled = {r["_row"]: r["size.cm"] for r in impute.fill_median(table, "size.cm").collect()}
    assert nan_filled[4] == 2.0


def test_fill_all_null_column(spark):
    df = spark.createDataFrame([(0, None), (1, None)], "_row long, x double")
    assert [r.x for r in impute.fill_mean(df, "x").collect()] == [None, None]
    assert [r.x for r in impute.fill_mode(df, "x").collect()] == [None, None]


def test_filters(table):
    assert _rows(rows.remove_nulls(table, "name")) == [0, 1, 2, 5]
    assert _rows(rows.remove_nulls(table, "size.cm")) == [0, 1, 2, 3, 5]
    assert _rows(rows.remove_outliers(table, "score")) == [0, 1, 2, 3, 4]
    assert _rows(rows.dedup_by_column(table, "name")) == [0, 1, 3, 5]
    assert _rows(rows.dedup_rows(table)) == [0, 1, 3, 4, 5]
    assert _rows(rows.dedup_rows(rows.dedup_rows(table))) == [0, 1, 3, 4, 5]


def test_nan_becomes_null(table):
    for out in [rows.remove_nulls(table, "name"), rows.dedup_rows(table), impute.fill_mode(table, "grade")]:
        for r in out.collect():
            v = r["size.cm"]
            assert v is None or not math.isnan(v)


def test_delete_row_and_paging(spark, table):
    assert _rows(rows.delete_row(table, 2)) == [0, 1, 3, 4, 5]
    with pytest.raises(IndexError):
        rows.delete_row(table, 6)
    with pytest.raises(IndexError):
        rows.delete_row(table, -1)
    assert rows.resolve_page("2", 120) == (2, 3)
    assert rows.resolve_page(" 3 ", 120) == (3, 3)
    assert rows.resolve_page("abc", 120) == (1, 3)
    assert rows.resolve_page("2.5", 120) == (1, 3)
    assert rows.resolve_page("-1", 120) == (3, 3)
    assert rows.resolve_page("999", 120) == (3, 3)
    assert rows.resolve_page(None, 0) == (1, 1)
    big = spark.range(0, 120).withColumnRenamed("id", "_row")
    page = rows.page(big, "3").collect()
    assert [r.position for r in page] == list(range(101, 121))
    assert {r.page_number for r in page} == {3} and {r.num_pages for r in page} == {3}


def test_deep_page_uses_key_range(spark):
    big = spark.range(0, 30_000).withColumnRenamed("id", "_row").selectExpr("_row * 3 AS _row")
    page = rows.page(big, "500").collect()
    assert [r.position for r in page][:2] == [24_951, 24_952]
    assert page[0]["_row"] == 24_950 * 3 and len(page) == 50
