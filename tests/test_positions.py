"""Pages and single rows found through an index of row positions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from scrubframe.functions import ranks
from scrubframe.jobs import specimens
from scrubframe.operators import positions, rows


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """50,000 keys with gaps, in many files."""
    path = str(tmp_path_factory.mktemp("stored") / "table")
    (spark.range(0, 50_000, 1, 12).select((F.col("id") * 7).alias("_row"), F.concat(F.lit("row "), F.col("id")).alias("x"))
     .orderBy("_row").write.option("maxRecordsPerFile", 3_000).parquet(path))
    return spark.read.parquet(path)


def test_index_counts_every_row_once(spark, stored):
    index = positions.index_rows(stored, stretch_rows=1_000).orderBy("before").collect()
    assert len(index) == 50 and [r.before for r in index] == [i * 1_000 for i in range(50)] and {r.n for r in index} == {1_000}
    assert [r.first_key for r in index] == [i * 7_000 for i in range(50)] and positions.row_count(spark.createDataFrame(index)) == 50_000


def test_pages_read_their_stretch_only(stored, monkeypatch):
    index = positions.index_rows(stored, stretch_rows=1_000).persist()
    index.count()
    monkeypatch.setattr(ranks, "running_totals", None)   # with an index, nothing is ranked again
    monkeypatch.setattr(positions, "running_totals", None)
    chance = random.Random(5)
    for p in [1, 20, 21, 1000, *(chance.randrange(1, 1001) for _ in range(5))]:
        page = rows.page(stored, str(p), index=index)
        assert [(r.position, r._row, r.x) for r in page.collect()] == [(i + 1, i * 7, f"row {i}") for i in range(p * 50 - 50, p * 50)]
        held = positions.find_stretch(index, p * 50 - 50, p * 50)
        assert stored.where(held.holds(F.col("_row"))).count() == 1_000
        assert "GreaterThanOrEqual(_row" in page._jdf.queryExecution().toString()
    gone = rows.delete_row(stored, 33_333, index=index)
    assert gone.count() == 49_999 and gone.where("x = 'row 33333'").isEmpty()
    index.unpersist()


def test_missing_and_repeated_keys(spark):
    table = spark.createDataFrame([(k, str(i)) for i, k in enumerate([None, 5, 5, 5, 1, None, 9, 5])], "_row long, x string")
    index = positions.index_rows(table, stretch_rows=2)
    keys = [r["_row"] for p in (1, 2, 3) for r in rows.page(table, str(p), size=3, index=index).collect()]
    assert keys == [None, None, 1, 5, 5, 5, 5, 9]
    assert {r.x for p in (1, 2, 3) for r in rows.page(table, str(p), size=3, index=index).collect()} == set("01234567")
    empty = table.limit(0)
    assert positions.row_count(positions.index_rows(empty)) == 0 and rows.page(empty, "1").count() == 0


def test_jobs_make_the_index_once(spark, sf_small, tmp_path, monkeypatch):
    path = f"{tmp_path}/specimens.parquet"
    table = spark.read.parquet(f"{sf_small}/specimens.parquet")
    table.repartition(3).write.parquet(path)
    first = [tuple(r) for r in specimens.page(spark, str(tmp_path)).collect()]
    make = positions.index_rows
    monkeypatch.setattr(positions, "index_rows", None)
    assert [tuple(r) for r in specimens.page(spark, str(tmp_path)).collect()] == first
    assert specimens.delete_row(spark, str(tmp_path)).count() == table.count() - 1
    monkeypatch.setattr(positions, "index_rows", make)
    table.limit(10).write.mode("append").parquet(path)   # other files, another index
    assert positions.row_count(specimens.row_index(spark, str(tmp_path))) == table.count() + 10
