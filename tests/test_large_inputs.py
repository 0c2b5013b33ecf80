"""Cases that only show at scale or over time, in small form."""

from __future__ import annotations

import os
import time

import numpy as np

from scrubframe.functions.ranks import exact_quantiles
from scrubframe.operators.rows import page
from scrubframe.streaming.dedup import ingest_deduplicated


def test_quantiles_with_a_dominant_value(spark):
    rng = np.random.default_rng(5)
    rows = [(g, 7.5 if i % 3 else float(x)) for g in "ab" for i, x in enumerate(rng.normal(size=400))] + [("c", 1.0), ("c", 4.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q0, r.q1) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5]).collect()}
    for g in "abc":
        assert np.allclose(got[g], np.quantile([v for k, v in rows if k == g], [0.25, 0.5]))
    assert "d" not in got
    assert exact_quantiles(df.where("g = 'd'"), [], "v", [0.5]).count() == 0


def test_pages_with_repeated_and_missing_keys(spark):
    df = spark.createDataFrame([(None if i < 30 else i // 40, i) for i in range(330)], "_row long, x long")
    seen = []
    for n in range(1, 8):
        rows = page(df, str(n)).collect()
        assert len(rows) == (50 if n < 7 else 30) and [r.position for r in rows] == list(range(50 * n - 49, 50 * n - 49 + len(rows)))
        seen += [r.x for r in rows]
    assert sorted(seen) == list(range(330))


def test_a_file_that_arrives_late_with_an_old_date(spark, tmp_path):
    source, sink, state = (str(tmp_path / n) for n in ("in", "out", "state"))
    spark.range(5).coalesce(1).write.parquet(source)
    assert ingest_deduplicated(spark, source, ["id"], sink, state).count() == 5
    before = set(os.listdir(source))
    spark.range(5, 10).coalesce(1).write.mode("append").parquet(source)
    for name in set(os.listdir(source)) - before:
        os.utime(os.path.join(source, name), (time.time() - 10 * 86400,) * 2)
    assert ingest_deduplicated(spark, source, ["id"], sink, state).count() == 10
