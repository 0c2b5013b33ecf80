"""Catalog jobs checked against plain-Python rules, and approximate profiles
checked against their stated error bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from scrubframe.jobs import specimens as S, uploads as U
from scrubframe.operators import catalog
from scrubframe.sources import ingest

import brute_force as B


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def env(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    raw = spark.read.parquet(os.path.join(d, "csv_lines.parquet"))
    uploads = spark.read.parquet(os.path.join(d, "uploads.parquet"))
    files = ingest.StoredFiles.from_lines(raw)
    rows = [tuple(r) for r in raw.select("file_id", "line_no", "line").collect()]
    titles = [(r.file_id, r.title) for r in uploads.select("file_id", "title").collect()]
    return d, files, ingest.manifest(uploads, files), rows, titles


def test_validate_edit_requests(spark, env):
    d, files, man, rows, titles = env
    reqs = spark.read.parquet(os.path.join(d, "edit_requests.parquet"))
    got = {r.request_id: (r.file_id, r.reason)
           for r in catalog.validate_edit_requests(reqs, man, files, ingest.infer_types(files.cells)).collect()}
    want = B.validate_requests([r.asDict() for r in reqs.orderBy("request_id").collect()], rows, titles)
    assert got == want


def test_resolve_page_requests(spark, env):
    d, files, man, rows, titles = env
    views = spark.read.parquet(os.path.join(d, "file_views.parquet"))
    got = {r.view_id: (r.file_id, r.page_number, r.num_pages, r.start_position, r.end_position)
           for r in catalog.resolve_page_requests(views, man).collect()}
    assert got == B.resolve_pages([r.asDict() for r in views.collect()], rows, titles)


def test_approx_file_profiles_within_bounds(spark, env):
    d, files, man, rows, titles = env
    from scrubframe.operators import files as F_ops
    approx = {(r.file_id, r.column_no): r for r in F_ops.approx_profiles(files, man).collect()}
    exact = {(r.file_id, r.column_no): r for r in F_ops.column_profiles(files, man).collect()}
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        a = approx[key]
        assert a.null_count == e.null_count
        assert abs(a.distinct_estimate - e.distinct_count) <= 0.05 * e.distinct_count


def _rank_ok(values, estimate, p, tol=0.01):
    vals = sorted(values)
    n = len(vals)
    ranks = [i for i, v in enumerate(vals) if v == estimate]
    return bool(ranks) and any(abs(r - p * n) <= tol * n + 1 for r in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_specimen_profiles(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    spec = spark.read.parquet(os.path.join(d, "specimens.parquet"))
    exact = {r.column_name: r for r in S.column_profile(spark, d).collect()}
    for r in S.approx_column_profile(spark, d).collect():
        assert r.null_count == exact[r.column_name].null_count
        assert abs(r.distinct_estimate - exact[r.column_name].distinct_count) <= \
            0.05 * exact[r.column_name].distinct_count
    cols = {}
    for name in ["stem_length", "stem_width", "leaf_length", "leaf_count"]:
        cols[name] = [float(x[0]) for x in spec.select(name).collect() if x[0] is not None and x[0] == x[0]]
    exact_stats = {r.column_name: r for r in S.numeric_stats(spark, d).collect()}
    for r in S.approx_numeric_stats(spark, d).collect():
        e = exact_stats[r.column_name]
        assert (r.min_value, r.max_value) == (e.min_value, e.max_value)
        assert r.mean_value == pytest.approx(e.mean_value)
        assert _rank_ok(cols[r.column_name], r.median_estimate, 0.5)
    for r in S.approx_outlier_report(spark, d).collect():
        vals = cols[r.column_name]
        assert _rank_ok(vals, r.q1, 0.25) and _rank_ok(vals, r.q3, 0.75)
        assert r.n_outliers == sum(v < r.lower_fence or v > r.upper_fence for v in vals)


def test_profile_drift_and_catalog_counts(spark, env):
    from scrubframe.operators import files as F_ops
    d, files, man, rows, titles = env
    uploads = spark.read.parquet(os.path.join(d, "uploads.parquet"))
    prof = B.file_profiles(rows, titles)
    links = [(r.file_id, r.parent_file_id) for r in uploads.select("file_id", "parent_file_id").collect()]
    want = {f: (p, prof[f][0] - prof[p][0], prof[f][1] - prof[p][1], prof[f][2] - prof[p][2],
                prof[f][3] - prof[p][3])
            for f, p in links if p is not None and f in prof and p in prof}
    got = {r.file_id: (r.parent_file_id, r.rows_delta, r.columns_delta, r.null_cells_delta, r.duplicates_delta)
           for r in catalog.profile_drift(uploads, F_ops.profile_files(files, man)).collect()}
    assert got == want

    counted = B.manifest(rows, titles)
    merged = catalog.merge_counts(uploads, man)
    assert merged.columns == uploads.columns
    before = {r.file_id: r for r in uploads.collect()}
    for r in merged.collect():
        if r.file_id in counted:
            assert (r.rows_count, r.columns_count) == (counted[r.file_id][1], counted[r.file_id][2])
        else:
            assert (r.rows_count, r.columns_count) == (before[r.file_id].rows_count, before[r.file_id].columns_count)
    again = catalog.merge_counts(merged, man)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_file_column_features(spark, env):
    import statistics
    from scrubframe.operators import files as F_ops
    d, files, man, rows, titles = env
    accepted = B.manifest(rows, titles)
    want = {}
    for f, (_, header, data) in B.parse_files(rows).items():
        if f not in accepted:
            continue
        cols, types = B.typed_table(header, data)
        n = len(data)
        for j, col in enumerate(cols):
            t = types[j]
            missing = sum(v is None for v in col)
            is_int = int(t == "bigint" and missing == 0)
            is_float = int(t == "double" or (t == "bigint" and missing > 0))
            code = 0 if t in ("string", "boolean") else (1 if is_float else 2)
            keys = {B.typed_key(v, t) for v in col if v is not None}
            nums = [float(v) for v in col if v is not None] if t in ("bigint", "double") else []
            std = statistics.stdev(nums) if len(nums) >= 2 else 0.0
            want[(f, j)] = (None if n == 0 else missing / n, is_int, is_float, int(t in ("string", "boolean")),
                            code, None if n == 0 else len(keys) / n, std)
    got = {(r.file_id, r.column_no): r for r in F_ops.column_features(files, man).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g.is_int, g.is_float, g.is_object, g.type_code) == w[1:5]
        for a, b in [(g.missing_ratio, w[0]), (g.unique_ratio, w[5]), (g.std_dev, w[6])]:
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-12)
