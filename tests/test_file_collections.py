"""Jobs across all files of the service, compared with plain-Python versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import duckdb
import pytest

from scrubframe.jobs import uploads as U
from scrubframe.operators import files as F_ops
from scrubframe.operators.catalog import without_inactive_accounts
from scrubframe.session import output_root
from scrubframe.sources.ingest import StoredFiles

import brute_force as B

TABLES = ("accounts", "uploads", "csv_lines", "operations", "edit_requests", "file_views")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def stored(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/csv_lines.parquet").select("file_id", "line_no", "line").collect()]
    uploads = spark.read.parquet(f"{folder}/uploads.parquet").collect()
    return rows, uploads, B.manifest(rows, [(r.file_id, r.title) for r in uploads])


def _merges(cells):
    counts = Counter(cells)
    groups = defaultdict(list)
    for (f, c, v), n in counts.items():
        groups[f, c, v.strip(" \t\r\n").lower()].append((-n, v.encode(), v))
    return {(f, c, v, min(g)[2], -n) for (f, c, _), g in groups.items() for n, _, v in g if v != min(g)[2]}


def test_spelling_merges(spark, folder, stored):
    rows, _, manifest = stored
    types = B.inferred_types(rows)
    cells = [(f, c, v) for f, _, c, _, v in B.cells_rows(rows) if f in manifest and v is not None and types[f, c][1] == "string"]
    got = [tuple(r) for r in U.suggest_spelling_merges(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == _merges(cells)


def test_layouts_hold_every_record(spark, folder, stored):
    rows, uploads, manifest = stored
    wanted = {r.file_id for r in uploads if r.parent_file_id is None} & set(manifest)
    out = U.merge_files_by_header(spark, folder).collect()
    sizes = {r.layout_id: (r.n_files, r.n_rows) for r in out}
    assert sum(n for n, _ in sizes.values()) == len(wanted)
    assert sum(n for _, n in sizes.values()) == sum(manifest[f][1] for f in wanted)
    nulls = sum(v is None for f, _, _, _, v in B.cells_rows(rows) if f in wanted)
    assert sum(r.null_count for r in out) == nulls
    root = f"{output_root(spark)}/layouts"
    latest = max((os.path.join(root, d) for d in os.listdir(root)), key=os.path.getmtime)
    biggest = max(sizes, key=lambda i: sizes[i])
    table = F_ops.layout_table(spark, latest, biggest)
    assert table.select("_file_id", "_record_no").distinct().count() == sizes[biggest][1]
    assert [t for _, t in table.dtypes[2:]] == [r.data_type for r in sorted((r for r in out if r.layout_id == biggest), key=lambda r: r.column_no)]


def test_chains_add_up(spark, folder, stored):
    rows, uploads, _ = stored
    profiles = B.file_profiles(rows, [(r.file_id, r.title) for r in uploads])
    parent = {r.file_id: r.parent_file_id for r in uploads}

    def root(f):
        seen = [f]
        while parent.get(seen[-1]) in parent:
            if parent[seen[-1]] in seen:
                return None, None
            seen.append(parent[seen[-1]])
        return seen[-1], len(seen) - 1

    roots = {f: root(f) for f in parent}
    chained = {r for r, d in roots.values() if d}
    want = set()
    for f, (n, _, nulls, copies) in profiles.items():
        r, depth = roots[f]
        if r in chained:
            base = profiles.get(r)
            change = (n - base[0], nulls - base[2], copies - base[3]) if base else (None,) * 3
            want.add((r, f, depth, n, nulls, copies, *change))
    assert {tuple(r) for r in U.profile_version_chain(spark, folder).collect()} == want


ERASED_SQL = """
WITH a AS (SELECT account_id FROM accounts WHERE NOT is_active),
     f AS (SELECT file_id FROM uploads WHERE account_id IN (FROM a))
SELECT 'accounts', count_if(account_id IN (FROM a)), count(*) FROM accounts
UNION ALL SELECT 'uploads', count_if(account_id IN (FROM a)), count(*) FROM uploads
UNION ALL SELECT 'csv_lines', count_if(file_id IN (FROM f)), count(*) FROM csv_lines
UNION ALL SELECT 'operations', count_if(file_id IN (FROM f)), count(*) FROM operations
UNION ALL SELECT 'edit_requests', count_if(account_id IN (FROM a) OR file_id IN (FROM f)), count(*) FROM edit_requests
UNION ALL SELECT 'file_views', count_if(account_id IN (FROM a) OR file_id IN (FROM f)), count(*) FROM file_views
"""


def test_erasing_inactive_accounts(spark, folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS FROM read_parquet('{folder}/{t}.parquet')")
    got = {r.table_name: (r.rows_removed, r.rows_removed + r.rows_kept) for r in U.erase_inactive_accounts(spark, folder).collect()}
    assert got == {t: (gone, n) for t, gone, n in con.execute(ERASED_SQL).fetchall()}
    kept = without_inactive_accounts({t: spark.read.parquet(f"{folder}/{t}.parquet") for t in TABLES})
    assert {t: d.count() for t, d in without_inactive_accounts(kept).items()} == {t: n - gone for t, (gone, n) in got.items()}
