"""Physical plans: no Python evaluation, filters and columns pushed to the scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from scrubframe.jobs import specimens as S, uploads as U

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "CartesianProduct")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [S.table_summary, S.column_profile, S.histogram, S.value_counts,
                                 S.remove_nulls, S.remove_outliers, S.dedup_rows, S.dedup_by_column,
                                 S.fill_mode, S.convert_numeric, U.read_csv, U.account_activity,
                                 U.operation_history, U.file_column_profiles])
def test_no_python_in_plans(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_filter_reaches_scan(spark, sf_small):
    plan = _plan(S.remove_nulls(spark, sf_small))
    assert "PushedFilters: [IsNotNull(leaf_length)]" in plan


def test_only_numeric_columns_read(spark, sf_small):
    plan = _plan(S.histogram(spark, sf_small))
    for line in plan.splitlines():
        if line.startswith("ReadSchema"):
            assert "habitat" not in line and "notes" not in line


def test_header_scan_reads_line_zero_only(spark, sf_small):
    plan = _plan(U.detect_delimiters(spark, sf_small))
    assert "EqualTo(line_no,0)" in plan


def test_lines_and_cells_are_not_dealt_by_file_alone(spark, sf_small):
    import re

    from scrubframe.sources.ingest import StoredFiles
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw = spark.read.parquet(os.path.join(sf_small, "csv_lines.parquet"))
        lazy, stored = StoredFiles.from_lines(raw, materialize=False), StoredFiles.from_lines(raw)
        plans = [_plan(lazy.parsed), _plan(stored.cells)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for plan in plans:
        dealt = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*?), \d+\)", plan)
        assert dealt
        for columns, keys in dealt:
            if re.fullmatch(r"file_id#\w+", keys):
                assert not re.search(r"\b(line|text|record_no)#", columns)
