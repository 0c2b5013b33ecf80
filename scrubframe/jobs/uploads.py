"""Jobs over the upload service's catalog and stored file lines.

``uploads`` is the file catalog; ``csv_lines`` holds every stored file as
raw lines.  The jobs parse all files at once into the long cell form and
profile, type and plan them together.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog, files as file_ops
from ..plans.catalog import refresh_counts, update_catalog
from ..plans.edits import replay, stored_columns
from ..plans.files import auto_clean, reclean, save_versions
from ..session import materialize, new_output_path, output_root, written
from ..sources import ingest
from ..sources.lines import BLOCK_LINES, cells, data_records
from ..sources.tables import load


def stored_files(spark: SparkSession, data_dir: str, block_lines: int = BLOCK_LINES) -> ingest.StoredFiles:
    return ingest.StoredFiles.from_lines(load(spark, data_dir, "csv_lines"), block_lines)


def catalog_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the current catalog of these uploads lies."""
    return f"{output_root(spark).rstrip('/')}/catalog/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"


def _manifest(spark: SparkSession, data_dir: str, files: ingest.StoredFiles) -> DataFrame:
    return ingest.manifest(load(spark, data_dir, "uploads"), files)


def detect_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delimiter of every stored file, from its header line."""
    from ..sources.lines import detect_delimiters as detect
    return detect(load(spark, data_dir, "csv_lines"))


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored file's cells, one row per data record and header column."""
    return stored_files(spark, data_dir).cells


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrowest type of every column of every stored file."""
    return ingest.column_types(stored_files(spark, data_dir))


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted files with delimiter, record count and column count."""
    return _manifest(spark, data_dir, stored_files(spark, data_dir))


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose cell count differs from the header's, also written to a
    quarantine table."""
    files = stored_files(spark, data_dir)
    return written(catalog.malformed_records(files), new_output_path(spark, "quarantine/malformed_records"))


def profile_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, columns, missing cells and duplicate records of every
    accepted file, also written as a table keyed by file."""
    files = stored_files(spark, data_dir)
    prof = file_ops.profile_files(files, _manifest(spark, data_dir, files))
    return written(prof, new_output_path(spark, "profiles/files"))


def file_column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, missing and distinct counts and numeric summary per file column."""
    files = stored_files(spark, data_dir)
    return file_ops.column_profiles(files, _manifest(spark, data_dir, files))


def file_column_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six action-model features of every accepted file's columns."""
    files = stored_files(spark, data_dir)
    return file_ops.column_features(files, _manifest(spark, data_dir, files))


def approx_file_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact missing counts and estimated distinct counts per file column."""
    files = stored_files(spark, data_dir)
    return file_ops.approx_profiles(files, _manifest(spark, data_dir, files))


def suggest_cleaning_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """A cleaning plan for every accepted file, also written keyed by file."""
    files = stored_files(spark, data_dir)
    plans = file_ops.suggest_plans(files, materialize(_manifest(spark, data_dir, files), "manifest"))
    return written(plans, new_output_path(spark, "plans/files"))


def refresh_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploads with the rows and columns that were counted, after these
    were merged into the current catalog by file id; a rerun changes nothing."""
    manifest = _manifest(spark, data_dir, stored_files(spark, data_dir))
    uploads = load(spark, data_dir, "uploads")
    now = update_catalog(catalog_folder(spark, data_dir), uploads, lambda rows: refresh_counts(rows, manifest))
    counts = now.select("file_id", "rows_count", "columns_count").dropDuplicates(["file_id"])
    return uploads.drop("rows_count", "columns_count").join(counts, "file_id").select(*uploads.columns)


def ingest_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole upload job: outcome per file, parsed cells and types
    written for accepted files, rejected files quarantined."""
    files = stored_files(spark, data_dir)
    uploads = load(spark, data_dir, "uploads")
    return catalog.ingest_files(uploads, files, new_output_path(spark, "ingest"))


def resolve_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page served and its row range for every page request."""
    files = stored_files(spark, data_dir)
    views = load(spark, data_dir, "file_views")
    return catalog.resolve_page_requests(views, _manifest(spark, data_dir, files))


def validate_edit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edit request checked against its stored file; invalid ones
    written to a quarantine table."""
    files = stored_files(spark, data_dir)
    requests = load(spark, data_dir, "edit_requests")
    man = _manifest(spark, data_dir, files)
    checked = catalog.validate_edit_requests(requests, man, files, materialize(ingest.column_types(files), "types"))
    checked = materialize(checked, "checked_requests")
    (requests.dropDuplicates(["request_id"])
             .join(checked.where(~F.col("valid")).select("request_id", "reason"), "request_id")
             .write.parquet(new_output_path(spark, "quarantine/edit_requests")))
    return checked.select("request_id", "file_id", "valid", "reason")


def version_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile deltas between each cleaned version and its parent file."""
    files = stored_files(spark, data_dir)
    uploads = load(spark, data_dir, "uploads")
    prof = file_ops.profile_files(files, _manifest(spark, data_dir, files))
    return catalog.profile_drift(uploads, prof)


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root upload and depth of every file's chain of cleaned versions."""
    return catalog.file_lineage(load(spark, data_dir, "uploads"))


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, views, edit requests and latest activity per account."""
    return catalog.account_activity(load(spark, data_dir, "accounts"), load(spark, data_dir, "uploads"),
                                    load(spark, data_dir, "file_views"), load(spark, data_dir, "edit_requests"))


def operation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One operation history per file from catalog logs and audit records."""
    return catalog.operation_history(load(spark, data_dir, "uploads"), load(spark, data_dir, "operations"))


# --- Reference SQL (DuckDB) stating what some jobs above return ---------------

ACCOUNT_ACTIVITY_SQL = """
WITH f AS (SELECT account_id, count(*) AS files, max(uploaded_at) AS u FROM uploads GROUP BY account_id),
     v AS (SELECT account_id, count(DISTINCT view_id) AS views, max(viewed_at) AS v FROM file_views GROUP BY account_id),
     e AS (SELECT account_id, count(DISTINCT request_id) AS edits, max(submitted_at) AS e FROM edit_requests
           GROUP BY account_id)
SELECT a.account_id, lower(trim(a.email, E' \\t\\n\\r')) AS email,
       coalesce(files, 0)::BIGINT AS files, coalesce(views, 0)::BIGINT AS views,
       coalesce(edits, 0)::BIGINT AS edits,
       greatest(u, v, e) AS last_activity
FROM accounts a LEFT JOIN f USING (account_id) LEFT JOIN v USING (account_id) LEFT JOIN e USING (account_id)
"""

FILE_LINEAGE_SQL = """
WITH RECURSIVE walk(file_id, cur, depth, path) AS (
  SELECT file_id, file_id, 0, [file_id] FROM uploads
  UNION ALL
  SELECT w.file_id, u.parent_file_id, w.depth + 1, list_append(w.path, u.parent_file_id)
  FROM walk w JOIN uploads u ON u.file_id = w.cur
  WHERE u.parent_file_id IN (SELECT file_id FROM uploads) AND NOT list_contains(w.path, u.parent_file_id)),
last AS (SELECT file_id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY file_id),
looped AS (SELECT l.file_id FROM last l JOIN uploads u ON u.file_id = l.cur
           WHERE u.parent_file_id IN (SELECT file_id FROM uploads))
SELECT file_id,
       CASE WHEN file_id IN (SELECT file_id FROM looped) THEN NULL ELSE cur END AS root_file_id,
       CASE WHEN file_id IN (SELECT file_id FROM looped) THEN NULL ELSE depth END::INTEGER AS depth
FROM last
"""

OPERATION_HISTORY_SQL = """
WITH logs AS (
  SELECT file_id, from_json(operations_log,
         '[{"operation":"VARCHAR","details":"VARCHAR","timestamp":"VARCHAR"}]') AS arr
  FROM uploads WHERE operations_log IS NOT NULL),
items AS (SELECT file_id, arr, generate_subscripts(arr, 1) AS i FROM logs)
SELECT file_id, 'catalog' AS source, (i - 1)::BIGINT AS seq, lower(arr[i].operation) AS operation,
       arr[i].details AS details,
       (arr[i].timestamp::TIMESTAMPTZ AT TIME ZONE 'UTC')::TIMESTAMP AS logged_at
FROM items
UNION ALL
SELECT DISTINCT file_id, 'audit', op_id::BIGINT, lower(operation_type), details, logged_at FROM operations
"""


def auto_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest and apply a cleaning plan for every accepted file; save each
    cleaned version, its catalog entry and the audit.  Returns the new entries,
    which :func:`scrubframe.plans.files.open_versions` opens."""
    files = stored_files(spark, data_dir)
    manifest = materialize(_manifest(spark, data_dir, files), "manifest")
    result = auto_clean(files, manifest)
    run = new_output_path(spark, "auto_clean")
    result["audit"].write.parquet(f"{run}/audit")
    result["audit"] = spark.read.parquet(f"{run}/audit")
    return save_versions(load(spark, data_dir, "uploads"), files, manifest, result, run, _now())


def list_removed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that automatic cleaning removes, with the step that removes
    it; the records are also written with all their original cells, so that
    users can check and restore them."""
    files = stored_files(spark, data_dir)
    removed = materialize(auto_clean(files, materialize(_manifest(spark, data_dir, files), "manifest"))["removed"], "removed_records")
    (data_records(files.parsed).join(removed, ["file_id", "record_no"]).select(*removed.columns, "cells")
     .write.parquet(new_output_path(spark, "removed_records")))
    return removed


def _now() -> str:
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat()


def reclean_saved_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every accepted file, then open the saved versions, profile them
    and clean them again; returns what the second round met and left."""
    versions = auto_clean_files(spark, data_dir)
    catalog = load(spark, data_dir, "uploads").unionByName(versions)
    return reclean(catalog, versions, new_output_path(spark, "auto_clean"), _now())


def valid_requests(spark: SparkSession, data_dir: str, files: ingest.StoredFiles, manifest: DataFrame, types: DataFrame) -> DataFrame:
    """Every valid edit request, once."""
    requests = load(spark, data_dir, "edit_requests").dropDuplicates(["request_id"])
    checked = catalog.validate_edit_requests(requests, manifest, files, types)
    return requests.join(checked.where(F.col("valid")).select("request_id"), "request_id", "left_semi")


def replay_edit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each file's valid edit requests in submission order; write the
    edited cells and columns of each new version and the audit.  Returns the
    audit, one row per applied or skipped request."""
    files = stored_files(spark, data_dir)
    man = _manifest(spark, data_dir, files)
    types = materialize(ingest.column_types(files), "types")
    result = replay(cells(files.parsed, man), stored_columns(files, types), valid_requests(spark, data_dir, files, man, types))
    run = new_output_path(spark, "replay")
    result["cells"].write.parquet(f"{run}/cells")
    result["columns"].write.parquet(f"{run}/columns")
    result["audit"].write.parquet(f"{run}/audit")
    return spark.read.parquet(f"{run}/audit")


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted uploads whose content repeats an earlier upload's."""
    files = stored_files(spark, data_dir)
    return file_ops.duplicate_uploads(files, _manifest(spark, data_dir, files))


def suggest_spelling_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One spelling for values that differ only in case or outer spaces."""
    files = stored_files(spark, data_dir)
    return file_ops.spelling_merges(files, _manifest(spark, data_dir, files))


def merge_files_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine original uploads with equal headers into one table per layout;
    returns the layouts' columns.  Cleaned versions would repeat records."""
    files = stored_files(spark, data_dir)
    originals = load(spark, data_dir, "uploads").where(F.col("parent_file_id").isNull())
    wanted = _manifest(spark, data_dir, files).join(originals.select("file_id"), "file_id", "left_semi")
    layouts = materialize(file_ops.file_layouts(files, wanted), "layouts")
    path = new_output_path(spark, "layouts")
    file_ops.write_layouts(files, layouts, file_ops.layout_columns(files, layouts), path)
    return spark.read.parquet(f"{path}/columns")


def profile_version_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """How rows, missing cells and duplicates change along each chain of
    cleaned versions."""
    files = stored_files(spark, data_dir)
    profiles = materialize(file_ops.profile_files(files, _manifest(spark, data_dir, files)), "file_profiles")
    return catalog.version_chain_profile(load(spark, data_dir, "uploads"), profiles)


def erase_inactive_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all tables anew without inactive accounts and what belongs to them;
    returns how many rows of each table went and stayed.  The tables read are
    left as they are: whoever owns them swaps the new ones in."""
    names = ("accounts", "uploads", "csv_lines", "operations", "edit_requests", "file_views")
    tables = {name: load(spark, data_dir, name) for name in names}
    path = new_output_path(spark, "without_inactive_accounts")
    report = []
    for name, rows in catalog.without_inactive_accounts(tables).items():
        kept = written(rows, f"{path}/{name}").count()
        report.append((name, tables[name].count() - kept, kept))
    return spark.createDataFrame(report, "table_name string, rows_removed long, rows_kept long")
