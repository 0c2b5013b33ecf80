"""Jobs over the service's catalog: counts, outcomes, page requests, edit
requests, lineage, account activity and operation history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..sources import lines as L
from ..sources.ingest import StoredFiles, infer_types, upload_outcomes, manifest as build_manifest

PAGE_SIZE = 50
CLEAN_ACTIONS = ("remove_nulls", "fill_mean", "fill_median", "fill_mode", "remove_duplicates",
                 "remove_outliers")
COLUMN_ACTIONS = ("rename", "delete", "convert_numeric", "convert_datetime", "replace_values")
NUMERIC_ACTIONS = ("fill_mean", "fill_median", "remove_outliers")


def malformed_records(files: StoredFiles) -> DataFrame:
    """Data records whose cell count, before padding or cutting, differs
    from the header's: ``(file_id, record_no, n_cells, n_columns)``."""
    recs = L.with_file_facts(L.data_records(files.parsed), files.headers.select("file_id", "n_columns"))
    return (recs.select("file_id", "record_no", F.size("cells").cast("int").alias("n_cells"), "n_columns")
                .where(F.col("n_cells") != F.col("n_columns")))


def merge_counts(uploads: DataFrame, manifest: DataFrame) -> DataFrame:
    """The catalog with ``rows_count`` and ``columns_count`` replaced by the
    counted values of files in the manifest; idempotent."""
    m = manifest.select("file_id", F.col("n_rows").alias("_r"), F.col("n_columns").alias("_c"))
    j = uploads.join(m, "file_id", "left")
    out = []
    for name in uploads.columns:
        if name == "rows_count":
            out.append(F.coalesce(F.col("_r").cast("int"), F.col(name)).alias(name))
        elif name == "columns_count":
            out.append(F.coalesce(F.col("_c").cast("int"), F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return j.select(*out)


def ingest_files(uploads: DataFrame, files: StoredFiles, out_dir: str) -> DataFrame:
    """Outcome per upload, writing parsed cells and inferred types of the
    accepted files and quarantining the rejected ones with their reason.

    ``out_dir`` must not exist yet; each run writes its own folder, and
    Spark's commit protocol leaves nothing behind from a failed write, so a
    rerun or a restart never adds to an earlier run's tables.
    """
    outcomes = upload_outcomes(uploads, files.delimiters, files.oversized)
    man = build_manifest(uploads, files)
    accepted = outcomes.where(F.col("accepted")).select("file_id")
    cells = L.cells(files.parsed, accepted)
    types = infer_types(files.cells).join(accepted, "file_id", "left_semi")
    cells.sortWithinPartitions("file_id", "record_no", "column_no").write.parquet(f"{out_dir}/cells")
    types.write.parquet(f"{out_dir}/column_types")
    (uploads.join(outcomes.where(~F.col("accepted")), "file_id")
            .write.parquet(f"{out_dir}/quarantine"))
    return (outcomes.join(man, "file_id", "left")
                    .select("file_id", "accepted", "reason", "delimiter",
                            F.col("n_rows").cast("long"), F.col("n_columns").cast("int")))


def page_number(param: Column, num_pages: Column) -> Column:
    """The page served for a raw page parameter: trimmed text that is an
    optional sign and digits gives that number, anything else page 1; a
    number below 1 or above ``num_pages`` gives ``num_pages``."""
    t = F.regexp_replace(param, r"\A\s+|\s+\z", "")
    is_int = t.rlike(r"\A[+-]?[0-9]+\z")
    n = t.try_cast("long")
    # Digit strings too long for a long are far outside any page range.
    out_of_range = is_int & (n.isNull() | (n < 1) | (n > num_pages))
    return (F.when(param.isNull() | ~is_int, F.lit(1))
             .when(out_of_range, num_pages)
             .otherwise(n)).cast("int")


def resolve_page_requests(views: DataFrame, manifest: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Per distinct view of an accepted file: page served, page count and
    the 1-based row range (0 and 0 for an empty file)."""
    v = views.dropDuplicates(["view_id"]).join(manifest.select("file_id", "n_rows"), "file_id")
    n = F.col("n_rows")
    num_pages = F.greatest(F.lit(1), F.ceil(n / F.lit(size))).cast("int")
    v = v.withColumn("num_pages", num_pages).withColumn("page_number", page_number(F.col("page_param"), F.col("num_pages")))
    start = F.when(n == 0, F.lit(0)).otherwise((F.col("page_number") - 1) * size + 1)
    end = F.when(n == 0, F.lit(0)).otherwise(F.least(F.col("page_number") * size, n))
    return v.select("view_id", "file_id", "page_number", "num_pages",
                    start.cast("long").alias("start_position"), end.cast("long").alias("end_position"))


def validate_edit_requests(requests: DataFrame, manifest: DataFrame, files: StoredFiles,
                           types: DataFrame) -> DataFrame:
    """Check each distinct edit request against its file as stored.

    The reason is the first that applies of: unknown_file, bad_action,
    unknown_column, bad_name, last_column, not_numeric, row_out_of_range;
    else 'ok'.
    """
    req = requests.dropDuplicates(["request_id"])
    man = manifest.select("file_id", "n_rows", "n_columns", F.lit(True).alias("_known"))
    # Header names and types per file: bounded by the width of a file.
    cols = (files.headers.select("file_id", F.posexplode("header").alias("column_no", "column_name"))
                 .join(types.select("file_id", "column_no", "data_type"), ["file_id", "column_no"], "left"))
    per_name = cols.groupBy("file_id", "column_name").agg(
        F.min_by(F.coalesce("data_type", F.lit("double")), "column_no").alias("_type"))
    base = req.join(man, "file_id", "left")
    target = per_name.select("file_id", "column_name", F.lit(True).alias("_target"), "_type")
    base = base.join(target, ["file_id", "column_name"], "left")
    clash = per_name.select("file_id", F.col("column_name").alias("new_name"), F.lit(True).alias("_exists"))
    base = base.join(clash, ["file_id", "new_name"], "left")
    form, action = F.col("form"), F.col("action")
    bad_action = ~(((form == "clean") & action.isin(*CLEAN_ACTIONS))
                   | ((form == "column") & action.isin(*COLUMN_ACTIONS))
                   | (form == "delete_row"))
    bad_action = F.coalesce(bad_action, F.lit(True))
    needs_column = form.isin("clean", "column")
    unknown_column = needs_column & F.col("_target").isNull()
    blank = F.col("new_name").isNull() | (F.regexp_replace(F.col("new_name"), r"\s", "") == "")
    bad_name = (form == "column") & (action == "rename") & (blank | F.col("_exists").isNotNull())
    last_column = (form == "column") & (action == "delete") & (F.col("n_columns") == 1)
    not_numeric = action.isin(*NUMERIC_ACTIONS) & (form == "clean") & ~F.col("_type").isin("bigint", "double")
    idx = F.col("row_index")
    out_of_range = (form == "delete_row") & (idx.isNull() | (idx < 0) | (idx >= F.col("n_rows")))
    reason = (F.when(F.col("_known").isNull(), "unknown_file")
               .when(bad_action, "bad_action")
               .when(unknown_column, "unknown_column")
               .when(bad_name, "bad_name")
               .when(last_column, "last_column")
               .when(F.coalesce(not_numeric, F.lit(False)), "not_numeric")
               .when(out_of_range, "row_out_of_range")
               .otherwise("ok"))
    return base.select("request_id", "file_id", (reason == "ok").alias("valid"), reason.alias("reason"))


def profile_drift(uploads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Version minus parent for every upload whose file and parent file are
    both profiled."""
    child = profiles.alias("v")
    parent = profiles.alias("p")
    links = uploads.where(F.col("parent_file_id").isNotNull()).select("file_id", "parent_file_id")
    j = (links.join(child, links["file_id"] == F.col("v.file_id"))
              .join(parent, links["parent_file_id"] == F.col("p.file_id")))
    return j.select(links["file_id"], links["parent_file_id"],
                    (F.col("v.n_rows") - F.col("p.n_rows")).cast("long").alias("rows_delta"),
                    (F.col("v.n_columns") - F.col("p.n_columns")).cast("int").alias("columns_delta"),
                    (F.col("v.null_cells") - F.col("p.null_cells")).cast("long").alias("null_cells_delta"),
                    (F.col("v.duplicate_records") - F.col("p.duplicate_records")).cast("long")
                    .alias("duplicates_delta"))


def file_lineage(uploads: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Root upload and number of steps of every file's chain of parents.

    Pointer jumping: each round replaces a file's pointer by its pointer's
    pointer, doubling the distance covered, so a chain of length d needs
    about log2(d) rounds of joins on the catalog.  A file whose chain
    returns to a file already seen never reaches a root and gets nulls.
    """
    spark = uploads.sparkSession
    ids = uploads.select("file_id").distinct()
    parents = (uploads.select("file_id", "parent_file_id")
                      .join(ids.withColumnRenamed("file_id", "parent_file_id"), "parent_file_id", "left_semi"))
    # nxt: the file reached so far (the file itself at a root); d: steps taken.
    state = (ids.join(parents, "file_id", "left")
                .select("file_id", F.coalesce("parent_file_id", "file_id").alias("nxt"),
                        F.when(F.col("parent_file_id").isNull(), 0).otherwise(1).alias("d"),
                        F.col("parent_file_id").isNull().alias("at_root")))
    n = ids.count()
    rounds = 0
    covered = 1
    while rounds < max_rounds:
        step = state.alias("a").join(
            state.select(F.col("file_id").alias("_n"), F.col("nxt").alias("_nn"),
                         F.col("d").alias("_nd"), F.col("at_root").alias("_nroot")),
            F.col("a.nxt") == F.col("_n"), "left")
        new = step.select(
            F.col("a.file_id").alias("file_id"),
            F.when(F.col("a.at_root"), F.col("a.nxt")).otherwise(F.col("_nn")).alias("nxt"),
            F.when(F.col("a.at_root"), F.col("a.d")).otherwise(F.col("a.d") + F.col("_nd")).alias("d"),
            (F.col("a.at_root") | F.col("_nroot")).alias("at_root"))
        new = materialize(new, "lineage_round")
        rounds += 1
        covered *= 2
        pending = new.where(~F.col("at_root")).count()
        state = new
        if pending == 0 or covered > n:
            break
    return state.select("file_id",
                        F.when(F.col("at_root"), F.col("nxt")).alias("root_file_id"),
                        F.when(F.col("at_root"), F.col("d")).cast("int").alias("depth"))


def _norm_email(e: Column) -> Column:
    return F.lower(F.regexp_replace(e, r"\A\s+|\s+\z", ""))


def account_activity(accounts: DataFrame, uploads: DataFrame, views: DataFrame,
                     edits: DataFrame) -> DataFrame:
    """Per account: files owned, distinct views, distinct edit requests and
    the latest of its upload, view and request times."""
    f = uploads.groupBy("account_id").agg(F.count(F.lit(1)).alias("files"),
                                          F.max("uploaded_at").alias("_u"))
    v = (views.select("account_id", "view_id", "viewed_at").dropDuplicates(["view_id"])
              .groupBy("account_id").agg(F.count(F.lit(1)).alias("views"), F.max("viewed_at").alias("_v")))
    e = (edits.select("account_id", "request_id", "submitted_at").dropDuplicates(["request_id"])
              .groupBy("account_id").agg(F.count(F.lit(1)).alias("edits"), F.max("submitted_at").alias("_e")))
    j = accounts.select("account_id", "email").join(f, "account_id", "left").join(v, "account_id", "left") \
                .join(e, "account_id", "left")
    return j.select("account_id", _norm_email(F.col("email")).alias("email"),
                    F.coalesce("files", F.lit(0)).cast("long").alias("files"),
                    F.coalesce("views", F.lit(0)).cast("long").alias("views"),
                    F.coalesce("edits", F.lit(0)).cast("long").alias("edits"),
                    F.greatest("_u", "_v", "_e").cast("timestamp_ntz").alias("last_activity"))


LOG_SCHEMA = "array<struct<operation:string,details:string,timestamp:string>>"
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(text: Column) -> Column:
    """An ISO-8601 timestamp with an offset, as a zone-less UTC timestamp,
    whatever the session time zone."""
    instant = F.try_to_timestamp(text)
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(EPOCH_NTZ))


def operation_history(uploads: DataFrame, operations: DataFrame) -> DataFrame:
    """One history of operations per file, from two sources.

    'catalog': each element of the catalog's JSON operation log, ``seq`` its
    position.  'audit': each distinct audit record, ``seq`` its ``op_id``.
    Operation names are lower-cased; details are kept as given.
    """
    logs = (uploads.where(F.col("operations_log").isNotNull())
                   .select("file_id", F.posexplode(F.from_json("operations_log", LOG_SCHEMA)).alias("seq", "e"))
                   .select("file_id", F.lit("catalog").alias("source"), F.col("seq").cast("long"),
                           F.lower("e.operation").alias("operation"), F.col("e.details").alias("details"),
                           utc_wall_clock(F.col("e.timestamp")).alias("logged_at")))
    audit = (operations.dropDuplicates(["op_id"])
                       .select("file_id", F.lit("audit").alias("source"), F.col("op_id").cast("long").alias("seq"),
                               F.lower("operation_type").alias("operation"), "details",
                               F.col("logged_at").cast("timestamp_ntz").alias("logged_at")))
    return logs.unionByName(audit)


def version_chain_profile(uploads: DataFrame, profiles: DataFrame) -> DataFrame:
    """The profile of every file in a chain of cleaned versions, and its
    difference from the chain's original upload.

    Only originals with at least one version count.  Differences are null where
    the original has no profile.
    """
    measures = {"n_rows": "rows_change", "null_cells": "null_cells_change", "duplicate_records": "duplicates_change"}
    line = file_lineage(uploads).where(F.col("root_file_id").isNotNull())
    roots = line.where(F.col("depth") > 0).select("root_file_id").distinct()
    root = profiles.select(F.col("file_id").alias("root_file_id"), *[F.col(m).alias(f"_{m}") for m in measures])
    return (profiles.join(line, "file_id").join(roots, "root_file_id", "left_semi").join(root, "root_file_id", "left")
                    .select("root_file_id", "file_id", F.col("depth").cast("int").alias("depth"), *measures,
                            *[(F.col(m) - F.col(f"_{m}")).alias(name) for m, name in measures.items()]))


def without_inactive_accounts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of each table that stay when inactive accounts are erased.

    ``tables`` holds accounts, uploads, csv_lines, operations, edit_requests and
    file_views.  With an account go its files, everything stored about them, and
    its own requests and views.  Versions that others made of its files stay.
    """
    accounts = tables["accounts"].where(~F.col("is_active")).select("account_id").distinct()
    files = tables["uploads"].join(accounts, "account_id", "left_semi").select("file_id").distinct()
    gone = {"accounts": [accounts], "uploads": [accounts], "csv_lines": [files], "operations": [files],
            "edit_requests": [accounts, files], "file_views": [accounts, files]}
    kept = {}
    for name, keys in gone.items():
        rows = tables[name]
        for k in keys:
            rows = rows.join(k, k.columns, "left_anti").select(*tables[name].columns)
        kept[name] = rows
    return kept
