"""Profiles and features of every uploaded file at once.

These operators work on the long cell form of all files (see
:mod:`scrubframe.sources.ingest`) and group by ``(file_id, column_no)``.
Grouped aggregates are partially combined before each shuffle, and distinct
values are counted by first grouping on ``(file, column, value)``, so a file
that holds a tenth of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arrays import fences, let, outside
from ..functions.ranks import quantiles_of, running_totals
from ..session import materialize
from ..sources import lines as L
from ..sources.ingest import StoredFiles, column_types, infer_types, typed_cells, typed_key

KEY = ["file_id", "column_no"]
#: A file with more values in the columns at hand is shared between tasks.
SMALL_FILE_CELLS = 100_000


def _column_types(files: StoredFiles, types: DataFrame | None) -> DataFrame:
    """Inferred column types, written once: several branches of a profile
    need them, and each would otherwise repeat a pass over every cell."""
    return types if types is not None else materialize(column_types(files), "column_types")


def records_as_arrays(files: StoredFiles, manifest: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """``(file_id, record_no, vals)`` with each record padded or cut to the
    header width and missing tokens as null.  ``facts``, a row per file, adds its
    columns and keeps its files only."""
    widths = manifest.select("file_id", "n_columns")
    more = [] if facts is None else [name for name in facts.columns if name != "file_id"]
    recs = L.with_file_facts(L.data_records(files.parsed), widths if facts is None else widths.join(facts, "file_id"))
    idx = F.sequence(F.lit(0), F.col("n_columns") - 1)
    vals = F.transform(idx, lambda i: L.missing_to_null_cell(F.get(F.col("cells"), i)))
    return recs.where(F.col("n_columns") > 0).select("file_id", "record_no", vals.alias("vals"), *more)


def typed_records(files: StoredFiles, manifest: DataFrame, types: DataFrame) -> DataFrame:
    """``(file_id, record_no, _rec, nums)``: each record as an array of typed
    keys, so that duplicate records can be found by grouping on the array, and
    the values of its numeric columns in column order."""
    per_file = (types.groupBy("file_id")
                     .agg(F.array_sort(F.collect_list(F.struct("column_no", "data_type"))).alias("_t")))
    arrays = records_as_arrays(files, manifest, per_file)
    keys = F.transform("vals", lambda v, i: typed_key(v, F.get(F.col("_t"), i)["data_type"]))
    numeric = F.filter("_t", lambda t: t["data_type"].isin("bigint", "double"))
    nums = F.transform(numeric, lambda t: F.get("vals", t["column_no"]).try_cast("double"))
    return arrays.select("file_id", "record_no", keys.alias("_rec"), nums.alias("nums"))


def _outlier_counts(records: DataFrame, numeric: DataFrame, manifest: DataFrame, k: float, most: int) -> DataFrame:
    """``(file_id, column_no, affected)``: how many values of each numeric column
    lie outside its fences.  ``numeric`` numbers these columns from 0 as ``j``.

    The columns of a file with up to ``most`` such values are taken together;
    a larger file is counted by distinct values, which any number of tasks share."""
    sizes = materialize(numeric.groupBy("file_id").agg(F.count(F.lit(1)).alias("_width")).join(manifest, "file_id")
                        .select("file_id", "_width", (F.col("_width") * F.col("n_rows") <= most).alias("_small")), "numeric_widths")
    small, large = (sizes.where(which) for which in (F.col("_small"), ~F.col("_small")))
    together = (records.join(small.select("file_id", "_width"), "file_id").groupBy("file_id", "_width").agg(F.collect_list("nums").alias("_nums")))
    column = lambda j: F.transform("_nums", lambda r: F.get(r, j))
    count = lambda nums: let(fences(nums, k), lambda fence: F.size(F.filter(nums, lambda v: outside(v, fence))))
    counts = (together.select("file_id", F.posexplode(F.transform(F.sequence(F.lit(0), F.col("_width") - 1), lambda j: let(column(j), count))).alias("j", "affected"))
              .select("file_id", "j", F.col("affected").cast("long").alias("affected")))
    if not large.isEmpty():
        nums = (L.with_file_facts(records.select("file_id", "record_no", "nums"), large.select("file_id"))
                .select("file_id", F.posexplode("nums").alias("j", "num")).where(F.col("num").isNotNull()))
        # Each distinct value with its count serves the quartiles and the outliers.
        totals = running_totals(nums, ["file_id", "j"], "num")
        q = quantiles_of(totals, ["file_id", "j"], "num", [0.25, 0.75])
        reach = F.lit(k) * (F.col("q1") - F.col("q0"))
        limits = q.select("file_id", "j", (F.col("q0") - reach).alias("lo"), (F.col("q1") + reach).alias("hi"))
        counts = counts.unionByName(totals.join(limits, ["file_id", "j"]).where((F.col("num") < F.col("lo")) | (F.col("num") > F.col("hi")))
                                    .groupBy("file_id", "j").agg(F.sum("n").alias("affected")))
    return counts.where(F.col("affected") > 0).join(numeric, ["file_id", "j"]).select(*KEY, "affected")


def profile_files(files: StoredFiles, manifest: DataFrame) -> DataFrame:
    """Per accepted file: records, columns, missing cells and duplicate
    records (all cells compared as text, null equal to null)."""
    arrays = records_as_arrays(files, manifest)
    nulls = arrays.groupBy("file_id").agg(
        F.sum(F.size(F.filter("vals", lambda x: x.isNull()))).alias("null_cells"))
    distinct = (arrays.select("file_id", "vals").distinct()
                      .groupBy("file_id").agg(F.count(F.lit(1)).alias("_distinct")))
    return (manifest.join(nulls, "file_id", "left").join(distinct, "file_id", "left")
                    .select("file_id", "n_rows", "n_columns",
                            F.coalesce("null_cells", F.lit(0)).cast("long").alias("null_cells"),
                            (F.col("n_rows") - F.coalesce("_distinct", F.lit(0))).cast("long")
                            .alias("duplicate_records")))


def _accepted_cells(files: StoredFiles, manifest: DataFrame) -> DataFrame:
    return L.cells(files.parsed, manifest)


def column_profiles(files: StoredFiles, manifest: DataFrame, types: DataFrame | None = None) -> DataFrame:
    """Per accepted file and column: inferred type, missing and distinct
    counts, and min, max and mean for numeric columns."""
    types = _column_types(files, types)
    typed = typed_cells(files, types, manifest)
    agg = typed.groupBy(*KEY).agg(
        F.count_if(F.col("value").isNull()).cast("long").alias("null_count"),
        F.min("num").alias("min_value"), F.max("num").alias("max_value"), F.avg("num").alias("mean_value"))
    distinct = (typed.where(F.col("value").isNotNull()).select(*KEY, "value").distinct()
                     .groupBy(*KEY).agg(F.count(F.lit(1)).cast("long").alias("distinct_count")))
    cols = _file_columns(files, manifest, types)
    return (cols.join(agg, KEY, "left").join(distinct, KEY, "left")
                .select("file_id", "column_no", "column_name", "data_type",
                        F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
                        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
                        "min_value", "max_value", "mean_value"))


def _file_columns(files: StoredFiles, manifest: DataFrame, types: DataFrame) -> DataFrame:
    """Every header column of every accepted file, with its inferred type.

    Header-only files have no cells, so their columns come from the header
    and type as 'double' (no values)."""
    hdr = (files.headers.join(manifest.select("file_id"), "file_id", "left_semi")
                .select("file_id", F.posexplode("header").alias("column_no", "column_name"))
                .withColumn("column_no", F.col("column_no").cast("int")))
    return (hdr.join(types.select(*KEY, "data_type"), KEY, "left")
               .select(*KEY, "column_name", F.coalesce("data_type", F.lit("double")).alias("data_type")))


def column_features(files: StoredFiles, manifest: DataFrame, types: DataFrame | None = None) -> DataFrame:
    """The six action-model features of every accepted file's columns.

    ``N`` is the file's record count; ratios are null when ``N`` is 0.
    Distinct values compare by inferred type.  ``std_dev`` is the sample
    deviation of numeric values, 0 when fewer than two or not numeric.
    """
    types = _column_types(files, types)
    typed = typed_cells(files, types, manifest)
    agg = typed.groupBy(*KEY).agg(
        F.count_if(F.col("value").isNull()).alias("_missing"),
        F.stddev_samp("num").alias("_std"))
    distinct = (typed.where(F.col("key").isNotNull()).select(*KEY, "key").distinct()
                     .groupBy(*KEY).agg(F.count(F.lit(1)).alias("_distinct")))
    cols = _file_columns(files, manifest, types).join(manifest.select("file_id", "n_rows"), "file_id")
    j = cols.join(agg, KEY, "left").join(distinct, KEY, "left")
    dt = F.col("data_type")
    has_null = F.coalesce(F.col("_missing"), F.lit(0)) > 0
    is_int = (dt == "bigint") & ~has_null
    is_float = (dt == "double") | ((dt == "bigint") & has_null)
    n = F.col("n_rows")
    return j.select(
        "file_id", "column_no", "column_name",
        F.try_divide(F.coalesce("_missing", F.lit(0)).cast("double"), n).alias("missing_ratio"),
        is_int.cast("int").alias("is_int"), is_float.cast("int").alias("is_float"),
        dt.isin("string", "boolean").cast("int").alias("is_object"),
        F.when(dt.isin("string", "boolean"), 0).when(is_float, 1).when(is_int, 2).otherwise(4)
         .cast("int").alias("type_code"),
        F.try_divide(F.coalesce("_distinct", F.lit(0)).cast("double"), n).alias("unique_ratio"),
        F.when(dt.isin("bigint", "double"), F.coalesce("_std", F.lit(0.0))).otherwise(F.lit(0.0))
         .cast("double").alias("std_dev"))


# Each distinct-value sketch has 2 to this many registers: a standard error
# below 1 %, and near-exact counts of a few thousand values or fewer.
SKETCH_BITS = 14


def distinct_estimate(value: Column) -> Column:
    """Aggregate: an estimate of the distinct non-null values, in one pass."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(SKETCH_BITS))).cast("double").alias("distinct_estimate")


def approx_profiles(files: StoredFiles, manifest: DataFrame) -> DataFrame:
    """Per accepted file and column: exact missing count and an estimate of
    the distinct non-null values (exact text comparison)."""
    agg = _accepted_cells(files, manifest).groupBy(*KEY).agg(
        F.count_if(F.col("value").isNull()).cast("long").alias("null_count"), distinct_estimate(F.col("value")))
    # Columns of files without records have no cells.
    cols = (files.headers.join(manifest.select("file_id"), "file_id", "left_semi")
                 .select("file_id", F.posexplode("header").alias("column_no", "_name"))
                 .select("file_id", F.col("column_no").cast("int").alias("column_no")))
    return (cols.join(agg, KEY, "left")
                .select(*KEY, F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
                        F.coalesce("distinct_estimate", F.lit(0.0)).alias("distinct_estimate")))


def suggest_plans(files: StoredFiles, manifest: DataFrame, types: DataFrame | None = None,
                  k: float = 1.5, most: int = SMALL_FILE_CELLS) -> DataFrame:
    """A cleaning plan for every accepted file, by the three rules.

    Rows ``(file_id, step, column_no, column_name, action, affected)``: fills
    for columns with missing cells in column order, one duplicate removal
    when whole records repeat (compared by inferred type, null equal to
    null), then outlier removal for numeric columns with values outside the
    ``k``-IQR fences.
    """
    types = _column_types(files, types)
    cols = _file_columns(files, manifest, types)
    numeric = F.col("data_type").isin("bigint", "double")

    # Every record has a cell in every column, so those without a value are missing.
    nulls = types.join(manifest, "file_id").select(*KEY, (F.col("n_rows") - F.col("n_values")).alias("affected"))
    fills = (cols.join(nulls, KEY).where(F.col("affected") > 0)
                 .select("file_id", "column_no", "column_name",
                         F.when(numeric, F.lit("fill_mean")).otherwise(F.lit("fill_mode")).alias("action"),
                         "affected", F.lit(1).alias("_rule")))

    records = materialize(typed_records(files, manifest, types), "typed_records")
    dup = (records.groupBy("file_id", "_rec").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("file_id").agg(F.sum(F.col("_n") - 1).alias("affected"))
               .where(F.col("affected") > 0)
               .select("file_id", F.lit(None).cast("int").alias("column_no"),
                       F.lit(None).cast("string").alias("column_name"),
                       F.lit("remove_duplicates").alias("action"), "affected", F.lit(2).alias("_rule")))

    # A file's columns are few, however long it is.
    by_column = Window.partitionBy("file_id").orderBy("column_no")
    numbered = types.where(numeric).select(*KEY, (F.row_number().over(by_column) - 1).alias("j"))
    outl = (_outlier_counts(records, numbered, manifest, k, most)
                .join(cols.select(*KEY, "column_name"), KEY)
                .select("file_id", "column_no", "column_name", F.lit("remove_outliers").alias("action"),
                        "affected", F.lit(3).alias("_rule")))
    plan = fills.unionByName(dup).unionByName(outl)
    # A plan has at most two steps per column plus one, so this window is
    # bounded by the width of a file, not its length.
    w = Window.partitionBy("file_id").orderBy("_rule", F.col("column_no").asc_nulls_first())
    return plan.select("file_id", F.row_number().over(w).cast("int").alias("step"),
                       F.col("column_no").cast("int"), "column_name", "action",
                       F.col("affected").cast("long"))


def content_fingerprints(files: StoredFiles, manifest: DataFrame) -> DataFrame:
    """Per accepted file: ``(file_id, n_rows, n_columns, fp1, fp2)`` where the
    two fingerprints are sums of independent 64-bit hashes of the header and
    of every record with its number.  Sums combine in any order, so the hot
    file's records are hashed and summed by many tasks."""
    recs = records_as_arrays(files, manifest)
    # Hashes skip nulls in an array, so a missing cell needs a text of its own.
    vals = F.transform("vals", lambda v: F.coalesce(F.concat(F.lit("="), v), F.lit("")))
    h1 = F.xxhash64(F.col("record_no"), vals)
    h2 = F.xxhash64(vals, F.col("record_no"), F.lit("second"))
    # Decimal sums do not overflow (a 30-digit sum holds 10^11 hashes).
    dec = "decimal(20,0)"
    sums = recs.groupBy("file_id").agg(F.sum(h1.cast(dec)).alias("_s1"), F.sum(h2.cast(dec)).alias("_s2"))
    hdr = files.headers.select("file_id", F.xxhash64("header").cast(dec).alias("_h1"),
                               F.hash("header").cast(dec).alias("_h2"))
    zero = F.lit(0).cast(dec)
    return (manifest.join(hdr, "file_id").join(sums, "file_id", "left")
                    .select("file_id", "n_rows", "n_columns",
                            (F.coalesce("_s1", zero) + F.col("_h1")).alias("fp1"),
                            (F.coalesce("_s2", zero) + F.col("_h2")).alias("fp2")))


def duplicate_uploads(files: StoredFiles, manifest: DataFrame) -> DataFrame:
    """Accepted files whose parsed content (header and every record, in order)
    equals another file's: ``(file_id, original_file_id, copies)`` where the
    original is the smallest file id of the group and ``copies`` the group
    size.  Files with unique content are left out."""
    fp = content_fingerprints(files, manifest)
    key = ["n_rows", "n_columns", "fp1", "fp2"]
    groups = fp.groupBy(*key).agg(F.min("file_id").alias("original_file_id"),
                                  F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return fp.join(groups, key).select("file_id", "original_file_id", F.col("copies").cast("long"))


#: Characters that do not tell two spellings apart at the ends of a value.
OUTER_SPACE = " \t\r\n"


def spelling_merges(files: StoredFiles, manifest: DataFrame, types: DataFrame | None = None) -> DataFrame:
    """Values of text columns that differ from a more frequent one only in case
    or outer spaces: ``(file_id, column_no, old_value, new_value, n)``.

    ``new_value`` is the most frequent spelling, the smallest on ties, and ``n``
    the number of cells that hold ``old_value``.  Cells are counted per value
    before values are compared, so a frequent value is one row by then.
    """
    text = _column_types(files, types).where(F.col("data_type") == "string").select(*KEY)
    counts = (_accepted_cells(files, manifest).where(F.col("value").isNotNull())
              .groupBy(*KEY, F.col("value").alias("old_value")).agg(F.count(F.lit(1)).alias("n"))
              .join(text, KEY, "left_semi")
              .withColumn("_same", F.lower(F.btrim("old_value", F.lit(OUTER_SPACE)))))
    counts = materialize(counts, "spellings")
    best = (counts.groupBy(*KEY, "_same")
                  .agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("old_value").alias("v")))["v"].alias("new_value"),
                       F.count(F.lit(1)).alias("_texts"))
                  .where(F.col("_texts") > 1))
    return (counts.join(best, [*KEY, "_same"]).where(F.col("old_value") != F.col("new_value"))
                  .select(*KEY, "old_value", "new_value", "n"))


def file_layouts(files: StoredFiles, file_ids: DataFrame) -> DataFrame:
    """``(file_id, layout_id)``: files whose header cells are equal share the
    smallest file id among them."""
    hdr = files.headers.join(file_ids.select("file_id"), "file_id", "left_semi").select("file_id", "header")
    first = hdr.groupBy("header").agg(F.min("file_id").alias("layout_id"))
    return hdr.join(first, "header").select("file_id", "layout_id")


def layout_columns(files: StoredFiles, layouts: DataFrame) -> DataFrame:
    """Every column of every layout, typed and counted over all its files:
    ``(layout_id, column_no, column_name, data_type, n_files, n_rows,
    null_count)``.  Columns without a value are doubles."""
    sizes = (layouts.join(files.record_counts(), "file_id", "left").groupBy("layout_id")
                    .agg(F.count(F.lit(1)).alias("n_files"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows")))
    cols = (files.headers.join(sizes, F.col("file_id") == F.col("layout_id"))
                 .select("layout_id", "n_files", "n_rows", F.posexplode("header").alias("column_no", "column_name")))
    cells = L.with_file_facts(files.cells, layouts).drop("file_id").withColumnRenamed("layout_id", "file_id")
    types = infer_types(cells).select(F.col("file_id").alias("layout_id"), "column_no", "data_type", "n_values")
    return (cols.join(types, ["layout_id", "column_no"], "left")
                .select("layout_id", F.col("column_no").cast("int").alias("column_no"), "column_name",
                        F.coalesce("data_type", F.lit("double")).alias("data_type"), "n_files", "n_rows",
                        (F.col("n_rows") - F.coalesce("n_values", F.lit(0))).alias("null_count")))


def write_layouts(files: StoredFiles, layouts: DataFrame, columns: DataFrame, path: str) -> None:
    """Write the records of all layouts to ``path``, a partition per layout, and
    their columns beside them; :func:`layout_table` opens one.  One job serves
    any number of layouts."""
    columns.write.parquet(f"{path}/columns")
    widths = files.headers.select("file_id", "n_columns").join(layouts, "file_id")
    recs = L.with_file_facts(records_as_arrays(files, widths), layouts)
    recs.select("layout_id", "file_id", "record_no", "vals").write.partitionBy("layout_id").parquet(f"{path}/records")


def layout_table(spark, path: str, layout_id: int) -> DataFrame:
    """The typed table of one layout: ``_file_id``, ``_record_no`` and a column
    per header cell.  Repeated and empty names get their column number."""
    cols = (spark.read.parquet(f"{path}/columns").where(F.col("layout_id") == layout_id).orderBy("column_no").collect())
    recs = spark.read.parquet(f"{path}/records").where(F.col("layout_id") == layout_id)
    taken, out = {"_file_id", "_record_no"}, []
    for col in cols:
        name = col["column_name"]
        while not name or name.lower() in taken:
            name = f"{name}_{col['column_no']}"
        taken.add(name.lower())
        out.append(F.get("vals", F.lit(col["column_no"])).try_cast(col["data_type"]).alias(name))
    return recs.select(F.col("file_id").alias("_file_id"), F.col("record_no").alias("_record_no"), *out)
