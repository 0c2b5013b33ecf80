"""Jobs over ``specimens``: a typed table of field measurements, ordered by
``row_no``, as users hand it to the cleaning and profiling operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import columns, impute, positions, profile, rows
from ..session import new_output_path, output_root, path_exists
from ..sources.tables import load, table_path

ORDER = "row_no"


def specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "specimens")


def write_report(spark: SparkSession, report: DataFrame, what: str) -> str:
    """Write a small side report of a job next to its other outputs."""
    path = new_output_path(spark, what)
    report.coalesce(1).write.parquet(path)
    return path


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, data columns, missing cells and duplicate rows of specimens."""
    return profile.table_summary(specimens(spark, data_dir), ORDER)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, missing count and exact distinct count per specimens column."""
    return profile.column_profile(specimens(spark, data_dir), ORDER)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and estimated distinct count per specimens column."""
    return profile.approx_column_profile(specimens(spark, data_dir), ORDER)


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean and exact median per numeric specimens column."""
    return profile.numeric_stats(specimens(spark, data_dir), ORDER)


def approx_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact min, max, mean and an approximate median per numeric column."""
    return profile.approx_numeric_stats(specimens(spark, data_dir), ORDER)


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, fences and outlier counts per numeric column."""
    return profile.outlier_report(specimens(spark, data_dir), ORDER)


def approx_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles with exact outlier counts per numeric column."""
    return profile.approx_outlier_report(specimens(spark, data_dir), ORDER)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins per numeric specimens column."""
    return profile.histogram(specimens(spark, data_dir), ORDER, bins=20)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value frequencies of the low-cardinality text columns."""
    return profile.value_counts(specimens(spark, data_dir), ORDER, max_distinct=10)


def size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical bytes of every specimens column."""
    return profile.size_estimate(specimens(spark, data_dir))


def column_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six action-model features of every specimens column."""
    return profile.column_features(specimens(spark, data_dir), ORDER)


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing leaf counts with the mean count."""
    return impute.fill_mean(specimens(spark, data_dir), "leaf_count")


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing stem widths with the exact median width."""
    return impute.fill_median(specimens(spark, data_dir), "stem_width")


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing habitats with the most frequent habitat."""
    return impute.fill_mode(specimens(spark, data_dir), "habitat")


def remove_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop specimens without a leaf length."""
    return rows.remove_nulls(specimens(spark, data_dir), "leaf_length")


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop specimens whose stem width is outside the 1.5-IQR fences."""
    return rows.remove_outliers(specimens(spark, data_dir), "stem_width")


def dedup_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first specimen of each sample code."""
    return rows.dedup_by_column(specimens(spark, data_dir), "sample_code", ORDER)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first copy of each repeated specimen."""
    return rows.dedup_rows(specimens(spark, data_dir), ORDER)


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index of row positions of specimens, made once and kept for later
    pages and deletions.  A table whose files have changed gets a new one."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, "specimens"))
    state = files.agg(F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct("path", "modificationTime", "length")))), 256)).first()[0]
    path = f"{output_root(spark).rstrip('/')}/row-index/{state}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        positions.index_rows(specimens(spark, data_dir), ORDER).write.mode("append").parquet(path)
    # A run stopped while writing leaves equal rows at most.
    return spark.read.parquet(path).distinct()


def delete_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the specimen in the middle position of the file."""
    index = row_index(spark, data_dir)
    return rows.delete_row(specimens(spark, data_dir), positions.row_count(index) // 2, ORDER, index)


def page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve page '3' of specimens."""
    return rows.page(specimens(spark, data_dir), "3", ORDER, index=row_index(spark, data_dir))


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename stem_width to stem_width_cm."""
    return columns.rename_column(specimens(spark, data_dir), "stem_width", "stem_width_cm")


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the notes column."""
    return columns.drop_column(specimens(spark, data_dir), "notes", ORDER)


def convert_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse weight_g to numbers and report the cells that failed."""
    out, report = columns.convert_numeric(specimens(spark, data_dir), "weight_g")
    write_report(spark, report, "convert_numeric_failures")
    return out


def convert_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse collected to timestamps and report the cells that failed."""
    out, report = columns.convert_datetime(specimens(spark, data_dir), "collected", order_by=ORDER)
    write_report(spark, report, "convert_datetime_failures")
    return out


def replace_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the habitat 'Meadow' by 'meadow' and report the count."""
    out, report = columns.replace_values(specimens(spark, data_dir), "habitat", "Meadow", "meadow")
    write_report(spark, report, "replace_values_count")
    return out


def apply_column_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed chain of column edits, each on the previous step's output."""
    df = specimens(spark, data_dir)
    df = columns.rename_column(df, "habitat", "site")
    df, _ = columns.convert_numeric(df, "weight_g")
    df, _ = columns.convert_datetime(df, "collected", order_by=ORDER)
    df, _ = columns.replace_values(df, "site", "marsh ", "marsh")
    return columns.drop_column(df, "notes", ORDER)


# --- Reference SQL (DuckDB) stating what the jobs above return ----------------

# specimens with NaN read as NULL, the common input of the statements below.
SPECIMENS_WITHOUT_NAN_SQL = """
WITH s AS (
  SELECT row_no, sample_code,
         CASE WHEN isnan(stem_length) THEN NULL ELSE stem_length END AS stem_length,
         CASE WHEN isnan(stem_width) THEN NULL ELSE stem_width END AS stem_width,
         CASE WHEN isnan(leaf_length) THEN NULL ELSE leaf_length END AS leaf_length,
         leaf_count, habitat, collected, verified, weight_g, notes
  FROM specimens)
"""

# The numeric columns in long form.
SPECIMENS_NUMERIC_LONG_SQL = SPECIMENS_WITHOUT_NAN_SQL + """
, v AS (
  SELECT 'stem_length' AS column_name, 1 AS ord, stem_length::DOUBLE AS x FROM s
  UNION ALL SELECT 'stem_width', 2, stem_width::DOUBLE FROM s
  UNION ALL SELECT 'leaf_length', 3, leaf_length::DOUBLE FROM s
  UNION ALL SELECT 'leaf_count', 4, leaf_count::DOUBLE FROM s)
"""

TABLE_SUMMARY_SQL = SPECIMENS_WITHOUT_NAN_SQL + """
SELECT count(*)::BIGINT AS n_rows, 10::INTEGER AS n_columns,
       (10 * count(*) - count(sample_code) - count(stem_length) - count(stem_width) - count(leaf_length)
        - count(leaf_count) - count(habitat) - count(collected) - count(verified) - count(weight_g)
        - count(notes))::BIGINT AS null_cells,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT sample_code, stem_length, stem_width, leaf_length,
                    leaf_count, habitat, collected, verified, weight_g, notes FROM s)))::BIGINT AS duplicate_rows
FROM s
"""

COLUMN_PROFILE_SQL = SPECIMENS_WITHOUT_NAN_SQL + """
SELECT column_name, position::INTEGER AS position, data_type, null_count::BIGINT AS null_count,
       distinct_count::BIGINT AS distinct_count
FROM (
  SELECT 'sample_code' AS column_name, 1 AS position, 'string' AS data_type,
         count(*) - count(sample_code) AS null_count, count(DISTINCT sample_code) AS distinct_count FROM s
  UNION ALL SELECT 'stem_length', 2, 'double', count(*) - count(stem_length), count(DISTINCT stem_length) FROM s
  UNION ALL SELECT 'stem_width', 3, 'double', count(*) - count(stem_width), count(DISTINCT stem_width) FROM s
  UNION ALL SELECT 'leaf_length', 4, 'double', count(*) - count(leaf_length), count(DISTINCT leaf_length) FROM s
  UNION ALL SELECT 'leaf_count', 5, 'bigint', count(*) - count(leaf_count), count(DISTINCT leaf_count) FROM s
  UNION ALL SELECT 'habitat', 6, 'string', count(*) - count(habitat), count(DISTINCT habitat) FROM s
  UNION ALL SELECT 'collected', 7, 'string', count(*) - count(collected), count(DISTINCT collected) FROM s
  UNION ALL SELECT 'verified', 8, 'string', count(*) - count(verified), count(DISTINCT verified) FROM s
  UNION ALL SELECT 'weight_g', 9, 'string', count(*) - count(weight_g), count(DISTINCT weight_g) FROM s
  UNION ALL SELECT 'notes', 10, 'string', count(*) - count(notes), count(DISTINCT notes) FROM s)
"""

NUMERIC_STATS_SQL = SPECIMENS_NUMERIC_LONG_SQL + """
SELECT column_name, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
       quantile_cont(x, 0.5) AS median_value
FROM v GROUP BY column_name
"""

OUTLIER_REPORT_SQL = SPECIMENS_NUMERIC_LONG_SQL + """
, q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY column_name)
, f AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.column_name, q1, q3, lower_fence, upper_fence,
       (SELECT count(*) FROM v WHERE v.column_name = f.column_name
          AND (v.x < f.lower_fence OR v.x > f.upper_fence))::BIGINT AS n_outliers
FROM f
"""

HISTOGRAM_SQL = SPECIMENS_NUMERIC_LONG_SQL + """
, r AS (SELECT column_name, min(x) AS m, (max(x) - min(x)) / 20.0 AS w FROM v GROUP BY column_name)
, b AS (SELECT v.column_name, CASE WHEN w = 0 THEN 0 ELSE least(floor((x - m) / w), 19) END::INTEGER AS bin, m, w
        FROM v JOIN r USING (column_name) WHERE x IS NOT NULL)
SELECT column_name, bin, m + bin * w AS lo, m + (bin + 1) * w AS hi, count(*)::BIGINT AS n
FROM b GROUP BY column_name, bin, m, w
"""

VALUE_COUNTS_SQL = SPECIMENS_WITHOUT_NAN_SQL + """
, t AS (
  SELECT 'sample_code' AS column_name, sample_code AS value FROM s
  UNION ALL SELECT 'habitat', habitat FROM s
  UNION ALL SELECT 'collected', collected FROM s
  UNION ALL SELECT 'verified', verified FROM s
  UNION ALL SELECT 'weight_g', weight_g FROM s
  UNION ALL SELECT 'notes', notes FROM s)
, c AS (SELECT column_name, value, count(*) AS n FROM t WHERE value IS NOT NULL GROUP BY column_name, value)
, k AS (SELECT column_name FROM c GROUP BY column_name HAVING count(*) <= 10)
SELECT column_name, value, n::BIGINT AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value)::INTEGER AS rank
FROM c JOIN k USING (column_name)
"""

SIZE_ESTIMATE_SQL = """
SELECT 'row_no' AS column_name, (8 * count(row_no))::BIGINT AS logical_bytes FROM specimens
UNION ALL SELECT 'sample_code', coalesce(sum(strlen(sample_code)), 0)::BIGINT FROM specimens
UNION ALL SELECT 'stem_length', (8 * count(stem_length))::BIGINT FROM specimens
UNION ALL SELECT 'stem_width', (8 * count(stem_width))::BIGINT FROM specimens
UNION ALL SELECT 'leaf_length', (8 * count(leaf_length))::BIGINT FROM specimens
UNION ALL SELECT 'leaf_count', (8 * count(leaf_count))::BIGINT FROM specimens
UNION ALL SELECT 'habitat', coalesce(sum(strlen(habitat)), 0)::BIGINT FROM specimens
UNION ALL SELECT 'collected', coalesce(sum(strlen(collected)), 0)::BIGINT FROM specimens
UNION ALL SELECT 'verified', coalesce(sum(strlen(verified)), 0)::BIGINT FROM specimens
UNION ALL SELECT 'weight_g', coalesce(sum(strlen(weight_g)), 0)::BIGINT FROM specimens
UNION ALL SELECT 'notes', coalesce(sum(strlen(notes)), 0)::BIGINT FROM specimens
"""

COLUMN_FEATURES_SQL = SPECIMENS_WITHOUT_NAN_SQL + """
, f AS (
  SELECT 'sample_code' AS column_name, count(*) AS n, count(sample_code) AS nn, count(DISTINCT sample_code) AS d,
         'string' AS kind, 0.0 AS sd FROM s
  UNION ALL SELECT 'stem_length', count(*), count(stem_length), count(DISTINCT stem_length), 'float',
         coalesce(stddev_samp(stem_length), 0.0) FROM s
  UNION ALL SELECT 'stem_width', count(*), count(stem_width), count(DISTINCT stem_width), 'float',
         coalesce(stddev_samp(stem_width), 0.0) FROM s
  UNION ALL SELECT 'leaf_length', count(*), count(leaf_length), count(DISTINCT leaf_length), 'float',
         coalesce(stddev_samp(leaf_length), 0.0) FROM s
  UNION ALL SELECT 'leaf_count', count(*), count(leaf_count), count(DISTINCT leaf_count), 'int',
         coalesce(stddev_samp(leaf_count), 0.0) FROM s
  UNION ALL SELECT 'habitat', count(*), count(habitat), count(DISTINCT habitat), 'string', 0.0 FROM s
  UNION ALL SELECT 'collected', count(*), count(collected), count(DISTINCT collected), 'string', 0.0 FROM s
  UNION ALL SELECT 'verified', count(*), count(verified), count(DISTINCT verified), 'string', 0.0 FROM s
  UNION ALL SELECT 'weight_g', count(*), count(weight_g), count(DISTINCT weight_g), 'string', 0.0 FROM s
  UNION ALL SELECT 'notes', count(*), count(notes), count(DISTINCT notes), 'string', 0.0 FROM s)
SELECT column_name,
       CASE WHEN n = 0 THEN NULL ELSE (n - nn)::DOUBLE / n END AS missing_ratio,
       (kind = 'int' AND nn = n)::INTEGER AS is_int,
       (kind = 'float' OR (kind = 'int' AND nn < n))::INTEGER AS is_float,
       (kind = 'string')::INTEGER AS is_object,
       (CASE WHEN kind = 'string' THEN 0 WHEN kind = 'float' OR nn < n THEN 1 ELSE 2 END)::INTEGER AS type_code,
       CASE WHEN n = 0 THEN NULL ELSE d::DOUBLE / n END AS unique_ratio,
       sd::DOUBLE AS std_dev
FROM f
"""

# All columns of specimens, NaN as NULL, for the row-level jobs.
_ALL = ("row_no, sample_code, stem_length, stem_width, leaf_length, leaf_count, habitat, collected, "
        "verified, weight_g, notes")

FILL_MEAN_SQL = SPECIMENS_WITHOUT_NAN_SQL + """
SELECT row_no, sample_code, stem_length, stem_width, leaf_length,
       coalesce(leaf_count::DOUBLE, (SELECT avg(leaf_count) FROM s)) AS leaf_count,
       habitat, collected, verified, weight_g, notes
FROM s
"""

FILL_MEDIAN_SQL = SPECIMENS_WITHOUT_NAN_SQL + """
SELECT row_no, sample_code, stem_length,
       coalesce(stem_width, (SELECT quantile_cont(stem_width, 0.5) FROM s)) AS stem_width,
       leaf_length, leaf_count, habitat, collected, verified, weight_g, notes
FROM s
"""

FILL_MODE_SQL = SPECIMENS_WITHOUT_NAN_SQL + """
SELECT row_no, sample_code, stem_length, stem_width, leaf_length, leaf_count,
       coalesce(habitat, (SELECT habitat FROM s WHERE habitat IS NOT NULL GROUP BY habitat
                          ORDER BY count(*) DESC, habitat LIMIT 1)) AS habitat,
       collected, verified, weight_g, notes
FROM s
"""

REMOVE_NULLS_SQL = SPECIMENS_WITHOUT_NAN_SQL + f"SELECT {_ALL} FROM s WHERE leaf_length IS NOT NULL"

REMOVE_OUTLIERS_SQL = SPECIMENS_WITHOUT_NAN_SQL + f"""
, q AS (SELECT quantile_cont(stem_width, 0.25) AS q1, quantile_cont(stem_width, 0.75) AS q3 FROM s)
SELECT {_ALL} FROM s, q
WHERE stem_width IS NULL OR q1 IS NULL
   OR stem_width BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

DEDUP_BY_COLUMN_SQL = SPECIMENS_WITHOUT_NAN_SQL + f"""
SELECT {_ALL} FROM s QUALIFY row_number() OVER (PARTITION BY sample_code ORDER BY row_no) = 1
"""

DEDUP_ROWS_SQL = SPECIMENS_WITHOUT_NAN_SQL + f"""
SELECT {_ALL} FROM s
QUALIFY row_number() OVER (PARTITION BY sample_code, stem_length, stem_width, leaf_length, leaf_count,
                           habitat, collected, verified, weight_g, notes ORDER BY row_no) = 1
"""

DELETE_ROW_SQL = SPECIMENS_WITHOUT_NAN_SQL + f"""
SELECT {_ALL} FROM (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS pos FROM s)
WHERE pos <> (SELECT count(*) // 2 FROM s)
"""

PAGE_SQL = SPECIMENS_WITHOUT_NAN_SQL + f"""
, n AS (SELECT count(*) AS n, greatest(1, ceil(count(*) / 50.0))::INTEGER AS num_pages FROM s)
, p AS (SELECT n, num_pages, CASE WHEN 3 > num_pages THEN num_pages ELSE 3 END AS page FROM n)
SELECT pos::BIGINT AS position, page::INTEGER AS page_number, num_pages, {_ALL}
FROM (SELECT *, row_number() OVER (ORDER BY row_no) AS pos FROM s), p
WHERE pos BETWEEN (page - 1) * 50 + 1 AND least(page * 50, n)
"""

RENAME_COLUMN_SQL = SPECIMENS_WITHOUT_NAN_SQL + """
SELECT row_no, sample_code, stem_length, stem_width AS stem_width_cm, leaf_length, leaf_count, habitat,
       collected, verified, weight_g, notes
FROM s
"""

DROP_COLUMN_SQL = SPECIMENS_WITHOUT_NAN_SQL + """
SELECT row_no, sample_code, stem_length, stem_width, leaf_length, leaf_count, habitat, collected, verified,
       weight_g
FROM s
"""

CONVERT_NUMERIC_SQL = SPECIMENS_WITHOUT_NAN_SQL + r"""
SELECT row_no, sample_code, stem_length, stem_width, leaf_length, leaf_count, habitat, collected, verified,
       CASE WHEN regexp_full_match(weight_g, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(weight_g AS DOUBLE) END AS weight_g,
       notes
FROM s
"""

REPLACE_VALUES_SQL = SPECIMENS_WITHOUT_NAN_SQL + """
SELECT row_no, sample_code, stem_length, stem_width, leaf_length, leaf_count,
       CASE WHEN replace(habitat, ',', '.') = 'Meadow' THEN 'meadow' ELSE habitat END AS habitat,
       collected, verified, weight_g, notes
FROM s
"""
