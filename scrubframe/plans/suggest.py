"""Rule-based cleaning plans.

Three rules, all measured on the table as given:

1. every data column with missing cells gets a fill step, ``fill_mean`` for
   numeric columns and ``fill_mode`` otherwise;
2. one ``remove_duplicates`` step if any whole row repeats;
3. every numeric column with values outside the 1.5-IQR fences gets a
   ``remove_outliers`` step.

Steps are numbered from 1 by rule, then by column position.  A plan is small
(at most two steps per column plus one), so it is the one thing that is
collected to the driver when it is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import data_columns
from ..functions.values import is_missing, is_numeric_type
from ..operators import profile

PLAN_SCHEMA = "step int, column_name string, action string, affected bigint, reason string"


def suggest_cleaning(df: DataFrame, order_by: str | None = "_row", k: float = 1.5) -> DataFrame:
    """The ordered plan ``(step, column_name, action, affected, reason)``."""
    cols = data_columns(df, order_by)
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], PLAN_SCHEMA)
    meta = spark.createDataFrame(
        [(n, i, is_numeric_type(df.schema[n].dataType)) for i, n in enumerate(cols)],
        "column_name string, _ord int, _numeric boolean")
    nulls = profile.per_column_stats(df, cols, lambda n: [("affected", F.count_if(is_missing(df, n)).cast("long"))])
    fills = (meta.join(F.broadcast(nulls), "column_name").where(F.col("affected") > 0)
                 .select(F.lit(1).alias("_rule"), "_ord", "column_name",
                         F.when(F.col("_numeric"), F.lit("fill_mean")).otherwise(F.lit("fill_mode")).alias("action"),
                         "affected",
                         F.format_string("%d missing values; fill with the column %s",
                                         F.col("affected"),
                                         F.when(F.col("_numeric"), F.lit("mean")).otherwise(F.lit("most frequent value")))
                          .alias("reason")))
    summary = profile.table_summary(df, order_by)
    dups = (summary.where(F.col("duplicate_rows") > 0)
                   .select(F.lit(2).alias("_rule"), F.lit(-1).alias("_ord"),
                           F.lit(None).cast("string").alias("column_name"),
                           F.lit("remove_duplicates").alias("action"),
                           F.col("duplicate_rows").alias("affected"),
                           F.format_string("%d rows repeat an earlier row; keep the first copy",
                                           F.col("duplicate_rows")).alias("reason")))
    parts = [fills, dups]
    if profile.numeric_columns(df, order_by):
        report = profile.outlier_report(df, order_by, k)
        outl = (meta.join(F.broadcast(report), "column_name").where(F.col("n_outliers") > 0)
                    .select(F.lit(3).alias("_rule"), "_ord", "column_name",
                            F.lit("remove_outliers").alias("action"),
                            F.col("n_outliers").alias("affected"),
                            F.format_string("%d values outside [%s, %s]; drop those rows",
                                            F.col("n_outliers"), F.col("lower_fence").cast("string"),
                                            F.col("upper_fence").cast("string")).alias("reason")))
        parts.append(outl)
    plan = parts[0]
    for p in parts[1:]:
        plan = plan.unionByName(p)
    # The plan has at most 2 * columns + 1 rows.
    w = Window.orderBy("_rule", "_ord")
    return plan.select(F.row_number().over(w).cast("int").alias("step"), "column_name", "action",
                       F.col("affected").cast("long"), "reason")
