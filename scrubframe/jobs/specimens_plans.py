"""Cleaning-plan and export jobs over ``specimens``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.apply import Applied, Step, apply_plan as run_plan, clean_until_stable as repeat_until_stable
from ..plans.suggest import suggest_cleaning as suggest
from ..session import materialize, new_output_path, output_root
from ..sources import writers
from .specimens import ORDER, specimens


def suggest_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule-based cleaning plan of specimens."""
    return suggest(specimens(spark, data_dir), ORDER)


def _applied(spark: SparkSession, data_dir: str):
    df = specimens(spark, data_dir)
    return run_plan(df, suggest(df, ORDER), ORDER)


def _saved(spark: SparkSession, applied: Applied) -> DataFrame:
    """The cleaned table, after writing it as a new version with its audit."""
    root = output_root(spark)
    version = new_output_path(spark, "versions/specimens")
    table = materialize(applied.table, "cleaned_specimens")
    writers.write_version(table, version, ",", ORDER, record_path=f"{root}/versions/_records")
    _keep_history(applied.audit_frame(spark), version)
    return table


def _keep_history(audit: DataFrame, version: str | None) -> None:
    """Add a run's steps to the history of all runs: its id and time, and the
    version it wrote (null for none)."""
    (audit.select(F.lit(uuid.uuid4().hex).alias("run_id"), F.current_timestamp().cast("timestamp_ntz").alias("applied_at"),
                  F.lit(version).cast("string").alias("version"), *audit.columns)
     .write.mode("append").parquet(f"{output_root(audit.sparkSession)}/audit/plan_runs"))


def apply_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the suggested plan; write the cleaned version and the audit."""
    return _saved(spark, _applied(spark, data_dir))


#: A user's plan that mixes column edits, fills and row removals.
MIXED_PLAN = [
    Step(1, "convert_numeric", "weight_g"),
    Step(2, "fill_median", "weight_g"),
    Step(3, "replace_values", "habitat", old="Meadow", new="meadow"),
    Step(4, "fill_mode", "habitat"),
    Step(5, "remove_nulls", "leaf_length"),
    Step(6, "remove_outliers", "weight_g"),
    Step(7, "dedup_by_column", "sample_code"),
    Step(8, "delete_row", None, position=0),
    Step(9, "rename_column", "weight_g", new="weight"),
    Step(10, "drop_column", "notes"),
]


def apply_mixed_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :data:`MIXED_PLAN`; write the cleaned version and the audit."""
    return _saved(spark, run_plan(specimens(spark, data_dir), MIXED_PLAN, ORDER))


def audit_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each step of the applied plan did; appended to a history table."""
    audit = _applied(spark, data_dir).audit_frame(spark)
    _keep_history(audit, None)
    return audit


def clean_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest and apply plans until one comes back empty (at most ten)."""
    out, rounds = repeat_until_stable(specimens(spark, data_dir), ORDER, max_rounds=10)
    return out.select(F.lit(rounds).cast("int").alias("rounds"), *out.columns)


def write_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save specimens as a new ';'-delimited version, record its counts and
    read it back."""
    df = specimens(spark, data_dir)
    path = new_output_path(spark, "versions/specimens")
    writers.write_version(df, path, ";", ORDER, record_path=f"{output_root(spark)}/versions/_records")
    return writers.read_csv_back(spark, path, writers.data_schema(df, ORDER), ";")


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export specimens as comma CSV and read the export back."""
    df = specimens(spark, data_dir)
    path = new_output_path(spark, "exports/specimens_csv")
    writers.write_csv(df, path, ",", ORDER)
    return writers.read_csv_back(spark, path, writers.data_schema(df, ORDER), ",")


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export specimens as JSON lines and read the export back."""
    df = specimens(spark, data_dir)
    path = new_output_path(spark, "exports/specimens_json")
    writers.write_json(df, path, ORDER)
    return writers.read_json_back(spark, path, writers.data_schema(df, ORDER))
