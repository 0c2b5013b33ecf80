"""Applying a cleaning plan step by step, with an audit of every step.

Each step recomputes its statistic on the output of the step before, so
means, modes and fences move as the table changes.  Statistics are
collected as literals (one small aggregate per step, or per run of
consecutive fills, which do not affect each other's columns), so the plan
of the result does not grow with the number of steps.  Steps that shuffle
(duplicate removal) are followed by a checkpoint, which cuts the lineage
that later statistics would otherwise recompute.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import c, check_column
from ..functions.values import is_fractional_type, is_missing, is_numeric_type, nan_to_null, without_nan
from ..operators import columns, impute, rows
from ..session import materialize
from .suggest import suggest_cleaning

AUDIT_SCHEMA = ("step int, action string, column_name string, rows_before bigint, rows_after bigint, "
                "cells_changed bigint, fill_number double, fill_text string")
FILL_ACTIONS = ("fill_mean", "fill_median", "fill_mode")
ROW_ACTIONS = ("remove_nulls", "remove_duplicates", "remove_outliers", "dedup_by_column", "delete_row")
COLUMN_ACTIONS = ("rename_column", "drop_column", "convert_numeric", "convert_datetime", "replace_values")


@dataclass
class Step:
    """One step of a plan.  ``old`` and ``new`` are the texts of
    replace_values, ``new`` the name given by rename_column, and ``position``
    the 0-based row that delete_row drops."""

    step: int
    action: str
    column_name: str | None
    old: str | None = None
    new: str | None = None
    position: int | None = None


@dataclass
class Applied:
    """The cleaned table and one audit row per step."""

    table: DataFrame
    audit: list[tuple] = field(default_factory=list)

    def audit_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(self.audit, AUDIT_SCHEMA)


def plan_steps(plan: DataFrame) -> list[Step]:
    """Collect a plan (a few rows) in step order."""
    return [Step(r["step"], r["action"], r["column_name"])
            for r in plan.select("step", "action", "column_name").orderBy("step").collect()]


def _fill_stats(df: DataFrame, run: list[Step]) -> tuple[int, dict]:
    """Row count, and per step its missing count and fill value, for a run of
    fill steps on distinct columns: one aggregate plus one per mode column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, s in enumerate(run):
        col = c(s.column_name)
        vals = nan_to_null(col) if is_fractional_type(df.schema[s.column_name].dataType) else col
        aggs.append(F.count_if(is_missing(df, s.column_name)).alias(f"_m{i}"))
        if s.action == "fill_mean":
            aggs.append(F.avg(vals.cast("double")).alias(f"_v{i}"))
    row = df.agg(*aggs).first()
    modes = _modes(df, [s.column_name for s in run if s.action == "fill_mode"])
    stats = {}
    for i, s in enumerate(run):
        if s.action == "fill_mean":
            value = row[f"_v{i}"]
        elif s.action == "fill_median":
            value = impute.median_of(df, s.column_name).first()["fill"]
        else:
            value = modes.get(s.column_name)
        stats[i] = (row[f"_m{i}"], value)
    return row["_rows"], stats


def _modes(df: DataFrame, names: list[str]) -> dict:
    """Most frequent non-null value of each column, smallest on ties, in one
    grouped job over the long ``(column, value)`` form."""
    if not names:
        return {}
    if len(names) == 1:
        return {names[0]: impute.mode_of(df, names[0]).first()["fill"]}
    by_type: dict = {}
    for n in names:
        by_type.setdefault(df.schema[n].dataType.simpleString(), []).append(n)
    out = {}
    for type_name, group in by_type.items():
        structs = [F.struct(F.lit(n).alias("column_name"),
                            (nan_to_null(c(n)) if is_fractional_type(df.schema[n].dataType) else c(n)).alias("v"))
                   for n in group]
        longv = df.select(F.inline(F.array(*structs))).where(F.col("v").isNotNull())
        best = (longv.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
                     .groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v").alias("v")))
                                                 .alias("b")))
        for r in best.select("column_name", "b.v").collect():
            out[r["column_name"]] = r["v"]
    return out


def _apply_fills(df: DataFrame, run: list[Step], stats: dict) -> DataFrame:
    out = without_nan(df)
    exprs = {n: c(n) for n in df.columns}
    for i, s in enumerate(run):
        _, value = stats[i]
        if value is None:
            continue
        if s.action in ("fill_mean", "fill_median"):
            exprs[s.column_name] = F.coalesce(c(s.column_name).cast("double"), F.lit(float(value)))
        else:
            exprs[s.column_name] = F.coalesce(c(s.column_name), F.lit(value).cast(df.schema[s.column_name].dataType))
    for s in run:
        if s.action in ("fill_mean", "fill_median") and stats[run.index(s)][1] is None:
            exprs[s.column_name] = c(s.column_name).cast("double")
    return out.select(*[exprs[n].alias(n) for n in df.columns])


def _check(df: DataFrame, s: Step, order_by: str | None) -> None:
    if s.action in ("remove_duplicates", "delete_row"):
        return
    if s.column_name is None:
        raise ValueError(f"step {s.step}: {s.action} needs a column")
    check_column(df, s.column_name)
    if s.action in ("fill_mean", "fill_median", "remove_outliers") and not is_numeric_type(df.schema[s.column_name].dataType):
        raise ValueError(f"step {s.step}: column {s.column_name!r} is not numeric")


def _edit_column(df: DataFrame, s: Step, order_by: str) -> tuple[DataFrame, int]:
    """The table after a column edit, and its count: cells replaced, or cells
    that a conversion could not read."""
    if s.action == "rename_column":
        return columns.rename_column(df, s.column_name, s.new), 0
    if s.action == "drop_column":
        return columns.drop_column(df, s.column_name, order_by), 0
    if s.action == "replace_values":
        out, report = columns.replace_values(df, s.column_name, s.old, s.new)
        return out, report.first()["replaced"]
    if s.action == "convert_numeric":
        out, report = columns.convert_numeric(df, s.column_name)
    else:
        out, report = columns.convert_datetime(df, s.column_name, order_by=order_by)
    return out, report.first()["failures"]


def apply_plan(df: DataFrame, plan: DataFrame | list[Step], order_by: str = "_row", k: float = 1.5) -> Applied:
    """Run ``plan`` on ``df`` step by step.

    Supported are the actions in :data:`FILL_ACTIONS`, :data:`ROW_ACTIONS` and
    :data:`COLUMN_ACTIONS`.  Duplicates keep their first row in ``order_by``
    order; outlier fences come from the current table.  An unknown action is an
    error before any step runs; an empty plan returns the input.
    """
    steps = plan_steps(plan) if isinstance(plan, DataFrame) else list(plan)
    for s in steps:
        if s.action not in FILL_ACTIONS + ROW_ACTIONS + COLUMN_ACTIONS:
            raise ValueError(f"step {s.step}: unknown action {s.action!r}")
    cur = without_nan(df)
    audit: list[tuple] = []
    n_rows = None
    i = 0
    while i < len(steps):
        s = steps[i]
        _check(cur, s, order_by)
        if s.action in FILL_ACTIONS:
            run = [s]
            while (i + len(run) < len(steps) and steps[i + len(run)].action in FILL_ACTIONS
                   and steps[i + len(run)].column_name not in {r.column_name for r in run}):
                nxt = steps[i + len(run)]
                _check(cur, nxt, order_by)
                run.append(nxt)
            n_rows, stats = _fill_stats(cur, run)
            cur = _apply_fills(cur, run, stats)
            for j, r in enumerate(run):
                missing, value = stats[j]
                changed = missing if value is not None else 0
                number = float(value) if (value is not None and r.action != "fill_mode") else None
                text = None if (value is None or r.action != "fill_mode") else str(value)
                audit.append((r.step, r.action, r.column_name, n_rows, n_rows, int(changed), number, text))
            i += len(run)
            continue
        before = cur.count() if n_rows is None else n_rows
        if s.action in COLUMN_ACTIONS:
            cur, changed = _edit_column(cur, s, order_by)
            n_rows = before
            audit.append((s.step, s.action, s.column_name, before, before, changed, None, None))
            i += 1
            continue
        if s.action == "remove_nulls":
            cur = rows.remove_nulls(cur, s.column_name)
        elif s.action == "remove_duplicates":
            cur = materialize(rows.dedup_rows(cur, order_by), "plan_dedup")
        elif s.action == "dedup_by_column":
            cur = materialize(rows.dedup_by_column(cur, s.column_name, order_by), "plan_dedup")
        elif s.action == "delete_row":
            cur = rows.delete_row(cur, s.position, order_by)
        else:
            f = rows.fences_of(cur, s.column_name, k, max_rows=before).first()
            cur = rows.filter_fences(cur, s.column_name, f["lower_fence"], f["upper_fence"])
        n_rows = cur.count()
        audit.append((s.step, s.action, s.column_name, before, n_rows, 0, None, None))
        i += 1
    return Applied(cur, audit)


def clean_until_stable(df: DataFrame, order_by: str = "_row", max_rounds: int = 10,
                       k: float = 1.5) -> tuple[DataFrame, int]:
    """Suggest and apply plans until a plan comes back empty or
    ``max_rounds`` rounds have run.  Returns the last output and the number
    of rounds whose plan was not empty."""
    cur = without_nan(df)
    rounds = 0
    for _ in range(max_rounds):
        steps = plan_steps(suggest_cleaning(cur, order_by, k))
        if not steps:
            break
        applied = apply_plan(cur, steps, order_by, k)
        rounds += 1
        cur = materialize(applied.table, "clean_round")
    return cur, rounds
