"""Data quality checks and the gate that runs before any write.

A ``Check`` is either a predicate every row must satisfy, or a function that
returns the offending rows.  All predicate checks of a table are evaluated in
one aggregation pass (``count_if`` per check, partial aggregation on every
executor), so the report costs one scan whatever the number of checks.  A
predicate that evaluates to null counts as a violation unless the check allows
nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    name: str
    predicate: Column | None = None
    allow_null: bool = False
    offending: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self):
        if (self.predicate is None) == (self.offending is None):
            raise ValueError("a check needs exactly one of predicate or offending")


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Report ``(check_name, violations, passed)`` per check, in the given order."""
    spark = df.sparkSession
    results: list[DataFrame] = []
    preds = [c for c in checks if c.predicate is not None]
    if preds:
        aggs = [
            F.count_if(~F.coalesce(c.predicate, F.lit(c.allow_null))).alias(f"c{i}")
            for i, c in enumerate(preds)
        ]
        row = df.agg(*aggs)
        stack = ", ".join(f"'{c.name}', c{i}" for i, c in enumerate(preds))
        results.append(row.selectExpr(f"stack({len(preds)}, {stack}) AS (check_name, violations)"))
    for c in checks:
        if c.offending is not None:
            results.append(
                c.offending(df).agg(F.count(F.lit(1)).alias("violations"))
                .select(F.lit(c.name).alias("check_name"), "violations")
            )
    if not results:
        return spark.createDataFrame([], "check_name string, violations bigint, passed boolean")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    order = {c.name: i for i, c in enumerate(checks)}
    out = out.select("check_name", F.col("violations").cast("bigint").alias("violations"))
    out = out.withColumn("passed", F.col("violations") == 0)
    pos = F.lit(None).cast("int")
    for name, i in order.items():
        pos = F.when(F.col("check_name") == name, F.lit(i)).otherwise(pos)
    return out.orderBy(pos).select("check_name", "violations", "passed")


class QualityGateError(ValueError):
    """Raised when a load fails its quality checks; nothing has been written."""


def quality_gate(df: DataFrame, checks: Sequence[Check], tolerance: int = 0) -> list:
    """Run the checks and raise ``QualityGateError`` if any exceeds ``tolerance``.

    The report is one small row per check; it is the only thing collected.
    """
    report = run_checks(df, checks).collect()
    failed = [r for r in report if r.violations > tolerance]
    if failed:
        detail = ", ".join(f"{r.check_name}: {r.violations}" for r in failed)
        raise QualityGateError(f"quality checks failed ({detail})")
    return report


def gate_while_writing(df: DataFrame, checks: Sequence[Check], tolerance: int = 0) -> tuple[DataFrame, Callable[[DataFrame], None]]:
    """The rows to write, and the gate to call with the written rows before anyone uses them.

    Predicate checks are counted while the rows pass by on their way to storage, so what made the rows runs once.
    Checks that need all rows together, such as unique keys, read the written rows.  A task that Spark runs again may
    count its rows twice, which cannot turn a violation into a pass.
    """
    preds = [c for c in checks if c.predicate is not None]
    others = [c for c in checks if c.predicate is None]
    seen = Observation() if preds else None
    if seen:
        df = df.observe(seen, *(F.count_if(~F.coalesce(c.predicate, F.lit(c.allow_null))).alias(f"c{i}") for i, c in enumerate(preds)))

    def gate(written: DataFrame) -> None:
        counts = seen.get if seen else {}
        failed = [f"{c.name}: {counts[f'c{i}']}" for i, c in enumerate(preds) if counts[f"c{i}"] > tolerance]
        if failed:
            raise QualityGateError(f"quality checks failed ({', '.join(failed)})")
        if others:
            quality_gate(written, others, tolerance)

    return df, gate


def gate_by_value(df: DataFrame, checks: Sequence[Check], column: str, tolerance: int = 0) -> dict:
    """Run predicate checks and count rows per value of ``column`` in one pass.

    Returns ``{value: rows}``; raises ``QualityGateError`` like
    ``quality_gate``.  Meant for partition columns of a load, whose values
    are few (days or months of a window), so the result is small.
    """
    preds = [c for c in checks if c.predicate is not None]
    others = [c for c in checks if c.predicate is None]
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(~F.coalesce(c.predicate, F.lit(c.allow_null))).alias(f"__c{i}") for i, c in enumerate(preds)
    ]
    rows = df.groupBy(column).agg(*aggs).collect()
    failed = []
    for i, c in enumerate(preds):
        v = sum(r[f"__c{i}"] for r in rows)
        if v > tolerance:
            failed.append(f"{c.name}: {v}")
    if failed:
        raise QualityGateError(f"quality checks failed ({', '.join(failed)})")
    if others:
        quality_gate(df, others, tolerance)
    return {r[column]: r["__rows"] for r in rows}


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are null or occur in more than one row, with their row counts."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return counted.where(any_null | (F.col("row_count") > 1))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    parent_keys = parent.select(F.col(parent_col).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    refs = child.where(F.col(child_col).isNotNull())
    return refs.join(parent_keys, refs[child_col] == parent_keys["__parent_key"], "left_anti")


def unique_check(name: str, keys: Sequence[str]) -> Check:
    """Check that ``keys`` identify at most one row."""
    return Check(name, offending=lambda d: d.groupBy(*keys).count().where(F.col("count") > 1))
