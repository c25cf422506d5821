"""Extract -> transform -> validate -> load, as a small reusable value.

A ``Pipeline`` names its sources, a transform over them, quality checks and a
target.  ``run_incremental`` loads one half-open window and replaces only the
partitions it produces; ``run_snapshot`` replaces the whole target.  Either
way the transform runs once: its rows are stored aside and checked on the way,
and a failure leaves the target as it was.  A target that does not exist yet is
stored just once and gets its name after the checks.  Transforms may be Python functions
over DataFrames or SQL text with ``{name}`` placeholders bound to the extracted
inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from ..operators.quality import Check, gate_while_writing
from ..operators.windows import as_date, window_filter, window_predicate
from ..session import remove_folder, scratch_path
from ..sinks.tables import (
    cluster_for_write, drop_partitions, empty_partitions, refuse_window_loss, table_exists, write_incremental, write_snapshot,
)


@dataclass(frozen=True)
class Source:
    """A named input: a loader, and for windowed facts the date column to window on."""

    name: str
    load: Callable[[SparkSession], DataFrame]
    window_col: str | None = None


def extract_sources(spark: SparkSession, sources: Sequence[Source], start=None, end=None) -> dict[str, DataFrame]:
    """Named inputs: facts restricted to ``[start, end)`` (either bound optional), dimensions whole."""
    out = {}
    for s in sources:
        df = s.load(spark)
        if s.window_col is not None and (start is not None or end is not None):
            df = window_filter(df, s.window_col, start, end)
        out[s.name] = df
    return out


def sql_transform(spark: SparkSession, query: str, inputs: Mapping[str, DataFrame], **params) -> DataFrame:
    """Run SQL over named DataFrames, written as ``{name}`` in the text; ``:p`` binds parameters."""
    return spark.sql(query, args=params or None, **inputs)


@dataclass(frozen=True)
class Pipeline:
    target: str
    sources: Sequence[Source]
    transform: Callable[[SparkSession, dict[str, DataFrame]], DataFrame] | str
    checks: Sequence[Check] = field(default=())
    partition_by: Sequence[str] = field(default=())
    comments: Mapping[str, str] | None = None
    #: Whether the transform leaves the rows of each partition together, as one that widens them afterwards can do.
    arranged: bool = False

    def build(self, spark: SparkSession, start=None, end=None) -> DataFrame:
        inputs = extract_sources(spark, self.sources, start, end)
        if isinstance(self.transform, str):
            return sql_transform(spark, self.transform, inputs)
        return self.transform(spark, inputs)


def _window(pipeline: Pipeline, columns: Sequence[str], start, end) -> Column:
    """Which rows of the target a window covers, told by the source dates that the target keeps."""
    dates = [s.window_col for s in pipeline.sources if s.window_col in columns]
    if not dates:
        raise ValueError(f"{pipeline.target} keeps no date that its sources are windowed by, so a reload could not be checked")
    return reduce(Column.__and__, (window_predicate(d, start, end) for d in dates))


def run_incremental(spark: SparkSession, pipeline: Pipeline, start, end, drop_empty: bool = False) -> None:
    """Validate and load one window, replacing only the partitions it produces.

    The stored rows of these partitions are compared with the window first.  If one lies outside, replacing its
    partition would lose it: ``WindowLossError`` is raised and nothing changes.  ``drop_empty`` removes the partitions
    of the window that no longer get any row, under the same rule.
    """
    if not pipeline.partition_by:
        raise ValueError("an incremental pipeline needs partition columns")
    if as_date(end) <= as_date(start):
        raise ValueError("window end must be after its start")
    out, gate = gate_while_writing(pipeline.build(spark, start, end), pipeline.checks)
    window = _window(pipeline, out.columns, start, end)
    if not table_exists(spark, pipeline.target):
        write_snapshot(out, pipeline.target, pipeline.comments, gate, pipeline.partition_by, pipeline.arranged)
        return
    path = scratch_path(spark, "load")
    (out if pipeline.arranged else cluster_for_write(out, pipeline.partition_by)).write.parquet(path)
    try:
        staged = spark.read.parquet(path)
        gate(staged)
        stale: list[str] = []
        replaced = staged.select(*pipeline.partition_by).distinct()
        if drop_empty:
            filled = {r[0] for r in replaced.collect()}
            stale = empty_partitions(spark, pipeline.target, pipeline.partition_by[0], start, end, filled)
        refuse_window_loss(spark, pipeline.target, replaced, stale, window)
        write_incremental(staged, pipeline.target, pipeline.partition_by, pipeline.comments, arranged=True)
        drop_partitions(spark, pipeline.target, pipeline.partition_by[0], stale)
    finally:
        remove_folder(spark, path)


def run_snapshot(spark: SparkSession, pipeline: Pipeline) -> None:
    """Validate and replace the whole target; a failed check leaves the previous snapshot."""
    out, gate = gate_while_writing(pipeline.build(spark), pipeline.checks)
    write_snapshot(out, pipeline.target, pipeline.comments, gate)
