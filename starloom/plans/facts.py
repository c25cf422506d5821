"""Calendar-enriched incremental fact tables for orders and line items.

Each load follows extract -> transform -> validate -> load:

* extract reads the fact source with its declared types, restricted to the
  half-open window by a plain range predicate (pushed into the Parquet scan),
  and the calendar whole;
* transform left-joins the broadcast calendar on the fact date and projects
  the declared output columns (line items also get exact prices);
* validate runs the quality gate, one aggregation pass, before anything is
  written; a failure raises and leaves the target as it was;
* load replaces only the partitions that receive rows (day partitions for
  orders, month partitions for line items).

Line items are stored by ship month rather than by day: a year of day
partitions means hundreds of small files per load, while month partitions
keep files large and the partition count small at any scale.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.prices import charged_price, discounted_price
from ..operators.joins import enrich_with_date
from ..operators.quality import Check, QualityGateError, gate_by_value
from ..operators.windows import as_date, month_windows, require_month_aligned, window_filter
from ..sinks.tables import drop_partitions_between, qualified, table_exists, write_incremental
from ..sources.calendar import calendar_days, dim_date
from ..sources.specs import DIM_DATE, FACT_CALENDAR_COLUMNS, ORDER_HEADERS, ORDER_LINES, ColumnSpec
from ..sources.tables import read_table
from .pipeline import Pipeline, Source

ORDER_FACT_COLUMNS = [*ORDER_HEADERS.column_names, *FACT_CALENDAR_COLUMNS]
LINE_FACT_COLUMNS = [*ORDER_LINES.column_names, *FACT_CALENDAR_COLUMNS, "discounted_price", "charged_price"]


def project_fact(df: DataFrame, columns: Sequence[ColumnSpec]) -> DataFrame:
    """Select the declared output columns in order, cast to their declared types."""
    return df.select(*[F.col(c.name).cast(c.data_type).alias(c.name) for c in columns])


def check_calendar_unique(calendar: DataFrame) -> None:
    """A repeated calendar date would multiply fact rows; refuse such a calendar."""
    dup = calendar.groupBy("full_date").count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise QualityGateError("calendar has more than one row for a date")


def fct_orders_transform(orders: DataFrame, calendar: DataFrame, calendar_rows: int | None = None) -> DataFrame:
    """Orders with the 13 calendar attributes of their order date."""
    enriched = enrich_with_date(orders, calendar, "o_orderdate", calendar_rows=calendar_rows)
    return project_fact(enriched, [*ORDER_HEADERS.columns, *[DIM_DATE.column(c) for c in FACT_CALENDAR_COLUMNS]])


def fct_lineitem_transform(lines: DataFrame, calendar: DataFrame, calendar_rows: int | None = None) -> DataFrame:
    """Line items with calendar attributes of the ship date and both exact prices."""
    enriched = enrich_with_date(lines, calendar, "l_shipdate", calendar_rows=calendar_rows)
    return enriched.select(
        *ORDER_LINES.column_names,
        *FACT_CALENDAR_COLUMNS,
        discounted_price().alias("discounted_price"),
        charged_price().alias("charged_price"),
    )


def fct_orders(orders: DataFrame, calendar: DataFrame, start, end, calendar_rows: int | None = None) -> DataFrame:
    """Orders of ``[start, end)`` with their calendar attributes (no write)."""
    return fct_orders_transform(window_filter(orders, "o_orderdate", start, end), calendar, calendar_rows)


def fct_lineitem(
    lineitem: DataFrame, calendar: DataFrame, start, end, date_col: str = "l_shipdate", calendar_rows: int | None = None
) -> DataFrame:
    """Line items of ``[start, end)`` on ``date_col`` with calendar attributes and prices (no write)."""
    return fct_lineitem_transform(window_filter(lineitem, date_col, start, end), calendar, calendar_rows)


@dataclass(frozen=True)
class FactDefinition:
    """What differs between the two fact tables."""

    source: str
    date_col: str
    partition_col: str
    month_grain: bool
    columns: Sequence[str]

    def transform(self, source: DataFrame, calendar: DataFrame, calendar_rows: int | None) -> DataFrame:
        if self.source == "order_headers":
            out = fct_orders_transform(source, calendar, calendar_rows)
        else:
            out = fct_lineitem_transform(source, calendar, calendar_rows)
        if self.partition_col != self.date_col:
            out = out.withColumn(self.partition_col, F.trunc(self.date_col, "month"))
        return out

    @property
    def comments(self) -> dict[str, str]:
        """A description for every stored column."""
        described = (*DIM_DATE.columns, *ORDER_HEADERS.columns, *ORDER_LINES.columns)
        return {c.name: c.description for c in described} | {
            "discounted_price": "Extended price after discount",
            "charged_price": "Extended price after discount and tax",
            "ship_month": "First day of the month the line was shipped in",
        }

    @property
    def checks(self) -> list[Check]:
        """What every row must meet before any is written."""
        return [Check("order_key_present", F.col("o_orderkey" if self.source == "order_headers" else "l_orderkey").isNotNull())]


ORDERS_FACT = FactDefinition("order_headers", "o_orderdate", "o_orderdate", False, ORDER_FACT_COLUMNS)
LINES_FACT = FactDefinition("order_lines", "l_shipdate", "ship_month", True, LINE_FACT_COLUMNS)


def load_fact_window(
    fact: FactDefinition,
    source: DataFrame,
    calendar: DataFrame,
    table: str,
    start,
    end,
    drop_empty: bool = False,
    calendar_rows: int | None = None,
    calendar_checked: bool = False,
    target_verified: bool = False,
) -> dict[dt.date, int]:
    """Load one half-open window of a fact into ``table``; returns the rows of each partition it replaced.

    ``source`` is the whole fact source; the window is applied here.  With
    ``drop_empty`` the partitions inside the window that no longer receive any
    row are dropped (by default they are kept, as a rerun only replaces what it
    produces).  Partitions outside the window are never touched.
    """
    start, end = as_date(start), as_date(end)
    if fact.month_grain:
        require_month_aligned(start, end)
    elif end <= start:
        raise ValueError("window end must be after its start")
    if not calendar_checked:
        check_calendar_unique(calendar)
    windowed = window_filter(source, fact.date_col, start, end)
    out = fact.transform(windowed, calendar, calendar_rows)
    # One pass validates the window and counts rows per partition value; the
    # counts size the output files and name the partitions this load fills.
    rows_per_value = gate_by_value(out, fact.checks, fact.partition_col)
    spark = source.sparkSession
    existed = table_exists(spark, table)
    write_incremental(out, table, [fact.partition_col], fact.comments, rows_per_value, target_verified)
    if drop_empty and existed:
        drop_partitions_between(spark, table, fact.partition_col, start, end, set(rows_per_value))
    return rows_per_value


def landed_orders(orders: DataFrame, arrivals: DataFrame, before=None) -> DataFrame:
    """Orders whose earliest arrival lies before ``before`` (default: that have arrived at all)."""
    landed = arrivals.groupBy("o_orderkey").agg(F.min("arrived_at").alias("arrived_at"))
    if before is not None:
        landed = landed.where(F.col("arrived_at") < F.lit(before).cast("timestamp_ntz"))
    return orders.join(landed.select("o_orderkey"), "o_orderkey", "left_semi")


def refresh_orders_fact(landed: DataFrame, calendar: DataFrame, table: str, calendar_rows: int | None = None) -> DataFrame:
    """Add orders the fact lacks by reloading the order days they belong to, and only those.

    ``landed`` holds all orders known so far.  What is new is told by order key
    from the fact itself, so an interrupted refresh is simply run again and a
    second one finds nothing to do.  An absent fact is created from all of them.
    Returns the rows of each reloaded day before and after; these days are the
    only thing the driver holds.
    """
    spark = landed.sparkSession
    check_calendar_unique(calendar)
    dated = landed.where(F.col("o_orderdate").isNotNull())
    before: dict[dt.date, int] = {}
    checks = [Check("order_key_present", F.col("o_orderkey").isNotNull())]
    if table_exists(spark, table):
        stored = spark.table(table)
        new = dated.join(stored.select("o_orderkey"), "o_orderkey", "left_anti")
        days = [r.o_orderdate for r in new.select("o_orderdate").distinct().collect()]
        dated = dated.where(F.col("o_orderdate").isin(days))
        stored = stored.where(F.col("o_orderdate").isin(days))
        before = {r.o_orderdate: r.n for r in stored.groupBy("o_orderdate").agg(F.count(F.lit(1)).alias("n")).collect()}
        # Reloading a day would lose orders that the source no longer holds.
        checks.append(Check("stored_orders_in_source", offending=lambda out: stored.join(out, "o_orderkey", "left_anti")))
    out = fct_orders_transform(dated, calendar, calendar_rows)
    after = gate_by_value(out, checks, "o_orderdate")
    if after or not table_exists(spark, table):
        write_incremental(out, table, ["o_orderdate"], ORDERS_FACT.comments, after)
    return spark.createDataFrame(
        [(day, before.get(day, 0), n) for day, n in sorted(after.items())],
        "o_orderdate date, rows_before bigint, rows_after bigint",
    )


def read_fact(spark: SparkSession, fact: FactDefinition, table: str) -> DataFrame:
    """The stored fact in its declared column order (partition column dropped)."""
    return spark.table(table).select(*fact.columns)


def standard_calendar(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """The calendar dimension built from the folder's holiday list, with its row count."""
    holidays = read_table(spark, folder, "holiday_calendar")
    return dim_date(spark, holidays=holidays), calendar_days()


def monthly_orders_pipeline(spark: SparkSession, folder: str, target: str) -> Pipeline:
    """The orders fact stored by order month: fewer and larger files than by day, but only whole months can be reloaded."""
    calendar, n = standard_calendar(spark, folder)
    return Pipeline(
        target,
        [Source("orders", lambda s: read_table(s, folder, "order_headers"), "o_orderdate"), Source("calendar", lambda _: calendar)],
        lambda _, rows: fct_orders_transform(rows["orders"], rows["calendar"], n).withColumn("order_month", F.trunc("o_orderdate", "month")),
        checks=[Check("order_key_present", F.col("o_orderkey").isNotNull())],
        partition_by=["order_month"],
        comments=ORDERS_FACT.comments | {"order_month": "First day of the month the order was placed in"},
    )


def fact_table_name(namespace: str, fact: FactDefinition) -> str:
    return f"{namespace}.{'fct_orders' if fact is ORDERS_FACT else 'fct_lineitem'}"


def run_fact_load(spark: SparkSession, folder: str, fact: FactDefinition, namespace: str, start, end, drop_empty=False) -> str:
    """Extract from ``folder``, then validate and load one window; returns the table name."""
    calendar, n = standard_calendar(spark, folder)
    source = read_table(spark, folder, fact.source)
    table = fact_table_name(namespace, fact)
    load_fact_window(fact, source, calendar, table, start, end, drop_empty=drop_empty, calendar_rows=n)
    return table


# ---------------------------------------------------------------- backfill


#: Months that a backfill writes together: few jobs, and at most a year to repeat after a stop.
MONTHS_AT_ONCE = 12


def _commit_log(spark: SparkSession, table: str) -> str:
    return f"{table}__commits"


def committed_windows(spark: SparkSession, table: str) -> set[tuple[dt.date, dt.date]]:
    log = _commit_log(spark, table)
    if not table_exists(spark, log):
        return set()
    return {(r.window_start, r.window_end) for r in spark.table(log).collect()}


def _record_commits(spark: SparkSession, table: str, windows: Sequence[tuple[dt.date, dt.date]]) -> None:
    log = _commit_log(spark, table)
    row = spark.createDataFrame(windows, "window_start date, window_end date").coalesce(1).withColumn(
        "committed_at", F.current_timestamp()
    )
    if table_exists(spark, log):
        row.write.insertInto(log)
    else:
        row.write.format("parquet").saveAsTable(log)


def backfill(
    spark: SparkSession,
    fact: FactDefinition,
    source: DataFrame,
    calendar: DataFrame,
    table: str,
    start,
    end,
    max_windows: int | None = None,
    calendar_rows: int | None = None,
    months_at_once: int = MONTHS_AT_ONCE,
) -> int:
    """Load ``[start, end)`` in runs of months, resuming after the last committed one.

    ``months_at_once`` months that follow each other are gated and written
    together, and each is then recorded in a commit log table next to the target.
    A month whose write was interrupted has no log entry and is loaded again;
    since a load replaces exactly the partitions of its rows, redoing it neither
    loses nor repeats rows.  ``max_windows`` bounds the months done by this call.
    Returns the number of months loaded.
    """
    done = committed_windows(spark, table)
    pending = [w for w in month_windows(start, end) if w not in done][:max_windows]
    runs: list[list[tuple[dt.date, dt.date]]] = []
    for window in pending:
        if runs and len(runs[-1]) < months_at_once and runs[-1][-1][1] == window[0]:
            runs[-1].append(window)
        else:
            runs.append([window])
    # The calendar is small and read by every month: keep it in memory for the run.
    calendar = calendar.persist()
    try:
        check_calendar_unique(calendar)
        for k, run in enumerate(runs):
            # The first write creates or checks the target; later ones need not check it again.
            load_fact_window(
                fact, source, calendar, table, run[0][0], run[-1][1],
                calendar_rows=calendar_rows, calendar_checked=True, target_verified=k > 0,
            )
            _record_commits(spark, table, run)
        return len(pending)
    finally:
        calendar.unpersist()
