"""Runnable warehouse jobs over a folder of source tables.

Each job takes a session and the folder holding the source Parquet tables,
does its work in a fresh namespace under the session's shared work folder,
and returns the resulting table as a DataFrame.  They are also the command
line entry points (see ``starloom.cli``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_namespace, scratch_path
from ..sinks.export import export_partitions
from ..sinks.tables import write_incremental, write_partitioned, write_snapshot
from ..sources.calendar import CALENDAR_CTE_SQL, CALENDAR_END, CALENDAR_START, dim_date, holidays_by_date
from ..sources.specs import DIM_DATE, FACT_CALENDAR_COLUMNS, spec_for
from ..sources.tables import read_table
from ..warehouse.catalog import filled_columns, seed_lookups, storage_profile
from .facts import (
    LINES_FACT,
    ORDERS_FACT,
    backfill,
    fact_table_name,
    landed_orders,
    load_fact_window,
    read_fact,
    refresh_orders_fact,
    run_fact_load,
    standard_calendar,
)

DEFAULT_START = "1995-01-01"
DEFAULT_END = "1996-01-01"


def dim_date_build(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Generate the calendar 1990-2035 with named holidays and store it by year."""
    ns = namespace or fresh_namespace(spark, "calendar")
    cal = dim_date(spark, holidays=read_table(spark, folder, "holiday_calendar"))
    table = f"{ns}.dim_date"
    comments = {c.name: c.description for c in DIM_DATE.columns}
    # Rows per year are known without reading anything: the days of each year.
    days_per_year = {y: (dt.date(y + 1, 1, 1) - dt.date(y, 1, 1)).days
                     for y in range(CALENDAR_START.year, CALENDAR_END.year + 1)}
    write_partitioned(cal, table, ["year"], comments, rows_per_value=days_per_year)
    return spark.table(table).select(*DIM_DATE.column_names)


def fct_orders_load(
    spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END, namespace: str | None = None
) -> DataFrame:
    """Load orders of ``[start, end)`` into the calendar-enriched orders fact."""
    ns = namespace or fresh_namespace(spark, "facts")
    table = run_fact_load(spark, folder, ORDERS_FACT, ns, start, end)
    return read_fact(spark, ORDERS_FACT, table)


def fct_lineitem_load(
    spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END, namespace: str | None = None
) -> DataFrame:
    """Load lines shipped in ``[start, end)`` into the month-partitioned line-item fact."""
    ns = namespace or fresh_namespace(spark, "facts")
    table = run_fact_load(spark, folder, LINES_FACT, ns, start, end)
    return read_fact(spark, LINES_FACT, table)


def fct_orders_backfill(
    spark: SparkSession,
    folder: str,
    start="1992-01-01",
    end="1999-01-01",
    namespace: str | None = None,
    max_windows: int | None = None,
) -> tuple[str, int]:
    """Backfill the orders fact month by month; resumes where a previous run stopped.

    Returns the fact table name and the number of months loaded by this call.
    """
    ns = namespace or fresh_namespace(spark, "facts")
    calendar, n = standard_calendar(spark, folder)
    source = read_table(spark, folder, "order_headers")
    table = f"{ns}.fct_orders"
    loaded = backfill(spark, ORDERS_FACT, source, calendar, table, start, end, max_windows=max_windows, calendar_rows=n)
    return table, loaded


DIM_DATE_BUILD_SQL = f"WITH {CALENDAR_CTE_SQL} SELECT * FROM cal"

_FACT_CAL_SELECT = ", ".join(f"cal.{c}" for c in FACT_CALENDAR_COLUMNS)

FCT_ORDERS_LOAD_SQL = f"""
WITH {CALENDAR_CTE_SQL}
SELECT o.*, {_FACT_CAL_SELECT}
FROM order_headers o LEFT JOIN cal ON o.o_orderdate = cal.full_date
WHERE o.o_orderdate >= DATE '1995-01-01' AND o.o_orderdate < DATE '1996-01-01'
"""

FCT_LINEITEM_LOAD_SQL = f"""
WITH {CALENDAR_CTE_SQL}
SELECT l.*, {_FACT_CAL_SELECT},
       CAST(l.l_extendedprice * (1 - l.l_discount) AS DECIMAL(32,4)) AS discounted_price,
       CAST(l.l_extendedprice * (1 - l.l_discount) * (1 + l.l_tax) AS DECIMAL(38,6)) AS charged_price
FROM order_lines l LEFT JOIN cal ON l.l_shipdate = cal.full_date
WHERE l.l_shipdate >= DATE '1995-01-01' AND l.l_shipdate < DATE '1996-01-01'
"""


def line_fact_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals of the calendar-enriched line items, the mart most line reports start from.

    Built on the same transform as the line-item fact (calendar attributes and
    exact prices) over every shipped line, then aggregated by calendar year
    and month; lines shipped outside the calendar fall in the null month.
    """
    from .facts import fct_lineitem_transform

    calendar, n = standard_calendar(spark, folder)
    lines = read_table(spark, folder, "order_lines").where(F.col("l_shipdate").isNotNull())
    fact = fct_lineitem_transform(lines, calendar, n)
    return fact.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("l_quantity").cast("decimal(25,2)").alias("quantity"),
        F.sum("discounted_price").cast("decimal(38,4)").alias("discounted_revenue"),
        F.sum("charged_price").cast("decimal(38,6)").alias("charged_revenue"),
        F.count_if(F.col("is_holiday")).alias("holiday_lines"),
        (F.count_if(F.col("l_returnflag") == "R") / F.count(F.lit(1))).alias("return_share"),
    )


LINE_FACT_MONTHLY_SUMMARY_SQL = f"""
WITH {CALENDAR_CTE_SQL}
SELECT cal.year, cal.month, count(*) AS lines, CAST(sum(l_quantity) AS DECIMAL(25,2)) AS quantity,
       CAST(sum(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(32,4))) AS DECIMAL(38,4)) AS discounted_revenue,
       CAST(sum(CAST(l_extendedprice * (1 - l_discount) * (1 + l_tax) AS DECIMAL(38,6))) AS DECIMAL(38,6)) AS charged_revenue,
       count(*) FILTER (WHERE cal.is_holiday) AS holiday_lines,
       (count(*) FILTER (WHERE l_returnflag = 'R')) / count(*) AS return_share
FROM order_lines l LEFT JOIN cal ON l.l_shipdate = cal.full_date
WHERE l.l_shipdate IS NOT NULL
GROUP BY cal.year, cal.month
"""


def fct_orders_storage_profile(
    spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END, namespace: str | None = None
) -> DataFrame:
    """Load the orders fact for a window, then report how it was stored (partitions, files, rows).

    A check on the write layout: one file per day partition at this size, and
    no partition split into more files than its rows call for.
    """
    ns = namespace or fresh_namespace(spark, "facts")
    table = run_fact_load(spark, folder, ORDERS_FACT, ns, start, end)
    return storage_profile(spark, table)


def add_holidays(spark: SparkSession, table: str, notices: DataFrame) -> None:
    """Add announced holidays to a stored calendar, rewriting only the years they fall in.

    A day that already has a name keeps it, so adding the same notices again changes nothing.
    """
    added = holidays_by_date(notices).withColumnRenamed("holiday_name", "__added")
    stored = spark.table(table)
    years = [r.year for r in stored.join(added, "full_date").select("year").distinct().collect()]
    if not years:
        return
    updated = stored.where(F.col("year").isin(years)).join(added, "full_date", "left")
    updated = updated.withColumns({
        "is_holiday": F.col("is_holiday") | F.col("__added").isNotNull(),
        "holiday_name": F.coalesce("holiday_name", "__added"),
    })
    write_incremental(updated.select(*stored.columns), table, ["year"])


def dim_date_incremental_holidays(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Store the calendar, then add the holidays that were announced after it was built."""
    ns = namespace or fresh_namespace(spark, "calendar")
    dim_date_build(spark, folder, ns)
    add_holidays(spark, f"{ns}.dim_date", read_table(spark, folder, "holiday_notices"))
    return spark.table(f"{ns}.dim_date").select(*DIM_DATE.column_names)


DIM_DATE_INCREMENTAL_HOLIDAYS_SQL = f"""
WITH {CALENDAR_CTE_SQL},
added AS (SELECT full_date, min(holiday_name) AS name FROM holiday_notices GROUP BY full_date)
SELECT cal.* REPLACE (is_holiday OR name IS NOT NULL AS is_holiday, coalesce(holiday_name, name) AS holiday_name)
FROM cal LEFT JOIN added ON cal.full_date = added.full_date
"""


def export_table_increment(spark: SparkSession, folder: str, fmt: str = "csv", namespace: str | None = None) -> DataFrame:
    """Reload 1995 in an orders fact of seven years and export only the days the reload replaced."""
    ns = namespace or fresh_namespace(spark, "facts")
    table = run_fact_load(spark, folder, ORDERS_FACT, ns, "1992-01-01", "1999-01-01")
    calendar, n = standard_calendar(spark, folder)
    replaced = load_fact_window(
        ORDERS_FACT, read_table(spark, folder, "order_headers"), calendar, table, DEFAULT_START, DEFAULT_END, calendar_rows=n
    )
    return export_partitions(
        read_fact(spark, ORDERS_FACT, table), "o_orderdate", replaced, scratch_path(spark, "increment"), fmt
    )


EXPORT_TABLE_INCREMENT_SQL = """
SELECT o_orderdate, count(*) AS row_count FROM order_headers
WHERE o_orderdate >= DATE '1995-01-01' AND o_orderdate < DATE '1996-01-01' GROUP BY o_orderdate
"""


def late_orders_refresh(spark: SparkSession, folder: str, cutoff="1998-01-01", namespace: str | None = None) -> DataFrame:
    """Load the orders that landed before ``cutoff``, then bring in the later ones by order day."""
    table = fact_table_name(namespace or fresh_namespace(spark, "facts"), ORDERS_FACT)
    calendar, n = standard_calendar(spark, folder)
    orders, arrivals = read_table(spark, folder, "order_headers"), read_table(spark, folder, "order_arrivals")
    refresh_orders_fact(landed_orders(orders, arrivals, before=cutoff), calendar, table, n)
    return refresh_orders_fact(landed_orders(orders, arrivals), calendar, table, n)


LATE_ORDERS_REFRESH_SQL = """
WITH a AS (SELECT o_orderkey, min(arrived_at) >= TIMESTAMP '1998-01-01' AS late FROM order_arrivals GROUP BY o_orderkey)
SELECT o_orderdate, count(*) FILTER (WHERE NOT late) AS rows_before, count(*) AS rows_after
FROM order_headers JOIN a USING (o_orderkey)
WHERE o_orderdate IS NOT NULL GROUP BY o_orderdate HAVING bool_or(late)
"""


def fact_data_dictionary(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Type, partition role and description of every column of the calendar and both facts after a reload."""
    ns = namespace or fresh_namespace(spark, "facts")
    dim_date_build(spark, folder, ns)
    write_snapshot(spark.table(f"{ns}.dim_date"), f"{ns}.dim_date")
    for _ in range(2):
        for fact in (ORDERS_FACT, LINES_FACT):
            run_fact_load(spark, folder, fact, ns, DEFAULT_START, DEFAULT_END)
    listed = {"dim_date": DIM_DATE.column_names, "fct_orders": ORDERS_FACT.columns, "fct_lineitem": LINES_FACT.columns}
    return spark.createDataFrame(
        [
            (name, c.name, c.dataType, bool(c.isPartition), c.description)
            for name, columns in listed.items()
            for c in spark.catalog.listColumns(f"{ns}.{name}")
            if c.name in columns
        ],
        "table_name string, column_name string, data_type string, is_partition boolean, description string",
    )


LOOKUP_TABLES = ("segment_tiers", "cust_profile_versions", "cust_address_versions")


def seed_lookup_tables(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Create and fill the lookup tables twice over, and report how their columns are filled."""
    ns = namespace or fresh_namespace(spark, "lookups")
    for _ in range(2):
        seed_lookups(spark, ns, {name: read_table(spark, folder, name) for name in LOOKUP_TABLES})
    return filled_columns(spark, ns, LOOKUP_TABLES)


SEED_LOOKUP_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{c.name}' AS column_name, '{c.sql_type}' AS data_type, "
    f"count(*) AS row_count, count({c.name}) AS non_null_count FROM {name}"
    for name in LOOKUP_TABLES for c in spec_for(name).columns
)
