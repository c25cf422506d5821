"""Keep stored facts current at the price of what changed: rows that landed since the last load, and restated orders.

Both jobs first find the partitions that the news belongs to, then build these
partitions anew from the source.  A job that stops midway is simply run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import Check, gate_by_value
from ..session import fresh_namespace, work_root
from ..sinks.tables import cluster_for_write, drop_partitions, table_exists, write_incremental, write_snapshot
from ..sources.feeds import ORDER_COLUMNS, latest_feed_rows, parse_order_lines
from ..sources.tables import read_table
from .facts import LINES_FACT, ORDERS_FACT, FactDefinition, check_calendar_unique, fact_table_name, fct_orders_transform, standard_calendar

#: Rows of each reloaded partition before and after.
Replaced = dict[dt.date, tuple[int, int]]


#: Pairs of a source column and the column of the arrivals that holds the same key.
Keys = Sequence[tuple[str, str]]


def with_landing(source: DataFrame, arrivals: DataFrame, keys: Keys, how: str = "inner") -> DataFrame:
    """Source rows with ``landed``, the earliest arrival of their key; with ``how="left"`` also those that never arrived."""
    first = arrivals.groupBy(*(F.col(a).alias(f"__{s}") for s, a in keys)).agg(F.min("arrived_at").alias("landed"))
    return source.join(first, [F.col(s) == F.col(f"__{s}") for s, _ in keys], how).select(*source.columns, "landed")


def rows_per_partition(spark: SparkSession, table: str, column: str, values: Sequence) -> dict[dt.date, int]:
    if not table_exists(spark, table):
        return {}
    stored = spark.table(table).where(F.col(column).isin(list(values)))
    return {r[0]: r[1] for r in stored.groupBy(column).agg(F.count(F.lit(1))).collect()}


def loaded_until(spark: SparkSession, table: str) -> dt.datetime | None:
    """Up to which arrival the table's last load went; None before the first one."""
    log = f"{table}__arrivals"
    return spark.table(log).agg(F.max("loaded_until")).first()[0] if table_exists(spark, log) else None


def load_arrivals(
    fact: FactDefinition, source: DataFrame, arrivals: DataFrame, keys: Keys, calendar: DataFrame, calendar_rows: int, table: str, until: dt.datetime
) -> Replaced:
    """Add the rows that landed before ``until`` and after the last load, rebuilding only the partitions they belong to.

    ``source`` is the whole source.  Its keys and dates alone tell which rows are new and which have to wait.  Whole rows
    are compared with the waiting ones only in partitions that hold some, so most are shuffled just once, to be stored.
    How far the load went is noted once the table is written.
    """
    spark = source.sparkSession
    work_root(spark)
    columns, names = source.columns, [k for k, _ in keys]
    partition = F.trunc(fact.date_col, "month") if fact.month_grain else F.col(fact.date_col)
    rows = source.where(F.col(fact.date_col).isNotNull()).withColumn("__part", partition)
    since = loaded_until(spark, table)
    due = F.coalesce(F.col("landed") < F.lit(until).cast("timestamp_ntz"), F.lit(False))
    new = F.lit(False) if since is None else due & (F.col("landed") >= F.lit(since).cast("timestamp_ntz"))
    marked = with_landing(rows.select(*names, "__part"), arrivals, keys, "left").where(~due | new)
    marked = marked.select(*names, "__part", due.alias("due")).distinct().checkpoint()
    # One value for each partition with waiting or new rows.
    parts = marked.select("__part", "due").distinct().collect()
    before: dict[dt.date, int] = {}
    if since is not None:
        touched = [r[0] for r in parts if r.due]
        if not touched:
            return {}
        rows = rows.where(F.col("__part").isin(touched))
        before = rows_per_partition(spark, table, fact.partition_col, touched)
    incomplete = [r[0] for r in parts if not r.due]
    if incomplete:
        waiting = marked.where("not due").select(*(F.col(k).alias(f"__{k}") for k in names)).distinct()
        mixed = F.col("__part").isin(incomplete)
        landed = rows.where(mixed).join(waiting, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in names], "left_anti")
        rows = rows.where(~mixed).unionByName(landed)
    after = gate_by_value(fact.transform(rows.select(*columns), calendar, calendar_rows), fact.checks, fact.partition_col)
    # Arranged before the calendar and the prices make the rows wider.
    arranged = cluster_for_write(rows, ["__part"], after).select(*columns)
    write_incremental(fact.transform(arranged, calendar, calendar_rows), table, [fact.partition_col], fact.comments, arranged=True)
    noted = spark.createDataFrame([(until,)], "loaded_until timestamp_ntz")
    if since is None:
        write_snapshot(noted, f"{table}__arrivals")
    else:
        noted.write.insertInto(f"{table}__arrivals")
    return {day: (before.get(day, 0), n) for day, n in after.items()}


def summarise_shipping(spark: SparkSession, lines_table: str, table: str, months: Sequence[dt.date]) -> Replaced:
    """Rebuild the monthly totals by ship mode for the given months from the stored line items."""
    if not months:
        return {}
    before = rows_per_partition(spark, table, "ship_month", months)
    out = spark.table(lines_table).where(F.col("ship_month").isin(list(months))).groupBy("ship_month", "l_shipmode").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("discounted_price").alias("discounted_price")
    )
    after = gate_by_value(out, [Check("lines_present", F.col("lines") > 0)], "ship_month")
    write_incremental(out, table, ["ship_month"], rows_per_value=after)
    return {m: (before.get(m, 0), n) for m, n in after.items()}


def warehouse_arrivals_refresh(spark: SparkSession, folder: str, first: dt.datetime = dt.datetime(1998, 12, 1), namespace: str | None = None) -> DataFrame:
    """Load what landed before ``first``, then bring both facts and the shipping summary up to date with all later rows.

    Returns the partitions that the second load rewrote.
    """
    ns = namespace or fresh_namespace(spark, "facts")
    calendar, n = standard_calendar(spark, folder)
    check_calendar_unique(calendar)
    order_keys, line_keys = [("o_orderkey", "o_orderkey")], [("l_orderkey", "l_orderkey"), ("l_linenumber", "l_linenumber")]
    orders = read_table(spark, folder, "order_headers"), read_table(spark, folder, "order_arrivals"), order_keys
    lines = read_table(spark, folder, "order_lines"), read_table(spark, folder, "line_arrivals"), line_keys
    rows = []
    for until in (first, dt.datetime(9999, 1, 1)):
        replaced = {"fct_orders": load_arrivals(ORDERS_FACT, *orders, calendar, n, fact_table_name(ns, ORDERS_FACT), until)}
        lines_table = fact_table_name(ns, LINES_FACT)
        replaced["fct_lineitem"] = load_arrivals(LINES_FACT, *lines, calendar, n, lines_table, until)
        replaced["ship_summary"] = summarise_shipping(spark, lines_table, f"{ns}.ship_summary", list(replaced["fct_lineitem"]))
        rows = [(name, day, *counts) for name, days in replaced.items() for day, counts in days.items()]
    return spark.createDataFrame(rows, "table_name string, partition_start date, rows_before bigint, rows_after bigint")


WAREHOUSE_ARRIVALS_REFRESH_SQL = """
WITH o AS (
  SELECT o_orderdate AS day, landed >= TIMESTAMP '1998-12-01' AS late FROM order_headers
  JOIN (SELECT o_orderkey, min(arrived_at) AS landed FROM order_arrivals GROUP BY ALL) USING (o_orderkey) WHERE o_orderdate IS NOT NULL),
l AS (
  SELECT CAST(date_trunc('month', l_shipdate) AS DATE) AS month, l_shipmode, landed >= TIMESTAMP '1998-12-01' AS late FROM order_lines
  JOIN (SELECT l_orderkey, l_linenumber, min(arrived_at) AS landed FROM line_arrivals GROUP BY ALL) USING (l_orderkey, l_linenumber)
  WHERE l_shipdate IS NOT NULL)
SELECT 'fct_orders' AS table_name, day AS partition_start, count(*) FILTER (WHERE NOT late) AS rows_before, count(*) AS rows_after
FROM o GROUP BY day HAVING bool_or(late)
UNION ALL
SELECT 'fct_lineitem', month, count(*) FILTER (WHERE NOT late), count(*) FROM l GROUP BY month HAVING bool_or(late)
UNION ALL
SELECT 'ship_summary', month, count(DISTINCT l_shipmode) FILTER (WHERE NOT late), count(DISTINCT l_shipmode) FROM l GROUP BY month HAVING bool_or(late)
"""


def restate_orders(changed: DataFrame, calendar: DataFrame, table: str, calendar_rows: int | None = None) -> DataFrame:
    """Give the stored orders fact the orders in ``changed`` in place of those it has under the same keys.

    An order may move to another day.  Only days that lose or gain an order, or hold one that differs, are rewritten.
    Days left without orders are removed.  Returns the number and value of the orders on each such day, before and after.
    """
    spark = changed.sparkSession
    work_root(spark)
    stored = spark.table(table)
    news = changed.where(F.col("o_orderkey").isNotNull()).select(*ORDER_COLUMNS).checkpoint()
    old = stored.select(*ORDER_COLUMNS).join(news.select("o_orderkey"), "o_orderkey", "left_semi").select(*ORDER_COLUMNS)
    different = old.exceptAll(news).unionByName(news.exceptAll(old)).where(F.col("o_orderdate").isNotNull())
    days = [r[0] for r in different.select("o_orderdate").distinct().collect()]
    touched = F.col("o_orderdate").isin(days)
    kept = stored.where(touched).select(*ORDER_COLUMNS).join(news.select("o_orderkey"), "o_orderkey", "left_anti")
    # Built from the table that it goes into, so it is stored first.
    out = fct_orders_transform(kept.select(*ORDER_COLUMNS).unionByName(news.where(touched)), calendar, calendar_rows).checkpoint()

    def totals(rows: DataFrame, when: str) -> DataFrame:
        return rows.where(touched).groupBy("o_orderdate").agg(F.count(F.lit(1)).alias(f"orders_{when}"), F.sum("o_totalprice").alias(f"value_{when}"))

    before = totals(stored, "before").checkpoint()
    filled = gate_by_value(out, ORDERS_FACT.checks, "o_orderdate")
    if filled:
        write_incremental(out, table, ["o_orderdate"], ORDERS_FACT.comments, filled)
    drop_partitions(spark, table, "o_orderdate", [d for d in days if d not in filled])
    return before.join(totals(out, "after"), "o_orderdate", "full").fillna(0, ["orders_before", "orders_after"]).select(
        "o_orderdate", "orders_before", "orders_after", "value_before", "value_after"
    )


def fct_orders_feed_restatement(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Load all orders into the fact, then restate it from the landed order files; lines that cannot be read are set aside."""
    ns = namespace or fresh_namespace(spark, "facts")
    table = fact_table_name(ns, ORDERS_FACT)
    calendar, n = standard_calendar(spark, folder)
    check_calendar_unique(calendar)
    orders = read_table(spark, folder, "order_headers").where("o_orderdate is not null").distinct()
    write_incremental(fct_orders_transform(orders, calendar, n), table, ["o_orderdate"], ORDERS_FACT.comments)
    good, bad = parse_order_lines(read_table(spark, folder, "order_feed_lines").distinct())
    write_snapshot(bad, f"{ns}.orders_quarantine")
    return restate_orders(latest_feed_rows(good), calendar, table, n)
