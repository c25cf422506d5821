"""Order fulfilment: milestones of each order, lines still open per day, and how late rows land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.windows import as_date
from ..sources.tables import distinct_rows
from .common import lines, orders, table


def order_fulfilment_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order: its lines, first and last shipment, last receipt and late lines.

    Lines are summed up per (order, line number) first, so repeated rows count
    once and an order with very many rows is spread over several tasks.
    """
    per_line = lines(spark, folder).groupBy("l_orderkey", "l_linenumber").agg(
        F.min("l_shipdate").alias("first_ship"),
        F.max("l_shipdate").alias("last_ship"),
        F.max("l_receiptdate").alias("received"),
        F.max(F.col("l_receiptdate").isNull()).alias("open"),
        F.coalesce(F.max(F.col("l_receiptdate") > F.col("l_commitdate")), F.lit(False)).alias("late"),
    )
    per_order = per_line.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("first_ship").alias("first_shipdate"),
        F.max("last_ship").alias("last_shipdate"),
        F.when(~F.max("open"), F.max("received")).alias("completed_date"),
        F.count_if("late").alias("late_lines"),
    )
    placed = orders(spark, folder).select("o_orderkey", "o_orderdate")
    return placed.join(per_order, "o_orderkey", "left").select(
        "o_orderkey", "o_orderdate",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        "first_shipdate", "last_shipdate", "completed_date",
        F.coalesce("late_lines", F.lit(0)).alias("late_lines"),
        F.datediff("first_shipdate", "o_orderdate").alias("days_to_ship"),
        F.datediff("completed_date", "o_orderdate").alias("days_to_complete"),
    )


ORDER_FULFILMENT_SNAPSHOT_SQL = """
WITH o AS (SELECT DISTINCT o_orderkey, o_orderdate FROM order_headers),
l AS (SELECT l_orderkey, count(DISTINCT l_linenumber) AS lines, min(l_shipdate) AS first_shipdate,
             max(l_shipdate) AS last_shipdate,
             CASE WHEN count(*) = count(l_receiptdate) THEN max(l_receiptdate) END AS completed_date,
             count(DISTINCT l_linenumber) FILTER (WHERE l_receiptdate > l_commitdate) AS late_lines
      FROM order_lines GROUP BY l_orderkey)
SELECT o_orderkey, o_orderdate, coalesce(lines, 0) AS lines, first_shipdate, last_shipdate, completed_date,
       coalesce(late_lines, 0) AS late_lines, CAST(first_shipdate - o_orderdate AS INTEGER) AS days_to_ship,
       CAST(completed_date - o_orderdate AS INTEGER) AS days_to_complete
FROM o LEFT JOIN l ON o_orderkey = l_orderkey
"""


def daily_open_line_backlog(spark: SparkSession, folder: str, start="1992-01-01", end="2000-01-01") -> DataFrame:
    """Lines placed but not yet received on each day of ``[start, end)``, by number and value.

    A line adds to the backlog on its order date and leaves it on receipt.  Lines
    are first summed per pair of those dates; only the daily changes, one row per
    day of the range, enter the running total.
    """
    start, end = as_date(start), as_date(end)
    placed = orders(spark, folder, F.col("o_orderdate") < F.lit(end)).select("o_orderkey", "o_orderdate")
    spans = (
        distinct_rows(lines(spark, folder), ["l_orderkey", "l_linenumber", "l_receiptdate", "l_extendedprice"], "l_orderkey")
        .join(placed, F.col("l_orderkey") == F.col("o_orderkey"))
        .where(F.col("l_receiptdate").isNull() | (F.col("l_receiptdate") > F.col("o_orderdate")))
        .groupBy("o_orderdate", "l_receiptdate")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("l_extendedprice").alias("value"))
    )
    # Both changes come from one row: a union of the two would find the spans twice.
    enters = F.struct(F.greatest("o_orderdate", F.lit(start)).alias("snapshot_date"), "n", "value")
    left = F.when(F.col("l_receiptdate") < F.lit(end), F.greatest("l_receiptdate", F.lit(start)))
    leaves = F.struct(left.alias("snapshot_date"), (-F.col("n")).alias("n"), (-F.col("value")).alias("value"))
    changes = spans.select(F.inline(F.array(enters, leaves))).where(F.col("snapshot_date").isNotNull())
    changes = changes.groupBy("snapshot_date").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    days = spark.range((end - start).days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("snapshot_date"))
    so_far = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(changes, "snapshot_date", "left").select(
        "snapshot_date",
        F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("open_lines"),
        F.coalesce(F.sum("value").over(so_far), F.lit(0)).cast("decimal(25,2)").alias("open_value"),
    )


DAILY_OPEN_LINE_BACKLOG_SQL = """
WITH o AS (SELECT DISTINCT o_orderkey, o_orderdate FROM order_headers WHERE o_orderdate IS NOT NULL),
spans AS (SELECT o_orderdate AS placed, l_receiptdate AS received, count(*) AS n, sum(l_extendedprice) AS v
          FROM (SELECT DISTINCT * FROM order_lines) JOIN o ON l_orderkey = o_orderkey GROUP BY ALL),
days AS (SELECT CAST(t.d AS DATE) AS day
         FROM generate_series(DATE '1992-01-01', DATE '1999-12-31', INTERVAL 1 DAY) AS t(d))
SELECT day AS snapshot_date, CAST(coalesce(sum(n), 0) AS BIGINT) AS open_lines,
       CAST(coalesce(sum(v), 0) AS DECIMAL(25,2)) AS open_value
FROM days LEFT JOIN spans ON placed <= day AND (received > day OR received IS NULL)
GROUP BY day
"""


def lateness_profile(arrivals: DataFrame, date_col: str, source_table: str) -> DataFrame:
    """How far rows lie behind the latest date seen before they arrived, as one row.

    The latest date seen so far is a running maximum over arrival times.  It is
    taken within each arrival day and then over the days, so no task holds more
    than the batches of one day or one row per day.  Rows dated after their
    arrival are counted but neither measured nor seen.
    """
    arrival_day = F.to_date("arrived_at")
    rows = (
        arrivals.groupBy("arrived_at", F.col(date_col).alias("dated"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("measured", F.coalesce(F.col("dated") <= arrival_day, F.lit(False)))
    )
    batches = rows.where("measured").groupBy("arrived_at").agg(F.max("dated").alias("latest")).withColumn("day", arrival_day)
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_batches = Window.partitionBy("day").orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    days = batches.groupBy("day").agg(F.max("latest").alias("latest")).select(
        "day", F.max("latest").over(earlier_days).alias("seen_before_day")
    )
    seen = batches.withColumn("seen_in_day", F.max("latest").over(earlier_batches)).join(days, "day").select(
        "arrived_at", F.greatest("seen_before_day", "seen_in_day").alias("seen")
    )
    late = F.datediff("seen", "dated")
    measured = F.sum(F.when(F.col("measured"), F.col("n")))

    def share_over(limit: int):
        over = F.sum(F.when(F.col("measured") & (late > limit), F.col("n")).otherwise(0))
        return (over / measured).alias(f"over_{limit}_day{'s' if limit > 1 else ''}")

    def rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return rows.join(seen, "arrived_at", "left").agg(
        rows_where(F.lit(True)).alias("total_rows"),
        rows_where(F.col("dated").isNull()).alias("undated_rows"),
        rows_where(F.col("dated") > arrival_day).alias("future_rows"),
        share_over(1), share_over(7), share_over(30),
    ).select(F.lit(source_table).alias("source_table"), "*")


def arrival_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders and order lines that land days after later-dated rows, to choose stream watermarks."""
    return lateness_profile(table(spark, folder, "order_arrivals"), "o_orderdate", "order_headers").union(
        lateness_profile(table(spark, folder, "line_arrivals"), "l_shipdate", "order_lines")
    )


ARRIVAL_LATENESS_PROFILE_SQL = """
WITH a AS (SELECT 'order_headers' AS source_table, o_orderdate AS d, arrived_at FROM order_arrivals
           UNION ALL SELECT 'order_lines', l_shipdate, arrived_at FROM line_arrivals),
m AS (SELECT *, coalesce(d <= CAST(arrived_at AS DATE), false) AS measured FROM a),
b AS (SELECT source_table, arrived_at, max(d) AS latest FROM m WHERE measured GROUP BY source_table, arrived_at),
s AS (SELECT source_table, arrived_at, max(latest) OVER (PARTITION BY source_table ORDER BY arrived_at
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM b)
SELECT source_table, count(*) AS total_rows, count(*) FILTER (WHERE d IS NULL) AS undated_rows,
       count(*) FILTER (WHERE d > CAST(arrived_at AS DATE)) AS future_rows,
       count(*) FILTER (WHERE measured AND seen - d > 1) / nullif(count(*) FILTER (WHERE measured), 0) AS over_1_day,
       count(*) FILTER (WHERE measured AND seen - d > 7) / nullif(count(*) FILTER (WHERE measured), 0) AS over_7_days,
       count(*) FILTER (WHERE measured AND seen - d > 30) / nullif(count(*) FILTER (WHERE measured), 0) AS over_30_days
FROM m LEFT JOIN s USING (source_table, arrived_at) GROUP BY source_table
"""
