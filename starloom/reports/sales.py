"""Sales and revenue reports over orders and line items.

Every report is a declarative DataFrame plan over the typed sources.  Line
items are aggregated to the grain the report needs before they meet a
dimension (customer, part, supplier), so the largest table is shuffled at
most once, hot keys are collapsed by map-side partial aggregation, and joins
run on the aggregated rows.  Each report has a DuckDB statement of the same
result next to it, used by the test suite as an independent oracle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.prices import charged_price, discounted_price
from ..operators.joins import bounded_broadcast
from .common import customer_nation, first_of_month, lines, mean_as_double, orders, revenue, sum_revenue, table

D = dt.date


def pricing_summary_report(spark: SparkSession, folder: str, ship_cutoff=D(1998, 9, 2)) -> DataFrame:
    """Quantities, prices and counts of shipped lines per return flag and line status."""
    l = lines(spark, folder).where(F.col("l_shipdate") <= F.lit(ship_cutoff))
    return l.groupBy("l_returnflag", "l_linestatus").agg(
        F.sum("l_quantity").cast("decimal(25,2)").alias("sum_qty"),
        F.sum("l_extendedprice").cast("decimal(25,2)").alias("sum_base_price"),
        F.sum(discounted_price()).cast("decimal(38,4)").alias("sum_disc_price"),
        F.sum(charged_price()).cast("decimal(38,6)").alias("sum_charge"),
        mean_as_double("l_quantity").alias("avg_qty"),
        mean_as_double("l_extendedprice").alias("avg_price"),
        mean_as_double("l_discount").alias("avg_disc"),
        F.count(F.lit(1)).alias("count_order"),
    )


PRICING_SUMMARY_REPORT_SQL = """
SELECT l_returnflag, l_linestatus,
       CAST(sum(l_quantity) AS DECIMAL(25,2)) AS sum_qty,
       CAST(sum(l_extendedprice) AS DECIMAL(25,2)) AS sum_base_price,
       CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS sum_disc_price,
       CAST(sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS DECIMAL(38,6)) AS sum_charge,
       CAST(sum(l_quantity) AS DOUBLE) / count(l_quantity) AS avg_qty,
       CAST(sum(l_extendedprice) AS DOUBLE) / count(l_extendedprice) AS avg_price,
       CAST(sum(l_discount) AS DOUBLE) / count(l_discount) AS avg_disc,
       count(*) AS count_order
FROM order_lines
WHERE l_shipdate <= DATE '1998-09-02'
GROUP BY l_returnflag, l_linestatus
"""


def _top_ranked(df: DataFrame, k: int, *order) -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of
    at most k rows per partition, so no task ever holds all candidates.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w))


def open_order_priority_revenue(
    spark: SparkSession, folder: str, segment: str = "BUILDING", as_of=D(1995, 3, 15), k: int = 10
) -> DataFrame:
    """Top unshipped orders by revenue for one market segment at a given date."""
    custs = table(spark, folder, "cust_accounts").where(F.col("c_mktsegment") == segment).select("c_custkey").distinct()
    o = (
        orders(spark, folder, F.col("o_orderdate") < F.lit(as_of))
        .join(custs, F.col("o_custkey") == F.col("c_custkey"), "left_semi")
        .select("o_orderkey", "o_orderdate", "o_shippriority")
    )
    per_order = (
        lines(spark, folder)
        .where(F.col("l_shipdate") > F.lit(as_of))
        .groupBy("l_orderkey")
        .agg(sum_revenue())
    )
    joined = per_order.join(o, F.col("l_orderkey") == F.col("o_orderkey"))
    ranked = _top_ranked(
        joined.select("l_orderkey", "revenue", "o_orderdate", "o_shippriority"),
        k,
        F.desc_nulls_last("revenue"), F.asc("o_orderdate"), F.asc("l_orderkey"),
    )
    return ranked.select("rank", "l_orderkey", "revenue", "o_orderdate", "o_shippriority")


OPEN_ORDER_PRIORITY_REVENUE_SQL = """
WITH custs AS (SELECT DISTINCT c_custkey FROM cust_accounts WHERE c_mktsegment = 'BUILDING'),
o AS (SELECT DISTINCT * FROM order_headers
      WHERE o_orderdate < DATE '1995-03-15' AND o_custkey IN (SELECT c_custkey FROM custs)),
r AS (SELECT l_orderkey, CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS revenue,
             o_orderdate, o_shippriority
      FROM order_lines JOIN o ON l_orderkey = o_orderkey
      WHERE l_shipdate > DATE '1995-03-15'
      GROUP BY l_orderkey, o_orderdate, o_shippriority)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, o_orderdate, l_orderkey) AS INTEGER) AS rank,
       l_orderkey, revenue, o_orderdate, o_shippriority
FROM r
ORDER BY revenue DESC NULLS LAST, o_orderdate, l_orderkey
LIMIT 10
"""


def order_priority_lateness(spark: SparkSession, folder: str, start=D(1993, 7, 1), end=D(1993, 10, 1)) -> DataFrame:
    """Orders of a quarter with at least one line received after its commit date, per priority."""
    late = lines(spark, folder).where(F.col("l_commitdate") < F.col("l_receiptdate")).select("l_orderkey")
    o = orders(
        spark, folder, (F.col("o_orderdate") >= F.lit(start)) & (F.col("o_orderdate") < F.lit(end)), ["o_orderkey", "o_orderpriority"]
    )
    counted = o.join(late, F.col("o_orderkey") == F.col("l_orderkey"), "left_semi")
    return counted.groupBy("o_orderpriority").agg(F.count_distinct("o_orderkey").alias("order_count"))


ORDER_PRIORITY_LATENESS_SQL = """
SELECT o_orderpriority, count(DISTINCT o_orderkey) AS order_count
FROM order_headers
WHERE o_orderdate >= DATE '1993-07-01' AND o_orderdate < DATE '1993-10-01'
  AND EXISTS (SELECT 1 FROM order_lines WHERE l_orderkey = o_orderkey AND l_commitdate < l_receiptdate)
GROUP BY o_orderpriority
"""


def local_supplier_revenue(
    spark: SparkSession, folder: str, region: str = "ASIA", start=D(1994, 1, 1), end=D(1995, 1, 1)
) -> DataFrame:
    """Revenue per nation of a region from lines whose supplier shares the customer's nation."""
    o = orders(spark, folder, (F.col("o_orderdate") >= F.lit(start)) & (F.col("o_orderdate") < F.lit(end)), ["o_orderkey", "o_custkey"])
    nations = table(spark, folder, "nation").join(
        table(spark, folder, "region").where(F.col("r_name") == region), F.col("n_regionkey") == F.col("r_regionkey")
    ).select(F.col("n_nationkey").cast("bigint").alias("n_nationkey"), "n_name")
    sup = table(spark, folder, "supply_firms").select("s_suppkey", "s_nationkey").join(
        F.broadcast(nations), F.col("s_nationkey") == F.col("n_nationkey")
    )
    # Only lines of the region's suppliers, and orders of its customers, get as far as the large join.
    cust = customer_nation(spark, folder).join(F.broadcast(nations.select("n_nationkey")), F.col("c_nationkey") == F.col("n_nationkey"), "left_semi")
    placed = o.join(cust, F.col("o_custkey") == F.col("c_custkey"))
    sold = lines(spark, folder).join(bounded_broadcast(sup), F.col("l_suppkey") == F.col("s_suppkey"))
    same = (F.col("l_orderkey") == F.col("o_orderkey")) & (F.col("s_nationkey") == F.col("c_nationkey"))
    return sold.join(placed, same).groupBy("n_name").agg(sum_revenue())


LOCAL_SUPPLIER_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers
           WHERE o_orderdate >= DATE '1994-01-01' AND o_orderdate < DATE '1995-01-01'),
cn AS (SELECT c_custkey, max(c_nationkey) AS c_nationkey FROM cust_accounts GROUP BY c_custkey)
SELECT n_name, CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS revenue
FROM order_lines
JOIN o ON l_orderkey = o_orderkey
JOIN cn ON o_custkey = c_custkey
JOIN supply_firms ON l_suppkey = s_suppkey
JOIN nation ON s_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE c_nationkey = s_nationkey AND r_name = 'ASIA'
GROUP BY n_name
"""


def discount_revenue_forecast(
    spark: SparkSession, folder: str, start=D(1994, 1, 1), end=D(1995, 1, 1),
    low="0.05", high="0.07", max_quantity=24,
) -> DataFrame:
    """Revenue that removing a band of small discounts would have added in one year."""
    l = lines(spark, folder).where(
        (F.col("l_shipdate") >= F.lit(start)) & (F.col("l_shipdate") < F.lit(end))
        & F.col("l_discount").between(F.lit(low).cast("decimal(15,2)"), F.lit(high).cast("decimal(15,2)"))
        & (F.col("l_quantity") < F.lit(max_quantity))
    )
    return l.agg(F.sum(F.col("l_extendedprice") * F.col("l_discount")).cast("decimal(38,4)").alias("revenue"))


DISCOUNT_REVENUE_FORECAST_SQL = """
SELECT CAST(sum(l_extendedprice * l_discount) AS DECIMAL(38,4)) AS revenue
FROM order_lines
WHERE l_shipdate >= DATE '1994-01-01' AND l_shipdate < DATE '1995-01-01'
  AND l_discount BETWEEN 0.05 AND 0.07 AND l_quantity < 24
"""


def returned_item_customers(
    spark: SparkSession, folder: str, start=D(1993, 10, 1), end=D(1994, 1, 1), k: int = 20
) -> DataFrame:
    """Customers who lost the most revenue to returned items in one quarter."""
    o = orders(spark, folder, 
        (F.col("o_orderdate") >= F.lit(start)) & (F.col("o_orderdate") < F.lit(end)) & F.col("o_custkey").isNotNull()
    )
    lost = (
        lines(spark, folder)
        .where(F.col("l_returnflag") == "R")
        .join(o.select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("o_custkey")
        .agg(sum_revenue("lost_revenue"))
    )
    cust = customer_nation(spark, folder)
    nat = F.broadcast(table(spark, folder, "nation").select(F.col("n_nationkey").cast("bigint").alias("nk"), "n_name"))
    joined = (
        lost.join(cust, F.col("o_custkey") == F.col("c_custkey"))
        .join(nat, F.col("c_nationkey") == F.col("nk"), "left")
        .select("c_custkey", "lost_revenue", "n_name")
    )
    ranked = _top_ranked(joined, k, F.desc_nulls_last("lost_revenue"), F.asc("c_custkey"))
    return ranked.select("rank", "c_custkey", "lost_revenue", "n_name")


RETURNED_ITEM_CUSTOMERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers
           WHERE o_orderdate >= DATE '1993-10-01' AND o_orderdate < DATE '1994-01-01' AND o_custkey IS NOT NULL),
lost AS (SELECT o_custkey, CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS lost_revenue
         FROM order_lines JOIN o ON l_orderkey = o_orderkey
         WHERE l_returnflag = 'R' GROUP BY o_custkey),
cn AS (SELECT c_custkey, max(c_nationkey) AS c_nationkey FROM cust_accounts GROUP BY c_custkey),
j AS (SELECT c_custkey, lost_revenue, n_name FROM lost JOIN cn ON o_custkey = c_custkey
      LEFT JOIN nation ON c_nationkey = n_nationkey)
SELECT CAST(row_number() OVER (ORDER BY lost_revenue DESC NULLS LAST, c_custkey) AS INTEGER) AS rank,
       c_custkey, lost_revenue, n_name
FROM j ORDER BY lost_revenue DESC NULLS LAST, c_custkey LIMIT 20
"""


def large_volume_orders(spark: SparkSession, folder: str, threshold=250) -> DataFrame:
    """Orders whose total line quantity exceeds a threshold."""
    qty = (
        lines(spark, folder)
        .groupBy("l_orderkey")
        .agg(F.sum("l_quantity").cast("decimal(25,2)").alias("sum_qty"))
        .where(F.col("sum_qty") > F.lit(threshold))
    )
    return orders(spark, folder).join(qty, F.col("o_orderkey") == F.col("l_orderkey")).select(
        "o_orderkey", "o_custkey", "o_orderdate", "o_totalprice", "sum_qty"
    )


LARGE_VOLUME_ORDERS_SQL = """
WITH q AS (SELECT l_orderkey, CAST(sum(l_quantity) AS DECIMAL(25,2)) AS sum_qty
           FROM order_lines GROUP BY l_orderkey HAVING sum(l_quantity) > 250),
o AS (SELECT DISTINCT * FROM order_headers)
SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice, sum_qty
FROM o JOIN q ON o_orderkey = l_orderkey
"""


def promotion_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of shipped revenue that comes from promotional part types."""
    per_part = (
        lines(spark, folder)
        .where(F.col("l_shipdate").isNotNull())
        .groupBy(first_of_month("l_shipdate").alias("ship_month"), "l_partkey")
        .agg(F.sum(revenue()).alias("rev"))
    )
    parts = table(spark, folder, "catalog_parts").select("p_partkey", F.col("p_type").startswith("PROMO").alias("promo"))
    joined = per_part.join(parts, F.col("l_partkey") == F.col("p_partkey"))
    agg = joined.groupBy("ship_month").agg(
        F.sum("rev").cast("decimal(38,4)").alias("total_revenue"),
        F.sum(F.when(F.col("promo"), F.col("rev"))).cast("decimal(38,4)").alias("promo_revenue"),
    )
    share = F.when(
        F.col("total_revenue") != 0,
        F.lit(100.0) * F.col("promo_revenue").cast("double") / F.col("total_revenue").cast("double"),
    )
    return agg.withColumn("promo_share_pct", share)


PROMOTION_REVENUE_SHARE_SQL = """
WITH j AS (SELECT date_trunc('month', l_shipdate)::DATE AS ship_month,
                  l_extendedprice * (1 - l_discount) AS rev, p_type LIKE 'PROMO%' AS promo
           FROM order_lines JOIN catalog_parts ON l_partkey = p_partkey
           WHERE l_shipdate IS NOT NULL),
a AS (SELECT ship_month, CAST(sum(rev) AS DECIMAL(38,4)) AS total_revenue,
             CAST(sum(CASE WHEN promo THEN rev END) AS DECIMAL(38,4)) AS promo_revenue
      FROM j GROUP BY ship_month)
SELECT ship_month, total_revenue, promo_revenue,
       CASE WHEN total_revenue <> 0 THEN 100.0 * CAST(promo_revenue AS DOUBLE) / CAST(total_revenue AS DOUBLE) END
         AS promo_share_pct
FROM a
"""


def small_quantity_revenue(
    spark: SparkSession, folder: str, brand: str = "Label#23", container: str = "MED BOX", factor: int = 5
) -> DataFrame:
    """Average yearly revenue from lines below a fifth of their part's mean quantity."""
    parts = table(spark, folder, "catalog_parts").where(
        (F.col("p_brand") == brand) & (F.col("p_container") == container)
    ).select("p_partkey")
    l = lines(spark, folder).select("l_partkey", "l_quantity", "l_extendedprice").join(
        bounded_broadcast(parts), F.col("l_partkey") == F.col("p_partkey"), "left_semi"
    )
    stats = l.groupBy("l_partkey").agg(F.sum("l_quantity").alias("sum_qty"), F.count(F.lit(1)).alias("n"))
    # l_quantity < 0.2 * mean  <=>  factor * l_quantity * n < sum, exact in decimals.
    qualifying = l.join(stats, "l_partkey").where(
        F.lit(factor) * F.col("l_quantity") * F.col("n") < F.col("sum_qty")
    )
    return qualifying.agg((F.sum("l_extendedprice").cast("double") / F.lit(7.0)).alias("avg_yearly"))


SMALL_QUANTITY_REVENUE_SQL = """
WITH p AS (SELECT p_partkey FROM catalog_parts WHERE p_brand = 'Label#23' AND p_container = 'MED BOX'),
l AS (SELECT l_partkey, l_quantity, l_extendedprice FROM order_lines WHERE l_partkey IN (SELECT p_partkey FROM p)),
s AS (SELECT l_partkey AS pk, sum(l_quantity) AS sum_qty, count(*) AS n FROM l GROUP BY l_partkey)
SELECT CAST(sum(l_extendedprice) AS DOUBLE) / 7.0 AS avg_yearly
FROM l JOIN s ON l_partkey = pk
WHERE 5 * l_quantity * n < sum_qty
"""


def monthly_revenue_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, orders and lines by the customer's market segment and tier."""
    per_order = lines(spark, folder).groupBy("l_orderkey").agg(
        F.sum(revenue()).alias("rev"), F.count(F.lit(1)).alias("n_lines")
    )
    o = orders(spark, folder, F.col("o_orderdate").isNotNull(), ["o_orderkey", "o_custkey", "o_orderdate"])
    seg = table(spark, folder, "cust_accounts").groupBy("c_custkey").agg(F.max("c_mktsegment").alias("c_mktsegment"))
    tiers = F.broadcast(table(spark, folder, "segment_tiers").select(F.col("c_mktsegment").alias("seg"), "priority_tier"))
    joined = (
        per_order.join(o, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(seg, F.col("o_custkey") == F.col("c_custkey"), "left")
        .join(tiers, F.col("c_mktsegment") == F.col("seg"), "left")
    )
    return joined.groupBy(first_of_month("o_orderdate").alias("order_month"), "c_mktsegment", "priority_tier").agg(
        F.sum("rev").cast("decimal(38,4)").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("n_lines").cast("bigint").alias("lines"),
    )


MONTHLY_REVENUE_BY_SEGMENT_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers WHERE o_orderdate IS NOT NULL),
seg AS (SELECT c_custkey, max(c_mktsegment) AS c_mktsegment FROM cust_accounts GROUP BY c_custkey)
SELECT date_trunc('month', o_orderdate)::DATE AS order_month, seg.c_mktsegment, t.priority_tier,
       CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS revenue,
       count(DISTINCT o_orderkey) AS orders, count(*) AS lines
FROM order_lines JOIN o ON l_orderkey = o_orderkey
LEFT JOIN seg ON o_custkey = seg.c_custkey
LEFT JOIN segment_tiers t ON seg.c_mktsegment = t.c_mktsegment
GROUP BY 1, 2, 3
"""


def holiday_weekend_sales(spark: SparkSession, folder: str, first_year=1992, last_year=1998) -> DataFrame:
    """Average daily order value on holidays, weekends and ordinary weekdays per year."""
    per_day = (
        orders(spark, folder, 
            F.col("o_totalprice").isNotNull()
            & (F.col("o_orderdate") >= F.lit(D(first_year, 1, 1)))
            & (F.col("o_orderdate") < F.lit(D(last_year + 1, 1, 1)))
        )
        .groupBy("o_orderdate")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("o_totalprice").alias("v"))
    )
    hol = bounded_broadcast(table(spark, folder, "holiday_calendar").select(F.col("full_date").alias("hd")).distinct())
    kinds = per_day.join(hol, F.col("o_orderdate") == F.col("hd"), "left").withColumn(
        "day_kind",
        F.when(F.col("hd").isNotNull(), "holiday")
        .when(F.weekday("o_orderdate") >= 5, "weekend")
        .otherwise("weekday"),
    )
    agg = kinds.groupBy(F.year("o_orderdate").alias("order_year"), "day_kind").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("n").cast("bigint").alias("orders"),
        F.sum("v").cast("decimal(25,2)").alias("total_value"),
    )
    return agg.withColumn("avg_value_per_day", F.col("total_value").cast("double") / F.col("days"))


HOLIDAY_WEEKEND_SALES_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers
           WHERE o_totalprice IS NOT NULL AND o_orderdate >= DATE '1992-01-01' AND o_orderdate < DATE '1999-01-01'),
d AS (SELECT o_orderdate, count(*) AS n, sum(o_totalprice) AS v FROM o GROUP BY o_orderdate),
h AS (SELECT DISTINCT full_date FROM holiday_calendar),
k AS (SELECT d.*, CASE WHEN h.full_date IS NOT NULL THEN 'holiday'
                       WHEN isodow(o_orderdate) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_kind
      FROM d LEFT JOIN h ON o_orderdate = h.full_date)
SELECT CAST(year(o_orderdate) AS INTEGER) AS order_year, day_kind, count(*) AS days,
       CAST(sum(n) AS BIGINT) AS orders, CAST(sum(v) AS DECIMAL(25,2)) AS total_value,
       CAST(CAST(sum(v) AS DECIMAL(25,2)) AS DOUBLE) / count(*) AS avg_value_per_day
FROM k GROUP BY 1, 2
"""


def region_nation_year_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Order value rolled up region > nation > year with subtotals and a grand total."""
    per_cust_year = (
        orders(spark, folder, F.col("o_totalprice").isNotNull() & F.col("o_orderdate").isNotNull())
        .groupBy("o_custkey", F.year("o_orderdate").alias("order_year"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("o_totalprice").alias("v"))
    )
    geo = F.broadcast(
        table(spark, folder, "nation")
        .join(table(spark, folder, "region"), F.col("n_regionkey") == F.col("r_regionkey"), "left")
        .select(F.col("n_nationkey").cast("bigint").alias("nk"), "n_name", "r_name")
    )
    joined = per_cust_year.join(customer_nation(spark, folder), F.col("o_custkey") == F.col("c_custkey"), "left").join(
        geo, F.col("c_nationkey") == F.col("nk"), "left"
    )
    # Subtotals multiply rows, so they start from one row for each full key.
    summed = joined.groupBy("r_name", "n_name", "order_year").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    rolled = summed.rollup("r_name", "n_name", "order_year").agg(
        F.grouping_id().alias("gid"),
        F.sum("n").cast("bigint").alias("orders"),
        F.sum("v").cast("decimal(25,2)").alias("total_value"),
    )
    level = (F.lit(3) - F.bit_count(F.col("gid"))).cast("int")
    return rolled.select("r_name", "n_name", "order_year", level.alias("level"), "orders", "total_value")


REGION_NATION_YEAR_ROLLUP_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers WHERE o_totalprice IS NOT NULL AND o_orderdate IS NOT NULL),
cn AS (SELECT c_custkey, max(c_nationkey) AS c_nationkey FROM cust_accounts GROUP BY c_custkey),
j AS (SELECT r_name, n_name, CAST(year(o_orderdate) AS INTEGER) AS order_year, o_totalprice
      FROM o LEFT JOIN cn ON o_custkey = c_custkey
      LEFT JOIN nation ON c_nationkey = n_nationkey
      LEFT JOIN region ON n_regionkey = r_regionkey)
SELECT r_name, n_name, order_year,
       CAST(3 - (grouping(r_name) + grouping(n_name) + grouping(order_year)) AS INTEGER) AS level,
       count(*) AS orders, CAST(sum(o_totalprice) AS DECIMAL(25,2)) AS total_value
FROM j GROUP BY ROLLUP (r_name, n_name, order_year)
"""


def shipmode_priority_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and quantities over every subset of ship mode, priority and ship year."""
    per_order = (
        lines(spark, folder)
        .where(F.col("l_shipdate").isNotNull())
        .groupBy("l_orderkey", "l_shipmode", F.year("l_shipdate").alias("ship_year"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("l_quantity").alias("q"))
    )
    o = orders(spark, folder, columns=["o_orderkey", "o_orderpriority"])
    joined = per_order.join(o, F.col("l_orderkey") == F.col("o_orderkey"))
    # Subtotals multiply rows, so they start from one row for each full key.
    summed = joined.groupBy("l_shipmode", "o_orderpriority", "ship_year").agg(F.sum("n").alias("n"), F.sum("q").alias("q"))
    cube = summed.cube("l_shipmode", "o_orderpriority", "ship_year").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("n").cast("bigint").alias("lines"),
        F.sum("q").cast("decimal(25,2)").alias("total_qty"),
    )
    return cube.select("l_shipmode", "o_orderpriority", "ship_year", "grouping_id", "lines", "total_qty")


SHIPMODE_PRIORITY_CUBE_SQL = """
WITH o AS (SELECT DISTINCT o_orderkey, o_orderpriority FROM order_headers),
j AS (SELECT l_shipmode, o_orderpriority, CAST(year(l_shipdate) AS INTEGER) AS ship_year, l_quantity
      FROM order_lines JOIN o ON l_orderkey = o_orderkey WHERE l_shipdate IS NOT NULL)
SELECT l_shipmode, o_orderpriority, ship_year,
       CAST(grouping(l_shipmode) * 4 + grouping(o_orderpriority) * 2 + grouping(ship_year) AS INTEGER) AS grouping_id,
       count(*) AS lines, CAST(sum(l_quantity) AS DECIMAL(25,2)) AS total_qty
FROM j GROUP BY CUBE (l_shipmode, o_orderpriority, ship_year)
"""


def daily_revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Daily order value with a year-to-date running total and a 7-day moving sum.

    The moving sum spreads each day's total onto the 7 days it counts for and
    sums per day, so it needs no window over the whole history; the running
    total is a window within one year (at most 366 rows per group).
    """
    per_day = (
        orders(spark, folder, F.col("o_orderdate").isNotNull() & F.col("o_totalprice").isNotNull())
        .groupBy(F.col("o_orderdate").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").cast("decimal(25,2)").alias("day_total"))
    )
    spread = per_day.select(
        F.explode(F.sequence(F.col("order_date"), F.date_add("order_date", 6))).alias("d"), "day_total"
    ).groupBy("d").agg(F.sum("day_total").cast("decimal(35,2)").alias("week_total"))
    ytd_w = Window.partitionBy(F.year("order_date")).orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    with_ytd = per_day.withColumn("ytd_total", F.sum("day_total").over(ytd_w).cast("decimal(35,2)"))
    return with_ytd.join(spread, F.col("order_date") == F.col("d")).select(
        "order_date", "orders", "day_total", "ytd_total", "week_total"
    )


DAILY_REVENUE_RUNNING_TOTAL_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers WHERE o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL),
d AS (SELECT o_orderdate AS order_date, count(*) AS orders, CAST(sum(o_totalprice) AS DECIMAL(25,2)) AS day_total
      FROM o GROUP BY o_orderdate)
SELECT order_date, orders, day_total,
       CAST(sum(day_total) OVER (PARTITION BY year(order_date) ORDER BY order_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(35,2)) AS ytd_total,
       CAST(sum(day_total) OVER (ORDER BY order_date
                                 RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(35,2)) AS week_total
FROM d
"""


def order_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per year by their number of distinct line numbers (0 when none)."""
    counts = lines(spark, folder).groupBy("l_orderkey").agg(F.count_distinct("l_linenumber").alias("lc"))
    o = orders(spark, folder, F.col("o_orderdate").isNotNull()).select("o_orderkey", "o_orderdate")
    joined = o.join(counts, F.col("o_orderkey") == F.col("l_orderkey"), "left")
    return joined.groupBy(
        F.year("o_orderdate").alias("order_year"), F.coalesce("lc", F.lit(0)).cast("bigint").alias("line_count")
    ).agg(F.count(F.lit(1)).alias("orders"))


ORDER_SIZE_DISTRIBUTION_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers WHERE o_orderdate IS NOT NULL),
c AS (SELECT l_orderkey, count(DISTINCT l_linenumber) AS lc FROM order_lines GROUP BY l_orderkey)
SELECT CAST(year(o_orderdate) AS INTEGER) AS order_year, CAST(coalesce(lc, 0) AS BIGINT) AS line_count, count(*) AS orders
FROM o LEFT JOIN c ON o_orderkey = l_orderkey
GROUP BY 1, 2
"""


def shipping_delay_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Transit time, lateness and late share per ship mode and ship year."""
    l = lines(spark, folder).where(F.col("l_shipdate").isNotNull() & F.col("l_receiptdate").isNotNull())
    late = F.col("l_receiptdate") > F.col("l_commitdate")
    agg = l.groupBy("l_shipmode", F.year("l_shipdate").alias("ship_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum(F.datediff("l_receiptdate", "l_shipdate")).cast("double") / F.count(F.lit(1))).alias("avg_transit_days"),
        F.count_if(late).alias("late_lines"),
        F.max(F.when(late, F.datediff("l_receiptdate", "l_commitdate"))).cast("int").alias("max_days_late"),
    )
    return agg.select(
        "l_shipmode", "ship_year", "lines", "avg_transit_days", "late_lines",
        (F.col("late_lines") / F.col("lines")).alias("late_share"), "max_days_late",
    )


SHIPPING_DELAY_BY_MODE_SQL = """
SELECT l_shipmode, CAST(year(l_shipdate) AS INTEGER) AS ship_year, count(*) AS lines,
       CAST(sum(l_receiptdate - l_shipdate) AS DOUBLE) / count(*) AS avg_transit_days,
       count(*) FILTER (WHERE l_receiptdate > l_commitdate) AS late_lines,
       (count(*) FILTER (WHERE l_receiptdate > l_commitdate)) / count(*) AS late_share,
       CAST(max(CASE WHEN l_receiptdate > l_commitdate THEN l_receiptdate - l_commitdate END) AS INTEGER) AS max_days_late
FROM order_lines
WHERE l_shipdate IS NOT NULL AND l_receiptdate IS NOT NULL
GROUP BY 1, 2
"""
