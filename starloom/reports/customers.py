"""Customer behaviour reports: cohorts, rankings, lifetime value and order gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import scalable_rank
from .common import first_of_month, lines, orders, table

D = dt.date


def customer_cohort_retention(spark: SparkSession, folder: str, first=D(1992, 1, 1), last=D(1998, 12, 31)) -> DataFrame:
    """Customers grouped by the quarter of their first order, and how many order in each later quarter."""
    active = (
        orders(spark, folder, F.col("o_custkey").isNotNull() & F.col("o_orderdate").between(F.lit(first), F.lit(last)))
        .select("o_custkey", F.trunc("o_orderdate", "quarter").alias("q"))
        .distinct()
    )
    cohorts = active.groupBy("o_custkey").agg(F.min("q").alias("cohort_quarter"))
    sizes = cohorts.groupBy("cohort_quarter").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = (F.months_between("q", "cohort_quarter") / 3).cast("int")
    per = (
        active.join(cohorts, "o_custkey")
        .groupBy("cohort_quarter", offset.alias("quarter_offset"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return per.join(F.broadcast(sizes), "cohort_quarter").select(
        "cohort_quarter", "quarter_offset", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT o_custkey, date_trunc('quarter', o_orderdate)::DATE AS q FROM order_headers
           WHERE o_custkey IS NOT NULL AND o_orderdate BETWEEN DATE '1992-01-01' AND DATE '1998-12-31'),
c AS (SELECT o_custkey AS ck, min(q) AS cohort_quarter FROM a GROUP BY 1),
s AS (SELECT cohort_quarter AS cq, count(*) AS cohort_size FROM c GROUP BY 1),
p AS (SELECT cohort_quarter,
             CAST((year(q) - year(cohort_quarter)) * 4 + quarter(q) - quarter(cohort_quarter) AS INTEGER) AS quarter_offset,
             count(*) AS active_customers
      FROM a JOIN c ON o_custkey = ck GROUP BY 1, 2)
SELECT cohort_quarter, quarter_offset, active_customers, cohort_size, active_customers / cohort_size AS retention
FROM p JOIN s ON cohort_quarter = cq
"""


def clerk_monthly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Clerks ranked each month by the value of the orders they handled (dense ranks)."""
    per = (
        orders(spark, folder, F.col("o_orderdate").isNotNull() & F.col("o_totalprice").isNotNull())
        .groupBy(first_of_month("o_orderdate").alias("order_month"), "o_clerk")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").cast("decimal(25,2)").alias("total_value"))
    )
    return scalable_rank(per, ["order_month"], "total_value", "value_rank", dense=True).select(
        "order_month", "o_clerk", "orders", "total_value", "value_rank"
    )


CLERK_MONTHLY_RANKING_SQL = """
WITH per AS (SELECT date_trunc('month', o_orderdate)::DATE AS order_month, o_clerk, count(*) AS orders,
                    CAST(sum(o_totalprice) AS DECIMAL(25,2)) AS total_value
             FROM (SELECT DISTINCT * FROM order_headers) o
             WHERE o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(dense_rank() OVER (PARTITION BY order_month ORDER BY total_value DESC) AS INTEGER) AS value_rank
FROM per
"""


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime orders, value, dates, distinct parts and return share per customer."""
    custs = table(spark, folder, "cust_accounts").select("c_custkey").distinct()
    o = orders(spark, folder).select("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate")
    per_order = o.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("o_totalprice").cast("decimal(25,2)").alias("total_value"),
        F.min("o_orderdate").alias("first_order"),
        F.max("o_orderdate").alias("last_order"),
    )
    per_line = (
        lines(spark, folder)
        .select("l_orderkey", "l_partkey", "l_returnflag")
        .join(o.select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy(F.col("o_custkey").alias("lk"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("l_partkey").alias("distinct_parts"),
            F.count_if(F.col("l_returnflag") == "R").alias("returned_lines"),
        )
    )
    out = custs.join(per_order, F.col("c_custkey") == F.col("o_custkey"), "left").join(
        per_line, F.col("c_custkey") == F.col("lk"), "left"
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "c_custkey",
        F.coalesce("orders", zero).alias("orders"),
        "total_value", "first_order", "last_order",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("distinct_parts", zero).alias("distinct_parts"),
        F.coalesce("returned_lines", zero).alias("returned_lines"),
        F.when(F.col("lines") > 0, F.col("returned_lines") / F.col("lines")).alias("return_share"),
    )


CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT c_custkey FROM cust_accounts),
o AS (SELECT DISTINCT * FROM order_headers),
po AS (SELECT o_custkey, count(*) AS orders, CAST(sum(o_totalprice) AS DECIMAL(25,2)) AS total_value,
              min(o_orderdate) AS first_order, max(o_orderdate) AS last_order FROM o GROUP BY 1),
pl AS (SELECT o_custkey AS lk, count(*) AS lines, count(DISTINCT l_partkey) AS distinct_parts,
              count(*) FILTER (WHERE l_returnflag = 'R') AS returned_lines
       FROM order_lines JOIN o ON l_orderkey = o_orderkey GROUP BY 1)
SELECT c_custkey, coalesce(orders, 0) AS orders, total_value, first_order, last_order,
       coalesce(lines, 0) AS lines, coalesce(distinct_parts, 0) AS distinct_parts,
       coalesce(returned_lines, 0) AS returned_lines,
       CASE WHEN lines > 0 THEN returned_lines / lines END AS return_share
FROM c LEFT JOIN po ON c_custkey = o_custkey LEFT JOIN pl ON c_custkey = lk
"""


def customer_order_count_distribution(spark: SparkSession, folder: str, pattern: str = "%special%requests%") -> DataFrame:
    """How many customers placed each number of orders, ignoring special-request orders."""
    custs = table(spark, folder, "cust_accounts").select("c_custkey").distinct()
    o = orders(spark, folder, ~F.coalesce(F.col("o_comment").like(pattern), F.lit(False)))
    counts = o.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n"))
    per = custs.join(counts, F.col("c_custkey") == F.col("o_custkey"), "left").select(
        F.coalesce("n", F.lit(0)).cast("bigint").alias("order_count")
    )
    return per.groupBy("order_count").agg(F.count(F.lit(1)).alias("customers"))


CUSTOMER_ORDER_COUNT_DISTRIBUTION_SQL = """
WITH c AS (SELECT DISTINCT c_custkey FROM cust_accounts),
o AS (SELECT DISTINCT * FROM order_headers WHERE NOT coalesce(o_comment LIKE '%special%requests%', false)),
n AS (SELECT o_custkey, count(*) AS n FROM o GROUP BY 1)
SELECT CAST(coalesce(n, 0) AS BIGINT) AS order_count, count(*) AS customers
FROM c LEFT JOIN n ON c_custkey = o_custkey GROUP BY 1
"""


def dormant_customer_opportunity(
    spark: SparkSession, folder: str, codes: tuple[str, ...] = ("13", "31", "23", "29", "30", "18", "17")
) -> DataFrame:
    """Customers with above-average positive balances who never ordered, by phone country code."""
    c = (
        table(spark, folder, "cust_accounts")
        .distinct()
        .where(F.col("c_phone").isNotNull())
        .withColumn("cntrycode", F.substring("c_phone", 1, 2))
        .where(F.col("cntrycode").isin(*codes))
    )
    # The threshold is one aggregate row: fetch it, then compare exactly as
    # c_acctbal * n > sum instead of against a rounded mean.
    thr = c.where(F.col("c_acctbal") > 0).agg(F.sum("c_acctbal").alias("s"), F.count(F.lit(1)).alias("n")).first()
    buyers = table(spark, folder, "order_headers").where(F.col("o_custkey").isNotNull()).select("o_custkey").distinct()
    if thr.n == 0:
        above = F.lit(False)
    else:
        above = F.col("c_acctbal") * F.lit(thr.n) > F.lit(thr.s)
    kept = c.where(above).join(buyers, F.col("c_custkey") == F.col("o_custkey"), "left_anti")
    return kept.groupBy("cntrycode").agg(
        F.count(F.lit(1)).alias("num_cust"), F.sum("c_acctbal").cast("decimal(25,2)").alias("total_acctbal")
    )


DORMANT_CUSTOMER_OPPORTUNITY_SQL = """
WITH c AS (SELECT *, substring(c_phone, 1, 2) AS cntrycode FROM (SELECT DISTINCT * FROM cust_accounts) d
           WHERE c_phone IS NOT NULL AND substring(c_phone, 1, 2) IN ('13','31','23','29','30','18','17')),
t AS (SELECT sum(c_acctbal) AS s, count(*) AS n FROM c WHERE c_acctbal > 0)
SELECT cntrycode, count(*) AS num_cust, CAST(sum(c_acctbal) AS DECIMAL(25,2)) AS total_acctbal
FROM c, t
WHERE c_acctbal * n > s AND NOT EXISTS (SELECT 1 FROM order_headers WHERE o_custkey = c_custkey)
GROUP BY cntrycode
"""


def top_customers_per_year(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The customers with the highest order value in each year, ties broken by customer key."""
    per = (
        orders(spark, folder, F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull() & F.col("o_totalprice").isNotNull())
        .groupBy(F.year("o_orderdate").alias("order_year"), "o_custkey")
        .agg(F.sum("o_totalprice").cast("decimal(25,2)").alias("spend"), F.count(F.lit(1)).alias("orders"))
    )
    # A filter on row_number lets Catalyst keep only k rows per year in every
    # partition before the shuffle (window group limit).
    w = Window.partitionBy("order_year").orderBy(F.desc("spend"), F.asc("o_custkey"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "order_year", "rank", "o_custkey", "spend", "orders"
    )


TOP_CUSTOMERS_PER_YEAR_SQL = """
WITH per AS (SELECT CAST(year(o_orderdate) AS INTEGER) AS order_year, o_custkey,
                    CAST(sum(o_totalprice) AS DECIMAL(25,2)) AS spend, count(*) AS orders
             FROM (SELECT DISTINCT * FROM order_headers) o
             WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY order_year ORDER BY spend DESC, o_custkey) AS INTEGER) AS rank FROM per)
SELECT order_year, rank, o_custkey, spend, orders FROM r WHERE rank <= 10
"""


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days between consecutive orders per customer: count, mean, longest, latest order.

    Orders are first reduced to distinct (customer, day) pairs, so the window
    that finds consecutive days holds at most one row per calendar day for any
    customer, however many orders a busy customer places.  The mean gap is the
    span divided by the gap count (the gaps telescope), so it needs no window.
    """
    o = orders(spark, folder, F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
    days = o.groupBy("o_custkey", "o_orderdate").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("o_custkey").orderBy("o_orderdate")
    gaps = days.withColumn("gap", F.datediff("o_orderdate", F.lag("o_orderdate").over(w)))
    per = gaps.groupBy("o_custkey").agg(
        F.sum("n").cast("bigint").alias("orders"),
        F.min("o_orderdate").alias("first_order"),
        F.max("o_orderdate").alias("last_order"),
        F.max("gap").alias("__max_between_days"),
    )
    gaps_n = F.col("orders") - 1
    return per.select(
        "o_custkey", "orders", "first_order", "last_order",
        gaps_n.alias("gaps"),
        F.when(gaps_n > 0, F.datediff("last_order", "first_order") / gaps_n).alias("avg_gap_days"),
        F.when(gaps_n > 0, F.coalesce("__max_between_days", F.lit(0))).cast("int").alias("max_gap_days"),
    )


CUSTOMER_ORDER_GAPS_SQL = """
WITH o AS (SELECT o_custkey, o_orderdate FROM (SELECT DISTINCT * FROM order_headers) d
           WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
g AS (SELECT o_custkey, o_orderdate,
             o_orderdate - lag(o_orderdate) OVER (PARTITION BY o_custkey ORDER BY o_orderdate) AS gap FROM o)
SELECT o_custkey, count(*) AS orders, min(o_orderdate) AS first_order, max(o_orderdate) AS last_order,
       count(*) - 1 AS gaps, CAST(avg(gap) AS DOUBLE) AS avg_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY o_custkey
"""
