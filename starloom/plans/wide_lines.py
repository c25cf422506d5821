"""The wide order-line mart: each line with its order, customer, part, supplier, nations and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import Check, check_primary_key
from ..session import fresh_namespace
from ..sources.tables import read_table
from .pipeline import Pipeline, Source, run_incremental

WIDE_LINE_COLUMNS = [
    "l_orderkey", "l_linenumber", "o_orderdate", "o_orderpriority", "o_custkey", "c_mktsegment", "customer_nation",
    "customer_region", "l_partkey", "p_brand", "p_type", "l_suppkey", "supplier_nation", "l_shipdate", "l_quantity",
    "discounted_price", "charged_price",
]

# Lines are shuffled as narrow as possible: customers join the far fewer orders first, and names and prices are
# added once the lines are arranged by month.  Orders come last, so that the lines of an order, whose order columns are
# equal, follow each other on their way to the month and compress well.
WIDE_LINES_TRANSFORM = """
SELECT l_orderkey, l_linenumber, o_orderdate, o_orderpriority, o_custkey, c_mktsegment,
       cn.n_name AS customer_nation, r_name AS customer_region, l_partkey, p_brand, p_type, l_suppkey,
       sn.n_name AS supplier_nation, l_shipdate, l_quantity,
       CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(32,4)) AS discounted_price,
       CAST(l_extendedprice * (1 - l_discount) * (1 + l_tax) AS DECIMAL(38,6)) AS charged_price,
       order_month
FROM (
  SELECT /*+ REBALANCE(order_month) */ *, trunc(o_orderdate, 'MM') AS order_month
  FROM {lines}
  LEFT JOIN {parts} ON l_partkey = p_partkey
  LEFT JOIN {suppliers} ON l_suppkey = s_suppkey
  JOIN (SELECT * FROM {orders} LEFT JOIN {customers} ON o_custkey = c_custkey) ON l_orderkey = o_orderkey
)
LEFT JOIN {nations} cn ON c_nationkey = cn.n_nationkey
LEFT JOIN {regions} ON cn.n_regionkey = r_regionkey
LEFT JOIN {nations} sn ON s_nationkey = sn.n_nationkey
"""


def agreed_customers(accounts: DataFrame) -> DataFrame:
    """One row per customer key; a column on which the key's rows differ becomes null."""
    def agreed(c: str):
        same = (F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c))
        return F.when(same, F.max(c)).alias(c)

    return accounts.groupBy("c_custkey").agg(agreed("c_mktsegment"), agreed("c_nationkey"))


def wide_lines_pipeline(spark: SparkSession, folder: str, target: str) -> Pipeline:
    """Load by order month.  Parts or suppliers with a repeated key would multiply lines and fail the checks."""
    def whole(name, *columns):
        return lambda s: read_table(s, folder, name, columns or None)

    parts = whole("catalog_parts", "p_partkey", "p_brand", "p_type")
    suppliers = whole("supply_firms", "s_suppkey", "s_nationkey")
    orders = whole("order_headers", "o_orderkey", "o_orderdate", "o_orderpriority", "o_custkey")
    return Pipeline(
        target,
        [
            Source("lines", whole("order_lines")),
            # Repeated order rows are equal, so removing them lets the date filter through to the scan.
            Source("orders", lambda s: orders(s).distinct(), window_col="o_orderdate"),
            Source("customers", lambda s: agreed_customers(read_table(s, folder, "cust_accounts"))),
            Source("parts", parts),
            Source("suppliers", suppliers),
            Source("nations", whole("nation", "n_nationkey", "n_name", "n_regionkey")),
            Source("regions", whole("region", "r_regionkey", "r_name")),
        ],
        WIDE_LINES_TRANSFORM,
        checks=[
            Check("part_keys_unique", offending=lambda _: check_primary_key(parts(spark), ["p_partkey"])),
            Check("supplier_keys_unique", offending=lambda _: check_primary_key(suppliers(spark), ["s_suppkey"])),
        ],
        partition_by=["order_month"],
        arranged=True,
    )


def wide_order_line_mart(
    spark: SparkSession, folder: str, start="1992-01-01", end="1999-01-01", namespace: str | None = None
) -> DataFrame:
    """Load the lines of orders dated in ``[start, end)`` into the wide mart and return the mart."""
    target = f"{namespace or fresh_namespace(spark, 'marts')}.wide_order_lines"
    run_incremental(spark, wide_lines_pipeline(spark, folder, target), start, end)
    return spark.table(target).select(*WIDE_LINE_COLUMNS)


WIDE_ORDER_LINE_MART_SQL = """
WITH o AS (SELECT DISTINCT o_orderkey, o_orderdate, o_orderpriority, o_custkey FROM order_headers
           WHERE o_orderdate >= DATE '1992-01-01' AND o_orderdate < DATE '1999-01-01'),
c AS (SELECT c_custkey,
             CASE WHEN count(*) = count(c_mktsegment) AND count(DISTINCT c_mktsegment) = 1
                  THEN min(c_mktsegment) END AS c_mktsegment,
             CASE WHEN count(*) = count(c_nationkey) AND count(DISTINCT c_nationkey) = 1
                  THEN min(c_nationkey) END AS c_nationkey
      FROM cust_accounts GROUP BY c_custkey)
SELECT l_orderkey, l_linenumber, o_orderdate, o_orderpriority, o_custkey, c_mktsegment,
       cn.n_name AS customer_nation, r_name AS customer_region, l_partkey, p_brand, p_type, l_suppkey,
       sn.n_name AS supplier_nation, l_shipdate, l_quantity,
       CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(32,4)) AS discounted_price,
       CAST(l_extendedprice * (1 - l_discount) * (1 + l_tax) AS DECIMAL(38,6)) AS charged_price
FROM order_lines JOIN o ON l_orderkey = o_orderkey
LEFT JOIN c ON o_custkey = c_custkey
LEFT JOIN nation cn ON c_nationkey = cn.n_nationkey LEFT JOIN region ON cn.n_regionkey = r_regionkey
LEFT JOIN catalog_parts ON l_partkey = p_partkey
LEFT JOIN supply_firms ON l_suppkey = s_suppkey LEFT JOIN nation sn ON s_nationkey = sn.n_nationkey
"""
