"""Supplier and part reports.

Line items are first aggregated per supplier (or part) and period, which
collapses the hot supplier in map-side partial aggregation; supplier, part and
nation attributes are joined onto those aggregates.  Rankings over groups that
grow with the data use ``scalable_rank`` instead of one window task per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.prices import discounted_price
from ..operators.joins import bounded_broadcast
from ..operators.ranking import scalable_rank
from ..operators.versions import version_history
from .common import lines, orders, revenue, table

D = dt.date


def _nation_names(spark: SparkSession, folder: str) -> DataFrame:
    return F.broadcast(
        table(spark, folder, "nation").select(F.col("n_nationkey").cast("bigint").alias("__nk"), "n_name")
    )


def minimum_cost_supplier(
    spark: SparkSession, folder: str, size: int = 15, material: str = "BRASS", region: str = "EUROPE"
) -> DataFrame:
    """Suppliers of a region offering parts of a size and material at the lowest cost."""
    parts = table(spark, folder, "catalog_parts").where(
        (F.col("p_size") == size) & F.col("p_type").endswith(material)
    ).select("p_partkey", "p_mfgr")
    nations = (
        table(spark, folder, "nation")
        .join(table(spark, folder, "region").where(F.col("r_name") == region), F.col("n_regionkey") == F.col("r_regionkey"))
        .select(F.col("n_nationkey").cast("bigint").alias("__nk"), "n_name")
    )
    sup = table(spark, folder, "supply_firms").join(F.broadcast(nations), F.col("s_nationkey") == F.col("__nk"))
    offers = (
        table(spark, folder, "part_offers")
        .where(F.col("ps_supplycost").isNotNull())
        .join(parts, F.col("ps_partkey") == F.col("p_partkey"))
        .join(sup, F.col("ps_suppkey") == F.col("s_suppkey"))
    )
    # A part has a handful of offers, so the per-part window stays small.
    at_min = offers.withColumn("__min", F.min("ps_supplycost").over(Window.partitionBy("ps_partkey"))).where(
        F.col("ps_supplycost") == F.col("__min")
    )
    return at_min.select(
        "s_acctbal", "s_name", "n_name", "p_partkey", "p_mfgr", "s_address", "s_phone", "s_comment"
    ).distinct()


MINIMUM_COST_SUPPLIER_SQL = """
WITH p AS (SELECT p_partkey, p_mfgr FROM catalog_parts WHERE p_size = 15 AND p_type LIKE '%BRASS'),
s AS (SELECT s.*, n_name FROM supply_firms s JOIN nation ON s_nationkey = n_nationkey
      JOIN region ON n_regionkey = r_regionkey WHERE r_name = 'EUROPE'),
o AS (SELECT * FROM part_offers JOIN p ON ps_partkey = p_partkey JOIN s ON ps_suppkey = s_suppkey
      WHERE ps_supplycost IS NOT NULL),
m AS (SELECT ps_partkey AS pk, min(ps_supplycost) AS mc FROM o GROUP BY ps_partkey)
SELECT DISTINCT s_acctbal, s_name, n_name, p_partkey, p_mfgr, s_address, s_phone, s_comment
FROM o JOIN m ON ps_partkey = pk WHERE ps_supplycost = mc
"""


def top_supplier_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """The supplier(s) with the highest shipped revenue in each calendar quarter."""
    per = (
        lines(spark, folder)
        .where(F.col("l_shipdate").isNotNull())
        .groupBy(F.trunc("l_shipdate", "quarter").alias("quarter_start"), F.col("l_suppkey").alias("s_suppkey"))
        .agg(F.sum(revenue()).cast("decimal(38,4)").alias("revenue"))
    )
    best = per.groupBy("quarter_start").agg(F.max("revenue").alias("__max"))
    top = per.join(best, "quarter_start").where(F.col("revenue") == F.col("__max"))
    names = table(spark, folder, "supply_firms").select("s_suppkey", "s_name")
    return top.join(names, "s_suppkey", "left").select("quarter_start", "s_suppkey", "s_name", "revenue")


TOP_SUPPLIER_PER_QUARTER_SQL = """
WITH per AS (SELECT date_trunc('quarter', l_shipdate)::DATE AS quarter_start, l_suppkey AS s_suppkey,
                    CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS revenue
             FROM order_lines WHERE l_shipdate IS NOT NULL GROUP BY 1, 2),
best AS (SELECT quarter_start AS q, max(revenue) AS mx FROM per GROUP BY 1)
SELECT quarter_start, per.s_suppkey, s_name, revenue
FROM per JOIN best ON quarter_start = q AND revenue = mx
LEFT JOIN supply_firms f ON per.s_suppkey = f.s_suppkey
"""


def supplier_late_delivery_rank(spark: SparkSession, folder: str, min_lines: int = 50) -> DataFrame:
    """Suppliers with enough received lines, ranked by their share of late receipts."""
    per = (
        lines(spark, folder)
        .where(F.col("l_receiptdate").isNotNull())
        .groupBy(F.col("l_suppkey").alias("s_suppkey"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("l_receiptdate") > F.col("l_commitdate")).alias("late_lines"),
        )
        .where(F.col("lines") >= min_lines)
        .withColumn("late_share", F.col("late_lines") / F.col("lines"))
    )
    ranked = scalable_rank(per, [], "late_share", "rank")
    names = table(spark, folder, "supply_firms").select("s_suppkey", "s_name")
    return ranked.join(names, "s_suppkey", "left").select("s_suppkey", "s_name", "lines", "late_lines", "late_share", "rank")


SUPPLIER_LATE_DELIVERY_RANK_SQL = """
WITH per AS (SELECT l_suppkey AS s_suppkey, count(*) AS lines,
                    count(*) FILTER (WHERE l_receiptdate > l_commitdate) AS late_lines
             FROM order_lines WHERE l_receiptdate IS NOT NULL GROUP BY 1 HAVING count(*) >= 50)
SELECT per.s_suppkey, s_name, lines, late_lines, late_lines / lines AS late_share,
       CAST(rank() OVER (ORDER BY late_lines / lines DESC) AS INTEGER) AS rank
FROM per LEFT JOIN supply_firms f ON per.s_suppkey = f.s_suppkey
"""


def part_offer_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Per part: supplier count, stock, cheapest and mean cost and stock value."""
    offers = table(spark, folder, "part_offers").distinct()
    both = F.col("ps_availqty").isNotNull() & F.col("ps_supplycost").isNotNull()
    agg = offers.groupBy("ps_partkey").agg(
        F.count_distinct("ps_suppkey").alias("suppliers"),
        F.sum("ps_availqty").cast("bigint").alias("total_availqty"),
        F.min("ps_supplycost").alias("min_supplycost"),
        (F.sum("ps_supplycost").cast("double") / F.count("ps_supplycost")).alias("avg_supplycost"),
        F.sum(F.when(both, F.col("ps_availqty") * F.col("ps_supplycost"))).cast("decimal(38,2)").alias("stock_value"),
    )
    names = table(spark, folder, "catalog_parts").select(F.col("p_partkey"), "p_name")
    return agg.join(names, F.col("ps_partkey") == F.col("p_partkey"), "left").select(
        "ps_partkey", "p_name", "suppliers", "total_availqty", "min_supplycost", "avg_supplycost", "stock_value"
    )


PART_OFFER_AVAILABILITY_SQL = """
WITH o AS (SELECT DISTINCT * FROM part_offers),
a AS (SELECT ps_partkey, count(DISTINCT ps_suppkey) AS suppliers, CAST(sum(ps_availqty) AS BIGINT) AS total_availqty,
             min(ps_supplycost) AS min_supplycost,
             CAST(sum(ps_supplycost) AS DOUBLE) / count(ps_supplycost) AS avg_supplycost,
             CAST(sum(CASE WHEN ps_availqty IS NOT NULL AND ps_supplycost IS NOT NULL
                           THEN ps_availqty * ps_supplycost END) AS DECIMAL(38,2)) AS stock_value
      FROM o GROUP BY ps_partkey)
SELECT ps_partkey, p_name, suppliers, total_availqty, min_supplycost, avg_supplycost, stock_value
FROM a LEFT JOIN catalog_parts ON ps_partkey = p_partkey
"""


def product_profit_by_nation_year(spark: SparkSession, folder: str, word: str = "jade") -> DataFrame:
    """Profit on parts whose name holds a colour word, by supplier nation and order year."""
    parts = table(spark, folder, "catalog_parts").where(F.col("p_name").contains(word)).select("p_partkey")
    l = lines(spark, folder).join(bounded_broadcast(parts), F.col("l_partkey") == F.col("p_partkey"), "left_semi")
    cost = (
        table(spark, folder, "part_offers")
        .join(bounded_broadcast(parts), F.col("ps_partkey") == F.col("p_partkey"), "left_semi")
        .groupBy("ps_partkey", "ps_suppkey")
        .agg(F.min("ps_supplycost").alias("cost"))
        .where(F.col("cost").isNotNull())
    )
    amount = revenue() - F.col("cost") * F.col("l_quantity")
    per = (
        l.join(cost, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")))
        .join(orders(spark, folder).select("o_orderkey", "o_orderdate"), F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("l_suppkey", F.year("o_orderdate").alias("order_year"))
        .agg(F.sum(amount).alias("amount"))
    )
    sup = table(spark, folder, "supply_firms").select("s_suppkey", "s_nationkey")
    joined = per.join(sup, F.col("l_suppkey") == F.col("s_suppkey")).join(
        _nation_names(spark, folder), F.col("s_nationkey") == F.col("__nk")
    )
    return joined.groupBy("n_name", "order_year").agg(F.sum("amount").cast("decimal(38,4)").alias("profit"))


PRODUCT_PROFIT_BY_NATION_YEAR_SQL = """
WITH p AS (SELECT p_partkey FROM catalog_parts WHERE p_name LIKE '%jade%'),
c AS (SELECT ps_partkey, ps_suppkey, min(ps_supplycost) AS cost FROM part_offers
      WHERE ps_partkey IN (SELECT p_partkey FROM p) GROUP BY 1, 2 HAVING min(ps_supplycost) IS NOT NULL),
o AS (SELECT DISTINCT o_orderkey, o_orderdate FROM order_headers)
SELECT n_name, CAST(year(o_orderdate) AS INTEGER) AS order_year,
       CAST(sum(l_extendedprice * (1 - l_discount) - cost * l_quantity) AS DECIMAL(38,4)) AS profit
FROM order_lines
JOIN c ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
JOIN o ON l_orderkey = o_orderkey
JOIN supply_firms ON l_suppkey = s_suppkey
JOIN nation ON s_nationkey = n_nationkey
GROUP BY 1, 2
"""


def supplier_yearly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier and ship year: lines, revenue, late and return shares, rank within nation."""
    received = F.col("l_receiptdate").isNotNull()
    per = (
        lines(spark, folder)
        .where(F.col("l_shipdate").isNotNull())
        .groupBy(F.col("l_suppkey").alias("s_suppkey"), F.year("l_shipdate").alias("ship_year"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(revenue()).cast("decimal(38,4)").alias("revenue"),
            F.count_if(received & (F.col("l_receiptdate") > F.col("l_commitdate"))).alias("__late"),
            F.count_if(received).alias("__received"),
            F.count_if(F.col("l_returnflag") == "R").alias("__returned"),
        )
    )
    sup = table(spark, folder, "supply_firms").select("s_suppkey", "s_nationkey")
    joined = per.join(sup, "s_suppkey").join(_nation_names(spark, folder), F.col("s_nationkey") == F.col("__nk"), "left")
    scored = joined.select(
        "s_suppkey", "ship_year", "n_name", "lines", "revenue",
        F.when(F.col("__received") > 0, F.col("__late") / F.col("__received")).alias("late_share"),
        (F.col("__returned") / F.col("lines")).alias("return_share"),
    )
    ranked = scalable_rank(scored, ["n_name", "ship_year"], "revenue", "nation_rank")
    return ranked.select("s_suppkey", "ship_year", "n_name", "lines", "revenue", "late_share", "return_share", "nation_rank")


SUPPLIER_YEARLY_SCORECARD_SQL = """
WITH per AS (SELECT l_suppkey AS sk, CAST(year(l_shipdate) AS INTEGER) AS ship_year, count(*) AS lines,
                    CAST(sum(l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS revenue,
                    count(*) FILTER (WHERE l_receiptdate IS NOT NULL AND l_receiptdate > l_commitdate) AS late,
                    count(*) FILTER (WHERE l_receiptdate IS NOT NULL) AS recv,
                    count(*) FILTER (WHERE l_returnflag = 'R') AS ret
             FROM order_lines WHERE l_shipdate IS NOT NULL GROUP BY 1, 2),
j AS (SELECT s_suppkey, ship_year, n_name, lines, revenue,
             CASE WHEN recv > 0 THEN late / recv END AS late_share, ret / lines AS return_share
      FROM per JOIN supply_firms ON sk = s_suppkey LEFT JOIN nation ON s_nationkey = n_nationkey)
SELECT *, CAST(rank() OVER (PARTITION BY n_name, ship_year ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS nation_rank
FROM j
"""


def supplier_part_counts(
    spark: SparkSession, folder: str, excluded_brand: str = "Label#45", excluded_type: str = "MEDIUM POLISHED",
    sizes: tuple[int, ...] = (49, 14, 23, 45, 19, 3, 36, 9),
) -> DataFrame:
    """Suppliers able to supply parts of given sizes, without suppliers with recorded complaints."""
    parts = table(spark, folder, "catalog_parts").where(
        (F.col("p_brand") != excluded_brand) & ~F.col("p_type").startswith(excluded_type) & F.col("p_size").isin(*sizes)
    ).select("p_partkey", "p_brand", "p_type", "p_size")
    complaints = table(spark, folder, "supply_firms").where(
        F.col("s_comment").like("%Customer%Complaints%")
    ).select("s_suppkey")
    offers = (
        table(spark, folder, "part_offers")
        .select("ps_partkey", "ps_suppkey")
        .join(complaints, F.col("ps_suppkey") == F.col("s_suppkey"), "left_anti")
        .join(parts, F.col("ps_partkey") == F.col("p_partkey"))
    )
    return offers.groupBy("p_brand", "p_type", "p_size").agg(F.count_distinct("ps_suppkey").alias("supplier_count"))


SUPPLIER_PART_COUNTS_SQL = """
SELECT p_brand, p_type, p_size, count(DISTINCT ps_suppkey) AS supplier_count
FROM part_offers JOIN catalog_parts ON ps_partkey = p_partkey
WHERE p_brand <> 'Label#45' AND p_type NOT LIKE 'MEDIUM POLISHED%' AND p_size IN (49, 14, 23, 45, 19, 3, 36, 9)
  AND ps_suppkey NOT IN (SELECT s_suppkey FROM supply_firms WHERE s_comment LIKE '%Customer%Complaints%')
GROUP BY 1, 2, 3
"""


def waiting_suppliers(spark: SparkSession, folder: str, nation: str = "NATION_20") -> DataFrame:
    """Suppliers of one nation who alone held up finished orders shared with other suppliers."""
    late = F.col("l_receiptdate") > F.col("l_commitdate")
    per_order = lines(spark, folder).groupBy("l_orderkey").agg(
        F.count_distinct("l_suppkey").alias("suppliers"),
        F.count_distinct(F.when(late, F.col("l_suppkey"))).alias("late_suppliers"),
        F.max(F.when(late, F.col("l_suppkey"))).alias("late_supplier"),
    )
    blamed = per_order.where((F.col("suppliers") >= 2) & (F.col("late_suppliers") == 1))
    finished = orders(spark, folder, F.col("o_orderstatus") == "F").select("o_orderkey")
    blamed = blamed.join(finished, F.col("l_orderkey") == F.col("o_orderkey"), "left_semi")
    nat = table(spark, folder, "nation").where(F.col("n_name") == nation).select(F.col("n_nationkey").cast("bigint").alias("__nk"))
    sup = table(spark, folder, "supply_firms").join(F.broadcast(nat), F.col("s_nationkey") == F.col("__nk"), "left_semi")
    joined = blamed.join(sup.select("s_suppkey", "s_name"), F.col("late_supplier") == F.col("s_suppkey"))
    return joined.groupBy("s_suppkey", "s_name").agg(F.count(F.lit(1)).alias("wait_count")).drop("s_suppkey")


WAITING_SUPPLIERS_SQL = """
WITH per AS (SELECT l_orderkey, count(DISTINCT l_suppkey) AS suppliers,
                    count(DISTINCT CASE WHEN l_receiptdate > l_commitdate THEN l_suppkey END) AS late_suppliers,
                    max(CASE WHEN l_receiptdate > l_commitdate THEN l_suppkey END) AS late_supplier
             FROM order_lines GROUP BY l_orderkey),
f AS (SELECT DISTINCT o_orderkey FROM order_headers WHERE o_orderstatus = 'F')
SELECT s_name, count(DISTINCT l_orderkey) AS wait_count
FROM per JOIN f ON l_orderkey = o_orderkey
JOIN supply_firms ON late_supplier = s_suppkey
JOIN nation ON s_nationkey = n_nationkey
WHERE suppliers >= 2 AND late_suppliers = 1 AND n_name = 'NATION_20'
GROUP BY s_name
"""


def supplier_offer_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each version of a supplier's offer for a part was valid, for cost trends and stale offers."""
    return version_history(table(spark, folder, "part_offer_versions"), ["ps_partkey", "ps_suppkey"], "updated_at")


SUPPLIER_OFFER_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM part_offer_versions WHERE updated_at IS NOT NULL),
d AS (SELECT ps_partkey, ps_suppkey, updated_at,
             lead(updated_at) OVER (PARTITION BY ps_partkey, ps_suppkey ORDER BY updated_at) AS valid_to
      FROM (SELECT DISTINCT ps_partkey, ps_suppkey, updated_at FROM v))
SELECT ps_partkey, ps_suppkey, ps_availqty, ps_supplycost, updated_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM v JOIN d USING (ps_partkey, ps_suppkey, updated_at)
"""


def costs_on_days(asked: DataFrame, versions: DataFrame) -> DataFrame:
    """For each (part, day) asked: the number of suppliers with an offer in force, and the lowest cost among them.

    A supplier's offer for a part is in force from its date until the next one.  Asked days and versions of a
    (part, supplier) pair are put in one order, in which each day takes the version last seen, so no day meets more
    than one version of a supplier.
    """
    offers = versions.where(F.col("updated_at").isNotNull()).groupBy("ps_partkey", "ps_suppkey", F.col("updated_at").alias("day")).agg(
        F.struct(F.min("ps_supplycost").alias("cost")).alias("version")
    )
    pairs = offers.select("ps_partkey", "ps_suppkey").distinct()
    days = asked.join(pairs, F.col("part") == F.col("ps_partkey")).select("ps_partkey", "ps_suppkey", "day", F.lit(None).cast("struct<cost:decimal(15,2)>").alias("version"))
    # Of one day, the version comes before the question.
    seen = Window.partitionBy("ps_partkey", "ps_suppkey").orderBy("day", F.col("version").isNull())
    in_force = offers.unionByName(days).select(
        "ps_partkey", "day", F.col("version").isNull().alias("asked"), F.last("version", ignorenulls=True).over(seen).alias("version")
    )
    return in_force.where("asked and version is not null").groupBy(F.col("ps_partkey").alias("part"), "day").agg(
        F.count(F.lit(1)).alias("offers"), F.min("version.cost").alias("best_cost")
    )


def line_margin_best_offer(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with the lowest cost offered for its part on the order date, and the margin at that cost."""
    o = orders(spark, folder, columns=["o_orderkey", "o_orderdate"])
    dated = lines(spark, folder).select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount"
    ).join(o, F.col("l_orderkey") == F.col("o_orderkey"), "left")
    asked = dated.where(F.col("o_orderdate").isNotNull()).select(F.col("l_partkey").alias("part"), F.col("o_orderdate").alias("day")).distinct()
    costs = costs_on_days(asked, table(spark, folder, "part_offer_versions"))
    margin = discounted_price("l_extendedprice", "l_discount") - F.col("best_cost") * F.col("l_quantity")
    return dated.join(costs, (F.col("l_partkey") == F.col("part")) & (F.col("o_orderdate") == F.col("day")), "left").select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "o_orderdate",
        F.coalesce("offers", F.lit(0)).cast("bigint").alias("offers"), "best_cost", margin.cast("decimal(33,4)").alias("margin"),
    )


LINE_MARGIN_BEST_OFFER_SQL = """
WITH o AS (SELECT DISTINCT o_orderkey, o_orderdate FROM order_headers),
v AS (SELECT DISTINCT ps_partkey, ps_suppkey, ps_supplycost, updated_at FROM part_offer_versions WHERE updated_at IS NOT NULL),
a AS (SELECT DISTINCT l_partkey, o_orderdate FROM order_lines JOIN o ON l_orderkey = o_orderkey WHERE o_orderdate IS NOT NULL),
f AS (SELECT l_partkey AS part, o_orderdate AS day, ps_suppkey, ps_supplycost,
             rank() OVER (PARTITION BY l_partkey, o_orderdate, ps_suppkey ORDER BY updated_at DESC) AS r
      FROM a JOIN v ON ps_partkey = l_partkey AND updated_at <= o_orderdate),
c AS (SELECT part, day, count(DISTINCT ps_suppkey) AS offers, min(ps_supplycost) AS best_cost FROM f WHERE r = 1 GROUP BY ALL)
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, o_orderdate, coalesce(offers, 0) AS offers, best_cost,
       CAST(l_extendedprice * (1 - l_discount) - best_cost * l_quantity AS DECIMAL(33,4)) AS margin
FROM order_lines LEFT JOIN o ON l_orderkey = o_orderkey LEFT JOIN c ON l_partkey = part AND o_orderdate = day
"""
