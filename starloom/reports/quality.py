"""Data quality reports over the raw warehouse tables.

Checks that need a parent table aggregate the child side by key first, so an
anti-join only sees distinct keys; duplicate analysis groups each table once
by all its columns and derives every count from that grouping.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.prices import one
from ..operators.joins import bounded_broadcast
from ..operators.profile import partition_profile
from ..operators.quality import Check, QualityGateError, check_foreign_key, check_primary_key, gate_while_writing, quality_gate, run_checks
from ..session import fresh_namespace, work_root
from ..sinks.tables import write_snapshot
from ..sources.specs import ORDER_LINES, spec_for
from ..sources.tables import rest_hash
from .common import first_of_month, lines, orders, table

log = logging.getLogger(__name__)

#: The line checks that compare a line with its order.
ORDER_CHECKS = ("order_exists", "ship_not_before_order")

#: Pairs of order key and ship date, refused by these checks, that are sent to all tasks at most.
REFUSED_BROADCAST = 2_000_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def line_checks() -> list[Check]:
    """The named quality checks of line items (``o_orderdate``/``__order_found`` from the order join)."""
    return [
        Check("discount_in_range", F.col("l_discount").between(F.lit(0), F.lit(0.10).cast("decimal(15,2)"))),
        Check("tax_in_range", F.col("l_tax").between(F.lit(0), F.lit(0.08).cast("decimal(15,2)"))),
        Check("ship_date_present", F.col("l_shipdate").isNotNull()),
        Check("receipt_not_before_ship", F.col("l_receiptdate") >= F.col("l_shipdate"), allow_null=True),
        Check("order_exists", F.col("__order_found")),
        Check("ship_not_before_order", F.col("l_shipdate") >= F.col("o_orderdate"), allow_null=True),
        Check("price_positive", F.col("l_extendedprice") > 0),
    ]


def with_order_dates(offered: DataFrame, placed: DataFrame) -> DataFrame:
    """The given line items with the order date of their order and whether that order exists."""
    o = placed.select("o_orderkey", "o_orderdate")
    return offered.join(o, F.col("l_orderkey") == F.col("o_orderkey"), "left").withColumn(
        "__order_found", F.col("o_orderkey").isNotNull()
    )


def lines_with_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """All line items with the order date of their order and whether that order exists."""
    return with_order_dates(lines(spark, folder), orders(spark, folder))


def line_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per named line-item check, with pass or fail."""
    return run_checks(lines_with_order_dates(spark, folder), line_checks())


LINE_QUALITY_REPORT_SQL = """
WITH o AS (SELECT DISTINCT o_orderkey, o_orderdate FROM order_headers),
j AS (SELECT l.*, o_orderdate, o_orderkey IS NOT NULL AS found
      FROM order_lines l LEFT JOIN o ON l_orderkey = o_orderkey),
c AS (SELECT
  count(*) FILTER (WHERE NOT coalesce(l_discount BETWEEN 0 AND 0.10, false)) AS discount_in_range,
  count(*) FILTER (WHERE NOT coalesce(l_tax BETWEEN 0 AND 0.08, false)) AS tax_in_range,
  count(*) FILTER (WHERE l_shipdate IS NULL) AS ship_date_present,
  count(*) FILTER (WHERE NOT coalesce(l_receiptdate >= l_shipdate, true)) AS receipt_not_before_ship,
  count(*) FILTER (WHERE NOT found) AS order_exists,
  count(*) FILTER (WHERE NOT coalesce(l_shipdate >= o_orderdate, true)) AS ship_not_before_order,
  count(*) FILTER (WHERE NOT coalesce(l_extendedprice > 0, false)) AS price_positive
  FROM j)
SELECT check_name, violations, violations = 0 AS passed
FROM c UNPIVOT (violations FOR check_name IN (discount_in_range, tax_in_range, ship_date_present,
    receipt_not_before_ship, order_exists, ship_not_before_order, price_positive))
"""


def store_checked_lines(checked: DataFrame, table_name: str, plain: DataFrame | None = None) -> None:
    """Replace the table with these lines if every line check passes; otherwise raise and write nothing.

    ``plain`` is the same lines without what the checks add to them.  Where it is given, only the columns
    that the checks read are joined to the orders.
    """
    quality_gate(checked, line_checks())
    write_snapshot((plain or checked).select(*ORDER_LINES.column_names), table_name)


def lines_passing_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The lines on which no line check fails.

    Few lines fail a check against their order.  These are found by key and ship date and taken out, so that whole
    lines are not joined to the orders.
    """
    work_root(spark)
    passes = {c.name: F.coalesce(c.predicate, F.lit(c.allow_null)) for c in line_checks()}
    by_order = reduce(Column.__and__, (passes.pop(name) for name in ORDER_CHECKS))
    refused = lines_with_order_dates(spark, folder).where(~by_order).select(F.col("l_orderkey").alias("__key"), F.col("l_shipdate").alias("__day"))
    refused = bounded_broadcast(refused.distinct().checkpoint(), REFUSED_BROADCAST)
    same = F.col("l_orderkey").eqNullSafe(F.col("__key")) & F.col("l_shipdate").eqNullSafe(F.col("__day"))
    return lines(spark, folder).where(reduce(Column.__and__, passes.values())).join(refused, same, "left_anti")


def gated_line_load(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    """Offer all lines to the gated table; if it refuses them, offer those that pass every check."""
    target = table_name or f"{fresh_namespace(spark, 'gated')}.order_lines"
    offered = lines(spark, folder)
    try:
        store_checked_lines(with_order_dates(offered, orders(spark, folder)), target, offered)
    except QualityGateError as refused:
        log.warning("%s; loading only the lines that pass", refused)
        passing = lines_passing_checks(spark, folder)
        store_checked_lines(with_order_dates(passing, orders(spark, folder)), target, passing)
    return spark.table(target)


GATED_LINE_LOAD_SQL = """
WITH o AS (SELECT DISTINCT o_orderkey, o_orderdate FROM order_headers)
SELECT l.* FROM order_lines l JOIN o ON l_orderkey = o_orderkey
WHERE l_discount BETWEEN 0 AND 0.10 AND l_tax BETWEEN 0 AND 0.08 AND l_shipdate IS NOT NULL
  AND coalesce(l_receiptdate >= l_shipdate, true) AND coalesce(l_shipdate >= o_orderdate, true)
  AND l_extendedprice > 0
"""


PRIMARY_KEYS = (
    ("cust_accounts", "c_custkey"),
    ("supply_firms", "s_suppkey"),
    ("catalog_parts", "p_partkey"),
    ("order_headers", "o_orderkey"),
)


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated values of each declared primary key."""
    frames = [
        check_primary_key(table(spark, folder, t).select(k), [k]).select(
            F.lit(t).alias("table_name"), F.col(k).cast("string").alias("key_value"), "row_count"
        )
        for t, k in PRIMARY_KEYS
    ]
    return _union(frames)


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in PRIMARY_KEYS
)

# The nine declared links between the warehouse tables: child.column -> parent.column.
TABLE_LINKS = (
    ("cust_accounts", "c_nationkey", "nation", "n_nationkey"),
    ("supply_firms", "s_nationkey", "nation", "n_nationkey"),
    ("nation", "n_regionkey", "region", "r_regionkey"),
    ("order_headers", "o_custkey", "cust_accounts", "c_custkey"),
    ("order_lines", "l_orderkey", "order_headers", "o_orderkey"),
    ("order_lines", "l_partkey", "catalog_parts", "p_partkey"),
    ("order_lines", "l_suppkey", "supply_firms", "s_suppkey"),
    ("part_offers", "ps_partkey", "catalog_parts", "p_partkey"),
    ("part_offers", "ps_suppkey", "supply_firms", "s_suppkey"),
)


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared link: child rows and distinct values whose reference has no parent."""
    frames = []
    for child, ccol, parent, pcol in TABLE_LINKS:
        # Count child rows per key first: the anti-join then sees each key once.
        keys = (
            table(spark, folder, child)
            .where(F.col(ccol).isNotNull())
            .groupBy(F.col(ccol).cast("bigint").alias("k"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        parents = table(spark, folder, parent).select(F.col(pcol).cast("bigint").alias("p"))
        orphans = check_foreign_key(keys, parents, "k", "p")
        frames.append(
            orphans.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).alias("orphan_keys"),
            ).select(F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("link"), "orphan_rows", "orphan_keys")
        )
    return _union(frames)


FOREIGN_KEY_ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{cc}->{p}.{pc}' AS link, count(*) AS orphan_rows, count(DISTINCT {cc}) AS orphan_keys "
    f"FROM {c} WHERE {cc} IS NOT NULL AND CAST({cc} AS BIGINT) NOT IN "
    f"(SELECT CAST({pc} AS BIGINT) FROM {p} WHERE {pc} IS NOT NULL)"
    for c, cc, p, pc in TABLE_LINKS
)


def partition_layout_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Partition counts and sizes of the line items by ship day, month and year."""
    return partition_profile(lines(spark, folder), "l_shipdate")


PARTITION_LAYOUT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{g}' AS grain, count(*) AS partitions, CAST(sum(n) AS BIGINT) AS total_rows, "
    f"CAST(min(n) AS BIGINT) AS min_rows, CAST(max(n) AS BIGINT) AS max_rows, sum(n) / count(*) AS avg_rows "
    f"FROM (SELECT date_trunc('{g}', l_shipdate) AS g, count(*) AS n FROM order_lines "
    f"WHERE l_shipdate IS NOT NULL GROUP BY 1)"
    for g in ("day", "month", "year")
)


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose stated total differs by more than a cent from their lines' charged prices."""
    # Hash-partitioning by order key satisfies both the row de-duplication and
    # the per-order aggregation, so the lines are shuffled once.
    l = lines(spark, folder).repartition("l_orderkey").distinct()
    charged = F.col("l_extendedprice") * (one() - F.coalesce("l_discount", F.lit(0))) * (one() + F.coalesce("l_tax", F.lit(0)))
    per = l.groupBy("l_orderkey").agg(
        F.round(F.sum(charged.cast("decimal(38,6)")), 2).cast("decimal(38,2)").alias("line_total"),
        F.count(F.lit(1)).alias("line_count"),
    )
    o = orders(spark, folder, F.col("o_totalprice").isNotNull()).select("o_orderkey", "o_totalprice")
    j = o.join(per, F.col("o_orderkey") == F.col("l_orderkey"))
    diff = (F.col("o_totalprice") - F.col("line_total")).cast("decimal(38,2)")
    return j.select("o_orderkey", "o_totalprice", "line_total", diff.alias("difference"), "line_count").where(
        F.abs(F.col("difference")) > F.lit(0.01).cast("decimal(3,2)")
    )


ORDER_TOTAL_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
per AS (SELECT l_orderkey,
               CAST(round(sum(CAST(l_extendedprice * (1 - coalesce(l_discount, 0)) * (1 + coalesce(l_tax, 0))
                                   AS DECIMAL(38,6))), 2) AS DECIMAL(38,2)) AS line_total,
               count(*) AS line_count
        FROM l GROUP BY l_orderkey),
o AS (SELECT DISTINCT o_orderkey, o_totalprice FROM order_headers WHERE o_totalprice IS NOT NULL)
SELECT o_orderkey, o_totalprice, line_total, CAST(o_totalprice - line_total AS DECIMAL(38,2)) AS difference, line_count
FROM o JOIN per ON o_orderkey = l_orderkey
WHERE abs(o_totalprice - line_total) > 0.01
"""


def order_status_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose status disagrees with the status of their lines."""
    per = lines(spark, folder).repartition("l_orderkey").distinct().groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("l_linestatus") == "O").alias("open_lines"),
        F.count_if(F.col("l_linestatus") == "F").alias("__f"),
    )
    expected = (
        F.when(F.col("__f") == F.col("line_count"), "F")
        .when(F.col("open_lines") == F.col("line_count"), "O")
        .otherwise("P")
    )
    o = orders(spark, folder).select("o_orderkey", "o_orderstatus")
    j = o.join(per, F.col("o_orderkey") == F.col("l_orderkey")).withColumn("expected_status", expected)
    return j.where(~F.col("o_orderstatus").eqNullSafe(F.col("expected_status"))).select(
        "o_orderkey", "o_orderstatus", "expected_status", "line_count", "open_lines"
    )


ORDER_STATUS_CONSISTENCY_SQL = """
WITH per AS (SELECT l_orderkey, count(*) AS line_count,
                    count(*) FILTER (WHERE l_linestatus = 'O') AS open_lines,
                    count(*) FILTER (WHERE l_linestatus = 'F') AS f
             FROM (SELECT DISTINCT * FROM order_lines) d GROUP BY 1),
o AS (SELECT DISTINCT o_orderkey, o_orderstatus FROM order_headers),
j AS (SELECT o_orderkey, o_orderstatus,
             CASE WHEN f = line_count THEN 'F' WHEN open_lines = line_count THEN 'O' ELSE 'P' END AS expected_status,
             line_count, open_lines
      FROM o JOIN per ON o_orderkey = l_orderkey)
SELECT * FROM j WHERE o_orderstatus IS DISTINCT FROM expected_status
"""

# Business keys of the raw tables used to spot conflicting rows.
DUPLICATE_KEYS = (
    ("cust_accounts", ("c_custkey",)),
    ("order_headers", ("o_orderkey",)),
    ("order_lines", ("l_orderkey", "l_linenumber")),
    ("part_offers", ("ps_partkey", "ps_suppkey")),
    ("cust_profile_versions", ("customer_id", "updated_at")),
    ("cust_address_versions", ("customer_id", "updated_at")),
)


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeats and keys with conflicting rows, per raw table.

    Each table is grouped once by its key and a hash of all other columns
    (multiplicity per distinct row), then by its key alone (distinct rows and
    total rows per key value); every reported count is a sum over that second grouping.
    """
    frames = []
    for name, keys in DUPLICATE_KEYS:
        df = table(spark, folder, name)
        distinct_rows = df.groupBy(*keys, rest_hash(df, keys).alias("__rest")).agg(F.count(F.lit(1)).alias("__n"))
        per_key = distinct_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__v"), F.sum("__n").alias("__rows"))
        frames.append(
            per_key.agg(
                F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.coalesce(F.sum("__v"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.count_if(F.col("__v") > 1).alias("conflicting_keys"),
            ).select(
                F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"), "conflicting_keys",
            )
        )
    return _union(frames)


DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows, "
    f"(SELECT count(*) FROM (SELECT {', '.join(k)} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {', '.join(k)} "
    f"HAVING count(*) > 1)) AS conflicting_keys"
    for t, k in DUPLICATE_KEYS
)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order rows."""
    return table(spark, folder, "order_headers").distinct()


def orders_clean_dedup(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Store the orders without exact repeats; refuses input where one key still carries two different rows."""
    unique = Check("o_orderkey_unique", offending=lambda d: check_primary_key(d.select("o_orderkey"), ["o_orderkey"]))
    clean, gate = gate_while_writing(clean_orders(spark, folder), [unique])
    ns = namespace or fresh_namespace(spark, "clean")
    target = f"{ns}.orders_clean"
    spec = spec_for("order_headers")
    write_snapshot(clean, target, {c.name: c.description for c in spec.columns}, gate)
    return spark.table(target)


ORDERS_CLEAN_DEDUP_SQL = "SELECT DISTINCT * FROM order_headers"


def line_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """(order, line number) pairs that arrived with more than one different row."""
    # One shuffle by order key serves both groupings (an order has few lines).
    versions = (
        lines(spark, folder).repartition("l_orderkey")
        .groupBy(*ORDER_LINES.column_names).agg(F.count(F.lit(1)).alias("__n"))
    )
    return (
        versions.groupBy("l_orderkey", "l_linenumber")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("__n").cast("bigint").alias("total_rows"),
            F.min("l_quantity").alias("min_quantity"),
            F.max("l_quantity").alias("max_quantity"),
        )
        .where(F.col("versions") >= 2)
    )


LINE_KEY_CONFLICTS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM order_lines GROUP BY ALL)
SELECT l_orderkey, l_linenumber, count(*) AS versions, CAST(sum(n) AS BIGINT) AS total_rows,
       min(l_quantity) AS min_quantity, max(l_quantity) AS max_quantity
FROM v GROUP BY l_orderkey, l_linenumber HAVING count(*) >= 2
"""


def lines_shipped_before_order(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly count and share of line items shipped before their order date."""
    o = orders(spark, folder, F.col("o_orderdate").isNotNull()).select("o_orderkey", "o_orderdate")
    j = lines(spark, folder).where(F.col("l_shipdate").isNotNull()).join(o, F.col("l_orderkey") == F.col("o_orderkey"))
    agg = j.groupBy(first_of_month("o_orderdate").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("l_shipdate") < F.col("o_orderdate")).alias("early_lines")
    )
    return agg.withColumn("early_share", F.col("early_lines") / F.col("lines"))


LINES_SHIPPED_BEFORE_ORDER_SQL = """
WITH o AS (SELECT DISTINCT o_orderkey, o_orderdate FROM order_headers WHERE o_orderdate IS NOT NULL)
SELECT date_trunc('month', o_orderdate)::DATE AS order_month, count(*) AS lines,
       count(*) FILTER (WHERE l_shipdate < o_orderdate) AS early_lines,
       (count(*) FILTER (WHERE l_shipdate < o_orderdate)) / count(*) AS early_share
FROM order_lines JOIN o ON l_orderkey = o_orderkey
WHERE l_shipdate IS NOT NULL
GROUP BY 1
"""


def segment_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose segment has no lookup row, by segment value as written."""
    tiers = F.broadcast(table(spark, folder, "segment_tiers").select("c_mktsegment"))
    c = table(spark, folder, "cust_accounts").select("c_custkey", "c_mktsegment")
    uncovered = c.join(tiers, "c_mktsegment", "left_anti")
    return uncovered.groupBy("c_mktsegment").agg(F.count_distinct("c_custkey").alias("customers"))


SEGMENT_COVERAGE_GAPS_SQL = """
SELECT c_mktsegment, count(DISTINCT c_custkey) AS customers
FROM cust_accounts
WHERE c_mktsegment IS NULL OR c_mktsegment NOT IN (SELECT c_mktsegment FROM segment_tiers)
GROUP BY c_mktsegment
"""


def line_price_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Line items whose extended price is not quantity times the part's retail price."""
    keys = ["l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice"]
    per = lines(spark, folder).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    parts = table(spark, folder, "catalog_parts").where(F.col("p_retailprice").isNotNull()).select("p_partkey", "p_retailprice")
    j = per.join(parts, F.col("l_partkey") == F.col("p_partkey"))
    expected = (F.col("l_quantity") * F.col("p_retailprice")).cast("decimal(31,4)")
    out = j.select(*keys, "p_retailprice", expected.alias("expected_price"), "occurrences").where(
        F.col("l_extendedprice") != F.col("expected_price")
    )
    return out.select(
        *keys, "p_retailprice", "expected_price",
        (F.col("l_extendedprice") - F.col("expected_price")).cast("decimal(32,4)").alias("difference"), "occurrences",
    )


LINE_PRICE_CONSISTENCY_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, l_quantity, l_extendedprice, p_retailprice,
       CAST(l_quantity * p_retailprice AS DECIMAL(31,4)) AS expected_price,
       CAST(l_extendedprice - l_quantity * p_retailprice AS DECIMAL(32,4)) AS difference,
       count(*) AS occurrences
FROM order_lines JOIN catalog_parts ON l_partkey = p_partkey
WHERE p_retailprice IS NOT NULL AND l_extendedprice <> l_quantity * p_retailprice
GROUP BY ALL
"""


def column_profile(df: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Per column: position, SQL type, null count and min/max rendered as text (one scan)."""
    cols = df.columns
    types = types or {c: t for c, t in df.dtypes}
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"n{i}"),
            _render_agg(F.min(c), types[c]).alias(f"lo{i}"),
            _render_agg(F.max(c), types[c]).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs)
    stack = ", ".join(
        f"{i + 1}, '{c}', '{types[c]}', n{i}, lo{i}, hi{i}" for i, c in enumerate(cols)
    )
    return row.selectExpr(
        f"stack({len(cols)}, {stack}) AS (position, column_name, data_type, null_count, min_value, max_value)"
    ).select(
        F.col("position").cast("int"), "column_name", "data_type",
        F.col("null_count").cast("bigint"), "min_value", "max_value",
    )


def _render_agg(e, sql_type: str):
    if sql_type == "date":
        return F.date_format(e, "yyyy-MM-dd")
    return e.cast("string")


def table_column_profile(spark: SparkSession, folder: str, name: str = "order_lines") -> DataFrame:
    """Describe a table's columns: type, nulls, minimum and maximum."""
    spec = spec_for(name)
    return column_profile(table(spark, folder, name), {c.name: c.sql_type for c in spec.columns})


def _profile_sql() -> str:
    parts = []
    for i, c in enumerate(ORDER_LINES.columns):
        if c.sql_type == "date":
            lo, hi = f"strftime(min({c.name}), '%Y-%m-%d')", f"strftime(max({c.name}), '%Y-%m-%d')"
        else:
            lo, hi = f"CAST(min({c.name}) AS VARCHAR)", f"CAST(max({c.name}) AS VARCHAR)"
        parts.append(
            f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c.name}' AS column_name, '{c.sql_type}' AS data_type, "
            f"count(*) FILTER (WHERE {c.name} IS NULL) AS null_count, {lo} AS min_value, {hi} AS max_value "
            f"FROM order_lines"
        )
    return " UNION ALL ".join(parts)


TABLE_COLUMN_PROFILE_SQL = _profile_sql()


def approx_column_cardinality(
    spark: SparkSession, folder: str, name: str = "order_lines", rsd: float = 0.01, exact_below: int = 1000
) -> DataFrame:
    """Exact null counts and estimated distinct counts of every column.

    The columns are unpivoted into (column, value-as-text) pairs so that one
    grouped aggregation computes every column's null count and HyperLogLog++
    sketch (relative standard deviation ``rsd``); partial aggregation leaves
    one sketch per column per task, so the shuffle is tiny.  Columns whose
    estimate is small get an exact distinct count in a second pass, cheap
    because partial aggregation keeps only a few values per task.
    """
    df = table(spark, folder, name)
    cols = df.columns
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")
    kv = df.select(pairs).select("kv.column_name", "kv.value")
    est = {
        r.column_name: (r.null_count, r.est)
        for r in kv.groupBy("column_name").agg(
            F.count_if(F.col("value").isNull()).alias("null_count"),
            F.approx_count_distinct("value", rsd).alias("est"),
        ).collect()
    }
    small = [c for c in cols if est[c][1] <= exact_below]
    exact = {}
    if small:
        exact = {
            r.column_name: r["count"]
            for r in kv.where(F.col("column_name").isin(*small) & F.col("value").isNotNull())
            .distinct().groupBy("column_name").count().collect()
        }
    rows = [(c, int(est[c][0]), int(exact.get(c, 0) if c in small else est[c][1])) for c in cols]
    return spark.createDataFrame(rows, "column_name string, null_count bigint, est_distinct bigint")
