"""Approximate summaries and sampling for profiling data at scale.

Every estimate is a fixed-size mergeable summary computed with map-side
partial aggregation: HyperLogLog++ sketches for distinct counts and
Greenwald-Khanna summaries for quantiles.  The memory per group does not grow
with the rows, so a hot group costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import first_of_month, lines, orders

# HyperLogLog++ relative standard deviation: 1% keeps every estimate well within 5%.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_monthly_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct ordering customers per order month."""
    o = (
        read_table(spark, folder, "order_headers", ["o_custkey", "o_orderdate"])
        .where(F.col("o_orderdate").isNotNull() & F.col("o_custkey").isNotNull())
    )
    return o.groupBy(first_of_month("o_orderdate").alias("order_month")).agg(
        F.approx_count_distinct("o_custkey", DISTINCT_RSD).alias("est_customers")
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per priority."""
    o = orders(spark, folder, F.col("o_totalprice").isNotNull())
    q = F.percentile_approx("o_totalprice", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = o.groupBy("o_orderpriority").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return agg.select(
        "o_orderpriority", "orders",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def heavy_hitter_parts(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Parts that appear on at least ``share`` of all line items.

    Per-part counts come from a partially aggregated group-by (a hot part is
    counted locally in every task before the shuffle), so the reported counts
    are exact, which is within any allowed error.
    """
    l = lines(spark, folder).select("l_partkey")
    total = l.count()
    counts = l.groupBy("l_partkey").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.where(F.col("est_lines") >= F.lit(total * share))


def _uniform(*values: Column) -> Column:
    """A number in [0, 1) that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def stratified_sample(
    df: DataFrame,
    stratum: Column,
    fraction: float | Mapping[object, float],
    seed: int = 42,
) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``fraction`` is one rate for all strata or a mapping stratum -> rate
    (strata absent from the mapping are not sampled).  The draw depends on the
    row's values, the seed and the number of its repeat, so the same rows give the
    same sample however they are stored.  First copies are drawn while scanning;
    only the rows' hashes are shuffled to find the repeats, which are few.
    """
    if isinstance(fraction, Mapping):
        rate = F.lit(0.0)
        for k, v in fraction.items():
            rate = F.when(stratum.eqNullSafe(F.lit(k)), F.lit(float(v))).otherwise(rate)
    else:
        rate = F.lit(float(fraction))
    columns = [F.col(c) for c in df.columns]
    # Hashes pass over nulls, so the second one also takes where they stand.
    marks = F.concat(*(F.when(c.isNull(), "1").otherwise("0") for c in columns))
    # Always 0.  It keeps the hashes apart from the filter on them: from a filter that names all columns, Spark derives
    # one for every way to rename them, which is exponential in their number.
    apart = F.floor(F.rand())
    rows = df.select(
        "*", rate.alias("__rate"), (F.xxhash64(*columns, F.lit(seed)) + apart).alias("__a"), (F.xxhash64(marks, *columns) + apart).alias("__b")
    )
    first = rows.where(_uniform(F.col("__a"), F.lit(1)) < F.col("__rate")).select(*df.columns).distinct()
    copies = F.filter(F.sequence(F.lit(2), F.col("__copies")), lambda k: _uniform(F.col("__a"), k) < F.col("__rate"))
    more = (
        rows.groupBy("__a", "__b", "__rate").agg(F.count(F.lit(1)).cast("int").alias("__copies"))
        .where("__copies > 1").select("__a", "__b", F.size(copies).alias("__more")).where("__more > 0")
    )
    repeated = rows.join(more, ["__a", "__b"]).select(*df.columns, "__more").distinct()
    return first.unionByName(repeated.select(*df.columns, F.explode(F.sequence(F.lit(1), "__more"))).drop("col"))


def stratified_line_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A one-percent sample of line items stratified by ship month (null dates form a stratum)."""
    l = lines(spark, folder)
    return stratified_sample(l, F.trunc("l_shipdate", "month"), fraction, seed)


# Counts are exact, so the heavy hitters can be stated exactly.
HEAVY_HITTER_PARTS_SQL = """
SELECT l_partkey, count(*) AS est_lines FROM order_lines GROUP BY l_partkey
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_lines)
"""
