"""Customer clustering: value segments (k-means) and identity groups (components)."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.tables import distinct_orders, read_table

FEATURES = ("recency", "frequency", "monetary")


def rfm_features(spark: SparkSession, folder: str, as_of=dt.date(1999, 1, 1)) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value (double) per customer."""
    o = distinct_orders(read_table(spark, folder, "order_headers"), 
        F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull() & F.col("o_totalprice").isNotNull()
        & (F.col("o_orderdate") < F.lit(as_of))
    )
    return o.groupBy("o_custkey").agg(
        F.datediff(F.lit(as_of), F.max("o_orderdate")).cast("int").alias("recency"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("o_totalprice").cast("double").alias("monetary"),
    )


def _nearest(z: list[Column], centers: list[list[float]]) -> Column:
    """Index of the nearest center (first on ties) as a Spark expression."""
    dists = [sum((zc - F.lit(float(c))) * (zc - F.lit(float(c))) for zc, c in zip(z, ctr)) for ctr in centers]
    best_d, best_i = dists[0], F.lit(0)
    for i, d in enumerate(dists[1:], start=1):
        best_i = F.when(d < best_d, F.lit(i)).otherwise(best_i)
        best_d = F.least(best_d, d)
    return best_i


def kmeans_fixed_point(z: DataFrame, cols: list[str], k: int, seed: int = 7, tolerance: float = 1e-7) -> DataFrame:
    """Assign every row a cluster so each row's own centroid is its nearest and each centroid is its members' mean.

    Spark ML's k-means gives the start; Lloyd rounds then run until no
    center moves by more than ``tolerance``.  Each round is one
    aggregation of k means; only the k centers reach the driver.
    """
    z = z.checkpoint(eager=True)
    vec = VectorAssembler(inputCols=cols, outputCol="__v").transform(z)
    model = KMeans(k=k, seed=seed, featuresCol="__v", maxIter=50, tol=1e-9).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    zc = [F.col(c) for c in cols]
    assigned = z.withColumn("cluster", _nearest(zc, centers))
    while True:
        rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        means = {r["cluster"]: [r[c] for c in cols] for r in rows}
        moved = max(abs(x - y) for i, m in means.items() for x, y in zip(m, centers[i])) if means else 0.0
        centers = [means.get(i, centers[i]) for i in range(k)]
        assigned = z.withColumn("cluster", _nearest(zc, centers))
        if moved <= tolerance:
            return assigned


def customer_value_clusters(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five customer groups by recency, frequency and monetary value (z-scored)."""
    rfm = rfm_features(spark, folder)
    stats = rfm.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).first()
    z = rfm.select(
        "o_custkey", *FEATURES,
        *[
            ((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] or 1.0)).alias(f"z_{c}")
            for c in FEATURES
        ],
    )
    out = kmeans_fixed_point(z, [f"z_{c}" for c in FEATURES], k)
    return out.select("o_custkey", "recency", "frequency", "monetary", F.col("cluster").cast("int"))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts linked through a shared phone or address (outer spaces ignored), transitively."""
    c = read_table(spark, folder, "cust_accounts").select("c_custkey", "c_phone", "c_address")
    membership = c.select(
        "c_custkey",
        F.explode(F.array(
            F.when(F.col("c_phone").isNotNull(), F.concat(F.lit("phone:"), F.col("c_phone"))),
            F.when(F.col("c_address").isNotNull(), F.concat(F.lit("address:"), F.regexp_replace("c_address", r"^\s+|\s+$", ""))),
        )).alias("shared"),
    )
    labels = connected_components(membership, "c_custkey", "shared")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "c_custkey", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )
