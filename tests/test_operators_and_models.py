"""Operators checked against brute force, sketches against exact counts, models by held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import Observation, Window
from pyspark.sql import functions as F

from starloom.models.classifiers import late_delivery_model, return_risk_model, roc_auc
from starloom.models.clusters import customer_identity_clusters, customer_value_clusters
from starloom.models.forecast import daily_order_forecast
from starloom.operators.components import connected_components
from starloom.operators.joins import is_bounded
from starloom.operators.quality import Check, run_checks
from starloom.operators.ranking import scalable_rank
from starloom.operators.versions import latest_version
from starloom.reports.quality import approx_column_cardinality
from starloom.reports.sketches import (
    approx_monthly_distinct_customers,
    approx_order_value_quantiles,
    stratified_line_sample,
)
from starloom.sources.tables import distinct_orders, read_table

D = dt.date


def test_scalable_rank_equals_window_rank(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([None, *range(20)])) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, v int")
    for dense in (False, True):
        fn = F.dense_rank() if dense else F.rank()
        want = df.withColumn("r", fn.over(Window.partitionBy("g").orderBy(F.desc_nulls_last("v"))))
        got = scalable_rank(df, ["g"], "v", "r", dense=dense, buckets=5)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.asc_nulls_last("v"))))
    got = scalable_rank(df, [], "v", "r", descending=False, buckets=7)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_follow_links_transitively(spark):
    # A chain 1-2-3-4 through alternating shared values, a hub shared by many, and loners.
    rows = [(1, "x"), (2, "x"), (2, "y"), (3, "y"), (3, "z"), (4, "z"), (5, None), (6, "hub")]
    rows += [(k, "hub") for k in range(7, 60)]
    df = spark.createDataFrame(rows, "k long, v string")
    got = {r.k: r.label for r in connected_components(df, "k", "v").collect()}
    by_value = {}
    for k, v in rows:
        if v is not None:
            by_value.setdefault(v, []).append(k)
    pairs = [(ks[0], k) for ks in by_value.values() for k in ks[1:]]
    assert got == _union_find(pairs, {k for k, _ in rows})


def test_identity_clusters_match_union_find(spark, odd_folder):
    got = {r.c_custkey: (r.cluster_id, r.cluster_size) for r in customer_identity_clusters(spark, odd_folder).collect()}
    acc = read_table(spark, odd_folder, "cust_accounts").select("c_custkey", "c_phone", "c_address").collect()
    firsts, pairs = {}, []
    for r in acc:
        for key in (("p", r.c_phone), ("a", r.c_address.strip() if r.c_address is not None else None)):
            if key[1] is None:
                continue
            if key in firsts:
                pairs.append((firsts[key], r.c_custkey))
            else:
                firsts[key] = r.c_custkey
    want = _union_find(pairs, {r.c_custkey for r in acc})
    sizes = {}
    for v in want.values():
        sizes[v] = sizes.get(v, 0) + 1
    assert got == {k: (v, sizes[v]) for k, v in want.items()}


def test_latest_version_breaks_ties_the_same_way_every_time(spark):
    rows = [("c1", "b", D(2024, 1, 2)), ("c1", "a", D(2024, 1, 2)), ("c1", "z", D(2024, 1, 1)), ("c1", "q", None),
            ("c2", None, None)]
    df = spark.createDataFrame(rows, "id string, name string, u date")
    got = [tuple(r) for r in latest_version(df, ["id"], "u").collect()]
    assert got == [("c1", "b", D(2024, 1, 2))]


def test_null_predicates_count_as_violations_unless_allowed(spark):
    df = spark.createDataFrame([(1,), (None,), (5,)], "x int")
    rep = {r.check_name: (r.violations, r.passed) for r in run_checks(df, [
        Check("small", F.col("x") < 3),
        Check("small_or_null", F.col("x") < 3, allow_null=True),
        Check("no_dupes", offending=lambda d: d.groupBy("x").count().where("count > 1")),
    ]).collect()}
    assert rep == {"small": (2, False), "small_or_null": (1, False), "no_dupes": (0, True)}


def test_sketches_stay_within_their_error(spark, mid_folder):
    o = read_table(spark, mid_folder, "order_headers")
    exact = {
        r.m: r.n for r in o.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
        .groupBy(F.trunc("o_orderdate", "month").alias("m")).agg(F.count_distinct("o_custkey").alias("n")).collect()
    }
    est = {r.order_month: r.est_customers for r in approx_monthly_distinct_customers(spark, mid_folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] and est[m] >= 1 for m in exact)
    d = distinct_orders(o).where(F.col("o_totalprice").isNotNull())
    for r in approx_order_value_quantiles(spark, mid_folder).collect():
        vals = sorted(x[0] for x in d.where(F.col("o_orderpriority").eqNullSafe(F.lit(r.o_orderpriority)))
                      .select("o_totalprice").collect())
        assert len(vals) == r.orders
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(k / len(vals) - q) <= 0.01 + 1 / len(vals) for k in ranks)


def test_column_cardinality_is_close_and_exact_when_small(spark, mid_folder):
    lines = read_table(spark, mid_folder, "order_lines")
    got = {r.column_name: (r.null_count, r.est_distinct) for r in approx_column_cardinality(spark, mid_folder).collect()}
    for c in lines.columns:
        nulls, n = lines.agg(F.count_if(F.col(c).isNull()), F.count_distinct(c)).first()
        assert got[c][0] == nulls
        assert got[c][1] == n if n <= 100 else abs(got[c][1] - n) <= 0.05 * n


def test_stratified_sample_is_a_repeatable_subset(spark, mid_folder):
    a = stratified_line_sample(spark, mid_folder, seed=11)
    b = stratified_line_sample(spark, mid_folder, seed=11)
    lines = read_table(spark, mid_folder, "order_lines")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(lines).count() == 0
    n, k = lines.count(), a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n)


def test_models_beat_chance_on_held_out_lines(spark, mid_folder):
    # Models must also work in a session that has observed a write.
    spark.range(1).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    r = return_risk_model(spark, mid_folder)
    assert r.where(F.pmod("l_orderkey", F.lit(5)) != 0).count() == 0
    assert roc_auc(r.withColumn("y", (F.col("l_returnflag") == "R").cast("int")), "y") >= 0.65
    late = late_delivery_model(spark, mid_folder)
    assert roc_auc(late, "is_late") >= 0.62


def test_value_clusters_are_a_kmeans_fixed_point(spark, mid_folder):
    pdf = customer_value_clusters(spark, mid_folder).toPandas()
    assert sorted(pdf.cluster.unique()) == [0, 1, 2, 3, 4]
    z = pdf[["recency", "frequency", "monetary"]].astype(float)
    z = (z - z.mean()) / z.std(ddof=0)
    cent = z.groupby(pdf.cluster).mean()
    dist = np.stack([((z.values - cent.loc[i].values) ** 2).sum(1) for i in range(5)], 1)
    own = dist[np.arange(len(pdf)), pdf.cluster.values]
    assert (np.sqrt(own) <= np.sqrt(dist.min(1)) + 1e-6).all()


def test_forecast_covers_the_following_weeks(spark, small_folder):
    fc = daily_order_forecast(spark, small_folder, horizon_days=14).collect()
    assert len(fc) == 14
    days = [r.forecast_date for r in fc]
    assert sorted(days) == [days[0] + dt.timedelta(days=i) for i in range(14)]
    assert all(r.orders_forecast >= 0 for r in fc)


def test_stratified_sample_uses_each_stratum_rate(spark):
    from starloom.reports.sketches import stratified_sample

    df = spark.range(3000).select((F.col("id") % 3).alias("s"), "id")
    out = stratified_sample(df, F.col("s"), {0: 1.0, 1: 0.0, 2: 0.5}, seed=5)
    counts = {r.s: r["count"] for r in out.groupBy("s").count().collect()}
    assert counts.get(0) == 1000 and 1 not in counts
    assert abs(counts[2] - 500) <= 4 * math.sqrt(250)


def test_broadcasts_are_bounded_by_rows_and_bytes(spark):
    rows = spark.range(100).select("id", F.repeat(F.lit("x"), 1000).alias("text"), F.lit(None).cast("string").alias("none"))
    assert is_bounded(rows, max_rows=100, max_bytes=200_000)
    assert not is_bounded(rows, max_rows=99, max_bytes=200_000)
    assert not is_bounded(rows, max_rows=100, max_bytes=100_000)
    assert is_bounded(rows.where("false"))
