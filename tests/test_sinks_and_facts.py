"""Write semantics: partition overwrites, snapshots, appends, gated loads, backfills and merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators.quality import Check, QualityGateError
from starloom.plans.dimensions import merge_profile_versions, profile_version_history, read_profile_dimension
from starloom.plans.facts import (
    LINES_FACT,
    ORDERS_FACT,
    backfill,
    load_fact_window,
    read_fact,
    standard_calendar,
)
from starloom.plans.pipeline import Pipeline, Source, run_snapshot
from starloom.session import fresh_namespace
from starloom.sinks.tables import append_rows, create_empty_table, write_incremental, write_snapshot
from starloom.sources.specs import CUST_ADDRESS_VERSIONS
from starloom.sources.tables import read_table

D = dt.date


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: [(v is None, str(v)) for v in t])


def test_overlapping_loads_replace_only_their_partitions(spark):
    t = f"{fresh_namespace(spark, 't')}.daily"
    a = spark.createDataFrame([(D(2020, 1, 1), 1), (D(2020, 1, 2), 2)], "d date, v int")
    b = spark.createDataFrame([(D(2020, 1, 2), 20), (D(2020, 1, 3), 30)], "d date, v int")
    write_incremental(a, t, ["d"])
    write_incremental(b, t, ["d"])
    assert _rows(spark.table(t), "d", "v") == [(D(2020, 1, 1), 1), (D(2020, 1, 2), 20), (D(2020, 1, 3), 30)]
    write_incremental(b, t, ["d"])
    write_incremental(b.limit(0), t, ["d"])
    assert spark.table(t).count() == 3


def test_columns_land_by_name(spark):
    t = f"{fresh_namespace(spark, 't')}.daily"
    write_incremental(spark.createDataFrame([(D(2020, 1, 1), 1, "a")], "d date, v int, s string"), t, ["d"])
    write_incremental(spark.createDataFrame([("b", 2, D(2020, 1, 2))], "s string, v int, d date"), t, ["d"])
    assert _rows(spark.table(t), "d", "v", "s") == [(D(2020, 1, 1), 1, "a"), (D(2020, 1, 2), 2, "b")]


def test_table_without_dynamic_overwrite_is_refused(spark):
    t = f"{fresh_namespace(spark, 't')}.plain"
    spark.createDataFrame([(D(2020, 1, 1), 1)], "d date, v int").write.partitionBy("d").saveAsTable(t)
    with pytest.raises(ValueError):
        write_incremental(spark.createDataFrame([(D(2020, 1, 2), 2)], "d date, v int"), t, ["d"])
    assert spark.table(t).count() == 1


def test_snapshot_replaces_everything_and_keeps_descriptions(spark):
    t = f"{fresh_namespace(spark, 't')}.snap"
    write_snapshot(spark.createDataFrame([(1, "a"), (2, "b")], "k int, s string"), t, {"k": "the key"})
    write_snapshot(spark.createDataFrame([(3, "c")], "k int, s string"), t)
    assert _rows(spark.table(t), "k", "s") == [(3, "c")]
    assert {c.name: c.description for c in spark.catalog.listColumns(t)}["k"] == "the key"


def test_failed_gate_leaves_previous_snapshot(spark, small_folder):
    t = f"{fresh_namespace(spark, 't')}.snap"
    write_snapshot(spark.createDataFrame([(1,)], "k int"), t)
    bad = Pipeline(
        target=t,
        sources=[Source("x", lambda s: s.createDataFrame([(None,), (5,)], "k int"))],
        transform=lambda s, inputs: inputs["x"],
        checks=[Check("k_present", F.col("k").isNotNull())],
    )
    with pytest.raises(QualityGateError):
        run_snapshot(spark, bad)
    assert _rows(spark.table(t), "k") == [(1,)]


def test_append_keeps_repeats_and_matches_names(spark):
    t = f"{fresh_namespace(spark, 't')}.addr"
    create_empty_table(spark, t, CUST_ADDRESS_VERSIONS.schema())
    rows = spark.createDataFrame(
        [("c1", "x", D(2024, 1, 1), D(2024, 1, 1)), ("c1", "x", D(2024, 1, 1), D(2024, 1, 1))],
        CUST_ADDRESS_VERSIONS.schema(with_comments=False),
    )
    append_rows(rows, t)
    append_rows(rows.select(*reversed(rows.columns)), t)
    assert spark.table(t).count() == 4
    assert _rows(spark.table(t), "address").count(("x",)) == 4


def test_orders_fact_rerun_and_adjacent_windows(spark, small_folder):
    cal, n = standard_calendar(spark, small_folder)
    src = read_table(spark, small_folder, "order_headers")
    whole = f"{fresh_namespace(spark, 'f')}.fct"
    parts = f"{fresh_namespace(spark, 'f')}.fct"
    load_fact_window(ORDERS_FACT, src, cal, whole, "1995-01-01", "1995-03-01", calendar_rows=n)
    before = _rows(read_fact(spark, ORDERS_FACT, whole), "o_orderkey", "o_orderdate", "date_key")
    load_fact_window(ORDERS_FACT, src, cal, whole, "1995-01-01", "1995-03-01", calendar_rows=n)
    assert _rows(read_fact(spark, ORDERS_FACT, whole), "o_orderkey", "o_orderdate", "date_key") == before
    load_fact_window(ORDERS_FACT, src, cal, parts, "1995-01-01", "1995-02-01", calendar_rows=n)
    load_fact_window(ORDERS_FACT, src, cal, parts, "1995-02-01", "1995-03-01", calendar_rows=n)
    assert _rows(read_fact(spark, ORDERS_FACT, parts), "o_orderkey", "o_orderdate", "date_key") == before
    expected = src.where((F.col("o_orderdate") >= "1995-01-01") & (F.col("o_orderdate") < "1995-03-01")).count()
    assert len(before) == expected


def test_line_fact_refuses_unaligned_windows(spark, small_folder):
    cal, n = standard_calendar(spark, small_folder)
    src = read_table(spark, small_folder, "order_lines")
    t = f"{fresh_namespace(spark, 'f')}.lines"
    with pytest.raises(ValueError):
        load_fact_window(LINES_FACT, src, cal, t, "1995-01-15", "1995-02-01", calendar_rows=n)
    assert not spark.catalog.tableExists(t)


def test_rerun_drops_emptied_days_only_with_the_option(spark, small_folder):
    cal, n = standard_calendar(spark, small_folder)
    src = read_table(spark, small_folder, "order_headers")
    day = src.where(F.col("o_orderdate").between("1995-03-01", "1995-03-31")).select("o_orderdate").first()[0]
    vanished = src.where(~F.coalesce(F.col("o_orderdate") == F.lit(day), F.lit(False)))
    for drop, expect_kept in ((False, True), (True, False)):
        t = f"{fresh_namespace(spark, 'f')}.fct"
        load_fact_window(ORDERS_FACT, src, cal, t, "1995-01-01", "1996-01-01", calendar_rows=n)
        total = spark.table(t).count()
        load_fact_window(ORDERS_FACT, vanished, cal, t, "1995-03-01", "1995-04-01", drop_empty=drop, calendar_rows=n)
        kept = spark.table(t).where(F.col("o_orderdate") == F.lit(day)).count() > 0
        assert kept == expect_kept
        if expect_kept:
            assert spark.table(t).count() == total


def test_duplicate_calendar_dates_are_refused(spark, small_folder):
    cal, n = standard_calendar(spark, small_folder)
    src = read_table(spark, small_folder, "order_headers")
    t = f"{fresh_namespace(spark, 'f')}.fct"
    with pytest.raises(QualityGateError):
        load_fact_window(ORDERS_FACT, src, cal.unionByName(cal.limit(1)), t, "1995-01-01", "1995-02-01")
    assert not spark.catalog.tableExists(t)


def test_backfill_resumes_after_a_stop(spark, small_folder):
    cal, n = standard_calendar(spark, small_folder)
    src = read_table(spark, small_folder, "order_headers")
    t = f"{fresh_namespace(spark, 'f')}.fct"
    assert backfill(spark, ORDERS_FACT, src, cal, t, "1995-01-01", "1995-07-01", max_windows=2, calendar_rows=n) == 2
    # An interrupted, uncommitted partial write of the third month.
    partial = src.where(F.dayofmonth("o_orderdate") <= 5)
    load_fact_window(ORDERS_FACT, partial, cal, t, "1995-03-01", "1995-04-01", calendar_rows=n)
    assert backfill(spark, ORDERS_FACT, src, cal, t, "1995-01-01", "1995-07-01", calendar_rows=n) == 4
    expected = src.where((F.col("o_orderdate") >= "1995-01-01") & (F.col("o_orderdate") < "1995-07-01")).count()
    assert spark.table(t).count() == expected


def test_type2_merge_with_late_batches_equals_history(spark, small_folder):
    versions = read_table(spark, small_folder, "cust_profile_versions").where(F.col("updated_at").isNotNull())
    months = sorted(r[0] for r in versions.select(F.trunc("updated_at", "month")).distinct().collect())
    order = list(reversed(months))
    t = f"{fresh_namespace(spark, 'd')}.profile"
    for m in order[:6]:
        merge_profile_versions(spark, t, versions.where(F.trunc("updated_at", "month") == F.lit(m)), buckets=4)
    merge_profile_versions(spark, t, versions.where(F.trunc("updated_at", "month").isin(*order[6:])), buckets=4)
    merge_profile_versions(spark, t, versions.where(F.trunc("updated_at", "month") == F.lit(order[0])), buckets=4)
    cols = ["customer_id", "name", "email", "created_at", "valid_from", "valid_to", "is_current"]
    assert _rows(read_profile_dimension(spark, t), *cols) == _rows(profile_version_history(spark, small_folder), *cols)


def test_measured_counts_split_a_hot_value_into_files(spark):
    import glob

    from starloom.session import scratch_path
    from starloom.sinks.tables import cluster_for_write

    df = spark.range(1000).select((F.col("id") % 3 == 0).cast("int").alias("p"), "id")
    counts = {r.p: r["count"] for r in df.groupBy("p").count().collect()}
    path = scratch_path(spark, "layout")
    cluster_for_write(df, ["p"], counts, target_rows_per_file=100).write.partitionBy("p").parquet(path)
    back = spark.read.parquet(path)
    assert back.count() == 1000 and back.select("id").distinct().count() == 1000
    local = path[len("file:"):] if path.startswith("file:") else path
    hot = glob.glob(f"{local}/p=0/*.parquet")
    assert 2 <= len(hot) <= 7


def test_incremental_pipeline_with_sql_transform(spark, small_folder):
    from starloom.plans.pipeline import run_incremental

    t = f"{fresh_namespace(spark, 'p')}.daily_orders"
    pipe = Pipeline(
        target=t,
        sources=[Source("orders", lambda s: read_table(s, small_folder, "order_headers"), window_col="o_orderdate")],
        transform="SELECT o_orderdate, count(*) AS orders FROM {orders} GROUP BY o_orderdate",
        checks=[Check("orders_positive", F.col("orders") > 0)],
        partition_by=["o_orderdate"],
    )
    run_incremental(spark, pipe, "1995-01-01", "1995-02-01")
    run_incremental(spark, pipe, "1995-02-01", "1995-03-01")
    run_incremental(spark, pipe, "1995-01-01", "1995-02-01")
    src = read_table(spark, small_folder, "order_headers")
    want = src.where((F.col("o_orderdate") >= "1995-01-01") & (F.col("o_orderdate") < "1995-03-01"))
    assert spark.table(t).agg(F.sum("orders")).first()[0] == want.count()
    assert spark.table(t).count() == want.select("o_orderdate").distinct().count()
