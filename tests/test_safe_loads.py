"""Loads that must not lose rows: snapshots over other tables, recreated tables, cut windows, odd feed lines."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators.components import linked_components
from starloom.operators.quality import Check, QualityGateError, unique_check
from starloom.plans.pipeline import Pipeline, Source, run_incremental, run_snapshot
from starloom.reports import sales, suppliers
from starloom.session import fresh_namespace
from starloom.sinks.tables import WindowLossError, write_partitioned, write_snapshot
from starloom.sources.feeds import ORDER_COLUMNS, ORDER_HEADER_LINE, parse_order_lines, upsert_orders
from starloom.sources.specs import spec_for
from starloom.warehouse.catalog import document_columns, provision_tables


def test_snapshot_keeps_rows_over_any_earlier_table(spark):
    ns = fresh_namespace(spark, "safe")
    spark.sql(f"CREATE TABLE {ns}.t (k INT, d INT) USING parquet PARTITIONED BY (d)")
    write_snapshot(spark.createDataFrame([(1, 5, "a"), (2, 6, "b")], "k int, d int, s string"), f"{ns}.t", {"s": "text"})
    assert sorted(spark.table(f"{ns}.t").select("k", "s").collect()) == [(1, "a"), (2, "b")]
    assert [c.name for c in spark.catalog.listColumns(f"{ns}.t") if c.isPartition] == ["d"]
    write_snapshot(spark.table(f"{ns}.t"), f"{ns}.t", {"s": "another description"})
    assert spark.table(f"{ns}.t").count() == 2


def test_failed_snapshot_leaves_the_old_rows(spark):
    t = f"{fresh_namespace(spark, 'safe')}.t"
    write_snapshot(spark.createDataFrame([(1,)], "k int"), t)
    with pytest.raises(Exception):
        write_snapshot(spark.range(3).select(F.raise_error(F.lit("stop")).cast("int").alias("k")), t)
    assert [r.k for r in spark.table(t).collect()] == [1]


def test_recreated_tables_replace_snapshots(spark, small_folder):
    ns = fresh_namespace(spark, "again")
    spec = spec_for("segment_tiers")
    for _ in range(2):
        provision_tables(spark, ns, [spec], recreate=True)
        assert spark.table(f"{ns}.segment_tiers").count() == 0
        write_snapshot(spark.read.parquet(f"{small_folder}/segment_tiers.parquet"), f"{ns}.segment_tiers")
        assert spark.table(f"{ns}.segment_tiers").count() == 4


def test_partition_columns_get_descriptions(spark):
    t = f"{fresh_namespace(spark, 'doc')}.t"
    write_partitioned(spark.createDataFrame([(1, 2)], "k int, p int"), t, ["p"])
    assert set(document_columns(spark, t, {"k": "key", "p": "part"})) == {"k", "p"}
    assert {c.name: c.description for c in spark.catalog.listColumns(t)} == {"k": "key", "p": "part"}
    assert spark.table(t).count() == 1


def test_windows_that_cut_a_partition_are_refused(spark):
    days = [(dt.date(2024, 1, d), dt.date(2024, 1, 1)) for d in range(1, 11)] + [(dt.date(2024, 2, 1), dt.date(2024, 2, 1))]
    rows = {"now": spark.createDataFrame(days, "day date, month date")}
    p = Pipeline(f"{fresh_namespace(spark, 'cut')}.t", [Source("r", lambda s: rows["now"], "day")], "SELECT * FROM {r}", partition_by=["month"])
    run_incremental(spark, p, "2024-01-01", "2024-03-01")
    for drop_empty in (False, True):
        with pytest.raises(WindowLossError) as refused:
            run_incremental(spark, p, "2024-01-01", "2024-01-02", drop_empty)
        assert refused.value.rows_at_risk == 9
    assert spark.table(p.target).count() == 11
    rows["now"] = rows["now"].where("month < '2024-02-01'")
    run_incremental(spark, p, "2024-01-01", "2024-03-01")
    assert spark.table(p.target).count() == 11
    run_incremental(spark, p, "2024-01-01", "2024-03-01", drop_empty=True)
    assert spark.table(p.target).count() == 10
    # February gets no row, but its stored rows from the 10th on would go with it.
    write_partitioned(spark.createDataFrame([(dt.date(2024, 2, 20), dt.date(2024, 2, 1))], "day date, month date"), f"{p.target}2", ["month"])
    cut = dataclasses.replace(p, target=f"{p.target}2")
    with pytest.raises(WindowLossError):
        run_incremental(spark, cut, "2024-02-01", "2024-02-10", drop_empty=True)
    assert spark.table(cut.target).count() == 1


def test_targets_without_their_window_date_are_refused(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 5), 1)], "day date, k int")
    p = Pipeline(f"{fresh_namespace(spark, 'cut')}.t", [Source("r", lambda s: days, "day")], "SELECT k FROM {r}", partition_by=["k"])
    with pytest.raises(ValueError, match="keeps no date"):
        run_incremental(spark, p, "2024-01-01", "2024-02-01")


@pytest.mark.parametrize("limit", [0, 5])
def test_snapshots_run_their_transform_once_and_keep_the_old_rows_if_a_check_fails(spark, limit):
    t = f"{fresh_namespace(spark, 'once')}.t"
    write_snapshot(spark.createDataFrame([(7,)], "k int"), t)
    calls = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(k):
        calls.add(1)
        return k

    p = Pipeline(t, [Source("r", lambda s: s.range(5).select(counted(F.col("id").cast("int")).alias("k")))], "SELECT k FROM {r}",
                 checks=[Check("small", F.col("k") < 5 - limit), unique_check("one_row_each", ["k"])])
    if limit:
        with pytest.raises(QualityGateError, match="small: 5"):
            run_snapshot(spark, p)
    else:
        run_snapshot(spark, p)
    assert calls.value == 5
    assert sorted(r.k for r in spark.table(t).collect()) == ([7] if limit else [0, 1, 2, 3, 4])
    assert [x.name for x in spark.catalog.listTables(t.split(".")[0]) if not x.isTemporary] == ["t"]


def test_a_snapshot_of_the_same_columns_only_moves_the_table(spark):
    t = f"{fresh_namespace(spark, 'move')}.t"
    write_snapshot(spark.createDataFrame([(1,)], "k int"), t, {"k": "key"})
    created = spark.sql(f"DESCRIBE TABLE EXTENDED {t}").where("col_name = 'Created Time'").first()
    write_snapshot(spark.createDataFrame([(2,), (3,)], "k int"), t)
    assert sorted(r.k for r in spark.table(t).collect()) == [2, 3]
    assert spark.sql(f"DESCRIBE TABLE EXTENDED {t}").where("col_name = 'Created Time'").first() == created
    assert spark.catalog.listColumns(t)[0].description == "key"


def test_empty_snapshots_pass_their_checks(spark):
    t = f"{fresh_namespace(spark, 'none')}.t"
    p = Pipeline(t, [Source("r", lambda s: s.range(5).where("id > 9"))], "SELECT id FROM {r}", checks=[Check("never", F.lit(False))])
    run_snapshot(spark, p)
    assert spark.table(t).count() == 0


def test_long_and_odd_comments_and_null_keys_in_feeds(spark):
    # Order lines made up for the test.
    comments = ["x" * 100_000, 'say ""hi"" ' * 5000, "one two\u0085three"]
    raw = [ORDER_HEADER_LINE] + [f'{k},1,O,1.00,1995-01-01,5-LOW,c,0,"{c}"' for k, c in zip(("1", "2", ""), comments)]
    lines = spark.createDataFrame([("f", i + 1, r) for i, r in enumerate(raw)], "feed_file string, line_no bigint, raw_line string")
    good, bad = parse_order_lines(lines)
    assert bad.count() == 0
    assert {r.o_comment for r in good.collect()} == {c.replace('""', '"') for c in comments}
    once = upsert_orders(good.select(*ORDER_COLUMNS).limit(0), good)
    assert upsert_orders(once, good).count() == once.count() == 3


def test_long_chains_settle(spark):
    n = 1000
    order = spark.range(1, n).select((F.col("id") * 7919 % 1009).alias("a"), ((F.col("id") + 1) * 7919 % 1009).alias("b"))
    labels = linked_components(order, "a", "b").collect()
    assert len(labels) == n and {r.label for r in labels} == {min(r.node for r in labels)}


@pytest.mark.parametrize("report", [sales.order_priority_lateness, sales.local_supplier_revenue, sales.returned_item_customers, suppliers.waiting_suppliers])
def test_order_filters_reach_the_scan(spark, small_folder, report):
    plan = report(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert any("o_order" in line and "PushedFilters: [IsNotNull(o_order" in line for line in plan.splitlines())
