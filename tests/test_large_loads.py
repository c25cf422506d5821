"""Loads of large tables move whole rows only where they must, and still store the right ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starloom.models.classifiers import distinct_lines_with_orders
from starloom.plans import refresh
from starloom.plans.facts import ORDERS_FACT, standard_calendar
from starloom.plans.wide_lines import wide_lines_pipeline
from starloom.session import fresh_namespace, session_for_many_files
from starloom.sources.specs import ORDER_HEADERS

D, T = dt.date, dt.datetime


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_stored_once_they_landed_and_meet_no_arrivals_on_the_way(spark, small_folder, monkeypatch):
    # Orders made up for the test: two on each of two days; the key null and the key 5 never arrive.
    days = [(1, D(1995, 1, 1)), (1, D(1995, 1, 1)), (2, D(1995, 1, 1)), (3, D(1995, 1, 2)), (4, D(1995, 1, 2)), (5, D(1995, 1, 2)), (None, D(1995, 1, 2)), (4, None)]
    orders = spark.createDataFrame([(k, 1, "O", Decimal("1.00"), day, "1-URGENT", "clerk", 0, "made up") for k, day in days], ORDER_HEADERS.schema())
    arrived = [(1, T(1995, 2, 1)), (2, T(1995, 2, 1)), (2, T(1995, 4, 1)), (3, T(1995, 2, 1)), (4, T(1995, 4, 1))]
    arrivals = spark.createDataFrame(arrived, "o_orderkey bigint, arrived_at timestamp_ntz")
    calendar, n = standard_calendar(spark, small_folder)
    table, plans = f"{fresh_namespace(spark, 'facts')}.fct_orders", []
    store = refresh.write_incremental
    monkeypatch.setattr(refresh, "write_incremental", lambda df, *a, **b: plans.append(plan(df)) or store(df, *a, **b))

    def load(until):
        return refresh.load_arrivals(ORDERS_FACT, orders, arrivals, [("o_orderkey", "o_orderkey")], calendar, n, table, until)

    assert load(T(1995, 3, 1)) == {D(1995, 1, 1): (0, 3), D(1995, 1, 2): (0, 1)}
    assert load(T(1995, 5, 1)) == {D(1995, 1, 2): (1, 2)}
    assert load(T(1995, 5, 1)) == {}
    assert sorted(r.o_orderkey for r in spark.table(table).collect()) == [1, 1, 2, 3, 4]
    assert len(plans) == 2 and not any("arrived_at" in p for p in plans)


def test_wide_lines_get_names_and_prices_after_the_shuffle_by_month(spark, small_folder):
    rows = plan(wide_lines_pipeline(spark, small_folder, "unused").build(spark, "1995-01-01", "1995-02-01"))
    added, below = rows.split("RebalancePartitions")
    shuffled = below.splitlines()[1]
    assert "n_name" in added and "discounted_price" in added
    assert "l_tax" in shuffled and "n_name" not in shuffled and "discounted_price" not in shuffled


def test_lines_meet_their_orders_once_and_unsorted(spark):
    lines = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "a")], "l_orderkey bigint, l_comment string")
    joined = distinct_lines_with_orders(lines, spark.createDataFrame([(1, "O")], "o_orderkey bigint, o_orderstatus string"))
    found = sorted(((r.l_orderkey, r.l_comment, r.o_orderstatus) for r in joined.collect()), key=str)
    assert found == [(1, "a", "O"), (1, None, "O"), (2, "a", None)]
    assert "SortMergeJoin" not in joined._jdf.queryExecution().executedPlan().toString()


def test_session_for_many_files_lists_in_few_tasks_and_changes_nothing_else(spark):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    own = session_for_many_files(spark)
    assert int(own.conf.get(key)) < int(before) == int(spark.conf.get(key))
    assert own.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
