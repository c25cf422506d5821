"""Loads that touch only what changed: late orders, announced holidays, exported partitions, wide lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators.quality import QualityGateError
from starloom.plans.facts import ORDERS_FACT, fct_orders_transform, read_fact, refresh_orders_fact, standard_calendar
from starloom.plans.jobs import add_holidays, dim_date_build
from starloom.plans.pipeline import run_incremental
from starloom.plans.wide_lines import wide_lines_pipeline, wide_order_line_mart
from starloom.session import fresh_namespace, scratch_path
from starloom.sinks.export import export_partitions, read_export
from starloom.sources.tables import read_table


def _files_by_day(spark, table, column):
    rows = spark.table(table).select(column, F.col("_metadata.file_path").alias("f")).distinct().collect()
    return {(r[0], r.f) for r in rows}


def test_refresh_reloads_only_days_with_new_orders(spark, small_folder):
    orders = read_table(spark, small_folder, "order_headers").where(F.col("o_orderdate").between("1995-01-01", "1995-01-20"))
    late_key, late_day = orders.select("o_orderkey", "o_orderdate").orderBy("o_orderkey").first()
    calendar, n = standard_calendar(spark, small_folder)
    table = f"{fresh_namespace(spark, 'late')}.fct_orders"
    refresh_orders_fact(orders.where(F.col("o_orderkey") != late_key), calendar, table, n)
    before = _files_by_day(spark, table, "o_orderdate")
    reloaded = refresh_orders_fact(orders, calendar, table, n).collect()
    assert [r.o_orderdate for r in reloaded] == [late_day]
    assert reloaded[0].rows_after > reloaded[0].rows_before
    spark.catalog.refreshTable(table)
    changed = {day for day, _ in before ^ _files_by_day(spark, table, "o_orderdate")}
    assert changed == {late_day}
    whole = fct_orders_transform(orders, calendar, n)
    assert read_fact(spark, ORDERS_FACT, table).exceptAll(whole).isEmpty()
    assert whole.exceptAll(read_fact(spark, ORDERS_FACT, table)).isEmpty()
    assert refresh_orders_fact(orders, calendar, table, n).count() == 0


def test_refresh_refuses_a_source_that_lost_orders(spark, small_folder):
    orders = read_table(spark, small_folder, "order_headers").where(F.col("o_orderdate").between("1995-01-01", "1995-01-20"))
    calendar, n = standard_calendar(spark, small_folder)
    table = f"{fresh_namespace(spark, 'lost')}.fct_orders"
    refresh_orders_fact(orders, calendar, table, n)
    other = orders.withColumn("o_orderkey", -F.col("o_orderkey"))
    with pytest.raises(QualityGateError, match="stored_orders_in_source"):
        refresh_orders_fact(other, calendar, table, n)
    assert spark.table(table).count() == orders.count()


def test_holidays_touch_only_their_years_and_are_added_once(spark, small_folder):
    ns = fresh_namespace(spark, "cal")
    dim_date_build(spark, small_folder, ns)
    table = f"{ns}.dim_date"
    before = _files_by_day(spark, table, "year")
    notices = spark.createDataFrame(
        [(dt.date(2001, 5, 9), "Lantern Day"), (dt.date(2001, 5, 9), "Kite Day"), (None, "Lost Day"), (dt.date(2050, 1, 1), "Far Day")],
        "full_date date, holiday_name string",
    )
    for _ in range(2):
        add_holidays(spark, table, notices)
        spark.catalog.refreshTable(table)
        day = spark.table(table).where(F.col("full_date") == F.lit(dt.date(2001, 5, 9))).collect()
        assert [(r.is_holiday, r.holiday_name) for r in day] == [(True, "Kite Day")]
        assert spark.table(table).count() == 16801
    assert {year for year, _ in before ^ _files_by_day(spark, table, "year")} == {2001}


@pytest.mark.parametrize("fmt", ["csv", "parquet", "json"])
def test_exported_partitions_read_back_exactly(spark, fmt):
    df = spark.createDataFrame(
        [(1, ' a,"b"\nc '), (1, ""), (2, None), (3, "é"), (2, "x")], "p int, s string"
    )
    folder = scratch_path(spark, "increment")
    manifest = {r.p: r.row_count for r in export_partitions(df, "p", [1, 2], folder, fmt).collect()}
    assert manifest == {1: 2, 2: 2}
    back = read_export(spark, f"{folder}/data", fmt, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.where("p < 3").collect(), key=str)


def test_unknown_export_format_writes_nothing(spark):
    with pytest.raises(ValueError):
        export_partitions(spark.range(3), "id", [1], "/nonexistent/folder", "xlsx")


def test_wide_lines_of_adjacent_windows_equal_their_union(spark, small_folder):
    whole = wide_order_line_mart(spark, small_folder, "1995-01-01", "1995-05-01")
    ns = fresh_namespace(spark, "marts")
    wide_order_line_mart(spark, small_folder, "1995-01-01", "1995-03-01", ns)
    wide_order_line_mart(spark, small_folder, "1995-03-01", "1995-05-01", ns)
    parts = wide_order_line_mart(spark, small_folder, "1995-03-01", "1995-05-01", ns)
    assert whole.count() == parts.count() > 0
    assert whole.exceptAll(parts).isEmpty()
    with pytest.raises(ValueError):
        run_incremental(spark, wide_lines_pipeline(spark, small_folder, f"{ns}.wide_order_lines"), "1995-01-15", "1995-03-01")
