"""Fact builders on the shared order and line-item tables, against known 1995 figures at sf0.001."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.plans.facts import fct_lineitem, fct_orders
from starloom.sources.calendar import dim_date
from starloom.sources.specs import ORDER_HEADERS, ORDER_LINES

D = dt.date


def _conform_missing(df, spec):
    # The shared tables lack some declared columns; they are added as typed nulls here.
    cols = []
    for c in spec.columns:
        if c.name in df.columns:
            cols.append(F.col(c.name).cast(c.data_type).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.data_type).alias(c.name))
    return df.select(*cols)


def _calendar(spark):
    # Test holidays: 1 January, 4 July and 25 December of 1995.
    hol = spark.createDataFrame(
        [(D(1995, 1, 1), "New Year"), (D(1995, 7, 4), "Midsummer"), (D(1995, 12, 25), "Winter Holiday")],
        "full_date date, holiday_name string",
    )
    return dim_date(spark, D(1994, 1, 1), D(1996, 12, 31), hol)


def test_orders_fact_figures(spark, small_folder):
    orders = _conform_missing(spark.read.parquet(os.path.join(small_folder, "orders.parquet")), ORDER_HEADERS)
    fact = fct_orders(orders, _calendar(spark), "1995-01-01", "1996-01-01")
    row = fact.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("o_orderdate").alias("days"),
        F.sum("o_totalprice").alias("total"),
        F.count_if("is_weekend").alias("weekend"),
        F.count_if("is_holiday").alias("holiday"),
    ).first()
    assert (row.n, row.days, row.total, row.weekend, row.holiday) == (231, 163, Decimal("61285117.75"), 71, 2)
    assert len(fact.columns) == 22


def test_line_fact_figures(spark, small_folder):
    lines = _conform_missing(spark.read.parquet(os.path.join(small_folder, "lineitem.parquet")), ORDER_LINES)
    fact = fct_lineitem(lines, _calendar(spark), "1995-01-01", "1996-01-01")
    row = fact.agg(
        F.count(F.lit(1)).alias("n"), F.sum("discounted_price").alias("dp"), F.sum("charged_price").alias("cp")
    ).first()
    assert (row.n, row.dp, row.cp) == (837, Decimal("42334794.2040"), Decimal("44047979.437528"))
