"""Calendar attributes, exact prices and window filtering on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions.prices import charged_price, discounted_price
from starloom.operators.joins import enrich_with_date
from starloom.operators.windows import month_windows, require_month_aligned, window_filter
from starloom.sources.calendar import calendar_days, dim_date, holidays_by_date

D = dt.date


@pytest.mark.parametrize(
    "day,dow,week,iso_week,iso_year,leap",
    [
        (D(1995, 1, 1), 7, 1, 52, 1994, False),
        (D(1995, 1, 2), 1, 1, 1, 1995, False),
        (D(1996, 2, 29), 4, 8, 9, 1996, True),
        (D(1996, 12, 30), 1, 52, 1, 1997, True),
        (D(1999, 1, 1), 5, 0, 53, 1998, False),
        (D(2000, 12, 31), 7, 53, 52, 2000, True),
    ],
)
def test_calendar_edge_days(spark, day, dow, week, iso_week, iso_year, leap):
    row = dim_date(spark).where(F.col("full_date") == F.lit(day)).first()
    assert (row.day_of_week, row.week_of_year, row.iso_week, row.iso_year, row.is_leap_year) == (
        dow, week, iso_week, iso_year, leap
    )
    assert row.date_key == int(day.strftime("%Y%m%d"))
    assert row.is_weekend == (dow >= 6) and row.is_weekday == (dow < 6)


def test_calendar_covers_range_once_with_names(spark):
    # Made-up holiday list for the test; one date appears twice.
    hol = spark.createDataFrame(
        [(D(1995, 1, 1), "New Year"), (D(1995, 1, 1), "Another Name"), (D(1995, 7, 4), "Midsummer")],
        "full_date date, holiday_name string",
    )
    cal = dim_date(spark, D(1994, 12, 30), D(1995, 12, 31), hol)
    assert cal.count() == calendar_days(D(1994, 12, 30), D(1995, 12, 31)) == 367
    assert cal.select("full_date").distinct().count() == 367
    first = cal.where(F.col("full_date") == F.lit(D(1995, 1, 1))).first()
    assert first.is_holiday and first.holiday_name == "Another Name"
    names = {r.month_name for r in cal.select("month_name").distinct().collect()}
    assert "January" in names and len(names) == 12
    row = cal.where(F.col("full_date") == F.lit(D(1995, 3, 6))).first()
    assert (row.month_short, row.day_name, row.day_short, row.quarter_name) == ("Mar", "Monday", "Mon", "Q1")


def test_unreadable_holiday_dates_are_refused(spark):
    # Made-up, deliberately broken holiday dates.
    bad = spark.createDataFrame([("1995-13-40", "Nonsense")], "full_date string, holiday_name string")
    with pytest.raises(ValueError):
        holidays_by_date(bad).count()


def test_prices_are_exact_and_null_propagating(spark):
    rows = [
        ("100.00", "0.10", "0.08", "90.0000", "97.200000"),
        ("10.10", "0.05", "0.00", "9.5950", "9.595000"),
        ("0.01", "0.01", "0.01", "0.0099", "0.009999"),
        ("100.00", None, "0.08", None, None),
        ("100.00", "0.10", None, "90.0000", None),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "p string, d string, t string").select(
        *[F.col(c).cast("decimal(15,2)").alias(c) for c in ("p", "d", "t")]
    )
    out = df.select(discounted_price("p", "d").alias("dp"), charged_price("p", "d", "t").alias("cp"))
    assert dict(out.dtypes) == {"dp": "decimal(32,4)", "cp": "decimal(38,6)"}
    got = [(r.dp, r.cp) for r in out.collect()]
    want = [(Decimal(r[3]) if r[3] else None, Decimal(r[4]) if r[4] else None) for r in rows]
    assert got == want


def test_window_filter_is_half_open_and_drops_nulls(spark):
    df = spark.createDataFrame(
        [(D(1994, 12, 31),), (D(1995, 1, 1),), (D(1996, 1, 1),), (None,)], "d date"
    )
    assert [r.d for r in window_filter(df, "d", "1995-01-01", "1996-01-01").collect()] == [D(1995, 1, 1)]
    assert window_filter(df, "d", "1995-01-01", None).count() == 2


def test_window_filter_reaches_the_parquet_scan(spark, small_folder):
    from starloom.sources.tables import read_table

    plan = window_filter(read_table(spark, small_folder, "order_headers"), "o_orderdate", "1995-01-01", "1996-01-01")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "o_orderdate" in text.split("PushedFilters")[1][:300]


def test_month_alignment():
    with pytest.raises(ValueError):
        require_month_aligned("1995-01-02", "1995-02-01")
    assert list(month_windows("1995-11-01", "1996-02-01")) == [
        (D(1995, 11, 1), D(1995, 12, 1)), (D(1995, 12, 1), D(1996, 1, 1)), (D(1996, 1, 1), D(1996, 2, 1))
    ]


def test_enrichment_keeps_rows_outside_the_calendar(spark):
    facts = spark.createDataFrame([(1, D(1995, 5, 5)), (2, D(2040, 1, 1)), (3, None)], "k int, d date")
    cal = dim_date(spark, D(1995, 1, 1), D(1995, 12, 31))
    out = enrich_with_date(facts, cal, "d", calendar_rows=365)
    rows = {r.k: r for r in out.collect()}
    assert len(rows) == 3
    assert rows[1].date_key == 19950505 and rows[2].date_key is None and rows[3].year is None
    assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()
