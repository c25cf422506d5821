"""Calendar dimension generator.

The calendar is generated, not read: ``spark.range`` yields one row per day
and every attribute is a built-in date expression.  Holidays come from a
caller-supplied ``(full_date, holiday_name)`` DataFrame, reduced to one name
per date (the smallest, so reruns agree) before the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import calendar_columns
from ..operators.joins import bounded_broadcast

CALENDAR_START = dt.date(1990, 1, 1)
CALENDAR_END = dt.date(2035, 12, 31)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def calendar_days(start=CALENDAR_START, end=CALENDAR_END) -> int:
    """Number of rows of a calendar from ``start`` through ``end`` inclusive."""
    return (_as_date(end) - _as_date(start)).days + 1


def holidays_by_date(holidays: DataFrame) -> DataFrame:
    """One holiday name per date; refuses dates that cannot be read."""
    dtype = dict(holidays.dtypes)["full_date"]
    if dtype == "date":
        parsed = holidays.select("full_date", "holiday_name")
    else:
        parsed = holidays.select(
            F.try_to_date(F.col("full_date").cast("string"), "yyyy-MM-dd").alias("full_date"),
            F.col("full_date").alias("__raw"),
            "holiday_name",
        )
        bad = parsed.where(F.col("full_date").isNull() & F.col("__raw").isNotNull()).limit(1).count()
        if bad:
            raise ValueError("holiday list holds dates that cannot be read as yyyy-MM-dd")
        parsed = parsed.drop("__raw")
    return (
        parsed.where(F.col("full_date").isNotNull())
        .groupBy("full_date")
        .agg(F.min("holiday_name").alias("holiday_name"))
    )


def dim_date(
    spark: SparkSession,
    start=CALENDAR_START,
    end=CALENDAR_END,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """One row per day from ``start`` through ``end`` with 22 attributes."""
    start_d, n = _as_date(start), calendar_days(start, end)
    if n <= 0:
        raise ValueError("calendar end precedes its start")
    days = spark.range(n).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("d")
    )
    if holidays is not None:
        hol = bounded_broadcast(holidays_by_date(holidays).withColumnRenamed("full_date", "d"))
        days = days.join(hol, "d", "left")
    else:
        days = days.withColumn("holiday_name", F.lit(None).cast("string"))
    return days.select(*calendar_columns(F.col("d"), F.col("holiday_name")))


# The calendar expressed for DuckDB over the same holiday table, used to test
# the generator and the facts that join it.
CALENDAR_CTE_SQL = """
days AS (SELECT CAST(t.d AS DATE) AS d
         FROM generate_series(DATE '1990-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS t(d)),
hol AS (SELECT full_date AS hd, min(holiday_name) AS holiday_name FROM holiday_calendar
        WHERE full_date IS NOT NULL GROUP BY full_date),
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS INTEGER) AS quarter, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_name,
         CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, strftime(d, '%b') AS month_short,
         CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
         CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name, strftime(d, '%a') AS day_short,
         CAST(strftime(d, '%U') AS INTEGER) AS week_of_year, CAST(week(d) AS INTEGER) AS iso_week,
         CAST(isoyear(d) AS INTEGER) AS iso_year, isodow(d) >= 6 AS is_weekend, isodow(d) < 6 AS is_weekday,
         holiday_name IS NOT NULL AS is_holiday, holiday_name,
         (year(d) % 4 = 0 AND year(d) % 100 <> 0) OR year(d) % 400 = 0 AS is_leap_year,
         CAST(date_trunc('month', d) AS DATE) AS first_day_of_month
  FROM days LEFT JOIN hol ON d = hd)
"""
