"""Calendar attribute expressions.

Every attribute of the calendar dimension is a built-in Spark expression of
one date column, so a calendar of any length is generated in parallel inside
whole-stage code generation.  Names are English (Spark's default locale).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(d: Column, holiday_name: Column) -> list[Column]:
    """The 22 calendar attributes of date ``d``, in declared order."""
    year = F.year(d)
    dow_monday1 = F.weekday(d) + 1  # weekday(): Monday 0 .. Sunday 6
    return [
        F.date_format(d, "yyyyMMdd").cast("bigint").alias("date_key"),
        d.alias("full_date"),
        year.alias("year"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        dow_monday1.cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_short"),
        # Sunday-start week number: days before the year's first Sunday are week 0.
        F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int").alias("week_of_year"),
        F.weekofyear(d).alias("iso_week"),
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("iso_year"),
        (dow_monday1 >= 6).alias("is_weekend"),
        (dow_monday1 < 6).alias("is_weekday"),
        holiday_name.isNotNull().alias("is_holiday"),
        holiday_name.alias("holiday_name"),
        (((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)).alias("is_leap_year"),
        F.trunc(d, "month").alias("first_day_of_month"),
    ]
