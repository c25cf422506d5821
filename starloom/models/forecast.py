"""Daily order forecast: weekday profile of recent weeks, adjusted for holidays.

The daily series is aggregated in Spark; the model is a seasonal profile:
the mean orders and value per weekday over the last ``history_weeks`` weeks
of regular activity, scaled on holidays by the historical ratio between
holiday and ordinary days.  Stray far-future order dates are not activity:
the series ends at the last day that still has orders on at least half of
the 28 days before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import distinct_orders, read_table


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    o = distinct_orders(read_table(spark, folder, "order_headers"), 
        F.col("o_orderdate").isNotNull() & F.col("o_totalprice").isNotNull()
    )
    return o.groupBy(F.col("o_orderdate").alias("d")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").cast("double").alias("value")
    )


def last_active_day(series: DataFrame, span: int = 28, min_days: int = 14) -> dt.date:
    w = Window.orderBy(F.col("d").cast("timestamp").cast("long")).rangeBetween(-(span - 1) * 86400, 0)
    active = series.select("d", F.count(F.lit(1)).over(w).alias("n")).where(F.col("n") >= min_days)
    return active.agg(F.max("d")).first()[0]


def daily_order_forecast(spark: SparkSession, folder: str, horizon_days: int = 28, history_weeks: int = 8) -> DataFrame:
    """Forecast order count and value for each of the ``horizon_days`` after the last active day."""
    series = daily_series(spark, folder)
    last = last_active_day(series)
    if last is None:
        return spark.createDataFrame([], "forecast_date date, day_name string, is_holiday boolean, "
                                          "orders_forecast double, value_forecast double")
    holidays = F.broadcast(read_table(spark, folder, "holiday_calendar").select(F.col("full_date").alias("hd")).distinct())
    hist = series.where(F.col("d") <= F.lit(last)).join(holidays, F.col("d") == F.col("hd"), "left")
    ratio = hist.agg(
        (F.avg(F.when(F.col("hd").isNotNull(), F.col("orders"))) / F.avg(F.when(F.col("hd").isNull(), F.col("orders")))).alias("ro"),
        (F.avg(F.when(F.col("hd").isNotNull(), F.col("value"))) / F.avg(F.when(F.col("hd").isNull(), F.col("value")))).alias("rv"),
    ).first()
    recent = hist.where((F.col("d") > F.lit(last - dt.timedelta(weeks=history_weeks))) & F.col("hd").isNull())
    profile = recent.groupBy(F.dayofweek("d").alias("dow")).agg(
        F.avg("orders").alias("o"), F.avg("value").alias("v")
    )
    days = spark.range(1, horizon_days + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("forecast_date"))
    days = days.join(holidays, F.col("forecast_date") == F.col("hd"), "left").withColumn(
        "dow", F.dayofweek("forecast_date")
    )
    ro, rv = ratio["ro"] or 1.0, ratio["rv"] or 1.0
    out = days.join(F.broadcast(profile), "dow", "left")
    hol = F.col("hd").isNotNull()
    return out.select(
        "forecast_date",
        F.date_format("forecast_date", "EEEE").alias("day_name"),
        hol.alias("is_holiday"),
        (F.coalesce("o", F.lit(0.0)) * F.when(hol, F.lit(ro)).otherwise(F.lit(1.0))).alias("orders_forecast"),
        (F.coalesce("v", F.lit(0.0)) * F.when(hol, F.lit(rv)).otherwise(F.lit(1.0))).alias("value_forecast"),
    )
