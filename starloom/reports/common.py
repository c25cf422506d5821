"""Shared building blocks of the reports: typed sources and revenue expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.prices import discounted_price
from ..sources.tables import distinct_orders, read_table


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def orders(spark: SparkSession, folder: str, condition: Column | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Order headers that meet the condition, with exact repeats removed (one row per order key)."""
    return distinct_orders(read_table(spark, folder, "order_headers"), condition, columns)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def customer_nation(spark: SparkSession, folder: str) -> DataFrame:
    """One nation per customer key; a key landed twice keeps one nation."""
    return (
        read_table(spark, folder, "cust_accounts")
        .groupBy("c_custkey")
        .agg(F.max("c_nationkey").alias("c_nationkey"))
    )


def revenue() -> Column:
    """``l_extendedprice * (1 - l_discount)``, exact."""
    return discounted_price("l_extendedprice", "l_discount")


def sum_revenue(alias: str = "revenue") -> Column:
    return F.sum(revenue()).cast("decimal(38,4)").alias(alias)


def mean_as_double(c: str) -> Column:
    """Exact decimal sum over the non-null values, divided as a double."""
    return (F.sum(F.col(c)).cast("double") / F.count(F.col(c))).alias(c)


def first_of_month(c: str | Column) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")
