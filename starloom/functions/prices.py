"""Exact decimal price arithmetic for line items.

Prices are ``DECIMAL(15,2)`` and discount and tax are rates in the same type.
Products are kept exact (no per-row rounding); a null rate makes the result
null, as SQL arithmetic does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one() -> Column:
    """The exact decimal 1 used in rate arithmetic."""
    return F.lit(1).cast("decimal(1,0)")


def discounted_price(price: Column | str = "l_extendedprice", discount: Column | str = "l_discount") -> Column:
    """``price * (1 - discount)``, exact: DECIMAL(32,4) for DECIMAL(15,2) inputs."""
    price, discount = F.col(price) if isinstance(price, str) else price, F.col(discount) if isinstance(discount, str) else discount
    return (price * (one() - discount)).cast("decimal(32,4)")


def charged_price(
    price: Column | str = "l_extendedprice",
    discount: Column | str = "l_discount",
    tax: Column | str = "l_tax",
) -> Column:
    """``price * (1 - discount) * (1 + tax)``, exact: DECIMAL(38,6)."""
    tax = F.col(tax) if isinstance(tax, str) else tax
    return (discounted_price(price, discount) * (one() + tax)).cast("decimal(38,6)")
