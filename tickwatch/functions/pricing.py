"""Price arithmetic of the detection rules, in doubles as the rules define it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_mid(bid: Column, ask: Column) -> Column:
    """(bid + ask) / 2 in doubles; null when either price is null."""
    return (bid.cast("double") + ask.cast("double")) / F.lit(2.0)


def relative_deviation(price: Column, mid: Column) -> Column:
    """|price - mid| / mid in doubles.

    A zero mid gives +infinity for a non-zero price and null for a zero price
    (IEEE would give NaN, which Spark orders above every number).
    """
    p = price.cast("double")
    return (
        F.when(mid == 0, F.when(p != 0, F.lit(float("inf"))))
        .otherwise(F.abs(p - mid) / mid)
    )


def severity_grade(deviation: Column, high: float) -> Column:
    """HIGH strictly above the high threshold, otherwise MEDIUM."""
    return F.when(deviation > F.lit(high), F.lit("HIGH")).otherwise(F.lit("MEDIUM"))


def price_text(price: Column) -> Column:
    """A DECIMAL(10,2) price as text with both decimals (38.50)."""
    return price.cast("string")


def mid_text(mid: Column) -> Column:
    """The mid rounded half up to cents, printed as the shortest double (38.5, 100.0)."""
    return F.round(mid, 2).cast("string")
