"""Exact money arithmetic.

Prices carry at most two decimals, so they are summed as whole cents in
64-bit integers.  Sums, means and half-up rounding are then independent of
partitioning and summation order, and reproduce exactly in any SQL engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column) -> Column:
    """A price as whole cents (bigint); null stays null."""
    return F.round(_col(c) * 100).cast("bigint")


def from_cents(c: Column) -> Column:
    return c.cast("double") / 100


def cents_sum(c: str | Column) -> Column:
    """Exact sum of a price column, in cents."""
    return F.sum(cents(c))


def mean_price(c: str | Column) -> Column:
    """Mean of a price column over its non-null values; null when none.

    The cents are summed exactly; the division happens once, at the end.
    """
    return F.try_divide(cents_sum(c).cast("double"), F.count(_col(c))) / 100


def mean_from_parts(cents_total: Column, n: Column) -> Column:
    """Mean price from a cents total and a count (null when the count is 0)."""
    return F.try_divide(cents_total.cast("double"), n) / 100


def _div(a: Column, b: Column) -> Column:
    """Integer division of two integer columns, rounding toward zero."""
    return F.call_function("div", a, b)


def round_half_up_cents(num: Column, den: Column) -> Column:
    """``num / den`` rounded half up to whole units, for non-negative integers.

    Computed in integers as ``(2 * num + den) div (2 * den)``; null when
    ``den`` is 0 or null.
    """
    return F.when(den > 0, _div(num * 2 + den, den * 2))


def mean_price_rounded(cents_total: Column, n: Column) -> Column:
    """Mean price rounded half up to 2 decimals, from exact cents."""
    return from_cents(round_half_up_cents(cents_total, n))


def eur_to_usd(price_eur: str | Column, rate: str | Column) -> Column:
    """``round(price_eur / rate, 2)`` half up, for a rate with two decimals.

    Uses exact integer arithmetic on hundredths of the rate; null when the
    price or the rate is missing, or the rate is zero.
    """
    rate_c = cents(rate)
    num = _col(price_eur).cast("bigint") * 10000
    return from_cents(round_half_up_cents(num, rate_c))
