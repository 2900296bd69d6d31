"""Exact money arithmetic.

Money arrives as doubles.  Each double is read at its shortest decimal form and
rounded half up to a fixed scale (Spark's double to decimal cast does exactly
that), and from there on all arithmetic is decimal, so sums, means and growth
rates are exact and do not depend on partitioning or summation order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions._cols import ColumnOrName, to_col

# Stored money: two places.
MONEY = "decimal(18,2)"
# Unit prices and discounts keep four places.
PRICE = "decimal(14,4)"
DISCOUNT = "decimal(7,4)"
# Room for any price or discount while a total is computed from it.
FACTOR = "decimal(18,4)"


def finite_or_null(col: ColumnOrName) -> Column:
    """A double with NaN and the infinities turned into null."""
    c = to_col(col)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def to_decimal(col: ColumnOrName, decimal_type: str) -> Column:
    """A double's shortest decimal form rounded half up to ``decimal_type``.

    NaN and infinity give null; a number too large for the type is an error.
    """
    return finite_or_null(col).cast(decimal_type)


def decimal_or_zero(col: ColumnOrName, decimal_type: str) -> Column:
    """``to_decimal`` with null, NaN and infinity counting as 0."""
    return F.coalesce(to_decimal(col, decimal_type), F.lit(0).cast(decimal_type))


def line_total(quantity: Column, unit_price: Column, discount: Column, total: Column) -> Column:
    """The trusted line total as ``decimal(18,2)``.

    A supplied total that is a number above 0 is kept, rounded half up to two
    places (tested before rounding, so 0.001 gives 0.00).  Otherwise the total is
    rebuilt as ``quantity * unit_price * (1 - discount)`` from the four-place
    price and discount, computed exactly and rounded half up to two places.  A
    discount above 1 gives a negative total, which is kept.

    ``quantity`` is an int, ``unit_price`` and ``discount`` are four-place
    decimals up to ``FACTOR``, all already defaulted; ``total`` is the raw
    double.  A total too large for the result is an error.
    """
    supplied_ok = F.coalesce(finite_or_null(total) > F.lit(0.0), F.lit(False))
    return F.when(supplied_ok, to_decimal(total, MONEY)).otherwise(computed_total(quantity, unit_price, discount))


def computed_total(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """``quantity * unit_price * (1 - discount)`` for an int and two four-place decimals, exact, rounded half up to two places."""
    # Whole ten-thousandths, so that no digit is cut off: 10,000 x 10,000 of them make one, a million make a cent.
    price = (unit_price * F.lit(10_000)).cast("decimal(18,0)")
    paid = (F.lit(10_000) - discount * F.lit(10_000)).cast("decimal(19,0)")
    cents = _half_up_quotient((quantity.cast("decimal(10,0)") * price).cast("decimal(28,0)") * paid, F.lit(1_000_000).cast("decimal(7,0)"))
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def _sign(col: Column) -> Column:
    return F.when(col < 0, F.lit(-1)).otherwise(F.lit(1))


def _half_up_quotient(num: Column, den: Column) -> Column:
    """``num / den`` for whole numbers, rounded half up (away from zero on a tie)."""
    q = F.call_function("div", F.abs(num) * 2 + F.abs(den), F.abs(den) * 2)
    return q * _sign(num) * _sign(den)


def _cents(col: Column) -> Column:
    """A two-place decimal as a whole number of cents."""
    return (col * F.lit(100)).cast("long")


def half_up_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """The exact mean ``total / count`` of money, rounded half up to two places.

    ``total`` is a sum of two-place decimals.  The division is done on whole
    cents, so no intermediate rounding can move the result.  Null when the
    count is 0 or null.
    """
    t = to_col(total)
    n = to_col(count).cast("long")
    cents = _half_up_quotient(_cents(t), n)
    return F.when(n > 0, (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY))


def half_up_ratio_pct(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``100 * num / den`` for two-place money, rounded half up to two places.

    Exact: the quotient is formed on whole cents.  Null when ``den`` is 0 or null.
    """
    n = _cents(to_col(num)).cast("decimal(20,0)")
    d = _cents(to_col(den)).cast("decimal(20,0)")
    hundredths = _half_up_quotient(n * F.lit(10_000), F.when(d != 0, d))
    return F.when(d != 0, (hundredths.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY))


def half_up_ratio(num: Column, den: Column) -> Column:
    """``num / den`` for whole-number decimals, rounded half up to four places; null when ``den`` is 0 or null."""
    steps = _half_up_quotient(num * F.lit(10_000), F.when(den != 0, den))
    return (steps.cast("decimal(20,0)") * F.lit(Decimal("0.0001"))).cast("decimal(18,4)")


def money_sum(col: ColumnOrName) -> Column:
    """Exact sum of two-place money, returned as ``decimal(18,2)``."""
    return F.sum(to_col(col)).cast(MONEY)
