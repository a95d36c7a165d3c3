"""Cent-exact money.

Prices travel as doubles. Summing doubles gives totals whose last digits depend
on row order, so every sum here first rounds each value to cents as a
DECIMAL(28,2), adds exactly, and returns a double. NaN, infinities and values
too large for the decimal count as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(28,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: Column | str) -> Column:
    """A double amount rounded half away from zero to cents, as DECIMAL(28,2)."""
    return _col(amount).try_cast(CENTS)


def cents_sum(amount: Column | str) -> Column:
    """Aggregate: exact cent sum of the non-null amounts as a double; null when there are none."""
    return F.sum(cents(amount)).cast("double")


def line_total(unit_price: Column | str, quantity: Column | str) -> Column:
    """Unit price times quantity rounded to cents, half away from zero on the decimal value.

    Null when an input is null or the price is no finite number.
    """
    price, units = _col(unit_price), _col(quantity).cast("decimal(10,0)")

    def exact(digits: str) -> Column:
        # The product keeps all digits of the price, so it is rounded once.
        return F.round(price.try_cast(digits) * units, 2).cast("double")

    # From 1e13 on a double has fewer digits after the point, and from 1e18 on none that cents could change.
    finite = F.when(F.abs(price) < F.lit(float("inf")), price)
    return F.coalesce(exact("decimal(27,14)"), exact("decimal(24,6)"), finite * units.cast("double"))
