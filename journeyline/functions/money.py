"""Exact money sums, half-up rounding and guarded ratios.

Summing doubles gives results that depend on partition order. Amounts are
therefore summed as decimals and converted to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used for money and credit arithmetic before the final rounding.
MONEY = "decimal(38,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """An amount as an exact decimal, for order-independent sums."""
    return _col(c).cast(MONEY)


def half_up(c: Column | str, digits: int = 2) -> Column:
    """Round half-up to ``digits`` places and return a double."""
    return F.round(_col(c).cast(MONEY), digits).cast("double")


def share(part: Column | str, whole: Column | str) -> Column:
    """part / whole of two amounts in whole cents, rounded half-up to 2 places; NULL for a NULL side or a zero whole.

    Worked out in whole numbers, since a quotient is itself rounded and could
    fall on another side of a half.
    """
    a, b = ((_col(c) * 100).cast("long") for c in (part, whole))
    hundredths = F.call_function("div", F.abs(a) * 200 + F.abs(b), F.abs(b) * 2)
    return F.when(b != 0, F.signum(a) * F.signum(b) * hundredths / 100)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL for a NULL side or a zero divisor."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den != F.lit(0.0), num / den)
