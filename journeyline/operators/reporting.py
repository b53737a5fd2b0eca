"""Display strings for report values.

Amounts are rounded half-up as exact decimals first, so ``format_number``
only adds separators and never rounds on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeyline.functions.money import MONEY


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def usd(amount: Column, digits: int = 2) -> Column:
    """'$1,234.50' style; negative amounts as '-$1,234.50'; NULL stays NULL."""
    a = _money(amount)
    sign = F.when(a < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(a.isNotNull(), F.concat(sign, F.lit("$"), F.format_number(F.round(F.abs(a), digits), digits)))


def usd_thousands(amount: Column) -> Column:
    """'$2,190k' style: thousands rounded half-up to a whole number."""
    a = _money(amount)
    sign = F.when(a < 0, F.lit("-")).otherwise(F.lit(""))
    k = F.round(F.abs(a) / F.lit(1000), 0)
    return F.when(a.isNotNull(), F.concat(sign, F.lit("$"), F.format_number(k, 0), F.lit("k")))


def percent(fraction: Column, digits: int = 1) -> Column:
    """A fraction as '56.0%' style, half-up."""
    p = F.round(_money(fraction) * F.lit(100), digits)
    return F.when(p.isNotNull(), F.concat(F.format_number(p, digits), F.lit("%")))


def format_report_values(report: DataFrame) -> DataFrame:
    """The attribution report's amounts and shares as display strings."""
    return report.select(
        "source_group",
        usd(F.col("attributed_revenue"), 2).alias("revenue_usd"),
        usd(F.col("attributed_revenue"), 0).alias("revenue_usd0"),
        usd_thousands(F.col("attributed_revenue")).alias("revenue_usd0k"),
        percent(F.col("percentage_total"), 1).alias("share_pct"),
    )
