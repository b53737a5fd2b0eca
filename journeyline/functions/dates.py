"""Calendar helpers that give UTC results whatever the session time zone is.

Dates are derived from epoch microseconds, which do not depend on
``spark.sql.session.timeZone``; labels are then formatted from a ``DateType``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp (an instant)."""
    return F.timestamp_millis(_col(ms))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp; NULL stays NULL."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date_of_epoch_ms(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds; NULL stays NULL."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(utc_date(ts), "month")


def month_label_long(d: Column | str) -> Column:
    """'Jan 2023' style label of a date."""
    return F.date_format(_col(d), "MMM yyyy")


def month_label_short(d: Column | str) -> Column:
    """'Jan 23' style label of a date."""
    return F.date_format(_col(d), "MMM yy")


def month_key(d: Column | str) -> Column:
    """'2023-01' style label of a date."""
    return F.date_format(_col(d), "yyyy-MM")
