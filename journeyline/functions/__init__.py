"""Column expressions shared by the operators.

Every function here returns a ``pyspark.sql.Column`` built from Spark
built-ins, so it stays inside whole-stage code generation.
"""

from journeyline.functions.dates import (
    epoch_ms_to_timestamp,
    month_label_long,
    month_label_short,
    month_key,
    utc_date,
    utc_date_of_epoch_ms,
)
from journeyline.functions.money import half_up, ratio, share, to_money
from journeyline.functions.urls import (
    is_conversion,
    normalize_store,
    referrer_domain,
    traffic_source,
)

__all__ = [
    "epoch_ms_to_timestamp",
    "half_up",
    "is_conversion",
    "month_key",
    "month_label_long",
    "month_label_short",
    "normalize_store",
    "ratio",
    "referrer_domain",
    "share",
    "to_money",
    "traffic_source",
    "utc_date",
    "utc_date_of_epoch_ms",
]
