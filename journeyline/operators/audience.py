"""Active visitors of any period, from one stored summary for each store and day.

A summary holds a sketch of the day's addresses. Sketches of several days can be
merged without counting an address twice, so a week or a month needs no events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeyline.functions import normalize_store, utc_date_of_epoch_ms

#: Binary logarithm of a sketch's size; 14 gives a standard error below 1 %.
PRECISION = 14


def daily_visitors(pixel: DataFrame) -> DataFrame:
    """store, event_date, ``events`` (distinct, exact) and ``visitors`` (a sketch) for each store and UTC date.

    Events without an address or a time are left out; repeated rows change nothing.
    """
    rows = pixel.filter("ip is not null and timestamp_ms is not null").select(
        normalize_store("shop_url").alias("store"), utc_date_of_epoch_ms("timestamp_ms").alias("event_date"), "event_id", "ip"
    )
    return rows.groupBy("store", "event_date").agg(
        F.count_distinct("event_id").alias("events"), F.hll_sketch_agg("ip", PRECISION).alias("visitors")
    )


def active_visitors(daily: DataFrame, periods: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """For each day of each store, the estimated visitors of the ``periods`` (in calendar days) that end with it."""
    later = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("days")
    spread = daily.select("store", "event_date", "events", "visitors", later)
    spread = spread.withColumns(
        {"event_date": F.date_add("event_date", F.col("days")), "events": F.when(F.col("days") == 0, F.col("events"))}
    )
    merged = [F.hll_union_agg(F.when(F.col("days") < n, F.col("visitors"))).alias(f"visitors_{n}d") for n in periods]
    found = spread.groupBy("store", "event_date").agg(F.max("events").alias("events"), *merged).filter("events is not null")
    return found.select("store", "event_date", "events", *[F.hll_sketch_estimate(f"visitors_{n}d").alias(f"visitors_{n}d") for n in periods])
