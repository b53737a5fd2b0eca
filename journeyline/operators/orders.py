"""Orders: conversion rows, the two deduplication rules and monthly revenue.

Two rules pick an order's row, and they can disagree:

- Monthly reports take the first conversion row by *processed time* (the
  shop's clock), with no date cutoff.
- Journeys keep orders processed on or after a cutoff date, then take the
  first conversion row by *event time* (the tracker's clock).

Ties are broken by ``event_id``; a NULL time sorts first. Picking one row per
order is an aggregate (``min_by`` over a sort key), which Spark combines
map-side, so an order with very many rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeyline.functions import (
    epoch_ms_to_timestamp,
    half_up,
    is_conversion,
    month_key,
    month_label_long,
    month_label_short,
    normalize_store,
    to_money,
    utc_date,
)
from journeyline.operators.numbering import numbered

DEFAULT_SINCE = "2023-01-01"


def conversion_rows(pixel: DataFrame) -> DataFrame:
    """Pixel rows that confirm an order; repeated rows are kept."""
    return pixel.filter(is_conversion("order_id", "page_path"))


def _nulls_first_key(*cols: str) -> Column:
    """Sort key ordering NULLs of the first column first, then the rest ascending."""
    first = cols[0]
    return F.struct(F.col(first).isNotNull().alias("_has"), *[F.col(c) for c in cols])


def first_row_per_order(rows: DataFrame, time_col: str, fields: list[str]) -> DataFrame:
    """One row per ``order_id``: the row first by ``time_col`` (NULL first), then ``event_id``.

    Returns ``order_id`` plus ``fields``.
    """
    picked = rows.groupBy("order_id").agg(
        F.min_by(
            F.struct(*[F.col(c) for c in fields]),
            _nulls_first_key(time_col, "event_id"),
        ).alias("_row")
    )
    return picked.select("order_id", *[F.col(f"_row.{c}").alias(c) for c in fields])


def order_events(pixel: DataFrame) -> DataFrame:
    """Every conversion row with its store, order date, month label and sequence number.

    ``row_num`` numbers the rows of each order from 1 by processed time (NULL
    first), ties by ``event_id``. Repeated copies of one row take consecutive
    numbers.
    """
    conv = conversion_rows(pixel).select("event_id", "order_id", "processed_at", "shop_url", "order_total")
    by_time = [F.col("processed_at").asc_nulls_first(), F.col("event_id").asc_nulls_first()]
    order_date = utc_date("processed_at")
    return numbered(conv, ["order_id"], by_time, "row_num").select(
        "event_id",
        normalize_store("shop_url").alias("store"),
        "order_id",
        order_date.alias("order_date"),
        month_label_long(order_date).alias("order_month"),
        "order_total",
        F.col("row_num").cast("int").alias("row_num"),
    )


def first_order_rows(pixel: DataFrame) -> DataFrame:
    """The ``row_num = 1`` rows of ``order_events``: one per order, by processed time.

    Columns: order_id, event_id, store, processed_at, order_date, order_total.
    """
    first = first_row_per_order(
        conversion_rows(pixel), "processed_at", ["event_id", "processed_at", "shop_url", "order_total"]
    )
    return first.select(
        "order_id",
        "event_id",
        normalize_store("shop_url").alias("store"),
        "processed_at",
        utc_date("processed_at").alias("order_date"),
        "order_total",
    )


def _rows_since(pixel: DataFrame, since: str) -> DataFrame:
    return conversion_rows(pixel).filter(utc_date("processed_at") >= F.lit(since).cast("date"))


def order_stores(pixel: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """``order_id`` and ``store`` of every unique order, from the same row as in ``unique_orders``."""
    first = first_row_per_order(_rows_since(pixel, since), "timestamp_ms", ["shop_url"])
    return first.select("order_id", normalize_store("shop_url").alias("store"))


def unique_orders(pixel: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """One row per order processed on or after ``since`` (UTC date), first by event time.

    The cutoff applies before the choice, so a row processed before ``since``
    can never be chosen. Orders with a NULL IP or total stay.
    """
    kept = _rows_since(pixel, since)
    first = first_row_per_order(kept, "timestamp_ms", ["event_id", "timestamp_ms", "processed_at", "order_total", "ip"])
    return first.select(
        "order_id",
        epoch_ms_to_timestamp("timestamp_ms").alias("order_timestamp"),
        F.col("processed_at").alias("order_datetime"),
        "order_total",
        month_key(utc_date("processed_at")).alias("order_month"),
        "ip",
        "event_id",
    )


def _monthly(first_rows: DataFrame, label, count_expr: Column) -> DataFrame:
    month = F.trunc(F.col("order_date"), "month")
    total = F.sum(to_money("order_total"))
    grouped = first_rows.groupBy("store", month.alias("_month")).agg(
        count_expr.alias("order_count"), total.alias("_sum")
    )
    return grouped.orderBy(F.col("store").asc_nulls_first(), F.col("_month").asc_nulls_first()).select(
        "store",
        label(F.col("_month")).alias("order_month"),
        "order_count",
        half_up("_sum").alias("total_revenue"),
        half_up(F.col("_sum") / F.col("order_count")).alias("avg_order_value"),
    )


def monthly_orders(pixel: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per store and month ('Jan 23' labels).

    Uses the first row of each order by processed time; a NULL processed time
    is its own NULL month. Sorted by store, then month, NULLs first.
    """
    return _monthly(first_order_rows(pixel), month_label_short, F.count(F.lit(1)))


def monthly_orders_report(pixel: DataFrame) -> DataFrame:
    """The report's monthly table: distinct orders per store and month ('Jan 2023' labels)."""
    return _monthly(first_order_rows(pixel), month_label_long, F.count_distinct("order_id"))


def monthly_report_from_order_events(order_events: DataFrame) -> DataFrame:
    """The monthly report computed from a stored ``order_events`` table (its ``row_num = 1`` rows)."""
    first = order_events.filter(F.col("row_num") == 1).select("order_id", "store", "order_date", "order_total")
    return _monthly(first, month_label_long, F.count_distinct("order_id"))


def monthly_orders_totals(pixel: DataFrame) -> DataFrame:
    """The monthly report plus a last grand-total row whose average is computed from the totals."""
    first = first_order_rows(pixel)
    rows = _monthly(first, month_label_long, F.count_distinct("order_id")).withColumn("is_total", F.lit(False))
    total = first.agg(F.count(F.lit(1)).alias("order_count"), F.sum(to_money("order_total")).alias("_sum")).select(
        F.lit(None).cast("string").alias("store"),
        F.lit(None).cast("string").alias("order_month"),
        "order_count",
        half_up("_sum").alias("total_revenue"),
        half_up(F.col("_sum") / F.col("order_count")).alias("avg_order_value"),
        F.lit(True).alias("is_total"),
    )
    return rows.unionByName(total)


def order_dedup_disagreement(pixel: DataFrame) -> DataFrame:
    """Orders whose first conversion row by processed time differs from the first by event time."""
    conv = conversion_rows(pixel)
    fields = [F.col("event_id"), F.col("order_total"), F.col("processed_at")]
    picked = conv.groupBy("order_id").agg(
        F.min_by(F.struct(*fields), _nulls_first_key("processed_at", "event_id")).alias("p"),
        F.min_by(F.struct(*fields), _nulls_first_key("timestamp_ms", "event_id")).alias("e"),
    )
    return picked.filter(F.col("p.event_id") != F.col("e.event_id")).select(
        "order_id",
        F.col("p.event_id").alias("processed_first_event_id"),
        F.col("e.event_id").alias("event_first_event_id"),
        F.col("p.order_total").alias("processed_first_total"),
        F.col("e.order_total").alias("event_first_total"),
        F.col("p.processed_at").alias("processed_first_at"),
        F.col("e.processed_at").alias("event_first_processed_at"),
    )


def order_duplicate_profile(pixel: DataFrame) -> DataFrame:
    """Orders by how many conversion rows they carry, and how many show several totals."""
    per_order = conversion_rows(pixel).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows_per_order"),
        F.count_distinct("order_total").alias("_totals"),
    )
    return (
        per_order.groupBy("rows_per_order")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("_totals") > 1).alias("distinct_totals_orders"),
        )
        .orderBy("rows_per_order")
    )


def repeat_purchases(pixel: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many buyers come back, and what they have spent by then.

    A buyer is an address. Orders whose first row by processed time lacks the
    address or the time are left out. ``buyers`` is the size of the cohort, and
    ``revenue_per_buyer`` counts all revenue up to the month. Each buyer is one
    row a month before rows of different months meet, so a busy address stays small.
    """
    first = first_row_per_order(conversion_rows(pixel), "processed_at", ["ip", "processed_at", "order_total"])
    date = utc_date("processed_at")
    months = first.filter("ip is not null and processed_at is not null").groupBy(
        "ip", (F.year(date) * 12 + F.month(date) - 1).alias("month")
    )
    months = months.agg(F.count(F.lit(1)).alias("orders"), F.sum(to_money("order_total")).alias("revenue"))
    started = F.min("month").over(Window.partitionBy("ip"))
    cohorts = months.withColumn("started", started).groupBy("started", (F.col("month") - F.col("started")).alias("months_later"))
    found = cohorts.agg(
        F.count(F.lit(1)).alias("active_buyers"),
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
    )
    so_far = Window.partitionBy("started").orderBy("months_later")
    buyers = F.first("active_buyers").over(so_far)
    return found.select(
        F.format_string("%04d-%02d", F.floor(F.col("started") / 12), F.col("started") % 12 + 1).alias("cohort_month"),
        "months_later",
        buyers.alias("buyers"),
        "active_buyers",
        "orders",
        F.col("revenue").cast("double").alias("revenue"),
        (F.sum("revenue").over(so_far).cast("double") / buyers).alias("revenue_per_buyer"),
    )


def approx_order_value_quantiles(pixel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per store.

    Over each order's first row by processed time with a non-NULL total.
    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a large store does not need its values in one place.
    """
    orders = first_order_rows(pixel).filter(F.col("order_total").isNotNull())
    q = F.percentile_approx("order_total", [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("store").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "store",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
