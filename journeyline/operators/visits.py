"""Visits: all activity of an address, split where it pauses, whether or not it ends in a purchase.

A visit starts at an address's first event and after every pause of more than
1,800 whole seconds. Unlike the sessions of an order's journey, visits do not
depend on orders, so they tell how often a source brings a sale at all.

Time is cut into slices as wide as the longest pause inside a visit. Events of
one address in one slice always share a visit, so they are combined map-side
into one small row, and only these rows are put in order. An address that is
always busy has one row for each half hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeyline.functions import half_up, to_money, traffic_source
from journeyline.operators.journeys import NEW_SESSION_GAP_MS
from journeyline.operators.orders import conversion_rows, first_row_per_order


def visit_orders(pixel: DataFrame) -> DataFrame:
    """Each order at the address and time of its earliest conversion row that has both, ties by ``event_id``.

    There is no date cutoff. Columns: order_id, ip, timestamp_ms, order_total.
    """
    placed = conversion_rows(pixel.filter("ip is not null and timestamp_ms is not null"))
    return first_row_per_order(placed, "timestamp_ms", ["ip", "timestamp_ms", "order_total"])


def half_hour() -> Column:
    """The slice of time of an event, as wide as the longest pause inside a visit."""
    return F.floor(F.col("timestamp_ms") / F.lit(NEW_SESSION_GAP_MS)).alias("slice")


def with_visit_numbers(slices: DataFrame) -> DataFrame:
    """Add ``visit_number`` to rows of one address and slice with their first ``entry`` and last ``end_ms``."""
    by_ip = Window.partitionBy("ip").orderBy("slice")
    pause = F.col("entry.timestamp_ms") - F.lag("end_ms").over(by_ip)
    slices = slices.withColumn("opens", F.when(pause < NEW_SESSION_GAP_MS, 0).otherwise(1))
    return slices.withColumn("visit_number", F.sum("opens").over(by_ip))


def visits(pixel: DataFrame, own_domain: str) -> DataFrame:
    """One row per visit, numbered from 1 for each address.

    ``source`` is that of the earliest event, ties by ``event_id``. An order
    belongs to the visit of its earliest conversion row. ``revenue`` is exact,
    and NULL if no order has a total. Events without an address or a time are
    left out. Repeated rows change nothing.

    Columns: ip, visit_number, source, start_ms, end_ms, saw_product, saw_cart,
    orders, revenue.
    """
    number = half_hour()
    source = traffic_source("utm_source", "page_referrer", own_domain).alias("source")
    events = pixel.filter("ip is not null and timestamp_ms is not null").select(
        "ip",
        number,
        F.struct("timestamp_ms", "event_id", source).alias("entry"),
        (F.col("event_name") == "product_viewed").alias("product"),
        (F.col("event_name") == "cart_viewed").alias("cart"),
    )
    orders = visit_orders(pixel).select("ip", number, F.lit(1).alias("order"), to_money("order_total").alias("revenue"))
    slices = events.unionByName(orders, allowMissingColumns=True).groupBy("ip", "slice").agg(
        F.min("entry").alias("entry"),
        F.max("entry.timestamp_ms").alias("end_ms"),
        F.bool_or("product").alias("saw_product"),
        F.bool_or("cart").alias("saw_cart"),
        F.count("order").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    found = with_visit_numbers(slices).groupBy("ip", "visit_number").agg(
        F.min("entry").alias("entry"),
        F.max("end_ms").alias("end_ms"),
        F.coalesce(F.bool_or("saw_product"), F.lit(False)).alias("saw_product"),
        F.coalesce(F.bool_or("saw_cart"), F.lit(False)).alias("saw_cart"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    place = [F.col("entry.source").alias("source"), F.col("entry.timestamp_ms").alias("start_ms")]
    return found.select("ip", "visit_number", *place, "end_ms", "saw_product", "saw_cart", "orders", "revenue")


def visit_funnel(visits: DataFrame) -> DataFrame:
    """Per source, how many visits reach a product, the cart and a purchase, with the orders and their revenue."""
    bought = F.col("orders") > 0
    found = visits.groupBy("source").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if("saw_product").alias("product_visits"),
        F.count_if("saw_cart").alias("cart_visits"),
        F.count_if(bought).alias("buying_visits"),
        F.sum("orders").alias("orders"),
        half_up(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"),
    )
    rate = (F.col("buying_visits") / F.col("visits")).alias("conversion_rate")
    counts = ["visits", "product_visits", "cart_visits", "buying_visits"]
    return found.select("source", *counts, rate, "orders", "revenue")
