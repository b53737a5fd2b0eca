"""Order jobs: order events, unique orders, monthly revenue and order audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from journeyline.operators import events as ev
from journeyline.operators import orders as od
from journeyline.plans.common import pixel, since
from journeyline.sources.store import TableStore


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source job: every conversion row with store, date, month and row number; stored as ``order_events``."""
    return TableStore.for_data(spark, data_dir).write("order_events", od.order_events(pixel(spark, data_dir)))


def unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order processed since the cutoff, first by event time."""
    return od.unique_orders(pixel(spark, data_dir), since(spark))


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source job: orders, revenue and AOV per store and month; stored as ``monthly_orders``."""
    return TableStore.for_data(spark, data_dir).write("monthly_orders", od.monthly_orders(pixel(spark, data_dir)), ordered=True)


def monthly_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.monthly_orders_report(pixel(spark, data_dir))


def monthly_orders_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.monthly_orders_totals(pixel(spark, data_dir))


def order_dedup_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.order_dedup_disagreement(pixel(spark, data_dir))


def order_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.order_duplicate_profile(pixel(spark, data_dir))


def repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buyers come back, by month of first purchase."""
    return od.repeat_purchases(pixel(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.approx_order_value_quantiles(pixel(spark, data_dir))


def normalize_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.store_names(pixel(spark, data_dir))


def store_url_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.store_url_variants(pixel(spark, data_dir))
