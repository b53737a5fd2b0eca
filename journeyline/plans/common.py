"""Inputs and settings shared by the jobs.

Settings are read from the Spark session so a deployment can change them
without code changes:

- ``journeyline.own.domain``: the brand's own domain; referrers containing it
  count as direct traffic (default ``larkfield.example``).
- ``journeyline.orders.since``: first order date of journeys (default 2023-01-01).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from journeyline.operators import attribution as attr
from journeyline.operators import journeys as jo
from journeyline.operators.orders import DEFAULT_SINCE
from journeyline.sources.tables import read_table

DEFAULT_OWN_DOMAIN = "larkfield.example"


def setting(spark: SparkSession, key: str, default: str) -> str:
    value = spark.conf.get(key, None)
    return value if value else default


def own_domain(spark: SparkSession) -> str:
    return setting(spark, "journeyline.own.domain", DEFAULT_OWN_DOMAIN)


def since(spark: SparkSession) -> str:
    return setting(spark, "journeyline.orders.since", DEFAULT_SINCE)


def pixel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pixel_events")


def campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_groups")


def merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merchants")


def journeys(spark: SparkSession, data_dir: str) -> jo.Journeys:
    return jo.build_journeys(pixel(spark, data_dir), own_domain(spark), since=since(spark))


def weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.u_shaped_weights(journeys(spark, data_dir).sessions)


def credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.normalize_weights(weights(spark, data_dir))


def by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.revenue_by_source(credits(spark, data_dir))
