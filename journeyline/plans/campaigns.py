"""Outbound jobs: campaign KPIs, cohorts, zones and market sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from journeyline.operators import campaigns as ca
from journeyline.operators import market as mk
from journeyline.plans.common import campaigns, merchants


def value_per_company_touched(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.value_per_company_touched(campaigns(spark, data_dir))


def campaign_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.campaign_win_rate(campaigns(spark, data_dir))


def arr_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.arr_per_company(campaigns(spark, data_dir))


def icp_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.icp_targeting(campaigns(spark, data_dir))


def campaign_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.campaign_matrix(campaigns(spark, data_dir))


def cohort_best(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.cohort_scorecard(campaigns(spark, data_dir), ca.BEST_PERFORMERS)


def cohort_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.cohort_scorecard(campaigns(spark, data_dir), ca.GROWTH_POTENTIAL)


def cohort_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.cohort_scorecard(campaigns(spark, data_dir), ca.NEEDS_OPTIMIZATION)


def cohort_reconsider(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.cohort_scorecard(campaigns(spark, data_dir), ca.RECONSIDER)


def campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.campaign_totals(campaigns(spark, data_dir))


def campaign_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.campaign_vs_average(campaigns(spark, data_dir))


def campaign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.campaign_zones(campaigns(spark, data_dir))


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.zone_summary(campaigns(spark, data_dir))


def market_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.market_tiers(merchants(spark, data_dir))


def outreach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shop of the addressable market in the order and wave in which to write to it."""
    return mk.outreach_plan(merchants(spark, data_dir))


def opportunity_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.opportunity_sizing(merchants(spark, data_dir), campaigns(spark, data_dir))


def sales_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.sales_capacity(opportunity_sizing(spark, data_dir))


def growth_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.growth_gap(opportunity_sizing(spark, data_dir))
