"""Outbound campaign efficiency, cohorts and chart zones.

Every KPI is a ratio of two count columns, unrounded, and NULL when a side is
NULL or the divisor is 0. Per-campaign tables sort by their second column,
not by the ratio. Portfolio ("blended") KPIs are ratios of sums, not means of
per-campaign ratios.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeyline.functions import ratio

# Short names of the campaign columns the KPIs use.
CAMPAIGN = "campaign_group"
COMPANIES = "nb_companies_touched"
PIPELINE = "pipeline_opp_amount_from_ob_all_time"
ARR = "new_arr_from_ob_all_time"
ICP = "nb_companies_touched_icp"
CUSTOMERS = "nb_customers_from_ob_all_time"

# Named cohorts of the outbound report (exact, case-sensitive names).
BEST_PERFORMERS = ["Spring reactivation", "Founder intro sequence"]
GROWTH_POTENTIAL = ["Wholesale buyers", "Cafe owners pilot"]
NEEDS_OPTIMIZATION = ["Mass retail blast", "Lookalike import"]
RECONSIDER = ["Trade show follow-up", "Webinar attendees", "Cold list Q3", "Referral partners"]

# Chart zones: (label, companies low, companies high, value low, value high),
# bounds inclusive, checked in this order.
ZONES = [
    ("Optimization Needed", 15_000, 20_000, 3, 12),
    ("Best Overall Performers", 7_000, 13_000, 12, 27),
    ("Growth Potential", 1_000, 6_000, 22, 30),
    ("Reconsider", 0, 5_000, 0, 15),
]


def _c(name: str) -> Column:
    return F.col(name)


def _per_campaign(campaigns: DataFrame, cols: list[Column], sort_by: str) -> DataFrame:
    return campaigns.select(*cols).orderBy(F.col(sort_by).desc_nulls_last(), F.col("campaign").asc_nulls_last())


def value_per_company_touched(campaigns: DataFrame) -> DataFrame:
    """Pipeline value created per company touched, per campaign."""
    return _per_campaign(
        campaigns,
        [
            _c(CAMPAIGN).alias("campaign"),
            _c(PIPELINE).alias("pipeline_value_created"),
            _c(COMPANIES).alias("companies_touched"),
            ratio(PIPELINE, COMPANIES).alias("pipeline_value_per_company_touched"),
        ],
        "pipeline_value_created",
    )


def campaign_win_rate(campaigns: DataFrame) -> DataFrame:
    """Share of pipeline value that became new ARR, per campaign."""
    return _per_campaign(
        campaigns,
        [
            _c(CAMPAIGN).alias("campaign"),
            _c(PIPELINE).alias("pipeline_value_created"),
            _c(ARR).alias("arr_value_created"),
            ratio(ARR, PIPELINE).alias("pipeline_revenue_win_rate"),
        ],
        "pipeline_value_created",
    )


def arr_per_company(campaigns: DataFrame) -> DataFrame:
    """New ARR per company touched, per campaign."""
    return _per_campaign(
        campaigns,
        [
            _c(CAMPAIGN).alias("campaign"),
            _c(ARR).alias("arr_value_created"),
            _c(COMPANIES).alias("companies_touched"),
            ratio(ARR, COMPANIES).alias("arr_per_company_touched"),
        ],
        "arr_value_created",
    )


def icp_targeting(campaigns: DataFrame) -> DataFrame:
    """Share of touched companies that fit the ideal customer profile, per campaign."""
    return _per_campaign(
        campaigns,
        [
            _c(CAMPAIGN).alias("campaign"),
            _c(COMPANIES).alias("companies_touched"),
            _c(ICP).alias("icp_companies_touched"),
            ratio(ICP, COMPANIES).alias("icp_targeting_accuracy"),
        ],
        "companies_touched",
    )


def campaign_matrix(campaigns: DataFrame) -> DataFrame:
    """Reach, pipeline and efficiency per campaign, widest reach first."""
    return _per_campaign(
        campaigns,
        [
            _c(CAMPAIGN).alias("campaign"),
            _c(COMPANIES).alias("companies_touched"),
            _c(PIPELINE).alias("pipeline_value_created"),
            ratio(PIPELINE, COMPANIES).alias("pipeline_value_per_company"),
        ],
        "companies_touched",
    )


def cohort_scorecard(campaigns: DataFrame, names: list[str]) -> DataFrame:
    """Scorecard of the campaigns named exactly in ``names``; absent names give no row."""
    chosen = campaigns.filter(F.col(CAMPAIGN).isin(names))
    return _per_campaign(
        chosen,
        [
            _c(CAMPAIGN).alias("campaign"),
            _c(COMPANIES).alias("companies_touched"),
            _c(PIPELINE).alias("pipeline_value_created"),
            ratio(PIPELINE, COMPANIES).alias("pipeline_value_per_company"),
            _c(ARR).alias("arr_value_created"),
            _c(CUSTOMERS).alias("accounts_acquired"),
            ratio(ARR, CUSTOMERS).alias("avg_deal_size"),
        ],
        "companies_touched",
    )


def campaign_totals(campaigns: DataFrame) -> DataFrame:
    """Portfolio sums and the four blended KPIs, each a ratio of sums."""
    agg = campaigns.agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum(COMPANIES).alias("companies_touched"),
        F.sum(PIPELINE).alias("pipeline_value_created"),
        F.sum(ARR).alias("arr_value_created"),
        F.sum(ICP).alias("icp_companies_touched"),
        F.sum(CUSTOMERS).alias("accounts_acquired"),
        F.avg(COMPANIES).alias("mean_companies_touched"),
    )
    return agg.select(
        "campaigns",
        "companies_touched",
        "pipeline_value_created",
        "arr_value_created",
        "icp_companies_touched",
        "accounts_acquired",
        ratio("pipeline_value_created", "companies_touched").alias("pipeline_per_company"),
        ratio("arr_value_created", "pipeline_value_created").alias("win_rate"),
        ratio("arr_value_created", "companies_touched").alias("arr_per_company"),
        ratio("icp_companies_touched", "companies_touched").alias("icp_accuracy"),
        F.col("mean_companies_touched").cast("double").alias("mean_companies_touched"),
    )


def campaign_vs_average(campaigns: DataFrame) -> DataFrame:
    """Each campaign against mean reach and blended efficiency, the chart's guide lines.

    The guide lines are global aggregates evaluated once as scalar subqueries.
    """
    mean_companies = campaigns.agg(F.avg(COMPANIES).cast("double")).scalar()
    blended = campaigns.agg(ratio(F.sum(PIPELINE), F.sum(COMPANIES))).scalar()
    value = ratio(PIPELINE, COMPANIES)
    return campaigns.select(
        _c(CAMPAIGN).alias("campaign"),
        _c(COMPANIES).alias("companies_touched"),
        value.alias("value_per_company"),
        mean_companies.alias("mean_companies"),
        blended.alias("blended_value"),
    ).select(
        "*",
        (F.col("companies_touched") >= F.col("mean_companies")).alias("above_avg_scale"),
        (F.col("value_per_company") >= F.col("blended_value")).alias("above_avg_efficiency"),
    )


def zone_of(companies: Column, value: Column, zones=ZONES) -> Column:
    """Label of the first zone whose inclusive rectangle holds the point, else NULL."""
    expr = None
    for label, c_lo, c_hi, v_lo, v_hi in zones:
        inside = companies.between(c_lo, c_hi) & value.between(v_lo, v_hi)
        expr = F.when(inside, F.lit(label)) if expr is None else expr.when(inside, F.lit(label))
    return expr


def campaign_zones(campaigns: DataFrame, zones=ZONES) -> DataFrame:
    """Each campaign's chart zone, or NULL when it falls in none."""
    value = ratio(PIPELINE, COMPANIES)
    return campaigns.select(
        _c(CAMPAIGN).alias("campaign"),
        _c(COMPANIES).alias("companies_touched"),
        value.alias("value_per_company"),
        zone_of(F.col(COMPANIES), value, zones).alias("zone"),
    )


def zone_summary(campaigns: DataFrame, zones=ZONES) -> DataFrame:
    """Campaign count, sums and blended efficiency per chart zone (NULL zone included)."""
    zoned = campaigns.withColumn("zone", zone_of(F.col(COMPANIES), ratio(PIPELINE, COMPANIES), zones))
    agg = zoned.groupBy("zone").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum(COMPANIES).alias("companies_touched"),
        F.sum(PIPELINE).alias("pipeline_value_created"),
        F.sum(ARR).alias("arr_value_created"),
    )
    return agg.select(
        "zone",
        "campaigns",
        "companies_touched",
        "pipeline_value_created",
        "arr_value_created",
        ratio("pipeline_value_created", "companies_touched").alias("value_per_company"),
    )
