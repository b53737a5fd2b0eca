"""Addressable-market tiers and opportunity sizing.

Tiers split merchants by yearly gross merchandise value (GMV) into half-open
ranges, the last one closed. Sizing multiplies the number of merchants in the
tiers by a value per company and the blended win rate of the campaigns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeyline.functions import ratio
from journeyline.operators.campaigns import ARR, COMPANIES, PIPELINE
from journeyline.operators.numbering import numbered

# GMV tiers: (label, low inclusive, high exclusive); the last high is inclusive.
GMV_TIERS = [
    ("$1-5M", 1_000_000, 5_000_000),
    ("$5-10M", 5_000_000, 10_000_000),
    ("$10-50M", 10_000_000, 50_000_000),
    ("$50-100M", 50_000_000, 100_000_000),
    ("$100-500M", 100_000_000, 500_000_000),
]

OPTIMISTIC_VALUE_PER_COMPANY = 17.0
SALES_REPS = 7
QUOTA_PER_REP = 600_000
CURRENT_ARR = 3_000_000
TARGET_ARR = 10_000_000


def _tier(gmv, tiers=GMV_TIERS):
    expr = None
    last = len(tiers) - 1
    for i, (label, lo, hi) in enumerate(tiers):
        inside = (gmv >= F.lit(lo)) & ((gmv <= F.lit(hi)) if i == last else (gmv < F.lit(hi)))
        expr = F.when(inside, F.lit(label)) if expr is None else expr.when(inside, F.lit(label))
    return expr


def _tier_order(label, tiers=GMV_TIERS):
    expr = None
    for i, (name, _, _) in enumerate(tiers):
        expr = F.when(label == F.lit(name), F.lit(i)) if expr is None else expr.when(label == F.lit(name), F.lit(i))
    return expr


def market_tiers(merchants: DataFrame, tiers=GMV_TIERS) -> DataFrame:
    """Merchants and their share in each GMV tier that has any, in tier order."""
    tiered = merchants.select(_tier(F.col("gmv"), tiers).alias("gmv_category")).filter(
        F.col("gmv_category").isNotNull()
    )
    counts = tiered.groupBy("gmv_category").agg(F.count(F.lit(1)).alias("merchants"))
    everything = F.sum("merchants").over(Window.partitionBy())
    return (
        counts.withColumn("share", F.col("merchants") / everything)
        .orderBy(_tier_order(F.col("gmv_category"), tiers))
        .select("gmv_category", "merchants", "share")
    )


def outreach_plan(merchants: DataFrame, wave_size: int = 15_000, tiers=GMV_TIERS) -> DataFrame:
    """Every shop of the addressable market once, largest first, in waves of ``wave_size``.

    Listings are of one shop if their domains differ only in case and outer
    white space. A shop's GMV, country and category are each its newest known
    value. Columns: store_domain, listings, gmv, country, category,
    gmv_category, position, wave.
    """
    domain = F.lower(F.btrim(F.col("store_domain"), F.lit("\t\n\x0b\x0c\r ")))
    newest = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("observed_at", "merchant_id"))).alias(c)
    shops = merchants.withColumn("store_domain", domain).filter(F.col("store_domain") != "").groupBy("store_domain")
    shops = shops.agg(F.count(F.lit(1)).alias("listings"), *map(newest, ["gmv", "country", "category"]))
    shops = shops.withColumn("gmv_category", _tier(F.col("gmv"), tiers)).filter(F.col("gmv_category").isNotNull())
    placed = numbered(shops, [], [F.col("gmv").desc(), F.col("store_domain").asc()], "position")
    return placed.withColumn("wave", F.ceil(F.col("position") / wave_size))


def opportunity_sizing(
    merchants: DataFrame,
    campaigns: DataFrame,
    optimistic_value: float = OPTIMISTIC_VALUE_PER_COMPANY,
    tiers=GMV_TIERS,
) -> DataFrame:
    """Potential new ARR for conservative, moderate and optimistic value per company.

    Conservative uses the campaigns' blended value per company, optimistic a
    given value, moderate their midpoint. The campaign inputs are global
    aggregates evaluated once as scalar subqueries.
    """
    tam = merchants.select(_tier(F.col("gmv"), tiers).alias("_t")).agg(F.count("_t").alias("tam"))
    blended = campaigns.agg(ratio(F.sum(PIPELINE), F.sum(COMPANIES))).scalar()
    win_rate = campaigns.agg(ratio(F.sum(ARR), F.sum(PIPELINE))).scalar()
    inputs = tam.select("tam", blended.alias("_blended"), win_rate.alias("win_rate"))
    scenarios = F.array(
        F.struct(F.lit(0).alias("_i"), F.lit("conservative").alias("scenario"), F.col("_blended").alias("value_per_company")),
        F.struct(
            F.lit(1).alias("_i"),
            F.lit("moderate").alias("scenario"),
            ((F.col("_blended") + F.lit(optimistic_value)) / 2).alias("value_per_company"),
        ),
        F.struct(F.lit(2).alias("_i"), F.lit("optimistic").alias("scenario"), F.lit(optimistic_value).cast("double").alias("value_per_company")),
    )
    rows = inputs.select("tam", "win_rate", F.inline(scenarios))
    pipeline_value = F.col("tam").cast("double") * F.col("value_per_company")
    return rows.orderBy("_i").select(
        "scenario",
        F.col("tam").cast("long").alias("tam"),
        F.col("value_per_company").cast("double").alias("value_per_company"),
        pipeline_value.alias("pipeline_value"),
        "win_rate",
        (pipeline_value * F.col("win_rate")).alias("potential_arr"),
    )


def sales_capacity(sizing: DataFrame, reps: int = SALES_REPS, quota: float = QUOTA_PER_REP) -> DataFrame:
    """Each scenario's potential ARR as a share of the team's yearly quota capacity."""
    capacity = float(reps) * float(quota)
    return sizing.withColumn("capacity", F.lit(capacity)).withColumn(
        "capacity_share", F.col("potential_arr") / F.lit(capacity)
    )


def growth_gap(sizing: DataFrame, current: float = CURRENT_ARR, target: float = TARGET_ARR) -> DataFrame:
    """Net new ARR still missing under each scenario to grow from ``current`` to ``target``."""
    required = float(target) - float(current)
    return sizing.select(
        "scenario",
        "potential_arr",
        F.lit(float(current)).alias("current_arr"),
        F.lit(float(target)).alias("target_arr"),
        F.lit(required).alias("required_arr"),
        (F.lit(required) - F.col("potential_arr")).alias("remaining_gap"),
    )
