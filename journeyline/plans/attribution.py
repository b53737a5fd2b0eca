"""Attribution jobs: weights, credits, source rankings, reports and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from journeyline.operators import attribution as attr
from journeyline.operators import removal, reporting
from journeyline.operators.orders import order_stores
from journeyline.operators.visits import visits
from journeyline.plans.common import by_source, credits, journeys, own_domain, pixel, since
from journeyline.sources.store import TableStore
from journeyline.sources.tables import read_table


def first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.first_touch(journeys(spark, data_dir).sessions)


def last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.last_touch(journeys(spark, data_dir).sessions)


def u_shaped_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    w = attr.u_shaped_weights(journeys(spark, data_dir).sessions)
    return w.select(
        "order_id",
        "session_number",
        "session_source",
        "session_count",
        "first_touch_source",
        "last_touch_source",
        "attribution_weight",
    )


def u_shaped_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.u_shaped_positional(journeys(spark, data_dir).sessions)


def normalize_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return credits(spark, data_dir)


def revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_source(spark, data_dir)


def rank_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.rank_sources(by_source(spark, data_dir))


def attribution_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-9-plus-Others report, computed but not stored."""
    return attr.attribution_report(by_source(spark, data_dir))


def attribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship source job: the attribution report, stored as ``u_model``."""
    return TableStore.for_data(spark, data_dir).write("u_model", attribution_report_table(spark, data_dir), ordered=True)


def attribution_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attribution report of each store."""
    stores = order_stores(pixel(spark, data_dir), since(spark))
    return attr.attribution_by_store(credits(spark, data_dir), stores)


def utm_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign tags that are spelled in several ways, with the traffic and revenue of each spelling."""
    return attr.utm_spellings(pixel(spark, data_dir), by_source(spark, data_dir))


def direct_traffic_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why traffic counts as direct, and the revenue that is credited to it."""
    return attr.direct_traffic_causes(journeys(spark, data_dir).sessions, pixel(spark, data_dir), own_domain(spark))


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue credited to each source by its Shapley value."""
    return attr.shapley_attribution(journeys(spark, data_dir).sessions)


def removal_effect_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue credited by the sales that would be lost without each source."""
    return removal.removal_effect_attribution(visits(pixel(spark, data_dir), own_domain(spark)))


def attribution_report_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.attribution_report_plain(by_source(spark, data_dir))


def attribution_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.attribution_totals(attribution_report_table(spark, data_dir))


def reconciliation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    j = journeys(spark, data_dir)
    return attr.attribution_reconciliation(j.orders, attr.normalize_weights(attr.u_shaped_weights(j.sessions)))


def attribution_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source job: total against attributed revenue, stored as ``u_models_check``."""
    return TableStore.for_data(spark, data_dir).write("u_models_check", reconciliation_table(spark, data_dir))


def unattributable_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    j = journeys(spark, data_dir)
    return attr.unattributable_revenue(j.orders, attr.u_shaped_weights(j.sessions))


def direct_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.direct_traffic_share(by_source(spark, data_dir))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.revenue_by_channel(by_source(spark, data_dir), read_table(spark, data_dir, "source_channels"))


def attribution_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.attribution_by_month(credits(spark, data_dir))


def attribution_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = journeys(spark, data_dir).sessions
    return attr.attribution_model_comparison(
        sessions, attr.revenue_by_source(attr.normalize_weights(attr.u_shaped_weights(sessions)))
    )


def format_report_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.format_report_values(attribution_report_table(spark, data_dir))


def report_value_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.report_value_lookup(attribution_report_table(spark, data_dir))
