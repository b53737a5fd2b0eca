"""Journey jobs: touches, sessions, distributions and journey audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from journeyline.operators import audience
from journeyline.operators import events as ev
from journeyline.operators import identities
from journeyline.operators import journeys as jo
from journeyline.operators import patterns
from journeyline.operators import visits as vi
from journeyline.plans.common import journeys, own_domain, pixel
from journeyline.sources.store import TableStore


def referrer_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.referrer_domains(pixel(spark, data_dir))


def traffic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.traffic_sources(pixel(spark, data_dir), own_domain(spark))


def pre_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return jo.pre_purchase_events(journeys(spark, data_dir).touches)


def session_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return jo.session_boundaries(journeys(spark, data_dir).session_touches)


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    return jo.sessionize(journeys(spark, data_dir).session_touches)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return jo.session_summary(journeys(spark, data_dir).sessions)


def session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jo.session_counts(journeys(spark, data_dir).sessions)


def journey_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return jo.journey_paths(journeys(spark, data_dir).sessions)


def session_distribution_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return jo.session_distribution(jo.session_counts(journeys(spark, data_dir).sessions))


def session_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source job: orders per session-count bucket; stored as ``session_distribution``."""
    return TableStore.for_data(spark, data_dir).write("session_distribution", session_distribution_table(spark, data_dir), ordered=True)


def session_distribution_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return jo.session_distribution(jo.session_counts(journeys(spark, data_dir).sessions), scale=100.0)


def session_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return jo.session_labels(session_distribution_table(spark, data_dir))


def multi_session_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return jo.multi_session_share(jo.session_counts(journeys(spark, data_dir).sessions))


def session_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return jo.session_id_audit(journeys(spark, data_dir).session_touches)


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    j = journeys(spark, data_dir)
    return jo.lookback_coverage(j.orders, pixel(spark, data_dir))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    j = journeys(spark, data_dir)
    return jo.time_to_purchase(j.sessions, j.orders)


def top_journey_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    j = journeys(spark, data_dir)
    return jo.top_journey_paths(jo.journey_paths(j.sessions), j.orders)


def sessions_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return jo.sessions_by_source(journeys(spark, data_dir).sessions)


def session_source_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return jo.session_source_transitions(journeys(spark, data_dir).sessions)


def journey_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of traffic sources that recur on the way to a purchase."""
    return patterns.journey_patterns(journeys(spark, data_dir).sessions)


def shared_ip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    j = journeys(spark, data_dir)
    return jo.shared_ip_audit(pixel(spark, data_dir), j.orders, j.sessions)


def mistyped_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign tags that are one edit away from a more frequent one."""
    return ev.mistyped_tags(pixel(spark, data_dir))


def event_log_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.event_log_span(pixel(spark, data_dir))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.late_event_audit(pixel(spark, data_dir))


def approx_visitors_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.approx_visitors_by_month(pixel(spark, data_dir))


def visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visitor behind every event."""
    return identities.visitor_identities(pixel(spark, data_dir))


def active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and four-weekly visitors of each store, from summaries stored as ``daily_visitors``."""
    daily = TableStore.for_data(spark, data_dir).write("daily_visitors", audience.daily_visitors(pixel(spark, data_dir)))
    return audience.active_visitors(daily)


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visits of each source reach a product, the cart and a purchase."""
    return vi.visit_funnel(vi.visits(pixel(spark, data_dir), own_domain(spark)))
