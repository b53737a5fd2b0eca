"""Source jobs: scans, raw-export cleaning, stored sources and the two entry points.

``refresh_all_sources`` rebuilds every stored source result from the raw
tables, as a source refresh does; ``build_report_pages`` computes every report
page's query from the stored sources and the campaign table, as a site build
does. Both write through the versioned ``TableStore``, so a failure leaves the
previously stored versions readable and a rerun yields the same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from journeyline.operators import attribution as attr
from journeyline.operators import journeys as jo
from journeyline.operators import orders as od
from journeyline.plans import campaigns as campaign_jobs
from journeyline.plans.common import journeys, pixel
from journeyline.session import join_path, table_path
from journeyline.sources import backfill, csv_exports, jsonl
from journeyline.sources.scratch import stored
from journeyline.sources.store import TableStore
from journeyline.sources.tables import read_table
from journeyline.sources.tables import scan_pixel as scan_pixel_table
from journeyline.sources.tables import scan_tenants as scan_tenants_table
from journeyline.streaming import merge

COUNTS = T.StructType([T.StructField("name", T.StringType()), T.StructField("row_count", T.LongType())])

# Source results whose rows have an order that readers rely on.
ORDERED_SOURCES = {"monthly_orders", "session_distribution", "u_model"}


def scan_pixel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table read with its declared schema, unchanged."""
    return scan_pixel_table(spark, table_path(data_dir, "pixel_events"))


def scan_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source job: the tenants table, whole, stored as ``tenants``."""
    return TableStore.for_data(spark, data_dir).write("tenants", scan_tenants_table(spark, table_path(data_dir, "tenants")))


def _run_dir(spark: SparkSession, data_dir: str, kind: str) -> str:
    return join_path(TableStore.for_data(spark, data_dir).root, "_runs", kind, uuid.uuid4().hex)


def pixel_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines of the raw event exports with the first failing check."""
    return csv_exports.pixel_csv_rejects(csv_exports.pixel_export_lines(read_table(spark, data_dir, "export_lines")))


def _cleaned(spark: SparkSession, data_dir: str, kind: str) -> csv_exports.CleanRun:
    run = _run_dir(spark, data_dir, kind)
    lines = read_table(spark, data_dir, "export_lines")
    return csv_exports.csv_to_jsonl(lines, join_path(run, "clean"), join_path(run, "quarantine"))


def csv_to_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw event exports into JSON lines and a quarantine; return the clean rows."""
    return csv_exports.read_clean_jsonl(spark, _cleaned(spark, data_dir, "csv_to_jsonl").clean_path)


def backfill_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the events of the event table and the raw exports as ``all_events``, by date, and return them.

    Malformed lines are set aside with a reason.
    """
    exported = csv_exports.read_clean_jsonl(spark, _cleaned(spark, data_dir, "backfill_exports").clean_path)
    merged = backfill.with_exported_events(pixel(spark, data_dir), exported)
    return TableStore.for_data(spark, data_dir).write("all_events", merged, partition_by=["event_date"])


def load_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw event exports, load them into the table ``loaded_events`` and return their rows from it."""
    result = _cleaned(spark, data_dir, "load_jsonl")
    table = jsonl.load_jsonl(spark, result.clean_path, join_path(TableStore.for_data(spark, data_dir).root, "loaded_events"))
    files = csv_exports.read_clean_jsonl(spark, result.clean_path).select("file_name").distinct()
    return table.join(files, "file_name", "left_semi").select(*table.columns)


def read_campaigns_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign exports typed by position, with the duplicated tail columns dropped."""
    return csv_exports.read_campaigns_csv(read_table(spark, data_dir, "export_lines"))


def materialize_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly orders under its name and return the rows read back from the store."""
    return TableStore.for_data(spark, data_dir).write("monthly_orders", od.monthly_orders(pixel(spark, data_dir)), ordered=True)


def source_results(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every source result by its stored name, built from the raw tables and one set of sessions."""
    events = pixel(spark, data_dir)
    j = journeys(spark, data_dir)
    sessions = stored(jo.session_summary(j.sessions), "sessions")
    credits = attr.normalize_weights(attr.u_shaped_weights(sessions))
    return {
        "order_events": od.order_events(events),
        "monthly_orders": od.monthly_orders(events),
        "session_distribution": jo.session_distribution(jo.session_counts(sessions)),
        "u_model": attr.attribution_report(attr.revenue_by_source(credits)),
        "u_models_check": attr.attribution_reconciliation(j.orders, credits),
        "tenants": scan_tenants_table(spark, table_path(data_dir, "tenants")),
    }


def refresh_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry point: rebuild and store every source result; one row per source with its row count.

    Sources are stored one after another; if one fails, the run fails and the
    sources not yet rewritten keep their previous versions.
    """
    store = TableStore.for_data(spark, data_dir)
    counts = []
    for name, df in source_results(spark, data_dir).items():
        store.write(name, df, ordered=name in ORDERED_SOURCES)
        counts.append((name, store.row_count(name)))
    return spark.createDataFrame(counts, COUNTS).select(F.col("name").alias("source_name"), "row_count")


def page_results(spark: SparkSession, data_dir: str, store: TableStore) -> dict[str, DataFrame]:
    """Every report page query, computed from the stored sources and the campaign table."""
    order_events = store.read("order_events")
    distribution = store.read("session_distribution")
    report = store.read("u_model")
    check = store.read("u_models_check")
    monthly = od.monthly_report_from_order_events(order_events)
    pages = {
        "monthly_orders_report": monthly,
        "session_distribution": distribution,
        "session_labels": jo.session_labels(distribution),
        "attribution_report": report.orderBy(*attr.report_order()),
        "attribution_reconciliation": check,
    }
    for name in (
        "value_per_company_touched",
        "campaign_win_rate",
        "arr_per_company",
        "icp_targeting",
        "campaign_matrix",
        "cohort_best",
        "cohort_growth",
        "cohort_optimization",
        "cohort_reconsider",
    ):
        pages[name] = getattr(campaign_jobs, name)(spark, data_dir)
    return pages


def build_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry point: compute and store every page query; one row per page with its row count.

    A missing source table fails the build (run ``refresh_all_sources`` first),
    as does any failing page query.
    """
    sources = TableStore.for_data(spark, data_dir)
    store = TableStore(spark, join_path(sources.root, "_pages"))
    counts = []
    for name, df in page_results(spark, data_dir, sources).items():
        store.write(name, df, ordered=True)
        counts.append((name, store.row_count(name)))
    return spark.createDataFrame(counts, COUNTS).select(F.col("name").alias("page_query"), "row_count")


def upsert_pixel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the event deliveries day by day into a table keyed by event id; return the table.

    The table lives in the store of ``data_dir`` under ``pixel_events_by_id``,
    so a rerun resumes after the last merged day and inserts nothing twice.
    """
    root = join_path(TableStore.for_data(spark, data_dir).root, "pixel_events_by_id")
    return merge.merge_by_day(pixel(spark, data_dir), root).read()
