"""Hand-worked order, URL, campaign and market cases."""

from __future__ import annotations

import pytest
from events import BASE_MS, DAY_MS, OWN, event, frame, order
from pyspark.sql import functions as F

from journeyline.functions import normalize_store, referrer_domain, traffic_source
from journeyline.operators import campaigns as ca
from journeyline.operators import events as ev
from journeyline.operators import market as mk
from journeyline.operators import orders as od
from journeyline.operators import reporting
from journeyline.operators.numbering import numbered


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_store_names(spark):
    got = one_col(spark, ["https://x.example/", "http://x.example", "x.example", " https://x/", "HTTPS://X/", None], normalize_store)
    assert got == ["x.example", "x.example", "x.example", " https://x", "HTTPS://X", None]


def test_referrer_domains(spark):
    got = one_col(
        spark,
        ["https://news.example.co.uk/x", "https://blog.example.org:8080/p", "http://localhost/x", "android-app://a.b", "HTTPS://x.y.z/"],
        referrer_domain,
    )
    assert got == ["co.uk", "example.org:8080", None, None, None]


def test_traffic_sources(spark):
    rows = [
        ("", "https://other.example/"),
        (None, "https://search.example.com/?q=" + OWN),
        (None, "http://localhost/x"),
        (None, ""),
        (None, None),
        ("Google ", "https://www.google.com/"),
    ]
    df = spark.createDataFrame(rows, "utm string, ref string")
    got = [r[0] for r in df.select(traffic_source("utm", "ref", OWN)).collect()]
    assert got == ["", "direct", None, "direct", "direct", "Google "]


def test_conversion_paths(spark):
    paths = ["/c/thank_you", "/c/thank-you", "/c/thank_you/", "/c/Thank_You", "/c/thank_you?locale=en"]
    rows = [order(i, BASE_MS + i, order_id=i, page_path=p) for i, p in enumerate(paths)]
    rows.append(event(99, BASE_MS, page_path="/c/thank_you"))
    got = sorted(r.order_id for r in od.conversion_rows(frame(spark, rows)).collect())
    assert got == [0, 1]


def test_cutoff_applies_before_choosing(spark):
    before = BASE_MS - 40 * DAY_MS
    rows = [
        order(1, BASE_MS - 10 * DAY_MS, order_id=5, processed_ms=before),
        order(2, BASE_MS, order_id=5, processed_ms=BASE_MS),
    ]
    got = od.unique_orders(frame(spark, rows)).collect()
    assert [r.event_id for r in got] == [2]


def test_row_numbers_cover_copies(spark):
    rows = [order(1, BASE_MS, order_id=5), order(1, BASE_MS, order_id=5), order(2, BASE_MS, order_id=5, processed_ms=BASE_MS - 1)]
    got = sorted((r.row_num, r.event_id) for r in od.order_events(frame(spark, rows)).collect())
    assert got == [(1, 2), (2, 1), (3, 1)]


def test_one_order_with_most_rows_is_numbered_over_several_tasks(spark):
    rows = [order(i, BASE_MS, order_id=1 if i % 10 else i, processed_ms=BASE_MS - DAY_MS * (i * 7 % 40)) for i in range(2_000)]
    for i in range(0, 2_000, 97):
        rows[i]["processed_at"] = None
    pixel = frame(spark, rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbers = numbered(pixel.where("order_id = 1").select("order_id", "event_id"), ["order_id"], [F.col("event_id")], "n")
        assert numbers.where("n > 1500").count() == 300
        got = {r.event_id: r.row_num for r in od.order_events(pixel).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    by_time = sorted(
        (r for r in rows if r["order_id"] == 1),
        key=lambda r: (r["processed_at"] is not None, r["processed_at"] or r["received_at"], r["event_id"]),
    )
    assert [got[r["event_id"]] for r in by_time] == list(range(1, len(by_time) + 1))


def test_approximate_visitors_are_within_their_error(spark):
    rows = [event(i, BASE_MS + i, ip=f"10.1.{i % 3000 // 250}.{i % 250}") for i in range(9_000)]
    (got,) = ev.approx_visitors_by_month(frame(spark, rows)).collect()
    assert got.events == 9_000
    assert abs(got.approx_visitors - 3_000) <= 3 * 0.01 * 3_000


def test_approximate_quantiles_are_close_in_rank(spark):
    rows = [order(i, BASE_MS, order_id=i, total=float(i * 7919 % 5_000)) for i in range(5_000)]
    (got,) = od.approx_order_value_quantiles(frame(spark, rows)).collect()
    assert got.orders == 5_000
    for value, share in [(got.p50, 0.5), (got.p90, 0.9), (got.p99, 0.99)]:
        assert abs(value - share * 5_000) <= 2


def test_monthly_totals_on_no_conversions(spark):
    got = od.monthly_orders_totals(frame(spark, [event(1, BASE_MS)])).collect()
    assert [(r.order_count, r.total_revenue, r.is_total) for r in got] == [(0, None, True)]


def campaigns(spark, rows):
    from journeyline.schemas import CAMPAIGN_GROUPS

    full = []
    for name, companies, pipeline, arr, customers in rows:
        counts = {c: None for c in [f.name for f in CAMPAIGN_GROUPS.fields][3:]}
        counts.update(
            nb_companies_touched=companies,
            pipeline_opp_amount_from_ob_all_time=pipeline,
            new_arr_from_ob_all_time=arr,
            nb_customers_from_ob_all_time=customers,
            nb_companies_touched_icp=companies // 2 if companies is not None else None,
        )
        full.append((name, None, None, *counts.values()))
    return spark.createDataFrame(full, CAMPAIGN_GROUPS)


def test_zero_pipeline_gives_null_win_rate_and_zone(spark):
    df = campaigns(spark, [("Zero", 3000, 0, 0, 0), ("Big", 16000, 160000, 80000, 4), ("None", 0, 0, 0, 0)])
    win = {r.campaign: r.pipeline_revenue_win_rate for r in ca.campaign_win_rate(df).collect()}
    assert win == {"Zero": None, "Big": 0.5, "None": None}
    zones = {r.campaign: r.zone for r in ca.campaign_zones(df).collect()}
    assert zones == {"Zero": "Reconsider", "Big": "Optimization Needed", "None": None}


def test_blended_kpis_are_ratios_of_sums(spark):
    df = campaigns(spark, [("a", 100, 1000, 500, 2), ("b", 300, 300, 100, 1), ("c", None, 50, None, None)])
    t = ca.campaign_totals(df).first()
    assert t.pipeline_per_company == pytest.approx(1350 / 400)
    assert t.win_rate == pytest.approx(600 / 1350)
    assert t.mean_companies_touched == pytest.approx(200.0)


def test_market_tiers_and_sizing(spark):
    gmv = [999_999.0, 1_000_000.0, 4_999_999.99, 5_000_000.0, 500_000_000.0, 500_000_000.01, None]
    merchants = spark.createDataFrame([(i, g) for i, g in enumerate(gmv)], "merchant_id long, gmv double").withColumn(
        "gmv", F.col("gmv").cast("decimal(18,2)")
    )
    tiers = [(r.gmv_category, r.merchants) for r in mk.market_tiers(merchants).collect()]
    assert tiers == [("$1-5M", 2), ("$5-10M", 1), ("$100-500M", 1)]
    df = campaigns(spark, [("a", 100, 1000, 500, 2)])
    sizing = {r.scenario: r for r in mk.opportunity_sizing(merchants, df).collect()}
    assert sizing["conservative"].potential_arr == pytest.approx(4 * 10.0 * 0.5)
    assert sizing["moderate"].value_per_company == pytest.approx((10.0 + 17.0) / 2)
    gap = {r.scenario: r.remaining_gap for r in mk.growth_gap(mk.opportunity_sizing(merchants, df)).collect()}
    assert gap["optimistic"] == pytest.approx(7_000_000 - 4 * 17.0 * 0.5)


def test_report_value_strings(spark):
    df = spark.createDataFrame(
        [("a", 2190123.455, 0.555), ("b", -1234.5, 0.1), ("c", None, None)],
        "source_group string, attributed_revenue double, percentage_total double",
    )
    got = {r.source_group: tuple(r)[1:] for r in reporting.format_report_values(df).collect()}
    assert got["a"] == ("$2,190,123.46", "$2,190,123", "$2,190k", "55.5%")
    assert got["b"] == ("-$1,234.50", "-$1,235", "-$1k", "10.0%")
    assert got["c"] == (None, None, None, None)
