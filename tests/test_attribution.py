"""Hand-worked attribution cases: name-matched weights, the top-9 report and reconciliation."""

from __future__ import annotations

import itertools

import pytest

from journeyline.operators import attribution as attr

SESSIONS = "order_id long, session_number long, session_source string, order_total double, order_month string"


def sessions_of(spark, journeys):
    rows = []
    for oid, sources in enumerate(journeys):
        for i, s in enumerate(sources, start=1):
            rows.append((oid, i, s, 90.0, "2023-02"))
    return spark.createDataFrame(rows, SESSIONS)


CASES = [
    (["A"], [1.0], [1.0]),
    (["A", "B"], [0.4, 0.4], [0.5, 0.5]),
    (["A", "A"], [0.8, 0.8], [0.5, 0.5]),
    (["A", "B", "C"], [0.4, 0.2, 0.4], [0.4, 0.2, 0.4]),
    (["A", "B", "C", "D"], [0.4, 0.1, 0.1, 0.4], [0.4, 0.1, 0.1, 0.4]),
    (["A", "B", "A"], [0.8, 0.2, 0.8], [4 / 9, 1 / 9, 4 / 9]),
    (["A", "A", "B"], [0.4, 0.4, 0.4], [1 / 3, 1 / 3, 1 / 3]),
    ([None], [1.0], [1.0]),
    ([None, "A"], [0.0, 0.4], [0.0, 1.0]),
    ([None, None], [0.0, 0.0], [None, None]),
    ([None, "A", "B"], [0.2, 0.2, 0.4], [0.25, 0.25, 0.5]),
]


@pytest.mark.parametrize("sources,raw,normalized", CASES)
def test_name_matched_weights(spark, sources, raw, normalized):
    credits = attr.normalize_weights(attr.u_shaped_weights(sessions_of(spark, [sources])))
    got = sorted(credits.collect(), key=lambda r: r.session_number)
    assert [r.attribution_weight for r in got] == pytest.approx(raw)
    if normalized[0] is None:
        assert all(r.normalized_weight is None for r in got)
    else:
        assert [r.normalized_weight for r in got] == pytest.approx(normalized)


def test_positional_model_ignores_sources(spark):
    got = attr.u_shaped_positional(sessions_of(spark, [["A", "B", "A"], [None, None]])).collect()
    by_order = {}
    for r in got:
        by_order.setdefault(r.order_id, []).append((r.session_number, r.normalized_weight))
    assert [w for _, w in sorted(by_order[0])] == pytest.approx([0.4, 0.2, 0.4])
    assert [w for _, w in sorted(by_order[1])] == pytest.approx([0.5, 0.5])


def by_source_of(spark, pairs):
    return spark.createDataFrame(pairs, "source string, attributed_revenue double")


def test_nine_sources_have_no_tail(spark):
    pairs = [(f"s{i}", float(100 - i)) for i in range(9)]
    report = attr.attribution_report(by_source_of(spark, pairs)).collect()
    assert len(report) == 9 and "Others" not in [r.source_group for r in report]


def test_ten_sources_have_a_tail_that_sorts_last(spark):
    pairs = [(f"s{i}", float(1000 - i)) for i in range(9)] + [("tail", 5000.0)]
    report = attr.attribution_report(by_source_of(spark, pairs)).collect()
    assert report[-1].source_group == "Others"
    assert report[-1].attributed_revenue == 992.0
    assert report[0].source_group == "tail"


def test_null_source_in_top_keeps_null_label_and_real_others_merges(spark):
    pairs = [(None, 50.0), ("Others", 40.0)] + [(f"s{i}", float(30 - i)) for i in range(10)]
    report = {r.source_group: r for r in attr.attribution_report(by_source_of(spark, pairs)).collect()}
    assert None in report
    tail = report["Others"]
    assert tail.attributed_revenue == pytest.approx(40.0 + 23.0 + 22.0 + 21.0)
    total = 50 + 40 + sum(30 - i for i in range(10))
    assert tail.percentage_total == round((40 + 23 + 22 + 21) / total, 2)


def test_report_lookup_positions_and_totals(spark):
    pairs = [(f"s{i}", float(100 - i)) for i in range(12)]
    report = attr.attribution_report(by_source_of(spark, pairs))
    lookup = attr.report_value_lookup(report).collect()
    assert [r.row_position for r in lookup] == list(range(10))
    assert lookup[-1].source_group == "Others"
    totals = attr.attribution_totals(report).collect()
    total = [r for r in totals if r.is_total][0]
    assert total.attributed_revenue == pytest.approx(sum(100 - i for i in range(12)))


def test_reconciliation_on_empty_input_gives_two_null_rows(spark):
    orders = spark.createDataFrame([], "order_id long, order_total double")
    credits = spark.createDataFrame([], "normalized_weight double, order_total double")
    rows = {r.metric: r.amount for r in attr.attribution_reconciliation(orders, credits).collect()}
    assert rows == {"Total Revenue": None, "Attributed Revenue": None}


def test_direct_share_and_channels(spark):
    by_source = by_source_of(spark, [("direct", 60.0), ("google", 30.0), (None, 10.0)])
    share = attr.direct_traffic_share(by_source).first()
    assert share.share == pytest.approx(0.6) and share.lead_ratio == pytest.approx(2.0)
    channels = spark.createDataFrame([("google", "Paid search"), ("Google", "Other")], "source string, channel string")
    got = {r.channel: (r.sources, r.attributed_revenue) for r in attr.revenue_by_channel(by_source, channels).collect()}
    assert got == {"Paid search": (1, 30.0), None: (2, 70.0)}


def test_shares_are_rounded_once(spark):
    # 124,999.96 of 1,000,000 is just below an eighth, and 5 of 1,000 exactly half a hundredth.
    rows = [("a", 124_999.96), ("b", 875_000.04)]
    report = attr.attribution_report(spark.createDataFrame(rows, "source string, attributed_revenue double"))
    assert {r.source_group: r.percentage_total for r in report.collect()} == {"a": 0.12, "b": 0.88}
    halves = attr.attribution_report(spark.createDataFrame([("a", 5.0), ("b", 995.0)], "source string, attributed_revenue double"))
    assert {r.source_group: r.percentage_total for r in halves.collect()} == {"a": 0.01, "b": 1.0}


def test_report_of_each_store(spark):
    # Made-up orders: a store with more than nine sources and one called like the tail, a small one, and one without revenue.
    schema = "order_id long, session_source string, normalized_weight double, order_total double"
    sources = [None, attr.OTHERS, *"abcdefghij"]
    rows = [(n, s, 1.0, 100.0 - n) for n, s in enumerate(sources)] + [(50, "a", 0.5, 1.0), (50, "b", 0.5, 1.0), (60, "a", None, 7.0)]
    stores = [(n, "big") for n in range(len(sources))] + [(50, None), (60, "none")]
    found = attr.attribution_by_store(spark.createDataFrame(rows, schema), spark.createDataFrame(stores, "order_id long, store string"))
    got = [tuple(r) for r in found.collect()]
    top = [("big", s, 100.0 - n, 0.09 if n < 8 else 0.08) for n, s in enumerate(sources[:9]) if s != attr.OTHERS]
    assert [r[:3] for r in got[:8]] == [r[:3] for r in top]
    assert got[8:] == [
        ("big", attr.OTHERS, 99.0 + 91.0 + 90.0 + 89.0, 0.33),
        ("none", "a", None, None),
        (None, "a", 0.5, 0.5),
        (None, "b", 0.5, 0.5),
    ]


def test_shapley_values_equal_enumeration(spark):
    orders = [(["a", "b"], 60.0), (["a"], 10.0), (["b", None, "b"], 20.0), (["a", "b", "c", None], 100.0), (["c"], None)]
    sources = ["a", "b", "c", None]
    worth = lambda have: sum(total or 0 for used, total in orders if set(used) <= set(have))
    joining = list(itertools.permutations(sources))
    expected = {s: sum(worth(p[: p.index(s) + 1]) - worth(p[: p.index(s)]) for p in joining) / len(joining) for s in sources}
    rows = [(n, i, s, total, "2023-02") for n, (used, total) in enumerate(orders) for i, s in enumerate(used, 1)]
    found = attr.shapley_attribution(spark.createDataFrame(rows, SESSIONS)).collect()
    assert {r.source: r.attributed_revenue for r in found} == pytest.approx(expected, abs=0.005)
    assert sum(expected.values()) == pytest.approx(190.0)
