"""Hand-worked lookback and session cases, a brute-force property check, and salting."""

from __future__ import annotations

import random

from events import BASE_MS, DAY_MS, OWN, event, frame, order, ts
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from journeyline.operators import journeys as jo

LOOKBACK_MS = 30 * DAY_MS


def build(spark, rows, **kw):
    return jo.build_journeys(frame(spark, rows), OWN, **kw)


def session_numbers(spark, rows, **kw):
    out = jo.sessionize(build(spark, rows, **kw).session_touches).collect()
    return sorted((r.order_id, r.event_id, r.session_number) for r in out)


def test_gap_thresholds(spark):
    t0 = BASE_MS
    rows = [
        event(1, t0),
        event(2, t0 + 1_800_000),
        event(3, t0 + 1_800_000 + 1_800_999),
        event(4, t0 + 1_800_000 + 1_800_999 + 1_801_000),
        order(5, t0 + 1_800_000 + 1_800_999 + 1_801_000 + 1000, order_id=77),
    ]
    got = session_numbers(spark, rows)
    assert got == [(77, 1, 1), (77, 2, 1), (77, 3, 1), (77, 4, 2), (77, 5, 2)]
    flags = {r.event_id: r.is_new_session for r in jo.session_boundaries(build(spark, rows).session_touches).collect()}
    assert flags == {1: 1, 2: 0, 3: 0, 4: 1, 5: 0}


def test_equal_times_share_a_session_and_lower_id_gives_source(spark):
    t0 = BASE_MS
    rows = [
        event(11, t0, utm_source="b-tag"),
        event(10, t0, utm_source="a-tag"),
        order(12, t0 + 60_000, order_id=5),
    ]
    sessions = jo.session_summary(build(spark, rows).sessions).collect()
    assert len(sessions) == 1
    assert sessions[0].session_source == "a-tag"
    assert sessions[0].interactions_in_session == 3


def test_lookback_bounds_are_inclusive(spark):
    t = BASE_MS + 40 * DAY_MS
    rows = [
        event(1, t - LOOKBACK_MS - 1),
        event(2, t - LOOKBACK_MS),
        event(3, t + 1),
        order(4, t, order_id=9),
    ]
    touched = {r.event_id for r in jo.pre_purchase_events(build(spark, rows).touches).collect()}
    assert touched == {2, 4}


def test_earlier_purchase_touches_a_later_order(spark):
    t = BASE_MS + 10 * DAY_MS
    rows = [order(1, t, order_id=1), order(2, t + DAY_MS, order_id=2)]
    pairs = {(r.order_id, r.event_id) for r in jo.pre_purchase_events(build(spark, rows).touches).collect()}
    assert pairs == {(1, 1), (2, 1), (2, 2)}


def test_session_straddling_the_edge_starts_inside_the_window(spark):
    t = BASE_MS + 40 * DAY_MS
    edge = t - LOOKBACK_MS
    rows = [
        event(1, edge - 600_000, utm_source="outside"),
        event(2, edge + 300_000, utm_source="inside"),
        order(3, t, order_id=4),
    ]
    sessions = sorted(jo.session_summary(build(spark, rows).sessions).collect(), key=lambda r: r.session_number)
    assert [s.session_source for s in sessions] == ["inside", "direct"]
    assert sessions[0].interactions_in_session == 1
    assert sessions[0].session_number == 1


def test_null_ip_and_null_time_orders_have_no_touches(spark):
    rows = [order(1, BASE_MS, order_id=1, ip=None), order(2, None, order_id=2), order(3, BASE_MS, order_id=3)]
    j = build(spark, rows)
    assert {r.order_id for r in jo.session_counts(j.sessions).collect()} == {3}
    assert j.orders.count() == 3


def test_copies_count_as_interactions_and_have_zero_gap(spark):
    t0 = BASE_MS
    rows = [event(1, t0), event(1, t0), order(2, t0 + 1000, order_id=3)]
    j = build(spark, rows)
    assert jo.session_summary(j.sessions).first().interactions_in_session == 3
    bounds = sorted((r.event_id, r.prev_ts is None, r.is_new_session) for r in jo.session_boundaries(j.session_touches).collect())
    assert bounds == [(1, False, 0), (1, True, 1), (2, False, 0)]
    assert len(jo.sessionize(j.session_touches).collect()) == 3


def brute_force_touches(rows):
    """Sessionize each order's touches one by one, in plain Python: (order_id, session number, event)."""
    convs = [r for r in rows if r["order_id"] is not None and r["page_path"].endswith("/thank_you")]
    firsts = {}
    for r in sorted(convs, key=lambda r: (r["timestamp_ms"] is not None, r["timestamp_ms"] or 0, r["event_id"])):
        firsts.setdefault(r["order_id"], r)
    out = []
    for oid, o in firsts.items():
        if o["ip"] is None or o["timestamp_ms"] is None:
            continue
        t = o["timestamp_ms"]
        touches = sorted(
            (r for r in rows if r["ip"] == o["ip"] and r["timestamp_ms"] is not None and t - LOOKBACK_MS <= r["timestamp_ms"] <= t),
            key=lambda r: (r["timestamp_ms"], r["event_id"]),
        )
        n, prev = 0, None
        for r in touches:
            if prev is None or r["timestamp_ms"] - prev >= 1_801_000:
                n += 1
            prev = r["timestamp_ms"]
            out.append((oid, n, r))
    return out


def check_against_brute_force(spark, rows):
    touches = brute_force_touches(rows)
    j = build(spark, rows)
    numbers = sorted((r.order_id, r.event_id, r.session_number) for r in jo.sessionize(j.session_touches).collect())
    assert numbers == sorted((oid, r["event_id"], n) for oid, n, r in touches)

    expected = {}
    for oid, n, r in touches:
        first = expected.setdefault((oid, n), [r["utm_source"] or "direct", ts(r["timestamp_ms"]), None, 0])
        first[2] = ts(r["timestamp_ms"])
        first[3] += 1
    got = {
        (s.order_id, s.session_number): [s.session_source, s.session_start, s.session_end, s.interactions_in_session]
        for s in jo.session_summary(j.sessions).collect()
    }
    assert got == expected


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=4, max_value=40))
def test_sessions_match_brute_force(spark, seed, n):
    rnd = random.Random(seed)
    gaps = [0, 1_800_000, 1_800_999, 1_801_000, 60_000, 5 * DAY_MS, 15 * DAY_MS, 30 * DAY_MS, 31 * DAY_MS]
    rows, t, next_id = [], BASE_MS, 100
    for _ in range(n):
        t += rnd.choice(gaps)
        ip = rnd.choice(["10.0.0.1", "10.0.0.2"])
        next_id += 1
        source = rnd.choice([None, "mail", "search"])
        if rnd.random() < 0.3:
            rows.append(order(next_id, t, order_id=rnd.randint(1, 6), ip=ip, utm_source=source))
        else:
            rows.append(event(next_id, t, ip=ip, utm_source=source))
        if rnd.random() < 0.15:
            rows.append(dict(rows[-1]))
    check_against_brute_force(spark, rows)


def test_one_busy_address_with_many_orders_and_events(spark):
    rnd = random.Random(7)
    rows, t = [], BASE_MS
    for i in range(3_000):
        t += rnd.choice([0, 1_000, 600_000, 1_700_000, 1_801_000, 2_400_000])
        source = rnd.choice([None, "mail", "search"])
        rows.append(order(i, t, order_id=i, utm_source=source) if i % 40 == 0 else event(i, t, utm_source=source))
    check_against_brute_force(spark, rows)


def test_session_distribution_buckets(spark):
    counts = spark.createDataFrame([(i, c) for i, c in enumerate([1, 1, 2, 3, 4, 5, 9, 12])], "order_id long, session_count long")
    rows = [tuple(r) for r in jo.session_distribution(counts).collect()]
    assert rows == [("1", 2, 0.25), ("2", 1, 0.13), ("3", 1, 0.13), ("4", 1, 0.13), ("5+", 3, 0.38)]
    pct = [tuple(r) for r in jo.session_distribution(counts, scale=100.0).collect()]
    assert pct[0] == ("1", 2, 25.0) and pct[-1] == ("5+", 3, 37.5)


def test_each_order_counts_once_for_a_source_transition(spark):
    paths = {1: (10.0, ["a", "b", "a", "b"]), 2: (2.5, ["a", "b"]), 3: (None, [None, "a"]), 4: (7.0, ["a"]), 5: (1.0, ["b", "b"])}
    rows = [(oid, n, source, total) for oid, (total, path) in paths.items() for n, source in enumerate(path, 1)]
    sessions = spark.createDataFrame(rows, "order_id long, session_number long, session_source string, order_total double")
    got = {tuple(r) for r in jo.session_source_transitions(sessions).collect()}
    assert got == {("a", "b", 2, 12.5), ("b", "a", 1, 10.0), (None, "a", 1, None), ("b", "b", 1, 1.0)}
