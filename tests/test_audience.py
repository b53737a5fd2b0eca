"""Visitors of any period, estimated from stored days, against exact counts."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from events import BASE_MS, DAY_MS, event, frame
from locations import data_root

from journeyline.functions import normalize_store
from journeyline.operators.audience import active_visitors, daily_visitors
from journeyline.plans.common import pixel


def test_estimates_are_close_to_exact_counts(spark):
    events = pixel(spark, os.path.join(data_root(), "sf0.01")).filter("ip is not null and timestamp_ms is not null")
    days, ids = defaultdict(set), defaultdict(set)
    for r in events.select(normalize_store("shop_url").alias("store"), "timestamp_ms", "ip", "event_id").collect():
        day = dt.date(1970, 1, 1) + dt.timedelta(r.timestamp_ms // DAY_MS)
        days[r.store, day].add(r.ip)
        ids[r.store, day].add(r.event_id)
    found = active_visitors(daily_visitors(events)).collect()
    assert {(r.store, r.event_date): r.events for r in found} == {k: len(v) for k, v in ids.items()}
    for name, length in (("visitors_1d", 1), ("visitors_7d", 7), ("visitors_28d", 28)):
        close = 0
        for r in found:
            exact = len(set().union(*(days.get((r.store, r.event_date - dt.timedelta(n)), ()) for n in range(length))))
            close += abs(r[name] - exact) <= (5 if exact < 100 else 0.05 * exact)
        assert close >= 0.95 * len(found)


def test_days_without_events_count_as_days(spark):
    rows = [event(1, BASE_MS, "10.0.0.1"), event(2, BASE_MS + 6 * DAY_MS, "10.0.0.2"), event(3, BASE_MS + 7 * DAY_MS, "10.0.0.3", shop_url=None)]
    rows += [event(4, BASE_MS + 7 * DAY_MS, "10.0.0.2"), event(4, BASE_MS + 7 * DAY_MS, "10.0.0.2"), event(5, None), event(6, BASE_MS, None)]
    found = active_visitors(daily_visitors(frame(spark, rows))).orderBy("store", "event_date").collect()
    assert [tuple(r)[2:] for r in found] == [(1, 1, 1, 1), (1, 1, 1, 1), (1, 1, 2, 2), (1, 1, 1, 2)]
