"""Visits, their funnel and removal effects against plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from events import BASE_MS, OWN, event, frame, order
from locations import data_root

from journeyline.operators import removal
from journeyline.operators.visits import visit_funnel, visits
from journeyline.plans.common import own_domain, pixel

PAUSE = 1_801_000


def made_up_log(seed: int, sources: int, addresses: int = 40) -> list[dict]:
    """A made-up log: pauses just below and at the limit, equal times, repeated rows and one busy address."""
    pick = random.Random(seed)
    rows, number = [], 0
    for ip in range(addresses):
        at = BASE_MS
        for _ in range(pick.choice([1, 3, 8]) if ip else 300):
            number += 1
            at += pick.choice([0, 1000, PAUSE - 1, PAUSE, 5 * PAUSE])
            source = pick.choice([None, *(f"s{min(pick.randint(0, sources), pick.randint(0, sources))}" for _ in range(4))])
            tags = {"utm_source": source, "page_referrer": None if source else "https://nodots/"}
            if pick.random() < 0.2:
                rows.append(order(number, at, pick.randint(0, 60), pick.choice([None, 10.25, 99.99]), f"10.0.0.{ip}", **tags))
            else:
                name = pick.choice(["page_viewed", "product_viewed", "cart_viewed"])
                rows.append(event(number, at, f"10.0.0.{ip}", **tags) | {"event_name": name})
            rows += rows[-1:] * (pick.random() < 0.1)
    return [*rows, event(-1, None), event(-2, BASE_MS, None)]


def plain_visits(rows: list[dict]) -> dict[str, list[dict]]:
    once = {r["event_id"]: r for r in rows if r["ip"] and r["timestamp_ms"] is not None}
    ordered = sorted(once.values(), key=lambda r: (r["timestamp_ms"], r["event_id"]))
    found, seen, last = defaultdict(list), set(), {}
    for r in ordered:
        ip = r["ip"]
        if ip not in last or r["timestamp_ms"] - last[ip] >= PAUSE:
            found[ip].append({"source": r["utm_source"], "names": set(), "totals": []})
        last[ip] = r["timestamp_ms"]
        found[ip][-1]["names"].add(r["event_name"])
        if r["order_id"] is not None and r["order_id"] not in seen:
            seen.add(r["order_id"])
            found[ip][-1]["totals"].append(r["order_total"])
    return found


def plain_effects(visits_of: dict[str, list[dict]]) -> dict[str | None, float]:
    """The chance of a sale with each source taken out in turn, by solving each chain anew."""
    steps = Counter()
    for chain in visits_of.values():
        at = "start"
        for nth, visit in enumerate(chain):
            state = ("source", visit["source"])
            steps[at, state] += 1
            at = state
            if visit["totals"] or nth == len(chain) - 1:
                steps[at, "sale" if visit["totals"] else "none"] += 1
                at = "start"
    states = sorted({a for a, _ in steps}, key=str)
    place = {s: n for n, s in enumerate(states)}
    chances, sale = np.zeros((len(states), len(states))), np.zeros(len(states))
    for (a, b), n in steps.items():
        if b == "sale":
            sale[place[a]] = n
        elif b != "none":
            chances[place[a], place[b]] = n
    leaving = np.array([sum(n for (a, _), n in steps.items() if a == s) for s in states])
    chances, sale = chances / leaving[:, None], sale / leaving

    def sold(without=None) -> float:
        left = chances.copy()
        if without is not None:
            left[:, place[without]] = 0
        return np.linalg.solve(np.eye(len(states)) - left, sale)[place["start"]]

    return {s[1]: 1 - sold(s) / sold() for s in states if s != "start"}


def test_funnel_equals_plain_python(spark):
    rows = made_up_log(1, 5)
    expected = defaultdict(lambda: np.zeros(6))
    for visit in (v for found in plain_visits(rows).values() for v in found):
        names, totals = visit["names"], visit["totals"]
        counts = [1, "product_viewed" in names, "cart_viewed" in names, bool(totals), len(totals), sum(t or 0 for t in totals)]
        expected[visit["source"]] += counts
    found = visit_funnel(visits(frame(spark, rows).repartition(5), OWN)).collect()
    assert {r["source"] for r in found} == set(expected) and None in expected
    for r in found:
        assert [r[c] for c in ("visits", "product_visits", "cart_visits", "buying_visits", "orders")] == expected[r["source"]][:5].tolist()
        assert r["revenue"] == pytest.approx(expected[r["source"]][5], abs=0.001)
        assert r["conversion_rate"] == r["buying_visits"] / r["visits"]


@pytest.mark.parametrize(("seed", "sources", "busy"), [(2, 4, 500), (3, 12, 500), (4, 12, 3), (5, 30, 1), (6, 8, 0)])
def test_effects_equal_solving_every_chain(spark, seed, sources, busy):
    rows = made_up_log(seed, sources)
    expected = plain_effects(plain_visits(rows))
    found = removal.removal_effect_attribution(visits(frame(spark, rows), OWN), busy).collect()
    assert {r["source"]: r["removal_effect"] for r in found} == pytest.approx(expected, abs=1e-9)
    revenue = sum(t or 0 for chain in plain_visits(rows).values() for v in chain for t in v["totals"])
    assert sum(r["attributed_revenue"] for r in found) == pytest.approx(revenue)


@pytest.mark.parametrize("busy", [500, 1])
def test_sources_without_sales(spark, busy):
    rows = [order(1, BASE_MS, 1, utm_source="a"), event(2, BASE_MS, "10.0.0.2", utm_source="b"), event(3, BASE_MS, "10.0.0.3", utm_source="c")]
    found = removal.removal_effect_attribution(visits(frame(spark, rows), OWN), busy).collect()
    assert {r["source"]: tuple(r)[1:] for r in found} == {"a": (1.0, 100.0), "b": (0.0, 0.0), "c": (0.0, 0.0)}
    nothing = removal.removal_effect_attribution(visits(frame(spark, rows[1:]), OWN), busy).collect()
    assert sorted(map(tuple, nothing)) == [("b", None, None), ("c", None, None)]
    assert removal.removal_effect_attribution(visits(frame(spark, rows).limit(0), OWN), busy).collect() == []


def test_effects_of_the_sample(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    found = visits(pixel(spark, data_dir), own_domain(spark))
    chains = defaultdict(list)
    for r in found.orderBy("ip", "visit_number").collect():
        chains[r["ip"]].append({"source": r["source"], "totals": [1] * r["orders"]})
    effects = removal.removal_effects(removal.source_steps(found), busy=20).collect()
    assert {r["source"]: r["removal_effect"] for r in effects} == pytest.approx(plain_effects(chains), abs=1e-9)
