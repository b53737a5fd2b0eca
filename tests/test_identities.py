"""Visitors of events against a plain union-find."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from events import BASE_MS, event, frame
from locations import data_root

from journeyline.operators.identities import components, visitor_identities
from journeyline.plans.common import pixel


def plain_visitors(rows: list[dict], shared: int) -> dict[int, int | None]:
    others = defaultdict(set)
    for r in rows:
        for kind, other in (("ip", "session_id"), ("session_id", "ip"), ("order_id", "ip")):
            if r[kind] not in (None, "") and r[other] not in (None, ""):
                others[kind, r[kind]].add(r[other])
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    linked = set()
    for r in rows:
        for kind in ("ip", "session_id", "order_id"):
            if r[kind] not in (None, "") and len(others[kind, r[kind]]) <= shared:
                linked.add(r["event_id"])
                parent[root(r["event_id"])] = root((kind, r[kind]))
    least = {}
    for e in sorted(linked):
        least.setdefault(root(e), e)
    return {r["event_id"]: least[root(r["event_id"])] if r["event_id"] in linked else None for r in rows}


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_union_find(spark, seed):
    pick = random.Random(seed)
    some = lambda name, n: pick.choice([None, "", *(f"{name}{pick.randint(0, n)}" for _ in range(6))])
    rows = []
    for n in pick.sample(range(1000), 400):
        ip = "10.9.9.9" if pick.random() < 0.2 else some("10.0.0.", 150)  # one made-up address is shared by many
        rows.append(event(n, BASE_MS, ip, session_id=some("s", 250)) | {"order_id": pick.choice([None, None, pick.randint(0, 90)])})
    rows += rows[:30]
    found = visitor_identities(frame(spark, rows).repartition(4), shared=10).collect()
    expected = plain_visitors(rows, 10)
    assert len(found) == len(expected) and len(set(expected.values())) > 20
    assert {r["event_id"]: r["visitor_id"] for r in found} == expected


def test_long_chains_are_joined(spark):
    order = random.Random(3).sample(range(300), 300)
    links = spark.createDataFrame([*zip(order, order[1:]), *((i, i + 1) for i in range(1000, 1300))], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{n: 0 for n in range(300)}, **{n: 1000 for n in range(1000, 1301)}}
    assert components(links.limit(0)).count() == 0


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_visitors_of_the_samples(spark, sample):
    events = pixel(spark, os.path.join(data_root(), sample))
    rows = [r.asDict() for r in events.select("event_id", "ip", "session_id", "order_id").collect()]
    assert {r["event_id"]: r["visitor_id"] for r in visitor_identities(events).collect()} == plain_visitors(rows, 100)
