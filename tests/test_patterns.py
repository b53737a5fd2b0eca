"""Journey patterns against listing every subsequence."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from journeyline.operators.patterns import journey_patterns

SESSIONS = "order_id long, session_number long, session_source string, order_total double"


def listed(journeys: dict[int, list], totals: dict[int, float | None], needed: int) -> dict[tuple, tuple[int, float]]:
    holders = defaultdict(set)
    for order, sources in journeys.items():
        for length in range(2, len(sources) + 1):
            for pattern in combinations(sources, length):
                holders[pattern].add(order)
    return {p: (len(o), sum(totals[i] or 0 for i in o)) for p, o in holders.items() if len(o) >= needed}


@pytest.mark.parametrize(("seed", "least", "percent"), [(1, 2, 1), (2, 5, 1), (3, 1, 15), (4, 40, 1)])
def test_patterns_equal_every_subsequence(spark, seed, least, percent):
    pick = random.Random(seed)
    journeys = {i: [pick.choice([None, "", "a", "a", "b", "c"]) for _ in range(pick.choice([1, 1, 2, 4, 8]))] for i in range(30)}
    totals = {i: pick.choice([None, 5.25, 10.0]) for i in journeys}
    rows = [(i, n, s, totals[i]) for i, sources in journeys.items() for n, s in enumerate(sources, 1)]
    found = journey_patterns(spark.createDataFrame(rows, SESSIONS).repartition(3), least, percent).collect()
    expected = listed(journeys, totals, max(least, -(-30 * percent // 100)))
    assert {tuple(r["pattern"]): (r["orders"], r["revenue"]) for r in found} == expected
    assert len(found) == len(expected) and all(r["share"] == r["orders"] / 30 for r in found)


def test_no_journeys(spark):
    assert journey_patterns(spark.createDataFrame([], SESSIONS)).collect() == []
