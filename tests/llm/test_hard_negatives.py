"""Exact products from remainders, and mined negatives against a search of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from journeyline.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<long>, score int"


@pytest.mark.parametrize(("size", "width"), [(3, 5), (256, 64), (30_000, 700), (2_000_000, 1000)])
def test_products_are_exact(size, width):
    draw = np.random.default_rng(size)
    left, right = draw.integers(-size, size + 1, (20, width)), draw.integers(-size, size + 1, (30, width))
    left[0], right[0], right[1] = size, size, -size
    moduli = hn.primes(size * size * width)
    found = hn.products(hn.remainders(left, moduli), hn.remainders(right, moduli), moduli)
    assert np.array_equal(found, left @ right.T)


def brute_force(rows: list[tuple], every: int) -> list[tuple]:
    found = []
    for anchor, label, vector, _ in [r for r in rows if r[0] % every == 0]:
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v, _ in rows if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(s, i) for s, i, other in scored if other != label and 80 * -top <= 100 * -s <= 100 * -top]
            found += [(anchor, positive, rank, i, -top, -s) for rank, (s, i) in enumerate(fits[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [8192, 7])
def test_equals_a_search_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK", block)
    monkeypatch.setattr(hn, "TILE", (4, 50))
    pick = random.Random(3)
    vectors = [[pick.randint(-4, 9) for _ in range(6)] for _ in range(60)]  # few of them, so that many scores tie
    rows = [(n, pick.randint(0, 3), pick.choice(vectors), 0) for n in range(400)] + [(n, 9, vectors[0], 0) for n in range(400, 403)]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 20 == 0)
    expected = brute_force(rows, 20)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_odd_rows(spark):
    rows = [
        (0, 1, [3, 4], 0), (0, 1, [3, 4], 0), (1, 1, [3], 0), (2, 2, [2, 0, 7], 0), (2, 2, [2, 0, 7], 0),
        (3, None, [3, 4], 0), (4, 2, None, 0), (5, 2, [3, None], 0), (None, 2, [3, 4], 0), (6, 2, [], 0),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = hn.hard_negatives(docs, F.col("vec_id") == 0, most=100, least=60)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 9, 6), (0, 1, 2, 2, 9, 6)]
    assert hn.hard_negatives(docs.limit(0), F.col("vec_id") == 0).count() == 0
    with pytest.raises(ValueError, match="too long"):
        hn.hard_negatives(spark.createDataFrame([(0, 1, [2**40], 0)], SCHEMA), F.col("vec_id") == 0)


def test_embeddings_are_rounded_down_and_checked(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None, 1.0],), (None,), ([],)]
    found = spark.createDataFrame(rows, "embedding array<float>").select(hn.quantised(F.col("embedding")))
    assert [r[0] for r in found.collect()] == [[128, -1], None, None, None, None, []]
