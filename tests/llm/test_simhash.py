from __future__ import annotations

import itertools
import re

import numpy as np
import pytest
import xxhash

from journeyline.llm import simhash
from journeyline.llm.components import components


def plain_fingerprint(text, size):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_components(pairs, nodes):
    label = {node: node for node in nodes}
    while True:
        moved = False
        for a, b in pairs:
            low = min(label[a], label[b])
            moved |= label[a] != low or label[b] != low
            label[a] = label[b] = low
        if not moved:
            return label


def test_fingerprint_matches_its_definition():
    texts = ["", None, "A b", "É Über a B c d E f", "a b c d", "x  y\tz w q r s t u v", "one two three " * 9]
    for text in texts:
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text, 4)


@pytest.mark.parametrize("tile", [1 << 17, 64])
def test_groups_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40)
    values = set(rng.integers(0, 1 << 63, 300).tolist())
    for centre in centres.tolist():
        for _ in range(12):
            value = centre
            for bit in rng.integers(0, 63, int(rng.integers(1, 7))).tolist():
                value ^= 1 << bit
            values.add(value)
    values |= {-1, -2, 0, 1, 3, -(1 << 63)}
    values = sorted(values)
    near = [(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    expected = plain_components(near, values)
    rows = spark.createDataFrame([(v,) for v in values], "print long")
    found = {r["node"]: r["component"] for r in components(simhash.links(rows, 4)).collect()}
    assert {v: found.get(v, v) for v in values} == expected


def test_long_paths_become_one_component(spark):
    rows = spark.range(1, 200).selectExpr("id as a", "id - 1 as b")
    found = components(rows).collect()
    assert len(found) == 200 and {r["component"] for r in found} == {0}


def test_odd_rows_have_defined_groups(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs, 4, 4).collect()
    groups = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found}
    assert len(found) == odd_docs.count()
    assert groups[2] == groups[3] == groups[4] == ("0" * 16, 2)
    assert groups[None] == groups[1] and groups[1][1] == 1
    assert simhash.near_duplicates(no_docs, 4, 4).count() == 0
