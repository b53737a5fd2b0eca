"""Every job against its reference DuckDB query, on a small sample and on the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest
from compare import diff, duck
from locations import data_root

from journeyline.plans import attribution, campaigns, journeys, orders, sources
from journeyline.plans.reference_sql import BY_NAME

MODULES = [sources, orders, journeys, attribution, campaigns]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


SAMPLES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections():
    return {s: duck(os.path.join(data_root(), s)) for s in SAMPLES}


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(BY_NAME))
def test_matches_reference(spark, connections, name, sample):
    data_dir = os.path.join(data_root(), sample)
    last_line = BY_NAME[name].rstrip().rpartition("\n")[2].strip()
    order = last_line if last_line.startswith("ORDER BY") else ""
    problems = diff(job(name)(spark, data_dir), connections[sample], BY_NAME[name], order=order)
    assert not problems, "\n".join(problems)
