from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from journeyline.llm.sharding import permuted, shards, unpermuted


@pytest.mark.parametrize("n", [1, 2, 3, 5, 7, 100, 1023, 5000])
def test_permutation_is_one_to_one_and_reversible(spark, n):
    rows = spark.range(n).select("id", permuted(F.col("id"), n, 7).alias("to"))
    rows = rows.withColumn("back", unpermuted(F.col("to"), n, 7)).collect()
    assert sorted(r["to"] for r in rows) == list(range(n))
    assert all(r["back"] == r["id"] for r in rows)


def test_shards_are_even_gapless_and_do_not_depend_on_the_layout(spark):
    rows = spark.range(1003).withColumn("text", F.concat(F.lit("t"), F.col("id") % 10))
    first = {r["id"]: (r["shard"], r["slot"]) for r in shards(rows, ["id"], 40, 1).collect()}
    again = {r["id"]: (r["shard"], r["slot"]) for r in shards(rows.repartition(13, "text"), ["id"], 40, 1).collect()}
    assert first == again and len(first) == 1003
    slots = [sorted(slot for shard, slot in first.values() if shard == k) for k in range(40)]
    assert all(s == list(range(len(s))) for s in slots)
    assert {len(s) for s in slots} == {25, 26}


def test_odd_rows_are_all_placed(odd_docs, no_docs):
    out = shards(odd_docs, ["doc_id"], 4)
    assert sorted(out.columns) == sorted([*odd_docs.columns, "slot"])
    places = [(r["shard"], r["slot"]) for r in out.collect()]
    assert len(places) == len(set(places)) == odd_docs.count()
    assert shards(no_docs, ["doc_id"], 4).count() == 0
