"""The versioned table store, declared-schema scans, and the shape of the flagship plan."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from locations import data_root

from journeyline.plans import attribution as attribution_jobs
from journeyline.plans.common import by_source
from journeyline.sources.store import MissingTable, TableStore
from journeyline.sources.tables import SchemaMismatch, scan_pixel


def test_store_replaces_versions_and_survives_a_failed_write(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("t", spark.range(3))
    assert store.read("t").count() == 3
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5
    assert spark.table("t").count() == 5
    failing = spark.range(4).selectExpr("raise_error('boom') AS id")
    with pytest.raises(Exception):
        store.write("t", failing)
    assert store.read("t").count() == 5
    with pytest.raises(MissingTable):
        store.read("absent")


def test_many_writers_can_store_the_same_table(spark, scratch_dir):
    with ThreadPoolExecutor(4) as pool:
        written = [pool.submit(lambda n=n: TableStore(spark, scratch_dir).write("t", spark.range(n)).count()) for n in range(1, 17)]
        assert [w.result() for w in written] == list(range(1, 17))
    assert TableStore(spark, scratch_dir).read("t").count() in range(1, 17)


def test_ordered_tables_are_read_in_order(spark, scratch_dir):
    rows = spark.range(100).selectExpr("id", "id * 37 % 101 AS k").repartition(7).orderBy("k")
    store = TableStore(spark, scratch_dir)
    for stored in (store.write("t", rows, ordered=True), store.read("t")):
        assert stored.columns == ["id", "k"]
        found = [r["k"] for r in stored.collect()]
        assert found == sorted(found)


def test_scan_rejects_a_mistyped_table(spark, scratch_dir):
    path = scratch_dir + "/pixel"
    spark.range(2).selectExpr("CAST(id AS STRING) AS event_id").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_pixel(spark, path)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_stays_in_the_jvm(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    plan = _plan(attribution_jobs.attribution_report_table(spark, data_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "PushedFilters" in plan


def test_scan_reads_only_needed_columns(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    plan = _plan(by_source(spark, data_dir))
    assert "user_agent" not in plan
