"""Raw CSV export parsing against a plain-Python parser built on the csv module."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest
from locations import data_root
from pyspark.sql import functions as F

from journeyline import schemas
from journeyline.sources import backfill, csv_exports, jsonl
from journeyline.sources.tables import read_table

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^-?[0-9]+$")
DECIMAL = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
INT64 = (-(2**63), 2**63 - 1)


def py_instant(text: str):
    for pattern, fmt in (
        (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3} UTC$", "%Y-%m-%d %H:%M:%S.%f UTC"),
        (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$", "%Y-%m-%dT%H:%M:%S.%fZ"),
        (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "%Y-%m-%d %H:%M:%S"),
    ):
        if re.match(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def py_whole(text: str):
    if not NUMBER.match(text):
        return None
    from decimal import Decimal, InvalidOperation

    try:
        d = Decimal(text)
    except InvalidOperation:
        return None
    if d != d.to_integral_value():
        return None
    v = int(d)
    return v if INT64[0] <= v <= INT64[1] else None


def py_int(text: str):
    if not INTEGER.match(text):
        return None
    v = int(text)
    return v if INT64[0] <= v <= INT64[1] else None


def py_reason(line: str):
    fields = next(csv.reader([line]))
    if len(fields) != 11:
        return "field_count", fields
    ts, _ip, _sid, _path, _ref, _utm, _shop, oid, pat, tot, eid = fields
    if py_whole(ts) is None:
        return "timestamp", fields
    if py_int(eid) is None:
        return "event_id", fields
    if oid != "" and py_int(oid) is None:
        return "order_id", fields
    if pat != "" and py_instant(pat) is None:
        return "processed_at", fields
    if tot != "" and not DECIMAL.match(tot):
        return "order_total", fields
    return None, fields


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_event_lines_match_python_parser(spark, sample):
    lines = read_table(spark, os.path.join(data_root(), sample), "export_lines")
    parsed = {(r.file_name, r.line_no): r for r in csv_exports.pixel_export_lines(lines).collect()}
    expected = {}
    for r in lines.filter("file_name like 'pixel/%'").collect():
        if r.line == "" or r.line == schemas.PIXEL_CSV_HEADER:
            continue
        expected[(r.file_name, r.line_no)] = py_reason(r.line)
    assert parsed.keys() == expected.keys()
    for key, (reason, fields) in expected.items():
        got = parsed[key]
        assert got.reason == reason, (key, got.line)
        if reason is None:
            assert got.timestamp_ms == py_whole(fields[0])
            assert got.event_id == int(fields[10])
            assert got.page_referrer == (fields[4] or None)
            assert got.order_total == (float(fields[9]) if fields[9] else None)
            if fields[8]:
                assert got.processed_at == py_instant(fields[8])


def test_odd_lines(spark):
    # Lines made up for the test, covering each failure in check order.
    good = "1675000000000,10.0.0.1,s1,/p,\"https://a.example/x?ids=1,2\",,https://shop.example/,12,2023-01-29 13:46:40.000 UTC,12.50,7"
    rows = [
        ("pixel/a.csv", 1, schemas.PIXEL_CSV_HEADER),
        ("pixel/a.csv", 2, good),
        ("pixel/a.csv", 3, good.replace(",7", ",7,extra")),
        ("pixel/a.csv", 4, good.replace("1675000000000", "1.675E+12.5")),
        ("pixel/a.csv", 5, good.replace(",7", ",x7")),
        ("pixel/a.csv", 6, good.replace(",12,", ",1.2,")),
        ("pixel/a.csv", 7, good.replace("2023-01-29", "2023-02-30")),
        ("pixel/a.csv", 8, good.replace("12.50", '"12,50"')),
        ("pixel/a.csv", 9, ""),
        ("pixel/a.csv", 10, good.replace("1675000000000", "1.675E+12").replace("2023-01-29 13:46:40.000 UTC", "")),
        ("pixel/a.csv", 11, good.replace('"https://a.example/x?ids=1,2"', '"say ""hi"""')),
    ]
    df = spark.createDataFrame(rows, schemas.EXPORT_LINES)
    got = {r.line_no: r for r in csv_exports.pixel_export_lines(df).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6, 7, 8, 10, 11]
    assert {n: got[n].reason for n in got} == {
        2: None, 3: "field_count", 4: "timestamp", 5: "event_id", 6: "order_id",
        7: "processed_at", 8: "order_total", 10: None, 11: None,
    }
    assert got[2].page_referrer == "https://a.example/x?ids=1,2"
    assert got[2].processed_at == dt.datetime(2023, 1, 29, 13, 46, 40)
    assert got[10].timestamp_ms == 1_675_000_000_000 and got[10].processed_at is None
    assert got[11].page_referrer == 'say "hi"'


def test_clean_and_load_round_trip(spark, scratch_dir):
    lines = read_table(spark, os.path.join(data_root(), "sf0.001"), "export_lines")
    run = csv_exports.csv_to_jsonl(lines, scratch_dir + "/clean", scratch_dir + "/quarantine")
    assert run.read == run.valid + run.skipped + run.quarantined
    clean = csv_exports.read_clean_jsonl(spark, run.clean_path)
    parsed = csv_exports.pixel_export_lines(lines)
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, csv_exports.clean_pixel_rows(parsed).collect()))
    rejects = spark.read.json(run.quarantine_path)
    assert rejects.count() == run.quarantined
    table = jsonl.load_jsonl(spark, run.clean_path, scratch_dir + "/events")
    first = sorted(map(tuple, table.collect()))
    again = sorted(map(tuple, jsonl.load_jsonl(spark, run.clean_path, scratch_dir + "/events").collect()))
    assert first == again and len(first) == run.valid


def test_campaign_exports(spark):
    lines = read_table(spark, os.path.join(data_root(), "sf0.01"), "export_lines")
    got = csv_exports.read_campaigns_csv(lines)
    assert len(got.columns) == 20
    rows = got.collect()
    raw = lines.filter("file_name like 'outbound/%' and line_no > 1").collect()
    assert len(rows) == len(raw)
    by_key = {(r.file_name, r.line_no): r for r in rows}
    for r in raw:
        fields = next(csv.reader([r.line]))
        row = by_key[(r.file_name, r.line_no)]
        assert row.campaign_group == (fields[0] or None)
        assert row.nb_companies_touched == (int(fields[5]) if fields[5] else None)
        assert row.nb_companies_replied_positive_icp == (int(fields[17]) if fields[17] else None)


def test_campaign_header_is_checked(spark):
    bad = [("outbound/x.csv", 1, "A,B,C"), ("outbound/x.csv", 2, "1,2,3")]
    with pytest.raises(csv_exports.CampaignHeaderError):
        csv_exports.read_campaigns_csv(spark.createDataFrame(bad, schemas.EXPORT_LINES))


def test_fields_are_cut_outside_quotes_only(spark):
    # Made-up lines: an open quote, quotes inside a field, and very many quoted fields.
    lines = ['a,b,"c,d', '"a,b",c', '"say ""hi"", then go",x', "", ",", ",".join(['"q,r"'] * 20_000)]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    found = [r["f"] for r in rows.select("i", csv_exports.split_fields(rows["line"]).alias("f")).orderBy("i").collect()]
    assert found[:5] == [["a", "b", '"c,d'], ["a,b", "c"], ['say "hi", then go', "x"], [""], ["", ""]]
    assert found[5] == ["q,r"] * 20_000


def test_a_carriage_return_is_not_part_of_a_number(spark):
    fields = ["1672531200000", "10.0.0.1", "s", "/p", "", "", "", "", "", "", "7\r"]
    rows = spark.createDataFrame([("pixel/export-1.csv", 2, ",".join(fields))], "file_name string, line_no long, line string")
    assert csv_exports.pixel_export_lines(rows).first()["reason"] == "event_id"


def test_reloading_a_corrected_file_leaves_no_old_rows(spark, scratch_dir):
    def load(name, days_by_file):
        rows = [(f, i, i, day * 86_400_000) for f, days in days_by_file.items() for i, day in enumerate(days)]
        frame = spark.createDataFrame(rows, "file_name string, line_no long, event_id long, timestamp_ms long")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.CLEAN_PIXEL_ROW if f.name not in frame.columns]
        clean = frame.select("*", *missing).select(*schemas.CLEAN_PIXEL_ROW.names)
        clean.write.json(f"{scratch_dir}/{name}")
        table = jsonl.load_jsonl(spark, f"{scratch_dir}/{name}", f"{scratch_dir}/table")
        return sorted((r.file_name, r.event_date.toordinal() - dt.date(1970, 1, 1).toordinal()) for r in table.collect())

    assert load("first", {"a": [1, 2, 3], "b": [2]}) == [("a", 1), ("a", 2), ("a", 3), ("b", 2)]
    assert load("corrected", {"a": [1, 4]}) == [("a", 1), ("a", 4), ("b", 2)]
    assert load("again", {"a": [1, 4]}) == [("a", 1), ("a", 4), ("b", 2)]


def test_reloading_leaves_one_stored_row_for_each_line(spark, scratch_dir):
    lines = read_table(spark, os.path.join(data_root(), "sf0.001"), "export_lines")
    run = csv_exports.csv_to_jsonl(lines, scratch_dir + "/clean", scratch_dir + "/bad")
    for _ in range(2):
        jsonl.load_jsonl(spark, run.clean_path, scratch_dir + "/table")
        assert spark.read.parquet(scratch_dir + "/table").count() == run.valid


def test_backfilled_events(spark):
    events = read_table(spark, os.path.join(data_root(), "sf0.001"), "pixel_events")
    lines = read_table(spark, os.path.join(data_root(), "sf0.001"), "export_lines")
    exported = csv_exports.clean_pixel_rows(csv_exports.pixel_export_lines(lines))
    live = {r.event_id: r.asDict() for r in events.collect()}
    # The sample's exports share no event with the table, so some lines get the id of one that it has.
    exported = exported.withColumn("event_id", F.when(F.col("line_no") % 9 == 0, min(live)).otherwise(F.col("event_id")))
    expected = {}
    for r in sorted(exported.collect(), key=lambda r: (r.file_name, r.line_no)):
        expected.setdefault(r.event_id, {name: r.asDict().get(name) for name in schemas.PIXEL_EVENTS.names})
    assert expected.keys() - live.keys() and expected.keys() & live.keys()
    expected |= live
    merged = backfill.with_exported_events(events, exported)
    found = {r.event_id: r.asDict() for r in merged.collect()}
    assert merged.count() == len(found)
    for row in found.values():
        day = row.pop("event_date")
        assert day == (None if row["timestamp_ms"] is None else dt.date(1970, 1, 1) + dt.timedelta(row["timestamp_ms"] // 86_400_000))
    assert found == expected
    again = backfill.with_exported_events(merged, exported.union(exported).orderBy("line_no"))
    assert {r.event_id: {k: v for k, v in r.asDict().items() if k != "event_date"} for r in again.collect()} == expected


def test_whole_rows_are_shuffled_once_to_add_exported_events(spark):
    sample = os.path.join(data_root(), "sf0.001")
    events = read_table(spark, sample, "pixel_events")
    exported = csv_exports.clean_pixel_rows(csv_exports.pixel_export_lines(read_table(spark, sample, "export_lines")))
    merged = backfill.with_exported_events(events, exported)
    merged.collect()
    # Events that share a day and an id are in one partition, and a partition has few days.
    places = merged.groupBy(F.spark_partition_id().alias("part")).agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    ranges = sorted((r.lo, r.hi) for r in places.filter("lo is not null").collect())
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and "RebalancePartitions" not in plan
