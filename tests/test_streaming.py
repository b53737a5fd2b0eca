"""Stream jobs and the day-by-day merge, on small made-up deliveries.

Each delivery is one Parquet folder in a landing area; later deliveries are
written later, which is the order a file stream takes them in. The stream
results are compared with the batch operators over all delivered rows, and
restarts are checked by delivering more files after a finished run.
"""

from __future__ import annotations

import os
import random

from events import BASE_MS, DAY_MS, OWN, event, frame, order, ts

from pyspark.sql import functions as F
from pyspark.sql import types as T

from journeyline.operators import orders as od
from journeyline.streaming import ingest, merge, orders, visits
from journeyline.streaming.batches import BatchTable


def _deliver(spark, landing: str, k: int, rows: list[dict]) -> None:
    frame(spark, rows).write.parquet(os.path.join(landing, f"c{k:04d}"))


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def _sorted(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


# Three deliveries: the last one carries a late copy of order 7 with an earlier
# event time and an earlier processed time in the previous month, a copy of an
# earlier row, and an order row whose event time is NULL.
DELIVERIES = [
    [
        event(1, BASE_MS),
        order(2, BASE_MS + 1_000, 7, total=10.0),
        order(3, BASE_MS + 2_000, 8, total=None),
    ],
    [
        order(4, BASE_MS + 3_000, 7, total=12.5),
        order(5, BASE_MS + 4_000, 9, total=5.25, shop_url="https://other.test.example"),
        event(1, BASE_MS),
    ],
    [
        order(6, BASE_MS - 500, 7, total=11.0, processed_ms=BASE_MS - 30 * DAY_MS),
        order(2, BASE_MS + 1_000, 7, total=10.0),
        order(10, None, 9, total=6.0, processed_ms=BASE_MS + 5_000),
    ],
]


def _all_rows(spark):
    return frame(spark, [r for d in DELIVERIES for r in d])


def test_ingest_keeps_every_delivered_row_once_across_restarts(spark, scratch_dir):
    landing, table, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "table", "ckpt"))
    _deliver(spark, landing, 0, DELIVERIES[0])
    stream = ingest.read_event_stream(spark, landing + "/c*", max_files_per_trigger=1)
    _run(ingest.start_ingest(stream, table, ckpt))
    for k in (1, 2):
        _deliver(spark, landing, k, DELIVERIES[k])
    _run(ingest.start_ingest(ingest.read_event_stream(spark, landing + "/c*", 1), table, ckpt))
    _run(ingest.start_ingest(ingest.read_event_stream(spark, landing + "/c*", 1), table, ckpt))
    landed = ingest.read_event_table(spark, table)
    expected = ingest.with_event_date(_all_rows(spark))
    assert landed.columns == expected.columns
    assert landed.count() == 9
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0
    assert landed.filter("timestamp_ms IS NULL AND event_date IS NULL").count() == 1


def test_stream_unique_orders_lets_a_late_earlier_row_win(spark, scratch_dir):
    landing, root, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "root", "ckpt"))
    _deliver(spark, landing, 0, DELIVERIES[0])
    _run(orders.start_unique_orders(ingest.read_event_stream(spark, landing + "/c*", 1), root, ckpt, since="2023-01-01"))
    first = {r["order_id"]: r["event_id"] for r in orders.unique_orders_table(spark, root).collect()}
    assert first == {7: 2, 8: 3}
    for k in (1, 2):
        _deliver(spark, landing, k, DELIVERIES[k])
    _run(orders.start_unique_orders(ingest.read_event_stream(spark, landing + "/c*", 1), root, ckpt, since="2023-01-01"))
    got = orders.unique_orders_table(spark, root)
    want = od.unique_orders(_all_rows(spark), "2023-01-01")
    assert got.columns == want.columns
    assert _sorted(got, *got.columns) == _sorted(want, *want.columns)
    # Order 7's late row was processed before the cutoff, so it cannot be chosen;
    # order 9's row with a NULL event time sorts first.
    chosen = {r["order_id"]: r["event_id"] for r in got.collect()}
    assert chosen == {7: 2, 8: 3, 9: 10}


def test_stream_monthly_orders_moves_an_order_to_its_new_first_month(spark, scratch_dir):
    landing, root, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "root", "ckpt"))
    for k, rows in enumerate(DELIVERIES):
        _deliver(spark, landing, k, rows)
    _run(orders.start_monthly_orders(ingest.read_event_stream(spark, landing + "/c*", 1), root, ckpt))
    got = orders.monthly_orders_table(spark, root)
    want = od.monthly_orders_report(_all_rows(spark))
    assert got.columns == want.columns
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]
    months = {(r["store"], r["order_month"]): r["order_count"] for r in got.collect()}
    assert months[("shop.test.example", "Jan 2023")] == 1
    assert months[("shop.test.example", "Dec 2022")] == 1
    assert sum(months.values()) == 3


def test_batches_replace_keys_replay_and_carry_over(spark, scratch_dir):
    table = BatchTable(spark, os.path.join(scratch_dir, "rows"), ["k"], T.StructType().add("k", "long").add("v", "string"), carry_every=2)
    rows = lambda *found: spark.createDataFrame(found, table.schema)
    assert table.current().collect() == []
    table.write_batch(0, rows((1, "a"), (2, "b"), (None, "n")))
    table.write_batch(1, rows((1, "c")))
    table.write_batch(1, rows((1, "d")))  # the same batch once more
    assert set(map(tuple, table.current().collect())) == {(1, "d"), (2, "b"), (None, "n")}
    assert set(map(tuple, table.current(before=1).collect())) == {(1, "a"), (2, "b"), (None, "n")}
    for batch in range(2, 7):
        table.write_batch(batch, rows((3, str(batch)), *[(None, "m")] * (batch == 2)))
    assert set(map(tuple, table.current().collect())) == {(1, "d"), (2, "b"), (3, "6"), (None, "m")}
    assert table.history().filter("batch = 6").count() == 4


def plain_visits(rows: list[dict]) -> set[tuple]:
    once = {r["event_id"]: r for r in rows if r["ip"] and r["timestamp_ms"] is not None}
    found, last = [], {}
    for r in sorted(once.values(), key=lambda r: (r["timestamp_ms"], r["event_id"])):
        at, ip = r["timestamp_ms"], r["ip"]
        if ip not in last or at - last[ip][2] >= 1_801_000:
            last[ip] = [ip, at, at, r["utm_source"] or "direct", r["page_path"], 0]
            found.append(last[ip])
        last[ip][2] = at
        last[ip][5] += 1
    return {(ip, ts(start), ts(end), *rest) for ip, start, end, *rest in found}


def test_stream_visits_equal_a_plain_pass_after_late_rows_and_a_restart(spark, scratch_dir):
    pick = random.Random(5)
    steps = [0, 1000, 1_800_999, 1_801_000, 9_000_000]
    rows, at = [event(-1, None), event(-2, BASE_MS, None)], BASE_MS
    for number in range(400):
        at += pick.choice(steps)
        tags = {"utm_source": pick.choice([None, "a", "b"]), "page_path": f"/{pick.randint(1, 5)}"}
        rows.append(event(number, at, f"10.0.0.{pick.choice([1, 1, 1, 2, 3])}", **tags))
    rows += pick.sample(rows, 60)  # delivered twice
    pick.shuffle(rows)  # and in any order
    landing, root, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "root", "ckpt"))
    for upto in (2, 5):  # the second run goes on where the first stopped
        for k in range(0 if upto == 2 else 2, upto):
            _deliver(spark, landing, k, rows[k::5])
        _run(visits.start_visits(ingest.read_event_stream(spark, landing + "/c*", 4), root, ckpt, OWN, carry_every=2))
        delivered = [r for k in range(upto) for r in rows[k::5]]
        found = visits.visits_table(spark, root, carry_every=2).collect()
        assert {tuple(r) for r in found} == plain_visits(delivered) and len(found) == len(plain_visits(delivered))


def test_stream_visits_remembers_no_events(spark, scratch_dir):
    landing, root, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "root", "ckpt"))
    _deliver(spark, landing, 0, [event(1, BASE_MS), event(2, BASE_MS + 1000)])
    _deliver(spark, landing, 1, [event(1, BASE_MS)])
    _run(visits.start_visits(ingest.read_event_stream(spark, landing + "/c*", 1), root, ckpt, OWN))
    assert [r["events"] for r in visits.visits_table(spark, root).collect()] == [2]
    assert os.path.exists(os.path.join(ckpt, "commits")) and not os.path.exists(os.path.join(ckpt, "state"))


def test_merge_by_day_inserts_each_id_once_and_resumes(spark, scratch_dir):
    root = os.path.join(scratch_dir, "by_id")
    rows = [
        event(1, BASE_MS),
        event(1, BASE_MS),
        event(2, BASE_MS + DAY_MS),
        dict(event(1, BASE_MS), received_at=ts(BASE_MS + 2 * DAY_MS)),
        dict(event(3, None), received_at=ts(BASE_MS + 2 * DAY_MS)),
        dict(event(2, BASE_MS + DAY_MS), received_at=ts(BASE_MS + 3 * DAY_MS)),
    ]
    first_two_days = frame(spark, rows[:3])
    table = merge.merge_by_day(first_two_days, root, days_per_pass=1)
    assert sorted(r["event_id"] for r in table.read().collect()) == [1, 2]
    table = merge.merge_by_day(frame(spark, rows), root, days_per_pass=2)
    merged = table.read()
    assert sorted(r["event_id"] for r in merged.collect()) == [1, 2, 3]
    assert merged.columns == frame(spark, rows).columns
    again = merge.merge_by_day(frame(spark, rows), root)
    assert again.read().count() == 3
    # The fourth day only re-delivers id 2, so its record has no data.
    days = {r["batch_date"]: r["path"] for r in again.log()}
    assert len(days) == 4 and sum(p is None for p in days.values()) == 1
    # Merging the first day once more inserts nothing and keeps every row.
    first_day = min(days)
    again.merge_days(first_two_days.withColumn("batch_date", F.lit(first_day)).filter(F.col("event_id") == 1), [(first_day, 1, 1, 1, 0)])
    assert sorted(r["event_id"] for r in again.read().collect()) == [1, 2, 3]
    assert merge.EventTable(spark, root).read().count() == 3


def test_late_rows_of_a_merged_day_are_merged(spark, scratch_dir):
    root = os.path.join(scratch_dir, "by_id")
    merge.merge_by_day(frame(spark, [event(1, BASE_MS)]), root)
    for _ in range(2):  # the second time adds nothing
        table = merge.merge_by_day(frame(spark, [event(1, BASE_MS), event(2, BASE_MS)]), root)
        assert sorted(r["event_id"] for r in table.read().collect()) == [1, 2]
        assert len(table.log()) == 2


def test_stream_attribution_credits_a_late_touch_inside_the_lookback(spark, scratch_dir):
    from journeyline.operators import attribution as attr
    from journeyline.operators import journeys as jo
    from journeyline.streaming import attribution

    landing, root, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "root", "ckpt"))
    hour = 3_600_000
    on_time = [
        event(21, BASE_MS - 5 * hour, utm_source="newsletter"),
        event(22, BASE_MS - 1 * hour, utm_source="search"),
        order(23, BASE_MS, 31, total=90.0),
        event(24, BASE_MS - 2 * hour, ip="10.0.0.2", utm_source="other"),
    ]
    # Arrives last although it happened first: a touch 3 days before the order,
    # plus one 40 days before it, outside the lookback.
    late = [
        event(25, BASE_MS - 3 * DAY_MS, utm_source="social"),
        event(26, BASE_MS - 40 * DAY_MS, utm_source="print"),
    ]
    _deliver(spark, landing, 0, on_time)
    _deliver(spark, landing, 1, late)
    query = attribution.start_attribution_report(
        ingest.read_event_stream(spark, landing + "/c*", 1), root, ckpt, "larkfield.example", since="2023-01-01"
    )
    _run(query)
    got = {r["source"]: r["attributed_revenue"] for r in attribution.revenue_by_source_table(spark, root).collect()}
    j = jo.build_journeys(frame(spark, on_time + late), "larkfield.example", since="2023-01-01")
    want = {
        r["source"]: r["attributed_revenue"]
        for r in attr.revenue_by_source(attr.normalize_weights(attr.u_shaped_weights(j.sessions))).collect()
    }
    assert got == want
    assert "social" in got and "print" not in got
    assert abs(sum(got.values()) - 90.0) < 0.02


def test_stream_attribution_stores_only_what_journeys_need(spark, scratch_dir):
    from journeyline.streaming import attribution

    landing, root, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "root", "ckpt"))
    _deliver(spark, landing, 0, [event(1, BASE_MS - 1000, utm_source="a"), event(2, None), order(3, BASE_MS, 31, total=9.0)])
    _run(attribution.start_attribution_report(ingest.read_event_stream(spark, landing + "/c*", 1), root, ckpt, OWN))
    stored = spark.read.parquet(os.path.join(root, "events"))
    assert "user_agent" not in stored.columns and "page_path" not in stored.columns
    assert sorted(r["event_id"] for r in stored.collect()) == [1, 3]
    assert [tuple(r) for r in attribution.revenue_by_source_table(spark, root).collect()] == [("a", 9.0)]
