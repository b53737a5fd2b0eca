"""The attribution report kept current while events stream in.

An order's U-shaped credits depend only on its own conversion rows and on the
events of its IP in its 30-day lookback. So each micro-batch recomputes the
credits of just the orders it can change, and replaces them in a table
keyed by ``order_id``:

- orders with conversion rows in the batch (their chosen row may change; the
  row is re-chosen from all their conversion rows, which are also stored
  apart from the events, a small table), and
- orders of the IPs the batch's events came from, placed in time so that one
  of those events falls in their lookback. A late event is therefore credited
  to every order whose lookback it reaches, however late it arrives.

The recomputation runs the batch journey operators on the stored events of
the affected IPs, read from the event days that the affected lookbacks cover
(each stored batch is sorted by event date, so Parquet statistics let the scan
skip older days). Of an event, only what a journey needs is stored.
The report is the batch report over the current per-order credits, whose
exact decimal sums make it equal to the report over all events at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from journeyline.functions import half_up
from journeyline.operators import attribution as attr
from journeyline.operators import journeys as jo
from journeyline.operators import orders as od
from journeyline.session import join_path
from journeyline.streaming.batches import BATCH, BatchTable
from journeyline.streaming.ingest import EVENT_TABLE_SCHEMA, with_event_date
from journeyline.streaming.orders import UNIQUE_ORDER_SCHEMA

MS_PER_DAY = 86_400_000

#: What a journey needs of an event.
TOUCH_SCHEMA = T.StructType(
    [EVENT_TABLE_SCHEMA[c] for c in ("event_id", "timestamp_ms", "ip", "session_id", "page_referrer", "utm_source", "event_date")]
)

CREDIT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField(
            "credits",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("session_source", T.StringType()),
                        T.StructField("credit", T.DecimalType(38, 10)),
                    ]
                )
            ),
        ),
    ]
)


class AttributionState:
    """The stored events, order list and per-order credits under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.events = BatchTable(spark, join_path(root, "events"), [], TOUCH_SCHEMA)
        self.conversions = BatchTable(spark, join_path(root, "conversions"), [], EVENT_TABLE_SCHEMA)
        self.orders = BatchTable(spark, join_path(root, "orders"), ["order_id"], UNIQUE_ORDER_SCHEMA)
        self.credits = BatchTable(spark, join_path(root, "credits"), ["order_id"], CREDIT_SCHEMA)


def _order_credits(orders: DataFrame, events: DataFrame, own_domain: str, lookback_days: int) -> DataFrame:
    """Per order of ``orders``: its sessions' U-shaped credits (an empty list when it has no touches)."""
    j = jo.Journeys(orders, events, own_domain, lookback_days)
    credits = attr.normalize_weights(attr.u_shaped_weights(j.sessions))
    per_order = credits.groupBy("order_id").agg(
        F.collect_list(F.struct("session_source", attr.credit(credits).alias("credit"))).alias("credits")
    )
    empty = F.array().cast(CREDIT_SCHEMA["credits"].dataType)
    return orders.select("order_id").join(per_order, "order_id", "left").select(
        "order_id", F.coalesce(F.col("credits"), empty).alias("credits")
    )


def apply_events(
    state: AttributionState,
    batch_id: int,
    batch: DataFrame,
    own_domain: str,
    since: str,
    lookback_days: int = jo.LOOKBACK_DAYS,
) -> None:
    """Store one micro-batch of events and update the credits of the orders it can change."""
    batch = with_event_date(batch)
    timed = batch.filter(F.col("ip").isNotNull() & F.col("timestamp_ms").isNotNull())
    state.events.write_batch(batch_id, timed.sortWithinPartitions("event_date"))
    state.conversions.write_batch(batch_id, od.conversion_rows(batch))
    stored = state.events.history(before=batch_id + 1)
    conversions = state.conversions.history(before=batch_id + 1)

    touched = conversions.filter(F.col(BATCH) == batch_id).select("order_id").distinct()
    rechosen = od.unique_orders(conversions.join(touched, "order_id", "left_semi"), since)
    state.orders.write_batch(batch_id, rechosen)
    orders = state.orders.current(before=batch_id + 1)
    rechosen = state.orders.history().filter(F.col(BATCH) == batch_id)

    lookback_ms = F.lit(lookback_days * MS_PER_DAY)
    arrivals = stored.filter(F.col(BATCH) == batch_id).groupBy("ip").agg(
        F.min("timestamp_ms").alias("_first_ms"), F.max("timestamp_ms").alias("_last_ms")
    )
    reached = (
        jo.journey_orders(orders)
        .join(arrivals, "ip")
        .filter((F.col("order_ms") >= F.col("_first_ms")) & (F.col("order_ms") - lookback_ms <= F.col("_last_ms")))
        .select("order_id")
    )
    affected = orders.join(rechosen.select("order_id").unionByName(reached).distinct(), "order_id", "left_semi").persist()
    try:
        first_ms = jo.journey_orders(affected).agg(F.min("order_ms")).first()[0]
        if first_ms is None:
            new_credits = affected.select("order_id", F.array().cast(CREDIT_SCHEMA["credits"].dataType).alias("credits"))
        else:
            first_day = dt.date(1970, 1, 1) + dt.timedelta(days=first_ms // MS_PER_DAY - lookback_days - 1)
            new_credits = _order_credits(affected, stored.filter(F.col("event_date") >= F.lit(first_day)), own_domain, lookback_days)
        state.credits.write_batch(batch_id, new_credits)
    finally:
        affected.unpersist()


def start_attribution_report(
    events: DataFrame,
    root: str,
    checkpoint_path: str,
    own_domain: str,
    since: str = od.DEFAULT_SINCE,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the per-order credits behind the attribution report current under ``root``."""
    state = AttributionState(events.sparkSession, root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_events(state, batch_id, batch, own_domain, since)

    writer = events.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(on_batch)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def revenue_by_source_table(spark: SparkSession, root: str) -> DataFrame:
    """Attributed revenue per source from the current per-order credits."""
    credits = AttributionState(spark, root).credits.current()
    flat = credits.select(F.explode("credits").alias("c")).select("c.session_source", "c.credit")
    return flat.groupBy(F.col("session_source").alias("source")).agg(half_up(F.sum("credit")).alias("attributed_revenue"))


def attribution_report_table(spark: SparkSession, root: str, top_n: int = 9) -> DataFrame:
    """The top-sources attribution report over the current credits."""
    return attr.attribution_report(revenue_by_source_table(spark, root), top_n)
