"""Visits kept current while events stream in, however late they arrive.

Every micro-batch stores one small row for each half hour of an address that it
has events of: the first event, the last moment and the ids of the events. A
late event adds to its half hour only, yet it can extend a visit, join two or
change a source, since visits are put together from these rows when the table is
read. Equal ids count once, so repeated deliveries add nothing. The stream itself
remembers no events, and its memory doesn't grow with their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from journeyline.functions import epoch_ms_to_timestamp, traffic_source
from journeyline.operators.visits import half_hour, with_visit_numbers
from journeyline.streaming.batches import CARRY_EVERY, BatchTable
from journeyline.streaming.orders import start_updates

ENTRY = T.StructType().add("timestamp_ms", "long").add("event_id", "long").add("source", "string").add("page_path", "string")
SLICES = (
    T.StructType().add("ip", "string").add("slice", "long").add("entry", ENTRY).add("end_ms", "long").add("event_ids", T.ArrayType(T.LongType()))
)


def half_hours(events: DataFrame) -> DataFrame:
    """One row per address and half hour of events that have their ``source``, with the ids of its events."""
    return events.groupBy("ip", half_hour()).agg(
        F.min(F.struct("timestamp_ms", "event_id", "source", "page_path")).alias("entry"),
        F.max("timestamp_ms").alias("end_ms"),
        F.collect_set("event_id").alias("event_ids"),
    )


def half_hour_batches(spark: SparkSession, root: str, carry_every: int) -> BatchTable:
    merged = {
        "entry": F.min("entry"),
        "end_ms": F.max("end_ms"),
        "event_ids": F.array_distinct(F.flatten(F.collect_list("event_ids"))),
    }
    return BatchTable(spark, root, ["ip", "slice"], SLICES, carry_every, merged)


def start_visits(
    events: DataFrame, root: str, checkpoint_path: str, own_domain: str, processing_time: str | None = None, carry_every: int = CARRY_EVERY
) -> StreamingQuery:
    """Keep the visits under ``root`` current; read them with ``visits_table``."""
    table = half_hour_batches(events.sparkSession, root, carry_every)
    source = traffic_source("utm_source", "page_referrer", own_domain).alias("source")
    known = events.filter("ip is not null and timestamp_ms is not null").select("ip", "timestamp_ms", "event_id", source, "page_path")
    on_batch = lambda batch, batch_id: table.write_batch(batch_id, half_hours(batch))
    return start_updates(known, on_batch, checkpoint_path, processing_time)


def visits_table(spark: SparkSession, root: str, carry_every: int = CARRY_EVERY) -> DataFrame:
    """Every visit so far: ip, visit_start, visit_end, source, landing_page, events."""
    slices = half_hour_batches(spark, root, carry_every).current().withColumn("events", F.size("event_ids")).drop("event_ids")
    slices = with_visit_numbers(slices)
    found = slices.groupBy("ip", "visit_number").agg(
        F.min("entry").alias("entry"), F.max("end_ms").alias("end_ms"), F.sum("events").alias("events")
    )
    return found.select(
        "ip",
        epoch_ms_to_timestamp("entry.timestamp_ms").alias("visit_start"),
        epoch_ms_to_timestamp("end_ms").alias("visit_end"),
        "entry.source",
        F.col("entry.page_path").alias("landing_page"),
        "events",
    )
