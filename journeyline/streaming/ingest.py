"""Landing tracker events continuously into the event table.

Deliveries arrive as Parquet files in a landing folder. The stream reads them
with the declared event schema (streams never infer), adds ``event_date`` and
appends to a table partitioned by it. The file sink records every committed
file in its ``_spark_metadata`` log and the checkpoint records which landing
files each micro-batch consumed, so a restart neither loses nor repeats rows,
and batch readers of the table see committed files only. Rows are never
dropped for lateness: the event table keeps every copy as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from journeyline import schemas
from journeyline.functions import utc_date_of_epoch_ms

EVENT_TABLE_SCHEMA = T.StructType(list(schemas.PIXEL_EVENTS.fields) + [T.StructField("event_date", T.DateType())])


def read_event_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Tracker deliveries under ``landing_path`` as a stream with the declared schema.

    ``landing_path`` may be a glob. Files are taken oldest first;
    ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(schemas.PIXEL_EVENTS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.load(landing_path)


def with_event_date(events: DataFrame) -> DataFrame:
    """All event columns unchanged plus ``event_date``, the UTC date of ``timestamp_ms``."""
    return events.withColumn("event_date", utc_date_of_epoch_ms("timestamp_ms"))


def start_ingest(
    events: DataFrame,
    table_path: str,
    checkpoint_path: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending the event stream to the table at ``table_path``, partitioned by event date.

    Without ``processing_time`` the query consumes what is available and
    stops (``availableNow``), which suits scheduled runs; with it the query
    keeps running at that interval.
    """
    writer = (
        with_event_date(events)
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start(table_path)


def read_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of an ingested event table, columns in table order."""
    stored = spark.read.schema(EVENT_TABLE_SCHEMA).parquet(table_path)
    return stored.select(*[F.col(f.name) for f in EVENT_TABLE_SCHEMA.fields])
