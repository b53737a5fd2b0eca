"""Merging event deliveries into a table keyed by event id.

Deliveries are merged batch by batch, in batch order: rows whose
``event_id`` the table lacks are inserted, rows already present are left as
they are (copies of one event id are identical). A batch is a UTC day of
``received_at``.

Each batch's inserts go to a folder of their own; the batch counts as merged
once its record is appended to ``_merged``. A backlog of days is merged in
passes of several days that give the same per-day folders as one-by-one
merges. A rerun skips batches whose deliveries have not changed. Merging a batch again inserts nothing,
because every id it carries is then present. The existence check is an
anti-join on ``event_id`` against the ids already stored. It reads only the
``event_id`` column of the stored batches whose recorded id range overlaps
the new batch's range; ids grow with time, so that is a few recent days
rather than the whole table, whatever its age.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from journeyline import schemas
from journeyline.functions import utc_date
from journeyline.session import join_path
from journeyline.sources.records import append_records, read_records

MERGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_date", T.DateType()),
        T.StructField("path", T.StringType()),
        T.StructField("min_id", T.LongType()),
        T.StructField("max_id", T.LongType()),
        T.StructField("merged_at", T.TimestampType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("id_mark", T.LongType()),
    ]
)

# Pending delivery days merged in one Spark pass.
DEFAULT_DAYS_PER_PASS = 31


class EventTable:
    """Pixel events keyed by ``event_id``, stored under ``root``.

    The merge log holds one record per merged batch with the id range of
    the batch's deliveries, so a merge reads only the stored batches whose
    range overlaps its own. The log is read once and then kept in memory.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._records: list | None = None

    def _log_path(self) -> str:
        return join_path(self.root, "_merged")

    def log(self) -> list:
        """Every merge record (a few hundred rows a year), oldest first.

        A day merged twice has two records; the second holds no data, since
        every id it carries was already present. The table is the union of
        all recorded folders, which holds each event id once.
        """
        if self._records is None:
            try:
                rows = read_records(self.spark, self._log_path(), MERGE_LOG_SCHEMA).collect()
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = []
            self._records = sorted(rows, key=lambda r: r["merged_at"])
        return self._records

    def merged_deliveries(self) -> set[tuple]:
        """(date, row count, mark of the ids) of every delivery that was merged."""
        return {(r["batch_date"], r["row_count"], r["id_mark"]) for r in self.log()}

    def _read(self, records: list) -> DataFrame:
        paths = [r["path"] for r in records if r["path"] is not None]
        if not paths:
            return self.spark.createDataFrame([], schemas.PIXEL_EVENTS)
        return self.spark.read.schema(schemas.PIXEL_EVENTS).parquet(*paths)

    def read(self) -> DataFrame:
        """The merged table: one row per distinct event id, columns of the event table."""
        return self._read(self.log())

    def merge_days(self, rows: DataFrame, days: list[tuple[dt.date, int, int, int, int]]) -> None:
        """Merge the deliveries of ``days`` (rows of ``delivery_days``), in date order, and record each day.

        Inserting absent ids day after day puts every new id in the earliest
        day that delivered it; the same result comes from one pass that
        assigns each id to its earliest day (``min_by``, combined map-side)
        and writes the inserts partitioned by day. Stored batches whose
        recorded id range misses the days' range cannot hold any of their
        ids and are not read. The days are recorded only after the data is
        committed, so a failure leaves them unmerged and a rerun redoes them.
        """
        lo = min(d[1] for d in days)
        hi = max(d[2] for d in days)
        overlapping = [
            r for r in self.log() if r["path"] is not None and r["min_id"] <= hi and r["max_id"] >= lo
        ]
        stored = self._read(overlapping).select("event_id").filter(F.col("event_id").between(F.lit(lo), F.lit(hi)))
        fields = [f.name for f in schemas.PIXEL_EVENTS.fields if f.name != "event_id"]
        earliest = rows.groupBy("event_id").agg(
            F.min_by(F.struct(*[F.col(c) for c in fields]), F.col("batch_date")).alias("_row"),
            F.min("batch_date").alias("batch_date"),
        )
        inserts = earliest.join(stored, "event_id", "left_anti").select(
            "event_id", *[F.col(f"_row.{c}").alias(c) for c in fields], "batch_date"
        )
        folder = join_path(self.root, f"g{days[0][0].isoformat()}-{uuid.uuid4().hex[:12]}")
        inserts.write.mode("errorifexists").partitionBy("batch_date").parquet(folder)
        written_schema = T.StructType(list(schemas.PIXEL_EVENTS.fields) + [T.StructField("batch_date", T.DateType())])
        written_days = self.spark.read.schema(written_schema).parquet(folder).select("batch_date").distinct()
        written = {r["batch_date"] for r in written_days.collect()}
        now = dt.datetime.now(dt.timezone.utc)
        records = [
            (day, join_path(folder, f"batch_date={day.isoformat()}") if day in written else None, int(a), int(b), now, int(n), int(mark))
            for day, a, b, n, mark in days
        ]
        known = self.log()
        append_records(self.spark, self._log_path(), records, MERGE_LOG_SCHEMA)
        known.extend(dict(zip(MERGE_LOG_SCHEMA.names, r)) for r in records)


def delivery_days(events: DataFrame) -> DataFrame:
    """Per UTC day of ``received_at``: the event id range, rows and a mark of the ids of that day's deliveries."""
    return events.groupBy(utc_date("received_at").alias("batch_date")).agg(
        F.min("event_id").alias("min_id"),
        F.max("event_id").alias("max_id"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.pmod(F.xxhash64("event_id"), F.lit(1 << 31))).alias("id_mark"),
    )


def merge_by_day(events: DataFrame, root: str, days_per_pass: int = DEFAULT_DAYS_PER_PASS) -> EventTable:
    """Merge ``events`` into the keyed table under ``root``, UTC delivery day by day, in date order.

    A day is skipped only if the same deliveries of it were merged before, so
    a rerun after a failure resumes where it stopped, and a day that has got
    more rows since is merged again. A backlog of pending days is merged up to
    ``days_per_pass`` days per Spark pass; each pass reads its days with a
    ``received_at`` range filter, which Parquet scans push down.
    """
    spark = events.sparkSession
    table = EventTable(spark, root)
    done = table.merged_deliveries()
    days = sorted(
        tuple(r)
        for r in delivery_days(events).filter(F.col("batch_date").isNotNull()).collect()
    )
    pending = [d for d in days if (d[0], *d[3:]) not in done]
    for i in range(0, len(pending), max(1, days_per_pass)):
        group = pending[i : i + max(1, days_per_pass)]
        start = dt.datetime.combine(group[0][0], dt.time(), tzinfo=dt.timezone.utc)
        end = dt.datetime.combine(group[-1][0], dt.time(), tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        wanted = F.lit([d[0] for d in group]).cast("array<date>")
        batch = events.filter((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))
        batch = batch.withColumn("batch_date", utc_date("received_at")).filter(F.array_contains(wanted, F.col("batch_date")))
        table.merge_days(batch, group)
    return table
