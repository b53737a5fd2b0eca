"""Adding the history in raw exports to the tracker's own event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeyline import schemas
from journeyline.functions import utc_date_of_epoch_ms


def with_exported_events(events: DataFrame, exported: DataFrame) -> DataFrame:
    """One row for each event found in ``events`` or ``exported``, with its ``event_date``.

    ``events`` has the columns of the event table, ``exported`` those of cleaned
    export lines. An event of the table keeps its values. One that only exports
    have takes those of its first line, by file name and line number; columns
    that exports lack are NULL. Neither the order of files nor adding the same
    exports again changes the result.

    Rows of ``events`` with one id are copies of each other. Whole rows are
    shuffled once, into ranges of days and ids. Copies meet there, and a table
    partitioned by ``event_date`` can be written from them as they are.
    """
    columns = schemas.PIXEL_EVENTS.names
    lines = exported.select("file_name", "line_no", *[c for c in columns if c in exported.columns])
    missing = lines.join(events.select("event_id"), "event_id", "left_anti")
    line = F.struct(*[c for c in lines.columns if c not in ("file_name", "line_no")])
    first = missing.groupBy("event_id").agg(F.min_by(line, F.struct("file_name", "line_no")).alias("event")).select("event.*")
    rows = events.select(*columns).unionByName(first, allowMissingColumns=True)
    rows = rows.withColumn("event_date", utc_date_of_epoch_ms("timestamp_ms"))
    return rows.repartitionByRange("event_date", "event_id").dropDuplicates(["event_date", "event_id"])
