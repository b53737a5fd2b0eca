"""Row numbers over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeyline.sources.scratch import stored


def numbered(rows: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's number from 1 among the rows with equal ``keys``, in the given order.

    A window partitioned by ``keys`` would sort a whole group in one task. Here
    the rows are sorted into ranges over all tasks, each range is numbered on
    its own, and the rows of a group in earlier ranges are added. The ranges are
    written out first, since sorting again could cut them elsewhere. ``keys``
    are never NULL; without keys all rows form one group.
    """
    ranges = rows.repartitionByRange(*[F.col(k) for k in keys], *order).withColumn("_range", F.spark_partition_id())
    ranges = stored(ranges, "ranges")
    part = ["_range", *keys]
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy(*part).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(*part, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = ranges.withColumn("_number", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    return inside.join(offsets, part).withColumn(name, F.col("_before") + F.col("_number")).drop(
        "_range", "_number", "_before"
    )
