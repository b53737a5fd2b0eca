"""Rows written by the micro-batches of a stream, as plain Parquet partitioned by batch.

A batch writes the new rows of the keys it touched into its own partition, and
the current row of a key is that of its latest batch. A replayed batch
overwrites its partition, so nothing counts twice. From time to time a batch
also carries over all other keys; readers then skip what came long before it,
which keeps reads in proportion to the keys rather than to the batches.

A table can also put a key's rows together instead of taking the latest. A
batch then writes only what it has found itself, without looking up earlier rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from journeyline.session import join_path

BATCH = "batch"
#: Every so many batches, one carries all keys.
CARRY_EVERY = 50


class BatchTable:
    """Rows under ``root`` with one current row for each ``key``; without a key, all rows count.

    ``merged`` has an aggregate for each other column if rows of one key are put
    together. A row can be read twice, once carried over, which must not change
    the result: minima, maxima and sets are suitable, sums and counts are not.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: list[str],
        schema: T.StructType,
        carry_every: int = CARRY_EVERY,
        merged: dict[str, Column] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.key = list(key)
        self.schema = schema
        self.carry_every = carry_every
        self.merged = merged

    def write_batch(self, batch_id: int, rows: DataFrame) -> None:
        """Store what ``batch_id`` brings for the keys that it changed."""
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if self.key and batch_id and batch_id % self.carry_every == 0:
            earlier = self.current(before=batch_id)
            if not self.merged:
                same = lambda c: F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
                changed = rows.select(*self.key).alias("new")
                earlier = earlier.alias("old").join(changed, [same(c) for c in self.key], "left_anti")
            rows = rows.unionByName(earlier)
        rows.write.mode("overwrite").parquet(join_path(self.root, f"{BATCH}={batch_id}"))

    def history(self, before: int | None = None) -> DataFrame:
        """Every stored row with its ``batch``, of all batches or those before ``before``."""
        schema = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        try:
            rows = self.spark.read.schema(schema).parquet(self.root)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)  # no batch yet
        return rows if before is None else rows.filter(F.col(BATCH) < before)

    def current(self, before: int | None = None) -> DataFrame:
        """One row per key: that of its latest batch, or all its rows put together. Only batches before ``before`` count."""
        rows = self.history(before)
        latest = rows.agg(F.max(BATCH)).first()[0] or 0
        # The newest batch that carries all keys may still be being written, so reading starts with the one before it.
        start = (latest // self.carry_every - 1) * self.carry_every
        rows = rows.filter(F.col(BATCH) >= start)
        if self.merged:
            return rows.groupBy(*self.key).agg(*[found.alias(name) for name, found in self.merged.items()])
        values = [f.name for f in self.schema.fields if f.name not in self.key]
        newest = F.max_by(F.struct(*values), BATCH).alias("_row")
        return rows.groupBy(*self.key).agg(newest).select(*self.key, "_row.*")
