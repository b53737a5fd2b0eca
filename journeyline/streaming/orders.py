"""Order tables kept current while conversion events stream in.

Both jobs reuse the batch operators on the stream: choosing an order's row is
the same ``min_by`` aggregate, which Structured Streaming keeps in its state
store, partitioned by ``order_id``. In update mode every micro-batch emits the
current row of each order it touched; a late row with an earlier time simply
wins the ``min_by`` and replaces the earlier choice. No watermark bounds the
state, because a duplicate may arrive however late: the state holds one row
per order, and on a cluster the RocksDB state store provider keeps it off
the JVM heap (``spark.sql.streaming.stateStore.providerClass``).

- ``start_unique_orders`` writes the emitted rows to a ``BatchTable``
  keyed by ``order_id``; read it with ``unique_orders_table``.
- ``start_monthly_orders`` also keeps the monthly report current. For the
  orders a batch touched it looks up their previous rows, and applies
  "+ new row, - old row" to the counts and exact decimal sums of each
  (store, month), so an order whose first row moves to another month leaves
  the old month. Only touched orders and touched months are read or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from journeyline.functions import half_up, month_label_long, to_money
from journeyline.operators import orders as od
from journeyline.session import join_path
from journeyline.streaming.batches import BatchTable

UNIQUE_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_timestamp", T.TimestampType()),
        T.StructField("order_datetime", T.TimestampType()),
        T.StructField("order_total", T.DoubleType()),
        T.StructField("order_month", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_id", T.LongType()),
    ]
)

FIRST_ROW_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("store", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("order_total", T.DoubleType()),
    ]
)

MONTHLY_STATE_SCHEMA = T.StructType(
    [
        T.StructField("store", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("totals_count", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 10)),
    ]
)


def start_updates(rows: DataFrame, on_batch, checkpoint_path: str, processing_time: str | None) -> StreamingQuery:
    """Hand the changed rows of every micro-batch to ``on_batch``; without ``processing_time``, stop when all is read."""
    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(on_batch)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def unique_orders_batches(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, join_path(root, "orders"), ["order_id"], UNIQUE_ORDER_SCHEMA)


def start_unique_orders(
    events: DataFrame,
    root: str,
    checkpoint_path: str,
    since: str = od.DEFAULT_SINCE,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the journey order list (``unique_orders``) current under ``root``."""
    table = unique_orders_batches(events.sparkSession, root)
    on_batch = lambda changed, batch_id: table.write_batch(batch_id, changed)
    return start_updates(od.unique_orders(events, since), on_batch, checkpoint_path, processing_time)


def unique_orders_table(spark: SparkSession, root: str) -> DataFrame:
    """The current order list: one row per order, columns as ``unique_orders``."""
    current = unique_orders_batches(spark, root).current()
    return current.select(*[f.name for f in UNIQUE_ORDER_SCHEMA.fields])


def first_rows_batches(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, join_path(root, "first_rows"), ["order_id"], FIRST_ROW_SCHEMA)


def monthly_batches(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, join_path(root, "monthly"), ["store", "month"], MONTHLY_STATE_SCHEMA)


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    s = F.lit(sign)
    return rows.select(
        "store",
        "month",
        s.cast("long").alias("order_count"),
        F.when(F.col("order_total").isNotNull(), s).otherwise(F.lit(0)).cast("long").alias("totals_count"),
        F.coalesce(to_money("order_total"), F.lit(0).cast("decimal(38,10)")) * s,
    ).toDF("store", "month", "order_count", "totals_count", "revenue")


def apply_order_changes(spark: SparkSession, root: str, batch_id: int, changed: DataFrame) -> None:
    """Record the new first rows of ``changed`` orders and move their monthly contributions."""
    orders = first_rows_batches(spark, root)
    monthly = monthly_batches(spark, root)
    new = changed.select(
        "order_id", "store", F.trunc("order_date", "month").alias("month"), "order_total"
    ).persist()
    try:
        old = orders.current(before=batch_id).join(new.select("order_id"), "order_id", "left_semi")
        delta = (
            _contributions(new, 1)
            .unionByName(_contributions(old, -1))
            .groupBy("store", "month")
            .agg(F.sum("order_count").alias("d_orders"), F.sum("totals_count").alias("d_totals"), F.sum("revenue").alias("d_rev"))
        )
        keys = [F.col("d.store").eqNullSafe(F.col("m.store")), F.col("d.month").eqNullSafe(F.col("m.month"))]
        before = monthly.current(before=batch_id)
        updated = delta.alias("d").join(before.alias("m"), keys, "left").select(
            F.col("d.store").alias("store"),
            F.col("d.month").alias("month"),
            (F.coalesce(F.col("m.order_count"), F.lit(0)) + F.col("d.d_orders")).alias("order_count"),
            (F.coalesce(F.col("m.totals_count"), F.lit(0)) + F.col("d.d_totals")).alias("totals_count"),
            (F.coalesce(F.col("m.revenue"), F.lit(0)) + F.col("d.d_rev")).cast("decimal(38,10)").alias("revenue"),
        )
        orders.write_batch(batch_id, new)
        monthly.write_batch(batch_id, updated)
    finally:
        new.unpersist()


def start_monthly_orders(
    events: DataFrame,
    root: str,
    checkpoint_path: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the monthly orders report current under ``root``."""
    on_batch = lambda changed, batch_id: apply_order_changes(events.sparkSession, root, batch_id, changed)
    return start_updates(od.first_order_rows(events), on_batch, checkpoint_path, processing_time)


def monthly_orders_table(spark: SparkSession, root: str) -> DataFrame:
    """The current monthly report, as ``monthly_orders_report`` lays it out."""
    state = monthly_batches(spark, root).current().filter(F.col("order_count") > 0)
    revenue = F.when(F.col("totals_count") > 0, F.col("revenue"))
    return state.orderBy(F.col("store").asc_nulls_first(), F.col("month").asc_nulls_first()).select(
        "store",
        month_label_long(F.col("month")).alias("order_month"),
        "order_count",
        half_up(revenue).alias("total_revenue"),
        half_up(revenue / F.col("order_count")).alias("avg_order_value"),
    )
