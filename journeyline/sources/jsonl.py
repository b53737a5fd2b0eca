"""Loading cleaned JSON-lines events into an event table stored by event date."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from journeyline import schemas
from journeyline.functions import utc_date_of_epoch_ms
from journeyline.session import join_path
from journeyline.sources.csv_exports import read_clean_jsonl

LOADED_EVENTS = T.StructType(
    list(schemas.CLEAN_PIXEL_ROW.fields) + [T.StructField("event_date", T.DateType())]
)


def load_jsonl(spark: SparkSession, clean_path: str, table_path: str) -> DataFrame:
    """Load cleaned JSON lines into the table at ``table_path``, partitioned by event date.

    Nothing is deduplicated or dropped. Loading a file again replaces all its
    rows, also on days that it no longer has, and keeps those of other files.
    Only the days concerned are rewritten. Load into a table from one job at a
    time. Returns the whole table read back.
    """
    rows = read_clean_jsonl(spark, clean_path).withColumn("event_date", utc_date_of_epoch_ms("timestamp_ms"))
    rows = rows.select(*LOADED_EVENTS.names)
    files, emptied = rows.select("file_name").distinct(), []
    try:
        present = spark.read.schema(LOADED_EVENTS).parquet(table_path).select(*LOADED_EVENTS.names)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        replaced = present.join(files, "file_name", "left_semi").select("event_date").distinct()
        days = rows.select("event_date").union(replaced).distinct().withColumnRenamed("event_date", "_day")
        others = present.join(files, "file_name", "left_anti")
        others = others.join(days, F.col("event_date").eqNullSafe(F.col("_day")), "left_semi")
        rows = rows.unionByName(others)
        filled = F.col("_filled").eqNullSafe(F.col("event_date"))
        emptied = replaced.join(rows.select(F.col("event_date").alias("_filled")).distinct(), filled, "left_anti").collect()
    (
        rows.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(table_path)
    )
    for (day,) in emptied:  # overwriting by partition leaves days alone that have no new rows
        name = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        nothing = spark.createDataFrame([], schemas.CLEAN_PIXEL_ROW)
        nothing.write.mode("overwrite").parquet(join_path(table_path, f"event_date={name}"))
    return read_loaded_events(spark, table_path)


def read_loaded_events(spark: SparkSession, table_path: str) -> DataFrame:
    """The loaded event table with its declared columns, in declared order."""
    return spark.read.schema(LOADED_EVENTS).parquet(table_path).select(*LOADED_EVENTS.names)
