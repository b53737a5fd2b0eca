"""Logs of small records that several jobs may append to at once.

Each record is a folder of its own. Writers therefore share no temporary
files, and a reader sees a record either whole or not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from journeyline.session import join_path


def append_records(spark: SparkSession, path: str, rows: list[tuple], schema: T.StructType) -> None:
    """Add ``rows`` to the log under ``path`` in one step."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(join_path(path, uuid.uuid4().hex))


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All records of the log; fails like any read if there is none yet."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
