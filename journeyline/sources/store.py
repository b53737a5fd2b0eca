"""Named result tables with atomic replacement.

Each write of a table goes to a fresh version folder
``<root>/<name>/v=<version>``; only after the data is fully committed does a
one-row record naming that version get added to ``<root>/<name>/_commits``.
Readers take the latest committed version. So a write that fails midway
leaves the previous version readable, and a rerun simply commits a newer
version with the same rows. Folders whose names start with ``_`` are never
read as data by Spark, so the commit log cannot leak into the table.

Old versions are kept; pruning them is left to the operator's retention
policy, since this code only ever removes what it wrote in the same run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from journeyline.session import join_path, store_dir
from journeyline.sources.records import append_records, read_records

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


# Column that keeps the order of rows in tables stored with one.
POSITION = "_position"


def _in_order(stored: DataFrame) -> DataFrame:
    return stored.orderBy(POSITION).drop(POSITION) if POSITION in stored.columns else stored


class MissingTable(LookupError):
    """No committed version of the named table exists."""


def _new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:12]


class TableStore:
    """A folder of named, versioned Parquet tables."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_dir(spark)).rstrip("/")

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        """The store of results derived from the input tables in ``data_dir``.

        Results computed from different input folders live in separate
        namespaces, so they can never be mixed up.
        """
        base = data_dir.rstrip("/").rsplit("/", 1)[-1] or "data"
        digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
        return cls(spark, join_path(store_dir(spark), f"{base}-{digest}"))

    def _commits_path(self, name: str) -> str:
        return join_path(self.root, name, "_commits")

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None, ordered: bool = False) -> DataFrame:
        """Store ``df`` as the new version of ``name`` and return it read back.

        With ``ordered`` the rows keep the order of a sorted ``df`` when read.
        The name is also registered as a temporary view for later queries.
        """
        version = _new_version()
        path = join_path(self.root, name, f"v={version}")
        if ordered:
            df = df.withColumn(POSITION, F.monotonically_increasing_id())
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        rows = stored.count()
        record = (name, version, path, rows, dt.datetime.now(dt.timezone.utc))
        append_records(self.spark, self._commits_path(name), [record], COMMIT_SCHEMA)
        stored = _in_order(stored)
        stored.createOrReplaceTempView(name)
        return stored

    def latest(self, name: str):
        """The newest commit record of ``name`` (a Row), or raise ``MissingTable``."""
        try:
            commits = read_records(self.spark, self._commits_path(name), COMMIT_SCHEMA)
            row = commits.orderBy(F.col("version").desc()).limit(1).first()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                raise MissingTable(name) from exc
            raise
        if row is None:
            raise MissingTable(name)
        return row

    def read(self, name: str) -> DataFrame:
        """The latest committed version of ``name``, registered as a temporary view."""
        row = self.latest(name)
        df = _in_order(self.spark.read.parquet(row["path"]))
        df.createOrReplaceTempView(name)
        return df

    def row_count(self, name: str) -> int:
        """Rows of the latest committed version, from its commit record."""
        return int(self.latest(name)["row_count"])
