"""Spark session settings and shared storage locations.

Jobs never create a session themselves; they take one. ``build_session`` is a
convenience for scripts and tests that want the settings this library is
tuned for.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Configuration key naming the folder where named result tables are stored.
STORE_DIR_KEY = "journeyline.store.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "journeyline",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's recommended settings.

    ``conf`` entries override the defaults. On a cluster, leave ``master``
    unset so the launcher's value is used.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def store_dir(spark: SparkSession) -> str:
    """Folder holding named result tables.

    ``journeyline.store.dir`` when set, else ``<spark.sql.warehouse.dir>/journeyline``.
    On a cluster both point at shared storage.
    """
    explicit = _conf(spark, STORE_DIR_KEY)
    if explicit:
        return explicit.rstrip("/")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return warehouse.rstrip("/") + "/journeyline"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to a ``_checkpoints`` folder inside the table store, which is
    shared storage as well.
    """
    named = _conf(spark, "spark.checkpoint.dir")
    if named:
        return named.rstrip("/")
    return store_dir(spark) + "/_checkpoints"


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', for local paths and URIs alike."""
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table (``<dir>/<name>.parquet``)."""
    return join_path(data_dir, f"{name}.parquet")
