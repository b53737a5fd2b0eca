"""Intermediate results that outlive the executors that made them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from journeyline.session import checkpoint_dir, join_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder under the shared checkpoint folder and read them back.

    What follows no longer depends on earlier stages, so a lost executor costs
    only its own tasks. The folders are left for the cluster's clean-up of
    checkpoints, because the returned rows are read from them later.
    """
    path = join_path(checkpoint_dir(rows.sparkSession), f"{name}-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
