"""Intermediate results and broadcasts of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeyline.sources.scratch import stored

__all__ = ["small_side", "stored"]


def small_side(rows: DataFrame, limit: int = 200_000) -> DataFrame:
    """``rows`` marked for broadcast if there are at most ``limit`` of them, else as they are.

    Give stored rows of a few short columns: they are counted here.
    """
    return F.broadcast(rows) if rows.count() <= limit else rows
