"""Batches of texts by size, since the memory of a Python worker follows the bytes it gets at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Session setting for the most bytes sent to a Python worker at once, and a value that suits long texts.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def keep_batches_small(spark: SparkSession) -> None:
    """Let this session send Python workers at most ``BATCH_BYTES`` at once; a size set as '64m' or the like stays."""
    size = spark.conf.get(BATCH_SETTING).removesuffix("b")
    if size.isdigit() and int(size) > BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def slices(column: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes of text."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), np.int64))
    at = 0
    while at < len(ends):
        limit = size + (ends[at - 1] if at else 0)
        end = max(at + 1, int(np.searchsorted(ends, limit, "right")))
        yield at, end
        at = end
