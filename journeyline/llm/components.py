"""Connected components of a graph whose links are spread over a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeyline.llm.storage import stored


def contracted(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as ``a``-``b``, one for each node but a component's smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        label = label[label]
        if np.array_equal(label, before):
            break
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _nearest(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of its neighbours and itself."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    larger = both.where("other > node").join(least, "node")
    return larger.select(F.col("other").alias("high"), F.col("least").alias("low"))


def _chained(links: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each node, and the node, to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    to_least = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return to_least.union(least.select("high", F.col("least").alias("low")))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link.

    ``links`` has two columns of numbers. Each round links nodes to smaller
    neighbours of neighbours until every component is a star; paths halve, so
    few rounds do. Sums over all links tell when nothing changes any more.
    """
    high, low = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(high, low).alias("high"), F.least(high, low).alias("low")).where("high > low").distinct()
    links = stored(links, "links")
    state = None
    while True:
        mark = F.xxhash64("high", "low").cast("decimal(38,0)")
        now = links.agg(F.count(F.lit(1)), F.sum(mark)).first()
        if now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct()
            )
        state = now
        links = stored(_chained(_nearest(links).distinct()).distinct(), "links")
