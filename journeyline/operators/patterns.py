"""Sequences of traffic sources that recur on the way to a purchase.

Patterns grow one source at a time. For each order only the earliest place
where a pattern can end is kept: whatever follows a later place also follows
this one. A pattern that too few orders hold is not grown further, since no
longer pattern could be held by more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeyline.functions import to_money
from journeyline.sources.scratch import stored


def _next_steps(sessions: DataFrame) -> DataFrame:
    """For every place in a journey and every source that still follows, where that source comes next.

    ``after`` is a session number, or 0 for the start. A source's next place is
    the same for all places since it came last. Columns: order_id, after,
    source (an array of one, so that NULL compares like any other), place.
    """
    of_source = Window.partitionBy("order_id", "session_source").orderBy("session_number")
    last = F.coalesce(F.lag("session_number").over(of_source), F.lit(0))
    return sessions.withColumn("last", last).select(
        "order_id",
        F.explode(F.sequence("last", F.col("session_number") - 1)).alias("after"),
        F.array("session_source").alias("source"),
        F.col("session_number").alias("place"),
    )


def journey_patterns(sessions: DataFrame, least_orders: int = 5, least_percent: int = 1) -> DataFrame:
    """Sequences of two or more sources held by enough orders: pattern, orders, share, revenue.

    An order holds a pattern if its sessions have these sources in this order,
    with any others in between. ``least_percent`` is of all orders with
    sessions, as is ``share``. The number of patterns can double with every
    session that ``least_orders`` journeys have in common, so raise the limits
    where many orders share one busy address.
    """
    sessions = stored(sessions.select("order_id", "session_number", "session_source", "order_total"), "sessions")
    everything = sessions.select("order_id").distinct().count()
    needed = max(least_orders, -(-everything * least_percent // 100))
    steps = _next_steps(sessions)
    held = sessions.groupBy("order_id").agg(
        F.first("order_total").alias("order_total"), F.lit(0).cast("long").alias("after"), F.array().cast("array<string>").alias("pattern")
    )
    found: list[DataFrame] = []
    while True:
        grown = held.join(steps, ["order_id", "after"]).select(
            "order_id", "order_total", F.col("place").alias("after"), F.concat("pattern", "source").alias("pattern")
        )
        grown = stored(grown, "grown-patterns")
        frequent = grown.groupBy("pattern").agg(F.count(F.lit(1)).alias("orders"), F.sum(to_money("order_total")).alias("revenue"))
        frequent = stored(frequent.filter(F.col("orders") >= needed), "patterns")
        if found and frequent.isEmpty():
            break
        if not found:  # rare sources are in no pattern
            steps = stored(steps.join(frequent.select(F.col("pattern").alias("source")), "source", "left_semi"), "steps")
        found.append(frequent)
        held = grown.join(frequent.select("pattern"), "pattern", "left_semi")
    longer = reduce(DataFrame.unionByName, found[1:], found[0].limit(0))
    return longer.select(
        "pattern",
        "orders",
        (F.col("orders") / F.lit(everything)).alias("share"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue"),
    )
