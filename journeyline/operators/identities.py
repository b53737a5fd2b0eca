"""Visitors behind events: one person can change address, device or tracker session.

Two events belong to one visitor if they share an address, a tracker session or
an order, directly or through other events. An identifier that many visitors
share, such as the address of a shop's own terminal, links nothing.

Every identifier is stood for by the earliest event that has it, by id. So the
graph to be joined up has one node for each identifier instead of each event,
nodes are plain numbers, and the smallest number of a component is the visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeyline.sources.scratch import stored

#: An address with more sessions than this, or a session or order with more addresses, is shared.
SHARED = 100


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node of ``links`` (two columns of numbers).

    Each round hangs all neighbours of a node on the smallest of them, first the
    larger and then the smaller ones. Paths get shorter by half, and no round
    holds more links than the one before. It ends when a round changes nothing.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(), "links")
    before, now = None, "first"
    while now != before:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").where("low > least").select("low", "least")
        links = stored(smaller.union(least).distinct().toDF("high", "low"), "links")
        before, now = now, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return links.toDF("node", "component").union(links.select("low", "low").distinct())


def _shared(rows: DataFrame, kind: str, other: str, limit: int) -> DataFrame:
    pairs = rows.select(kind, other).dropna().distinct()
    many = pairs.groupBy(kind).agg(F.count(F.lit(1)).alias("others")).where(F.col("others") > limit)
    return many.select(F.lit(kind).alias("kind"), F.col(kind).alias("value"))


def visitor_identities(pixel: DataFrame, shared: int = SHARED) -> DataFrame:
    """``visitor_id`` of every event: the smallest ``event_id`` of its visitor, NULL if nothing identifies it.

    NULL and empty identifiers link nothing. Repeated rows change nothing.
    """
    kinds = ["ip", "session_id", "order_id"]
    present = [F.nullif(F.col(k).cast("string"), F.lit("")).alias(k) for k in kinds]
    rows = stored(pixel.select("event_id", *present).distinct(), "identifiers")
    common = _shared(rows, "ip", "session_id", shared).union(_shared(rows, "session_id", "ip", shared)).union(_shared(rows, "order_id", "ip", shared))
    each = F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in kinds]))
    found = rows.select("event_id", each).where("value is not null").join(common, ["kind", "value"], "left_anti")
    firsts = found.groupBy("kind", "value").agg(F.min("event_id").alias("first"))
    found = stored(found.join(firsts, ["kind", "value"]).select("event_id", "first").distinct(), "firsts")
    least = F.min("first").over(Window.partitionBy("event_id"))  # at most one row for each kind of identifier
    joined = components(found.select("first", least.alias("least")).where("first > least"))
    known = found.groupBy("event_id").agg(F.min("first").alias("node")).join(joined, "node", "left")
    known = known.select("event_id", F.coalesce("component", "node").alias("visitor_id"))
    return rows.select("event_id").distinct().join(known, "event_id", "left")
