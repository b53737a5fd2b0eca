"""U-shaped multi-touch attribution over sessions.

The model credits sessions by *matching source names* with the journey's
first and last session sources, not by position: for a session with source
``s`` in an order of ``n`` sessions, the first rule that holds gives the raw
weight

====================================================  ==================
``n = 1``                                             1.0
``s`` equals both the first and the last source       first + last (0.8)
``s`` equals the first source or the last source      0.4
``n > 2``                                             middle / (n - 2)
otherwise                                             0
====================================================  ==================

Equality is plain ``=``, so a NULL source never matches. Raw weights are then
normalised to sum to one per order (NULL when they sum to zero). The
positional model of the write-up is available as ``u_shaped_positional``.

All per-order windows run over sessions, which are few per order (sessions
are separated by more than 30 minutes within a 30-day window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeyline.functions import half_up, ratio, share, to_money
from journeyline.functions.urls import DIRECT
from journeyline.operators.numbering import numbered
from journeyline.sources.scratch import stored

OTHERS = "Others"


def _per_order() -> Window:
    return Window.partitionBy("order_id")


def first_touch(sessions: DataFrame) -> DataFrame:
    """Entry source of each order's earliest session."""
    return sessions.groupBy("order_id").agg(
        F.min_by("session_source", "session_number").alias("first_touch_source")
    )


def last_touch(sessions: DataFrame) -> DataFrame:
    """Entry source of each order's latest session (not the source of its last event)."""
    return sessions.groupBy("order_id").agg(
        F.max_by("session_source", "session_number").alias("last_touch_source")
    )


def u_shaped_weights(
    sessions: DataFrame, first: float = 0.4, middle: float = 0.2, last: float = 0.4
) -> DataFrame:
    """Raw name-matched U-shaped weight of every session.

    Carries order_total and order_month for the credit steps that follow.
    """
    w = _per_order()
    s = sessions.select(
        "order_id",
        "session_number",
        "session_source",
        F.count(F.lit(1)).over(w).alias("session_count"),
        F.min_by("session_source", "session_number").over(w).alias("first_touch_source"),
        F.max_by("session_source", "session_number").over(w).alias("last_touch_source"),
        "order_total",
        "order_month",
    )
    src, n = F.col("session_source"), F.col("session_count")
    is_first = src == F.col("first_touch_source")
    is_last = src == F.col("last_touch_source")
    weight = (
        F.when(n == 1, F.lit(1.0))
        .when(is_first & is_last, F.lit(first + last))
        .when(is_first, F.lit(first))
        .when(is_last, F.lit(last))
        .when(n > 2, F.lit(middle) / (n - 2).cast("double"))
        .otherwise(F.lit(0.0))
    )
    return s.withColumn("attribution_weight", weight.cast("double"))


def u_shaped_positional(
    sessions: DataFrame, first: float = 0.4, middle: float = 0.2, last: float = 0.4
) -> DataFrame:
    """The write-up's positional U-shape: weights by session position, sources ignored."""
    w = _per_order()
    s = sessions.select(
        "order_id",
        "session_number",
        "session_source",
        F.count(F.lit(1)).over(w).alias("session_count"),
    )
    num, n = F.col("session_number"), F.col("session_count")
    weight = (
        F.when(n == 1, F.lit(1.0))
        .when(num == 1, F.lit(first))
        .when(num == n, F.lit(last))
        .otherwise(F.lit(middle) / (n - 2).cast("double"))
    )
    s = s.withColumn("attribution_weight", weight.cast("double"))
    total = F.sum("attribution_weight").over(w)
    return s.withColumn("normalized_weight", F.when(total != 0, F.col("attribution_weight") / total))


def normalize_weights(weights: DataFrame) -> DataFrame:
    """Scale each order's raw weights to sum to one; NULL when they sum to zero."""
    total = F.sum("attribution_weight").over(_per_order())
    return weights.withColumn(
        "normalized_weight", F.when(total != 0, F.col("attribution_weight") / total)
    ).select(
        "order_id",
        "session_number",
        "session_source",
        "attribution_weight",
        "normalized_weight",
        "order_total",
        "order_month",
    )


def credit(credits: DataFrame):
    """Exact revenue credit of one session (weight times order value)."""
    return to_money(F.col("normalized_weight") * F.col("order_total"))


def revenue_by_source(credits: DataFrame) -> DataFrame:
    """Attributed revenue per session source, rounded half-up to 2 dp."""
    return credits.groupBy(F.col("session_source").alias("source")).agg(
        half_up(F.sum(credit(credits))).alias("attributed_revenue")
    )


def _rank_order():
    return [F.col("attributed_revenue").desc_nulls_last(), F.col("source").asc_nulls_last()]


def rank_sources(by_source: DataFrame) -> DataFrame:
    """Unique, gapless revenue rank of every source, highest revenue first."""
    return numbered(by_source.select("source", "attributed_revenue"), [], _rank_order(), "revenue_rank").withColumn(
        "revenue_rank", F.col("revenue_rank").cast("int")
    )


def top_sources_with_tail(
    by_source: DataFrame, top_n: int = 9, tail_label: str = OTHERS
) -> DataFrame:
    """The ``top_n`` sources by rounded revenue, then one ``tail_label`` row for the rest.

    A NULL source in the top keeps its NULL label; a real source named like
    the tail merges with it. The tail row is absent when there are at most
    ``top_n`` sources. The per-source table is stored first, as it is read
    several times. The top is a distributed top-k; the tail is every other
    source, found by a null-safe anti-join against those ``top_n`` rows, and
    summed with map-side partial aggregation. Columns: source_group, ``_rev``
    (an exact decimal).
    """
    ranked = by_source.select("source", F.col("attributed_revenue").cast("decimal(38,2)").alias("_rev"))
    ranked = stored(ranked, "sources")
    top = ranked.orderBy(F.col("_rev").desc_nulls_last(), F.col("source").asc_nulls_last()).limit(top_n)
    rest = ranked.join(top.select(F.col("source").alias("_top")), F.col("source").eqNullSafe(F.col("_top")), "left_anti")
    tail = (
        rest.agg(F.sum("_rev").alias("_rev"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 0)
        .select(F.lit(tail_label).alias("source"), "_rev")
    )
    return top.unionByName(tail).groupBy(F.col("source").alias("source_group")).agg(F.sum("_rev").alias("_rev"))


def _report_order(tail_label: str):
    return [
        (F.col("source_group").eqNullSafe(F.lit(tail_label))).asc(),
        F.col("attributed_revenue").desc_nulls_last(),
        F.col("source_group").asc_nulls_last(),
    ]


def report_order(tail_label: str = OTHERS):
    """Sort keys of a report: the tail last, revenue descending, then label, NULL last."""
    return _report_order(tail_label)


def attribution_report(by_source: DataFrame, top_n: int = 9, tail_label: str = OTHERS) -> DataFrame:
    """Top sources plus a tail row, each with its share of all attributed revenue.

    The share is rounded half-up to 2 dp and need not add up to one. Ordered
    by revenue, highest first, the tail last.
    """
    g = top_sources_with_tail(by_source, top_n, tail_label)
    grand = F.sum("_rev").over(Window.partitionBy())
    return (
        g.select(
            "source_group",
            F.col("_rev").cast("double").alias("attributed_revenue"),
            share("_rev", grand).alias("percentage_total"),
        )
        .orderBy(*_report_order(tail_label))
    )


def attribution_by_store(
    credits: DataFrame, stores: DataFrame, top_n: int = 9, tail_label: str = OTHERS
) -> DataFrame:
    """The attribution report of each store, with shares of the store's revenue.

    ``stores`` (order_id, store) names the store of every order; NULL is a store
    of its own. The top is ranked from each task's own top rows, and the tail is
    what is missing to the store's total, so no task sorts a whole store.
    Ordered by store (NULL last), then as in ``attribution_report``.
    """
    by_source = credits.join(stores, "order_id").groupBy("store", F.col("session_source").alias("source"))
    revenue = by_source.agg(F.round(F.sum(credit(credits)), 2).cast("decimal(38,2)").alias("_rev"))
    revenue = stored(revenue, "store-sources")
    order = [F.col("_rev").desc_nulls_last(), F.col("source").asc_nulls_last()]
    ranked = revenue.withColumn("_rank", F.row_number().over(Window.partitionBy("store").orderBy(*order)))
    top = ranked.filter(F.col("_rank") <= top_n).drop("_rank")
    counted = [F.sum("_rev").alias("_rev"), F.count("_rev").alias("_amounts"), F.count(F.lit(1)).alias("_sources")]
    whole = revenue.groupBy("store").agg(*counted)
    part = top.groupBy("store").agg(*counted).toDF("_store", "_top", "_top_amounts", "_top_sources")
    both = whole.join(part, F.col("store").eqNullSafe(F.col("_store"))).filter(F.col("_sources") > F.col("_top_sources"))
    left = F.when(F.col("_amounts") > F.col("_top_amounts"), F.col("_rev") - F.coalesce("_top", F.lit(0)))
    tail = both.select("store", F.lit(tail_label).alias("source"), left.cast("decimal(38,2)").alias("_rev"))
    groups = top.unionByName(tail).groupBy("store", F.col("source").alias("source_group")).agg(F.sum("_rev").alias("_rev"))
    store_total = F.sum("_rev").over(Window.partitionBy("store"))  # at most top_n + 1 rows for each store
    return groups.select(
        "store",
        "source_group",
        F.col("_rev").cast("double").alias("attributed_revenue"),
        share("_rev", store_total).alias("percentage_total"),
    ).orderBy(F.col("store").asc_nulls_last(), *_report_order(tail_label))


def attribution_report_plain(by_source: DataFrame, top_n: int = 9, tail_label: str = "10+ others") -> DataFrame:
    """The listing's variant: a '10+ others' tail and no share column."""
    g = top_sources_with_tail(by_source, top_n, tail_label)
    return g.select("source_group", F.col("_rev").cast("double").alias("attributed_revenue")).orderBy(
        *_report_order(tail_label)
    )


def attribution_totals(report: DataFrame) -> DataFrame:
    """The report rows, then a total row told apart by ``is_total``."""
    rows = report.withColumn("is_total", F.lit(False))
    total = report.agg(
        F.sum(F.col("attributed_revenue").cast("decimal(38,2)")).cast("double").alias("attributed_revenue"),
        F.sum(F.col("percentage_total").cast("decimal(38,2)")).cast("double").alias("percentage_total"),
    ).select(
        F.lit(None).cast("string").alias("source_group"),
        "attributed_revenue",
        "percentage_total",
        F.lit(True).alias("is_total"),
    )
    return rows.unionByName(total)


def report_value_lookup(report: DataFrame, tail_label: str = OTHERS) -> DataFrame:
    """Report rows indexed by zero-based position in report order."""
    w = Window.orderBy(*_report_order(tail_label))
    return report.select(
        (F.row_number().over(w) - 1).cast("int").alias("row_position"),
        "source_group",
        "attributed_revenue",
        "percentage_total",
    ).orderBy("row_position")


def attribution_reconciliation(orders: DataFrame, credits: DataFrame) -> DataFrame:
    """Total revenue of unique orders against the revenue the model attributes.

    Both amounts are unrounded; each is NULL when nothing is summed.
    """
    total = orders.agg(F.sum(to_money("order_total")).cast("double").alias("amount")).select(
        F.lit("Total Revenue").alias("metric"), "amount"
    )
    attributed = credits.agg(F.sum(credit(credits)).cast("double").alias("amount")).select(
        F.lit("Attributed Revenue").alias("metric"), "amount"
    )
    return total.unionByName(attributed)


def unattributable_revenue(orders: DataFrame, weights: DataFrame) -> DataFrame:
    """Unique orders whose revenue the model cannot credit, by the first reason that holds."""
    per_order = weights.groupBy("order_id").agg(F.sum("attribution_weight").alias("_w"))
    o = orders.join(per_order, "order_id", "left")
    reason = (
        F.when(F.col("ip").isNull(), F.lit("null_ip"))
        .when(F.col("_w").isNull(), F.lit("no_touch"))
        .when(F.col("_w") == 0, F.lit("zero_weights"))
    )
    return (
        o.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(to_money("order_total")).cast("double").alias("revenue"),
        )
    )


def shapley_attribution(sessions: DataFrame) -> DataFrame:
    """Revenue credited to each source by its Shapley value: orders, attributed_revenue.

    A set of sources is worth the revenue of the orders that need no other
    source. The Shapley value is what a source adds to this worth, averaged over
    all orders in which the sources could join the set. An order adds its value
    when the last of its sources joins, and each of them is last equally often.
    So no set has to be looked at: every order is split evenly among its distinct
    sources. NULL is a source of its own, and all revenue is credited.
    """
    pairs = sessions.select("order_id", F.col("session_source").alias("source"), "order_total").distinct()
    part = to_money("order_total") / F.count(F.lit(1)).over(_per_order())
    return pairs.select("source", part.alias("part")).groupBy("source").agg(
        F.count(F.lit(1)).alias("orders"), half_up(F.coalesce(F.sum("part"), F.lit(0))).alias("attributed_revenue")
    )


def utm_spellings(pixel: DataFrame, by_source: DataFrame) -> DataFrame:
    """Every campaign tag as written, with the number of spellings that differ only in case and outer white space.

    Columns: utm_source, tag, spellings, events, attributed_revenue.
    """
    tag = F.lower(F.btrim(F.col("utm_source"), F.lit("\t\n\x0b\x0c\r ")))
    written = pixel.filter(F.col("utm_source").isNotNull()).groupBy("utm_source").agg(F.count(F.lit(1)).alias("events"))
    written = written.withColumn("tag", tag)
    spellings = written.groupBy("tag").agg(F.count(F.lit(1)).alias("spellings"))
    revenue = by_source.select(F.col("source").alias("utm_source"), "attributed_revenue")
    found = written.join(spellings, "tag").join(revenue, "utm_source", "left")
    return found.select("utm_source", "tag", "spellings", "events", "attributed_revenue")


def direct_traffic_causes(sessions: DataFrame, pixel: DataFrame, own_domain: str) -> DataFrame:
    """Why sessions count as direct traffic, and the revenue credited to them.

    The session's first event tells the cause: a tag that says so, no referrer,
    a page of the shop itself, or another site whose address merely contains the
    shop's. ``after_other_source`` counts sessions that follow one of another
    source in the same journey. Columns: cause, sessions, orders,
    after_other_source, attributed_revenue.
    """
    sessions = stored(sessions, "sessions")
    earlier = _per_order().orderBy("session_number").rowsBetween(Window.unboundedPreceding, -1)
    other = F.coalesce(F.col("session_source") != DIRECT, F.lit(True))
    follows = F.coalesce(F.bool_or(other).over(earlier), F.lit(False))
    credits = normalize_weights(u_shaped_weights(sessions)).select("order_id", "session_number", "normalized_weight")
    started = sessions.select(
        "order_id",
        "session_number",
        "ip",
        F.unix_millis("session_start").alias("timestamp_ms"),
        "session_source",
        "order_total",
        follows.alias("follows"),
    )
    started = started.filter(F.col("session_source") == DIRECT).join(credits, ["order_id", "session_number"])
    entries = pixel.join(started.select("ip", "timestamp_ms").distinct(), ["ip", "timestamp_ms"], "left_semi")
    entries = entries.groupBy("ip", "timestamp_ms").agg(F.min_by(F.struct("utm_source", "page_referrer"), "event_id").alias("entry"))
    referrer = F.col("entry.page_referrer")
    host = F.regexp_extract(referrer, "^https?://([^/:?#]*)", 1)
    cause = (
        F.when(F.col("entry.utm_source").isNotNull(), "tagged direct")
        .when(referrer.isNull() | (referrer == ""), "no referrer")
        .when((host == own_domain) | host.endswith(f".{own_domain}"), "own site")
        .otherwise("other site")
    )
    found = started.join(entries, ["ip", "timestamp_ms"])
    return found.groupBy(cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("order_id").alias("orders"),
        F.count_if("follows").alias("after_other_source"),
        F.sum(credit(found)).cast("double").alias("attributed_revenue"),
    )


def direct_traffic_share(by_source: DataFrame, direct: str = "direct") -> DataFrame:
    """Direct revenue as a share of all attributed revenue and against the largest other source."""
    rev = F.col("attributed_revenue").cast("decimal(38,2)")
    is_direct = F.col("source").eqNullSafe(F.lit(direct))
    agg = by_source.agg(
        F.sum(F.when(is_direct, rev)).alias("_direct"),
        F.sum(rev).alias("_total"),
        F.max(F.when(~is_direct, rev)).alias("_top_other"),
    )
    return agg.select(
        F.col("_direct").cast("double").alias("direct_revenue"),
        F.col("_total").cast("double").alias("total_revenue"),
        ratio("_direct", "_total").alias("share"),
        F.col("_top_other").cast("double").alias("top_other_revenue"),
        ratio("_direct", "_top_other").alias("lead_ratio"),
    )


def revenue_by_channel(by_source: DataFrame, channels: DataFrame) -> DataFrame:
    """Attributed revenue rolled up from sources to channels through a lookup.

    Matching is exact and case-sensitive; unmatched sources and the NULL
    source fall in the NULL channel. The lookup is joined by key, letting
    Spark broadcast it when its measured size is small.
    """
    lookup = channels.select("source", "channel")
    joined = by_source.join(lookup, "source", "left")
    return (
        joined.groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("sources"),
            F.round(F.sum(F.col("attributed_revenue").cast("decimal(38,2)")), 2).cast("double").alias(
                "attributed_revenue"
            ),
        )
        .orderBy(F.col("attributed_revenue").desc_nulls_last(), F.col("channel").asc_nulls_last())
    )


def attribution_by_month(credits: DataFrame) -> DataFrame:
    """Attributed revenue and orders per order month and session source."""
    return (
        credits.groupBy("order_month", F.col("session_source").alias("source"))
        .agg(
            half_up(F.sum(credit(credits))).alias("attributed_revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
        .orderBy(
            F.col("order_month").asc_nulls_first(),
            F.col("attributed_revenue").desc_nulls_last(),
            F.col("source").asc_nulls_last(),
        )
    )


def attribution_model_comparison(sessions: DataFrame, by_source: DataFrame) -> DataFrame:
    """Per session source: revenue under first-touch, last-touch and the U-shaped model."""
    per_order = sessions.groupBy("order_id", "order_total").agg(
        F.min_by("session_source", "session_number").alias("_first"),
        F.max_by("session_source", "session_number").alias("_last"),
    )
    money = to_money("order_total")
    first_rev = per_order.groupBy(F.col("_first").alias("source")).agg(F.sum(money).alias("_f"))
    last_rev = per_order.groupBy(F.col("_last").alias("source")).agg(F.sum(money).alias("_l"))
    sources = sessions.select(F.col("session_source").alias("source")).distinct()

    def null_safe(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, left["source"].eqNullSafe(right["source"]), "left").drop(right["source"])

    out = null_safe(null_safe(null_safe(sources, first_rev), last_rev), by_source)
    return out.select(
        "source",
        F.coalesce(F.round("_f", 2), F.lit(0)).cast("double").alias("first_touch_revenue"),
        F.coalesce(F.round("_l", 2), F.lit(0)).cast("double").alias("last_touch_revenue"),
        F.col("attributed_revenue").alias("u_shaped_revenue"),
    )
