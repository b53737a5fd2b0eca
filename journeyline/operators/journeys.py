"""Pre-purchase journeys: lookback touches, sessions and their summaries.

An order's journey is every event on the order's IP in the closed window
``[order time - lookback, order time]``; the conversion event itself is a
touch, and one event can touch several orders. Sessions are cut per order,
after the lookback: a touch starts a session when it is the order's first, or
when it comes more than 1,800 whole seconds after the previous touch.

How this is laid out for large, skewed data:

1. Events are limited to addresses with orders, then combined map-side into
   one row per (IP, millisecond).
2. Time is cut into slices as wide as the longest gap inside a session, so the
   events of an IP in one slice always share a session. One small row per
   (IP, slice) is enough to number the IP's sessions, and no group is larger
   than half an hour of one address.
3. An order's window covers a run of its IP's sessions. Where the window starts
   and ends among the events is found by placing both moments between them,
   which also tells how much of the first and last session is inside.
4. Orders are joined to sessions by (IP, session), one row for each row of the
   result. Orders and events are paired only where the pairs are the result.
   That join is by (IP, day), so a busy address is spread over its days and
   adaptive execution can split what is still too large.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeyline.functions import epoch_ms_to_timestamp, half_up, to_money, traffic_source
from journeyline.operators.orders import unique_orders

LOOKBACK_DAYS = 30
MS_PER_DAY = 86_400_000
# A gap of 1,801,000 ms is the first to exceed 1,800 whole seconds. Slices have
# the same width, so two events of one slice are never that far apart.
NEW_SESSION_GAP_MS = 1_801_000
# What a moment in the event log is, in the order that equal times are read.
WINDOW_START, EVENT, WINDOW_END = 0, 1, 2


def touch_events(pixel: DataFrame, own_domain: str) -> DataFrame:
    """Events that can touch an order, with their traffic source.

    Rows with a NULL IP or time can never match an order and are dropped.
    Columns: ip, ts_ms, event_id, session_id, source.
    """
    return pixel.filter(F.col("ip").isNotNull() & F.col("timestamp_ms").isNotNull()).select(
        "ip",
        F.col("timestamp_ms").alias("ts_ms"),
        "event_id",
        "session_id",
        traffic_source("utm_source", "page_referrer", own_domain).alias("source"),
    )


def journey_orders(orders: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Orders that can have touches (IP and order time present), with their window ``from_ms`` to ``order_ms``."""
    timed = orders.filter(F.col("ip").isNotNull() & F.col("order_timestamp").isNotNull())
    order_ms = F.unix_millis("order_timestamp")
    return timed.withColumns({"order_ms": order_ms, "from_ms": order_ms - F.lit(lookback_days * MS_PER_DAY)})


def _slice() -> Column:
    return F.floor(F.col("ts_ms") / F.lit(NEW_SESSION_GAP_MS))


def _moments(orders: DataFrame, events: DataFrame) -> DataFrame:
    """The (IP, millisecond) instants with events, and both ends of every order's window.

    ``entry`` is an instant's time and the source of its first event, ``events``
    its number of events. Both are NULL at a window's end, which has ``order``.
    """
    instants = events.withColumn("slice", _slice()).groupBy("ip", "slice", "ts_ms").agg(
        F.count(F.lit(1)).alias("events"), F.min_by("source", "event_id").alias("source")
    )
    ends = orders.select(
        "ip",
        F.struct("*").alias("order"),
        F.inline(
            F.array(
                F.struct(F.col("from_ms").alias("ts_ms"), F.lit(WINDOW_START).alias("kind")),
                F.struct(F.col("order_ms").alias("ts_ms"), F.lit(WINDOW_END).alias("kind")),
            )
        ),
    )
    return instants.select(
        "ip", "slice", "ts_ms", "events", F.struct("ts_ms", "source").alias("entry"), F.lit(EVENT).alias("kind")
    ).unionByName(ends.withColumn("slice", _slice()), allowMissingColumns=True)


def _slices(moments: DataFrame) -> DataFrame:
    """One row per (IP, slice) with its place in the IP's sessions.

    ``ip_session`` counts the IP's session starts so far, ``before`` its events
    in earlier slices and ``last_before`` the time of the latest of these;
    ``next`` is the entry of the next slice with events and whether it opens a
    session.
    """
    slices = moments.groupBy("ip", "slice").agg(
        F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.min("entry").alias("entry"),
        F.max("entry.ts_ms").alias("last_ms"),
    )
    by_ip = Window.partitionBy("ip").orderBy("slice")
    earlier = by_ip.rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumns(
        {"before": F.coalesce(F.sum("events").over(earlier), F.lit(0)), "last_before": F.max("last_ms").over(earlier)}
    )
    far = F.col("last_before").isNull() | (F.col("entry.ts_ms") - F.col("last_before") >= F.lit(NEW_SESSION_GAP_MS))
    slices = slices.withColumn("opens", F.when(F.col("entry").isNotNull() & far, 1).otherwise(0))
    slices = slices.withColumn("_found", F.when(F.col("entry").isNotNull(), F.struct("entry", "opens")))
    return slices.withColumns(
        {
            "ip_session": F.sum("opens").over(by_ip.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "next": F.expr("lead(_found) ignore nulls over (partition by ip order by slice)"),
        }
    ).drop("_found", "opens")


def _windows(moments: DataFrame, slices: DataFrame) -> DataFrame:
    """Each order with the run of its IP's sessions that its window covers.

    Adds ``first_session`` and ``last_session`` (numbers as in ``ip_session``),
    ``entry`` (the first touch) and the IP's events before the window and up to
    its end (``skipped``, ``reached``).
    """
    in_slice = Window.partitionBy("ip", "slice").orderBy("ts_ms", "kind")
    placed = moments.withColumns(
        {
            "passed": F.coalesce(F.sum("events").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)),
            "following": F.expr("lead(entry) ignore nulls over (partition by ip, slice order by ts_ms, kind)"),
        }
    ).filter(F.col("kind") != EVENT)
    # Every moment has its slice. A left join adds no filters to one of two equal scans, so both stay one.
    at = placed.select("ip", "slice", "order", "kind", "passed", "following").join(
        slices.select("ip", "slice", "before", "ip_session", "next"), ["ip", "slice"], "left"
    )
    here = F.col("following").isNotNull()
    start = F.struct(
        F.coalesce("following", "next.entry").alias("entry"),
        F.when(here, F.col("ip_session")).otherwise(F.col("ip_session") + F.col("next.opens")).alias("session"),
        (F.col("before") + F.col("passed")).alias("events"),
    )
    end = F.struct(F.col("ip_session").alias("session"), (F.col("before") + F.col("passed")).alias("events"))
    return (
        at.groupBy("order.order_id")
        .agg(
            F.first("order").alias("order"),
            F.first(F.when(F.col("kind") == WINDOW_START, start), ignorenulls=True).alias("start"),
            F.first(F.when(F.col("kind") == WINDOW_END, end), ignorenulls=True).alias("end"),
        )
        .select(
            "order.*",
            F.col("start.entry").alias("entry"),
            F.col("start.session").alias("first_session"),
            F.col("end.session").alias("last_session"),
            F.col("start.events").alias("skipped"),
            F.col("end.events").alias("reached"),
        )
    )


def _order_sessions(windows: DataFrame, slices: DataFrame) -> DataFrame:
    """One row per session of each order: entry source, start, end and interactions.

    The entry source is that of the session's earliest touch (ties by
    event_id), kept even when NULL. A session that the window cuts starts or
    ends with the window's first or last touch.
    """
    of_ip = slices.filter(F.col("events") > 0).groupBy("ip", "ip_session").agg(
        F.min("entry").alias("ip_entry"),
        F.max("last_ms").alias("last_ms"),
        F.min("before").alias("from_event"),
        F.max(F.col("before") + F.col("events")).alias("to_event"),
    )
    covered = windows.withColumn("ip_session", F.explode(F.sequence("first_session", "last_session")))
    s = covered.join(of_ip, ["ip", "ip_session"]).withColumn(
        "entry", F.when(F.col("ip_session") == F.col("first_session"), F.col("entry")).otherwise(F.col("ip_entry"))
    )
    interactions = F.least("reached", "to_event") - F.greatest("skipped", "from_event")
    return s.select(
        "order_id",
        "ip",
        (F.col("ip_session") - F.col("first_session") + 1).cast("long").alias("session_number"),
        F.col("entry.source").alias("session_source"),
        epoch_ms_to_timestamp("entry.ts_ms").alias("session_start"),
        epoch_ms_to_timestamp(F.least("last_ms", "order_ms")).alias("session_end"),
        interactions.cast("long").alias("interactions_in_session"),
        "order_total",
        "order_month",
    )


def lookback_join(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Pair each order with every event of its IP in its window.

    ``orders`` comes from ``journey_orders``; ``events`` has ``ip`` and ``ts_ms``.
    """
    day = lambda ms: F.floor(F.col(ms) / F.lit(MS_PER_DAY))
    o = orders.withColumn("_day", F.explode(F.sequence(day("from_ms"), day("order_ms"))))
    pairs = o.join(events.withColumn("_day", day("ts_ms")), ["ip", "_day"])
    return pairs.filter(F.col("ts_ms").between(F.col("from_ms"), F.col("order_ms"))).drop("_day")


class Journeys:
    """The journeys of unique orders; each frame is planned when it is first asked for.

    ``pixel`` must hold every event of each order's IP within the order's
    lookback, the order's own event included; other events are ignored.
    """

    def __init__(self, orders: DataFrame, pixel: DataFrame, own_domain: str, lookback_days: int = LOOKBACK_DAYS):
        #: All unique orders, those without an IP included.
        self.orders = orders
        fields = ["order_id", "ip", "order_timestamp", "order_total", "order_month"]
        self._orders = journey_orders(orders.select(*fields), lookback_days)
        self._events = touch_events(pixel, own_domain).join(self._orders.select("ip").distinct(), "ip", "left_semi")

    @cached_property
    def _moments(self) -> DataFrame:
        return _moments(self._orders, self._events)

    @cached_property
    def _slices(self) -> DataFrame:
        return _slices(self._moments)

    @cached_property
    def _windows(self) -> DataFrame:
        return _windows(self._moments, self._slices)

    @cached_property
    def sessions(self) -> DataFrame:
        """One row per (order, session) with ``session_number``."""
        return _order_sessions(self._windows, self._slices)

    @cached_property
    def touches(self) -> DataFrame:
        """One row per (order, touching event row), repeated rows included."""
        return lookback_join(self._orders, self._events)

    @cached_property
    def session_touches(self) -> DataFrame:
        """The touches with their ``session_number`` and the IP's event before them (``previous_ms``)."""
        in_slice = Window.partitionBy("ip", "slice").orderBy("ts_ms", "event_id")
        events = self._events.withColumn("slice", _slice()).withColumn("_lag", F.lag("ts_ms").over(in_slice))
        events = events.join(self._slices.select("ip", "slice", "ip_session", "last_before"), ["ip", "slice"])
        events = events.withColumn("previous_ms", F.coalesce("_lag", "last_before")).drop("_lag", "last_before", "slice")
        number = F.col("ip_session") - F.col("first_session") + 1
        return lookback_join(self._windows, events).withColumn("session_number", number.cast("long"))


def build_journeys(
    pixel: DataFrame, own_domain: str, since: str = "2023-01-01", lookback_days: int = LOOKBACK_DAYS
) -> Journeys:
    """The journeys of all unique orders in the pixel events."""
    return Journeys(unique_orders(pixel, since), pixel, own_domain, lookback_days)


def pre_purchase_events(touches: DataFrame) -> DataFrame:
    """One row per (order, touching pixel row), repeated copies included."""
    return touches.select(
        "order_id",
        "order_timestamp",
        "order_total",
        "order_month",
        "ip",
        "event_id",
        epoch_ms_to_timestamp("ts_ms").alias("event_ts"),
        "session_id",
        "source",
    )


def sessionize(touches: DataFrame) -> DataFrame:
    """Every touch with its session number within its order, copies included."""
    return touches.select(
        "order_id", "ip", "event_id", epoch_ms_to_timestamp("ts_ms").alias("event_ts"), "source", "session_number"
    )


def session_boundaries(touches: DataFrame) -> DataFrame:
    """Every touch with the previous touch's time and a new-session flag.

    The order's first touch has no predecessor. A later copy of a repeated
    row follows its twin at the same time, so its gap is 0.
    """
    t = touches.withColumn("_prev", F.when(F.col("previous_ms") >= F.col("from_ms"), F.col("previous_ms")))
    is_new = F.when(
        F.col("_prev").isNull() | (F.col("ts_ms") - F.col("_prev") >= F.lit(NEW_SESSION_GAP_MS)), F.lit(1)
    ).otherwise(F.lit(0))
    return t.select(
        "order_id",
        "ip",
        "event_id",
        epoch_ms_to_timestamp("ts_ms").alias("event_ts"),
        "source",
        epoch_ms_to_timestamp("_prev").alias("prev_ts"),
        is_new.cast("int").alias("is_new_session"),
    )


def session_summary(sessions: DataFrame) -> DataFrame:
    """Sessions in the published column order."""
    return sessions.select(
        "order_id",
        "ip",
        F.col("session_number").cast("long").alias("session_number"),
        "session_source",
        "session_start",
        "session_end",
        "interactions_in_session",
        "order_total",
        "order_month",
    )


def session_counts(sessions: DataFrame) -> DataFrame:
    """Number of sessions of each order that has touches."""
    return sessions.groupBy("order_id").agg(F.count(F.lit(1)).alias("session_count"))


def _bucket_label(count: Column, cap: int) -> Column:
    return F.when(count >= F.lit(cap), F.lit(f"{cap}+")).otherwise(count.cast("string"))


def session_distribution(counts: DataFrame, cap: int = 5, scale: float = 1.0) -> DataFrame:
    """Orders per session-count bucket ('1' to 'cap-1', then 'cap+') with each bucket's share.

    The share is ``scale * orders / all orders`` rounded half-up to 2 dp; empty
    buckets are absent; rows come in numeric order.
    """
    grouped = counts.groupBy(
        _bucket_label(F.col("session_count"), cap).alias("session_count_group"),
        F.least(F.col("session_count"), F.lit(cap)).alias("_order"),
    ).agg(F.count(F.lit(1)).alias("order_count"))
    everything = Window.partitionBy()
    share = F.lit(scale) * F.col("order_count") / F.sum("order_count").over(everything)
    return (
        grouped.withColumn("percentage", F.round(share.cast("decimal(38,12)"), 2).cast("double"))
        .orderBy("_order")
        .select("session_count_group", "order_count", "percentage")
    )


def session_labels(distribution: DataFrame) -> DataFrame:
    """The distribution as name/value pairs, names suffixed ' session(s)'."""
    return distribution.select(
        F.concat(F.col("session_count_group"), F.lit(" session(s)")).alias("name"),
        F.col("order_count").alias("value"),
    )


def multi_session_share(counts: DataFrame) -> DataFrame:
    """Share of purchasing journeys with two or more sessions."""
    agg = counts.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("session_count") >= 2).alias("multi_session_orders"),
    )
    return agg.select(
        "orders",
        "multi_session_orders",
        F.when(F.col("orders") > 0, F.col("multi_session_orders") / F.col("orders")).alias("share"),
    )


def journey_paths(sessions: DataFrame, sep: str = " > ") -> DataFrame:
    """Each order's session entry sources in session order, joined by ``sep``.

    NULL sources are skipped in the path but counted in ``session_count``; an
    all-NULL path is NULL. Repeats are kept.
    """
    path = F.expr(f"listagg(session_source, '{sep}') within group (order by session_number)")
    return sessions.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        path.alias("source_path"),
    )


def session_id_audit(touches: DataFrame) -> DataFrame:
    """How many derived sessions carry two or more distinct tracker session ids."""
    several = F.coalesce(F.min("session_id") != F.max("session_id"), F.lit(False))
    per_session = touches.groupBy("order_id", "session_number").agg(several.alias("_fragmented"))
    agg = per_session.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("_fragmented").alias("fragmented_sessions"),
    )
    return agg.select(
        "sessions",
        "fragmented_sessions",
        F.when(F.col("sessions") > 0, F.col("fragmented_sessions") / F.col("sessions")).alias("share"),
    )


def lookback_coverage(orders: DataFrame, pixel: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Flag orders whose lookback starts before the event log does.

    The log start is a global aggregate evaluated once as a scalar subquery.
    """
    log_start = epoch_ms_to_timestamp(pixel.agg(F.min("timestamp_ms")).scalar())
    # In microseconds: a calendar day can have 23 or 25 hours in the session's time zone.
    lookback_start = F.timestamp_micros(F.unix_micros("order_timestamp") - F.lit(lookback_days * 86_400_000_000))
    return orders.select(
        "order_id",
        "order_timestamp",
        lookback_start.alias("lookback_start"),
        log_start.alias("log_start"),
    ).withColumn("has_full_lookback", F.col("lookback_start") >= F.col("log_start"))


def time_to_purchase(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Time from an order's first touch to the purchase, with its session count."""
    per_order = sessions.groupBy("order_id").agg(
        F.min("session_start").alias("first_touch_ts"),
        F.count(F.lit(1)).alias("session_count"),
    )
    joined = per_order.join(orders.select("order_id", "order_timestamp"), "order_id")
    return joined.select(
        "order_id",
        "first_touch_ts",
        "order_timestamp",
        F.floor(
            (F.unix_millis("order_timestamp") - F.unix_millis("first_touch_ts")) / F.lit(1000)
        ).cast("long").alias("seconds_to_purchase"),
        "session_count",
    )


def top_journey_paths(paths: DataFrame, orders: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` most frequent source paths with their orders, revenue and mean sessions."""
    joined = paths.join(orders.select("order_id", "order_total"), "order_id", "left")
    grouped = joined.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(to_money("order_total")).alias("_rev"),
        F.avg("session_count").alias("avg_sessions"),
    )
    top = grouped.orderBy(F.col("orders").desc(), F.col("source_path").asc_nulls_last()).limit(top_n)
    rank = Window.orderBy(F.col("orders").desc(), F.col("source_path").asc_nulls_last())
    return top.select(
        F.row_number().over(rank).cast("int").alias("path_rank"),
        "source_path",
        "orders",
        F.round(F.col("_rev"), 2).cast("double").alias("revenue"),
        F.col("avg_sessions").cast("double").alias("avg_sessions"),
    ).orderBy("path_rank")


def sessions_by_source(sessions: DataFrame) -> DataFrame:
    """Sessions, orders reached and interactions per entry source."""
    return sessions.groupBy("session_source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("interactions_in_session").cast("long").alias("interactions"),
    )


def session_source_transitions(sessions: DataFrame) -> DataFrame:
    """Which entry source follows which within an order's journey, with the orders and revenue behind it.

    A source may follow itself, and NULL is a source of its own. An order counts
    once for each of its different transitions, with its full value.
    """
    in_order = Window.partitionBy("order_id").orderBy("session_number")
    steps = sessions.select(
        "order_id",
        "order_total",
        F.col("session_source").alias("from_source"),
        F.lead("session_source").over(in_order).alias("to_source"),
        F.lead("session_number").over(in_order).alias("_next"),
    ).filter(F.col("_next").isNotNull())
    once = steps.select("order_id", "order_total", "from_source", "to_source").distinct()
    return once.groupBy("from_source", "to_source").agg(
        F.count(F.lit(1)).alias("orders"), half_up(F.sum(to_money("order_total"))).alias("revenue")
    )


def shared_ip_audit(pixel: DataFrame, orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Addresses with orders: their orders, events and lookback touches."""
    per_ip_orders = orders.filter(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("orders"))
    per_ip_events = pixel.filter(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("events"))
    per_ip_touches = sessions.groupBy("ip").agg(F.sum("interactions_in_session").alias("touches"))
    return (
        per_ip_orders.join(per_ip_events, "ip", "left")
        .join(per_ip_touches, "ip", "left")
        .select(
            "ip",
            "orders",
            F.coalesce("events", F.lit(0)).cast("long").alias("events"),
            F.coalesce("touches", F.lit(0)).cast("long").alias("touches"),
        )
    )
