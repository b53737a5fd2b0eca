"""Event-log views and audits: store spellings, referrers, sources, coverage, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeyline.functions import (
    epoch_ms_to_timestamp,
    is_conversion,
    month_key,
    normalize_store,
    referrer_domain,
    traffic_source,
    utc_date_of_epoch_ms,
)
from journeyline.sources.scratch import stored

LATE_AFTER_MS = 3_600_000


def store_names(pixel: DataFrame) -> DataFrame:
    """Every distinct raw shop URL (NULL included) with its store name."""
    return pixel.select("shop_url").distinct().select("shop_url", normalize_store("shop_url").alias("store"))


def referrer_domains(pixel: DataFrame) -> DataFrame:
    """Every distinct non-NULL referrer with its two-label domain."""
    return (
        pixel.select("page_referrer")
        .filter(F.col("page_referrer").isNotNull())
        .distinct()
        .select("page_referrer", referrer_domain("page_referrer").alias("domain"))
    )


def traffic_sources(pixel: DataFrame, own_domain: str) -> DataFrame:
    """Every event row with its traffic source."""
    return pixel.select(
        "event_id",
        "utm_source",
        "page_referrer",
        traffic_source("utm_source", "page_referrer", own_domain).alias("source"),
    )


def event_log_span(pixel: DataFrame) -> DataFrame:
    """Per store: first and last event time, events and exact distinct IPs."""
    return pixel.groupBy(normalize_store("shop_url").alias("store")).agg(
        epoch_ms_to_timestamp(F.min("timestamp_ms")).alias("first_event"),
        epoch_ms_to_timestamp(F.max("timestamp_ms")).alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("ip").alias("distinct_ips"),
    )


def store_url_variants(pixel: DataFrame) -> DataFrame:
    """Per store: raw URL spellings, events and conversion rows."""
    return pixel.groupBy(normalize_store("shop_url").alias("store")).agg(
        F.count_distinct("shop_url").alias("raw_variants"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_conversion("order_id", "page_path")).alias("conversion_rows"),
    )


def late_event_audit(pixel: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per UTC event day: events, late arrivals, arrivals before the event time, worst delay."""
    timed = pixel.filter(F.col("timestamp_ms").isNotNull())
    delay = F.unix_millis("received_at") - F.col("timestamp_ms")
    return (
        timed.groupBy(utc_date_of_epoch_ms("timestamp_ms").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(delay > F.lit(late_after_ms)).alias("late_events"),
            F.count_if(delay < F.lit(0)).alias("early_events"),
            F.max(delay).alias("max_delay_ms"),
        )
        .orderBy("event_date")
    )


def mistyped_tags(pixel: DataFrame) -> DataFrame:
    """Pairs of campaign tags that are one edit apart, the rarer one first: tag, events, likely_tag, likely_events.

    An edit adds, drops or replaces one character. Case and outer white space
    don't count (``utm_spellings`` reports these). Two such tags are equal once
    at most one character is dropped from each, so only tags that share such a
    form are compared. Among equally frequent tags the later in the alphabet
    counts as mistyped.
    """
    written = F.lower(F.btrim(F.col("utm_source"), F.lit("\t\n\x0b\x0c\r ")))
    tags = pixel.groupBy(written.alias("tag")).agg(F.count(F.lit(1)).alias("events")).filter(F.col("tag") != "")
    tags = stored(tags, "tags")
    without = lambda place: F.concat(F.substring("tag", F.lit(1), place - 1), F.substring("tag", place + 1, F.length("tag")))
    forms = F.transform(F.sequence(F.lit(1), F.length("tag")), lambda place: F.xxhash64(without(place)))
    forms = tags.select("tag", "events", F.explode(F.array_distinct(F.array_append(forms, F.xxhash64("tag")))).alias("form"))
    likely = forms.select(F.col("tag").alias("likely_tag"), F.col("events").alias("likely_events"), "form")
    rarer = (F.col("events") < F.col("likely_events")) | (
        (F.col("events") == F.col("likely_events")) & (F.col("tag") > F.col("likely_tag"))
    )
    pairs = forms.join(likely, "form").filter(rarer & (F.levenshtein("tag", "likely_tag") == 1))
    return pairs.select("tag", "events", "likely_tag", "likely_events").distinct()


def approx_visitors_by_month(pixel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct IPs per store and UTC month, with exact event counts.

    HyperLogLog sketches are merged map-side, so a busy store costs one small
    sketch per partition rather than its whole IP set.
    """
    rows = pixel.filter(F.col("timestamp_ms").isNotNull() & F.col("ip").isNotNull())
    return rows.groupBy(
        normalize_store("shop_url").alias("store"),
        month_key(utc_date_of_epoch_ms("timestamp_ms")).alias("event_month"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("ip", rsd).alias("approx_visitors"),
    )
