"""Declared schemas of the input tables.

Readers apply these explicitly so that no job depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

PIXEL_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_path", T.StringType()),
        T.StructField("page_referrer", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("shop_url", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("order_total", T.DoubleType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

# The fifteen count columns of a campaign group, in table order.
CAMPAIGN_COUNT_COLUMNS = [
    "nb_emails",
    "nb_contacts_touched",
    "nb_companies_touched",
    "total_nb_clicks",
    "total_nb_positive_replies_per_campaign",
    "total_nb_negative_replies_per_campaign",
    "nb_companies_clicked",
    "nb_opps_from_ob_all_time",
    "nb_customers_from_ob_all_time",
    "pipeline_opp_amount_from_ob_all_time",
    "new_arr_from_ob_all_time",
    "nb_companies_touched_icp",
    "nb_companies_clicked_icp",
    "nb_companies_replied_icp",
    "nb_companies_replied_positive_icp",
]

CAMPAIGN_GROUPS = T.StructType(
    [
        T.StructField("campaign_group", T.StringType()),
        T.StructField("campaign_start_date", T.TimestampType()),
        T.StructField("campaign_last_date", T.TimestampType()),
    ]
    + [T.StructField(name, T.LongType()) for name in CAMPAIGN_COUNT_COLUMNS]
)

MERCHANTS = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("store_domain", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("gmv", T.DecimalType(18, 2)),
        T.StructField("data_vendor", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
    ]
)

SOURCE_CHANNELS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Header of the raw event CSV exports, in field order.
PIXEL_CSV_HEADER = (
    "timestamp,ip,sessionId,pagePath,pageReferrer,utmSource,shopURL,"
    "orderId,orderProcessedAt,orderTotalPrice,eventId"
)

# Typed columns of a cleaned event CSV line.
CLEAN_PIXEL_ROW = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_path", T.StringType()),
        T.StructField("page_referrer", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("shop_url", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("order_total", T.DoubleType()),
    ]
)

DECLARED = {
    "pixel_events": PIXEL_EVENTS,
    "campaign_groups": CAMPAIGN_GROUPS,
    "merchants": MERCHANTS,
    "source_channels": SOURCE_CHANNELS,
    "export_lines": EXPORT_LINES,
}
