"""Raw CSV export files, stored one physical line per row.

The exports arrive as ``(file_name, line_no, line)`` rows. Parsing is done with
column expressions, so every line is handled by the executor that holds it:

- fields are split on commas outside double quotes, then unquoted (a doubled
  quote inside a quoted field stands for one quote);
- event lines are validated in a fixed order and either typed or set aside
  with the first failing check as the reason;
- campaign lines are typed by position after checking each file's header.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from journeyline import schemas

# Stands for a comma between fields while a line is split.
FIELD_BREAK = "\0,\0"

PIXEL_PREFIX = "pixel/"
CAMPAIGN_PREFIX = "outbound/"
PIXEL_FIELD_COUNT = 11
CAMPAIGN_FIELD_COUNT = 21

# Validity patterns for event export fields.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# Accepted processed-time spellings, all UTC.
TS_UTC_SUFFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} UTC\z"
TS_ISO_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
TS_PLAIN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
CANONICAL_TS = "yyyy-MM-dd HH:mm:ss.SSSZ"

REJECT_REASONS = ["field_count", "timestamp", "event_id", "order_id", "processed_at", "order_total"]


def split_fields(line: Column) -> Column:
    """Fields of one CSV line, unquoted; empty fields stay empty strings.

    Cut at its quotes, a line alternates between text outside and inside them.
    An open quote lasts to the end of the line.
    """
    parts = F.transform(
        F.split(line, '"', -1), lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(","), F.lit(FIELD_BREAK))).otherwise(part)
    )
    quoted = lambda f: f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    return F.transform(
        F.split(F.array_join(parts, '"'), FIELD_BREAK, -1),
        lambda f: F.when(quoted(f), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )


def _empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def _utc_instant(text: Column) -> Column:
    """Parse one of the accepted UTC spellings; NULL when malformed or not a real instant."""
    canonical = (
        F.when(text.rlike(TS_UTC_SUFFIX), F.concat(F.substring(text, 1, 23), F.lit("+0000")))
        .when(text.rlike(TS_ISO_Z), F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 12), F.lit("+0000")))
        .when(text.rlike(TS_PLAIN), F.concat(text, F.lit(".000+0000")))
    )
    return F.try_to_timestamp(canonical, F.lit(CANONICAL_TS))


def _whole_number(text: Column) -> Column:
    """The whole-number value of integer, decimal or exponent text, else NULL."""
    dec = F.when(text.rlike(NUMBER_TEXT), text.try_cast("decimal(38,18)"))
    return F.when(dec == F.floor(dec), dec.try_cast("long"))


def pixel_export_lines(export_lines: DataFrame, header: str = schemas.PIXEL_CSV_HEADER) -> DataFrame:
    """Event export lines with their fields and the first failing check (NULL when valid).

    Header lines and empty lines are skipped.
    """
    lines = export_lines.filter(F.col("file_name").startswith(PIXEL_PREFIX)).filter(
        (F.col("line") != F.lit("")) & (F.col("line") != F.lit(header))
    )
    f = split_fields(F.col("line"))
    lines = lines.withColumn("_f", f)

    def field(i: int) -> Column:
        return F.get(F.col("_f"), i)

    ts_text, eid_text, oid_text, pat_text, tot_text = field(0), field(10), field(7), field(8), field(9)
    ts_value = _whole_number(ts_text)
    processed = _utc_instant(pat_text)
    reason = (
        F.when(F.size("_f") != PIXEL_FIELD_COUNT, F.lit("field_count"))
        .when(ts_value.isNull(), F.lit("timestamp"))
        .when(~eid_text.rlike(INTEGER_TEXT) | eid_text.try_cast("long").isNull(), F.lit("event_id"))
        .when((oid_text != "") & (~oid_text.rlike(INTEGER_TEXT) | oid_text.try_cast("long").isNull()), F.lit("order_id"))
        .when((pat_text != "") & processed.isNull(), F.lit("processed_at"))
        .when((tot_text != "") & ~tot_text.rlike(DECIMAL_TEXT), F.lit("order_total"))
    )
    return lines.select(
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        eid_text.try_cast("long").alias("event_id"),
        ts_value.alias("timestamp_ms"),
        _empty_to_null(field(1)).alias("ip"),
        _empty_to_null(field(2)).alias("session_id"),
        _empty_to_null(field(3)).alias("page_path"),
        _empty_to_null(field(4)).alias("page_referrer"),
        _empty_to_null(field(5)).alias("utm_source"),
        _empty_to_null(field(6)).alias("shop_url"),
        _empty_to_null(oid_text).try_cast("long").alias("order_id"),
        processed.alias("processed_at"),
        _empty_to_null(tot_text).try_cast("double").alias("order_total"),
    )


def clean_pixel_rows(parsed: DataFrame) -> DataFrame:
    """The valid event lines as typed rows."""
    return parsed.filter(F.col("reason").isNull()).select(*[c.name for c in schemas.CLEAN_PIXEL_ROW.fields])


def pixel_csv_rejects(parsed: DataFrame) -> DataFrame:
    """The malformed event lines with the first reason each fails."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


@dataclass(frozen=True)
class CleanRun:
    """Outcome of one CSV-to-JSON-lines cleaning run."""

    clean_path: str
    quarantine_path: str
    read: int
    valid: int
    skipped: int
    quarantined: int


def csv_to_jsonl(export_lines: DataFrame, clean_path: str, quarantine_path: str) -> CleanRun:
    """Write valid event lines as typed JSON lines and malformed ones to a quarantine.

    Both outputs are written to fresh paths (the write fails if one exists).
    The parsed lines are persisted for the two writes and the counts, and
    recomputed from their source if an executor is lost.
    """
    pixel = export_lines.filter(F.col("file_name").startswith(PIXEL_PREFIX))
    parsed = pixel_export_lines(pixel).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean_pixel_rows(parsed).write.mode("errorifexists").json(clean_path)
        pixel_csv_rejects(parsed).write.mode("errorifexists").json(quarantine_path)
        counts = parsed.agg(
            F.count(F.lit(1)).alias("kept"),
            F.count_if(F.col("reason").isNull()).alias("valid"),
        ).first()
        read = pixel.count()
    finally:
        parsed.unpersist()
    kept, valid = int(counts["kept"]), int(counts["valid"])
    return CleanRun(
        clean_path=clean_path,
        quarantine_path=quarantine_path,
        read=read,
        valid=valid,
        skipped=read - kept,
        quarantined=kept - valid,
    )


def read_clean_jsonl(spark: SparkSession, clean_path: str) -> DataFrame:
    """Read cleaned JSON lines back with their explicit schema."""
    return spark.read.schema(schemas.CLEAN_PIXEL_ROW).json(clean_path)


def _header_ok(fields: Column) -> Column:
    n = CAMPAIGN_FIELD_COUNT
    tail = F.slice(fields, n - 2, 3)
    before = F.slice(fields, n - 5, 3)
    return (F.size(fields) == n) & (tail == before)


class CampaignHeaderError(ValueError):
    """A campaign export's header is not the 21-name header with a repeated tail."""


def read_campaigns_csv(export_lines: DataFrame) -> DataFrame:
    """Campaign export lines typed by position, keeping 18 uniquely named columns.

    Line 1 of each file is its header, which must hold 21 names whose last
    three repeat the three before them; fields 19-21 are dropped.
    """
    files = export_lines.filter(F.col("file_name").startswith(CAMPAIGN_PREFIX)).withColumn(
        "_f", split_fields(F.col("line"))
    )
    bad = files.filter((F.col("line_no") == 1) & ~_header_ok(F.col("_f"))).select("file_name").limit(5).collect()
    if bad:
        names = ", ".join(r["file_name"] for r in bad)
        raise CampaignHeaderError(f"unexpected campaign header in {names}")
    data = files.filter(F.col("line_no") > 1)

    def field(i: int) -> Column:
        return _empty_to_null(F.get(F.col("_f"), i))

    def ts(i: int) -> Column:
        text = field(i)
        return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(CANONICAL_TS))

    longs = [field(3 + i).try_cast("long").alias(name) for i, name in enumerate(schemas.CAMPAIGN_COUNT_COLUMNS)]
    return data.select(
        "file_name",
        "line_no",
        field(0).alias("campaign_group"),
        ts(1).alias("campaign_start_date"),
        ts(2).alias("campaign_last_date"),
        *longs,
    )
