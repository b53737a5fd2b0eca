"""Building small pixel-event tables for tests.

All addresses, shops and ids here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from journeyline.schemas import PIXEL_EVENTS

BASE_MS = 1_675_000_000_000  # 2023-01-29, after the journey cutoff
DAY_MS = 86_400_000
SHOP = "https://shop.test.example/"
OWN = "larkfield.example"


def ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).replace(tzinfo=None)


def event(event_id: int, ms: int | None, ip: str | None = "10.0.0.1", **kw) -> dict:
    row = {
        "event_id": event_id,
        "timestamp_ms": ms,
        "received_at": ts(ms if ms is not None else BASE_MS),
        "event_name": "page_viewed",
        "ip": ip,
        "session_id": kw.pop("session_id", f"s{event_id}"),
        "page_path": "/",
        "page_referrer": None,
        "utm_source": None,
        "shop_url": SHOP,
        "order_id": None,
        "processed_at": None,
        "order_total": None,
        "user_agent": "test-agent",
    }
    row.update(kw)
    return row


def order(event_id: int, ms: int | None, order_id: int, total: float | None = 100.0, ip: str | None = "10.0.0.1", **kw) -> dict:
    processed = kw.pop("processed_ms", ms if ms is not None else BASE_MS)
    return event(
        event_id,
        ms,
        ip,
        event_name="checkout_completed",
        page_path=kw.pop("page_path", f"/checkouts/c/{order_id}/thank_you"),
        order_id=order_id,
        processed_at=ts(processed),
        order_total=total,
        **kw,
    )


def frame(spark, rows: list[dict]):
    cols = [f.name for f in PIXEL_EVENTS.fields]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], PIXEL_EVENTS)
