"""Store names, conversion rows and traffic sources.

These rules decide which rows count as orders and which source a visit is
credited to, so each one lives in exactly one function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading lower-case http(s) scheme, or one trailing slash.
STORE_URL_NOISE = r"^https?://|/\z"

# Host part of an http(s) URL, and its last two dot-separated labels.
REFERRER_HOST = r"http[s]?://([^/]*)"
LAST_TWO_LABELS = r"([^.]+\.[^.]+)\z"

# Page paths of order confirmation pages; '_' is a LIKE wildcard on purpose.
CONVERSION_PATH_LIKE = "%/thank_you"

DIRECT = "direct"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_store(url: Column | str) -> Column:
    """Store name from a raw shop URL.

    Removes a leading ``http://`` or ``https://`` and one trailing ``/``. Case,
    ``www.`` and blanks are kept, so such spellings stay separate stores.
    """
    return F.regexp_replace(_col(url), STORE_URL_NOISE, "")


def is_conversion(order_id: Column | str = "order_id", page_path: Column | str = "page_path") -> Column:
    """True for order confirmation rows: an order id and a ``%/thank_you`` path."""
    return _col(order_id).isNotNull() & _col(page_path).like(CONVERSION_PATH_LIKE)


def referrer_domain(referrer: Column | str) -> Column:
    """The host of an http(s) referrer cut to its last two labels, port kept.

    NULL when the referrer has no http(s) host or the host has no dot. No
    public-suffix knowledge: ``news.example.co.uk`` gives ``co.uk``.
    """
    host = F.regexp_extract(_col(referrer), REFERRER_HOST, 1)
    return F.nullif(F.regexp_extract(host, LAST_TWO_LABELS, 1), F.lit(""))


def traffic_source(
    utm_source: Column | str,
    referrer: Column | str,
    own_domain: str,
) -> Column:
    """Traffic source of one event; the first rule that applies wins.

    1. The campaign tag, verbatim, when it is not NULL (the empty string counts).
    2. ``direct`` for a NULL or empty referrer, or one that contains the shop's
       own domain anywhere.
    3. The referrer's domain (see ``referrer_domain``), which may be NULL.
    """
    if not own_domain:
        raise ValueError("own_domain is required to recognise internal referrers")
    ref = _col(referrer)
    internal = ref.isNull() | (ref == F.lit("")) | ref.contains(own_domain)
    return F.coalesce(
        _col(utm_source),
        F.when(internal, F.lit(DIRECT)).otherwise(referrer_domain(ref)),
    )
