"""Column expressions for click events: timestamp parsing, normalisation and the clean-event rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five event types a clean click may have (after trimming and lower-casing).
EVENT_TYPES = ("page_view", "click", "scroll", "add_to_cart", "purchase")

# Timestamp text: UTC ISO-8601 without zone, optional fraction of one to six digits.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: str | Column = "timestamp") -> Column:
    """The instant a timestamp text names, read as UTC; null unless well formed with a real date."""
    text = _c(col)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(TIMESTAMP_FORMAT))
    return F.when(text.rlike(TIMESTAMP_TEXT), parsed)


def utc_wall_clock(ts: str | Column) -> Column:
    """The timestamp shifted so that formatting in the session time zone shows UTC wall-clock time."""
    return F.to_utc_timestamp(_c(ts), F.current_timezone())


def iso_text(ts: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC, always six fraction digits."""
    return F.date_format(utc_wall_clock(ts), ISO_FORMAT)


def utc_date(ts: str | Column) -> Column:
    return F.to_date(utc_wall_clock(ts))


def event_type(col: str | Column = "event_type") -> Column:
    """Event type trimmed and lower-cased when it is one of the known types, else null."""
    t = F.lower(F.trim(_c(col)))
    return F.when(t.isin(*EVENT_TYPES), t)


def country(col: str | Column = "country") -> Column:
    return F.upper(F.trim(_c(col)))


def page(col: str | Column = "page_url") -> Column:
    """Site path without query string, and without a trailing slash except for the root."""
    path = F.split_part(_c(col), F.lit("?"), F.lit(1))
    return F.when((path != F.lit("/")) & path.endswith("/"), F.regexp_replace(path, "/$", "")).otherwise(path)


def reject_reason(ts: Column, etype: Column) -> Column:
    """Why a raw click is not clean: the first failing check, or null."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("user_id"))
        .when(ts.isNull(), F.lit("timestamp"))
        .when(etype.isNull(), F.lit("event_type"))
    )
