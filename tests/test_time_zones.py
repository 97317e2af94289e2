"""Results do not depend on the session time zone: all times are read and written as UTC."""

import os

import pytest

from changeflow.plans import clicks, monitoring


@pytest.fixture(scope="module")
def mid(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _strings(df, cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())


@pytest.mark.parametrize(
    "job,cols",
    [
        (clicks.click_time_fields, ["event_id", "iso_ts", "derived_date", "date_matches"]),
        (clicks.daily_event_counts, ["event_date", "event_type", "country", "events", "users"]),
        (monitoring.reject_reasons_daily, ["topic", "reason", "day", "records"]),
    ],
)
def test_same_rows_in_any_session_time_zone(spark, mid, job, cols):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _strings(job(spark, mid), cols)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = _strings(job(spark, mid), cols)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == shifted
