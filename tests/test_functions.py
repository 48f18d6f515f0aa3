"""Business-zone time helpers are independent of the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporium.functions import time as T


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_days_hours_and_wall_times_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ms = 1709568000000  # 2024-03-05 00:00:00 at UTC+8
        row = spark.range(1).select(
            T.local_day_from_millis(F.lit(ms)).alias("d0"),
            T.local_day_from_millis(F.lit(ms - 1)).alias("d1"),
            T.local_hour(F.timestamp_millis(F.lit(ms + 3_600_000 * 13 + 5))).alias("h"),
            F.unix_millis(T.parse_wall_time(F.lit("2024-03-05 00:00:00"))).alias("w"),
            T.parse_wall_time(F.lit("2024-03-05 25:00:00")).alias("bad"),
            T.parse_wall_time(F.lit(None).cast("string")).alias("null"),
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["d0"] == dt.date(2024, 3, 5) and row["d1"] == dt.date(2024, 3, 4)
    assert row["h"] == 13
    assert row["w"] == ms
    assert row["bad"] is None and row["null"] is None


def test_day_start_millis():
    assert T.day_start_millis("2024-03-05") == 1709568000000
