"""Days, hours and client times are UTC whatever the session's time zone is."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tonalis.functions.clock import client_timestamp, utc_day, utc_hour


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Kolkata"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_days_and_hours(spark, zone):
    row = spark.range(1).select(F.timestamp_seconds(F.lit(1772326799)).alias("t")).select(
        utc_day(F.col("t")).cast("string").alias("day"),
        F.unix_seconds(utc_hour(F.col("t"))).alias("hour")).first()
    assert (row.day, row.hour) == ("2026-03-01", 1772323200)


@pytest.mark.parametrize("raw", [
    "2026-03-01T00:59:59.000000", "2026-03-01 00:59:59", "2026-03-01T00:59:59Z",
    "2026-03-01T02:59:59+02:00", "1772326799000"])
def test_client_times(spark, zone, raw):
    got = spark.range(1).select(F.unix_seconds(client_timestamp(F.lit(raw)))).first()[0]
    assert got == 1772326799
