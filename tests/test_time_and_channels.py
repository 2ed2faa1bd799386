"""Time differences in sessions with clock changes, and channels read from landing pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.functions.timefns import micros_between, whole_days_between
from cohortlens.operators.reporting import parse_utm_channels


def test_differences_ignore_the_hour_that_clocks_skip(spark):
    rows = [("2024-03-09 02:30:00", "2024-03-10 02:30:00"), ("2024-03-10 03:00:00.25", "2024-03-10 02:00:00"), (None, "2024-03-10 02:00:00")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(rows, "a string, b string").select(*(F.col(c).cast("timestamp_ntz") for c in "ab"))
        found = df.select(micros_between("a", "b"), whole_days_between("a", "b")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in found] == [(86_400_000_000, 1), (-3_600_250_000, 0), (None, None)]


def test_channel_comes_from_the_tags_of_a_landing_page(spark):
    # Made-up landing pages.
    raw = spark.createDataFrame([("https://shop.example/p?utm_source=google%5Fads&utm_medium=cpc",), ("email?utm_source=google_ads",), ("https://x.example/",)], "acquisition_channel_id string")
    channels = spark.createDataFrame([("google_ads", "Paid Search"), ("email", "Organic/Owned")], "acquisition_channel_id string, channel_type string")
    found = {r.raw_channel[:5]: (r.acquisition_channel_id, r.channel_type) for r in parse_utm_channels(raw, channels).where("raw_channel not like '%x.ex%'").collect()}
    assert found == {"https": ("google_ads", "Paid Search"), "email": ("email", "Organic/Owned")}
    assert parse_utm_channels(raw, channels).where("acquisition_channel_id is null").count() == 1
