"""The payback mart by country adds up to the mart by channel."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.plans import catalog


def test_countries_add_up_to_their_channel(spark, odd):
    keys = ["cohort_month", "acquisition_channel_id", "cohort_month_index"]
    sums = [F.sum("active_retained_customers"), F.sum("period_net_margin").cast("decimal(24,2)"), F.max("channel_cac")]
    cells = lambda df: sorted(map(tuple, df.groupBy(*keys).agg(*sums).collect()), key=repr)
    by_country = catalog.cohort_payback_by_country(spark, odd)
    assert cells(by_country) == cells(catalog.cohort_payback(spark, odd))
    assert by_country.groupBy(*keys, "country_code").count().where("count > 1").isEmpty()
