"""Campaign reach from stored days: the error bound, adding days, and restating one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adrates.functions.parsing import utc_day_of_millis
from adrates.plans import campaigns
from adrates.plans.impressions import timed_events
from adrates.sources import tables
from tests.conftest import assert_same_rows, duckdb_for


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_estimates_stay_close_to_exact_reach(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = {tuple(r)[:5]: r["users_estimate"] for r in campaigns.campaign_reach_by_date_range(spark, data_dir).collect()}
    exact = {r[:5]: r[5] for r in duckdb_for(data_dir).execute(campaigns.EXACT_REACH_BY_DATE_RANGE_SQL).fetchall()}
    assert rows.keys() == exact.keys()
    errors = [(abs(rows[key] - users), users) for key, users in exact.items()]
    assert all(error <= max(3, 0.15 * users) for error, users in errors)
    assert sum(error <= max(1, 0.05 * users) for error, users in errors) >= 0.95 * len(errors)


def test_days_are_added_one_at_a_time(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    timed = timed_events(spark, data_dir).withColumn("day", utc_day_of_millis("event_ms"))
    creatives = tables.creatives(spark, data_dir)
    days = sorted(r["day"] for r in timed.select("day").distinct().collect())[:3]
    ranges = [(days[0], days[-1]), (days[1], days[1])]
    whole, daily = f"{scratch_dir}/whole", f"{scratch_dir}/daily"
    campaigns.run_store_daily_reach(timed.filter(F.col("day").isin(days)), creatives, whole)
    # The middle day is stored in part first, and again in full once its late lines are in.
    campaigns.run_store_daily_reach(timed.filter(F.col("day") == days[1]).limit(20), creatives, daily)
    for day in days:
        campaigns.run_store_daily_reach(timed.filter(F.col("day") == day), creatives, daily)
    expected = campaigns.stored_reach(spark, whole, ranges).collect()
    assert expected
    assert_same_rows(campaigns.stored_reach(spark, daily, ranges).collect(), expected, "days added singly")
