"""Who campaigns and advertisers reach: cookies counted once however often they were served."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adrates.functions.parsing import utc_day_of_millis
from adrates.operators.creatives import join_creatives
from adrates.operators.outcomes import impression_outcomes
from adrates.operators.reach import daily_reach, reach_in_ranges
from adrates.plans.impressions import ANOMALY_WEEK_START, timed_events
from adrates.plans.oracle_sql import CREATIVE_MATCH, day_of, with_base
from adrates.sources import sinks, tables
from adrates.workspace import run_folder

CAMPAIGN = ("advertiser", "campaign")
DAILY_REACH_SCHEMA = "advertiser string, campaign string, impressions bigint, cookies binary, event_day date"


def _served(timed: DataFrame, creatives: DataFrame, columns: Sequence[str]) -> DataFrame:
    served = impression_outcomes(timed, ("c", "uid")).filter(F.col("uid").isNotNull())
    return join_creatives(served, creatives, "inner", columns)


def _served_cookies(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Impressions with a cookie and a known creative, with that creative's ``columns``."""
    return _served(timed_events(spark, data_dir), tables.creatives(spark, data_dir), columns)


def campaign_reach_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and UTC day: impressions, cookies, cookies new to the campaign, and reach so far.

    Impressions are first folded to one row per cookie and day, so the window
    that finds a cookie's first day holds at most one row for each day.
    """
    campaign = ["advertiser", "campaign"]
    rows = _served_cookies(spark, data_dir, ("advertiser", "campaign"))
    days = rows.groupBy(*campaign, "uid", utc_day_of_millis("impression_ms").alias("event_day")).agg(
        F.count(F.lit(1)).alias("served")
    )
    first_day = F.min("event_day").over(Window.partitionBy(*campaign, "uid"))
    daily = days.withColumn("is_new", F.col("event_day") == first_day).groupBy(*campaign, "event_day").agg(
        F.sum("served").alias("impressions"),
        F.count(F.lit(1)).alias("users"),
        F.count_if("is_new").alias("new_users"),
    )
    so_far = Window.partitionBy(*campaign).orderBy("event_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("reach", F.sum("new_users").over(so_far))


def advertiser_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookies shared by each pair of advertisers, with the size of both audiences.

    Cookies that saw the same set of advertisers are counted together before
    any pair is formed, so pairs grow with the different sets, not with the
    cookies.  A set holds at most every advertiser of the creatives table.  A
    pair of an advertiser with itself carries the size of its audience.
    """
    rows = _served_cookies(spark, data_dir, ("advertiser",)).filter(F.col("advertiser").isNotNull())
    seen = rows.groupBy("uid").agg(F.array_sort(F.collect_set("advertiser")).alias("seen"))
    sets = seen.groupBy("seen").agg(F.count(F.lit(1)).alias("cookies"))
    firsts = sets.select("cookies", F.posexplode("seen").alias("at", "advertiser_a"), "seen")
    pairs = firsts.select("cookies", "advertiser_a", F.explode(F.expr("slice(seen, at + 1, size(seen))")).alias("advertiser_b"))
    shared = pairs.groupBy("advertiser_a", "advertiser_b").agg(F.sum("cookies").alias("shared_users"))
    own = F.when(F.col("advertiser_a") == F.col("advertiser_b"), F.col("shared_users"))
    sized = shared.select(
        "advertiser_a", "advertiser_b",
        F.max(own).over(Window.partitionBy("advertiser_a")).alias("users_a"),
        F.max(own).over(Window.partitionBy("advertiser_b")).alias("users_b"),
        "shared_users",
    )
    return sized.filter(F.col("advertiser_a") != F.col("advertiser_b"))


def run_store_daily_reach(timed: DataFrame, creatives: DataFrame, table_path: str) -> None:
    """Store each campaign's impressions and cookie sketch for the days in ``timed``, replacing only those days.

    ``timed`` are parsed events with ``event_ms``, all those of each day it
    holds.  A daily run passes the events of the new day, and again those of
    an older day that late lines have changed.  An impression belongs to the
    day of its event time, which its resent copies share.
    """
    served = _served(timed, creatives, CAMPAIGN).withColumn("event_day", utc_day_of_millis("impression_ms"))
    sinks.write_partitions(daily_reach(served, (*CAMPAIGN, "event_day"), "uid"), table_path, ["event_day"])


def stored_reach(spark: SparkSession, table_path: str, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Impressions and estimated cookies of each campaign in each range of days, from the stored days alone."""
    stored = spark.read.schema(DAILY_REACH_SCHEMA).parquet(table_path)
    return reach_in_ranges(stored, CAMPAIGN, ranges).withColumnRenamed("estimate", "users_estimate")


def campaign_reach_by_date_range(spark: SparkSession, data_dir: str, first: dt.date = ANOMALY_WEEK_START.date(),
                                 days: int = 7) -> DataFrame:
    """Reach of each campaign in every run of consecutive days within ``days`` days from ``first``."""
    table = f"{run_folder(spark, 'daily_reach')}/campaigns"
    run_store_daily_reach(timed_events(spark, data_dir), tables.creatives(spark, data_dir), table)
    dates = [first + dt.timedelta(days=i) for i in range(days)]
    return stored_reach(spark, table, [(a, b) for i, a in enumerate(dates) for b in dates[i:]])


# -- reference SQL (DuckDB) -------------------------------------------------------

_SERVED = f"""
served AS (
  SELECT o.uid, {day_of('impression_ms')} AS event_day, cr.advertiser, cr.campaign
  FROM outcomes o JOIN creatives cr ON {CREATIVE_MATCH}
  WHERE o.uid IS NOT NULL
)
"""

CAMPAIGN_REACH_BY_DAY_SQL = with_base("""
SELECT d.advertiser, d.campaign, d.event_day, count(*) AS impressions, count(DISTINCT d.uid) AS users,
       count(DISTINCT d.uid) FILTER (WHERE d.event_day = f.first_day) AS new_users,
       (SELECT count(DISTINCT s.uid) FROM served s
        WHERE s.advertiser IS NOT DISTINCT FROM d.advertiser AND s.campaign IS NOT DISTINCT FROM d.campaign
          AND s.event_day <= d.event_day) AS reach
FROM served d
JOIN (SELECT advertiser, campaign, uid, min(event_day) AS first_day FROM served GROUP BY ALL) f
  ON f.uid = d.uid AND f.advertiser IS NOT DISTINCT FROM d.advertiser AND f.campaign IS NOT DISTINCT FROM d.campaign
GROUP BY d.advertiser, d.campaign, d.event_day
""", outcomes=True, ctes=_SERVED)

ADVERTISER_AUDIENCE_OVERLAP_SQL = with_base("""
SELECT a.advertiser AS advertiser_a, b.advertiser AS advertiser_b,
       any_value(sa.users) AS users_a, any_value(sb.users) AS users_b, count(*) AS shared_users
FROM audience a JOIN audience b ON a.uid = b.uid AND a.advertiser < b.advertiser
JOIN sizes sa ON sa.advertiser = a.advertiser JOIN sizes sb ON sb.advertiser = b.advertiser
GROUP BY ALL
""", outcomes=True, ctes=_SERVED + """,
audience AS (SELECT DISTINCT advertiser, uid FROM served WHERE advertiser IS NOT NULL),
sizes AS (SELECT advertiser, count(*) AS users FROM audience GROUP BY ALL)
""")

# The cookies are counted exactly here; the stored sketches estimate them.
EXACT_REACH_BY_DATE_RANGE_SQL = with_base("""
SELECT advertiser, campaign, a.d AS first_day, b.d AS last_day, count(*) AS impressions, count(DISTINCT uid) AS users
FROM served JOIN week a ON a.d <= event_day JOIN week b ON b.d >= event_day
GROUP BY ALL
""", outcomes=True, ctes=_SERVED + f""",
week AS (SELECT CAST(DATE '{ANOMALY_WEEK_START.date()}' + i AS DATE) AS d FROM (SELECT unnest(range(7))::INT AS i))
""")
