"""Forecasting what can be sold: the next day's impressions by placement category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adrates.functions.parsing import millis_to_timestamp
from adrates.operators.outcomes import impression_outcomes
from adrates.operators.placements import join_category
from adrates.plans.common import placements
from adrates.plans.impressions import timed_events
from adrates.plans.oracle_sql import with_base

LEARN_FROM = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
FORECAST_DAY = dt.datetime(2026, 11, 8, tzinfo=dt.timezone.utc)
HOUR_MS = 3_600_000

#: How many impressions of the common daily profile a category's own profile starts from.
PRIOR_IMPRESSIONS = 1000


def seasonal_forecast(hourly: DataFrame, days: int, prior: float = PRIOR_IMPRESSIONS) -> DataFrame:
    """Expected impressions of a coming day from past ones: (category, hour_of_day, expected_impressions).

    ``hourly`` has (category, hour_of_day, impressions) over ``days`` whole days.
    A category's daily average is spread over the day by its own profile, drawn
    toward that of all categories by ``prior`` impressions, so that small
    categories don't repeat the accidents of a few days.
    """
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour_of_day", "impressions")))  # at most 24
    levels = hourly.groupBy("category").agg(F.sum("impressions").alias("level"), by_hour.alias("by_hour"))
    each = levels.withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    each = each.withColumn("own", F.coalesce(F.try_element_at("by_hour", F.col("hour_of_day")), F.lit(0)))
    each = each.withColumn("common", F.sum("own").over(Window.partitionBy("hour_of_day")))
    share = F.col("common") / F.sum("common").over(Window.partitionBy("category"))
    expected = F.col("level") / F.lit(days) * (F.col("own") + prior * share) / (F.col("level") + prior)
    return each.select("category", "hour_of_day", expected.alias("expected_impressions"))


def category_impression_forecast(
    spark: SparkSession, data_dir: str, learn_from: dt.datetime = LEARN_FROM, forecast_day: dt.datetime = FORECAST_DAY
) -> DataFrame:
    """Expected impressions per category and hour of ``forecast_day``, from the days since ``learn_from``."""
    start, end = (int(t.timestamp() * 1000) for t in (learn_from, forecast_day))
    served = impression_outcomes(timed_events(spark, data_dir), ["p"]).filter(F.col("impression_ms").between(start, end - 1))
    hour = (F.floor(F.col("impression_ms") / HOUR_MS) % 24).cast("int").alias("hour_of_day")
    by_placement = served.groupBy("p", hour).agg(F.count("*").alias("n"))
    hourly = join_category(by_placement, placements(spark, data_dir)).groupBy("category", "hour_of_day").agg(F.sum("n").alias("impressions"))
    forecast = seasonal_forecast(hourly, (forecast_day - learn_from).days)
    return forecast.select("category", millis_to_timestamp(F.lit(end) + F.col("hour_of_day") * F.lit(HOUR_MS)).alias("hour"), "expected_impressions")


CATEGORY_IMPRESSION_FORECAST_SQL = with_base(
    f"""
SELECT l.category, epoch_ms(1794096000000 + h.hour_of_day * {HOUR_MS}) AS hour,
       l.level / 6.0::DOUBLE * (coalesce(o.n, 0) + {PRIOR_IMPRESSIONS} * h.n::DOUBLE / (SELECT sum(n) FROM hourly)::DOUBLE)
         / (l.level + {PRIOR_IMPRESSIONS})::DOUBLE AS expected_impressions
FROM (SELECT category, sum(n) AS level FROM hourly GROUP BY category) l
CROSS JOIN (SELECT r.range AS hour_of_day, coalesce(sum(n), 0) AS n FROM range(24) r LEFT JOIN hourly ON hour_of_day = r.range GROUP BY ALL) h
LEFT JOIN hourly o ON o.category IS NOT DISTINCT FROM l.category AND o.hour_of_day = h.hour_of_day
""",
    outcomes=True,
    ctes=f"""
hourly AS (
  SELECT pl.category, o.impression_ms // {HOUR_MS} % 24 AS hour_of_day, count(*) AS n
  FROM outcomes o JOIN placements pl ON o.p = pl.placement
  WHERE o.impression_ms >= 1793577600000 AND o.impression_ms < 1794096000000
  GROUP BY ALL
)
""",
)
