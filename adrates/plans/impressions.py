"""Impression-level analytics: outcomes, latency, frequency, sessions and anomalies."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adrates.functions.agents import user_agent_label
from adrates.functions.parsing import millis_to_timestamp, server_of, utc_day_of_millis
from adrates.functions.rates import Z_95, percent_of, share_of, wilson_interval
from adrates.operators import outcomes
from adrates.operators.quantiles import exact_quantiles
from adrates.operators.sketches import approx_distinct
from adrates.operators.topk import top_k
from adrates.plans.common import events, placements, readable_times
from adrates.plans.oracle_sql import LABEL_SQL, day_of, ratio_pct, with_base
from adrates.workspace import checkpoint_root

QUANTILES = (0.5, 0.9, 0.99)
OUTCOME_KEYS = ("ts", "p", "c", "imp", "uid", "userAgent", "eventCode")
TIMED_CARRY = ("log_file", "log_offset", "received_at")

# The event-time week the hourly anomaly scan covers, [start, end).
ANOMALY_WEEK_START = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
ANOMALY_WEEK_END = dt.datetime(2026, 11, 9, tzinfo=dt.timezone.utc)


def timed_events(spark: SparkSession, data_dir: str, keys=OUTCOME_KEYS) -> DataFrame:
    """Parsed rows with a readable event time and their arrival provenance."""
    return readable_times(events(spark, data_dir, keys, carry=TIMED_CARRY))


def _outcomes(spark: SparkSession, data_dir: str, columns: Sequence[str] = outcomes.IMPRESSION_COLUMNS) -> DataFrame:
    return outcomes.impression_outcomes(timed_events(spark, data_dir), columns)


def impression_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per impression: first-impression fields, viewed, clicked and view latency."""
    return _outcomes(spark, data_dir).drop("impression_ms", "impression_log_file")


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """View, click and error rows whose impression id was never logged as an impression."""
    rows = events(spark, data_dir, ("imp", "eventCode"))
    return outcomes.orphan_events(rows).select("log_file", "log_offset", "imp", "eventCode")


def _viewed_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    viewed = _outcomes(spark, data_dir, ["p"]).filter(F.col("viewed"))
    dim = placements(spark, data_dir).select(F.col("placement").alias("_placement"), "category")
    return viewed.join(dim, F.col("p") == F.col("_placement"), "inner")


def view_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank p50, p90, p99 of impression-to-first-view latency per category."""
    q = exact_quantiles(_viewed_with_category(spark, data_dir), ["category"], "view_latency_ms", QUANTILES)
    return q.select(
        "category",
        F.col("n").cast("bigint").alias("viewed_impressions"),
        F.col("q0").alias("p50_ms"),
        F.col("q1").alias("p90_ms"),
        F.col("q2").alias("p99_ms"),
    )


def approx_view_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency quantiles whose rank is within 1% of n of ``q * n``.

    Sketches target rank ``ceil(q * n)``, which is more than 1% of n away from
    ``q * n`` in groups under a hundred values; selecting the value of the rank
    closest to ``q * n`` meets the bound whenever any rank can, and the
    two-pass selection keeps memory bounded per group.
    """
    q = exact_quantiles(_viewed_with_category(spark, data_dir), ["category"], "view_latency_ms", QUANTILES,
                        rule="closest")
    return q.select(
        "category",
        F.col("n").cast("bigint").alias("viewed_impressions"),
        F.col("q0").alias("p50_ms"),
        F.col("q1").alias("p90_ms"),
        F.col("q2").alias("p99_ms"),
    )


def heaviest_cookies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` cookies with most impressions and their share of all cookie impressions."""
    with_uid = _outcomes(spark, data_dir, ["uid"]).filter(F.col("uid").isNotNull())
    per_uid = with_uid.groupBy("uid").agg(F.count(F.lit(1)).alias("impressions"))
    # The top k and the total both read the per-cookie counts: write them once
    # so the log is parsed once; only the total reaches the Spark driver.
    checkpoint_root(spark)
    per_uid = per_uid.checkpoint(eager=True)
    total = per_uid.agg(F.sum("impressions").alias("n")).first()["n"]
    top = top_k(per_uid, k, [F.col("impressions").desc(), F.col("uid").asc()])
    return top.select("rank", "uid", "impressions", share_of("impressions", F.lit(total)).alias("share"))


def _cookie_days(spark: SparkSession, data_dir: str) -> DataFrame:
    with_uid = _outcomes(spark, data_dir, ["uid"]).filter(F.col("uid").isNotNull())
    return with_uid.withColumn("event_day", utc_day_of_millis("impression_ms"))


def impression_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: how many cookies saw exactly k impressions that day."""
    per_cookie = _cookie_days(spark, data_dir).groupBy("event_day", "uid").agg(F.count(F.lit(1)).alias("k"))
    return per_cookie.groupBy("event_day", "k").agg(F.count(F.lit(1)).alias("users"))


def view_rate_by_impression_frequency(spark: SparkSession, data_dir: str, cap: int = 10) -> DataFrame:
    """View rate by the impression's ordinal for its cookie that day (``'10+'`` from ten on)."""
    days = _cookie_days(spark, data_dir).select("uid", "event_day", "impression_ms", "imp", "viewed")
    # The ordinal counts read the impressions twice (all of them, and the first
    # few per cookie and day): write the narrow table once instead of parsing twice.
    checkpoint_root(spark)
    days = days.checkpoint(eager=True)
    counts = outcomes.frequency_ordinal_counts(days, cap)
    return counts.select("ordinal", "impressions", "viewed", percent_of("viewed", "impressions").alias("view_rate"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per cookie split by thirty idle minutes."""
    rows = timed_events(spark, data_dir, ("ts", "uid", "eventCode"))
    return outcomes.sessions(rows)


def placement_traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = ANOMALY_WEEK_START,
    end: dt.datetime = ANOMALY_WEEK_END,
    min_impressions: int = 100,
    sigmas: float = 4.0,
) -> DataFrame:
    """Hours in which a placement's impressions exceed its hourly mean by ``sigmas`` deviations.

    Means and population deviations are over every hour of ``[start, end)``,
    empty hours included, from per-hour counts and their squares.
    """
    hours = int((end - start).total_seconds() // 3600)
    start_ms = int(start.timestamp() * 1000)
    end_ms = int(end.timestamp() * 1000)
    rows = _outcomes(spark, data_dir, ["p"]).filter(F.col("p").isNotNull())
    rows = rows.filter((F.col("impression_ms") >= start_ms) & (F.col("impression_ms") < end_ms))
    hour_ms = F.col("impression_ms") - F.pmod(F.col("impression_ms"), F.lit(3_600_000))
    hourly = rows.groupBy("p", hour_ms.alias("_hour_ms")).agg(F.count(F.lit(1)).alias("impressions"))
    # Per-placement totals over its hourly rows (at most one per hour of the
    # week, however hot the placement), without a second scan or a join.
    per_p = Window.partitionBy("p")
    stats = hourly.select(
        "p", "_hour_ms", "impressions",
        F.sum("impressions").over(per_p).alias("_total"),
        F.sum(F.pow("impressions", F.lit(2.0))).over(per_p).alias("_sq"),
    ).filter(F.col("_total") >= min_impressions)
    mean = F.col("_total") / F.lit(float(hours))
    joined = stats.select(
        "p", "_hour_ms", "impressions",
        mean.alias("mean"),
        F.sqrt(F.greatest(F.lit(0.0), F.col("_sq") / F.lit(float(hours)) - mean * mean)).alias("stddev"),
    )
    spikes = joined.filter(F.col("impressions") > F.col("mean") + F.lit(sigmas) * F.col("stddev"))
    return spikes.select("p", millis_to_timestamp("_hour_ms").alias("hour"), "impressions", "mean", "stddev")


def approx_unique_users_by_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cookies served an impression per placement id."""
    rows = events(spark, data_dir, ("p", "uid", "eventCode"), carry=())
    rows = rows.filter((F.col("eventCode") == "impression") & F.col("p").isNotNull() & F.col("uid").isNotNull())
    est = approx_distinct(rows, ["p"], "uid")
    return est.select("p", F.col("estimate").cast("bigint").alias("users_estimate"))


# -- reference SQL (DuckDB) -------------------------------------------------------


def _nearest_rank(q: str) -> str:
    return f"min(v) FILTER (WHERE rn >= greatest(1, ceil({q} * n)))"


IMPRESSION_OUTCOMES_SQL = with_base(
    "SELECT imp, impression_time, p, c, uid, userAgent, viewed, clicked, view_latency_ms FROM outcomes",
    outcomes=True,
)

ORPHAN_EVENTS_SQL = with_base("""
SELECT log_file, log_offset, imp, eventCode FROM events
WHERE eventCode IN ('view', 'click', 'error') AND imp IS NOT NULL
  AND imp NOT IN (SELECT imp FROM events WHERE eventCode = 'impression' AND imp IS NOT NULL)
""")

VIEW_LATENCY_QUANTILES_SQL = with_base(
    f"""
SELECT category, any_value(n) AS viewed_impressions,
       {_nearest_rank('0.5')} AS p50_ms, {_nearest_rank('0.9')} AS p90_ms, {_nearest_rank('0.99')} AS p99_ms
FROM (SELECT category, v, row_number() OVER (PARTITION BY category ORDER BY v) AS rn,
             count(*) OVER (PARTITION BY category) AS n
      FROM (SELECT pl.category, o.view_latency_ms AS v
            FROM outcomes o JOIN placements pl ON o.p = pl.placement WHERE o.viewed))
GROUP BY category
""",
    outcomes=True,
)

HEAVIEST_COOKIES_SQL = with_base(
    """
SELECT CAST(row_number() OVER (ORDER BY impressions DESC, uid) AS INTEGER) AS rank, uid, impressions,
       impressions::DOUBLE / (SELECT count(*) FROM outcomes WHERE uid IS NOT NULL)::DOUBLE AS share
FROM (SELECT uid, count(*) AS impressions FROM outcomes WHERE uid IS NOT NULL GROUP BY uid)
QUALIFY rank <= 20
""",
    outcomes=True,
)

IMPRESSION_FREQUENCY_DISTRIBUTION_SQL = with_base(
    f"""
SELECT event_day, k, count(*) AS users
FROM (SELECT {day_of('impression_ms')} AS event_day, uid, count(*) AS k
      FROM outcomes WHERE uid IS NOT NULL GROUP BY ALL)
GROUP BY ALL
""",
    outcomes=True,
)

VIEW_RATE_BY_IMPRESSION_FREQUENCY_SQL = with_base(
    f"""
SELECT ordinal, count(*) AS impressions, count(*) FILTER (WHERE viewed) AS viewed,
       {ratio_pct('count(*) FILTER (WHERE viewed)', 'count(*)')} AS view_rate
FROM (SELECT CASE WHEN rn >= 10 THEN '10+' ELSE CAST(rn AS VARCHAR) END AS ordinal, viewed
      FROM (SELECT viewed, row_number() OVER (PARTITION BY uid, {day_of('impression_ms')}
                                             ORDER BY impression_ms, imp) AS rn
            FROM outcomes WHERE uid IS NOT NULL))
GROUP BY ordinal
""",
    outcomes=True,
)

USER_SESSIONS_SQL = with_base(
    """
SELECT uid, epoch_ms(min(event_ms)) AS session_start, epoch_ms(max(event_ms)) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE eventCode = 'impression') AS impressions
FROM (SELECT *, sum(new_session) OVER (PARTITION BY uid ORDER BY event_ms ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT uid, event_ms, eventCode,
                   CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY uid ORDER BY event_ms) <= 1800000
                        THEN 0 ELSE 1 END AS new_session
            FROM timed WHERE uid IS NOT NULL AND event_ms IS NOT NULL))
GROUP BY uid, sid
"""
)

PLACEMENT_TRAFFIC_ANOMALIES_SQL = with_base(
    """
SELECT h.p, epoch_ms(h.hour_ms) AS hour, h.impressions, s.mean, s.stddev
FROM hourly h JOIN stats s USING (p)
WHERE h.impressions > s.mean + 4.0 * s.stddev
""",
    outcomes=True,
    ctes="""
hourly AS (
  SELECT p, impression_ms - impression_ms % 3600000 AS hour_ms, count(*) AS impressions
  FROM outcomes
  WHERE p IS NOT NULL AND impression_ms >= 1793577600000 AND impression_ms < 1794182400000
  GROUP BY ALL
),
stats AS (
  SELECT p, sum(impressions)::DOUBLE / 168.0 AS mean,
         sqrt(greatest(0.0, sum(impressions * impressions)::DOUBLE / 168.0
                            - (sum(impressions)::DOUBLE / 168.0) * (sum(impressions)::DOUBLE / 168.0))) AS stddev
  FROM hourly GROUP BY p HAVING sum(impressions) >= 100
)
""",
)


def shrunk_placement_view_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per placement: impressions, viewed and the view rate shrunk toward a fitted beta prior."""
    from adrates.operators.shrinkage import fit_beta_binomial, shrink_rates

    outcomes_ = _outcomes(spark, data_dir, ["p"]).filter(F.col("p").isNotNull())
    units = outcomes_.groupBy("p").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("viewed")).alias("k")
    )
    # The fit and the output both read the per-placement counts: write them
    # once to the checkpoint folder instead of recomputing the outcomes.
    checkpoint_root(spark)
    units = units.checkpoint(eager=True)
    a, b = fit_beta_binomial(units)
    shrunk = shrink_rates(units, a, b)
    return shrunk.select(
        "p", F.col("n").alias("impressions"), F.col("k").alias("viewed"), "smoothed_rate", "alpha", "beta"
    )


def view_rate_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of impressions viewed per label and category, with its 95% Wilson interval.

    Counts impressions (one per impression id) and those with a view, so the
    rate is a proper binomial share; thin segments get wide intervals and are
    not over-read.
    """
    imps = _outcomes(spark, data_dir).filter(F.col("p").isNotNull())
    dim = placements(spark, data_dir).select(F.col("placement").alias("_placement"), "category")
    joined = imps.withColumn("cleanUA", user_agent_label("userAgent")).join(dim,
                            F.col("p") == F.col("_placement"), "inner")
    counts = joined.groupBy("cleanUA", "category").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("viewed")).alias("viewed")
    )
    low, high = wilson_interval("viewed", "impressions")
    return counts.select(
        "cleanUA", "category", "impressions", "viewed",
        share_of("viewed", "impressions").alias("view_rate"), low.alias("rate_low"), high.alias("rate_high"),
    )


def view_latency_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank p50 and p90 of impression-to-view latency per ad server.

    The server is the one that logged the impression.  A server whose views
    arrive late or whose clock is off stands out against the others.
    """
    viewed = _outcomes(spark, data_dir, []).filter(F.col("viewed"))
    rows = viewed.select(server_of("impression_log_file").alias("server"), "view_latency_ms")
    q = exact_quantiles(rows, ["server"], "view_latency_ms", (0.5, 0.9))
    return q.select(
        "server",
        F.col("n").cast("bigint").alias("viewed_impressions"),
        F.col("q0").alias("p50_ms"),
        F.col("q1").alias("p90_ms"),
    )


# Impressions of one creative per cookie and UTC day above which delivery broke its cap.
FREQUENCY_CAP = 10


def creative_frequency_breaches(spark: SparkSession, data_dir: str, cap: int = FREQUENCY_CAP) -> DataFrame:
    """Cookie, creative and UTC day triples served more than ``cap`` impressions.

    One aggregation with partial combine over impressions (one per impression
    id), so a crawler cookie costs a few partial rows per task.
    """
    imps = _outcomes(spark, data_dir, ["uid", "c"]).filter(F.col("uid").isNotNull() & F.col("c").isNotNull())
    daily = imps.groupBy(utc_day_of_millis("impression_ms").alias("event_day"), "uid", "c").agg(
        F.count(F.lit(1)).alias("impressions")
    )
    return daily.filter(F.col("impressions") > cap)


# Impressions before this instant train the view model; later ones are scored.
MODEL_SPLIT = dt.datetime(2026, 11, 7, tzinfo=dt.timezone.utc)


def view_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions with the view label and the model's raw features."""
    from adrates.operators.creatives import join_creatives
    from adrates.operators.placements import first_category
    from adrates.sources import tables

    imps = _outcomes(spark, data_dir)
    cats = first_category(placements(spark, data_dir)).select(F.col("placement").alias("_placement"), "category")
    with_cat = imps.join(cats, F.col("p") == F.col("_placement"), "left")
    with_format = join_creatives(with_cat, tables.creatives(spark, data_dir), "left", ("ad_format",))
    return with_format.select(
        "imp",
        "impression_ms",
        F.col("viewed").cast("double").alias("label"),
        "category",
        user_agent_label("userAgent").alias("cleanUA"),
        F.lower(F.col("ad_format")).alias("ad_format"),
        F.floor(F.pmod(F.col("impression_ms"), F.lit(86_400_000)) / F.lit(3_600_000)).cast("int").alias("hour"),
    )


def view_probability_model(spark: SparkSession, data_dir: str, split: dt.datetime = MODEL_SPLIT) -> DataFrame:
    """Train on impressions before ``split`` and score every later impression."""
    from adrates.operators.view_model import fit_view_model, score, with_feature_columns

    split_ms = int(split.timestamp() * 1000)
    # Fitting and scoring both read the features many times: write them once.
    checkpoint_root(spark)
    rows, feature_cols = with_feature_columns(view_model_features(spark, data_dir).checkpoint())
    train = rows.filter(F.col("impression_ms") < split_ms)
    model = fit_view_model(train, feature_cols)
    return score(model, rows.filter(F.col("impression_ms") >= split_ms)).select("imp", "probability")


# Wilson bounds in SQL over columns ``k`` (viewed) and ``n`` (impressions).
def _wilson_sql(sign: str) -> str:
    z = repr(Z_95)
    n = "n::DOUBLE"
    p = f"(k::DOUBLE / {n})"
    centre = f"(({p} + {z} * {z} / (2 * {n})) / (1 + {z} * {z} / {n}))"
    half = f"({z} * sqrt({p} * (1 - {p}) / {n} + {z} * {z} / (4 * {n} * {n})) / (1 + {z} * {z} / {n}))"
    bound = f"{centre} {sign} {half}"
    return f"greatest(0.0, least({p}, {bound}))" if sign == "-" else f"least(1.0, greatest({p}, {bound}))"


VIEW_RATE_CONFIDENCE_INTERVALS_SQL = with_base(
    f"""
SELECT cleanUA, category, n AS impressions, k AS viewed, k::DOUBLE / n::DOUBLE AS view_rate,
       {_wilson_sql('-')} AS rate_low, {_wilson_sql('+')} AS rate_high
FROM (SELECT {LABEL_SQL} AS cleanUA, pl.category, count(*) AS n, count(*) FILTER (WHERE o.viewed) AS k
      FROM outcomes o JOIN placements pl ON o.p = pl.placement
      GROUP BY ALL)
""",
    outcomes=True,
)

VIEW_LATENCY_BY_SERVER_SQL = with_base(
    f"""
SELECT server, any_value(n) AS viewed_impressions, {_nearest_rank('0.5')} AS p50_ms, {_nearest_rank('0.9')} AS p90_ms
FROM (SELECT server, v, row_number() OVER (PARTITION BY server ORDER BY v) AS rn,
             count(*) OVER (PARTITION BY server) AS n
      FROM (SELECT CASE WHEN contains(impression_log_file, 'logs/')
                        THEN regexp_extract(impression_log_file, 'logs/([^/]*)', 1) END AS server,
                   view_latency_ms AS v
            FROM outcomes WHERE viewed))
GROUP BY server
""",
    outcomes=True,
)

CREATIVE_FREQUENCY_BREACHES_SQL = with_base(
    f"""
SELECT {day_of('impression_ms')} AS event_day, uid, c, count(*) AS impressions
FROM outcomes WHERE uid IS NOT NULL AND c IS NOT NULL
GROUP BY ALL
HAVING count(*) > {FREQUENCY_CAP}
""",
    outcomes=True,
)
