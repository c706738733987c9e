"""The view-rate report and its variants.

Every variant reads raw log lines and the placement file, parses, drops
incomplete records, labels agents, joins categories through a checked
broadcast, and counts views and impressions per segment in one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrates.functions.parsing import utc_day_of_millis
from adrates.functions.rates import percent_of
from adrates.operators.cleaning import SENTINELS
from adrates.operators.report import (
    IMPRESSION_CODE,
    VIEW_CODE,
    fused_report,
    lenient_code,
    segment_counts as count_segments,
    sort_report,
)
from adrates.operators.parse import parse_log_lines
from adrates.operators.placements import join_category, parse_placement_lines, placement_rejects
from adrates.operators.quarantine import log_line_rejects, quarantine
from adrates.operators.report import with_label
from adrates.plans.common import categorised_events, complete_records, readable_times
from adrates.plans.oracle_sql import DEDUPLICATED_LINES, day_of, ratio_pct, report_select, with_base
from adrates.sources import sinks, tables
from adrates.workspace import checkpoint_root, run_folder

# Legacy numeric code some servers send for a view.
LEGACY_VIEW_CODE = "106"

# What a record or segment set aside at one of the report's later stages keeps.
STAGE_REJECT_FIELDS = "cleanUA string, category string, log_file string, log_offset bigint, viewCt bigint, impCt bigint"


def view_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, impressions and printed view rate per agent label and placement category."""
    return fused_report(categorised_events(spark, data_dir, carry=()))


def view_rate_report_without_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report when empty and ``-`` placeholders also count as missing values."""
    return fused_report(categorised_events(spark, data_dir, carry=(), sentinels=SENTINELS))


def view_rate_report_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report counting each landed ``(log_file, log_offset)`` once."""
    return fused_report(categorised_events(spark, data_dir, carry=(), deduplicate=True))


def view_rate_report_lenient_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with codes trimmed and case-folded, and the legacy code counted as a view."""
    return fused_report(
        categorised_events(spark, data_dir, carry=()),
        is_view=lenient_code([VIEW_CODE, LEGACY_VIEW_CODE]),
        is_impression=lenient_code([IMPRESSION_CODE]),
    )


def _dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = categorised_events(spark, data_dir, extra_keys=("ts",), carry=())
    return readable_times(events).withColumn("event_day", utc_day_of_millis("event_ms"))


def view_rate_report_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report per UTC event day, written with one partition for each day."""
    return run_view_rate_report_by_day(spark, data_dir, run_folder(spark, "report_by_day"))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """View and impression counts per segment, including one-sided segments."""
    return count_segments(categorised_events(spark, data_dir, carry=()))


def events_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, labelled records with their placement category."""
    return categorised_events(spark, data_dir).select(
        "log_file", "log_offset", "p", "userAgent", "eventCode", "cleanUA", "category"
    )


def daily_report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of a day whose counts changed after midnight UTC, when lines of that day still arrived."""
    events = readable_times(categorised_events(spark, data_dir, extra_keys=("ts",), carry=("received_at",)))
    rows = events.withColumn("event_day", utc_day_of_millis("event_ms"))
    midnight = (F.unix_date("event_day").cast("bigint") + 1) * 86_400_000_000
    in_time = F.unix_micros("received_at") < midnight
    is_view, is_impression = F.col("eventCode") == VIEW_CODE, F.col("eventCode") == IMPRESSION_CODE
    counts = rows.filter(is_view | is_impression).groupBy("event_day", "cleanUA", "category").agg(
        F.count_if(is_view & in_time).alias("first_views"),
        F.count_if(is_impression & in_time).alias("first_impressions"),
        F.count_if(is_view).alias("views"),
        F.count_if(is_impression).alias("impressions"),
    )
    changed = (F.col("views") != F.col("first_views")) | (F.col("impressions") != F.col("first_impressions"))
    return counts.filter(changed).select(
        "event_day", "cleanUA", "category",
        "first_views", "first_impressions", percent_of("first_views", "first_impressions").alias("first_view_rate"),
        "views", "impressions", percent_of("views", "impressions").alias("view_rate"),
    )


def report_stage_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without a category and segments with more views than impressions, set aside by the report job."""
    root = run_folder(spark, "checked_report")
    run_view_rate_report(
        spark, tables.ad_log_lines(spark, data_dir), tables.placement_lines(spark, data_dir),
        f"{root}/report", f"{root}/log_rejects", f"{root}/placement_rejects",
        join_checks=[("missing category", F.col("category").isNull())],
        count_checks=[("more views than impressions", F.col("viewCt") > F.col("impCt"))],
        stage_reject_path=f"{root}/stages",
    )
    schema = f"stage string, reason string, record struct<{STAGE_REJECT_FIELDS}>"
    return spark.read.schema(schema).parquet(f"{root}/stages/join", f"{root}/stages/count").select(
        "stage", "reason", "record.*"
    )


# -- jobs that write ------------------------------------------------------------


def _stage_record(*filled: str) -> Column:
    """What a rejected record or report row keeps; fields that its stage lacks are null."""
    names = {"cleanUA": "cleanUAView", "category": "categoryView"} if "viewCt" in filled else {}
    fields = [f.split() for f in STAGE_REJECT_FIELDS.split(", ")]
    return F.struct(*[
        (F.col(names.get(n, n)) if n in (*filled, "cleanUA", "category") else F.lit(None)).cast(kind).alias(n)
        for n, kind in fields
    ])


def run_view_rate_report(
    spark: SparkSession,
    log_lines: DataFrame,
    placement_file_lines: DataFrame,
    report_path: str,
    log_reject_path: str,
    placement_reject_path: str,
    mode: str = "errorifexists",
    persist_parsed: bool = False,
    join_checks: Sequence[tuple[str, Column]] = (),
    count_checks: Sequence[tuple[str, Column]] = (),
    stage_reject_path: str | None = None,
) -> DataFrame:
    """Run the report job end to end and return the written report.

    ``log_lines`` has ``log_file, log_offset, log_line``; ``placement_file_lines``
    has ``line_no, line``.  Malformed log lines and bad placement lines go to
    their reject folders, and the report continues without them.  The report
    is written tab-separated, headerless, sorted by label then category with
    nulls first; by default an existing report is never overwritten.

    ``join_checks`` and ``count_checks`` are ``(reason, failing condition)``
    pairs for joined records and for report rows.  What fails goes to the
    folders ``join`` and ``count`` of ``stage_reject_path`` and not into the report.
    """
    if (join_checks or count_checks) and not stage_reject_path:
        raise ValueError("checks need a stage_reject_path")
    if mode == "errorifexists":
        stages = [stage_reject_path] if stage_reject_path else []
        sinks.refuse_existing(spark, report_path, log_reject_path, placement_reject_path, *stages)
    keys = ("p", "userAgent", "eventCode")
    parsed = parse_log_lines(log_lines, keys, carry=("log_file", "log_offset", "log_line"))
    if persist_parsed:
        parsed = parsed.persist()
    try:
        sinks.write_parquet(placement_rejects(placement_file_lines), placement_reject_path, mode)
        sinks.write_parquet(log_line_rejects(parsed), log_reject_path, mode)
        records = complete_records(parsed.filter(F.col("status") == "ok"))
        joined = join_category(with_label(records), parse_placement_lines(placement_file_lines))
        if join_checks:
            joined, rejects = quarantine(joined, "join", join_checks, _stage_record("log_file", "log_offset"))
            sinks.write_parquet(rejects, f"{stage_reject_path}/join", mode)
        report = fused_report(joined)
        if count_checks:
            checkpoint_root(spark)
            report, rejects = quarantine(report.checkpoint(), "count", count_checks, _stage_record("viewCt", "impCt"))
            sinks.write_parquet(rejects, f"{stage_reject_path}/count", mode)
        sinks.write_tsv(sort_report(report), report_path, mode)
    finally:
        if persist_parsed:
            parsed.unpersist()
    return spark.read.schema(
        "cleanUAView string, categoryView string, viewCt bigint, impCt bigint, viewRate string"
    ).options(**sinks.TSV_OPTIONS).csv(report_path)


def run_view_rate_report_by_day(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Write the per-day report with one partition per event day; views and impressions fall on their own days.

    Rerunning replaces only the days present in the new result.
    """
    report = fused_report(_dated_events(spark, data_dir), extra_keys=("event_day",))
    sinks.write_partitions(report.repartition("event_day"), output_path, ["event_day"])
    return spark.read.schema(report.schema).parquet(output_path).select(*report.columns)


# -- reference SQL (DuckDB) -------------------------------------------------------

VIEW_RATE_REPORT_SQL = with_base(report_select("ewc"))

VIEW_RATE_REPORT_WITHOUT_SENTINELS_SQL = with_base(
    report_select("(SELECT * FROM ewc WHERE p NOT IN ('', '-') AND userAgent NOT IN ('', '-') "
                  "AND eventCode NOT IN ('', '-'))")
)

VIEW_RATE_REPORT_LENIENT_CODES_SQL = with_base(
    report_select(
        "ewc",
        view="lower(regexp_replace(eventCode, '^\\s+|\\s+$', '', 'g')) IN ('view', '106')",
        imp="lower(regexp_replace(eventCode, '^\\s+|\\s+$', '', 'g')) = 'impression'",
    )
)

VIEW_RATE_REPORT_BY_DAY_SQL = with_base(
    report_select("(SELECT *, CAST(epoch_ms(event_ms) AS DATE) AS event_day FROM ewc WHERE event_ms IS NOT NULL)",
                  keys="event_day")
)

VIEW_RATE_REPORT_DEDUPLICATED_SQL = with_base(report_select("ewc"), source=DEDUPLICATED_LINES)

SEGMENT_COUNTS_SQL = with_base("""
SELECT cleanUA, category,
       count(*) FILTER (WHERE eventCode = 'view') AS views,
       count(*) FILTER (WHERE eventCode = 'impression') AS impressions
FROM ewc WHERE eventCode IN ('view', 'impression')
GROUP BY ALL
""")

DAILY_REPORT_RESTATEMENTS_SQL = with_base(f"""
SELECT event_day, cleanUA, category, first_views, first_impressions,
       {ratio_pct('first_views', 'first_impressions')} AS first_view_rate,
       views, impressions, {ratio_pct('views', 'impressions')} AS view_rate
FROM (SELECT {day_of('event_ms')} AS event_day, cleanUA, category,
             count(*) FILTER (WHERE eventCode = 'view' AND in_time) AS first_views,
             count(*) FILTER (WHERE eventCode = 'impression' AND in_time) AS first_impressions,
             count(*) FILTER (WHERE eventCode = 'view') AS views,
             count(*) FILTER (WHERE eventCode = 'impression') AS impressions
      FROM (SELECT *, epoch_us(received_at) < (event_ms // 86400000 + 1) * 86400000000 AS in_time
            FROM ewc WHERE event_ms IS NOT NULL)
      GROUP BY ALL)
WHERE views <> first_views OR impressions <> first_impressions
""")

REPORT_STAGE_REJECTS_SQL = with_base("""
SELECT 'join' AS stage, 'missing category' AS reason, cleanUA, category, log_file, log_offset,
       NULL::BIGINT AS viewCt, NULL::BIGINT AS impCt
FROM ewc WHERE category IS NULL
UNION ALL
SELECT 'count', 'more views than impressions', cleanUA, category, NULL, NULL, views, impressions
FROM (SELECT cleanUA, category,
             count(*) FILTER (WHERE eventCode = 'view') AS views,
             count(*) FILTER (WHERE eventCode = 'impression') AS impressions
      FROM ewc WHERE category IS NOT NULL GROUP BY ALL)
WHERE impressions > 0 AND views > impressions
""")

EVENTS_WITH_CATEGORY_SQL = with_base("""
SELECT log_file, log_offset, p, userAgent, eventCode, cleanUA, category FROM ewc
""")
