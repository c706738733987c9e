"""Shared building blocks of the query plans: reading, parsing and enriching the log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrates.functions.parsing import LOG_KEYS, epoch_ms, millis_to_timestamp
from adrates.operators.cleaning import REPORT_FIELDS, drop_incomplete, drop_sentinels
from adrates.operators.parse import PROVENANCE, parse_log_lines, parsed_events
from adrates.operators.placements import join_category, parse_placement_lines
from adrates.operators.report import with_label
from adrates.sources import tables


def landed_lines(spark: SparkSession, data_dir: str, deduplicate: bool = False) -> DataFrame:
    """The landed log rows; with ``deduplicate`` one row per ``(log_file, log_offset)``."""
    lines = tables.ad_log_lines(spark, data_dir)
    if deduplicate:
        lines = lines.dropDuplicates(["log_file", "log_offset"])
    return lines


def events(spark: SparkSession, data_dir: str, keys: Sequence[str] = LOG_KEYS,
           carry: Sequence[str] = PROVENANCE, deduplicate: bool = False) -> DataFrame:
    """Parsed ``ok`` lines with the requested keys."""
    return parsed_events(landed_lines(spark, data_dir, deduplicate), keys, carry=carry)


def parsed_with_status(spark: SparkSession, data_dir: str, keys: Sequence[str] = LOG_KEYS,
                       carry: Sequence[str] = PROVENANCE) -> DataFrame:
    return parse_log_lines(tables.ad_log_lines(spark, data_dir), keys, carry=carry)


def complete_records(parsed: DataFrame, sentinels: Sequence[str] = ()) -> DataFrame:
    """Records carrying placement, agent and event code; optionally without placeholders."""
    return drop_sentinels(drop_incomplete(parsed, REPORT_FIELDS), REPORT_FIELDS, sentinels)


def placements(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_placement_lines(tables.placement_lines(spark, data_dir))


def categorised_events(
    spark: SparkSession,
    data_dir: str,
    extra_keys: Sequence[str] = (),
    carry: Sequence[str] = PROVENANCE,
    sentinels: Sequence[str] = (),
    deduplicate: bool = False,
) -> DataFrame:
    """Complete, labelled records joined to their placement categories.

    Parses only ``p, userAgent, eventCode`` plus ``extra_keys``.  With
    ``deduplicate`` each landed ``(log_file, log_offset)`` counts once.  Rows
    sharing the pair are identical copies, so they parse and label alike:
    copies are dropped after labelling, which shuffles the narrow labelled
    records instead of the raw lines, and before the category join, which may
    repeat a record once per category line.
    """
    keys = [k for k in LOG_KEYS if k in set(REPORT_FIELDS) | set(extra_keys)]
    if not deduplicate:
        records = with_label(complete_records(events(spark, data_dir, keys, carry), sentinels))
        return join_category(records, placements(spark, data_dir))
    pair = list(PROVENANCE)
    kept = list(dict.fromkeys([*pair, *carry]))
    labelled = with_label(complete_records(events(spark, data_dir, keys, kept), sentinels))
    once = labelled.dropDuplicates(pair)
    dropped = [c for c in pair if c not in carry]
    return join_category(once.drop(*dropped), placements(spark, data_dir))


def labelled_records(spark: SparkSession, data_dir: str, extra_keys: Sequence[str] = (),
                     carry: Sequence[str] = PROVENANCE) -> DataFrame:
    """Complete, labelled records without the placement join."""
    keys = [k for k in LOG_KEYS if k in set(REPORT_FIELDS) | set(extra_keys)]
    return with_label(complete_records(events(spark, data_dir, keys, carry)))


def with_event_time(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``event_ms`` (epoch ms, null when ``ts`` is unreadable) and ``event_time``."""
    df = df.withColumn("event_ms", epoch_ms(ts_col))
    return df.withColumn("event_time", millis_to_timestamp("event_ms"))


def readable_times(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Rows whose ``ts`` reads as an in-range epoch-milliseconds time, with ``event_ms``/``event_time``."""
    return with_event_time(df, ts_col).filter(F.col("event_time").isNotNull())
