"""Parsing, labelling and placement queries: what the raw inputs hold and lose.

These are the report's intermediate tables and the diagnostics a data team
looks at when counts move: line statuses, rejects, agents that no rule knows,
placements that do not join and placements listed more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrates.functions.agents import DEFAULT_RULES, OTHER_LABEL, matching_rule_labels, user_agent_label
from adrates.functions.parsing import STATUSES, server_of, strip_line_end
from adrates.operators.cleaning import SENTINELS
from adrates.operators.line_patterns import line_patterns
from adrates.operators.parse import parse_log_lines, status_counts
from adrates.operators.placements import parse_placement_lines, placement_rejects as reject_placements, placement_summary
from adrates.operators.quarantine import log_line_rejects as reject_log_lines, reject_summary as summarise_rejects
from adrates.operators.topk import top_k
from adrates.operators.word_sets import closed_word_sets
from adrates.plans.common import complete_records, events, placements
from adrates.plans.oracle_sql import LABEL_SQL, with_base
from adrates.sources import tables
from adrates.workspace import checkpoint_root

RECORD_COLUMNS = ("log_file", "log_offset", "p", "userAgent", "eventCode")


def parse_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of named string fields per parsable landed line."""
    return events(spark, data_dir)


def log_line_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per status; exactly one row per status, zeros included."""
    parsed = parse_log_lines(tables.ad_log_lines(spark, data_dir), keys=(), carry=())
    counts = status_counts(parsed)
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).alias("lines")) for s in STATUSES]))
    )


def line_status_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad server: lines landed and how many are ok, empty or malformed."""
    parsed = parse_log_lines(tables.ad_log_lines(spark, data_dir), keys=(), carry=("log_file",))
    counts = status_counts(parsed.withColumn("server", server_of("log_file")), ["server"])
    return counts.select("server", "lines", *STATUSES)


def complete_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records with placement, agent and event code all present."""
    return complete_records(events(spark, data_dir, ("p", "userAgent", "eventCode"))).select(*RECORD_COLUMNS)


def records_without_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete records minus those holding an empty or ``-`` placeholder."""
    parsed = events(spark, data_dir, ("p", "userAgent", "eventCode"))
    return complete_records(parsed, SENTINELS).select(*RECORD_COLUMNS)


def _agent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    records = complete_records(events(spark, data_dir, ("p", "userAgent", "eventCode"), carry=()))
    return records.groupBy("userAgent").agg(F.count(F.lit(1)).alias("records"))


def user_agent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct agent with its label and record count (labelled once per agent)."""
    counts = _agent_counts(spark, data_dir)
    return counts.select("userAgent", user_agent_label("userAgent").alias("cleanUA"), "records")


def user_agent_rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents matched by two or more rules: all matching labels in rule order, and the winner."""
    counts = _agent_counts(spark, data_dir).withColumn("rules", matching_rule_labels("userAgent"))
    return counts.filter(F.size("rules") >= 2).select(
        "userAgent", "rules", F.get("rules", 0).alias("cleanUA"), "records"
    )


def user_agent_rule_candidates(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Word combinations that recur in agents no rule recognises, to write new labelling rules from.

    ``labelled_records`` tells how many records that have a label today a rule on these words would also match.
    """
    words = F.regexp_extract_all("userAgent", F.lit(r"(?<![\p{L}\p{Nd}])\p{L}[\p{L}\p{Nd}]*+"), F.lit(0))
    checkpoint_root(spark)
    agents = user_agent_labels(spark, data_dir).select(
        words.alias("words"), "records", (F.col("cleanUA") == OTHER_LABEL).alias("target")
    ).checkpoint(eager=True)
    return closed_word_sets(agents, min_share).withColumn("words", F.array_join("words", " "))


def top_unclassified_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty most frequent agents labelled ``Other``."""
    other = user_agent_labels(spark, data_dir).filter(F.col("cleanUA") == "Other")
    return top_k(other, 50, [F.col("records").desc(), F.col("userAgent").asc()]).select(
        "rank", "userAgent", "records"
    )


def placement_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid placement lines as ``line_no, placement, category``."""
    return placements(spark, data_dir)


def placement_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placement lines that do not split into exactly two fields."""
    return reject_placements(tables.placement_lines(spark, data_dir))


def log_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed log lines with file, offset, stage, reason and the line as stored."""
    parsed = parse_log_lines(tables.ad_log_lines(spark, data_dir), keys=(),
                             carry=("log_file", "log_offset", "log_line"))
    return reject_log_lines(parsed)


def malformed_line_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined log lines summed up as at most a hundred text patterns, each with an example."""
    checkpoint_root(spark)
    text = log_line_rejects(spark, data_dir).select(strip_line_end("record").alias("text"))
    return line_patterns(text.checkpoint(eager=True))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject counts per stage and reason across the log and the placement file."""
    return summarise_rejects(log_line_rejects(spark, data_dir), placement_rejects(spark, data_dir))


def unmatched_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placement ids in complete records that no valid placement line has, with records lost."""
    records = complete_records(events(spark, data_dir, ("p", "userAgent", "eventCode"), carry=()))
    per_p = records.groupBy("p").agg(F.count(F.lit(1)).alias("records"))
    known = placements(spark, data_dir).select(F.col("placement").alias("p")).filter(F.col("p").isNotNull())
    return per_p.join(known.distinct(), "p", "left_anti").select("p", "records")


def multi_category_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placements with two or more valid lines, their sorted categories and a null flag."""
    summary = placement_summary(placements(spark, data_dir))
    return summary.filter(F.col("lines") >= 2).select("placement", "lines", "categories", "has_null")


def event_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event code as logged (null included) with its line count."""
    parsed = events(spark, data_dir, ("eventCode",), carry=())
    return parsed.groupBy("eventCode").agg(F.count(F.lit(1)).alias("lines"))


def approx_top_user_agents(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Agents holding at least ``min_share`` of complete records, found in one sketch pass.

    Tasks build frequent-items sketches that merge into one, so memory does
    not grow with the number of agents.  The error of a count is well below a
    quarter of ``min_share``: every agent at or above that share is found, and
    none below half of it.
    """
    from adrates.operators.sketches import heavy_hitters

    records = complete_records(events(spark, data_dir, ("p", "userAgent", "eventCode"), carry=()))
    hitters = heavy_hitters(records, "userAgent", min_share)
    return hitters.select(
        "userAgent", user_agent_label("userAgent").alias("cleanUA"), F.col("estimate").alias("records_estimate")
    )


def sample_log_lines_per_server(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                                seed: int = 20261102) -> DataFrame:
    """A reproducible Bernoulli sample of landed lines, each row decided independently."""
    # A hash of the row's place in the stored files decides, so the sample is the
    # same on any cluster, and repeated rows are decided separately.
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    lines = tables.read_table(spark, data_dir, "ad_log_lines")
    sampled = lines.filter(F.pmod(place, F.lit(1 << 53)) < F.lit(int(fraction * (1 << 53))))
    return sampled.select(server_of("log_file").alias("server"), "log_file", "log_offset", "log_line", "received_at")


# -- reference SQL (DuckDB) -------------------------------------------------------

PARSE_LOG_EVENTS_SQL = with_base(
    "SELECT log_file, log_offset, ts, p, c, imp, uid, userAgent, eventCode FROM events"
)

LOG_LINE_STATUS_COUNTS_SQL = with_base("""
SELECT s.status, CAST(count(st.status) AS BIGINT) AS lines
FROM (VALUES ('ok'), ('empty'), ('malformed')) AS s(status)
LEFT JOIN statused st ON st.status = s.status
GROUP BY s.status
""")

LINE_STATUS_BY_SERVER_SQL = with_base("""
SELECT CASE WHEN contains(log_file, 'logs/') THEN regexp_extract(log_file, 'logs/([^/]*)', 1) END AS server,
       count(*) AS lines,
       count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'empty') AS empty,
       count(*) FILTER (WHERE status = 'malformed') AS malformed
FROM statused GROUP BY 1
""")

COMPLETE_LOG_RECORDS_SQL = with_base(
    "SELECT log_file, log_offset, p, userAgent, eventCode FROM complete"
)

RECORDS_WITHOUT_SENTINELS_SQL = with_base("""
SELECT log_file, log_offset, p, userAgent, eventCode FROM complete
WHERE p NOT IN ('', '-') AND userAgent NOT IN ('', '-') AND eventCode NOT IN ('', '-')
""")

USER_AGENT_LABELS_SQL = with_base(f"""
SELECT userAgent, {LABEL_SQL} AS cleanUA, count(*) AS records FROM complete GROUP BY userAgent
""")

TOP_UNCLASSIFIED_USER_AGENTS_SQL = with_base(f"""
SELECT CAST(row_number() OVER (ORDER BY records DESC, userAgent) AS INTEGER) AS rank, userAgent, records
FROM (SELECT userAgent, count(*) AS records FROM complete
      WHERE {LABEL_SQL} = 'Other' GROUP BY userAgent)
QUALIFY rank <= 50
""")

PLACEMENT_CATEGORIES_SQL = with_base("SELECT line_no, placement, category FROM placements")

PLACEMENT_REJECTS_SQL = with_base("""
SELECT line_no, 'placement' AS stage, 'field count' AS reason, line AS record
FROM placement_fields WHERE len(f) <> 2
""")

LOG_LINE_REJECTS_SQL = with_base("""
SELECT log_file, log_offset, 'log' AS stage, 'malformed' AS reason, log_line AS record
FROM statused WHERE status = 'malformed'
""")

REJECT_SUMMARY_SQL = with_base("""
SELECT stage, reason, count(*) AS records FROM (
  SELECT 'log' AS stage, 'malformed' AS reason FROM statused WHERE status = 'malformed'
  UNION ALL
  SELECT 'placement', 'field count' FROM placement_fields WHERE len(f) <> 2
) GROUP BY ALL
""")

UNMATCHED_PLACEMENTS_SQL = with_base("""
SELECT p, count(*) AS records FROM complete
WHERE p NOT IN (SELECT placement FROM placements WHERE placement IS NOT NULL)
GROUP BY p
""")

MULTI_CATEGORY_PLACEMENTS_SQL = with_base("""
SELECT placement, count(*) AS lines,
       coalesce(list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))), []) AS categories,
       bool_or(category IS NULL) AS has_null
FROM placements GROUP BY placement HAVING count(*) >= 2
""")

def _rules_list_sql() -> str:
    arms = ", ".join(
        f"CASE WHEN contains(userAgent, '{os}') AND contains(userAgent, '{br}') THEN '{os}/{br}' END"
        for os, br in DEFAULT_RULES
    )
    return f"list_filter([{arms}], lambda x: x IS NOT NULL)"


USER_AGENT_RULE_OVERLAPS_SQL = with_base(f"""
SELECT userAgent, rules, rules[1] AS cleanUA, records
FROM (SELECT userAgent, {_rules_list_sql()} AS rules, count(*) AS records FROM complete GROUP BY userAgent)
WHERE len(rules) >= 2
""")

EVENT_CODE_COUNTS_SQL = with_base("SELECT eventCode, count(*) AS lines FROM events GROUP BY eventCode")
