"""Reference SQL, in DuckDB's dialect, for the queries whose result SQL can state.

Each constant is a complete ``WITH ...`` query over the tables registered as
views under their own names.  The fragments below restate the parsing,
labelling and placement rules of :mod:`adrates.functions` in SQL, so a test can
compare a Spark plan with an independent engine on the same tables.
"""

from __future__ import annotations

from adrates.functions.agents import DEFAULT_RULES, OTHER_LABEL, rule_label


def _label_case(agent: str) -> str:
    arms = " ".join(
        f"WHEN contains({agent}, '{os}') AND contains({agent}, '{br}') THEN '{rule_label((os, br))}'"
        for os, br in DEFAULT_RULES
    )
    return f"CASE {arms} ELSE '{OTHER_LABEL}' END"


def _key(key: str) -> str:
    return (
        f"CASE WHEN status = 'ok' THEN split_part("
        f"list_filter(tokens, lambda t: starts_with(t, '{key}='))[-1], '=', 2) END AS {key}"
    )


LABEL_SQL = _label_case("userAgent")

# Shared CTEs: parsed lines with status, ok events, complete records, placements,
# labelled records and records joined to categories.
BASE_CTES = f"""
stripped AS (
  SELECT *, CASE WHEN ends_with(log_line, chr(13)) THEN left(log_line, length(log_line) - 1)
                 ELSE log_line END AS l
  FROM {{source}}
),
tokenised AS (
  SELECT *, rtrim(l, ',') AS body, string_split(rtrim(l, ','), ',') AS tokens FROM stripped
),
statused AS (
  SELECT *, CASE WHEN l = '' THEN 'malformed'
                 WHEN body = '' THEN 'empty'
                 WHEN len(list_filter(tokens, lambda t: NOT regexp_matches(t, '=[^=]'))) > 0 THEN 'malformed'
                 ELSE 'ok' END AS status
  FROM tokenised
),
parsed_lines AS (
  SELECT log_file, log_offset, log_line, received_at, status,
         {_key('ts')}, {_key('p')}, {_key('c')}, {_key('imp')}, {_key('uid')},
         {_key('userAgent')}, {_key('eventCode')}
  FROM statused
),
events AS (
  SELECT log_file, log_offset, received_at, ts, p, c, imp, uid, userAgent, eventCode
  FROM parsed_lines WHERE status = 'ok'
),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(ts, '[0-9]{{1,18}}') THEN CAST(ts AS BIGINT) END AS event_ms
  FROM events
),
complete AS (
  SELECT * FROM timed WHERE p IS NOT NULL AND userAgent IS NOT NULL AND eventCode IS NOT NULL
),
labelled AS (
  SELECT *, {LABEL_SQL} AS cleanUA FROM complete
),
placement_fields AS (
  SELECT line_no, line,
         string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS f
  FROM placement_lines
),
placements AS (
  SELECT line_no, NULLIF(f[1], '') AS placement, NULLIF(f[2], '') AS category
  FROM placement_fields WHERE len(f) = 2
),
ewc AS (
  SELECT lb.*, pl.category, pl.line_no AS placement_line_no
  FROM labelled lb JOIN placements pl ON lb.p = pl.placement
)
"""


# Impressions with their first-impression fields and view/click outcomes.
OUTCOME_CTES = """
timed_rows AS (
  SELECT * FROM timed WHERE event_ms IS NOT NULL AND imp IS NOT NULL
),
first_impression AS (
  SELECT * FROM timed_rows WHERE eventCode = 'impression'
  QUALIFY row_number() OVER (PARTITION BY imp ORDER BY event_ms, received_at, log_file, log_offset) = 1
),
imp_flags AS (
  SELECT imp, bool_or(eventCode = 'view') AS viewed, bool_or(eventCode = 'click') AS clicked,
         min(event_ms) FILTER (WHERE eventCode = 'view') AS first_view_ms
  FROM timed_rows GROUP BY imp
),
outcomes AS (
  SELECT f.imp, epoch_ms(f.event_ms) AS impression_time, f.p, f.c, f.uid, f.userAgent,
         g.viewed, g.clicked, g.first_view_ms - f.event_ms AS view_latency_ms, f.event_ms AS impression_ms,
         f.log_file AS impression_log_file
  FROM first_impression f JOIN imp_flags g USING (imp)
)
"""


def with_base(body: str, source: str = "ad_log_lines", outcomes: bool = False, ctes: str = "") -> str:
    """A full query: the shared CTEs over ``source`` (a table or subquery), any extra ``ctes``, then ``body``."""
    all_ctes = BASE_CTES.replace("{source}", source).strip()
    if outcomes:
        all_ctes += ",\n" + OUTCOME_CTES.strip()
    if ctes:
        all_ctes += ",\n" + ctes.strip()
    return f"WITH {all_ctes}\n{body.strip()}\n"


def ratio_pct(part: str, whole: str) -> str:
    """``100 * part / whole`` as a double, null when ``whole`` is zero."""
    return f"CASE WHEN {whole} <> 0 THEN 100.0::DOUBLE * {part}::DOUBLE / {whole}::DOUBLE END"


def day_of(ms: str) -> str:
    return f"CAST(epoch_ms({ms}) AS DATE)"


CREATIVE_MATCH = "regexp_full_match(c, '[0-9]{1,18}') AND TRY_CAST(c AS BIGINT) = cr.creative_id"

# Lines counted once per (log_file, log_offset).
DEDUPLICATED_LINES = "(SELECT DISTINCT ON (log_file, log_offset) * FROM ad_log_lines)"


# Java-style "%.2f%%" of a double rate: shortest decimal form, then half-up to two places.
def percent_text(rate: str) -> str:
    return f"CAST(CAST(CAST({rate} AS VARCHAR) AS DECIMAL(18, 2)) AS VARCHAR) || '%'"


def report_select(source: str, keys: str = "", view: str = "eventCode = 'view'",
                  imp: str = "eventCode = 'impression'") -> str:
    lead = f"{keys}, " if keys else ""
    return f"""
SELECT {lead}cleanUAView, categoryView, viewCt, impCt,
       {percent_text('CAST(viewCt AS DOUBLE) / CAST(impCt AS DOUBLE) * 100')} AS viewRate
FROM (
  SELECT {lead}cleanUA AS cleanUAView, category AS categoryView,
         count(*) FILTER (WHERE {view}) AS viewCt,
         count(*) FILTER (WHERE {imp}) AS impCt
  FROM {source}
  GROUP BY ALL
)
WHERE viewCt > 0 AND impCt > 0
"""
