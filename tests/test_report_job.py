"""The report job end to end on small files: TSV bytes, order, rejects and overwrite refusal.

The log and placement lines are made up for the tests.
"""

from __future__ import annotations

import glob
import os

import pytest

from adrates.operators.report import fused_report, two_branch_report
from adrates.plans.common import complete_records
from adrates.operators.parse import parsed_events
from adrates.operators.placements import join_category, parse_placement_lines
from adrates.operators.report import with_label
from adrates.plans.report import run_view_rate_report
from adrates.sources.tables import read_log_text, read_placement_text
from tests.conftest import assert_same_rows

GOLDEN_LOG = """p=1,userAgent=Windows Firefox,eventCode=impression
p=1,userAgent=Windows Firefox,eventCode=impression
p=2,userAgent=Windows Firefox,eventCode=impression
p=2,userAgent=Windows Firefox,eventCode=view
p=3,userAgent=OS X Safari,eventCode=impression
p=3,userAgent=OS X Safari,eventCode=view
p=3,userAgent=OS X Safari,eventCode=view
p=1,userAgent=-,eventCode=impression
p=1,userAgent=curl,eventCode=view
p=4,userAgent=Linux Opera,eventCode=impression
p=4,userAgent=Linux Opera,eventCode=impression
p=4,userAgent=Linux Opera,eventCode=view
p=1,userAgent=Windows MSIE,eventCode=impression
p=1,userAgent=Windows MSIE,eventCode=106
p=1,userAgent=SmartTV WebKit,eventCode=view
p=5,userAgent=Windows Firefox,eventCode=view
p=01,userAgent=Windows Firefox,eventCode=view
userAgent=Windows Firefox,eventCode=view
p=1,garbage
,,,
"""

GOLDEN_PLACEMENTS = "1,News\n2,News\n3,Sports\n3,Video\n4,\n5\n6,A,B\n"

GOLDEN_REPORT = [
    ("Linux/Opera", None, 1, 2, "50.00%"),
    ("OS X/Safari", "Sports", 2, 1, "200.00%"),
    ("OS X/Safari", "Video", 2, 1, "200.00%"),
    ("Other", "News", 1, 1, "100.00%"),
    ("Windows/Firefox", "News", 1, 3, "33.33%"),
]


@pytest.fixture()
def golden_files(scratch_dir):
    log_path = os.path.join(scratch_dir, "events.log")
    placement_path = os.path.join(scratch_dir, "placements.csv")
    with open(log_path, "w", encoding="utf-8") as fh:
        fh.write(GOLDEN_LOG)
    with open(placement_path, "w", encoding="utf-8") as fh:
        fh.write(GOLDEN_PLACEMENTS)
    return scratch_dir, log_path, placement_path


def test_golden_report_files(spark, golden_files):
    root, log_path, placement_path = golden_files
    lines = read_log_text(spark, log_path)
    placements = read_placement_text(spark, placement_path)
    out = os.path.join(root, "report")
    report = run_view_rate_report(spark, lines, placements, out, f"{root}/log_rejects", f"{root}/placement_rejects")
    assert [tuple(r) for r in report.collect()] == GOLDEN_REPORT

    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{out}/part-*")))
    expected = "".join("\t".join("" if v is None else str(v) for v in row) + "\n" for row in GOLDEN_REPORT)
    assert text == expected

    log_rejects = spark.read.parquet(f"{root}/log_rejects").collect()
    assert [r["record"] for r in log_rejects] == ["p=1,garbage"]
    placement_rejects = spark.read.parquet(f"{root}/placement_rejects").orderBy("line_no").collect()
    assert [r["record"] for r in placement_rejects] == ["5", "6,A,B"]

    with pytest.raises(Exception):
        run_view_rate_report(spark, lines, placements, out, f"{root}/r2", f"{root}/r3")


def _golden_events(spark, golden_files, sentinels=()):
    _, log_path, placement_path = golden_files
    events = parsed_events(read_log_text(spark, log_path), ("p", "userAgent", "eventCode"))
    records = complete_records(events, sentinels)
    return join_category(with_label(records), parse_placement_lines(read_placement_text(spark, placement_path)))


def test_fused_equals_two_branch(spark, golden_files):
    events = _golden_events(spark, golden_files)
    assert_same_rows(fused_report(events).collect(), GOLDEN_REPORT, "fused")
    assert_same_rows(two_branch_report(events).collect(), GOLDEN_REPORT, "two-branch")


def test_sentinels_remove_placeholder_agent(spark, golden_files):
    rows = fused_report(_golden_events(spark, golden_files, ("", "-"))).collect()
    assert ("Other", "News", 1, 1, "100.00%") not in [tuple(r) for r in rows]


def test_empty_log_gives_empty_report(spark, scratch_dir):
    lines = spark.createDataFrame([], "log_file string, log_offset long, log_line string")
    placements = spark.createDataFrame([(1, "7,News")], "line_no long, line string")
    written = run_view_rate_report(
        spark, lines, placements, f"{scratch_dir}/report", f"{scratch_dir}/log_rejects",
        f"{scratch_dir}/placement_rejects",
    )
    assert written.count() == 0
    assert spark.read.parquet(f"{scratch_dir}/log_rejects").count() == 0
    assert spark.read.parquet(f"{scratch_dir}/placement_rejects").count() == 0
