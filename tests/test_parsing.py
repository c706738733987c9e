"""Line parsing, agent labels, rate formatting and placement lines, on hand-written rows.

All log lines, agents and placement lines below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adrates.functions.agents import DEFAULT_RULES, matching_rule_labels, rule_label, user_agent_label
from adrates.functions.rates import format_percent, view_rate_value
from adrates.operators.parse import parse_log_lines
from adrates.operators.placements import parse_placement_lines, placement_rejects

# [line, status, p, userAgent, eventCode]
PARSE_CASES = [
    ["p=1,userAgent=Windows MSIE,eventCode=view", "ok", "1", "Windows MSIE", "view"],
    ["eventCode=view,c=9,p=1,userAgent=x", "ok", "1", "x", "view"],
    ["p=1,p=2,userAgent=x,eventCode=view", "ok", "2", "x", "view"],
    ["p=1,userAgent=a=b,eventCode=view", "ok", "1", "a", "view"],
    ["p=1,userAgent==b,eventCode=view", "ok", "1", "", "view"],
    ["p=1,userAgent=x,eventCode=view=", "ok", "1", "x", "view"],
    ["p=1,userAgent=x,eventCode=view,,", "ok", "1", "x", "view"],
    ["p=1,eventCode=view", "ok", "1", None, "view"],
    ["p=1, userAgent=x,eventCode=view ", "ok", "1", None, "view "],
    ["P=1,userAgent=x,eventCode=view", "ok", None, "x", "view"],
    ["xp=5,userAgent=p=7,eventCode=view", "ok", None, "p", "view"],
    ["=z,p=1,userAgent=-,eventCode=view", "ok", "1", "-", "view"],
    ["p=1,userAgent=x,eventCode=view\r", "ok", "1", "x", "view"],
    ["p=1,userAgent=x,eventCode=view\r\r", "ok", "1", "x", "view\r"],
    ["p=1,userAgent=M%C3%BAsica Ünï,eventCode=view", "ok", "1", "M%C3%BAsica Ünï", "view"],
    [",,,", "empty", None, None, None],
    [",,,\r", "empty", None, None, None],
    ["", "malformed", None, None, None],
    ["\r", "malformed", None, None, None],
    ["   ", "malformed", None, None, None],
    ["=", "malformed", None, None, None],
    ["p=1,,userAgent=x,eventCode=view", "malformed", None, None, None],
    [",p=1,userAgent=x,eventCode=view", "malformed", None, None, None],
    ["p=1,userAgent=,eventCode=view", "malformed", None, None, None],
    ["p=1,userAgent=x,eventCode=view,c==", "malformed", None, None, None],
    ["p=1,userAgent=x,eventCode=view,sid=", "malformed", None, None, None],
    ["p=1,userAgent=Linux (KHTML, like Gecko) Chrome,eventCode=view", "malformed", None, None, None],
]

# [userAgent, label, number of matching rules]
UA_CASES = [
    ["Mozilla/5.0 (Windows NT 6.1; rv:25.0) Gecko Firefox/25.0", "Windows/Firefox", 1],
    ["Mozilla/5.0 (compatible; MSIE 10.0; Windows NT 6.2)", "Windows/MSIE", 1],
    ["Mozilla/5.0 (Windows NT 6.1) AppleWebKit Chrome/30.0 Safari/537.36", "Windows/Chrome", 1],
    ["Mozilla/5.0 (iPhone; CPU iPhone OS 7_0 like Mac OS X) Safari/9537.53", "OS X/Safari", 1],
    ["Mozilla/5.0 (SmartTV) AppleWebKit/531.2", "SmartTV/WebKit", 1],
    ["Firefox on Linux", "Linux/Firefox", 1],
    ["Mozilla/5.0 (Windows NT 6.1) Version/5.1 Safari/534.57", "Other", 0],
    ["Opera/9.80 (BlackBerry; Opera Mini/7.0)", "Other", 0],
    ["windows firefox", "Other", 0],
    ["-", "Other", 0],
    ["", "Other", 0],
    ["Mozilla/5.0 (Linux; Android 4.3) Chrome/30.0 Mobile Safari/537.36", "Android/Chrome", 2],
    ["Mozilla/5.0 (Macintosh; Intel Mac OS X 10_9) Chrome/30.0 Safari/537.36", "OS X/Chrome", 2],
    ["Mozilla/4.0 (compatible; MSIE 6.0; Windows NT 5.1) Opera 8.50", "Windows/Opera", 2],
    ["Mozilla/5.0 (iPad; CPU OS 7_0 like Mac OS X) CriOS/30.0 Safari/8536.25", "OS X/Safari", 2],
]

# [viewCt, impCt, viewRate]
RATE_CASES = [
    ["1", "3", "33.33%"],
    ["2", "3", "66.67%"],
    ["1", "32", "3.13%"],
    ["23", "160", "14.37%"],
    ["0", "5", "0.00%"],
    ["25", "2", "1250.00%"],
    [None, "5", None],
    ["x", "5", None],
    ["1", "0", None],
]


def test_parse_cases(spark):
    rows = [(f"f{i}", i, case[0]) for i, case in enumerate(PARSE_CASES)]
    df = spark.createDataFrame(rows, "log_file string, log_offset long, log_line string")
    parsed = parse_log_lines(df, ("p", "userAgent", "eventCode")).orderBy("log_offset").collect()
    assert len(parsed) == len(PARSE_CASES)
    for row, case in zip(parsed, PARSE_CASES):
        assert [row["status"], row["p"], row["userAgent"], row["eventCode"]] == case[1:], case[0]


def test_user_agent_labels(spark):
    generated = [[f"{os} {br}", rule_label((os, br)), None] for os, br in DEFAULT_RULES]
    cases = UA_CASES + generated
    df = spark.createDataFrame([(c[0],) for c in cases] + [(None,)], "ua string")
    out = df.select("ua", user_agent_label("ua").alias("label"), matching_rule_labels("ua").alias("rules")).collect()
    for row, case in zip(out, cases):
        assert row["label"] == case[1], case[0]
        if case[2] is not None:
            assert len(row["rules"]) == case[2], case[0]
            if case[2]:
                assert row["rules"][0] == case[1]
    assert out[-1]["label"] == "Other" and out[-1]["rules"] == []


def test_rate_formatting(spark):
    df = spark.createDataFrame([tuple(c[:2]) for c in RATE_CASES], "v string, i string")
    out = df.select(format_percent(view_rate_value("v", "i")).alias("r")).collect()
    assert [r["r"] for r in out] == [c[2] for c in RATE_CASES]


@pytest.mark.parametrize(
    "line, fields",
    [
        ("1,News", ("1", "News")),
        ("12345,", ("12345", None)),
        (",Sports", (None, "Sports")),
        ("12,Música\r", ("12", "Música")),
        ("﻿placement,category", ("﻿placement", "category")),
        ("012, Video ", ("012", " Video ")),
        ("5", None),
        ("", None),
        ("6,A,B", None),
        ('1,"A, B"', None),
    ],
)
def test_placement_lines(spark, line, fields):
    df = spark.createDataFrame([(1, line)], "line_no long, line string")
    valid = parse_placement_lines(df).collect()
    rejected = placement_rejects(df).collect()
    if fields is None:
        assert valid == [] and len(rejected) == 1
        assert (rejected[0]["stage"], rejected[0]["reason"], rejected[0]["record"]) == ("placement", "field count", line)
    else:
        assert rejected == [] and (valid[0]["placement"], valid[0]["category"]) == fields


def test_empty_input_gives_empty_statuses(spark):
    df = spark.createDataFrame([], "log_file string, log_offset long, log_line string")
    assert parse_log_lines(df).count() == 0
    assert parse_log_lines(df).select(F.col("status")).schema.fields[0].dataType.simpleString() == "string"
