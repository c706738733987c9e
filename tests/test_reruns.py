"""Reruns, refusals and choices that must not depend on the cluster."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adrates.operators.report import lenient_code
from adrates.plans import inventory, report
from adrates.sources import tables

from conftest import assert_same_rows


def test_lenient_codes_ignore_any_white_space(spark):
    # Codes made up for the test.
    rows = spark.createDataFrame([("view\t",), (" View\r",), ("\n106",), ("vi ew",), (None,)], "eventCode string")
    assert [r[0] for r in rows.select(lenient_code(["view", "106"])).collect()] == [True, True, True, False, None]


def test_sample_does_not_depend_on_splits(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    take = lambda: inventory.sample_log_lines_per_server(spark, data_dir, fraction=0.05).collect()
    whole = take()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
        assert_same_rows(take(), whole)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert 0.03 < len(whole) / tables.ad_log_lines(spark, data_dir).count() < 0.07


def test_refused_report_leaves_nothing(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    os.makedirs(f"{scratch_dir}/report")
    with pytest.raises(FileExistsError):
        report.run_view_rate_report(
            spark, tables.ad_log_lines(spark, data_dir), tables.placement_lines(spark, data_dir),
            f"{scratch_dir}/report", f"{scratch_dir}/log_rejects", f"{scratch_dir}/placement_rejects",
        )
    assert os.listdir(scratch_dir) == ["report"]


def test_report_by_day_replaces_its_days(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    first = report.run_view_rate_report_by_day(spark, data_dir, f"{scratch_dir}/days").collect()
    again = report.run_view_rate_report_by_day(spark, data_dir, f"{scratch_dir}/days").collect()
    assert_same_rows(again, first)


def test_heaviest_cookies_sort_no_user_agents(spark, data_root):
    from adrates.plans.impressions import _outcomes

    plan = _outcomes(spark, f"{data_root}/sf0.001", ["uid"])._jdf.queryExecution().optimizedPlan().toString()
    assert "userAgent" not in next(line for line in plan.splitlines() if "Aggregate [" in line)


def test_report_plan_shuffles_no_log_text(spark, data_root):
    plan = report.view_rate_report(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning" not in plan
    assert "BroadcastHashJoin" in plan
