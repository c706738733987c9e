"""Laws the queries promise, checked on the sf0.01 tables, and the shape of key plans."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adrates.plans import impressions, inventory, report
from adrates.sources import tables


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_statuses_add_up(spark, data_dir):
    counts = {r["status"]: r["lines"] for r in inventory.log_line_status_counts(spark, data_dir).collect()}
    assert set(counts) == {"ok", "empty", "malformed"}
    assert sum(counts.values()) == tables.ad_log_lines(spark, data_dir).count()
    by_server = inventory.line_status_by_server(spark, data_dir).collect()
    assert all(r["ok"] + r["empty"] + r["malformed"] == r["lines"] for r in by_server)


def test_report_is_segments_with_both_counts(spark, data_dir):
    segs = {(r["cleanUA"], r["category"]): (r["views"], r["impressions"])
            for r in report.segment_counts(spark, data_dir).collect()}
    rep = {(r["cleanUAView"], r["categoryView"]): (r["viewCt"], r["impCt"])
           for r in report.view_rate_report(spark, data_dir).collect()}
    assert rep == {k: v for k, v in segs.items() if v[0] > 0 and v[1] > 0}


def test_lenient_counts_dominate(spark, data_dir):
    strict = {(r[0], r[1]): (r[2], r[3]) for r in report.view_rate_report(spark, data_dir).collect()}
    lenient = {(r[0], r[1]): (r[2], r[3]) for r in report.view_rate_report_lenient_codes(spark, data_dir).collect()}
    for key, (v, i) in strict.items():
        assert lenient[key][0] >= v and lenient[key][1] >= i


def test_report_ignores_partitioning(spark, data_dir):
    a = sorted(map(tuple, report.view_rate_report(spark, data_dir).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, report.view_rate_report(spark, data_dir).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_approx_top_user_agents_bounds(spark, data_dir):
    exact = inventory.user_agent_labels(spark, data_dir).collect()
    n = sum(r["records"] for r in exact)
    approx = {r["userAgent"]: r for r in inventory.approx_top_user_agents(spark, data_dir).collect()}
    for r in exact:
        if r["records"] >= 0.01 * n:
            assert r["userAgent"] in approx
        if r["records"] < 0.005 * n:
            assert r["userAgent"] not in approx
        if r["userAgent"] in approx:
            assert abs(approx[r["userAgent"]]["records_estimate"] - r["records"]) <= 0.001 * n
            assert approx[r["userAgent"]]["cleanUA"] == r["cleanUA"]


def test_approx_unique_users_error(spark, data_dir):
    rows = inventory.parse_log_events(spark, data_dir).filter(
        (F.col("eventCode") == "impression") & F.col("p").isNotNull() & F.col("uid").isNotNull())
    exact = {r["p"]: r["n"] for r in rows.groupBy("p").agg(F.count_distinct("uid").alias("n")).collect()}
    est = {r["p"]: r["users_estimate"] for r in impressions.approx_unique_users_by_placement(spark, data_dir).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[p] - n) <= 0.05 * n for p, n in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(est[p] - n) <= max(0.15 * n, 3) for p, n in exact.items())


def test_approx_latency_quantiles_rank_bound(spark, data_dir):
    exact = {r["category"]: r for r in impressions.view_latency_quantiles(spark, data_dir).collect()}
    approx = impressions.approx_view_latency_quantiles(spark, data_dir).collect()
    viewed = impressions._viewed_with_category(spark, data_dir).select("category", "view_latency_ms").collect()
    values = {}
    for r in viewed:
        values.setdefault(r["category"], []).append(r["view_latency_ms"])
    for r in approx:
        vs = sorted(values[r["category"]])
        n = len(vs)
        assert r["viewed_impressions"] == exact[r["category"]]["viewed_impressions"] == n
        for col, q in (("p50_ms", 0.5), ("p90_ms", 0.9), ("p99_ms", 0.99)):
            v = r[col]
            lo, hi = vs.index(v) + 1, n - vs[::-1].index(v)
            miss = max(0.0, lo - q * n, q * n - hi)
            # Within 1% of n where some rank can be; otherwise the closest rank there is.
            best = min(abs(k - q * n) for k in range(1, n + 1))
            assert miss <= max(0.01 * n, best) + 1e-9


def test_sample_per_server_bounds_and_reproducible(spark, data_dir):
    sample = inventory.sample_log_lines_per_server(spark, data_dir)
    first = sorted(map(tuple, sample.select("log_file", "log_offset").collect()))
    again = sorted(map(tuple, inventory.sample_log_lines_per_server(spark, data_dir).select("log_file", "log_offset").collect()))
    assert first == again
    from adrates.functions.parsing import server_of

    totals = {r["server"]: r["count"] for r in
              tables.ad_log_lines(spark, data_dir).groupBy(server_of("log_file").alias("server")).count().collect()}
    kept = {r["server"]: r["count"] for r in sample.groupBy("server").count().collect()}
    for server, n in totals.items():
        assert abs(kept.get(server, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2


def test_view_model_beats_base_rate(spark, data_dir):
    feats = impressions.view_model_features(spark, data_dir)
    split_ms = int(impressions.MODEL_SPLIT.timestamp() * 1000)
    base = feats.filter(F.col("impression_ms") < split_ms).agg(F.avg("label")).first()[0]
    scored = impressions.view_probability_model(spark, data_dir).join(feats.select("imp", "label"), "imp")
    p = F.least(F.greatest(F.col("probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    base_loss = -(F.col("label") * math.log(base) + (1 - F.col("label")) * math.log(1 - base))
    r = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("model"), F.avg(base_loss).alias("base")).first()
    later = feats.filter(F.col("impression_ms") >= split_ms).count()
    assert r["n"] == later
    if r["n"] >= 2000:
        assert r["model"] <= 0.99 * r["base"]


def test_heaviest_cookie_shares(spark, data_dir):
    rows = impressions.heaviest_cookies(spark, data_dir).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a["impressions"] >= b["impressions"] for a, b in zip(rows, rows[1:]))
    assert all(0 < r["share"] <= 1 for r in rows)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_shape(spark, data_dir):
    df = report.view_rate_report(spark, data_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ad_log_lines.parquet") == 1
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "ReadSchema: struct<log_line:string>" in plan


def test_confidence_intervals_hold_their_rate(spark, data_dir):
    rows = impressions.view_rate_confidence_intervals(spark, data_dir).collect()
    assert rows
    for r in rows:
        assert 0 <= r["viewed"] <= r["impressions"]
        assert 0.0 <= r["rate_low"] <= r["view_rate"] <= r["rate_high"] <= 1.0


def test_frequency_breaches_match_sql_where_there_are_some(spark, data_root):
    from tests.conftest import assert_same_rows, duckdb_for

    big = f"{data_root}/sf0.1"
    actual = impressions.creative_frequency_breaches(spark, big).collect()
    assert actual
    expected = duckdb_for(big).execute(impressions.CREATIVE_FREQUENCY_BREACHES_SQL).fetchall()
    assert_same_rows(actual, expected, "creative_frequency_breaches on sf0.1")
