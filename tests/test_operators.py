"""Operators checked against brute-force Python on small rows the tests build.

The rows are made up for the tests and include nulls, ties, repeated rows
and one heavy key.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from adrates.operators.outcomes import frequency_ordinal_counts, sessions
from adrates.operators.quantiles import exact_quantiles
from adrates.operators.shrinkage import fit_beta_binomial
from adrates.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from adrates.operators.topk import top_k, top_k_per_group
from tests.conftest import assert_same_rows


def _nearest_rank(values, q):
    values = sorted(values)
    rank = max(1, math.ceil(round(q * len(values), 9)))
    return values[rank - 1]


def test_exact_quantiles_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g, size, spread in (("a", 1, 10), ("b", 7, 5), ("hot", 5000, 10**9), (None, 300, 2000)):
        rows += [(g, rng.randint(-spread, spread)) for _ in range(size)]
    rows += [("b", None), ("ties", 4), ("ties", 4), ("ties", 4), ("ties", 9)]
    df = spark.createDataFrame(rows, "g string, v long")
    qs = (0.5, 0.9, 0.99, 0.29)
    out = exact_quantiles(df, ["g"], "v", qs, bits=4).collect()
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    expected = [(g, len(vs), *[_nearest_rank(vs, q) for q in qs]) for g, vs in groups.items()]
    assert_same_rows(out, expected, "exact quantiles")


def test_approx_quantiles_rank_bound(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 10**6) for _ in range(20000)]
    df = spark.createDataFrame([("x", v) for v in values], "g string, v long")
    row = approx_quantiles(df, ["g"], "v", (0.5, 0.9, 0.99)).first()
    ordered = sorted(values)
    n = len(values)
    for i, q in enumerate((0.5, 0.9, 0.99)):
        value = row[f"q{i}"]
        assert value in set(values)
        lo = ordered.index(value) + 1
        hi = n - ordered[::-1].index(value)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark):
    # A third of all rows on one agent, a few at 1-2%, many rare ones.
    agents = ["hot"] * 3300 + ["a"] * 150 + ["b"] * 110 + ["c"] * 60 + ["d"] * 40
    agents += [f"rare{i}" for i in range(6340)]
    df = spark.createDataFrame([(a,) for a in agents], "userAgent string").repartition(8)
    out = {r["userAgent"]: r["estimate"] for r in heavy_hitters(df, "userAgent", 0.01).collect()}
    counts, n = Counter(agents), len(agents)
    for agent, count in counts.items():
        if count >= 0.01 * n:
            assert agent in out and abs(out[agent] - count) <= 0.001 * n
        if count < 0.005 * n:
            assert agent not in out


def test_approx_distinct_error(spark):
    rng = random.Random(11)
    rows = []
    truth = {}
    for p in range(40):
        users = rng.choice([1, 3, 50, 700, 5000])
        truth[str(p)] = users
        rows += [(str(p), f"u{rng.randint(0, users - 1) if users > 1 else 0}") for _ in range(users * 2)]
        rows += [(str(p), None)]
    df = spark.createDataFrame(rows, "p string, uid string")
    exact = df.groupBy("p").agg(F.count_distinct("uid").alias("n")).collect()
    est = {r["p"]: r["estimate"] for r in approx_distinct(df, ["p"], "uid").collect()}
    within5 = 0
    for r in exact:
        e = est[r["p"]]
        assert abs(e - r["n"]) <= max(0.15 * r["n"], 3)
        within5 += abs(e - r["n"]) <= 0.05 * r["n"]
    assert within5 >= 0.95 * len(exact)


def test_sessions_brute_force(spark):
    gap = 30 * 60 * 1000
    base = 1_793_600_000_000
    # Gaps of exactly 30 minutes stay in one session; 30 minutes and 1 ms split.
    offsets = {
        "u1": [0, gap, 2 * gap, 3 * gap + gap + 1, 3 * gap + gap + 1],
        "u2": [5, 3, 1, 10 * gap],
        "crawler": [i * 1000 for i in range(4000)] + [4000 * 1000 + gap + 1],
    }
    rows = []
    for uid, offs in offsets.items():
        for i, o in enumerate(offs):
            rows.append((uid, base + o, "impression" if i % 2 == 0 else "view"))
    rows.append((None, base, "impression"))
    df = spark.createDataFrame(rows, "uid string, event_ms long, eventCode string")
    out = sessions(df).select(
        "uid", F.unix_millis("session_start").alias("s"), F.unix_millis("session_end").alias("e"), "events", "impressions"
    ).collect()
    expected = []
    for uid in offsets:
        evs = sorted((ms, code) for u, ms, code in rows if u == uid)
        current = [evs[0]]
        for prev, ev in zip(evs, evs[1:]):
            if ev[0] - prev[0] > gap:
                expected.append(current)
                current = []
            current.append(ev)
        expected.append(current)
    result = sorted((r["s"], r["e"], r["events"], r["impressions"]) for r in out)
    want = sorted((s[0][0], s[-1][0], len(s), sum(c == "impression" for _, c in s)) for s in expected)
    assert result == want


def test_frequency_ordinals_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for uid, count in (("heavy", 37), ("mid", 10), ("one", 1), ("nine", 9)):
        for day in (20000, 20001):
            for i in range(count):
                rows.append((uid, day, rng.randint(0, 5), f"{uid}-{day}-{i:03d}", rng.random() < 0.4))
    df = spark.createDataFrame(rows, "uid string, event_day int, impression_ms long, imp string, viewed boolean")
    out = frequency_ordinal_counts(df, 10).collect()
    per = defaultdict(list)
    for uid, day, ms, imp, viewed in rows:
        per[(uid, day)].append((ms, imp, viewed))
    counts = defaultdict(lambda: [0, 0])
    for items in per.values():
        for i, (_, _, viewed) in enumerate(sorted(items), start=1):
            key = str(i) if i < 10 else "10+"
            counts[key][0] += 1
            counts[key][1] += int(viewed)
    assert_same_rows(out, [(k, n, v) for k, (n, v) in counts.items()], "ordinals")


def test_frequency_ordinals_use_partial_group_limit(spark):
    df = spark.createDataFrame([("u", 1, 1, "i", True)], "uid string, event_day int, impression_ms long, imp string, viewed boolean")
    plan = frequency_ordinal_counts(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_top_k_and_per_group(spark):
    rows = [("a", f"p{i}", i % 4) for i in range(30)] + [(None, "x", 9), (None, "y", 9)]
    df = spark.createDataFrame(rows, "g string, p string, n long")
    top = [tuple(r) for r in top_k(df, 3, [F.col("n").desc(), F.col("p").asc()]).select("rank", "p").collect()]
    assert top == [(1, "x"), (2, "y"), (3, "p11")]
    per = top_k_per_group(df, ["g"], 2, [F.col("n").desc(), F.col("p").asc()]).select("g", "rank", "p").collect()
    assert sorted((r["g"] or "", r["rank"], r["p"]) for r in per) == [("", 1, "x"), ("", 2, "y"), ("a", 1, "p11"), ("a", 2, "p15")]


def test_beta_binomial_fit_is_a_maximum(spark):
    rng = random.Random(2)
    data = []
    for _ in range(250):
        p = rng.betavariate(2, 5)
        n = rng.randint(1, 120)
        data.append((n, sum(rng.random() < p for _ in range(n))))
    a, b = fit_beta_binomial(spark.createDataFrame(data, "n long, k long"))

    def loglik(a_, b_):
        return sum(
            math.lgamma(k + a_) + math.lgamma(n - k + b_) - math.lgamma(n + a_ + b_)
            - math.lgamma(a_) - math.lgamma(b_) + math.lgamma(a_ + b_)
            for n, k in data
        )

    best = loglik(a, b)
    for da in (0.98, 1.0, 1.02):
        for db in (0.98, 1.0, 1.02):
            assert loglik(a * da, b * db) <= best + 1e-9
    assert 0.5 < a < 10 and 1 < b < 30


def test_closest_rank_quantiles(spark):
    rows = [("g", v) for v in range(1, 80)] + [("h", v) for v in (5, 1, 9, 7)]
    df = spark.createDataFrame(rows, "g string, v long")
    out = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", (0.9, 0.5, 0.01), bits=3, rule="closest").collect()}
    # 0.9 * 79 = 71.1 -> rank 71; 0.5 * 79 = 39.5 -> 40; 0.01 * 79 = 0.79 -> 1.
    assert (out["g"]["q0"], out["g"]["q1"], out["g"]["q2"]) == (71, 40, 1)
    # Sorted 1, 5, 7, 9: 0.9 * 4 = 3.6 -> rank 4; 0.5 * 4 = 2 -> rank 2; 0.04 -> rank 1.
    assert (out["h"]["q0"], out["h"]["q1"], out["h"]["q2"]) == (9, 5, 1)


def test_wilson_interval_by_hand(spark):
    from adrates.functions.rates import Z_95, wilson_interval

    rows = [(0, 10), (5, 10), (10, 10), (1, 1), (3, 0), (None, 4)]
    df = spark.createDataFrame(rows, "k long, n long")
    low, high = wilson_interval("k", "n")
    got = df.select("k", "n", low.alias("lo"), high.alias("hi")).collect()
    for r in got:
        k, n = r["k"], r["n"]
        if not n or k is None:
            assert r["lo"] is None and r["hi"] is None
            continue
        p, z2 = k / n, Z_95 * Z_95
        centre = (p + z2 / (2 * n)) / (1 + z2 / n)
        half = Z_95 * math.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n)
        assert math.isclose(r["lo"], max(0.0, min(p, centre - half)), abs_tol=1e-12)
        assert math.isclose(r["hi"], min(1.0, max(p, centre + half)), abs_tol=1e-12)
        assert r["lo"] <= p <= r["hi"]
