"""Approximate statistics stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketcast.operators.features import NUMERIC_FEATURES
from basketcast.plans import analytics, history
from basketcast.operators.sketches import normalised_keyword
from basketcast.sources import Tables


def test_distinct_buyers_within_error(spark, sf001):
    approx = analytics.approx_distinct_buyers(spark, sf001)
    h = history.purchase_history(spark, sf001)
    exact = h.groupBy("category", F.trunc("purchase_date", "month").alias("month")).agg(
        F.countDistinct("customer_id").alias("exact"))
    j = approx.join(exact, ["category", "month"], "full_outer").collect()
    for r in j:
        assert r["approx_buyers"] is not None and r["exact"] is not None
        assert abs(r["approx_buyers"] - r["exact"]) <= max(0.05 * r["exact"], 2)


def test_medians_rank_within_one_percent(spark, sf001):
    feats = history.pit_features(spark, sf001)
    med = {r["feature"]: r for r in analytics.approx_feature_medians(spark, sf001).collect()}
    assert set(med) == set(NUMERIC_FEATURES)
    for c in ["cum_orders_so_far", "days_since_signup", "interaction_score"]:
        vals = sorted(float(r[0]) for r in feats.select(F.col(c).cast("double")).where(F.col(c).isNotNull()).collect())
        n, m = len(vals), med[c]["approx_median"]
        assert med[c]["n_non_null"] == n and m in vals
        lo, hi = vals.index(m), n - 1 - vals[::-1].index(m)
        assert min(abs(lo - n / 2), abs(hi - n / 2)) <= 0.01 * n or lo <= n / 2 <= hi


def test_heavy_hitters(spark, sf001):
    hh = {r["keyword"]: r["approx_count"] for r in analytics.approx_keyword_heavy_hitters(spark, sf001).collect()}
    ev = Tables(spark, sf001).shopper_events.where((F.col("event_type") == "search") & F.col("search_keyword").isNotNull())
    exact = {r["k"]: r["n"] for r in ev.groupBy(normalised_keyword(F.col("search_keyword")).alias("k")).agg(F.count("*").alias("n")).collect()}
    n = sum(exact.values())
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in hh and abs(hh[k] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert k not in hh


def test_exact_medians_match_a_sort(spark):
    import random
    from basketcast.operators.encoding import exact_medians
    rng = random.Random(7)
    # made-up values: many ties, an even and an odd count, one all-null column
    rows = [(float(rng.randint(0, 50)), rng.random() * 1000 if i < 999 else None, None) for i in range(1000)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = exact_medians(df, ["a", "b", "c"], parts=7)
    for name, idx in [("a", 0), ("b", 1)]:
        vals = sorted(r[idx] for r in rows if r[idx] is not None)
        n = len(vals)
        want = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert got[name] == want
    assert got["c"] is None
