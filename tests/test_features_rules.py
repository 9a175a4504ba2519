"""Tie rules, cold rows, nulls and snapshot defaults of the point-in-time features."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketcast.operators import features
from tests.frames import history_frame, row


def _by_item(df, col):
    return {r["order_item_id"]: r[col] for r in df.collect()}


def test_running_mode_ties_go_to_first_seen(spark):
    # categories A, B, B, A, C: after A,B,B,A the counts tie 2-2 and A was seen first
    rows = [row("C1", f"O{i}", i, i, i, cat) for i, cat in enumerate(["A", "B", "B", "A", "C"], start=1)]
    out = _by_item(features.running_mode_category(history_frame(spark, rows)), "most_frequent_category_so_far")
    assert out == {1: None, 2: "A", 3: "A", 4: "B", 5: "A"}


def test_null_counts_as_its_own_value(spark):
    rows = [row("C1", "O1", 1, 1, 1, None), row("C1", "O2", 2, 2, 2, None), row("C1", "O3", 3, 3, 3, "A")]
    feats = features.history_features(history_frame(spark, rows))
    mode = _by_item(feats, "most_frequent_category_so_far")
    distinct = _by_item(feats, "n_unique_categories_so_far")
    assert mode[3] is None and distinct == {1: 0, 2: 1, 3: 1}


def test_same_day_orders_follow_the_total_order(spark):
    rows = [row("C1", "O2", 5, 2, 20, "B"), row("C1", "O1", 5, 1, 10, "A"), row("C1", "O3", 9, 3, 30, "C")]
    feats = features.history_features(history_frame(spark, rows))
    prev = _by_item(feats, "prev_category")
    gaps = _by_item(feats, "days_since_prev_purchase")
    assert prev == {10: None, 20: "A", 30: "B"}
    assert gaps == {10: None, 20: 0, 30: 4}


def test_two_items_of_one_order_are_two_rows_and_not_cold(spark):
    rows = [row("C1", "O1", 1, 1, 1, "A"), row("C1", "O1", 1, 1, 2, "B")]
    pit = features.pit_features(history_frame(spark, rows)).collect()
    assert len(pit) == 1 and pit[0]["is_cold_start"] and pit[0]["next_category"] == "B"
    split = {r["segment"]: r["n_rows"] for r in features.cold_warm_split(features.pit_features(history_frame(spark, rows))).collect()}
    assert split == {"cold": 1, "warm": 0}


def test_first_row_aggregates_are_null(spark):
    rows = [row("C1", "O1", 1, 1, 1, "A", price="10.00"), row("C1", "O2", 3, 2, 2, "A", price="20.00"),
            row("C1", "O3", 7, 3, 3, "A", price="30.00")]
    f = {r["order_item_id"]: r for r in features.history_features(history_frame(spark, rows)).collect()}
    assert f[1]["cum_spent_so_far"] is None and f[1]["cum_avg_price_so_far"] is None
    assert float(f[3]["cum_spent_so_far"]) == 30.0 and f[3]["cum_avg_price_so_far"] == 15.0
    assert f[3]["avg_gap_between_purchases"] == 2.0  # earlier gaps only: the gap 3->7 is excluded


def test_snapshot_defaults_and_null_skipping(spark):
    rows = [row("C1", "O1", 1, 1, 1, "A", session="S1", pages=0),
            row("C2", "O2", 1, 1, 2, None, session=None, pages=None), row("C2", "O3", 2, 2, 3, "B", brand=None),
            row("C2", "O4", 4, 3, 4, "C", session=None, pages=None)]
    snap = {r["customer_id"]: r for r in features.snapshot_features(history_frame(spark, rows)).collect()}
    cold = snap["C1"]
    assert cold["is_cold_start"] and cold["cum_avg_rating_so_far"] == 3.5 and cold["prev_category"] == "Unknown"
    assert cold["pages_viewed"] == 0  # a stored 0 stays 0
    warm = snap["C2"]
    assert warm["most_frequent_category_so_far"] == "B"  # the null category is skipped
    assert warm["n_unique_categories_so_far"] == 1
    assert warm["pages_viewed"] == 5 and warm["device"] == "mobile"
    assert warm["avg_gap_between_purchases"] == 1.5  # gaps 1 and 2, the current gap included


def test_features_never_look_ahead(spark):
    base = [row("C1", f"O{i}", i, i, i, cat, price=f"{i}.00") for i, cat in enumerate("ABCABD", start=1)]
    changed = base[:3] + [row("C1", "O9", 20, 9, 9, "Z", price="99.00")]
    cols = ["order_item_id"] + [c for c in features.FEATURE_COLUMNS]
    a = features.history_features(history_frame(spark, base)).where(F.col("order_item_id") <= 3).select(*cols)
    b = features.history_features(history_frame(spark, changed)).where(F.col("order_item_id") <= 3).select(*cols)
    assert sorted(a.collect()) == sorted(b.collect())


def test_age_group_edges(spark):
    from basketcast.functions.columns import age_group
    df = spark.createDataFrame([(a,) for a in [0, 1, 25, 26, 35, 45, 60, 61, 100, 101, None]], "age int")
    got = [r[0] for r in df.select(age_group("age")).collect()]
    assert got == [None, "<25", "<25", "25-35", "25-35", "35-45", "45-60", "60+", "60+", None, None]
