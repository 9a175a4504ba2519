"""Splitting hot customers' histories into chunks gives exactly the single-window features."""

from __future__ import annotations

import re

import pytest

from basketcast.operators import chunked_features, features, history
from basketcast.plans import events, modeling
from basketcast.plans import history as history_jobs
from basketcast.plans.history import history_of
from basketcast.sources import Tables

COLUMNS = ["customer_id", "order_item_id", "session_id", "_pos", "prev_purchase_date", "next_category",
           "next_subcategory", "next_product_name", "next_product_id", "next_purchase_date"] + features.FEATURE_COLUMNS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chunked_equals_single_window(spark, data_root, odd_dir, folder):
    import os
    path = odd_dir if folder == "odd" else os.path.join(data_root, folder)
    t = Tables(spark, path)
    h = history_of(t)
    plain = features.history_features(h).select(*COLUMNS)
    hot = chunked_features.hot_customers(t.order_facts, 3)
    assert hot.count() > 10
    split = chunked_features.history_features(h, hot).select(*COLUMNS)
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_jobs_switch_to_chunks_for_hot_customers(spark, sf001):
    spark.conf.set(chunked_features.HOT_ORDERS_SETTING, "5")
    try:
        split = history_jobs.pit_features(spark, sf001)
    finally:
        spark.conf.unset(chunked_features.HOT_ORDERS_SETTING)
    plain = history_jobs.pit_features(spark, sf001)
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_snapshot_by_aggregation_equals_window(spark, sf001, odd_dir):
    for path in (sf001, odd_dir):
        h = history_of(Tables(spark, path))
        a = features._snapshot_by_aggregation(h)
        w = features._snapshot_by_window(h)
        assert a.exceptAll(w).count() == 0 and w.exceptAll(a).count() == 0


@pytest.mark.parametrize("job", [history_jobs.pit_features, history_jobs.latest_state, history_jobs.snapshot_features,
                                 modeling.impute_features, events.features_after_events])
def test_large_histories_are_dealt_into_tasks_of_bounded_size(spark, sf001, monkeypatch, job):
    plain = job(spark, sf001)
    monkeypatch.setattr(chunked_features, "ROWS_PER_TASK", 20)
    dealt = job(spark, sf001)
    assert dealt.rdd.getNumPartitions() >= Tables(spark, sf001).order_line_facts.count() // 20
    assert dealt.exceptAll(plain).count() == 0 and plain.exceptAll(dealt).count() == 0


def test_many_lines_meet_their_orders_in_tasks_of_bounded_size(spark, sf001, monkeypatch, capsys):
    t = Tables(spark, sf001)
    plain = history_of(t)
    monkeypatch.setattr(history, "LINES_PER_TASK", 100)
    dealt = history_of(t)
    assert dealt.exceptAll(plain).count() == 0 and plain.exceptAll(dealt).count() == 0
    broadcast_limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        history_of(t).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    tasks = re.findall(r"hashpartitioning\(order_id#\d+, (\d+)\)", capsys.readouterr().out)
    assert len(tasks) == 3 and set(tasks) == {str(t.order_line_facts.count() // 100)}
