"""Purchase-delimited sessions from hand-made events, and the skew-safe running count."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from basketcast.functions.skew import prefix_count
from basketcast.operators import  features
from basketcast.plans import events as jobs
from basketcast.sources import Tables

EVENT_SCHEMA = ("event_id bigint, customer_id string, event_type string, product_id string, quantity int, "
                "session_id string, device string, traffic_source string, search_keyword string, metadata string, "
                "discount_pct double, created_at timestamp_ntz")


def ev(i, cust, etype):
    return (i, cust, etype, None, None, None, None, None, None, None, None, dt.datetime(2024, 10, 1, 0, 0, i % 60))


def test_prefix_count_splits_hot_keys_exactly(spark):
    rows = [(i, "hot" if i % 3 else f"c{i % 7}", int(i % 5 == 0)) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "event_id bigint, customer_id string, flag int")
    split = prefix_count(df, "customer_id", "event_id", "flag", "n", hot_rows=20, chunk_width=16)
    w = Window.partitionBy("customer_id").orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    plain = df.withColumn("n", F.coalesce(F.sum("flag").over(w), F.lit(0)).cast("bigint"))
    assert sorted(split.collect()) == sorted(plain.select(*split.columns).collect())


def test_second_run_stores_no_event_purchase_again(spark, sf001, scratch):
    sizes = []
    for _ in range(2):
        orders = jobs.event_orders(spark, sf001, out_dir=scratch).count()
        jobs.event_order_items(spark, sf001, out_dir=scratch)
        sizes.append([spark.read.parquet(f"{scratch}/tables/{name}").count() for name in ("order_facts", "order_line_facts", "session_facts")])
    assert sizes == [[orders] * 3] * 2
