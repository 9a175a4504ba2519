"""Streaming jobs give the batch results whatever the micro-batch split, and survive a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from basketcast.plans import events as batch
from basketcast.sources import Tables
from basketcast.streaming import jobs, sessions


def _split_copy(spark, src_dir, dst_dir, parts):
    """A copy of the data folder whose click log is several files in arrival order."""
    os.makedirs(dst_dir, exist_ok=True)
    for f in os.listdir(src_dir):
        if f.endswith(".parquet") and f != "shopper_events.parquet":
            os.symlink(os.path.join(src_dir, f), os.path.join(dst_dir, f))
    ev = Tables(spark, src_dir).shopper_events
    bounds = ev.agg(F.min("event_id"), F.max("event_id")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    files = []
    for k in range(parts):
        lo = bounds[0] + k * step
        part = ev.where((F.col("event_id") >= lo) & (F.col("event_id") < lo + step)).coalesce(1)
        path = os.path.join(dst_dir, f"part-{k}")
        part.write.parquet(path)
        files.append(path)
    return files


def _publish(files, dst_dir):
    target = os.path.join(dst_dir, "shopper_events.parquet")
    os.makedirs(target, exist_ok=True)
    for k, path in enumerate(files):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.rename(os.path.join(path, f), os.path.join(target, f"{k:03d}-{f}"))


def test_sessions_any_split_and_restart(spark, sf001, scratch):
    data = os.path.join(scratch, "data")
    files = _split_copy(spark, sf001, data, 4)
    out = os.path.join(scratch, "out")
    _publish(files[:2], data)
    jobs.stream_sessions(spark, data, out, max_files_per_trigger=1)
    _publish(files[2:], data)
    got = jobs.stream_sessions(spark, data, out, max_files_per_trigger=1)
    want = batch.event_sessions(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    closed = jobs.read_sessions(spark, out).where("closing_event_id is not null")
    orders = spark.read.parquet(os.path.join(out, "orders"))
    assert closed.join(orders, ["order_id", "customer_id"]).count() == closed.count() == orders.count()


def test_event_processing_matches_batch(spark, sf001, scratch):
    data = os.path.join(scratch, "data")
    _publish(_split_copy(spark, sf001, data, 3), data)
    out = os.path.join(scratch, "out")
    counts = {r["table_name"]: r["n_rows"] for r in jobs.event_processing_stream(spark, data, out, 1).collect()}
    tables = jobs.read_processed(spark, out)
    want = {"new_customers": batch.auto_created_customers(spark, sf001), "sessions": batch.event_sessions(spark, sf001),
            "order_items": batch.event_order_items(spark, sf001),
            "orders": batch.event_orders(spark, sf001)}
    for name, expected in want.items():
        got = tables[name].select(*expected.columns)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0, name
    assert counts["event_log"] == Tables(spark, sf001).shopper_events.count()


def test_event_log_restart_keeps_each_event_once(spark, sf001, scratch):
    data = os.path.join(scratch, "data")
    files = _split_copy(spark, sf001, data, 2)
    out = os.path.join(scratch, "out")
    _publish(files[:1], data)
    jobs.event_log_ingest_stream(spark, data, out)
    _publish(files[1:], data)
    log = jobs.event_log_ingest_stream(spark, data, out)
    n = Tables(spark, sf001).shopper_events.count()
    assert log.count() == n and log.select("event_id").distinct().count() == n
    assert log.where(F.col("quantity").isNull() | F.col("metadata").isNull()).count() == 0


def test_events_of_a_busy_customer_are_spread_over_tasks(spark):
    # made-up batch: one customer with 1,000 events, every tenth of them a purchase, and 5 purchases in earlier batches
    events = spark.range(1000).selectExpr("id AS event_id", "'A' AS customer_id", "IF(id % 10 = 9, 'purchase', 'product_view') AS event_type")
    earlier = spark.createDataFrame([("A", 2), ("A", 3)], sessions.PURCHASE_COUNTS)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = sessions.numbered_batch(events, earlier).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.event_id: r.session_no for r in rows} == {k: 6 + k // 10 for k in range(1000)}
    assert len({r.task for r in rows}) > 4


def test_sessions_read_each_event_of_a_batch_once(spark, sf001, scratch, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(customer_id):
        read.add(1)
        return customer_id

    stream = jobs.event_stream
    monkeypatch.setattr(jobs, "event_stream", lambda *args: stream(*args).withColumn("customer_id", counted("customer_id")))
    got = jobs.stream_sessions(spark, sf001, os.path.join(scratch, "out"))
    assert got.exceptAll(batch.event_sessions(spark, sf001)).count() == 0
    assert read.value == Tables(spark, sf001).shopper_events.count()


def test_events_without_type_time_or_source_keep_their_sessions(spark, sf001, scratch):
    data = os.path.join(scratch, "data")
    _split_copy(spark, sf001, data, 1)
    # made-up log: a purchase without time and source, and events without a type
    rows = [(1, "A", None, None), (2, "A", "purchase", None), (3, "A", None, None), (4, "B", "purchase", "mail")]
    log = spark.createDataFrame(rows, "event_id long, customer_id string, event_type string, traffic_source string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in Tables(spark, sf001).shopper_events.schema if f.name not in log.columns]
    log.select("*", *missing).write.parquet(os.path.join(data, "shopper_events.parquet"))
    out = os.path.join(scratch, "out")
    got = jobs.stream_sessions(spark, data, out).select("customer_id", "session_no", "first_event_id", "closing_event_id").collect()
    assert {tuple(r) for r in got} == {("A", 1, 1, 2), ("A", 2, 3, None), ("B", 1, 4, 4)}
    orders = spark.read.parquet(os.path.join(out, "orders")).select("event_id", "purchase_date", "traffic_source").collect()
    assert {tuple(r) for r in orders} == {(2, None, None), (4, None, "mail")}
