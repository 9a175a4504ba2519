"""Table-writing jobs: idempotent star load, dispatch rules on made-up rows, sink round trip."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from basketcast.operators.purchases import receipts
from basketcast.plans import analytics, loads
from basketcast.plans import etl as load_jobs
from basketcast.plans import events as event_jobs
from basketcast.sources import Tables
from basketcast.sources.export import BROKEN_LINE, read_export_csv, with_dates, write_export_csv
from basketcast.sources.schemas import SCHEMAS


def test_star_load_is_idempotent(spark, sf001, scratch):
    first = {r["table_name"]: r for r in loads.star_load(spark, sf001, scratch).collect()}
    assert first["orders"]["rows_inserted"] > 0
    assert all(r["rows_after"] == r["rows_before"] + r["rows_inserted"] for r in first.values())
    second = loads.star_load(spark, sf001, scratch).collect()
    assert all(r["rows_inserted"] == 0 for r in second)
    assert os.path.isdir(os.path.join(scratch, "quarantine"))


def test_prediction_sink_json_round_trips(spark, sf001, scratch):
    out = loads.prediction_sink_export(spark, sf001, scratch)
    src = {r["prediction_id"]: r for r in Tables(spark, sf001).prediction_log.collect()}
    for r in out.collect():
        top3 = json.loads(r["top3_json"])
        want = src[r["prediction_id"]]["top3_categories"] or []
        assert [(x["category"], x["prob"]) for x in top3] == [(x["category"], x["prob"]) for x in want]
    assert os.path.isdir(os.path.join(scratch, "predictions_csv")) and os.path.isdir(os.path.join(scratch, "segments_csv"))


def test_segments_append_stamped_and_pending(spark, sf001, scratch):
    segs = analytics.customer_segments(spark, sf001, scratch, dt.datetime(2025, 1, 2))
    stored = spark.read.parquet(os.path.join(scratch, "tables", "segment_log"))
    assert stored.count() == segs.count() == stored.select("segment_id").distinct().count()
    assert stored.where("campaign_dispatched or model_version is null or created_at <> timestamp_ntz '2025-01-02'").count() == 0
    known = Tables(spark, sf001).segment_log
    assert stored.join(known, "segment_id").count() == 0


def test_export_csv_strict_and_lenient(spark, scratch):
    header = ",".join(SCHEMAS["purchase_export"].fieldNames())
    # made-up export rows: one valid date, one impossible calendar date
    blank = "," * (len(SCHEMAS["purchase_export"].fieldNames()) - 8)
    lines = [header, f"C1,30,F,X,Y,2024-01-01,O1,2024-02-28,1{blank}", f"C2,31,M,X,Y,2024-01-01,O2,2024-02-30,1{blank}"]
    path = os.path.join(scratch, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = read_export_csv(spark, path)
    lenient = {r["order_id"]: r["purchase_date"] for r in with_dates(df).collect()}
    assert lenient["O1"] == dt.date(2024, 2, 28) and lenient["O2"] is None
    with pytest.raises(Exception):
        with_dates(df, strict=True).collect()


def test_auto_created_customers_rerun_adds_nothing(spark, sf001, scratch):
    first = event_jobs.auto_created_customers(spark, sf001, scratch).count()
    again = event_jobs.auto_created_customers(spark, sf001, scratch).count()
    assert first > 0 and again == 0


def test_defaults_written(spark, sf001, scratch):
    from basketcast.plans import quality as quality_jobs
    counts = quality_jobs.fill_defaults(spark, sf001, scratch).collect()
    assert len(counts) == 12
    events = spark.read.parquet(os.path.join(scratch, "shopper_events"))
    assert events.where("quantity is null or metadata is null").count() == 0


def test_recorded_purchases_are_stored_once(spark, sf001, scratch):
    first = loads.record_purchases(spark, sf001, out_dir=scratch).collect()
    names = ("shopper_dim", "order_facts", "order_line_facts", "session_facts")
    sizes = [spark.read.parquet(f"{scratch}/tables/{name}").count() for name in names]
    assert sizes == [sum(r.new_customer for r in first), sum(r.new_order for r in first), sum(r.status == "stored" for r in first),
                     sum(r.new_session for r in first)]
    again = loads.record_purchases(spark, sf001, out_dir=scratch)
    assert again.where("status = 'stored' or new_customer or new_order or new_session").count() == 0
    assert [spark.read.parquet(f"{scratch}/tables/{name}").count() for name in names] == sizes
    assert again.where("status = 'conflict'").count() == sum(r.status == "conflict" for r in first)


def test_receipts_of_conflicts_repeats_and_first_records(spark):
    # made-up records: a known line again, the known order by another customer, a new line for it, then a new order named by two customers

    def frame(table, *rows):
        names = SCHEMAS[table].fieldNames()
        return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], SCHEMAS[table])

    def record(customer, order, product, day, session=None):
        return {"customer_id": customer, "order_id": order, "product_id": product, "purchase_date": f"2024-01-0{day}",
                "session_id": session, "price": 5.0, "quantity": None}

    records = frame("purchase_export", record("A", "O1", "P1", 1), record("B", "O1", "P2", 1), record("A", "O1", "P3", 1, "S1"),
                    record("B", "O2", "P1", 2, "S2"), record("C", "O2", "P1", 3, "S3"), record("B", "O2", "P2", 4, "S2"))
    known = {"order_id": "O1", "product_id": "P1", "quantity": 1, "unit_price": Decimal("5.00"), "discount_pct": Decimal("0.00")}
    decided = receipts(records.withColumn("record", F.monotonically_increasing_id()), frame("shopper_dim", {"customer_id": "A"}),
                       frame("order_facts", {"order_id": "O1", "customer_id": "A"}), frame("order_line_facts", known), frame("session_facts"))
    got = {(r.customer_id, r.order_id, r.product_id): (r.status, r.new_customer, r.new_order, r.new_session) for r in decided.collect()}
    assert got == {("A", "O1", "P1"): ("repeat", False, False, False), ("B", "O1", "P2"): ("conflict", False, False, False),
                   ("A", "O1", "P3"): ("stored", False, False, True), ("B", "O2", "P1"): ("stored", True, True, True),
                   ("C", "O2", "P1"): ("conflict", False, False, False), ("B", "O2", "P2"): ("stored", False, False, False)}


def test_csv_files_keep_every_text(spark, scratch):
    # made-up texts that a plain CSV file would change
    texts = ['a, "b"', "back\\slash\\", "line\nbreak\r\n", "  spaces  ", "null", "NaN", "Ñandú 日本", '"', "\\\"", "", None, "'", "a\tb", ","]
    rows = [(f"C{i}", text, 0.1 + i, None if i % 2 else float("nan")) for i, text in enumerate(texts)]
    small = spark.createDataFrame(rows, "customer_id string, product_name string, price double, discount double")
    export = small.select(*[(F.col(f.name) if f.name in small.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in SCHEMAS["purchase_export"]])
    write_export_csv(export, f"{scratch}/csv")
    back = read_export_csv(spark, f"{scratch}/csv")
    found = back.collect()
    assert all(r[BROKEN_LINE] is None for r in found)
    got = {r.customer_id: (r.product_name, r.price, str(r.discount)) for r in found}
    assert got == {c: (text or None, price, str(discount)) for c, text, price, discount in rows}


def test_load_takes_csv_files_and_sets_broken_lines_aside(spark, sf001, scratch):
    write_export_csv(Tables(spark, sf001).purchase_export, f"{scratch}/csv")
    names = SCHEMAS["purchase_export"].fieldNames()
    with open(f"{scratch}/csv/more.csv", "w", encoding="utf-8") as file:  # a made-up line whose age is no number
        file.write(",".join(names) + "\nC1,old" + "," * (len(names) - 2) + "\n")
    from_files = loads.star_load(spark, sf001, f"{scratch}/a", csv_path=f"{scratch}/csv").collect()
    assert from_files == loads.star_load(spark, sf001, f"{scratch}/b").collect()
    assert [r[0][:6] for r in spark.read.parquet(f"{scratch}/a/broken_lines").collect()] == ["C1,old"]


@pytest.mark.parametrize("job, table", [
    (load_jobs.load_dim_customers, "shopper_dim"), (load_jobs.load_dim_products, "product_dim"), (load_jobs.load_dim_campaigns, "campaign_dim"),
    (load_jobs.load_fact_orders, "order_facts"), (load_jobs.load_order_items, "order_line_facts"), (load_jobs.load_sessions, "session_facts"),
    (load_jobs.load_campaign_interactions, "campaign_touches")])
def test_load_jobs_append_once(spark, sf001, scratch, job, table):
    first = job(spark, sf001, scratch)
    stored = spark.read.parquet(f"{scratch}/tables/{table}").count()
    assert stored == first.where("inserted").count() if "inserted" in first.columns else stored > 0
    job(spark, sf001, scratch)
    assert spark.read.parquet(f"{scratch}/tables/{table}").count() == stored
