"""Jobs that write tables: the star-schema load, segment dispatch and the prediction sink."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators import etl, predictions, purchases, quality, segments
from basketcast.session import materialize, new_run_dir, new_work_dir
from basketcast.sinks.outputs import prediction_sink_rows, segment_records, write_prediction_sink, write_segment_csv
from basketcast.sinks.store import TableStore, VersionedTable, with_new_ids
from basketcast.sources import Tables
from basketcast.sources.export import BROKEN_LINE, read_export_csv, with_dates, write_export_csv

TARGETS = [("customers", "shopper_dim"), ("products", "product_dim"), ("campaigns", "campaign_dim"),
           ("orders", "order_facts"), ("order_items", "order_line_facts"), ("sessions", "session_facts"),
           ("campaign_interactions", "campaign_touches")]


def csv_export_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the purchase export as CSV files and read it back from them, with its dates as dates."""
    path = os.path.join(out_dir or new_work_dir(spark, "csv-export"), "purchase_export")
    write_export_csv(Tables(spark, data_dir).purchase_export, path)
    return with_dates(read_export_csv(spark, path).drop(BROKEN_LINE))


def star_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
              load_time: dt.datetime | None = None, csv_path: str | None = None) -> DataFrame:
    """Load the flat export into the star schema, dimensions before facts, appending only new keys.

    With ``csv_path`` the export is read from the CSV files there; lines that do not fit its schema go to ``out_dir/broken_lines``.

    Rejected export rows go to ``out_dir/quarantine`` with their reason; appended rows go to
    ``out_dir/tables/<table>``.  Running the load again with the same ``out_dir`` inserts nothing.
    """
    out_dir = out_dir or new_work_dir(spark, "star-load")
    now = F.lit(load_time or dt.datetime.now()).cast("timestamp_ntz")
    store = TableStore(spark, data_dir, os.path.join(out_dir, "tables"))
    if csv_path:
        lines = materialize(read_export_csv(spark, csv_path), "csv-export")
        lines.where(F.col(BROKEN_LINE).isNotNull()).select(BROKEN_LINE).write.mode("overwrite").parquet(os.path.join(out_dir, "broken_lines"))
        export = lines.where(F.col(BROKEN_LINE).isNull()).drop(BROKEN_LINE)
    else:
        export = Tables(spark, data_dir).purchase_export
    quality.export_rejections(export).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    valid = materialize(etl.valid_export(export), "valid-export")
    before = {table: store.read(table).count() for _, table in TARGETS}
    inserted = {}

    def append(label, table, rows):
        rows = materialize(rows, f"load-{label}")
        inserted[label] = rows.count()
        store.append(table, rows)

    def append_inserted(label, table, rows):
        append(label, table, etl.stored_form(rows.where("inserted"), table, now))

    append_inserted("customers", "shopper_dim", etl.load_dim_customers(valid, store.read("shopper_dim")))
    append_inserted("products", "product_dim", etl.load_dim_products(valid, store.read("product_dim")))
    append_inserted("campaigns", "campaign_dim", etl.load_dim_campaigns(valid, store.read("campaign_dim")))
    orders = materialize(etl.load_fact_orders(valid, store.read("order_facts")), "load-orders-all")
    append_inserted("orders", "order_facts", orders)
    items = etl.load_order_items(valid, orders)
    append("order_items", "order_line_facts", with_new_ids(items, store.read("order_line_facts"), "order_item_id"))
    append_inserted("sessions", "session_facts", etl.load_sessions(valid, store.read("session_facts")))
    touches = store.read("campaign_touches")
    sends = etl.unstored_sends(etl.load_campaign_interactions(valid), touches, store.read("campaign_dim"))
    append("campaign_interactions", "campaign_touches", with_new_ids(
        etl.stored_form(sends, "campaign_touches", now).drop("interaction_id"), touches, "interaction_id"))
    rows = [(label, before[table], inserted[label], before[table] + inserted[label]) for label, table in TARGETS]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_inserted bigint, rows_after bigint")


def record_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Store the purchases of the export with their customers, orders and sessions, and return a receipt for each.

    The tables are kept in ``out_dir``; a second run with the same folder finds every line there and stores nothing.  Receipts
    of conflicting records are also listed in ``out_dir/conflicts``.
    """
    out_dir = out_dir or new_work_dir(spark, "purchases")
    now = F.lit(run_time or dt.datetime.now()).cast("timestamp_ntz")
    store = TableStore(spark, data_dir, os.path.join(out_dir, "tables"))
    records = materialize(etl.numbered_export(Tables(spark, data_dir).purchase_export), "purchase-records")
    decided = materialize(purchases.receipts(records, *[store.read(name) for name in (
        "shopper_dim", "order_facts", "order_line_facts", "session_facts")]), "purchase-receipts")
    accepted = records.join(decided.where("status = 'conflict'").select("record"), "record", "left_anti")
    new = {"shopper_dim": etl.load_dim_customers(accepted, store.read("shopper_dim")).withColumn("updated_at", now),
           "order_facts": etl.load_fact_orders(accepted, store.read("order_facts")),
           "session_facts": etl.load_sessions(accepted, store.read("session_facts"))}
    for table, rows in new.items():
        store.append(table, materialize(rows.where("inserted").withColumn("created_at", now), table))
    lines = purchases.receipt_rows(decided.where("status = 'stored'"))
    store.append("order_line_facts", materialize(with_new_ids(lines, store.read("order_line_facts"), "order_item_id"), "order-lines"))
    purchases.receipt_rows(decided.where("status = 'conflict'")).write.parquet(new_run_dir(os.path.join(out_dir, "conflicts")))
    return purchases.receipt_rows(decided)


def campaign_cycle(spark: SparkSession, data_dir: str, out_dir: str | None = None, campaign_id: str | None = None,
                   model_version: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Store segments of the latest predictions, dispatch all waiting segments to one campaign and list who is sent what.

    Each step reads the version of the segment table that the one before stored in ``out_dir/segment_log``; sends are added to the
    campaign interactions in ``out_dir/tables``.  ``campaign_id`` is the smallest there is unless given, and ``model_version`` the
    latest among the predictions.
    """
    out_dir = out_dir or new_work_dir(spark, "campaign-cycle")
    now = run_time or dt.datetime.now()
    t, store = Tables(spark, data_dir), TableStore(spark, data_dir, os.path.join(out_dir, "tables"))
    log = VersionedTable(t.segment_log, os.path.join(out_dir, "segment_log"))
    campaign_id = campaign_id or store.read("campaign_dim").agg(F.min("campaign_id")).first()[0]
    latest = materialize(predictions.latest_predictions(t.prediction_log), "latest-predictions")
    model_version = model_version or latest.agg(F.max_by("model_version", "predicted_at")).first()[0]
    new = segment_records(segments.customer_segments(latest, t.product_dim), model_version, now)
    known = log.read()
    last_known = known.agg(F.coalesce(F.max("segment_id"), F.lit(0))).first()[0]
    log.write(known.unionByName(with_new_ids(new, known, "segment_id")))
    stored = log.read()
    log.write(segments.dispatch_waiting(stored, campaign_id, now))
    sends = materialize(segments.sends(segments.waiting(stored), campaign_id, t.shopper_dim).withColumn(
        "is_new", F.col("segment_id") > last_known), "campaign-sends")
    touches = with_new_ids(sends, store.read("campaign_touches"), "interaction_id").withColumns({
        "sent_at": F.lit(now).cast("timestamp_ntz"), "created_at": F.lit(now).cast("timestamp_ntz"), "coupon_used": F.lit(False),
        **{c: F.lit(None).cast("timestamp_ntz") for c in ("opened_at", "clicked_at")}, "coupon_code": F.lit(None).cast("string")})
    store.append("campaign_touches", touches)
    return sends.select("segment_id", "segment_label", "is_new", "customer_id", "campaign_id", "email", "phone")


def segment_dispatch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply dispatch requests and write the segment table as a new version (and the unknown requests)."""
    t = Tables(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "segment-dispatch")
    updated = segments.apply_dispatch(t.segment_log, t.dispatch_requests)
    version = os.path.join(out_dir, "segment_log", f"version={dt.datetime.now():%Y%m%d%H%M%S%f}")
    updated.write.mode("overwrite").parquet(version)
    segments.unknown_segment_requests(t.segment_log, t.dispatch_requests).write.mode("overwrite") \
        .parquet(os.path.join(out_dir, "unknown_requests"))
    return spark.read.parquet(version).select("segment_id", "segment_label", "customer_count", "campaign_id",
                                              "campaign_dispatched", "dispatched_at")


def prediction_sink_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prediction records in the sink format, appended as a table and as CSV, with a flat segment CSV."""
    t = Tables(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "prediction-sink")
    run_dir = write_prediction_sink(prediction_sink_rows(t.prediction_log), out_dir)
    write_segment_csv(t.segment_log, out_dir)
    return spark.read.parquet(run_dir)
