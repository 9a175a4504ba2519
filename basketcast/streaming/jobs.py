"""Streaming jobs: raw event log, running counts, session table, end-to-end event processing, and
re-scoring of customers who just purchased.

Every job runs one or more checkpointed streaming queries (``availableNow`` processes what is there
and stops; a restart continues from the checkpoint).  Micro-batch outputs go to per-batch folders that
a replayed batch overwrites, so every output is exactly-once; a table's final state is read back
from those folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketcast.operators import events as ev
from basketcast.session import new_work_dir
from basketcast.sources import Tables
from basketcast.sources.tables import table_path
from basketcast.streaming import sessions
from basketcast.streaming.source import BATCH_COLUMN, event_stream, read_batches, write_batch

STREAM_TABLES = ["event_log", "new_customers", "sessions", "orders", "order_items"]


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _latest(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows of the latest micro-batch per key (upsert semantics over an append-only batch log)."""
    return df.groupBy(*key).agg(F.max_by(F.struct(*[c for c in df.columns if c not in key]), BATCH_COLUMN).alias("_r")) \
        .select(*key, "_r.*").drop(BATCH_COLUMN)


# --- raw event log ---------------------------------------------------------------------------------------------
def ingest_event_log(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Append the stream, defaults filled, to ``out_dir/event_log`` through the exactly-once file sink."""
    log_dir = os.path.join(out_dir, "event_log")
    stream = ev.with_default_fields(event_stream(spark, source, max_files_per_trigger))
    _run(stream.writeStream.format("parquet").option("path", log_dir), os.path.join(out_dir, "_checkpoints", "event_log"))
    return log_dir


def event_log_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "event-log")
    log_dir = ingest_event_log(spark, table_path(data_dir, "shopper_events"), out_dir, max_files_per_trigger)
    return spark.read.parquet(log_dir)


# --- running counts --------------------------------------------------------------------------------------------
def stream_event_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (customer, event type): count and first/last event time, kept in the streaming state store;
    each micro-batch's updated groups are written to its own folder and the latest version wins."""
    out_dir = out_dir or new_work_dir(spark, "event-counts")
    counts_dir = os.path.join(out_dir, "event_counts")
    stream = event_stream(spark, table_path(data_dir, "shopper_events"), max_files_per_trigger)
    counts = stream.groupBy("customer_id", "event_type").agg(
        F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first_event_at"), F.max("created_at").alias("last_event_at"))
    _run(counts.writeStream.outputMode("update").foreachBatch(lambda df, i: write_batch(df, counts_dir, i)),
         os.path.join(out_dir, "_checkpoints", "event_counts"))
    return _latest(spark.read.parquet(counts_dir), ["customer_id", "event_type"])


# --- sessions and orders ---------------------------------------------------------------------------------------
def run_session_stream(spark: SparkSession, source: str, orders: DataFrame, out_dir: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Add the stream's events to the sessions and orders in ``out_dir``; events must arrive in the order of their ids.

    Spark reads the source anew for each use of a micro-batch, so the few columns that sessions need are kept while it is worked on.
    """
    counts_dir, parts_dir, orders_dir = (os.path.join(out_dir, n) for n in ("purchase_counts", "session_parts", "orders"))

    def write(df: DataFrame, batch_id: int) -> None:
        events = df.select(*sessions.EVENT_COLUMNS).persist()
        counted = read_batches(spark, counts_dir, StructType.fromDDL(sessions.PURCHASE_COUNTS))
        numbered = sessions.numbered_batch(events, counted.where(F.col(BATCH_COLUMN) < batch_id)) \
            .select(*sessions.EVENT_COLUMNS, "session_no").persist()
        write_batch(sessions.purchase_counts(numbered), counts_dir, batch_id)
        write_batch(ev.sessions_from_numbered(numbered), parts_dir, batch_id)
        write_batch(sessions.orders_of(numbered, orders), orders_dir, batch_id)
        numbered.unpersist()
        events.unpersist()

    _run(event_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write),
         os.path.join(out_dir, "_checkpoints", "sessions"))


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The session table as it stands, closed and open sessions."""
    return sessions.whole_sessions(spark.read.parquet(os.path.join(out_dir, "session_parts")))


def stream_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "stream-sessions")
    t = Tables(spark, data_dir)
    run_session_stream(spark, table_path(data_dir, "shopper_events"), t.order_facts, out_dir, max_files_per_trigger)
    return read_sessions(spark, out_dir).select(*ev.SESSION_COLUMNS)


# --- end to end ------------------------------------------------------------------------------------------------
def run_event_processing(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Event log, new customers and order items (stateless per batch) plus sessions and orders."""
    t = Tables(spark, data_dir)
    source = table_path(data_dir, "shopper_events")
    log_dir, cust_dir, items_dir = (os.path.join(out_dir, n) for n in ("event_log", "new_customers", "order_items"))
    customers, products = t.shopper_dim.select("customer_id"), t.product_dim

    def write(df: DataFrame, batch_id: int) -> None:
        batch = ev.with_default_fields(df).persist()
        write_batch(batch, log_dir, batch_id)
        earlier = read_batches(spark, cust_dir, ev.auto_created_customers(batch, customers).schema)
        known = customers.unionByName(earlier.where(F.col(BATCH_COLUMN) < batch_id).select("customer_id"))
        write_batch(ev.auto_created_customers(batch, known), cust_dir, batch_id)
        write_batch(ev.event_order_items(batch, products), items_dir, batch_id)
        batch.unpersist()

    _run(event_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write),
         os.path.join(out_dir, "_checkpoints", "stateless"))
    run_session_stream(spark, source, t.order_facts, out_dir, max_files_per_trigger)


def read_processed(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    def plain(name):
        return spark.read.parquet(os.path.join(out_dir, name)).drop(BATCH_COLUMN)
    return {"event_log": plain("event_log"), "new_customers": plain("new_customers"),
            "sessions": read_sessions(spark, out_dir), "orders": plain("orders"), "order_items": plain("order_items")}


def event_processing_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "event-processing")
    run_event_processing(spark, data_dir, out_dir, max_files_per_trigger)
    tables = read_processed(spark, out_dir)
    counts = [tables[n].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows")
              for n in STREAM_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
