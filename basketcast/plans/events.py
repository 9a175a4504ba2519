"""Batch jobs over the click-event log.

Jobs that store rows keep the tables in ``out_dir``; a second run with the same folder finds its rows there and adds none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators import event_purchases, events
from basketcast.session import materialize, new_work_dir
from basketcast.sinks.store import TableStore
from basketcast.sources import Tables


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_sessions(Tables(spark, data_dir).shopper_events)


def _store(spark: SparkSession, data_dir: str, out_dir: str | None, purpose: str) -> TableStore:
    return TableStore(spark, data_dir, os.path.join(out_dir or new_work_dir(spark, purpose), "tables"))


def _close_sessions(t: Tables, store: TableStore) -> None:
    """Store the sessions that purchases closed, each with the id of its order."""
    store.append_new("session_facts", event_purchases.session_rows(t.shopper_events), "session_id")


def event_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One order per purchase event; stores the orders and the sessions that they closed."""
    t, store = Tables(spark, data_dir), _store(spark, data_dir, out_dir, "event-orders")
    store.append_new("order_facts", event_purchases.order_rows(t.shopper_events, t.order_facts), "order_id")
    _close_sessions(t, store)
    return events.event_orders(t.shopper_events, t.order_facts)


def event_order_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One priced item per purchase event, stored as an order line; unknown products are flagged, never rejected."""
    t, store = Tables(spark, data_dir), _store(spark, data_dir, out_dir, "event-items")
    store.append_new("order_line_facts", event_purchases.line_rows(t.shopper_events, t.product_dim), "order_item_id")
    return events.event_order_items(t.shopper_events, t.product_dim)


def features_after_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scoring features of the customers who bought in the click log, those purchases included; stores the closed sessions."""
    t = Tables(spark, data_dir)
    _close_sessions(t, _store(spark, data_dir, out_dir, "features-after-events"))
    return event_purchases.features_after_events(t.shopper_events, t)


def auto_created_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bare customer rows for ids first seen in the click log, appended to the customer table kept in
    ``out_dir`` (a re-run with the same folder finds them present and adds nothing)."""
    t = Tables(spark, data_dir)
    store = _store(spark, data_dir, out_dir, "customers")
    new = materialize(events.auto_created_customers(t.shopper_events, store.read("shopper_dim")), "new-customers")
    stamp = F.to_timestamp_ntz(F.col("signup_date"))
    store.append("shopper_dim", new.withColumn("created_at", stamp).withColumn("updated_at", stamp))
    return new


def event_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_funnel_daily(Tables(spark, data_dir).shopper_events)
