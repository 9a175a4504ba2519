"""Sessions and orders of a click-event stream, one micro-batch at a time.

The only state is how many purchases each customer made in each earlier batch: it says which session the batch's events belong to
and which number its orders get.  A batch stores what it adds to every session that it touches, and a session is the sum of
its parts.  All events of a batch are counted by aggregates and in chunks, so a busy customer is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.operators import events as ev

EVENT_COLUMNS = ["event_id", "customer_id", "event_type", "created_at", "traffic_source"]  # all that sessions and orders need
PURCHASE_COUNTS = "customer_id string, n_purchases long"
PARTS = 32  # a customer's events meet its earlier purchases in so many places at most


def numbered_batch(events: DataFrame, earlier: DataFrame) -> DataFrame:
    """The batch's events with their session numbers; ``earlier`` has the purchases of earlier batches, in any number of rows."""
    before = earlier.join(events.select("customer_id").distinct(), "customer_id", "left_semi").groupBy("customer_id").agg(
        F.sum("n_purchases").alias("_earlier")).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    numbered = ev.with_session_numbers(events).withColumn("_part", F.pmod(F.xxhash64("event_id"), F.lit(PARTS)).cast("int"))
    return numbered.join(before, ["customer_id", "_part"], "left").drop("_part").withColumn(
        "session_no", (F.col("session_no") + F.coalesce("_earlier", F.lit(0))).cast("int"))


def purchase_counts(numbered: DataFrame) -> DataFrame:
    return numbered.where(F.col("event_type") == ev.PURCHASE).groupBy("customer_id").agg(F.count("*").alias("n_purchases"))


def orders_of(numbered: DataFrame, orders: DataFrame) -> DataFrame:
    """One order per purchase; every purchase closes a session, so its place among the customer's purchases is the session's number."""
    bought = numbered.where(F.col("event_type") == ev.PURCHASE)
    return bought.join(ev.last_purchase_numbers(orders), "customer_id", "left").select(
        "event_id", "customer_id", F.to_date("created_at").alias("purchase_date"),
        (F.coalesce("_last", F.lit(0)) + F.col("session_no")).cast("int").alias("purchase_number"), "traffic_source",
        F.lit(None).cast("decimal(12,2)").alias("total_amount"), ev.order_id_for_event("event_id").alias("order_id"))


def whole_sessions(parts: DataFrame) -> DataFrame:
    """Sessions from the parts that the batches stored; closed ones have the id of the order that closed them."""
    sums = ["pages_viewed", "wishlist_items", "cart_items"]
    sessions = parts.groupBy("customer_id", "session_no").agg(
        F.min("first_event_id").alias("first_event_id"), F.min_by("started_at", "first_event_id").alias("started_at"),
        *[F.sum(c).cast("int").alias(c) for c in sums], F.max("closing_event_id").alias("closing_event_id"),
        F.max_by("session_date", "closing_event_id").alias("session_date"))
    return sessions.withColumn("interaction_score", ev.session_score(*[F.col(c) for c in sums])).select(
        *ev.SESSION_COLUMNS, ev.order_id_for_event("closing_event_id").alias("order_id"))
