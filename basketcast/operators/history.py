"""The flat purchase history: one row per order line and matching session.

Join plan: orders take their customer first, while they are few and narrow.  Lines join them on ``order_id`` and the order's
sessions on the same key (one shuffle by ``order_id`` serves both); products are a fixed-size catalogue that Spark broadcasts
under its size threshold.  Only the per-customer windows that may follow shuffle the joined rows by customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.columns import net_amount
from basketcast.functions.skew import in_even_tasks

HISTORY_COLUMNS = [
    "customer_id", "age", "gender", "city", "state", "signup_date", "order_id", "purchase_date",
    "purchase_number", "order_item_id", "product_id", "product_name", "brand", "category", "subcategory",
    "price", "discount", "quantity", "net_amount", "product_rating", "product_popularity", "session_id",
    "device", "traffic_source", "search_keyword", "pages_viewed", "wishlist_items", "cart_items",
    "interaction_score",
]
LINES_PER_TASK = 100_000


def purchase_history(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
                     sessions: DataFrame, n_lines: int = 0) -> DataFrame:
    """Inner joins to orders, customers and products, left join to the order's closed sessions.

    Told their number ``n_lines``, many lines meet their orders and sessions in tasks of about ``LINES_PER_TASK`` lines.

    An order with two sessions yields each of its lines twice; an order without a session keeps null
    session columns.  Lines whose order, customer or product is missing are dropped.
    """
    l = lines.select("order_item_id", "order_id", "product_id", "quantity",
                     F.col("unit_price").alias("price"), F.col("discount_pct").alias("discount"))
    l = in_even_tasks(l, n_lines, LINES_PER_TASK, "order_id")
    o = orders.select("order_id", "customer_id", "purchase_date", "purchase_number")
    s = sessions.where(F.col("order_id").isNotNull()).select(
        "order_id", "session_id", "device", "traffic_source", "search_keyword", "pages_viewed",
        "wishlist_items", "cart_items", "interaction_score")
    p = products.select("product_id", "product_name", "brand", "category", "subcategory", "product_rating",
                        "product_popularity")
    c = customers.select("customer_id", "age", "gender", "city", "state", "signup_date")
    joined = (l.join(o.join(c, "customer_id"), "order_id").join(s, "order_id", "left").join(p, "product_id")
              .withColumn("net_amount", net_amount("price", "quantity", "discount")))
    return joined.select(*HISTORY_COLUMNS)


def ordered_history(history: DataFrame, limit: int | None = None) -> DataFrame:
    """The history sorted by customer, date and purchase number (a range-partitioned global sort), with
    an optional row limit for previews."""
    ordered = history.orderBy("customer_id", "purchase_date", "purchase_number", "order_id", "order_item_id",
                              "session_id")
    return ordered.limit(limit) if limit else ordered


def history_for_customers(history: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """History rows of the requested customers (a left-semi join, so repeated or unknown ids are harmless)."""
    ids = customer_ids.select(F.col(customer_ids.columns[0]).alias("customer_id"))
    return history.join(ids, "customer_id", "left_semi")


def segment_member_ids(segments: DataFrame) -> DataFrame:
    """Every customer id named in the member lists of stored segments."""
    return segments.select(F.explode("customer_ids").alias("customer_id"))
