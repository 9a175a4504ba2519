"""Purchases as the shop reports them, each decided once: stored, a repeat of a stored line, or in conflict with its order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.columns import net_amount

RECEIPT_COLUMNS = ["customer_id", "order_id", "product_id", "session_id", "quantity", "unit_price", "discount_pct", "net_amount",
                   "status", "new_customer", "new_order", "new_session"]
DECIDING = ["record", "customer_id", "order_id", "product_id", "session_id", "quantity", "price", "discount"]
LINE = ["order_id", "product_id", "quantity", "unit_price", "discount_pct"]


def _first_of_missing(accepted: DataFrame, existing: DataFrame, key: str, flag: str) -> DataFrame:
    """Numbers of the records that are the first to name a ``key`` which ``existing`` lacks."""
    missing = accepted.where(F.col(key).isNotNull()).join(existing.select(key), key, "left_anti")
    return missing.groupBy(key).agg(F.min("record").alias("record")).select("record", F.lit(True).alias(flag))


def receipts(records: DataFrame, customers: DataFrame, orders: DataFrame, lines: DataFrame, sessions: DataFrame) -> DataFrame:
    """Decide every row of ``records`` (valid export rows, numbered in export order in ``record``) by its ``DECIDING`` columns.

    An order belongs to the customer that it is stored for, or else to that of its first record; a record that names another
    customer is a conflict.  A record whose order line is stored already is a repeat.  All others are to be stored, lines of
    known orders too.  The first record, conflicts aside, of a customer, order or session that is not stored yet says so.
    """
    priced = records.select(*DECIDING).withColumns({
        "bought": F.coalesce("quantity", F.lit(1)).cast("int"), "unit_price": F.col("price").try_cast("decimal(12,2)"),
        "discount_pct": F.coalesce(F.col("discount").try_cast("decimal(5,2)"), F.lit(0).cast("decimal(5,2)"))})
    owners = priced.groupBy("order_id").agg(F.min_by("customer_id", "record").alias("first_owner")).join(
        orders.select("order_id", F.col("customer_id").alias("stored_owner")), "order_id", "left").select(
        "order_id", F.coalesce("stored_owner", "first_owner").alias("owner"))
    known = lines.select(*LINE).distinct().select(*[F.col(c).alias(f"line_{c}") for c in LINE], F.lit(True).alias("known"))
    same_line = F.col("order_id") == F.col("line_order_id")
    for mine, stored in (("product_id", "line_product_id"), ("bought", "line_quantity"), ("unit_price", "line_unit_price"),
                         ("discount_pct", "line_discount_pct")):
        same_line &= F.col(mine).eqNullSafe(F.col(stored))
    conflict = F.coalesce(F.col("customer_id") != F.col("owner"), F.lit(False))
    owned = priced.join(owners, "order_id")
    accepted = owned.where(~conflict)
    decided = owned.join(known, same_line, "left").withColumn(
        "status", F.when(conflict, "conflict").when(F.col("known"), "repeat").otherwise("stored"))
    flags = [("new_customer", customers, "customer_id"), ("new_order", orders, "order_id"), ("new_session", sessions, "session_id")]
    for flag, existing, key in flags:
        decided = decided.join(_first_of_missing(accepted, existing, key, flag), "record", "left")
    return decided.withColumns({flag: F.coalesce(flag, F.lit(False)) for flag, _, _ in flags}).withColumn(
        "net_amount", net_amount(quantity="bought")).drop("owner", "known", *[f"line_{c}" for c in LINE])


def receipt_rows(decided: DataFrame) -> DataFrame:
    return decided.drop("quantity").withColumnRenamed("bought", "quantity").select(*RECEIPT_COLUMNS)
