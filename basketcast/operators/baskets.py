"""What customers buy together and how long they keep buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bought_together(lines: DataFrame) -> DataFrame:
    """Ordered pairs of products found in one order: orders_together, share of the first product's orders, and lift.

    A product counts once per order.  Each pair is counted in one direction only and mirrored afterwards.
    """
    baskets = lines.select("order_id", "product_id").distinct()
    others = baskets.select("order_id", F.col("product_id").alias("other_product_id"))
    counted = (baskets.join(others, "order_id").where("product_id < other_product_id")
               .groupBy("product_id", "other_product_id").agg(F.count("*").alias("orders_together")))
    mirrored = counted.select(F.explode(F.array(
        F.struct("product_id", "other_product_id"),
        F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")))).alias("pair"),
        "orders_together").select("pair.*", "orders_together")
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    n_orders = lines.agg(F.count_distinct("order_id").alias("n_orders"))  # one row
    return (mirrored.join(orders, "product_id")
            .join(orders.select(F.col("product_id").alias("other_product_id"), F.col("n").alias("n_other")), "other_product_id")
            .join(F.broadcast(n_orders)).select(
                "product_id", "other_product_id", "orders_together", (F.col("orders_together") / F.col("n")).alias("share"),
                (F.col("orders_together").cast("double") * F.col("n_orders") / (F.col("n").cast("double") * F.col("n_other"))).alias("lift")))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of the customers who first ordered in a month that order again in each later month."""
    months = orders.select("customer_id", F.trunc("purchase_date", "month").alias("month")).distinct()
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    later = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    active = months.groupBy("cohort", later.cast("int").alias("months_later")).agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        "cohort", "months_later", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention"))
