"""Product statistics and the ranking catalogue.

Line-level statistics are aggregated per product before they meet the product table, so the shuffle
carries one partial aggregate per product and map task instead of every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.columns import md5_bucket


def _mean(c: str):
    return F.avg(F.col(c).cast("double"))


def product_stats(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Every catalogue product with its sales statistics; never-sold products keep 0 orders, null means."""
    sold = lines.groupBy("product_id").agg(
        F.countDistinct("order_id").alias("prod_total_orders"),
        _mean("discount_pct").alias("prod_avg_discount_given"),
        _mean("quantity").alias("prod_avg_qty_sold"))
    return products.join(sold, "product_id", "left").select(
        "product_id", "product_name", "brand", "category", "subcategory",
        F.col("base_price").alias("price"),
        F.col("product_rating").cast("double").alias("prod_global_avg_rating"),
        F.col("product_popularity").alias("prod_global_popularity"),
        F.coalesce("prod_total_orders", F.lit(0)).cast("bigint").alias("prod_total_orders"),
        "prod_avg_discount_given", "prod_avg_qty_sold")


def product_catalog(history: DataFrame) -> DataFrame:
    """Ranking catalogue per sold product id, from the purchase history (doubled rows count twice)."""
    return history.groupBy("product_id", "product_name", "category", "subcategory", "brand").agg(
        _mean("price").alias("price"),
        _mean("product_rating").alias("avg_rating"),
        F.max("product_popularity").alias("popularity"),
        F.countDistinct("order_id").alias("total_orders"),
        _mean("discount").alias("avg_discount"),
        _mean("quantity").alias("avg_qty"))


def product_stats_by_name(history: DataFrame) -> DataFrame:
    """Statistics per product name; id and attributes come from the name's earliest history row."""
    first_row = F.struct("purchase_date", "order_id", "order_item_id", "session_id")
    attrs = F.min_by(F.struct("product_id", "category", "subcategory", "brand"), first_row)
    agg = history.groupBy("product_name").agg(
        attrs.alias("_first"),
        _mean("price").alias("price"),
        _mean("product_rating").alias("prod_global_avg_rating"),
        F.max("product_popularity").alias("prod_global_popularity"),
        F.countDistinct("order_id").alias("prod_total_orders"),
        _mean("discount").alias("prod_avg_discount_given"),
        _mean("quantity").alias("prod_avg_qty_sold"))
    return agg.select("product_name", "_first.product_id", "_first.category", "_first.subcategory",
                      "_first.brand", "price", "prod_global_avg_rating", "prod_global_popularity",
                      "prod_total_orders", "prod_avg_discount_given", "prod_avg_qty_sold")


def category_product_lists(catalog: DataFrame) -> DataFrame:
    """Sorted product ids of each category (the catalogue has a fixed size, so each list is bounded)."""
    return catalog.groupBy("category").agg(F.array_sort(F.collect_list("product_id")).alias("product_ids")) \
        .select("category", "product_ids", F.size("product_ids").alias("n_products"))


def random_active_products(products: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` active products: the smallest seeded md5 draws (a distributed top-n)."""
    draw = md5_bucket(F.concat(F.lit(f"{seed}:"), F.col("product_id")))
    return (products.where(F.col("is_active")).withColumn("_draw", draw)
            .orderBy("_draw", "product_id").limit(n)
            .select("product_id", "product_name", "category", "brand", "base_price"))
