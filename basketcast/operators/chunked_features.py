"""Point-in-time features computed in chunks, so a customer holding a large share of all purchase rows
is spread over many tasks instead of one.

Rows of hot customers are cut into chunks by purchase day (a monotone key of the customer order);
every other customer is a single chunk.  Each chunk runs its own windows; a per-(customer, chunk)
table then carries what the earlier chunks contribute: row counts, sums and non-null counts, the last
row (for lags), the next chunk's first row (for leads), per-value counts and first positions (for the
running modes and distinct counts) and the best mode key seen so far.  All of these are exact, so
the result equals a single window over the whole customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions.columns import CUSTOMER_ORDER
from basketcast.functions.skew import in_even_tasks
from basketcast.session import materialize

KEY = ["customer_id", "_chunk"]
# Summed in exact decimals, so chunk sums add up to exactly the whole-customer sums.
SUMMED = {"net_amount": "_net", "price": "_price", "discount": "_disc", "product_rating": "_rate"}
MODE_VALUES = {"category": "_cat", "brand": "_brand"}
NEXT_FIELDS = ["category", "subcategory", "product_name", "product_id", "purchase_date"]


HOT_ORDERS_SETTING = "spark.basketcast.hotCustomerOrders"
DEFAULT_HOT_ORDERS = 200_000


def hot_threshold(spark) -> int:
    """Orders above which a customer's history is split across tasks (a Spark setting, default 200,000)."""
    return int(spark.conf.get(HOT_ORDERS_SETTING, str(DEFAULT_HOT_ORDERS)))


def hot_customers(orders: DataFrame, hot_orders: int) -> DataFrame:
    """Customers with more than ``hot_orders`` orders.  Their number is at most orders / ``hot_orders``,
    a proven bound, so the table is broadcast."""
    return orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_orders) \
        .select("customer_id", F.lit(True).alias("_hot"))


ROWS_PER_TASK = 50_000


def by_customer(history: DataFrame, orders: DataFrame, n_lines: int) -> tuple[DataFrame, DataFrame | None]:
    """``history`` dealt out for per-customer windows, and the customers that need several tasks, if there are any.

    ``n_lines`` is the number of order lines behind ``history``.  With customers to split, the chunks deal out the rows.
    """
    hot = hot_customers(orders, hot_threshold(orders.sparkSession))
    if hot.limit(1).count() > 0:
        return history, hot
    return in_even_tasks(history, n_lines, ROWS_PER_TASK, "customer_id"), None


def _local():
    return Window.partitionBy(*KEY).orderBy(*CUSTOMER_ORDER)


def _local_prior():
    return _local().rowsBetween(Window.unboundedPreceding, -1)


def _earlier_chunks():
    return Window.partitionBy("customer_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)


def _chunk_order():
    return Window.partitionBy("customer_id").orderBy("_chunk")


def _value_tables(df: DataFrame, value: str, tag: str, chunks: DataFrame) -> DataFrame:
    """Per (customer, chunk): the values seen in the chunk with their count before the chunk and their
    first position in the customer order, the best mode key at the chunk's end, and how many values
    were seen for the first time in this chunk."""
    per = df.groupBy("customer_id", "_chunk", F.col(value).alias("v")).agg(
        F.count(F.lit(1)).alias("n"), F.min("_lpos").alias("f"))
    by_value = Window.partitionBy("customer_id", "v")
    per = per.select("*",
                     F.coalesce(F.sum("n").over(by_value.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
                                F.lit(0)).alias("before"),
                     F.min("_chunk").over(by_value).alias("first_chunk"))
    starts = chunks.select("customer_id", F.col("_chunk").alias("first_chunk"), F.col("_rows_before").alias("_rb"))
    per = per.join(starts, ["customer_id", "first_chunk"]).withColumn(
        "first_pos", F.when(F.col("_chunk") == F.col("first_chunk"), F.col("_rb") + F.col("f")))
    per = per.withColumn("first_pos", F.max("first_pos").over(by_value))
    end_key = F.struct((F.col("before") + F.col("n")).alias("n"), (-F.col("first_pos")).alias("first"), F.col("v"))
    return per.groupBy(*KEY).agg(
        F.collect_list(F.struct("v", "before", "first_pos")).alias(f"{tag}_seen"),
        F.max(end_key).alias(f"{tag}_chunk_best"),
        F.count(F.when(F.col("_chunk") == F.col("first_chunk"), 1)).alias(f"{tag}_new"))


def history_features(history: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Same columns and values as ``features.history_features``; ``hot`` lists customers to split."""
    df = history
    if hot is not None:
        df = df.join(F.broadcast(hot), "customer_id", "left")
        chunk = F.when(F.col("_hot"), F.datediff("purchase_date", F.lit("1970-01-01"))).otherwise(F.lit(0))
        df = df.withColumn("_chunk", chunk.cast("int")).drop("_hot")
    else:
        df = df.withColumn("_chunk", F.lit(0))
    local, prior = _local(), _local_prior()
    cols = ["*", F.row_number().over(local).alias("_lpos"),
            F.lag("purchase_date").over(local).alias("_lag_date"),
            F.lag("category").over(local).alias("_lag_category"),
            F.lag("subcategory").over(local).alias("_lag_subcategory"),
            F.lag("brand").over(local).alias("_lag_brand"),
            F.lead(F.struct(*NEXT_FIELDS)).over(local).alias("_lead")]
    for c, tag in SUMMED.items():
        cols += [F.sum(c).over(prior).alias(f"{tag}_ls"), F.count(c).over(prior).alias(f"{tag}_lc")]
    df = df.select(*cols)
    df = df.withColumn("_gap_local", F.datediff("purchase_date", "_lag_date"))
    df = df.withColumn("_gap_ls", F.sum("_gap_local").over(prior)).withColumn("_gap_lc", F.count("_gap_local").over(prior))
    for value in MODE_VALUES:
        df = df.withColumn(f"_lc_{value}", F.row_number().over(
            Window.partitionBy("customer_id", "_chunk", value).orderBy("_lpos")))
    # the chunk-local rows feed the chunk table, both value tables and the final join: store them once
    df = materialize(df, "chunked-rows")

    summary = [F.count(F.lit(1)).alias("_n"),
               F.max_by(F.struct("purchase_date", "category", "subcategory", "brand"), "_lpos").alias("_last"),
               F.min_by(F.struct("purchase_date", "category", "subcategory", "product_name", "product_id"), "_lpos")
               .alias("_first"),
               F.sum("_gap_local").alias("_gap_inner_s"), F.count("_gap_local").alias("_gap_inner_c")]
    for c, tag in SUMMED.items():
        summary += [F.sum(c).alias(f"{tag}_s"), F.count(c).alias(f"{tag}_c")]
    chunks = df.groupBy(*KEY).agg(*summary)
    earlier, order = _earlier_chunks(), _chunk_order()
    prev_last = F.lag("_last").over(order)
    first_gap = F.datediff(F.col("_first.purchase_date"), prev_last.getField("purchase_date"))
    chunks = chunks.select("*", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows_before"),
                           prev_last.alias("_prev_last"),
                           F.lead(F.struct(*[F.col(f"_first.{c}").alias(c) for c in NEXT_FIELDS])).over(order)
                           .alias("_next_first"),
                           first_gap.alias("_first_gap"),
                           (F.coalesce(F.col("_gap_inner_s"), F.lit(0)) + F.coalesce(first_gap, F.lit(0))).alias("_gap_s"),
                           (F.col("_gap_inner_c") + F.when(first_gap.isNotNull(), 1).otherwise(0)).alias("_gap_c"))
    offsets = [F.sum(f"{tag}_s").over(earlier).alias(f"{tag}_es") for tag in SUMMED.values()]
    offsets += [F.coalesce(F.sum(f"{tag}_c").over(earlier), F.lit(0)).alias(f"{tag}_ec") for tag in SUMMED.values()]
    offsets += [F.coalesce(F.sum("_gap_s").over(earlier), F.lit(0)).alias("_gap_es"),
                F.coalesce(F.sum("_gap_c").over(earlier), F.lit(0)).alias("_gap_ec")]
    chunks = materialize(chunks.select("*", *offsets), "chunk-offsets")
    for value, tag in MODE_VALUES.items():
        chunks = chunks.join(_value_tables(df, value, tag, chunks), KEY)
        chunks = chunks.withColumn(f"{tag}_best_before", F.max(f"{tag}_chunk_best").over(earlier)) \
            .withColumn(f"{tag}_new_before", F.coalesce(F.sum(f"{tag}_new").over(earlier), F.lit(0)))
    keep = ["_rows_before", "_prev_last", "_next_first", "_first_gap", "_gap_es", "_gap_ec"] + \
        [f"{tag}_{s}" for tag in SUMMED.values() for s in ("es", "ec")] + \
        [f"{tag}_{s}" for tag in MODE_VALUES.values() for s in ("seen", "best_before", "new_before")]
    df = df.join(chunks.select(*KEY, *keep), KEY)
    return _finish(df)


def _sum_or_null(local_sum: str, local_cnt: str, early_sum: str, early_cnt: str) -> Column:
    total = F.col(local_cnt) + F.col(early_cnt)
    return F.when(total > 0, F.coalesce(F.col(local_sum), F.lit(0)) + F.coalesce(F.col(early_sum), F.lit(0)))


def _mean(tag: str) -> Column:
    total = F.col(f"{tag}_lc") + F.col(f"{tag}_ec")
    exact = F.coalesce(F.col(f"{tag}_ls"), F.lit(0)) + F.coalesce(F.col(f"{tag}_es"), F.lit(0))
    return F.when(total > 0, exact.cast("double") / total)


def _finish(df: DataFrame) -> DataFrame:
    first_in_chunk = F.col("_lpos") == 1
    prev = F.col("_prev_last")
    prev_date = F.when(first_in_chunk, prev.getField("purchase_date")).otherwise(F.col("_lag_date"))
    gap = F.datediff("purchase_date", prev_date)
    nxt = F.coalesce(F.col("_lead"), F.col("_next_first"))
    # the chunk's first row takes its gap from the previous chunk; later rows of the chunk count it as prior
    carries = (F.col("_lpos") >= 2) & F.col("_first_gap").isNotNull()
    carried_gap = F.when(carries, F.col("_first_gap")).otherwise(F.lit(0))
    carried_n = F.when(carries, F.lit(1)).otherwise(F.lit(0))
    out = df.select(
        "*",
        (F.col("_rows_before") + F.col("_lpos")).alias("_pos"),
        (F.col("_rows_before") + F.col("_lpos") - 1).cast("int").alias("cum_orders_so_far"),
        _sum_or_null("_net_ls", "_net_lc", "_net_es", "_net_ec").cast("decimal(22,2)").alias("cum_spent_so_far"),
        _mean("_price").alias("cum_avg_price_so_far"), _mean("_disc").alias("cum_avg_discount_so_far"),
        _mean("_rate").alias("cum_avg_rating_so_far"),
        prev_date.alias("prev_purchase_date"), gap.alias("days_since_prev_purchase"),
        F.datediff("purchase_date", "signup_date").alias("days_since_signup"),
        F.month("purchase_date").alias("purchase_month"), F.quarter("purchase_date").alias("purchase_quarter"),
        F.weekday("purchase_date").alias("purchase_dayofweek"),
        F.when(first_in_chunk, prev.getField("category")).otherwise(F.col("_lag_category")).alias("prev_category"),
        F.when(first_in_chunk, prev.getField("subcategory")).otherwise(F.col("_lag_subcategory")).alias("prev_subcategory"),
        F.when(first_in_chunk, prev.getField("brand")).otherwise(F.col("_lag_brand")).alias("prev_brand"),
        ((F.col("_rows_before") + F.col("_lpos")) == 1).alias("is_cold_start"),
        nxt.getField("category").alias("next_category"), nxt.getField("subcategory").alias("next_subcategory"),
        nxt.getField("product_name").alias("next_product_name"), nxt.getField("product_id").alias("next_product_id"),
        nxt.getField("purchase_date").alias("next_purchase_date"),
        ((F.coalesce(F.col("_gap_ls"), F.lit(0)) + carried_gap + F.col("_gap_es"))
         / F.when((F.col("_gap_lc") + carried_n + F.col("_gap_ec")) > 0,
                  F.col("_gap_lc") + carried_n + F.col("_gap_ec"))).alias("avg_gap_between_purchases"))
    prior = _local_prior()
    for value, tag in MODE_VALUES.items():
        seen = F.filter(f"{tag}_seen", lambda x: x["v"].eqNullSafe(F.col(value)))
        entry = F.element_at(seen, 1)
        count = entry["before"] + F.col(f"_lc_{value}")
        key = F.struct(count.alias("n"), (-entry["first_pos"]).alias("first"), F.col(value).alias("v"))
        out = out.withColumn(f"_key_{value}", key).withColumn(f"_first_{value}", (count == 1).cast("int"))
    out = out.select(
        "*",
        F.greatest(F.col("_cat_best_before"), F.max("_key_category").over(prior)).getField("v")
        .alias("most_frequent_category_so_far"),
        F.greatest(F.col("_brand_best_before"), F.max("_key_brand").over(prior)).getField("v")
        .alias("most_frequent_brand_so_far"),
        (F.col("_cat_new_before") + F.coalesce(F.sum("_first_category").over(prior), F.lit(0))).cast("int")
        .alias("n_unique_categories_so_far"))
    return out
