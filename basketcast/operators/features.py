"""Point-in-time customer features over the purchase history.

Every feature of a row is computed from the customer's earlier rows only (frame ``UNBOUNDED PRECEDING ..
1 PRECEDING``), so training rows never look into the future.  All windows share the partitioning by
``customer_id``: the (customer, value) windows behind the running modes and distinct counts only add a
sort, not a shuffle.  Running modes use the count-and-first-seen struct trick instead of collecting
per-row lists, so the work stays linear in the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions.columns import CUSTOMER_ORDER, exact_mean_rounded

NUMERIC_FEATURES = [
    "age", "cum_orders_so_far", "cum_spent_so_far", "cum_avg_price_so_far", "cum_avg_discount_so_far",
    "cum_avg_rating_so_far", "days_since_prev_purchase", "avg_gap_between_purchases", "days_since_signup",
    "purchase_month", "purchase_quarter", "purchase_dayofweek", "n_unique_categories_so_far",
    "pages_viewed", "wishlist_items", "cart_items", "interaction_score",
]
CATEGORICAL_FEATURES = [
    "gender", "city", "state", "most_frequent_category_so_far", "most_frequent_brand_so_far",
    "prev_category", "prev_subcategory", "prev_brand", "device", "traffic_source", "search_keyword",
]
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

FEATURE_COLUMNS = [
    "age", "gender", "city", "state", "cum_orders_so_far", "cum_spent_so_far", "cum_avg_price_so_far",
    "cum_avg_discount_so_far", "cum_avg_rating_so_far", "days_since_prev_purchase", "avg_gap_between_purchases",
    "days_since_signup", "purchase_month", "purchase_quarter", "purchase_dayofweek",
    "most_frequent_category_so_far", "most_frequent_brand_so_far", "prev_category", "prev_subcategory",
    "prev_brand", "n_unique_categories_so_far", "is_cold_start", "pages_viewed", "wishlist_items", "cart_items",
    "interaction_score", "device", "traffic_source", "search_keyword",
]
ROW_KEY = ["customer_id", "order_item_id", "session_id"]


def by_customer():
    return Window.partitionBy("customer_id")


def customer_window():
    """Rows of one customer in the total customer order."""
    return by_customer().orderBy(*CUSTOMER_ORDER)


def prior_rows():
    """The customer's rows strictly before the current one."""
    return customer_window().rowsBetween(Window.unboundedPreceding, -1)


def up_to_current():
    return customer_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_position(history: DataFrame) -> DataFrame:
    """Add ``_pos``, the 1-based place of each row in its customer's total order."""
    return history.withColumn("_pos", F.row_number().over(customer_window()))


def _with_value_counts(df: DataFrame, value: str) -> DataFrame:
    """Add the running count of ``value`` per customer (``_c_<value>``) and its first position (``_f_<value>``)."""
    by_value = Window.partitionBy("customer_id", value).orderBy("_pos")
    whole = by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (df.withColumn(f"_c_{value}", F.row_number().over(by_value))
              .withColumn(f"_f_{value}", F.min("_pos").over(whole)))


def running_mode(value: str, skip_nulls: bool = False, frame=None) -> Column:
    """Most frequent ``value`` over the frame; ties go to the value seen first.

    The struct (running count, -first position, value) is largest exactly for the mode, so a running
    ``max`` over the frame yields it.  Needs the columns added by ``_with_value_counts``.
    """
    frame = frame if frame is not None else prior_rows()
    key = F.struct(F.col(f"_c_{value}").alias("n"), (-F.col(f"_f_{value}")).alias("first"), F.col(value).alias("v"))
    if skip_nulls:
        key = F.when(F.col(value).isNotNull(), key)
    return F.max(key).over(frame).getField("v")


def running_distinct(value: str, skip_nulls: bool = False, frame=None) -> Column:
    """Number of distinct ``value`` over the frame (a value counts once at its first occurrence)."""
    frame = frame if frame is not None else prior_rows()
    first_seen = F.col(f"_c_{value}") == 1
    if skip_nulls:
        first_seen = first_seen & F.col(value).isNotNull()
    return F.coalesce(F.sum(first_seen.cast("int")).over(frame), F.lit(0)).cast("int")


def _avg_double(c: str, frame) -> Column:
    """Mean over the frame from an exact decimal sum (the same value however the rows are grouped)."""
    return (F.sum(c).over(frame).cast("double") / F.count(c).over(frame))


def history_features(history: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """All point-in-time features for every history row, plus the next row's targets (``next_*``).

    ``hot`` lists customers too large for one task (see ``chunked_features``).  When it has rows, the
    chunked computation runs (same result, spread over many tasks); otherwise one window per customer.
    """
    if hot is not None and hot.limit(1).count() > 0:
        from basketcast.operators.chunked_features import history_features as chunked
        return chunked(history, hot)
    df = with_position(history)
    df = _with_value_counts(df, "category")
    df = _with_value_counts(df, "brand")
    prev_date = F.lag("purchase_date").over(customer_window())
    df = df.select(
        "*",
        (F.col("_pos") - 1).cast("int").alias("cum_orders_so_far"),
        F.sum("net_amount").over(prior_rows()).alias("cum_spent_so_far"),
        _avg_double("price", prior_rows()).alias("cum_avg_price_so_far"),
        _avg_double("discount", prior_rows()).alias("cum_avg_discount_so_far"),
        _avg_double("product_rating", prior_rows()).alias("cum_avg_rating_so_far"),
        prev_date.alias("prev_purchase_date"),
        F.datediff("purchase_date", prev_date).alias("days_since_prev_purchase"),
        F.datediff("purchase_date", "signup_date").alias("days_since_signup"),
        F.month("purchase_date").alias("purchase_month"),
        F.quarter("purchase_date").alias("purchase_quarter"),
        F.weekday("purchase_date").alias("purchase_dayofweek"),
        running_mode("category").alias("most_frequent_category_so_far"),
        running_mode("brand").alias("most_frequent_brand_so_far"),
        F.lag("category").over(customer_window()).alias("prev_category"),
        F.lag("subcategory").over(customer_window()).alias("prev_subcategory"),
        F.lag("brand").over(customer_window()).alias("prev_brand"),
        running_distinct("category").alias("n_unique_categories_so_far"),
        (F.col("_pos") == 1).alias("is_cold_start"),
        F.lead("category").over(customer_window()).alias("next_category"),
        F.lead("subcategory").over(customer_window()).alias("next_subcategory"),
        F.lead("product_name").over(customer_window()).alias("next_product_name"),
        F.lead("product_id").over(customer_window()).alias("next_product_id"),
        F.lead("purchase_date").over(customer_window()).alias("next_purchase_date"),
    )
    return df.withColumn("avg_gap_between_purchases", _avg_double("days_since_prev_purchase", prior_rows()))


def has_next(df: DataFrame) -> DataFrame:
    """Keep rows with a next purchase (always drops each customer's last row)."""
    return df.where(F.col("next_category").isNotNull() & F.col("next_product_name").isNotNull())


def next_targets(history: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    return has_next(history_features(history, hot)).select(
        *ROW_KEY, "next_category", "next_subcategory", "next_product_name", "next_product_id")


def pit_features(history: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Training rows: features of every row that has a next purchase, labelled with the next category."""
    return has_next(history_features(history, hot)).select(*ROW_KEY, *FEATURE_COLUMNS, "next_category")


def running_mode_category(history: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    return history_features(history, hot).select(*ROW_KEY, "most_frequent_category_so_far")


def running_mode_brand(history: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    return history_features(history, hot).select(*ROW_KEY, "most_frequent_brand_so_far")


def running_distinct_categories(history: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    return history_features(history, hot).select(*ROW_KEY, "n_unique_categories_so_far")


def purchase_gaps(history: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    return history_features(history, hot).select(*ROW_KEY, "prev_purchase_date", "days_since_prev_purchase",
                                            "avg_gap_between_purchases")


def target_distribution(targets: DataFrame) -> DataFrame:
    """Rows and share per next category.  The total is a window over the grouped rows (one per class)."""
    counts = targets.groupBy("next_category").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("next_category", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def cold_warm_split(features: DataFrame) -> DataFrame:
    """Row and customer counts of cold (first purchase) and warm training rows; empty sides show zeros."""
    seg = F.when(F.col("is_cold_start"), "cold").otherwise("warm")
    counts = features.groupBy(seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("customer_id").alias("n_customers"))
    spark = features.sparkSession
    both = spark.createDataFrame([("cold",), ("warm",)], "segment string")
    return F.broadcast(both).join(counts, "segment", "left").select(
        "segment", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"))


def latest_state(history: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Per customer, each feature's last non-null value in customer order, plus the history row count.

    The features are partitioned by customer already, so the aggregation adds no shuffle.
    """
    feats = history_features(history, hot)
    last_non_null = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_pos"))).alias(c)
                     for c in FEATURE_COLUMNS]
    return feats.groupBy("customer_id").agg(*last_non_null, F.count(F.lit(1)).alias("n_rows"))


# Values a scoring snapshot uses when a customer has no earlier purchase or a session value is missing.
SNAPSHOT_SESSION_DEFAULTS = {"pages_viewed": 5, "wishlist_items": 0, "cart_items": 1, "interaction_score": 0.5,
                             "device": "Mobile", "traffic_source": "Organic Search", "search_keyword": "Unknown"}
SNAPSHOT_RATING_DEFAULT = 3.5


def _snapshot_by_aggregation(history: DataFrame) -> DataFrame:
    """The snapshot from aggregations only (combined map-side, so a customer with a huge history is never one
    task): the last row and totals come from one ``max_by`` pass; prior sums are totals minus the last
    row; the previous row and the prior value counts come from the rows ordered before the last one;
    the average of all gaps telescopes to (last date - first date) / (rows - 1), purchase dates being
    always present.
    """
    order = F.struct(*CUSTOMER_ORDER)
    summed = {"net_amount": "spent", "price": "price", "discount": "discount", "product_rating": "rating"}
    current = ["age", "gender", "city", "state", "purchase_date", "signup_date", "pages_viewed", "wishlist_items",
               "cart_items", "interaction_score", "device", "traffic_source", "search_keyword"] + list(summed)
    totals = history.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by(F.struct(*current, order.alias("_order")), order).alias("_cur"),
        F.min("purchase_date").alias("_first_date"),
        *[F.sum(c).alias(f"_sum_{t}") for c, t in summed.items()],
        *[F.count(c).alias(f"_cnt_{t}") for c, t in summed.items()])
    last_order = totals.select("customer_id", F.col("_cur._order").alias("_last_order"))
    prior = history.join(last_order, "customer_id").where(order < F.col("_last_order"))
    prev = prior.groupBy("customer_id").agg(
        F.max_by(F.struct("category", "subcategory", "brand", "purchase_date"), order).alias("_prev"))

    def mode_of(value: str) -> DataFrame:
        counts = prior.where(F.col(value).isNotNull()).groupBy("customer_id", value).agg(
            F.count(F.lit(1)).alias("n"), F.min(order).alias("first"))
        return counts.groupBy("customer_id").agg(
            F.min_by(value, F.struct((-F.col("n")).alias("n"), F.col("first"))).alias(f"_mode_{value}"),
            F.count(F.lit(1)).alias(f"_distinct_{value}"))

    df = (totals.join(prev, "customer_id", "left").join(mode_of("category"), "customer_id", "left")
          .join(mode_of("brand"), "customer_id", "left"))
    cur = F.col("_cur")
    for c, t in summed.items():
        last_value = cur.getField(c)
        df = df.withColumn(f"_sum_{t}", F.col(f"_sum_{t}") - F.coalesce(last_value, F.lit(0))) \
            .withColumn(f"_n_{t}", F.col(f"_cnt_{t}") - F.when(last_value.isNotNull(), 1).otherwise(0))
    first_only = F.col("_n") == 1

    def default(value: Column, fallback) -> Column:
        return F.when(first_only, F.lit(fallback)).otherwise(value)

    def rounded_mean(t: str, places: int = 2) -> Column:
        return exact_mean_rounded(F.col(f"_sum_{t}"), F.col(f"_n_{t}"), places).cast("double")

    gap_sum = F.datediff(cur.getField("purchase_date"), F.col("_first_date"))
    d = SNAPSHOT_SESSION_DEFAULTS
    return df.select(
        "customer_id", cur.getField("age").alias("age"), cur.getField("gender").alias("gender"),
        cur.getField("city").alias("city"), cur.getField("state").alias("state"),
        (F.col("_n") - 1).cast("int").alias("cum_orders_so_far"),
        default(F.when(F.col("_n_spent") > 0, F.round("_sum_spent", 2)), 0).cast("decimal(22,2)").alias("cum_spent_so_far"),
        default(rounded_mean("price"), 0.0).alias("cum_avg_price_so_far"),
        default(rounded_mean("discount"), 0.0).alias("cum_avg_discount_so_far"),
        default(rounded_mean("rating"), SNAPSHOT_RATING_DEFAULT).alias("cum_avg_rating_so_far"),
        default(F.datediff(cur.getField("purchase_date"), F.col("_prev.purchase_date")), 0).cast("int")
        .alias("days_since_prev_purchase"),
        default(exact_mean_rounded(gap_sum, F.col("_n") - 1, 1).cast("double"), 0.0).alias("avg_gap_between_purchases"),
        F.datediff(cur.getField("purchase_date"), cur.getField("signup_date")).alias("days_since_signup"),
        F.month(cur.getField("purchase_date")).alias("purchase_month"),
        F.quarter(cur.getField("purchase_date")).alias("purchase_quarter"),
        F.weekday(cur.getField("purchase_date")).alias("purchase_dayofweek"),
        default(F.col("_mode_category"), "Unknown").alias("most_frequent_category_so_far"),
        default(F.col("_mode_brand"), "Unknown").alias("most_frequent_brand_so_far"),
        default(F.col("_prev.category"), "Unknown").alias("prev_category"),
        default(F.col("_prev.subcategory"), "Unknown").alias("prev_subcategory"),
        default(F.col("_prev.brand"), "Unknown").alias("prev_brand"),
        default(F.coalesce(F.col("_distinct_category"), F.lit(0)), 0).cast("int").alias("n_unique_categories_so_far"),
        first_only.alias("is_cold_start"),
        F.coalesce(cur.getField("pages_viewed"), F.lit(d["pages_viewed"])).cast("int").alias("pages_viewed"),
        F.coalesce(cur.getField("wishlist_items"), F.lit(d["wishlist_items"])).cast("int").alias("wishlist_items"),
        F.coalesce(cur.getField("cart_items"), F.lit(d["cart_items"])).cast("int").alias("cart_items"),
        F.coalesce(cur.getField("interaction_score"), F.lit(d["interaction_score"]).cast("decimal(5,3)"))
         .cast("decimal(5,3)").alias("interaction_score"),
        F.coalesce(cur.getField("device"), F.lit(d["device"])).alias("device"),
        F.coalesce(cur.getField("traffic_source"), F.lit(d["traffic_source"])).alias("traffic_source"),
        F.coalesce(cur.getField("search_keyword"), F.lit(d["search_keyword"])).alias("search_keyword"),
    )


def _snapshot_by_window(history: DataFrame) -> DataFrame:
    """The snapshot from one window per customer (the plan when no customer is too large for a task)."""
    df = with_position(history)
    df = _with_value_counts(df, "category")
    df = _with_value_counts(df, "brand")
    prev_date = F.lag("purchase_date").over(customer_window())
    df = df.select(
        "*",
        F.count(F.lit(1)).over(by_customer()).alias("_n"),
        F.sum("net_amount").over(prior_rows()).alias("_spent"),
        F.sum("price").over(prior_rows()).alias("_sum_price"), F.count("price").over(prior_rows()).alias("_n_price"),
        F.sum("discount").over(prior_rows()).alias("_sum_discount"),
        F.count("discount").over(prior_rows()).alias("_n_discount"),
        F.sum("product_rating").over(prior_rows()).alias("_sum_rating"),
        F.count("product_rating").over(prior_rows()).alias("_n_rating"),
        F.datediff("purchase_date", prev_date).alias("_gap"),
        running_mode("category", skip_nulls=True).alias("_mode_category"),
        running_mode("brand", skip_nulls=True).alias("_mode_brand"),
        F.lag("category").over(customer_window()).alias("_prev_category"),
        F.lag("subcategory").over(customer_window()).alias("_prev_subcategory"),
        F.lag("brand").over(customer_window()).alias("_prev_brand"),
        running_distinct("category", skip_nulls=True).alias("_distinct"),
    ).withColumn("_sum_gap", F.sum("_gap").over(up_to_current())).withColumn("_n_gap", F.count("_gap").over(up_to_current()))
    cur = df.where(F.col("_pos") == F.col("_n"))
    first_only = F.col("_n") == 1

    def default(value: Column, fallback) -> Column:
        return F.when(first_only, F.lit(fallback)).otherwise(value)

    def rounded_mean(c: str, places: int = 2) -> Column:
        return exact_mean_rounded(F.col(f"_sum_{c}"), F.col(f"_n_{c}"), places).cast("double")

    d = SNAPSHOT_SESSION_DEFAULTS
    return cur.select(
        "customer_id", "age", "gender", "city", "state",
        (F.col("_n") - 1).cast("int").alias("cum_orders_so_far"),
        default(F.round("_spent", 2), 0).cast("decimal(22,2)").alias("cum_spent_so_far"),
        default(rounded_mean("price"), 0.0).alias("cum_avg_price_so_far"),
        default(rounded_mean("discount"), 0.0).alias("cum_avg_discount_so_far"),
        default(rounded_mean("rating"), SNAPSHOT_RATING_DEFAULT).alias("cum_avg_rating_so_far"),
        default(F.col("_gap"), 0).cast("int").alias("days_since_prev_purchase"),
        default(rounded_mean("gap", 1), 0.0).alias("avg_gap_between_purchases"),
        F.datediff("purchase_date", "signup_date").alias("days_since_signup"),
        F.month("purchase_date").alias("purchase_month"),
        F.quarter("purchase_date").alias("purchase_quarter"),
        F.weekday("purchase_date").alias("purchase_dayofweek"),
        default(F.col("_mode_category"), "Unknown").alias("most_frequent_category_so_far"),
        default(F.col("_mode_brand"), "Unknown").alias("most_frequent_brand_so_far"),
        default(F.col("_prev_category"), "Unknown").alias("prev_category"),
        default(F.col("_prev_subcategory"), "Unknown").alias("prev_subcategory"),
        default(F.col("_prev_brand"), "Unknown").alias("prev_brand"),
        default(F.col("_distinct"), 0).cast("int").alias("n_unique_categories_so_far"),
        first_only.alias("is_cold_start"),
        F.coalesce("pages_viewed", F.lit(d["pages_viewed"])).cast("int").alias("pages_viewed"),
        F.coalesce("wishlist_items", F.lit(d["wishlist_items"])).cast("int").alias("wishlist_items"),
        F.coalesce("cart_items", F.lit(d["cart_items"])).cast("int").alias("cart_items"),
        F.coalesce("interaction_score", F.lit(d["interaction_score"]).cast("decimal(5,3)"))
         .cast("decimal(5,3)").alias("interaction_score"),
        F.coalesce("device", F.lit(d["device"])).alias("device"),
        F.coalesce("traffic_source", F.lit(d["traffic_source"])).alias("traffic_source"),
        F.coalesce("search_keyword", F.lit(d["search_keyword"])).alias("search_keyword"),
    )


def snapshot_features(history: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Scoring snapshot per customer: the last row is current, all earlier rows are prior.

    Unlike the training features, modes and distinct counts skip nulls, the average gap includes the
    current gap, sums and means are rounded, and customers with a single row get neutral defaults.
    When ``hot`` lists customers too large for one task, the snapshot is built from aggregations (combined
    map-side); otherwise from one window per customer, which needs fewer stages.
    """
    if hot is not None and hot.limit(1).count() > 0:
        return _snapshot_by_aggregation(history)
    return _snapshot_by_window(history)
