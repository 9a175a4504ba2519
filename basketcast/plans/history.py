"""Jobs over the purchase history and the point-in-time features built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import features, history
from basketcast.operators.chunked_features import by_customer
from basketcast.sources import Tables


def history_of(t: Tables) -> DataFrame:
    return history.purchase_history(t.order_line_facts, t.order_facts, t.shopper_dim, t.product_dim,
                                    t.session_facts, t.order_line_facts.count())


def customer_history(t: Tables) -> tuple[DataFrame, DataFrame | None]:
    """The purchase history dealt out by customer, and the customers whose history is split across tasks."""
    return by_customer(history_of(t), t.order_facts, t.order_line_facts.count())


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_of(Tables(spark, data_dir))


def customer_history_lookup(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """History of the requested customers; by default every member of the stored segments."""
    t = Tables(spark, data_dir)
    requested = ids if ids is not None else history.segment_member_ids(t.segment_log)
    return history.history_for_customers(history_of(t), requested)


def next_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return features.next_targets(*customer_history(t))


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.target_distribution(next_targets(spark, data_dir))


def pit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return features.pit_features(*customer_history(t))


def running_mode_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return features.running_mode_category(*customer_history(t))


def running_mode_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return features.running_mode_brand(*customer_history(t))


def running_distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return features.running_distinct_categories(*customer_history(t))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return features.purchase_gaps(*customer_history(t))


def cold_warm_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.cold_warm_split(pit_features(spark, data_dir))


def snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return features.snapshot_features(*customer_history(t))


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return features.latest_state(*customer_history(t))
