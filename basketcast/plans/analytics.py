"""Jobs over the catalogue, the prediction log, evaluation, ranking pairs, cold start and segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import (activity, catalog, coldstart, evaluation, features, pairs, predictions, rfm,
                                  segments, sketches)
from basketcast.plans.history import customer_history, history_of
import os

from basketcast.session import materialize, new_work_dir
from basketcast.sinks.outputs import segment_records
from basketcast.sinks.store import TableStore, with_new_ids
from basketcast.sources import Tables


# --- catalogue -------------------------------------------------------------------------------------------------
def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.product_stats(t.product_dim, t.order_line_facts)


def catalog_of(t: Tables) -> DataFrame:
    return catalog.product_catalog(history_of(t))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_of(Tables(spark, data_dir))


def product_stats_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.product_stats_by_name(history_of(Tables(spark, data_dir)))


def category_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.category_product_lists(catalog_of(Tables(spark, data_dir)))


def random_active_products(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    return catalog.random_active_products(Tables(spark, data_dir).product_dim, n, seed)


# --- customer summaries ----------------------------------------------------------------------------------------
def customer_rfm(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    t = Tables(spark, data_dir)
    return rfm.customer_rfm(t.order_line_facts, t.order_facts, t.shopper_dim, t.product_dim, as_of)


def customers_due_for_prediction(spark: SparkSession, data_dir: str,
                                 as_of: dt.datetime = dt.datetime(2024, 12, 1, 12, 0, 0)) -> DataFrame:
    t = Tables(spark, data_dir)
    return rfm.customers_due_for_prediction(t.order_line_facts, t.order_facts, t.shopper_dim, t.product_dim,
                                            t.prediction_log, as_of)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.customer_360(t.shopper_dim, t.order_facts, t.order_line_facts, t.prediction_log,
                                 t.session_facts, t.shopper_events, t.campaign_touches)


def campaign_response(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity.campaign_response(t.campaign_dim, t.campaign_touches)


def session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.session_conversion(Tables(spark, data_dir).session_facts)


# --- prediction log --------------------------------------------------------------------------------------------
def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.latest_predictions(Tables(spark, data_dir).prediction_log) \
        .select(*predictions.LATEST_PREDICTION_COLUMNS)


def category_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return predictions.category_candidates(predictions.warm_latest(t.prediction_log), materialize(catalog_of(t)))


def top_n_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    t = Tables(spark, data_dir)
    return predictions.top_n_products(materialize(predictions.warm_latest(t.prediction_log)),
                                      materialize(catalog_of(t)), n)


def prediction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    warm = materialize(predictions.warm_latest(t.prediction_log))
    return predictions.prediction_rows(warm, predictions.top_n_products(warm, materialize(catalog_of(t))))


# --- evaluation ------------------------------------------------------------------------------------------------
def evaluated_of(t: Tables, carry=None) -> DataFrame:
    hist = history_of(t) if carry is None else features.history_features(*customer_history(t))
    return evaluation.evaluated_predictions(t.prediction_log, hist, carry)


def topk_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.topk_accuracy(evaluated_of(Tables(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(evaluated_of(Tables(spark, data_dir)))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return evaluation.ranking_metrics(t.prediction_log, history_of(t))


# --- ranking pairs ---------------------------------------------------------------------------------------------
PAIR_CARRY = ["product_id", "category", "most_frequent_brand_so_far", "cum_avg_price_so_far"]


def queries_of(t: Tables, with_features: bool = False) -> DataFrame:
    return pairs.queries(evaluated_of(t, PAIR_CARRY if with_features else None))


def positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.positive_pairs(queries_of(Tables(spark, data_dir)))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pairs.hard_negatives(queries_of(t), materialize(catalog_of(t)))


def easy_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pairs.easy_negatives(queries_of(t), materialize(catalog_of(t)))


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pairs.pair_features(materialize(queries_of(t, with_features=True)), materialize(catalog_of(t)))


def query_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.query_group_sizes(pair_features(spark, data_dir))


# --- cold start and routing ------------------------------------------------------------------------------------
def age_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return coldstart.age_buckets(Tables(spark, data_dir).shopper_dim)


def demo_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return coldstart.demo_popularity(history_of(Tables(spark, data_dir)))


def cold_start_recommend(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    t = Tables(spark, data_dir)
    hist = history_of(t)
    return coldstart.cold_start_recommend(features.latest_state(*customer_history(t)), materialize(coldstart.demo_popularity(hist)),
                                          materialize(catalog.product_stats_by_name(hist)), n)


def route_customers(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    requested = ids if ids is not None else coldstart.default_requested_ids(t.shopper_dim, t.shopper_events)
    return coldstart.route_customers(requested, history_of(t))


def global_popular_fallback(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    t = Tables(spark, data_dir)
    hist = history_of(t)
    routes = coldstart.route_customers(coldstart.default_requested_ids(t.shopper_dim, t.shopper_events), hist)
    return coldstart.global_popular_fallback(routes, hist, materialize(catalog.product_catalog(hist)), n)


# --- segments --------------------------------------------------------------------------------------------------
def segments_of(t: Tables) -> DataFrame:
    return segments.customer_segments(predictions.latest_predictions(t.prediction_log), t.product_dim)


SEGMENT_MODEL_VERSION = "basketcast-segments-1"


def customer_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      created_at: dt.datetime | None = None) -> DataFrame:
    """Campaign segments of the latest predictions; they join the segment table in ``out_dir``, with ids and not dispatched."""
    segs = materialize(segments_of(Tables(spark, data_dir)), "segments")
    store = TableStore(spark, data_dir, os.path.join(out_dir or new_work_dir(spark, "segments"), "tables"))
    store.append("segment_log", with_new_ids(segment_records(segs, SEGMENT_MODEL_VERSION, created_at or dt.datetime.now()),
                                             store.read("segment_log"), "segment_id"))
    return segs


def category_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.category_segments(predictions.warm_latest(Tables(spark, data_dir).prediction_log))


def pending_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.pending_segments(Tables(spark, data_dir).segment_log).drop("avg_confidence")


def campaign_queue_preview(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    return segments.campaign_queue_preview(segments.pending_segments(Tables(spark, data_dir).segment_log), top)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_summary(segments_of(Tables(spark, data_dir)))


# --- sketches --------------------------------------------------------------------------------------------------
def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_buyers(history_of(Tables(spark, data_dir)))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sketches.approx_feature_medians(features.pit_features(*customer_history(t)))


def approx_keyword_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_keyword_heavy_hitters(Tables(spark, data_dir).shopper_events)
