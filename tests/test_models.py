"""Laws of the model jobs: probabilities, accuracy floor, importances, ranking quality, persistence."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from basketcast.plans import analytics, modeling
from basketcast.plans.history import history_of
from basketcast.sources import Tables


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return modeling.prepare(spark, sf001)


def test_category_model_laws(spark, sf001, prepared, scratch):
    out = modeling.category_model_train(spark, sf001, model_dir=scratch)
    rows = out.collect()
    assert len(rows) == prepared.test.count()
    for r in rows[:200]:
        assert r["top3"][0]["category"] == r["predicted_category"]
        probs = [x["prob"] for x in r["top3"]]
        assert probs == sorted(probs, reverse=True)
    top1 = sum(r["predicted_category"] == r["next_category"] for r in rows) / len(rows)
    shares = prepared.train.groupBy("next_category").count().orderBy(F.desc("count")).first()["count"] / prepared.train.count()
    assert top1 >= shares - 0.05


def test_comparison_and_importance(spark, sf001):
    comp = modeling.model_comparison(spark, sf001).collect()
    assert len(comp) >= 2 and sum(r["is_best"] for r in comp) == 1
    assert all(0 <= r["top1_accuracy"] <= r["top3_accuracy"] <= 1 for r in comp)
    imp = modeling.feature_importance(spark, sf001).collect()
    assert len(imp) == 28 and abs(sum(r["importance"] for r in imp) - 1.0) < 1e-6
    assert sum(r["in_top15"] for r in imp) == 15


def test_query_groups_are_bounded(spark, sf001):
    sizes = analytics.query_group_sizes(spark, sf001)
    assert sizes.where((F.col("n_candidates") < 1) | (F.col("n_candidates") > 6) | (F.col("n_positive") != 1)).count() == 0


def test_save_load_round_trip(spark, sf001, scratch):
    rows = modeling.model_save_load(spark, sf001, model_dir=scratch).collect()
    assert all(r["reproduces"] for r in rows)


def test_batch_predict_covers_every_customer(spark, sf001, scratch):
    out = modeling.batch_predict(spark, sf001, out_dir=scratch)
    from basketcast.operators import features
    from basketcast.plans.history import history_of
    state = features.latest_state(history_of(modeling.Tables(spark, sf001)))
    assert out.count() == state.count() and out.select("customer_id").distinct().count() == state.count()
    warm = out.where(~F.col("is_cold_start"))
    assert warm.where(F.col("predicted_next_category").isNull()).count() == 0
    cold = out.where(F.col("is_cold_start"))
    assert cold.where(F.col("cold_start_strategy") != "demographic_popularity").count() == 0


def test_stored_imputation_computes_the_features_once_and_fills_odd_rows(spark, odd_dir, scratch, monkeypatch):
    read, dealt_out = spark.sparkContext.accumulator(0), modeling.customer_history

    @F.udf("string")
    def counted(customer_id):
        read.add(1)
        return customer_id

    def watched(tables):
        history, hot = dealt_out(tables)
        return history.withColumn("customer_id", counted("customer_id")), hot

    monkeypatch.setattr(modeling, "customer_history", watched)
    filled = modeling.impute_features(spark, odd_dir, scratch, store=True)
    rows = filled.collect()
    t = Tables(spark, odd_dir)
    n_rows = history_of(t).count()
    assert read.value == n_rows
    modeling.encode_unseen(spark, odd_dir).collect()
    assert read.value == 3 * n_rows  # once more for the codes and once for the snapshot
    pit = modeling.features.pit_features(history_of(t))
    expected = modeling.encoding.impute(pit, modeling.encoding.exact_medians(pit)).select(*modeling.IMPUTED_COLUMNS)
    assert filled.columns == expected.columns and len(rows) == expected.count() > 0
    assert filled.exceptAll(expected).count() == 0
