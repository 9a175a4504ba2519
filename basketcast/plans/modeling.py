"""Model jobs: feature preparation, the next-category classifier, the product ranker, batch and
on-demand scoring, and model persistence.

Training frames are checkpointed into the shared checkpoint folder once, so the several fits and
evaluations of a job do not recompute the feature windows.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.functions.columns import md5_bucket
from basketcast.modeling import category as cat_model
from basketcast.modeling import ranker
from basketcast.modeling.category import CategoryModel
from basketcast.operators import catalog, coldstart, encoding, features, pairs, predictions, segments
from basketcast.operators.evaluation import buyers_after_prediction, evaluated_predictions
from basketcast.operators.history import history_for_customers
from basketcast.plans.history import customer_history, history_of
from basketcast.session import materialize, new_run_dir, new_work_dir
from basketcast.sinks.outputs import segment_records
from basketcast.sinks.store import TableStore, with_new_ids
from basketcast.sources import Tables

MODEL_VERSION = "basketcast-rf-pairwise-1"
IMPUTED_COLUMNS = (["customer_id", "order_item_id", "session_id"] + features.NUMERIC_FEATURES
                   + features.CATEGORICAL_FEATURES + ["is_cold_start", "next_category"])


def _cut(df: DataFrame) -> DataFrame:
    """Store ``df`` once in the shared checkpoint folder and continue from the stored copy."""
    return materialize(df, "model-input")


@dataclass
class Prepared:
    tables: Tables
    history: DataFrame
    pit: DataFrame
    medians: dict
    imputed: DataFrame
    codes: DataFrame
    coded: DataFrame
    classes: list
    trained: list

    def model(self, pipeline: PipelineModel) -> CategoryModel:
        return CategoryModel(pipeline, self.codes, self.medians, self.classes, self.trained, MODEL_VERSION)

    @property
    def train(self) -> DataFrame:
        return self.coded.where(F.col("side") == "train")

    @property
    def test(self) -> DataFrame:
        return self.coded.where(F.col("side") == "test")


def prepare(spark: SparkSession, data_dir: str) -> Prepared:
    t = Tables(spark, data_dir)
    hist = history_of(t)
    pit = _cut(features.pit_features(*customer_history(t)))
    medians = encoding.exact_medians(pit)
    imputed = encoding.impute(pit, medians).select(*IMPUTED_COLUMNS)
    codes = _cut(encoding.label_codes(imputed))
    coded = _cut(encoding.with_side(cat_model.with_label(imputed, codes)))
    classes = cat_model.class_names(codes)
    trained = cat_model.trained_classes(coded.where(F.col("side") == "train"))
    return Prepared(t, hist, pit, medians, imputed, codes, coded, classes, trained)


# --- preparation jobs ------------------------------------------------------------------------------------------
def group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return encoding.group_split(features.pit_features(*customer_history(t)))


def training_sample(spark: SparkSession, data_dir: str, n: int = 15000, seed: int = 42) -> DataFrame:
    t = Tables(spark, data_dir)
    return encoding.training_sample(features.pit_features(*customer_history(t)), n, seed)


def write_medians(spark: SparkSession, medians: dict, path: str) -> None:
    """Store the medians used for imputation so scoring fills the same values."""
    spark.createDataFrame([(json.dumps(medians, sort_keys=True),)], "medians string").coalesce(1) \
        .write.mode("overwrite").text(path)


def impute_features(spark: SparkSession, data_dir: str, out_dir: str | None = None, store: bool = False) -> DataFrame:
    """Training features with their missing values filled; the medians go to ``out_dir``.

    The features are computed for the medians and again for the result.  With ``store`` all of them are stored and computed once.
    """
    t = Tables(spark, data_dir)
    pit = features.pit_features(*customer_history(t)).select(*IMPUTED_COLUMNS)
    stored = _cut(pit if store else pit.select(*features.NUMERIC_FEATURES))  # read several times
    medians = encoding.exact_medians(stored)
    write_medians(spark, medians, os.path.join(out_dir or new_work_dir(spark, "imputation"), "medians"))
    return encoding.impute(stored if store else pit, medians)


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.label_codes(impute_features(spark, data_dir, store=True))


def encode_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    codes = _cut(encoding.label_codes(impute_features(spark, data_dir, store=True)))
    return encoding.encode_with(features.snapshot_features(*customer_history(Tables(spark, data_dir))), codes)


TRIAL_THREADS = 4


def run_trials(fn, items, threads: int = TRIAL_THREADS) -> list:
    """Run independent, seeded fits as concurrent Spark jobs (results in input order)."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(fn, items))


# --- category model --------------------------------------------------------------------------------------------
def _test_output(p: Prepared, model: PipelineModel) -> DataFrame:
    keep = ["customer_id", "order_item_id", "session_id", "next_category"]
    return cat_model.score(model, p.test, p.classes, p.trained, keep)


def category_model_train(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit on train-side customers, score the held-out rows, persist artifacts and the test accuracy."""
    p = prepare(spark, data_dir)
    model = cat_model.fit(p.train)
    out = _cut(_test_output(p, model))
    model_dir = model_dir or new_work_dir(spark, "category-model")
    p.model(model).save(model_dir)
    cat_model.accuracy(out).write.mode("overwrite").json(os.path.join(model_dir, "test_accuracy"))
    return out


def boosted_category_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit boosted trees on train-side customers and give every held-out row its probability per category.

    The model goes to ``model_dir`` with its encoders, medians and test accuracy.
    """
    p = prepare(spark, data_dir)
    model = cat_model.fit(p.train, cat_model.BOOSTED_MODEL)
    ranked = cat_model.class_probabilities(model, p.test, p.classes, p.trained).withColumn("top3", F.slice(cat_model.most_probable(), 1, 3))
    out = _cut(ranked.select("customer_id", "order_item_id", "session_id", "next_category",
                             F.element_at("top3", 1)["category"].alias("predicted_category"), "probabilities", "top3"))
    model_dir = model_dir or new_work_dir(spark, "boosted-model")
    p.model(model).save(model_dir)
    cat_model.accuracy(out).write.mode("overwrite").json(os.path.join(model_dir, "test_accuracy"))
    return out.drop("top3")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepare(spark, data_dir)

    def trial(spec):
        acc = cat_model.accuracy(_test_output(p, cat_model.fit(p.train, spec))).first()
        return spec.name, float(acc["top1_accuracy"] or 0.0), float(acc["top3_accuracy"] or 0.0)

    rows = run_trials(trial, cat_model.CONTENDERS)
    df = spark.createDataFrame(rows, "model_name string, top1_accuracy double, top3_accuracy double")
    w = Window.orderBy(F.col("top1_accuracy").desc(), F.col("model_name"))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("is_best", F.col("rank") == 1)


def training_window(rows: DataFrame, end: str, months: int = 12) -> DataFrame:
    """Rows whose purchase and next purchase both fall in the ``months`` before ``end``."""
    end = F.lit(end).cast("date")
    return rows.where((F.col("purchase_date") >= F.add_months(end, -months)) & (F.col("purchase_date") < end)
                      & (F.col("next_purchase_date") < end))


def retraining_run(spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01", model_dir: str | None = None,
                   tolerance: float = 0.05) -> DataFrame:
    """Train on the twelve months before ``cutoff``, watch the saved model's accuracy month by month, and retrain if it drops.

    Every model is a folder of its own in ``model_dir``, named after the day that its training rows end before.  All months are scored
    by the stored copy.  If the last month is more than ``tolerance`` below the first one, the latest twelve months give a new version.
    """
    t = Tables(spark, data_dir)
    dated = features.has_next(features.history_features(*customer_history(t)))
    rows = _cut(dated.select("customer_id", *features.FEATURE_COLUMNS, "next_category", "purchase_date", "next_purchase_date"))
    model_dir = model_dir or new_work_dir(spark, "retraining")

    def train_until(end: str) -> str:
        path = os.path.join(model_dir, f"until-{end}")
        CategoryModel.fit(training_window(rows, end), f"{MODEL_VERSION}-until-{end}").save(path)
        return path

    model = CategoryModel.load(spark, train_until(cutoff))
    later = rows.where(F.col("purchase_date") >= F.lit(cutoff).cast("date"))
    scored = model.score(model.encode(later), ["purchase_date", "next_category"])
    months = _cut(cat_model.accuracy(scored.groupBy(F.trunc("purchase_date", "month").alias("month")), F.count("*").alias("n_rows")))
    drop = F.first("top1_accuracy").over(Window.orderBy("month")) - F.col("top1_accuracy") > tolerance
    result = _cut(months.select("month", "n_rows", "top1_accuracy", "top3_accuracy", drop.alias("retrain")))
    last = result.orderBy(F.col("month").desc()).first()
    if last and last["retrain"]:
        train_until(str(rows.agg(F.date_add(F.max("next_purchase_date"), 1)).first()[0]))
    return result


def category_tuning(spark: SparkSession, data_dir: str, trials: int = 10, seed: int = 42) -> DataFrame:
    """Random search on a validation split of the train customers; the best setting is refit on all train
    rows and scored once on the test side (the test side never chooses the setting)."""
    p = prepare(spark, data_dir)
    inner = p.train.withColumn("_fold", encoding.split_side("customer_id", seed + 1, 25))
    fit_part, val_part = inner.where(F.col("_fold") == "train"), inner.where(F.col("_fold") == "test")
    keep = ["customer_id", "order_item_id", "session_id", "next_category"]

    def trial(spec):
        model = cat_model.fit(fit_part, spec)
        acc = cat_model.accuracy(cat_model.score(model, val_part, p.classes, p.trained, keep)).first()
        return spec.name, json.dumps(spec.params, sort_keys=True), float(acc["top1_accuracy"] or 0.0)

    rows = run_trials(trial, cat_model.random_forest_grid(trials, seed))
    best = max(rows, key=lambda r: (r[2], -int(r[0].split("_")[1])))
    best_spec = cat_model.CandidateSpec(best[0], "forest", json.loads(best[1]))
    test_acc = cat_model.accuracy(_test_output(p, cat_model.fit(p.train, best_spec))).first()
    df = spark.createDataFrame(rows, "trial string, params string, validation_top1 double")
    return df.withColumn("is_best", F.col("trial") == best[0]).withColumn(
        "test_top1", F.when(F.col("is_best"), F.lit(float(test_acc["top1_accuracy"] or 0.0))))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepare(spark, data_dir)
    model = cat_model.fit(p.train)
    imp = model.stages[-1].featureImportances.toArray()
    total = float(sum(imp)) or 1.0
    rows = [(name, float(v) / total) for name, v in zip(features.MODEL_FEATURES, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("in_top15", F.col("rank") <= 15)


# --- ranker ----------------------------------------------------------------------------------------------------
PAIR_CARRY = ["product_id", "category", "most_frequent_brand_so_far", "cum_avg_price_so_far"]


def ranking_pairs(t: Tables) -> DataFrame:
    """Pair features with the query's customer and the customer's side attached."""
    hist = history_of(t)
    qs = _cut(pairs.queries(evaluated_predictions(t.prediction_log, features.history_features(*customer_history(t)),
                                                  PAIR_CARRY)))
    cat = _cut(catalog.product_catalog(hist))
    pf = pairs.pair_features(qs, cat)
    side = qs.select("query_id", "customer_id", encoding.split_side("customer_id").alias("side"))
    return pf.join(side, "query_id")


CATALOG_NUMBERS = ["price", "avg_rating", "popularity", "total_orders", "avg_discount", "avg_qty"]
CATALOG_TEXTS = ["category", "subcategory", "brand"]
MATCHES = ["brand_match", "category_match", "price_diff_from_avg"]


def ranker_training_table(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every candidate pair with all features of its customer and its product, filled and coded.

    Missing numbers take the median of their side, texts become codes; medians and codes go to ``model_dir``.
    """
    t = Tables(spark, data_dir)
    hist = history_of(t)
    own = features.NUMERIC_FEATURES + features.CATEGORICAL_FEATURES
    buyers = _cut(buyers_after_prediction(t.prediction_log, t.order_facts))
    whole, hot = customer_history(t)
    later = features.history_features(history_for_customers(whole, buyers), hot).join(buyers, "customer_id").where(
        F.col("purchase_date") > F.col("first_predicted"))
    qs = _cut(pairs.queries(evaluated_predictions(t.prediction_log, later, ["product_id", "category", *own])))
    products = {c: f"prod_{c}" for c in CATALOG_NUMBERS + CATALOG_TEXTS}
    of_customer = qs.select("query_id", encoding.split_side("customer_id").alias("side"), *[F.col(f"outcome.{c}").alias(c) for c in own])
    rows = _cut(pairs.pair_features(qs, _cut(catalog.product_catalog(hist))).withColumnsRenamed(products).join(of_customer, "query_id"))
    numbers = features.NUMERIC_FEATURES + [products[c] for c in CATALOG_NUMBERS] + MATCHES
    texts = features.CATEGORICAL_FEATURES + [products[c] for c in CATALOG_TEXTS]
    sides = {side: rows.where(F.col("side") == side) for side in ("train", "test")}
    medians = {side: encoding.exact_medians(part, numbers) for side, part in sides.items()}
    filled = _cut(reduce(DataFrame.unionByName, [encoding.impute(part, medians[side], numbers, texts) for side, part in sides.items()]))
    codes = _cut(encoding.label_codes(filled, texts))
    model_dir = model_dir or new_work_dir(spark, "ranker-table")
    write_medians(spark, medians, os.path.join(model_dir, "medians"))
    codes.write.parquet(os.path.join(model_dir, "label_codes"))
    return encoding.with_codes(filled, codes, texts).select(
        "query_id", "product_id", "draw", "label", "side", *numbers, *[F.col(f"{c}_code").alias(c) for c in texts])


def _validation_parts(train: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Train-side pairs for fitting and for validation; a customer is in one part only."""
    fold = encoding.split_side("customer_id", seed + 1, 25)
    return train.where(fold == "train"), train.where(fold == "test")


def fit_ranker(train: DataFrame) -> list[float]:
    """Ranker weights with the best NDCG at 5 on validation customers, over several penalties and rounds."""
    fit_part, validation = (_cut(part) for part in _validation_parts(train))
    return max(run_trials(lambda reg: ranker.fit_for_ndcg(fit_part, validation, reg=reg), ranker.PENALTIES), key=lambda found: found[0])[1]


def product_ranker_train(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the ranker on train-side customers and rank the candidates of all other queries.

    The ranker and its metrics on those queries go to ``model_dir``.
    """
    pf = _cut(ranking_pairs(Tables(spark, data_dir)))
    weights = fit_ranker(pf.where(F.col("side") == "train"))
    ranked = _cut(ranker.rank_queries(pf.where(F.col("side") == "test"), weights))
    model_dir = model_dir or new_work_dir(spark, "ranker")
    save_ranker(spark, weights, model_dir)
    ranker.ranked_metrics(ranked).write.mode("overwrite").json(os.path.join(model_dir, "test_metrics"))
    return ranked.select(F.col("query_id").cast("string").alias("query_id"), "product_id", "label", "score", "rank")


def ranker_tuning(spark: SparkSession, data_dir: str, trials: int = 8, seed: int = 42) -> DataFrame:
    t = Tables(spark, data_dir)
    pf = _cut(ranking_pairs(t))
    train = pf.where(F.col("side") == "train")
    fit_part, val_part = _validation_parts(train, seed)

    def trial(numbered):
        i, params = numbered
        return f"trial_{i + 1}", json.dumps(params, sort_keys=True), ranker.ndcg(val_part, ranker.fit(fit_part, **params))

    rows = run_trials(trial, list(enumerate(ranker.ranker_grid(trials, seed))))
    best = max(rows, key=lambda r: (r[2], -int(r[0].split("_")[1])))
    w_best = ranker.fit(train, **json.loads(best[1]))
    test_ndcg = ranker.ndcg(pf.where(F.col("side") == "test"), w_best)
    df = spark.createDataFrame(rows, "trial string, params string, validation_ndcg5 double")
    return df.withColumn("is_best", F.col("trial") == best[0]).withColumn(
        "test_ndcg5", F.when(F.col("is_best"), F.lit(test_ndcg)))


# --- scoring ---------------------------------------------------------------------------------------------------
BATCH_COLUMNS = ["customer_id", "is_cold_start", "predicted_next_category", "category_confidence", "top3_categories",
                 "recommended_product_id", "recommended_product_name", "product_brand", "product_price", "rank_score",
                 "cold_start_strategy"]
COLD_STRATEGY = "demographic_popularity"


@dataclass
class Scorer:
    """Stored models and the tables of the customers to score."""

    tables: Tables
    category: CategoryModel
    weights: list
    catalog: DataFrame

    @property
    def history(self) -> DataFrame:
        return history_of(self.tables)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, model_dir: str) -> Scorer:
        weights = json.loads(spark.read.text(os.path.join(model_dir, "ranker")).first()[0])["weights"]
        return cls(Tables(spark, data_dir), CategoryModel.load(spark, model_dir), weights,
                   spark.read.parquet(os.path.join(model_dir, "catalog")))


def save_ranker(spark: SparkSession, weights: list, model_dir: str) -> None:
    spark.createDataFrame([(json.dumps({"features": ranker.RANK_FEATURES, "weights": weights}),)], "facts string") \
        .coalesce(1).write.text(os.path.join(model_dir, "ranker"))


def train_scorer(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> str:
    """Fit the category model and the ranker and store them with the catalogue; returns their folder."""
    model_dir = model_dir or new_work_dir(spark, "models")
    p = prepare(spark, data_dir)
    p.model(cat_model.fit(p.train)).save(model_dir)
    pf = _cut(ranking_pairs(p.tables))
    save_ranker(spark, fit_ranker(pf.where(F.col("side") == "train")), model_dir)
    catalog.product_catalog(p.history).write.parquet(os.path.join(model_dir, "catalog"))
    return model_dir


def _warm_features(s: Scorer, state: DataFrame) -> DataFrame:
    """Latest-state rows of warm customers, imputed and encoded like the training rows; the raw brand
    preference and average price ride along for the ranker."""
    return s.category.encode(state.select("customer_id", *features.NUMERIC_FEATURES, *features.CATEGORICAL_FEATURES,
                                          F.col("most_frequent_brand_so_far").alias("_brand_pref"),
                                          F.col("cum_avg_price_so_far").alias("_avg_price")))


def ranked_products(s: Scorer, cust: DataFrame, n: int) -> DataFrame:
    """Top ``n`` products per customer in the predicted category by ranker score.

    The score is linear: only the brand bonus depends on the customer (its average price shifts all of
    its scores equally), so the top ``n`` of each (category, brand) already contain every customer's
    top ``n``; each customer is joined with at most brands x ``n`` rows.
    """
    w = dict(zip(ranker.RANK_FEATURES, s.weights))
    base = ranker.product_base_scores(s.catalog, s.weights)
    by_brand = Window.partitionBy("category", "brand").orderBy(F.col("base").desc(), F.col("product_id"))
    tops = base.withColumn("_r", F.row_number().over(by_brand)).where(F.col("_r") <= n) \
        .select(F.col("category").alias("predicted_next_category"), "product_id", "product_name", "brand", "price", "base")
    joined = cust.join(tops, "predicted_next_category")
    bonus = F.when(F.col("brand") == F.col("_brand_pref"), F.lit(w["brand_match"])).otherwise(F.lit(0.0))
    scored = joined.withColumn("rank_score", F.col("base") + bonus
                               - F.lit(w["price_diff_from_avg"]) * F.coalesce(F.col("_avg_price").cast("double"), F.lit(0.0)))
    per_cust = Window.partitionBy("customer_id").orderBy(F.col("rank_score").desc(), F.col("product_id"))
    return scored.withColumn("rank", F.row_number().over(per_cust).cast("int")).where(F.col("rank") <= n)


def drawn_products(s: Scorer, cust: DataFrame, draws: int = 5) -> DataFrame:
    """For customers whose category has no products: the best of ``draws`` md5-drawn catalogue products.

    The catalogue (sold products, at most the fixed-size product table) is one scalar array; each such
    customer ranks it inside an array expression, so no customer x product rows are materialised.
    """
    w = dict(zip(ranker.RANK_FEATURES, s.weights))
    lists = s.catalog.select("category").distinct().withColumnRenamed("category", "predicted_next_category")
    lost = cust.join(lists, "predicted_next_category", "left_anti")
    base = ranker.product_base_scores(s.catalog, s.weights).withColumn(
        "base", F.col("base") - F.lit(w["category_match"]))
    all_products = base.select(F.collect_list(F.struct("product_id", "product_name", "brand", "price", "base"))).scalar()
    draw = F.transform("_all", lambda p: F.struct(
        md5_bucket(F.concat(F.col("customer_id"), F.lit(":"), p["product_id"])).alias("h"), p.alias("p")))
    picked = lost.withColumn("_all", all_products).select(
        "customer_id", "_brand_pref", "_avg_price", F.explode(F.slice(F.array_sort(draw), 1, draws)).alias("_d")) \
        .select("customer_id", "_brand_pref", "_avg_price", "_d.p.*")
    bonus = F.when(F.col("brand") == F.col("_brand_pref"), F.lit(w["brand_match"])).otherwise(F.lit(0.0))
    scored = picked.withColumn("rank_score", F.col("base") + bonus
                               - F.lit(w["price_diff_from_avg"]) * F.coalesce(F.col("_avg_price").cast("double"), F.lit(0.0)))
    per_cust = Window.partitionBy("customer_id").orderBy(F.col("rank_score").desc(), F.col("product_id"))
    return scored.withColumn("rank", F.row_number().over(per_cust).cast("int")).where(F.col("rank") == 1)


def score_warm(s: Scorer, state: DataFrame) -> DataFrame:
    return s.category.score(_warm_features(s, state), ["customer_id", "_brand_pref", "_avg_price"]) \
        .withColumnRenamed("predicted_category", "predicted_next_category")


def batch_scores(s: Scorer, state: DataFrame) -> DataFrame:
    """Prediction rows for every customer of ``state``: model + ranker for warm, demographic popularity for cold."""
    warm_state = state.where(F.col("cum_orders_so_far") > 0)
    cold_state = state.where(F.col("cum_orders_so_far") == 0)
    scored = score_warm(s, warm_state)
    best = ranked_products(s, scored, 1).unionByName(drawn_products(s, scored), allowMissingColumns=True) \
        .select("customer_id", "product_id", "product_name", "brand", "price", "rank_score")
    warm = scored.join(best, "customer_id", "left").select(
        "customer_id", F.lit(False).alias("is_cold_start"), "predicted_next_category",
        F.col("confidence").alias("category_confidence"), F.col("top3").alias("top3_categories"),
        F.col("product_id").alias("recommended_product_id"), F.col("product_name").alias("recommended_product_name"),
        F.col("brand").alias("product_brand"), F.round("price", 2).alias("product_price"),
        F.round("rank_score", 4).alias("rank_score"), F.lit(None).cast("string").alias("cold_start_strategy"))
    recs = coldstart.cold_start_recommend(cold_state, coldstart.demo_popularity(s.history),
                                          catalog.product_stats_by_name(s.history), 1)
    first = recs.groupBy("customer_id").agg(F.min_by(F.struct("predicted_category", "recommended_product"),
                                                     "position").alias("_c"))
    empty_top3 = F.array().cast(warm.schema["top3_categories"].dataType)
    cold = cold_state.select("customer_id").join(first, "customer_id", "left").select(
        "customer_id", F.lit(True).alias("is_cold_start"), F.col("_c.predicted_category").alias("predicted_next_category"),
        F.lit(None).cast("double").alias("category_confidence"), empty_top3.alias("top3_categories"),
        F.lit(None).cast("string").alias("recommended_product_id"),
        F.col("_c.recommended_product").alias("recommended_product_name"),
        F.lit(None).cast("string").alias("product_brand"), F.lit(None).cast("double").alias("product_price"),
        F.lit(None).cast("double").alias("rank_score"), F.lit(COLD_STRATEGY).alias("cold_start_strategy"))
    return warm.unionByName(cold).select(*BATCH_COLUMNS)


def append_predictions(rows: DataFrame, path: str, run_time: dt.datetime, model_version: str = MODEL_VERSION) -> None:
    """Append prediction rows, stamped with one run time and the model version (a batch run's identity)."""
    rows.withColumn("predicted_at", F.lit(run_time).cast("timestamp_ntz")) \
        .withColumn("model_version", F.lit(model_version)).write.mode("append").parquet(path)


def recent_customers(spark: SparkSession, log: DataFrame, path: str, run_time: dt.datetime) -> DataFrame:
    """Customers predicted in the 24 hours before ``run_time``, by the prediction log or by the runs stored under ``path``."""
    columns = "customer_id string, predicted_at timestamp_ntz"
    spark.createDataFrame([], columns).write.mode("ignore").parquet(os.path.join(path, "run=none"))
    stored = log.select("customer_id", "predicted_at").unionByName(
        spark.read.schema(columns).parquet(path).select("customer_id", "predicted_at"))
    since, until = (F.lit(t).cast("timestamp_ntz") for t in (run_time - dt.timedelta(hours=24), run_time))
    return stored.where(F.col("predicted_at").between(since, until)).select("customer_id")


def batch_predict(spark: SparkSession, data_dir: str, out_dir: str | None = None, skip_recent: bool = False,
                  as_of: dt.datetime | None = None, model_dir: str | None = None) -> DataFrame:
    """Score every customer (no caps); the rows are added to the predictions in ``out_dir`` and returned.

    The models are those stored in ``model_dir`` (see ``train_scorer``); without it, new ones are trained first.
    """
    s = Scorer.load(spark, data_dir, model_dir or train_scorer(spark, data_dir))
    state = features.latest_state(*customer_history(s.tables))
    run_time = as_of or dt.datetime.now()
    stored = os.path.join(out_dir or new_work_dir(spark, "batch-predict"), "predictions")
    if skip_recent:
        state = state.join(recent_customers(spark, s.tables.prediction_log, stored, run_time), "customer_id", "left_anti")
    path = new_run_dir(stored)
    append_predictions(batch_scores(s, state), path, run_time)
    return spark.read.parquet(path).select(*BATCH_COLUMNS)


def predict_customers(spark: SparkSession, data_dir: str, ids: DataFrame | None = None, top_n: int = 5,
                      out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """On-demand scoring of requested ids: one status row per distinct id; ok rows are stored, and
    segments are built when more than one id was scored.  The models are found as in ``batch_predict``."""
    s = Scorer.load(spark, data_dir, model_dir or train_scorer(spark, data_dir))
    t, hist = s.tables, s.history
    requested = ids if ids is not None else coldstart.default_requested_ids(t.shopper_dim, t.shopper_events)
    routes = coldstart.route_customers(requested, hist)
    product_t = "array<struct<product_id:string,product_name:string,rank_score:double>>"
    not_found = routes.where(F.col("route") == "not_found").select(
        "customer_id", F.lit("not_found").alias("status"), F.lit(None).cast("string").alias("message"),
        F.lit(None).cast("boolean").alias("is_cold_start"), F.lit(None).cast("string").alias("predicted_next_category"),
        F.lit(None).cast("double").alias("category_confidence"), F.lit(None).cast(product_t).alias("top_products"))
    cold_ids = routes.where(F.col("route") == "cold").select("customer_id")
    cold_cat = hist.join(cold_ids, "customer_id", "left_semi").groupBy("customer_id").agg(
        F.max_by("category", F.struct(*features.CUSTOMER_ORDER)).alias("predicted_next_category"))
    popular = coldstart.globally_popular(s.catalog, top_n)
    cold = cold_cat.withColumn("_top", popular).select(
        "customer_id", F.lit("ok").alias("status"), F.lit(None).cast("string").alias("message"),
        F.lit(True).alias("is_cold_start"), "predicted_next_category", F.lit(0.0).alias("category_confidence"),
        F.transform("_top", lambda x: F.struct(x["product_id"].alias("product_id"), x["product_name"].alias("product_name"),
                                               x["popularity"].cast("double").alias("rank_score"))).alias("top_products"))
    warm_ids = routes.where(F.col("route") == "warm").select("customer_id")
    state = features.latest_state(*customer_history(t)).join(warm_ids, "customer_id", "left_semi")
    scored = _cut(score_warm(s, state))
    top = ranked_products(s, scored.where(F.col("predicted_next_category").isNotNull()), top_n)
    lists = top.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct(
        "rank", "product_id", "product_name", "rank_score"))).alias("_l"))
    warm = scored.join(lists, "customer_id", "left").select(
        "customer_id",
        F.when(F.col("predicted_next_category").isNull(), "error").otherwise("ok").alias("status"),
        F.when(F.col("predicted_next_category").isNull(), "features could not be scored").alias("message"),
        F.lit(False).alias("is_cold_start"), "predicted_next_category", F.col("confidence").alias("category_confidence"),
        F.transform(F.coalesce("_l", F.array().cast("array<struct<rank:int,product_id:string,product_name:string,rank_score:double>>")),
                    lambda x: F.struct(x["product_id"].alias("product_id"), x["product_name"].alias("product_name"),
                                       x["rank_score"].alias("rank_score"))).alias("top_products"),
        F.col("top3").alias("top3_categories"))
    result = not_found.unionByName(cold, allowMissingColumns=True).unionByName(warm, allowMissingColumns=True)
    out_dir = out_dir or new_work_dir(spark, "predict-customers")
    stored = os.path.join(out_dir, "result")
    result.write.mode("overwrite").parquet(stored)
    result = spark.read.parquet(stored)
    ok = result.where(F.col("status") == "ok")
    records = ok.select("customer_id", "is_cold_start", "predicted_next_category", "category_confidence", "top3_categories",
                        F.element_at("top_products", 1)["product_id"].alias("recommended_product_id"),
                        F.element_at("top_products", 1)["product_name"].alias("recommended_product_name"),
                        F.element_at("top_products", 1)["rank_score"].alias("rank_score"),
                        F.col("top_products").alias("top5_products"))
    run_dir, now = new_run_dir(os.path.join(out_dir, "predictions")), dt.datetime.now().replace(microsecond=0)
    append_predictions(records, run_dir, now)
    if ok.limit(2).count() > 1:
        store = TableStore(spark, data_dir, os.path.join(out_dir, "tables"))
        found = segment_records(segments.category_segments(spark.read.parquet(run_dir).where(~F.col("is_cold_start"))), MODEL_VERSION, now)
        store.append("segment_log", with_new_ids(found, store.read("segment_log"), "segment_id"))
    return result.drop("top3_categories")


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def model_save_load(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Store both models with all that belongs to them, load them back and check that each part is what it was."""
    model_dir = model_dir or new_work_dir(spark, "models")
    p = prepare(spark, data_dir)
    model = p.model(cat_model.fit(p.train))
    weights = fit_ranker(_cut(ranking_pairs(p.tables)).where(F.col("side") == "train"))
    products = _cut(catalog.product_catalog(p.history))
    model.save(model_dir)
    save_ranker(spark, weights, model_dir)
    products.write.parquet(os.path.join(model_dir, "catalog"))
    s = Scorer.load(spark, data_dir, model_dir)
    keep = ["order_item_id", "session_id"]
    parts = [("category_model", "category_model", len(features.MODEL_FEATURES),
              _same_rows(model.score(p.test, keep), s.category.score(p.test, keep))),
             ("label_codes", "label_codes", p.codes.count(), _same_rows(p.codes, s.category.codes)),
             ("medians", "metadata", len(p.medians), p.medians == s.category.medians),
             ("ranker", "ranker", len(weights), weights == s.weights),
             ("catalog", "catalog", products.count(), _same_rows(products, s.catalog))]
    return spark.createDataFrame([(name, os.path.join(model_dir, path), n, same) for name, path, n, same in parts],
                                 "artifact string, path string, n_items bigint, reproduces boolean") \
        .withColumn("model_version", F.lit(s.category.version))
