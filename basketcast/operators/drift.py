"""Monthly means of the training features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.operators.features import NUMERIC_FEATURES, has_next, history_features


def feature_drift(history: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Per month and numeric feature of the training rows: n_values, mean_value and its change since the month before."""
    rows = has_next(history_features(history, hot))
    monthly = rows.groupBy(F.trunc("purchase_date", "month").alias("month")).agg(*[
        F.struct(F.lit(c).alias("feature"), F.count(c).alias("n_values"), F.avg(F.col(c).cast("double")).alias("mean_value")).alias(c)
        for c in NUMERIC_FEATURES])
    means = monthly.select("month", F.explode(F.array(*NUMERIC_FEATURES)).alias("m")).select("month", "m.*")
    before = F.lag("mean_value").over(Window.partitionBy("feature").orderBy("month"))
    return means.withColumn("change", F.col("mean_value") - before)
