"""Approximate statistics for very large inputs: distinct buyers (HyperLogLog++), feature medians
(Greenwald-Khanna quantile sketch) and frequent search keywords (map-side combined counts)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.operators.features import NUMERIC_FEATURES

# HyperLogLog++ relative standard deviation used for distinct-buyer counts.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most n / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


def approx_distinct_buyers(history: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return history.groupBy("category", F.trunc("purchase_date", "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_buyers"))


def approx_feature_medians(features: DataFrame, columns=NUMERIC_FEATURES,
                           accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """One pass over the features: exact non-null counts and sketch medians of every numeric column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{c}"), F.percentile_approx(x, 0.5, accuracy).alias(f"m_{c}")]
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"n_{c}").alias("n_non_null"),
                                           F.col(f"m_{c}").alias("approx_median")) for c in columns]))
    return features.agg(*aggs).select(stacked.alias("_s")).select("_s.*")


def normalised_keyword(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def approx_keyword_heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Keywords holding at least ``share`` of search events.  Counts are combined map-side per keyword, so
    the shuffle carries one row per keyword and task; the total is a scalar subquery."""
    searches = events.where((F.col("event_type") == "search") & F.col("search_keyword").isNotNull()) \
        .select(normalised_keyword(F.col("search_keyword")).alias("keyword"))
    total = searches.select(F.count(F.lit(1))).scalar()
    counts = searches.groupBy("keyword").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(share) * total)
