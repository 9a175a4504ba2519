"""Preparing features for models: customer-level train/test split, repeatable sampling, median and
'Unknown' imputation, sorted label codes, and encoding of scoring snapshots with training codes.

The split and the sample are hash-based, so they need no shuffle and give the same answer on every
run and engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions.columns import md5_bucket
from basketcast.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from basketcast.session import materialize

UNKNOWN = "Unknown"
TARGET = "next_category"
ENCODED_COLUMNS = CATEGORICAL_FEATURES + [TARGET]


def split_side(customer_id="customer_id", seed: int = 42, test_share: int = 20):
    """'test' when md5(seed:customer) mod 100 < test_share, else 'train' (a customer never straddles)."""
    h = md5_bucket(F.concat(F.lit(f"{seed}:"), F.col(customer_id) if isinstance(customer_id, str) else customer_id))
    return F.when(F.pmod(h, F.lit(100)) < test_share, "test").otherwise("train")


def group_split(features: DataFrame, seed: int = 42, test_share: int = 20) -> DataFrame:
    return features.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_rows")) \
        .select("customer_id", split_side("customer_id", seed, test_share).alias("side"), "n_rows")


def with_side(features: DataFrame, seed: int = 42, test_share: int = 20) -> DataFrame:
    return features.withColumn("side", split_side("customer_id", seed, test_share))


def row_draw(seed: int, *keys: str):
    """Repeatable uniform draw per row from its key columns (nulls written as empty text)."""
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    return md5_bucket(F.concat_ws("|", F.lit(str(seed)), *parts))


def training_sample(features: DataFrame, n: int = 15000, seed: int = 42) -> DataFrame:
    """``n`` train-side rows without replacement: the smallest seeded hash draws (a distributed top-n)."""
    train = with_side(features).where(F.col("side") == "train")
    draw = row_draw(seed, "order_item_id", "session_id")
    return train.withColumn("_draw", draw).orderBy("_draw", "order_item_id", "session_id").limit(n) \
        .select("customer_id", "order_item_id", "session_id", "next_category")


MEDIAN_PARTS = 1000
AROUND_THE_MIDDLE = [0.499, 0.501]


def exact_medians(features: DataFrame, columns=NUMERIC_FEATURES, parts: int = MEDIAN_PARTS) -> dict:
    """Exact median of every column (mean of the two middle values for even counts, None without values).

    Approximate percentiles give a narrow range around the middle; counting the values below and in it shows whether it holds the middle
    values, else the search starts from all values.  Each pass then cuts the range that holds a middle value into ``parts`` equal parts, counts the values in each and goes on with the
    part that the middle value lies in, until only one value is left.  A pass brings back ``parts`` counts for each middle value at most,
    however many rows and different values there are.
    """
    x = {c: F.col(c).cast("double") for c in columns}
    first = features.agg(*[F.struct(F.count(x[c]).alias("n"), F.min(x[c]).alias("low"), F.max(x[c]).alias("high"),
                                    F.percentile_approx(x[c], AROUND_THE_MIDDLE).alias("near")).alias(c) for c in columns]).first()
    near = {c: first[c]["near"] for c in columns if first[c]["n"]}
    if not near:
        return dict.fromkeys(columns)
    counted = features.agg(*[F.struct(F.count(F.when(x[c] < low, 1)).alias("before"), F.count(F.when(x[c] <= high, 1)).alias("until")).alias(c)
                             for c, (low, high) in near.items()]).first()
    # a middle value is known by its column and its rank among all values of the column, counted from 0
    ranges = {(c, rank): (*near[c], counted[c]["before"]) if counted[c]["before"] <= rank < counted[c]["until"]
              else (first[c]["low"], first[c]["high"], 0) for c in near for rank in {(first[c]["n"] - 1) // 2, first[c]["n"] // 2}}
    while any(low < high for low, high, _ in ranges.values()):
        open_ranges = {k: v for k, v in ranges.items() if v[0] < v[1]}
        placed = [F.when(x[c].between(low, high), F.struct(
            F.lit(c).alias("column"), F.lit(rank).alias("rank"), x[c].alias("value"),
            F.least(F.floor((x[c] - low) / (high - low) * parts), F.lit(parts - 1)).alias("part")))
            for (c, rank), (low, high, _) in open_ranges.items()]
        counts = features.select(F.explode(F.array_compact(F.array(*placed))).alias("v")).groupBy("v.column", "v.rank", "v.part").agg(
            F.count("*").alias("n"), F.min("v.value").alias("low"), F.max("v.value").alias("high")).collect()
        for key, (_, _, before) in open_ranges.items():
            for part in sorted((r for r in counts if (r["column"], r["rank"]) == key), key=lambda r: r["part"]):
                if key[1] < before + part["n"]:
                    ranges[key] = part["low"], part["high"], before
                    break
                before += part["n"]
    found = {c: [low for (name, _), (low, _, _) in ranges.items() if name == c] for c in columns}
    return {c: sum(values) / len(values) if values else None for c, values in found.items()}


def impute(features: DataFrame, medians: dict, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """Numeric nulls take the fitted medians (all numeric features become double), categorical nulls 'Unknown'."""
    cols = []
    for c in features.columns:
        if c in numeric:
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c)).cast("double")).alias(c))
        elif c in categorical:
            cols.append(F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c))
        else:
            cols.append(F.col(c))
    return features.select(*cols)


def label_codes(rows: DataFrame, columns=ENCODED_COLUMNS) -> DataFrame:
    """Codes 0, 1, ... for the distinct values of each column, in binary (code point) order.

    The values are sorted over many tasks; each task numbers its own from where the tasks before it end.
    """
    pairs = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                            for c in columns])).alias("_p")).select("_p.*")
    values = materialize(pairs.where(F.col("value").isNotNull()).distinct().repartitionByRange("column_name", "value").withColumn(
        "_part", F.spark_partition_id()), "label-values")
    earlier = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = values.groupBy("column_name", "_part").agg(F.count("*").alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    own = F.row_number().over(Window.partitionBy("column_name", "_part").orderBy("value"))
    return values.join(before, ["column_name", "_part"]).select(
        "column_name", "value", (F.col("_before") + own - 1).cast("int").alias("code"))


def with_codes(df: DataFrame, codes: DataFrame, columns=CATEGORICAL_FEATURES) -> DataFrame:
    """Add ``<column>_code``: the code of each value.

    Values without a code, and nulls, take that of 'Unknown' if the column has one, else 0.
    """
    unknown = {r["column_name"]: r["code"] for r in codes.where(F.col("value") == UNKNOWN).collect()}
    for c in columns:
        own = codes.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_code"))
        df = df.join(own, c, "left").withColumn(f"{c}_code", F.coalesce(f"{c}_code", F.lit(unknown.get(c, 0))).cast("int"))
    return df


def encode_with(df: DataFrame, codes: DataFrame, columns=CATEGORICAL_FEATURES, key: str = "customer_id") -> DataFrame:
    """Only ``key`` and the code columns of ``with_codes``."""
    return with_codes(df, codes, columns).select(key, *[f"{c}_code" for c in columns])
