"""Work per key in tasks of bounded size.

A running count over a customer's events is normally a window partitioned by customer, which puts
all rows of one customer in one task.  A single customer can hold a large share of the click log, so
keys with more than ``hot_rows`` rows are cut into chunks of ``chunk_width`` consecutive order values;
each chunk runs its own window and adds the counts of its earlier chunks (a small aggregate), which
spreads a hot key over many tasks with exactly the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEFT_TO_SPARK = 10  # fewer tasks than this are small work, which Spark deals out well by itself


def in_even_tasks(df: DataFrame, n_rows: int, rows_per_task: int, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one task and about ``rows_per_task`` of its ``n_rows`` rows in each, however many there are.

    Spark cuts shuffled data by its compressed size.  Wide repetitive rows grow many times over once a task sorts or groups them,
    so the memory of a task is bounded by its number of rows instead.
    """
    tasks = n_rows // rows_per_task
    return df.repartition(tasks, *keys) if tasks >= LEFT_TO_SPARK else df


DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_CHUNK_WIDTH = 1 << 20


def prefix_count(df: DataFrame, key: str, order: str, flag: str, out: str,
                 hot_rows: int = DEFAULT_HOT_ROWS, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Add ``out`` = number of earlier rows of the same ``key`` (by ``order``, unique within key) whose
    integer ``flag`` column is 1.

    Hot keys are found with one partially aggregated count; their number is at most total rows /
    ``hot_rows``, so the hot-key table has a proven size bound and is broadcast.
    """
    hot = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows)
           .select(key, F.lit(True).alias("_hot")))
    tagged = df.join(F.broadcast(hot), key, "left").withColumn(
        "_chunk", F.when(F.col("_hot"), F.floor(F.col(order) / F.lit(chunk_width))).otherwise(F.lit(0)).cast("bigint"))
    local = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    tagged = tagged.withColumn("_local", F.coalesce(F.sum(flag).over(local), F.lit(0)))
    totals = tagged.where(F.col("_hot")).groupBy(key, "_chunk").agg(F.sum(flag).alias("_t"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_chunk", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"))
    joined = tagged.join(offsets, [key, "_chunk"], "left")
    return joined.withColumn(out, (F.col("_local") + F.coalesce(F.col("_off"), F.lit(0))).cast("bigint")) \
        .drop("_hot", "_chunk", "_local", "_off")
