"""An append-only table store: each table is its base parquet plus the rows later jobs appended.

Base tables are never modified; appends go to ``<delta_dir>/<table>``.  Readers see the union, so
insert-if-absent loads (anti joins against what the reader returns) stay idempotent across re-runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.sources.schemas import SCHEMAS
from basketcast.sources.tables import read_table


def with_new_ids(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """``rows`` with unique ids above all existing ones (not contiguous; store them before using them twice)."""
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("top")).first()["top"]
    return rows.withColumn(key, F.lit(top) + 1 + F.monotonically_increasing_id())


class TableStore:
    def __init__(self, spark: SparkSession, base_dir: str, delta_dir: str):
        self.spark, self.base_dir, self.delta_dir = spark, base_dir, delta_dir

    def delta_path(self, name: str) -> str:
        return os.path.join(self.delta_dir, name)

    def read(self, name: str) -> DataFrame:
        """The base table and all rows appended so far; the first use creates the folder of appended rows, empty."""
        path = self.delta_path(name)
        self.spark.createDataFrame([], SCHEMAS[name]).write.mode("ignore").parquet(path)
        return read_table(self.spark, self.base_dir, name).unionByName(self.spark.read.schema(SCHEMAS[name]).parquet(path))

    def append(self, name: str, rows: DataFrame) -> None:
        rows.select(*SCHEMAS[name].fieldNames()).write.mode("append").parquet(self.delta_path(name))

    def append_new(self, name: str, rows: DataFrame, key: str) -> None:
        """Append those ``rows`` whose ``key`` the table lacks."""
        self.append(name, rows.join(self.read(name).select(key), key, "left_anti"))


class VersionedTable:
    """A table that changes as a whole: every write is a new version, and readers see the latest one."""

    def __init__(self, base: DataFrame, path: str):
        self.base, self.path = base, path

    def _latest(self) -> int:
        self.base.write.mode("ignore").parquet(os.path.join(self.path, "version=0"))
        return self.base.sparkSession.read.parquet(self.path).agg(F.max("version")).first()[0]

    def read(self) -> DataFrame:
        return self.base.sparkSession.read.schema(self.base.schema).parquet(os.path.join(self.path, f"version={self._latest()}"))

    def write(self, rows: DataFrame) -> None:
        """Store ``rows`` as the next version; fails if another writer has stored one in the meantime."""
        rows.select(*self.base.columns).write.parquet(os.path.join(self.path, f"version={self._latest() + 1}"))
