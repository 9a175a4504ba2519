"""Data-quality jobs over the star schema, the event log and the flat export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import os

from basketcast.operators import quality
from basketcast.session import new_work_dir
from basketcast.sources import Tables


def pk_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.pk_duplicates(Tables(spark, data_dir))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.not_null_violations(Tables(spark, data_dir))


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fk_orphans(Tables(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every table with its column defaults applied to ``out_dir/<table>`` and report the fills."""
    t = Tables(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "defaults")
    for table, defaults in quality.COLUMN_DEFAULTS.items():
        quality.with_defaults(t[table], defaults).write.mode("overwrite").parquet(os.path.join(out_dir, table))
    return quality.fill_default_counts(t)


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.width_violations(Tables(spark, data_dir))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.order_total_reconciliation(t.order_facts, t.order_line_facts)


def export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.export_validation(Tables(spark, data_dir).purchase_export)
