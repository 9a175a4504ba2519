"""Jobs that derive star-schema rows from the flat purchase export and append the new ones.

The tables are kept in ``out_dir``; a second run with the same folder finds its rows there and appends none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.operators import etl
from basketcast.session import materialize, new_work_dir
from basketcast.sinks.store import TableStore, with_new_ids
from basketcast.sources import Tables


class _Load:
    """The valid export rows and the tables that one run adds to."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None):
        self.valid = etl.valid_export(Tables(spark, data_dir).purchase_export)
        self.store = TableStore(spark, data_dir, os.path.join(out_dir or new_work_dir(spark, "load"), "tables"))

    def flagged(self, table: str, derive) -> DataFrame:
        """Rows that ``derive`` makes of the export, after those flagged as inserted were appended to ``table``."""
        rows = materialize(derive(self.valid, self.store.read(table)), table)
        self.store.append(table, etl.stored_form(rows.where("inserted"), table))
        return rows


def load_dim_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _Load(spark, data_dir, out_dir).flagged("shopper_dim", etl.load_dim_customers)


def load_dim_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _Load(spark, data_dir, out_dir).flagged("product_dim", etl.load_dim_products)


def load_dim_campaigns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _Load(spark, data_dir, out_dir).flagged("campaign_dim", etl.load_dim_campaigns)


def load_fact_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _Load(spark, data_dir, out_dir).flagged("order_facts", etl.load_fact_orders)


def load_order_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines of the orders that are new; appends both, so that a second run finds the orders."""
    load = _Load(spark, data_dir, out_dir)
    items = materialize(etl.load_order_items(load.valid, load.flagged("order_facts", etl.load_fact_orders)), "order-items")
    load.store.append("order_line_facts", with_new_ids(items, load.store.read("order_line_facts"), "order_item_id"))
    return items


def load_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _Load(spark, data_dir, out_dir).flagged("session_facts", etl.load_sessions)


def load_campaign_interactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    load = _Load(spark, data_dir, out_dir)
    sends = materialize(etl.load_campaign_interactions(load.valid), "campaign-sends")
    touches, campaigns = load.store.read("campaign_touches"), load.store.read("campaign_dim")
    fresh = etl.stored_form(etl.unstored_sends(sends, touches, campaigns), "campaign_touches").drop("interaction_id")
    load.store.append("campaign_touches", with_new_ids(fresh, touches, "interaction_id"))
    return sends
