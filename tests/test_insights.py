"""Hand-made rows for baskets, retention, campaign uplift and the cleaned click log."""

from __future__ import annotations

import datetime as dt

import pytest
from basketcast.operators.baskets import bought_together, cohort_retention
from basketcast.operators.uplift import campaign_uplift


def test_pairs_count_an_order_once(spark):
    lines = spark.createDataFrame([("o1", "a"), ("o1", "a"), ("o1", "b"), ("o2", "a"), ("o2", "b"), ("o3", "a"), ("o4", "c")],
                                  "order_id string, product_id string")
    got = {(r.product_id, r.other_product_id): tuple(r)[2:] for r in bought_together(lines).collect()}
    assert got == {("a", "b"): (2, pytest.approx(2 / 3), pytest.approx(4 / 3)), ("b", "a"): (2, 1.0, pytest.approx(4 / 3))}
    assert bought_together(lines.limit(0)).collect() == []


def test_retention_counts_customers_not_orders(spark):
    day = dt.date
    orders = spark.createDataFrame([("a", day(2023, 12, 31)), ("a", day(2024, 2, 1)), ("a", day(2024, 2, 9)), ("b", day(2023, 12, 1))],
                                   "customer_id string, purchase_date date")
    assert sorted(map(tuple, cohort_retention(orders).collect())) == [(day(2023, 12, 1), 0, 2, 2, 1.0), (day(2023, 12, 1), 2, 2, 1, 0.5)]


def test_uplift_compares_like_with_like(spark):
    # made-up customers: a and b get the campaign; c, d and e could be compared, but e is of another gender
    def march(k):
        return dt.date(2024, 3, k)

    customers = spark.createDataFrame([("a", 30, None), ("b", 30, None), ("c", 30, None), ("d", 30, None), ("e", 30, "F")],
                                      "customer_id string, age int, gender string")
    touches = spark.createDataFrame([("x", "a", dt.datetime(2024, 3, 5, 9)), ("x", "a", dt.datetime(2024, 3, 20)), ("x", "b", None),
                                     ("y", "e", dt.datetime(2024, 3, 5))], "campaign_id string, customer_id string, sent_at timestamp_ntz")
    campaigns = spark.createDataFrame([("x", "Spring"), ("y", "Spring"), ("z", "Never sent")], "campaign_id string, campaign_name string")
    orders = spark.createDataFrame([("a", march(6)), ("c", march(5)), ("c", march(7)), ("d", dt.date(2024, 4, 4)), ("e", march(6))],
                                   "customer_id string, purchase_date date")
    # on 5 March a had not ordered yet; of those not reached only d is like that, and orders on the thirtieth day after
    got = {r.campaign_id: tuple(r)[2:] for r in campaign_uplift(campaigns, touches, customers, orders).collect()}
    assert got == {"x": (1, 1.0, 1.0, 0.0), "y": (0, None, None, None), "z": (0, None, None, None)}
    short = {r.campaign_id: tuple(r)[2:] for r in campaign_uplift(campaigns, touches, customers, orders, days=29).collect()}
    assert short["x"] == (1, 1.0, 0.0, 1.0)
