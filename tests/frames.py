"""Small hand-made purchase-history frames for unit tests (made-up customers and products)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from basketcast.operators.history import HISTORY_COLUMNS

HISTORY_SCHEMA = (
    "customer_id string, age int, gender string, city string, state string, signup_date date, order_id string, "
    "purchase_date date, purchase_number int, order_item_id bigint, product_id string, product_name string, "
    "brand string, category string, subcategory string, price decimal(12,2), discount decimal(5,2), quantity int, "
    "net_amount decimal(12,2), product_rating decimal(3,1), product_popularity int, session_id string, device string, "
    "traffic_source string, search_keyword string, pages_viewed int, wishlist_items int, cart_items int, "
    "interaction_score decimal(5,3)")


def row(customer, order, day, number, item, category, brand="B1", price="10.00", session=None, pages=3, age=30,
        rating="4.0", name=None):
    return (customer, age, "F", "City", "State", dt.date(2024, 1, 1), order, dt.date(2024, 1, day), number, item,
            f"P{item}", name or f"product {item}", brand, category, f"{category}-sub", Decimal(price), Decimal("0.00"),
            1, Decimal(price), None if rating is None else Decimal(rating), 5, session, "mobile", "direct", None,
            pages, 0, 1, Decimal("0.500"))


def history_frame(spark, rows):
    df = spark.createDataFrame(rows, HISTORY_SCHEMA)
    assert df.columns == HISTORY_COLUMNS
    return df
