"""Label codes and the unseen-value rule, on made-up values."""

from __future__ import annotations

import pytest

from basketcast.operators import encoding
from basketcast.operators.encoding import encode_with, label_codes, split_side


def test_codes_sorted_by_code_point(spark):
    rows = spark.createDataFrame([("b", "x"), ("Unknown", "y"), ("B", None), ("a", "x")], "gender string, next_category string")
    codes = {(r["column_name"], r["value"]): r["code"] for r in label_codes(rows, ["gender", "next_category"]).collect()}
    # binary order: upper case before lower case, 'Unknown' is an ordinary value
    assert [v for (c, v), _ in sorted(codes.items(), key=lambda kv: (kv[0][0], kv[1])) if c == "gender"] == ["B", "Unknown", "a", "b"]
    assert codes[("next_category", "x")] == 0 and ("next_category", None) not in codes


def test_unseen_values_take_unknown_else_zero(spark):
    codes = spark.createDataFrame([("gender", "F", 0), ("gender", "M", 1), ("gender", "Unknown", 2), ("city", "A", 0),
                                   ("city", "B", 1)], "column_name string, value string, code int")
    snap = spark.createDataFrame([("C1", "M", "B"), ("C2", "X", "Z"), ("C3", None, None)],
                                 "customer_id string, gender string, city string")
    out = {r["customer_id"]: (r["gender_code"], r["city_code"]) for r in encode_with(snap, codes, ["gender", "city"]).collect()}
    assert out == {"C1": (1, 1), "C2": (2, 0), "C3": (2, 0)}


def test_split_is_by_customer_and_repeatable(spark):
    df = spark.createDataFrame([(f"C{i:09d}",) for i in range(2000)], "customer_id string")
    a = [r[0] for r in df.select(split_side("customer_id")).collect()]
    b = [r[0] for r in df.select(split_side("customer_id")).collect()]
    assert a == b and 0.15 < a.count("test") / len(a) < 0.25


@pytest.mark.parametrize("first_range", [encoding.AROUND_THE_MIDDLE, [0.1, 0.2], [0.7, 0.9]])
def test_medians_are_exact_wherever_the_search_begins(spark, monkeypatch, first_range):
    monkeypatch.setattr(encoding, "AROUND_THE_MIDDLE", first_range)
    rows = spark.range(1000).selectExpr("id * id AS spread", "id % 3 AS tied", "IF(id < 2, id, NULL) AS rare", "CAST(NULL AS int) AS empty")
    assert encoding.exact_medians(rows, rows.columns) == {"spread": (499 ** 2 + 500 ** 2) / 2, "tied": 1.0, "rare": 0.5, "empty": None}
    assert encoding.exact_medians(rows, ["empty"]) == {"empty": None}
