"""Searches among vectors against brute-force versions on small, made-up vectors with odd rows among them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketcast.llm.hard_negatives import hard_negatives
from basketcast.llm.nearest_neighbours import chi_square_quantile, nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, label int, vector string, place int, rank int"


@pytest.fixture(scope="module")
def rows():
    """Clusters of vectors of several lengths, a vector that a third of the rows share, and rows that take no part."""
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((12, 16))
    vectors = [(centres[k % 12] + draw.standard_normal(16) * 0.4) * draw.uniform(0.5, 2) for k in range(800)]
    vectors += [vectors[7]] * 400
    rows = [(k, [float(x) for x in v], k % 5, "x", 1, 2) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows += [(2000 + 100 * k, v, 1, "x", 1, 2) for k, v in enumerate(odd)]
    return rows + [(None, rows[0][1], 1, "x", 1, 2), (40, rows[40][1], rows[40][2], "x", 1, 2), (100, rows[100][1], None, "x", 1, 2)]


def sound(rows, label=False):
    found = {}
    for vec_id, vector, own, *_ in rows:
        if vec_id is not None and vector and len(vector) == 16 and all(x is not None and np.isfinite(x) for x in vector):
            if not label or own is not None:
                found[vec_id] = (np.array(vector), own)
    return found


def test_neighbours_match_brute_force(spark, rows):
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0", k=5).collect()
    vectors = {i: v for i, (v, _) in sound(rows).items() if v.any()}
    hits = 0
    for query in [i for i in vectors if i % 20 == 0]:
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - vectors[query] @ vectors[r.vec_id]) < 1e-9 for r in own)
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        scores = sorted((-round(float(vectors[query] @ v), 9), i) for i, v in vectors.items() if i != query)[:5]
        hits += len({r.vec_id for r in own} & {i for _, i in scores})
    assert {r.query_id for r in found} == {i for i in vectors if i % 20 == 0}
    assert hits >= 0.97 * len(found)


def test_few_neighbours_are_all_returned(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id int, embedding array<float>")
    found = nearest_neighbours(two, "vec_id = 0").orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 1.0), (0, 2, 1, 0.0)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty, "vec_id = 0").collect() == []
    assert hard_negatives(empty, "vec_id = 0").collect() == []


def test_chi_square_quantiles_are_those_of_printed_tables():
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert chi_square_quantile(0.99, 4) == pytest.approx(13.277, abs=1e-3)


@pytest.mark.parametrize("least", [80, 0])
def test_negatives_match_brute_force(spark, rows, least):
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 50 = 0", least=least)
    whole = {i: (np.floor(256 * v).astype(int), label) for i, (v, label) in sound(rows, label=True).items()}
    want = set()
    for anchor in [i for i in whole if i % 50 == 0]:
        scores = sorted((-int(v @ whole[anchor][0]), i) for i, (v, _) in whole.items() if i != anchor)
        for high, positive in [(-s, i) for s, i in scores if whole[i][1] == whole[anchor][1]][:5]:
            near = [(i, -s) for s, i in scores if whole[i][1] != whole[anchor][1] and least * high <= -100 * s <= 100 * high][:5]
            want |= {(anchor, positive, rank + 1, i, high, s) for rank, (i, s) in enumerate(near)}
    assert {tuple(r) for r in found.collect()} == want
    assert found.select(F.countDistinct("anchor_id")).first()[0] > 10
