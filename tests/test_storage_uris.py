"""Jobs that add to stored tables give the same result on a URI folder as on a plain path, also when run again."""

from __future__ import annotations

import pytest
from basketcast.plans import events as event_jobs
from basketcast.plans import loads
from basketcast.streaming import jobs as streams


@pytest.fixture(params=["plain", "uri"])
def folder(request, scratch):
    return scratch if request.param == "plain" else f"file://{scratch}"


def test_star_load_adds_nothing_twice(spark, sf001, folder):
    first = {r.table_name: r.rows_inserted for r in loads.star_load(spark, sf001, folder).collect()}
    assert first["campaign_interactions"] > 0
    assert all(r.rows_inserted == 0 for r in loads.star_load(spark, sf001, folder).collect())


def test_new_customers_are_added_once(spark, sf001, folder):
    assert event_jobs.auto_created_customers(spark, sf001, folder).count() > 0
    assert event_jobs.auto_created_customers(spark, sf001, folder).count() == 0


def test_sink_returns_only_its_own_run(spark, sf001, folder):
    counts = [loads.prediction_sink_export(spark, sf001, folder).count() for _ in range(2)]
    assert counts[0] == counts[1]


def test_stream_adds_each_customer_once(spark, sf001, folder):
    streams.run_event_processing(spark, sf001, folder)
    added = streams.read_processed(spark, folder)["new_customers"]
    assert added.count() == event_jobs.auto_created_customers(spark, sf001).count() == added.distinct().count()
