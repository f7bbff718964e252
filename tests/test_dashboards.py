"""Dashboard queries and totals on a few made-up rows with results worked out by hand."""

from datetime import datetime, timezone

import pytest

from feedpulse.operators import dashboards, experiments, monitoring
from feedpulse.sources.logs import FEED_SCHEMA


def _at(day, hour=12):
    return datetime(2025, 2, day, hour, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def feed(spark):
    # made-up actions: user 1 switches os, user 2 has no age, user 3 comes with the campaign
    made = [
        (1, _at(10), "view", 1, "ads", 20, 0, "iOS"),
        (1, _at(10), "view", 1, "ads", 20, 0, "Android"),
        (1, _at(10), "like", 1, "ads", 20, 0, "Android"),
        (2, _at(10), "view", 2, "organic", None, 1, "iOS"),
        (2, _at(11), "view", 2, "organic", None, 1, "iOS"),
        (2, _at(17), "like", 2, "organic", None, 1, "iOS"),
        (3, _at(12), "view", 1, "ads", 30, 1, "iOS"),
        (3, _at(12), "View", 1, "ads", 30, 1, "iOS"),
        (3, _at(13), "like", 1, "ads", 30, 1, "iOS"),
        (3, _at(13), "view", 1, "ads", 30, 1, "iOS"),
    ]
    return spark.createDataFrame(made, FEED_SCHEMA)


def test_feed_overview(feed):
    got = {(r.dimension, r.dimension_value): (r.dau, r.views, r.likes, r.ctr) for r in dashboards.feed_overview(feed, "2025-02-10", "2025-02-10").collect()}
    assert got == {
        ("total", None): (2, 3, 1, pytest.approx(1 / 3)),
        ("os", "iOS"): (2, 2, 0, 0.0), ("os", "Android"): (1, 1, 1, 1.0),
        ("gender", "0"): (1, 2, 1, 0.5), ("gender", "1"): (1, 1, 0, 0.0),
        ("age", "20"): (1, 2, 1, 0.5),
        ("source", "ads"): (1, 2, 1, 0.5), ("source", "organic"): (1, 1, 0, 0.0),
    }


def test_messenger_overview(spark):
    sent = [(1, 5, _at(10), 20, 0, "iOS"), (1, 6, _at(10), 20, 0, "iOS"), (1, None, _at(10), 20, 0, "iOS"), (2, 1, _at(10), 30, None, "iOS"), (2, 1, _at(11), 30, None, "iOS")]
    messages = spark.createDataFrame(sent, "user_id long, receiver_id long, time timestamp, age int, gender int, os string")
    rows = dashboards.messenger_overview(messages, "2025-02-10", "2025-02-10").collect()
    got = {(r.dimension, r.dimension_value): (r.senders, r.messages, r.messages_per_sender) for r in rows}
    assert got == {
        ("total", None): (2, 3, 1.5), ("os", "iOS"): (2, 3, 1.5), ("gender", "0"): (1, 2, 2.0),
        ("age", "20"): (1, 2, 2.0), ("age", "30"): (1, 1, 1.0),
    }


def test_campaign_analysis(feed):
    rows = dashboards.campaign_analysis(feed, ("2025-02-12", "2025-02-12"), ("2025-02-10", "2025-02-13")).collect()
    got = {(r.kind, r.source): (r.users, r.retained_d1, r.retained_d7, r.views_per_user, r.ctr) for r in rows}
    assert got == {
        ("campaign", "ads"): (1, 1.0, 0.0, 2.0, 0.5),
        ("other", "ads"): (1, 0.0, 0.0, 2.0, 0.5),
        ("other", "organic"): (1, 1.0, 1.0, 2.0, 0.0),  # the like on day seven lies after the first week
    }


def test_periods_without_rows_have_a_total_of_zero(feed):
    assert [tuple(r) for r in experiments.experiment_audience(feed, "2025-01-01", "2025-01-07").collect()] == [("total", None, 0)]
    assert [tuple(r) for r in monitoring.feed_today(feed, _at(20)).collect()] == [("total", None, None, 0, 0, 0, None)]
