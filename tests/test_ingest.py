"""Clean tables by date: unified spellings, one copy of each row, rows set aside, repeatable loads."""

from datetime import datetime, timezone

import pytest

from feedpulse.operators.reporting import feed_daily
from feedpulse.plans.ingest_job import ACTION, CLOCK, all_ingested, clean_rows, ingest_log, read_clean, read_quarantine
from feedpulse.session import new_work_dir
from feedpulse.sources.logs import FEED_SCHEMA, read_feed

PERIOD = ("2025-02-03", "2025-03-02")


def _at(day, hour=0):
    return datetime(2025, 2, day, hour, tzinfo=timezone.utc)


@pytest.fixture
def rows(spark):
    # made-up deliveries with odd spellings, repeats and a wrong clock
    made = [
        (1, _at(3), "View ", 1, "ads", 20, 0, " android\n"),
        (1, _at(3), "view", 1, "ads", 20, 0, "Android"),
        (1, _at(3), "view", 1, "ads", 20, None, "Android"),
        (1, _at(3), "view", 1, "ads", 20, None, "Android"),
        (2, _at(4), "LIKE", None, None, None, None, "IOS"),
        (2, _at(4), "li\u212ae", None, None, None, None, "iPadOS"),
        (3, _at(4), "share", 0, "ads", 30, 1, None),
        (4, _at(1), "view", 0, "ads", 30, 1, None),
    ]
    return spark.createDataFrame(made, FEED_SCHEMA)


def test_rows_are_unified_and_set_aside(spark, rows):
    out = new_work_dir(spark, "ingest-test")
    ingest_log(spark, rows, "feed", out, *PERIOD)
    clean = sorted((r.user_id, r.action, r.gender is None, r.os, str(r.date)) for r in read_clean(spark, out, "feed").collect())
    assert clean == [(1, "view", False, "Android", "2025-02-03"), (1, "view", True, "Android", "2025-02-03"), (2, "like", True, "iOS", "2025-02-04")]
    aside = {(r.user_id, r.action, r.reason) for r in read_quarantine(spark, out, "feed").collect()}
    # the Kelvin sign is not the letter k
    assert aside == {(2, "li\u212ae", ACTION), (3, "share", ACTION), (4, "view", CLOCK)}


def test_loading_again_adds_nothing(spark, sf_dir):
    feed, out, whole = read_feed(spark, sf_dir), new_work_dir(spark, "ingest-test"), new_work_dir(spark, "ingest-test")
    ingest_log(spark, feed, "feed", whole, *PERIOD)
    for part in (feed.where("user_id % 3 = 0"), feed.where("user_id % 3 < 2"), feed):
        ingest_log(spark, part, "feed", out, *PERIOD)
    for read in (read_clean, read_quarantine):
        a, b = read(spark, out, "feed"), read(spark, whole, "feed")
        assert a.count() == b.count() == b.distinct().count() > 0
        assert a.exceptAll(b).isEmpty()


def test_reports_read_only_their_days(spark, rows, sf_dir):
    out = new_work_dir(spark, "ingest-test")
    ingest_log(spark, read_feed(spark, sf_dir), "feed", out, *PERIOD)
    week = read_clean(spark, out, "feed", "2025-02-23", "2025-03-02")
    plan = week._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert feed_daily(week.drop("date"), "2025-03-03").count() == 8


def test_empty_logs(spark, rows):
    out = new_work_dir(spark, "ingest-test")
    messages = spark.createDataFrame([], "user_id bigint, receiver_id bigint, time timestamp, age int, gender int, os string")
    ingest_log(spark, rows.limit(0), "feed", out, *PERIOD)
    ingest_log(spark, messages, "message", out, *PERIOD)
    assert all_ingested(spark, out).count() == 0


def test_one_shuffle_compares_rows_and_brings_days_together(rows):
    plan = clean_rows(rows, "feed", *PERIOD)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange rangepartitioning(time" in plan
