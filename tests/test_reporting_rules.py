"""Report rules on constructed rows: week-over-week gaps, cohorts and DAU identities."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from feedpulse.operators import reporting
from feedpulse.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA, read_feed, read_messages


def _t(d, h=12):
    return datetime(d.year, d.month, d.day, h, tzinfo=timezone.utc)


def test_missing_week_ago_day_gives_null_change(spark):
    # Made-up single feed row on the report day.
    feed = spark.createDataFrame([(1, _t(date(2025, 3, 2)), "view", 1, "ads", 20, 0, "iOS")], FEED_SCHEMA)
    msgs = spark.createDataFrame([], MESSAGE_SCHEMA).withColumnRenamed("reciever_id", "receiver_id")
    wow = {r.metric: r for r in reporting.week_over_week(feed, msgs, "2025-03-03").collect()}
    assert len(wow) == 7
    assert wow["views"].value == 1.0 and wow["views"].week_ago is None and wow["views"].change_pct is None
    assert wow["messages"].value is None and wow["likes"].value is None


def test_cohort_uses_all_history(spark):
    rows = [
        (1, _t(date(2025, 2, 20)), "view", 1, "ads", 20, 0, "iOS"),
        (1, _t(date(2025, 2, 24)), "view", 1, "ads", 20, 0, "iOS"),
        (2, _t(date(2025, 2, 24)), "view", 1, "ads", 20, 0, "iOS"),
        (2, _t(date(2025, 2, 26)), "like", 1, "ads", 20, 0, "iOS"),
    ]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    got = sorted((r.date, r.total_users) for r in reporting.cohort_retention(feed, "2025-03-03").collect())
    assert got == [(date(2025, 2, 24), 1), (date(2025, 2, 26), 1)]


def test_total_dau_is_feed_plus_senders_minus_overlap(spark, sf_dir):
    feed, msgs = read_feed(spark, sf_dir), read_messages(spark, sf_dir)
    total = {r.date: r.users for r in reporting.total_dau(feed, msgs, "2025-03-03").collect()}
    feed_dau = {r.date: r.dau for r in reporting.feed_daily(feed, "2025-03-03").collect()}
    overlap = {r.date: r.dau for r in reporting.overlap_dau(feed, msgs, "2025-03-03").collect()}
    days = [r.date for r in reporting.report_series(feed, msgs, "2025-03-03").select("date").distinct().collect()]
    senders = {
        r.date: r.n
        for r in msgs.withColumn("date", F.to_date("time")).groupBy("date").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    for d in days:
        assert total[d] == feed_dau[d] + senders[d] - overlap[d]


def test_approx_dau_within_bound(spark, sf_dir):
    feed, msgs = read_feed(spark, sf_dir), read_messages(spark, sf_dir)
    exact = {r.date: r.users for r in reporting.total_dau(feed, msgs, "2025-03-03").collect()}
    approx = {r.date: r.users for r in reporting.total_dau(feed, msgs, "2025-03-03", approx=True).collect()}
    assert set(exact) == set(approx)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n
        if n < 100:
            assert approx[d] == n


def test_report_text_has_every_metric(spark, sf_dir):
    wow = reporting.week_over_week(read_feed(spark, sf_dir), read_messages(spark, sf_dir), "2025-03-03")
    text = reporting.report_text(wow, "2025-03-03").collect()
    assert len(text) == 1
    for metric in reporting.HEADLINE_METRICS:
        assert f"\n{metric}: " in text[0].text
