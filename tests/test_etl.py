"""ETL counters on constructed logs, and safe reruns of the summary jobs."""

import uuid
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import etl
from feedpulse.plans import etl_jobs
from feedpulse.session import shared_dir
from feedpulse.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA, read_feed, read_messages, read_summary_table

DAY = date(2025, 3, 2)
T = datetime(2025, 3, 2, 12, 0, tzinfo=timezone.utc)


def _messages(spark, pairs, attrs=(30, 1, "iOS")):
    # Made-up messages between small user ids, for the test only.
    rows = [(s, r, T, *attrs) for s, r in pairs]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumnRenamed("reciever_id", "receiver_id")


def _content(table):
    return sorted(map(tuple, table.collect()))


def test_message_counters_inner_and_full(spark):
    msgs = _messages(spark, [(1, 2), (1, 2), (2, 1), (3, 1), (1, 4)])
    inner = {r.user_id: r for r in etl.message_user_day(msgs, DAY).collect()}
    assert set(inner) == {1, 2}
    assert (inner[1].messages_sent, inner[1].users_sent, inner[1].messages_received, inner[1].users_received) == (3, 2, 2, 2)
    assert (inner[2].messages_sent, inner[2].users_sent, inner[2].messages_received, inner[2].users_received) == (1, 1, 2, 1)
    full = {r.user_id: r for r in etl.message_user_day(msgs, DAY, how="full").collect()}
    assert set(full) == {1, 2, 3, 4}
    assert full[4].os is None and full[4].messages_sent == 0 and full[4].messages_received == 1
    assert full[3].messages_received == 0 and full[3].messages_sent == 1


def test_missing_side_counts_zero_and_null_dropped_from_its_slice(spark):
    feed = spark.createDataFrame(
        [(10, T, "view", 1, "ads", 25, 0, None), (10, T, "like", 1, "ads", 25, 0, None)], FEED_SCHEMA
    )
    msgs = _messages(spark, [(20, 21), (21, 20)], attrs=(40, 1, "Android"))
    activity = etl.user_day_activity(feed, msgs, DAY)
    rows = {r.user_id: r for r in activity.collect()}
    assert rows[10].messages_sent == 0 and rows[10].likes == 1 and rows[10].views == 1
    assert rows[20].likes == 0 and rows[20].views == 0
    summary = {(r.dimension, r.dimension_value): r for r in etl.daily_summary(activity).collect()}
    assert ("os", "Android") in summary and not any(k[0] == "os" and k[1] is None for k in summary)
    assert summary[("age", "25")].views == 1 and summary[("gender", "0")].likes == 1


def test_slices_sum_to_activity_totals(spark, sf_dir):
    activity = etl.user_day_activity(read_feed(spark, sf_dir), read_messages(spark, sf_dir), DAY)
    summary = etl.daily_summary(activity)
    for dim in etl.DIMENSIONS:
        want = activity.filter(F.col(dim).isNotNull()).agg(*[F.sum(c) for c in ["views", "likes", "messages_sent"]]).collect()[0]
        got = summary.filter(F.col("dimension") == dim).agg(*[F.sum(c) for c in ["views", "likes", "messages_sent"]]).collect()[0]
        assert tuple(want) == tuple(got)


def _table(spark, sf_dir):
    path = f"{shared_dir(spark)}/test-etl-{uuid.uuid4().hex[:8]}/activity_summary"
    etl_jobs.seed_summary_table(spark, read_summary_table(spark, sf_dir), path)
    return path


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_etl_rerun_changes_nothing(spark, sf_dir):
    feed, msgs = read_feed(spark, sf_dir), read_messages(spark, sf_dir)
    path = _table(spark, sf_dir)
    before = read_summary_table(spark, sf_dir)
    once = _rows(etl_jobs.run_daily_etl(spark, feed, msgs, path, "2025-02-20"))
    twice = _rows(etl_jobs.run_daily_etl(spark, feed, msgs, path, "2025-02-20"))
    assert once == twice
    untouched = _rows(before)
    assert [r for r in once if r[0] != date(2025, 2, 19)] == untouched
    assert any(r[0] == date(2025, 2, 19) for r in once)


def test_backfill_is_order_free_and_repeatable(spark, sf_dir):
    feed, msgs = read_feed(spark, sf_dir), read_messages(spark, sf_dir)
    a = _table(spark, sf_dir)
    b = _table(spark, sf_dir)
    one = _rows(etl_jobs.run_summary_backfill(spark, feed, msgs, a, "2025-02-03", "2025-03-02", days_per_job=31))
    etl_jobs.run_summary_backfill(spark, feed, msgs, b, "2025-02-20", "2025-03-02", days_per_job=4)
    other = _rows(etl_jobs.run_summary_backfill(spark, feed, msgs, b, "2025-02-03", "2025-02-25", days_per_job=5))
    assert one == other
    assert one == _rows(etl_jobs.run_summary_backfill(spark, feed, msgs, a, "2025-02-03", "2025-03-02"))


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, sf_dir, parts):
    feed = read_feed(spark, sf_dir).repartition(parts)
    msgs = read_messages(spark, sf_dir).repartition(parts)
    base = _rows(etl.summary_rows(read_feed(spark, sf_dir), read_messages(spark, sf_dir), DAY))
    assert _rows(etl.summary_rows(feed, msgs, DAY)) == base


def test_quality_job_replaces_only_its_dates(spark, sf_dir):
    from feedpulse.operators.quality import log_quality_report
    from feedpulse.plans.quality_job import run_log_quality

    feed, msgs = read_feed(spark, sf_dir), read_messages(spark, sf_dir)
    out = f"{shared_dir(spark)}/test-quality-{uuid.uuid4().hex[:8]}"
    full = _rows(run_log_quality(spark, feed, msgs, out))
    again = _rows(run_log_quality(spark, feed, msgs, out, "2025-02-10", "2025-02-11"))
    assert full == again
    assert _rows(log_quality_report(feed, msgs, "2025-02-10", "2025-02-11")) == [r for r in full if r[1] in (date(2025, 2, 10), date(2025, 2, 11))]


def test_append_mode_duplicates_and_keep_null_keeps_slice(spark, sf_dir):
    feed, msgs = read_feed(spark, sf_dir), read_messages(spark, sf_dir)
    path = _table(spark, sf_dir)
    once = etl_jobs.run_daily_etl(spark, feed, msgs, path, "2025-02-20", mode="append").filter("event_date = '2025-02-19'").count()
    twice = etl_jobs.run_daily_etl(spark, feed, msgs, path, "2025-02-20", mode="append").filter("event_date = '2025-02-19'").count()
    assert twice == 2 * once
    activity = etl.user_day_activity(feed, msgs, DAY)
    with_null = etl.daily_summary(activity, keep_null=True).filter(F.col("dimension_value").isNull()).count()
    assert with_null >= 1 and etl.daily_summary(activity).filter(F.col("dimension_value").isNull()).count() == 0


def test_sql_over_registered_tables(spark, sf_dir):
    from feedpulse.sources.sql import register_tables, run_sql

    register_tables(spark, sf_dir)
    out = run_sql(spark, "SELECT count(*) AS n FROM message_actions WHERE receiver_id IS NULL AND user_id > :floor", floor=0)
    want = read_messages(spark, sf_dir).filter("receiver_id IS NULL").count()
    assert out.collect()[0].n == want


def test_backfill_leaves_a_day_without_summary_empty(spark):
    path = f"{shared_dir(spark)}/test-empty-day-{uuid.uuid4().hex[:8]}"
    rows = [(date(2025, 3, day), "os", "iOS", 1, 1, 0, 0, 0, 0) for day in (1, 2, 3)]
    etl_jobs.seed_summary_table(spark, spark.createDataFrame(rows, etl_jobs.SUMMARY_SCHEMA), path)
    # the only row of March 2nd has no attribute; March 1st and 3rd have no rows
    feed = spark.createDataFrame([(1, T, "view", 1, "ads", None, None, None)], FEED_SCHEMA)
    table = etl_jobs.run_summary_backfill(spark, feed, _messages(spark, []), path, "2025-03-01", "2025-03-03")
    assert sorted(r.event_date.day for r in table.collect()) == [1, 3]


def test_restatement_rebuilds_only_affected_days(spark, sf_dir):
    def table(feed, messages, label):
        path = f"{shared_dir(spark)}/test-{label}-{uuid.uuid4().hex[:8]}"
        etl_jobs.seed_summary_table(spark, read_summary_table(spark, sf_dir), path)
        return path, _content(etl_jobs.run_summary_backfill(spark, feed, messages, path, "2025-02-03", "2025-03-02"))

    feed, messages = read_feed(spark, sf_dir), read_messages(spark, sf_dir)
    gone, user = date(2025, 2, 16), messages.where("receiver_id is not null and time > '2025-02-20'").first().receiver_id
    path, before = table(feed, messages, "restated")
    restate = lambda: _content(
        etl_jobs.run_summary_restatement(spark, feed, messages, path, "2025-02-03", "2025-03-02", [user], [gone], days_per_job=5)
    )
    after = restate()
    day = F.to_date("time") != F.lit(gone)
    kept = messages.where(f"user_id != {user} and (receiver_id is null or receiver_id != {user})")
    assert after == table(feed.where(day & (F.col("user_id") != user)), kept.where(day), "rest")[1]
    assert not [r for r in after if r[0] == gone] and [r for r in before if r[0] == gone]
    touched = {r.d for r in messages.where(f"user_id = {user} or receiver_id = {user}").select(F.to_date("time").alias("d")).distinct().collect()}
    touched |= {r.d for r in feed.where(f"user_id = {user}").select(F.to_date("time").alias("d")).distinct().collect()}
    other = lambda rows: [r for r in rows if r[0] not in touched | {gone}]
    assert other(after) == other(before)
    assert restate() == after
