"""Stored daily states: the active-day calendar, audience sketches and visits."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from feedpulse import queries
from feedpulse.operators import audience, dashboards, visits
from feedpulse.operators.calendar import retention_from_calendar
from feedpulse.plans.audience_job import read_audience_states, run_audience_states
from feedpulse.session import new_work_dir
from feedpulse.sources.logs import read_feed, read_messages, stream_feed
from feedpulse.streaming.activity_calendar import calendar_table, run_activity_calendar

from compare import duck, rows_of_spark

EXACT = """
WITH rows AS (
    SELECT user_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d, os, gender, age, source FROM feed_actions
    UNION ALL SELECT user_id, CAST(time AT TIME ZONE 'UTC' AS DATE), os, gender, age, NULL FROM message_actions
), cells AS (
    SELECT DISTINCT user_id, d, unnest([{'n': 'total', 'v': NULL}, {'n': 'os', 'v': os}, {'n': 'gender', 'v': gender::VARCHAR},
                                        {'n': 'age', 'v': age::VARCHAR}, {'n': 'source', 'v': source}]) AS c
    FROM rows WHERE d BETWEEN DATE '2025-02-03' AND DATE '2025-03-02'
)
SELECT e.d::DATE, p.p, c.n, c.v, count(DISTINCT user_id)
FROM generate_series(DATE '2025-02-03', DATE '2025-03-02', INTERVAL 1 DAY) AS e(d), (VALUES (1), (7), (28)) AS p(p), cells
WHERE cells.d BETWEEN e.d::DATE - p.p + 1 AND e.d::DATE AND (c.n = 'total' OR c.v IS NOT NULL) GROUP BY ALL
"""


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_audience_of_every_period_is_close_to_the_exact_count(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    want = {row[:4]: row[4] for row in duck(folder).execute(EXACT).fetchall()}
    got = {tuple(r)[:4]: r.users for r in queries.audience_periods(spark, folder).collect()}
    assert set(got) == set(want)
    for key, users in want.items():
        assert got[key] == users if users < 100 else abs(got[key] - users) <= 0.05 * users, key


def test_a_corrected_day_replaces_only_its_own_states(spark, sf_dir):
    feed, messages = read_feed(spark, sf_dir), read_messages(spark, sf_dir)
    path = new_work_dir(spark, "states")
    run_audience_states(spark, feed, messages, path, "2025-02-10", "2025-02-14", days_per_job=3)
    states = lambda: {(r.date, r.dimension, r.dimension_value): bytes(r.users) for r in read_audience_states(spark, path).collect()}
    before = states()
    run_audience_states(spark, feed.where("user_id % 2 = 0"), messages.limit(0), path, "2025-02-12", "2025-02-12")
    after = states()
    corrected = date(2025, 2, 12)
    assert {k: v for k, v in before.items() if k[0] != corrected} == {k: v for k, v in after.items() if k[0] != corrected}
    total = audience.audience_periods(read_audience_states(spark, path), "2025-02-14", [1]).where("dimension = 'total'")
    even = feed.where("user_id % 2 = 0 and time >= '2025-02-12' and time < '2025-02-13'").select("user_id").distinct().count()
    assert total.where("date = '2025-02-12'").first().users == pytest.approx(even, rel=0.05)
    run_audience_states(spark, feed.limit(0), messages.limit(0), path, "2025-02-12", "2025-02-12")
    assert corrected not in {key[0] for key in states()}


def test_calendar_taken_in_piece_by_piece_gives_retention(spark, sf_dir, tmp_path):
    feed = read_feed(spark, sf_dir)
    arrivals, path = f"{tmp_path}/arrivals", f"{tmp_path}/table"
    for part in ("time >= '2025-02-20'", "time < '2025-02-10'", "time between '2025-02-09' and '2025-02-20'"):
        feed.where(part).repartition(2).write.mode("append").parquet(arrivals)
        got = run_activity_calendar(spark, stream_feed(spark, arrivals, max_files_per_trigger=1), path)
    assert rows_of_spark(got) == rows_of_spark(queries.activity_calendar(spark, sf_dir))
    retention = retention_from_calendar(calendar_table(spark, path).read())
    assert rows_of_spark(retention) == rows_of_spark(dashboards.retention_matrix(feed))


def test_visits_end_after_a_pause_and_pass_midnight(spark):
    at = lambda minute: datetime(2025, 2, 10, 23, 50, tzinfo=timezone.utc) + timedelta(minutes=minute)
    # made-up actions: user 1 pauses for exactly 30 minutes, then for longer; user 2 acts once
    feed = spark.createDataFrame([(1, at(0), "view"), (1, at(0), "like"), (1, at(30), "view"), (2, at(5), "other")], "user_id long, time timestamp, action string")
    messages = spark.createDataFrame([(1, at(60)), (1, at(90.5))], "user_id long, time timestamp")
    found = visits.user_visits(feed, messages, "2025-02-10", "2025-02-11")
    minutes = ((F.unix_micros("end") - F.unix_micros("start")) / 60e6).alias("minutes")
    got = {tuple(r) for r in found.select("user_id", minutes, "views", "likes", "messages", F.col("date").cast("string")).collect()}
    assert got == {(1, 60.0, 2, 1, 1, "2025-02-10"), (1, 0.0, 0, 0, 1, "2025-02-11"), (2, 0.0, 0, 0, 0, "2025-02-10")}
    assert rows_of_spark(visits.daily_visits(found).drop("date")) == [(1, 1, 0.0, 0.0), (2, 2, 30.0, 0.5)]
