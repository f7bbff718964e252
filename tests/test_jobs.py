"""Queries without SQL statements: brute force, agreement with the parts, safe reruns."""

import struct
import uuid
from datetime import datetime, timedelta, timezone

import pytest
import xxhash
from pyspark.sql import functions as F

from feedpulse import queries
from feedpulse.operators import experiments, inference, monitoring
from feedpulse.plans import alert_job, readout_job, report_job
from feedpulse.session import new_work_dir, shared_dir
from feedpulse.sources.logs import read_feed, read_messages


def _out(spark, label):
    return f"{shared_dir(spark)}/test-{label}-{uuid.uuid4().hex[:8]}"


def test_bucket_ctr_brute_force(spark, sf_dir):
    units = queries.user_ctr(spark, sf_dir).collect()
    want = {}
    for u in units:
        b = xxhash.xxh64_intdigest(struct.pack("<q", u.user_id), seed=0) % 50
        users, likes, views = want.get((u.exp_group, b), (0, 0, 0))
        want[(u.exp_group, b)] = (users + 1, likes + u.likes, views + u.views)
    got = {(r.exp_group, r.bucket): (r.users, r.likes, r.views, r.bucket_ctr) for r in queries.bucket_ctr(spark, sf_dir).collect()}
    assert set(got) == set(want)
    for key, (users, likes, views) in want.items():
        assert got[key][:3] == (users, likes, views)
        assert got[key][3] == (pytest.approx(likes / views) if views else None)


def test_readout_equals_individual_queries(spark, sf_dir):
    readout = {
        (r.period, r.metric, r.test, r.control_group, r.treatment_group): (r.n_control, r.n_treatment, r.statistic, r.p_value)
        for r in queries.experiment_readout(spark, sf_dir).collect()
    }
    assert len(readout) == 10

    def check(key, row, stat):
        n_c, n_t, s, p = readout[key]
        assert (n_c, n_t) == (row.n_control, row.n_treatment)
        assert s == pytest.approx(getattr(row, stat)) and p == pytest.approx(row.p_value)

    check(("pre", "ctr", "welch", 1, 2), queries.welch_ttest_pre_period(spark, sf_dir).collect()[0], "t")
    check(("test", "ctr", "welch", 1, 2), queries.welch_ttest_ctr(spark, sf_dir).collect()[0], "t")
    check(("test", "ctr", "mann_whitney", 1, 2), queries.mann_whitney_ctr(spark, sf_dir).collect()[0], "u_stat")
    check(("test", "smoothed_ctr", "welch", 1, 2), queries.welch_ttest_smoothed_ctr(spark, sf_dir).collect()[0], "t")
    check(("test", "smoothed_ctr", "mann_whitney", 1, 2), queries.mann_whitney_smoothed_ctr(spark, sf_dir).collect()[0], "u_stat")
    check(("test", "bucket_ctr", "welch", 1, 2), queries.welch_ttest_bucket_ctr(spark, sf_dir).collect()[0], "t")
    check(("test", "bucket_ctr", "mann_whitney", 1, 2), queries.mann_whitney_bucket_ctr(spark, sf_dir).collect()[0], "u_stat")
    for r in queries.welch_ttest_linearized(spark, sf_dir).collect():
        check(("test", r.metric, "welch", r.control_group, r.treatment_group), r, "t")


def _alerting_now(spark, sf_dir):
    feed, msgs = read_feed(spark, sf_dir), read_messages(spark, sf_dir)
    series = monitoring.metric_series(feed, msgs)
    verdicts = monitoring.anomaly_verdicts(series).filter((F.col("is_alert") == 1) & (F.col("ts") >= "2025-02-20"))
    ts = verdicts.orderBy("ts").first().ts
    return ts.replace(tzinfo=timezone.utc) + timedelta(minutes=20)


def test_anomaly_check_stores_alerts_once(spark, sf_dir):
    feed, msgs = read_feed(spark, sf_dir), read_messages(spark, sf_dir)
    now = _alerting_now(spark, sf_dir)
    out = _out(spark, "alerts")
    first = alert_job.run_anomaly_check(spark, feed, msgs, out, now, dashboard_url="https://dash.example/feed").collect()
    assert first, "the chosen now must alert"
    again = alert_job.run_anomaly_check(spark, feed, msgs, out, now + timedelta(minutes=5)).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)
    stored = spark.read.parquet(f"{out}/alerts")
    assert stored.count() == len(first) == stored.select("metric", "ts").distinct().count()
    bands = monitoring.anomaly_bands(monitoring.metric_series(feed, msgs, now))
    latest = monitoring.latest_anomalies(bands).filter("is_alert = 1")
    assert sorted(r.metric for r in latest.collect()) == sorted(r.metric for r in first)
    charts = spark.read.parquet(f"{out}/alert_charts")
    assert charts.select("metric").distinct().count() == len(first)
    texts = spark.read.parquet(f"{out}/alert_messages").collect()
    assert len(texts) == len(first)
    for row in texts:
        assert row.text.startswith(f"{row.metric} left its usual range in the 15 minutes from {row.ts.strftime('%H:%M')} UTC: ")
        assert row.text.endswith("See https://dash.example/feed")


def test_daily_report_rerun_replaces_its_date(spark, sf_dir):
    feed, msgs = read_feed(spark, sf_dir), read_messages(spark, sf_dir)
    out = _out(spark, "report")
    rows = report_job.run_daily_report(spark, feed, msgs, out, "2025-03-03").collect()
    report_job.run_daily_report(spark, feed, msgs, out, "2025-03-02")
    report_job.run_daily_report(spark, feed, msgs, out, "2025-03-03")
    wow = spark.read.parquet(f"{out}/week_over_week")
    assert wow.filter("report_date = '2025-03-03'").count() == 7 and wow.count() == 14
    assert spark.read.parquet(f"{out}/report_text").count() == 2
    want = {r.metric: r.value for r in queries.week_over_week(spark, sf_dir).collect()}
    assert {r.metric: r.value for r in rows} == want


def test_quality_job_runs_in_small_tasks(spark, monkeypatch, sf_dir):
    from feedpulse.plans import quality_job
    from feedpulse.sources.logs import read_feed, read_messages

    key, seen, write = "spark.sql.files.maxPartitionBytes", [], quality_job.replace_partitions
    monkeypatch.setattr(quality_job, "replace_partitions", lambda *a: (seen.append(spark.conf.get(key)), write(*a)))
    before = spark.conf.get(key)
    quality_job.run_log_quality(spark, read_feed(spark, sf_dir), read_messages(spark, sf_dir), new_work_dir(spark, "quality"))
    assert seen == ["16m"] and spark.conf.get(key) == before


def test_overviews_are_stored_in_small_tasks(spark, monkeypatch, sf_dir):
    from feedpulse import queries

    key, seen, write = "spark.sql.adaptive.advisoryPartitionSizeInBytes", [], queries.stored
    monkeypatch.setattr(queries, "stored", lambda *a: (seen.append(spark.conf.get(key)), write(*a))[1])
    before = spark.conf.get(key)
    queries.feed_overview(spark, sf_dir)
    queries.messenger_overview(spark, sf_dir)
    assert seen == ["16m", "16m"] and spark.conf.get(key) == before
