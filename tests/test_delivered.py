"""Tables kept by deliveries: merging changes no content, whenever it runs or stops."""

import glob
import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import monitoring
from feedpulse.plans.alert_job import run_anomaly_check, run_stored_anomaly_check
from feedpulse.session import new_work_dir
from feedpulse.sources.logs import read_feed, read_messages
from feedpulse.streaming.alerts import bucket_history, rows_before, with_date

START = datetime(2025, 2, 3, tzinfo=timezone.utc)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _series(spark, first, last):
    """Made-up series of two metrics, one bucket every quarter of an hour."""
    made = [(m, START + timedelta(minutes=15 * i), None if i % 50 == 0 else float(i)) for i in range(first, last) for m in ("views", "ctr")]
    return with_date(spark.createDataFrame(made, "metric string, ts timestamp, value double"))


@pytest.fixture
def history(spark):
    table = bucket_history(spark, f"{new_work_dir(spark, 'history-test')}/series")
    for number in range(15):
        # every delivery repeats the last bucket of the one before
        table.deliver(_series(spark, max(0, 20 * number - 1), 20 * number + 20), number)
    return table


def test_merging_keeps_every_bucket_once(spark, history):
    want = _rows(_series(spark, 0, 300))
    assert _rows(history.read()) == want
    history.compact()
    assert history.merged_up_to() == 13 and _rows(history.read()) == want
    history.deliver(_series(spark, 300, 310), 15)
    assert _rows(history.read()) == _rows(_series(spark, 0, 310))
    history.compact(settled=True)
    history.compact(settled=True)
    assert history.merged_up_to() == 15 and _rows(history.read()) == _rows(_series(spark, 0, 310))
    (newest,) = glob.glob(f"{history.path}_merged/15-*")
    for day in (name for name in os.listdir(newest) if name.startswith("date=")):
        assert len([f for f in os.listdir(f"{newest}/{day}") if f.endswith(".parquet")]) == 1


def test_a_stopped_merge_is_not_read(spark, history):
    want = _rows(history.read())
    _series(spark, 0, 5).write.partitionBy("date").parquet(f"{history.path}_merged/13-stopped")
    os.remove(f"{history.path}_merged/13-stopped/_SUCCESS")
    assert _rows(history.read()) == want
    history.compact()
    assert history.merged_up_to() == 13 and _rows(history.read()) == want


def test_bands_find_their_rows_on_two_days_or_before_an_outage(spark, history):
    history.compact(settled=True)
    for ts in (START + timedelta(days=2, hours=5), START + timedelta(days=9)):
        got = rows_before(history, ts, ts.date(), 9, 2)
        want = _series(spark, 0, 300).where(F.col("ts") < F.lit(ts)).orderBy(F.desc("ts"), "metric").limit(18)
        assert _rows(got) == _rows(want.select("metric", "ts", "value"))
    recent = history.read(F.col("date") >= F.lit(date(2025, 2, 5)))
    assert "PartitionFilters: [isnotnull(date" in recent._jdf.queryExecution().toString()


def test_stored_check_equals_check_of_the_logs(spark, sf_dir):
    now = datetime(2025, 2, 24, 6, 15, tzinfo=timezone.utc)
    feed, messages, out = read_feed(spark, sf_dir), read_messages(spark, sf_dir), new_work_dir(spark, "check-test")
    series = with_date(monitoring.metric_series(feed, messages))
    paths = []
    for log, metrics in (("feed", monitoring.FEED_METRICS), ("message", monitoring.MESSAGE_METRICS)):
        table = bucket_history(spark, f"{out}/{log}")
        table.deliver(series.where(F.col("metric").isin(metrics)), 0)
        table.compact(settled=True)
        paths.append(table.path)
    stored = _rows(run_stored_anomaly_check(spark, paths, f"{out}/a", now))
    assert stored and stored == _rows(run_anomaly_check(spark, feed, messages, f"{out}/b", now))
