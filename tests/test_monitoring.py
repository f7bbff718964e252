"""The band detector on a hand series and the alert context rules."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import monitoring

# A made-up bucket series whose last value jumps; bands computed by hand.
VALUES = [10, 12, 11, 13, 12, 11, 12, 13, 11, 30]
UPPER = [None] * 4 + [14.646427, 14.369039, 14.473786] + [14.526160] * 3
LOWER = [None] * 4 + [8.353573, 8.964294, 9.081769] + [9.140506] * 3
T0 = datetime(2025, 3, 1, 10, 0)


@pytest.fixture(scope="module")
def series(spark):
    rows = [("views", T0 + timedelta(minutes=15 * i), float(v)) for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, "metric string, ts timestamp, value double")


def test_centred_bands(series):
    got = monitoring.anomaly_bands(series).orderBy("ts").collect()
    for row, up, lo in zip(got, UPPER, LOWER):
        assert (row.upper is None) == (up is None)
        if up is not None:
            assert row.upper == pytest.approx(up, abs=1e-6) and row.lower == pytest.approx(lo, abs=1e-6)


def test_last_row_alerts(series):
    latest = monitoring.latest_anomalies(monitoring.anomaly_bands(series)).collect()
    assert len(latest) == 1 and latest[0].is_alert == 1 and latest[0].value == 30.0


def test_causal_verdicts_match_replay(series):
    # Judging each prefix as if it were the latest bucket gives the causal verdicts.
    causal = {r.ts: r.is_alert for r in monitoring.anomaly_verdicts(series).collect()}
    for i in range(1, len(VALUES) + 1):
        prefix = series.filter(F.col("ts") <= T0 + timedelta(minutes=15 * (i - 1)))
        last = monitoring.latest_anomalies(monitoring.anomaly_bands(prefix)).collect()[0]
        assert causal[last.ts] == last.is_alert


def test_flat_history_then_change(spark):
    rows = [("m", T0 + timedelta(minutes=15 * i), 5.0) for i in range(8)] + [("m", T0 + timedelta(minutes=120), 6.0)]
    df = spark.createDataFrame(rows, "metric string, ts timestamp, value double")
    assert monitoring.latest_anomalies(monitoring.anomaly_bands(df)).collect()[0].is_alert == 1
    short = df.filter(F.col("ts") < T0 + timedelta(minutes=90))
    assert monitoring.latest_anomalies(monitoring.anomaly_bands(short)).collect()[0].is_alert == 0


def test_alert_context_missing_day_ago(series):
    latest = monitoring.latest_anomalies(monitoring.anomaly_bands(series))
    ctx = monitoring.alert_context(series, latest).collect()[0]
    assert ctx.prev_change_pct == pytest.approx(round((30 - 11) / 11 * 100, 2))
    assert ctx.day_change_pct is None and ctx.hm == "12:15"


def test_bucket_edges_are_half_open(spark):
    from feedpulse.sources.logs import FEED_SCHEMA
    from datetime import timezone

    t = [datetime(2025, 3, 1, 23, 59, 59, 999999, tzinfo=timezone.utc), datetime(2025, 3, 2, 0, 0, tzinfo=timezone.utc),
         datetime(2025, 3, 2, 0, 15, tzinfo=timezone.utc)]
    rows = [(1, x, "view", 1, "ads", 20, 0, "iOS") for x in t]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    out = monitoring.feed_buckets(feed, datetime(2025, 3, 2, 0, 20, tzinfo=timezone.utc)).orderBy("ts").collect()
    assert [(r.hm, r.views) for r in out] == [("23:45", 1), ("00:00", 1)]


def test_filled_series_shows_an_outage(spark):
    from datetime import timezone

    from feedpulse.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA

    # Made-up traffic: steady views every bucket of 2025-03-01, then nothing on 03-02 after 09:00.
    start = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = [(u, start + timedelta(minutes=15 * b + u % 15), "view", 1, "ads", 20, 0, "iOS")
            for b in range(96 + 36) for u in range(5)]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    msgs = spark.createDataFrame([], MESSAGE_SCHEMA).withColumnRenamed("reciever_id", "receiver_id")
    now = datetime(2025, 3, 2, 12, 5, tzinfo=timezone.utc)
    gaps = monitoring.metric_series(feed, msgs, now)
    filled = monitoring.metric_series(feed, msgs, now, fill_gaps=True)
    assert gaps.filter("metric = 'views'").count() == 132 and filled.filter("metric = 'views'").count() == 144
    verdicts = monitoring.anomaly_verdicts(filled).filter("metric = 'views' AND is_alert = 1").collect()
    assert any(r.value == 0.0 for r in verdicts)
