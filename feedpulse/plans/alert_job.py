"""The fifteen-minute anomaly check: bucket both logs, judge the latest buckets, store alerts.

Alerts are stored once per (metric, ts) in ``<out_dir>/alerts``: a rerun for the same
``now``, or a later ``now`` whose latest bucket is unchanged, adds nothing.  Each newly
stored alert also gets its notification text (``alert_messages``) and the value and
band series behind its chart (``alert_charts``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.time import in_instants, utc_date
from feedpulse.operators import monitoring
from feedpulse.session import ensure_checkpoint_dir
from feedpulse.sources.tables import append_new_keys
from feedpulse.streaming.alerts import bucket_history

ALERT_COLUMNS = ["metric", "ts", "value", "upper", "lower", "prev_change_pct", "day_change_pct"]


def run_anomaly_check(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    out_dir: str,
    now,
    a: float = 3.0,
    n: int = 6,
    dashboard_url: str = "",
) -> DataFrame:
    """Judge the latest closed bucket of each metric at ``now``; return the alerting rows."""
    return check_series(spark, monitoring.metric_series(feed, messages, now), out_dir, a, n, dashboard_url)


def run_stored_anomaly_check(
    spark: SparkSession, series_paths: list[str], out_dir: str, now, a: float = 3.0, n: int = 6, dashboard_url: str = ""
) -> DataFrame:
    """:func:`run_anomaly_check` over the closed buckets that the alert stream stores.

    ``series_paths`` are its series, one per log. Only the partitions of today and yesterday
    are read, and neither log.
    """
    start, end = monitoring.monitoring_window(now)
    in_window = (F.col("date") >= F.lit(start.date())) & in_instants("ts", start, end)
    stored = [bucket_history(spark, path).read(in_window) for path in series_paths]
    return check_series(spark, reduce(DataFrame.union, stored).select("metric", "ts", "value"), out_dir, a, n, dashboard_url)


def check_series(spark: SparkSession, series: DataFrame, out_dir: str, a: float = 3.0, n: int = 6, dashboard_url: str = "") -> DataFrame:
    """Judge the last bucket of each metric in ``series``, store new alerts and return the alerting rows."""
    ensure_checkpoint_dir(spark)
    # The series is one row per metric and bucket (at most a few hundred): cut its
    # lineage so its source is read once for bands, context and charts.
    series = series.checkpoint(eager=True)
    bands = monitoring.anomaly_bands(series, a, n)
    latest = monitoring.latest_anomalies(bands)
    context = monitoring.alert_context(series, latest)
    alerts = (
        latest.filter(F.col("is_alert") == 1)
        .join(context.select("metric", "ts", "prev_change_pct", "day_change_pct"), ["metric", "ts"])
        .select(*ALERT_COLUMNS)
        .checkpoint(eager=True)
    )
    # Each table is checked for its own missing keys, so a rerun after a failure completes all three.
    texts = monitoring.alert_messages(context, dashboard_url).join(alerts.select("metric", "ts"), ["metric", "ts"], "left_semi")
    charts = monitoring.alert_chart_series(bands, latest).join(
        F.broadcast(alerts.select("metric", F.col("ts").alias("alert_ts"))), "metric"  # one row per metric at most
    )
    for rows, table, at, keys in (
        (alerts, "alerts", "ts", ["metric", "ts"]),
        (texts, "alert_messages", "ts", ["metric", "ts"]),
        (charts, "alert_charts", "alert_ts", ["metric", "alert_ts", "ts"]),
    ):
        append_new_keys(spark, rows.withColumn("alert_date", utc_date(at)), f"{out_dir}/{table}", keys, ["alert_date"])
    return alerts
