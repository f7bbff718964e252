"""Streaming anomaly alerts: judge every bucket as it closes, record each alert once.

Each log has a stream and a watermark of its own.  Each micro-batch's closed buckets are
delivered to a long series table; then only the new buckets are judged, with the causal
band, which uses the few rows before them.  Buckets close in time order, so a verdict
never changes once written, and a replayed batch rewrites exactly its own series and alert
rows.  Every so often the deliveries are merged by date, so that a check reads two days of
the series however long the stream has run.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.metrics import LIKE, VIEW, ratio
from feedpulse.functions.time import utc_date
from feedpulse.operators.monitoring import FEED_METRICS, MESSAGE_METRICS, anomaly_verdicts
from feedpulse.session import ensure_checkpoint_dir, session_conf, state_partitions
from feedpulse.sources.delivered import DeliveredTable
from feedpulse.sources.tables import table_exists, write_batch_partition
from feedpulse.streaming.buckets import finish, in_time_range, salted_bucket_counts

ALERT_COLUMNS = ["metric", "ts", "value", "upper", "lower"]
#: Deliveries of a running stream between two merges of its series.
MERGE_EVERY = 96


def _first_delivered(rows: DataFrame) -> DataFrame:
    """One value per (metric, ts), from its first delivery."""
    return rows.groupBy("date", "metric", "ts").agg(F.min_by("value", "batch_id").alias("value"))


def bucket_history(spark: SparkSession, path: str) -> DeliveredTable:
    """The stored series (date, metric, ts, value) of closed buckets, merged by UTC date."""
    return DeliveredTable(spark, path, "date date, metric string, ts timestamp, value double", _first_delivered, ("date",))


def with_date(series: DataFrame) -> DataFrame:
    return series.select(utc_date("ts").alias("date"), "metric", "ts", "value")


def rows_before(history: DeliveredTable, ts, day: date, rows: int, metrics: int) -> DataFrame:
    """The last ``rows`` stored buckets of each of ``metrics`` metrics before ``ts``, which lies on ``day``.

    They are looked for on that day and the day before; only if too few are found there, as
    after an outage, is the whole series read.
    """
    latest = Window.partitionBy("metric").orderBy(F.desc("ts"))

    def last(only: Column | None) -> DataFrame:
        ranked = history.read(only).where(F.col("ts") < F.lit(ts)).withColumn("back", F.row_number().over(latest))
        return ranked.where(F.col("back") <= rows)

    recent = last(F.col("date") >= F.lit(day - timedelta(days=1))).checkpoint()
    found = recent if recent.where(F.col("back") == rows).count() == metrics else last(None)
    return found.select("metric", "ts", "value")


def bucket_metric_stream(rows: DataFrame, log: str, lateness: str = "2 hours", start=None, end=None, salts: int = 16) -> DataFrame:
    """Closed buckets of one log (feed or message) as rows (log, ts, users, views, likes, messages)."""
    feed = log == "feed"
    counts = {
        "views": F.count_if(F.col("action") == VIEW) if feed else F.count(F.lit(None)),
        "likes": F.count_if(F.col("action") == LIKE) if feed else F.count(F.lit(None)),
        "messages": F.count(F.lit(None)) if feed else F.count("receiver_id"),
    }
    agg = salted_bucket_counts(in_time_range(rows, start, end).withWatermark("time", lateness), [], counts, salts, approx=False)
    return agg.select(F.lit(log).alias("log"), F.col("w.start").alias("ts"), "users", "views", "likes", "messages")


def to_series(buckets: DataFrame, log: str) -> DataFrame:
    """Closed buckets of one log in the long (metric, ts, value) form of its metrics."""
    users, metrics = ("users_feed", FEED_METRICS) if log == "feed" else ("users_messager", MESSAGE_METRICS)
    named = buckets.withColumnRenamed("users", users).withColumn("ctr", ratio(F.col("likes"), F.col("views")))
    return named.select("ts", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot("ts", metrics, "metric", "value")


def judge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, log: str, out_dir: str, a: float, n: int) -> None:
    """Store a micro-batch's closed buckets, then judge only them, with the rows their bands need."""
    history = bucket_history(spark, f"{out_dir}/series")
    history.deliver(with_date(to_series(batch, log)), batch_id)
    new = history.delivery(batch_id)
    first, day, metrics = new.agg(F.min("ts"), F.min("date"), F.count_distinct("metric")).first()
    if first is None:
        return
    before = rows_before(history, first, day, n + n // 2, metrics)
    verdicts = anomaly_verdicts(before.union(new.select("metric", "ts", "value")), a, n)
    alerts = verdicts.filter((F.col("ts") >= F.lit(first)) & (F.col("is_alert") == 1))
    write_batch_partition(alerts.select(*ALERT_COLUMNS), batch_id, f"{out_dir}/alerts")
    if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
        history.compact(settled=True)


def run_stream_alerts(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    out_dir: str,
    lateness: str = "2 hours",
    start=None,
    end=None,
    a: float = 3.0,
    n: int = 6,
    timeout_s: float | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run the alert stream over everything available; return all alerts recorded."""
    ensure_checkpoint_dir(spark)
    # Each log has a stream and a watermark of its own, so one running ahead costs the other
    # no rows; verdicts are per metric and need only their own log.
    with session_conf(spark, "spark.sql.shuffle.partitions", state_partitions(spark, partitions)):
        for log, rows in (("feed", feed), ("message", messages)):
            folder = f"{out_dir}/{log}"
            query = (
                bucket_metric_stream(rows, log, lateness, start, end)
                .writeStream.outputMode("append")
                .option("checkpointLocation", f"{folder}/_checkpoint")
                .foreachBatch(lambda df, batch_id, log=log, folder=folder: judge_batch(spark, df, batch_id, log, folder, a, n))
                .trigger(availableNow=True)
                .start()
            )
            finish(query, timeout_s)
    return read_alerts(spark, out_dir)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts recorded so far, of both logs."""
    found = spark.createDataFrame([], "metric string, ts timestamp, value double, upper double, lower double")
    for path in (f"{out_dir}/feed/alerts", f"{out_dir}/message/alerts"):
        if table_exists(spark, path):
            found = found.union(spark.read.parquet(path).select(*ALERT_COLUMNS))
    return found
