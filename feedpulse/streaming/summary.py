"""Keep the daily summary table current from newly arrived log rows.

Each micro-batch is reduced to partial aggregates before it is staged: feed likes and
views per user-day and attribute set, and message counts per (sender-day, attribute set,
receiver) pair.  Those are what every summary counter is rebuilt from, and they are far
smaller than the raw rows (a heavy account is one row per day and batch).  Staging is
partitioned by event date and batch id, so a replayed batch overwrites itself; each date
the batch touches is then recomputed from all staged partials of that date and replaced
in the summary table.  The result is the same however rows are grouped into batches,
and after restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark import StorageLevel

from feedpulse.functions.metrics import LIKE, VIEW, count_action
from feedpulse.functions.time import utc_date
from feedpulse.operators.etl import USER_KEY, daily_summary, message_user_day_from_pairs, user_day_activity_from
from feedpulse.plans.etl_jobs import PARTITION, create_summary_table
from feedpulse.session import ensure_checkpoint_dir
from feedpulse.sources.logs import as_summary_types, read_summary
from feedpulse.sources.tables import replace_days, table_exists, write_batch_partition
from feedpulse.streaming.buckets import finish, in_time_range

FEED_PARTIAL = "event_date date, user_id bigint, age int, gender int, os string, likes bigint, views bigint"
PAIR_PARTIAL = "event_date date, user_id bigint, age int, gender int, os string, receiver_id bigint, messages bigint"


def unified_rows(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Both logs as one stream with the union of their columns and a ``log`` tag."""
    f = feed.select(
        F.lit("feed").alias("log"), "user_id", F.lit(None).cast("bigint").alias("receiver_id"), "time", "action",
        "exp_group", "source", "age", "gender", "os",
    )
    m = messages.select(
        F.lit("message").alias("log"), "user_id", "receiver_id", "time", F.lit(None).cast("string").alias("action"),
        F.lit(None).cast("int").alias("exp_group"), F.lit(None).cast("string").alias("source"), "age", "gender", "os",
    )
    return f.unionByName(m)


def _staged(spark: SparkSession, path: str, schema: str, dates: list) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).filter(F.col("event_date").isin(dates))


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, staging: str, summary_path: str) -> None:
    """Stage a batch's partial aggregates, then recompute and replace every date it touches."""
    rows = batch.withColumn("event_date", utc_date("time")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        feed_part = rows.filter(F.col("log") == "feed").groupBy(*USER_KEY).agg(
            count_action(LIKE).alias("likes"), count_action(VIEW).alias("views")
        )
        pairs = rows.filter(F.col("log") == "message").groupBy(*USER_KEY, "receiver_id").agg(
            F.count(F.lit(1)).alias("messages")
        )
        write_batch_partition(feed_part, batch_id, f"{staging}/feed", ["event_date"])
        write_batch_partition(pairs, batch_id, f"{staging}/messages", ["event_date"])
        # The touched dates are one value per calendar day in the batch: a small list.
        touched = [r.event_date for r in rows.select("event_date").distinct().collect()]
    finally:
        rows.unpersist()
    if not touched:
        return
    feed_days = _staged(spark, f"{staging}/feed", FEED_PARTIAL, touched).select(*USER_KEY, "likes", "views")
    pair_counts = _staged(spark, f"{staging}/messages", PAIR_PARTIAL, touched).select(*USER_KEY, "receiver_id", "messages")
    activity = user_day_activity_from(feed_days, message_user_day_from_pairs(pair_counts))
    ensure_checkpoint_dir(spark)
    rows = as_summary_types(daily_summary(activity)).checkpoint()
    replace_days(spark, rows, summary_path, *PARTITION, touched)


def run_stream_daily_summary(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    summary_path: str,
    work_dir: str,
    start=None,
    end=None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Process all arrived rows into the summary table, then stop; return the table."""
    create_summary_table(spark, summary_path)
    staging = f"{work_dir}/arrived"
    stream = in_time_range(unified_rows(feed, messages), start, end)
    query = (
        stream.writeStream.option("checkpointLocation", f"{work_dir}/_checkpoint")
        .foreachBatch(lambda df, batch_id: refresh_batch(spark, df, batch_id, staging, summary_path))
        .trigger(availableNow=True)
        .start()
    )
    finish(query, timeout_s)
    return read_summary(spark, summary_path)
