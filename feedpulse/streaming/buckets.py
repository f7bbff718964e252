"""Fifteen-minute bucket metrics computed incrementally from the logs read as streams.

Rows outside the expected time range (wrong device clocks) are dropped before the
watermark so they cannot move it.  A bucket is emitted once, when the watermark
(greatest event time seen minus the allowed lateness) passes its end; rows older than
the watermark are dropped.  Only the open buckets' aggregates live in the state store.

Sinks write each micro-batch into its own ``batch_id`` partition with dynamic partition
overwrite, so a batch replayed after a failure replaces its own output and the table
never holds a bucket twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.metrics import LIKE, VIEW, count_action, ratio
from feedpulse.functions.time import in_instants
from feedpulse.session import session_conf, state_partitions
from feedpulse.sources.tables import table_exists, write_batch_partition

BUCKET = "15 minutes"


def distinct_users(approx: bool, column: str = "user_id") -> Column:
    """Exact distinct count (a set per open bucket) or a bounded-memory HLL estimate."""
    if approx:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, 14))
    return F.size(F.collect_set(column))


def in_time_range(df: DataFrame, start=None, end=None) -> DataFrame:
    """Drop rows whose time lies outside [start, end) (either bound optional)."""
    if start is not None and end is not None:
        return df.filter(in_instants("time", start, end))
    if start is not None:
        return df.filter(F.col("time") >= F.lit(start))
    if end is not None:
        return df.filter(F.col("time") < F.lit(end))
    return df


def salted_bucket_counts(rows: DataFrame, keys: list, counts: dict, salts: int, approx: bool) -> DataFrame:
    """Per (keys..., 15-minute bucket): distinct users plus summed ``counts``.

    With exact users every row of a bucket would meet in one state key, holding the
    bucket's whole user set in one task.  The first aggregation therefore splits each
    bucket by a hash of the user into ``salts`` disjoint user sets; a chained second
    aggregation adds the per-salt distinct counts (exact, since the sets are disjoint)
    and the other counters.  The HLL variant needs no salting.
    """
    window = F.window("time", BUCKET).alias("w")
    if approx or salts <= 1:
        agg = rows.groupBy(*keys, window).agg(
            distinct_users(approx).cast("bigint").alias("users"), *[c.alias(n) for n, c in counts.items()]
        )
        return agg
    salt = F.pmod(F.xxhash64("user_id"), F.lit(salts)).alias("salt")
    partial = rows.groupBy(*keys, window, salt).agg(
        F.size(F.collect_set("user_id")).cast("bigint").alias("users"), *[c.alias(n) for n, c in counts.items()]
    )
    return partial.groupBy(*keys, "w").agg(
        F.sum("users").alias("users"), *[F.sum(n).alias(n) for n in counts]
    )


def feed_bucket_stream(
    feed: DataFrame, lateness: str = "2 hours", approx: bool = False, start=None, end=None, salts: int = 16
) -> DataFrame:
    """Streaming users_feed, views, likes and ctr per closed 15-minute bucket."""
    rows = in_time_range(feed, start, end).withWatermark("time", lateness)
    agg = salted_bucket_counts(rows, [], {"views": count_action(VIEW), "likes": count_action(LIKE)}, salts, approx)
    return agg.select(
        F.col("w.start").alias("ts"),
        F.col("users").alias("users_feed"),
        F.col("views").cast("bigint").alias("views"),
        F.col("likes").cast("bigint").alias("likes"),
        ratio(F.col("likes"), F.col("views")).alias("ctr"),
    )


def message_bucket_stream(
    messages: DataFrame, lateness: str = "2 hours", approx: bool = False, start=None, end=None, salts: int = 16
) -> DataFrame:
    """Streaming users_messager (distinct senders) and messages per closed bucket."""
    rows = in_time_range(messages, start, end).withWatermark("time", lateness)
    agg = salted_bucket_counts(rows, [], {"messages": F.count("receiver_id")}, salts, approx)
    return agg.select(
        F.col("w.start").alias("ts"),
        F.col("users").alias("users_messager"),
        F.col("messages").cast("bigint").alias("messages"),
    )


def finish(query: StreamingQuery, timeout_s: float | None) -> None:
    """Wait until ``query`` has processed what is available; stop it and raise after ``timeout_s``."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"the stream was stopped after {timeout_s} seconds; its table is incomplete")
    if query.exception() is not None:
        raise query.exception()


def run_to_table(
    stream: DataFrame, table_path: str, checkpoint_path: str, timeout_s: float | None = None, partitions: int | None = None
) -> None:
    """Run ``stream`` in append mode over everything available, into a keyed table.

    ``partitions`` sets the state partitions of a stream starting afresh (default: the
    cluster's cores); a restarted stream keeps those stored in its checkpoint.
    """
    spark = stream.sparkSession
    with session_conf(spark, "spark.sql.shuffle.partitions", state_partitions(spark, partitions)):
        query = (
            stream.writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(lambda df, batch_id: write_batch_partition(df, batch_id, table_path))
            .trigger(availableNow=True)
            .start()
        )
        finish(query, timeout_s)


def read_emitted(spark, table_path: str, columns: list[str]) -> DataFrame:
    """The buckets a bucket stream has emitted so far."""
    if not table_exists(spark, table_path):
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns))
    return spark.read.parquet(table_path).select(*[c for c, _ in columns])


FEED_BUCKET_COLUMNS = [("ts", "timestamp"), ("users_feed", "bigint"), ("views", "bigint"), ("likes", "bigint"), ("ctr", "double")]
MESSAGE_BUCKET_COLUMNS = [("ts", "timestamp"), ("users_messager", "bigint"), ("messages", "bigint")]
