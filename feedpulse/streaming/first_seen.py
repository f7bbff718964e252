"""The first-seen table kept current from the feed log read as a stream.

Each micro-batch delivers the earliest time of its own (user, source) pairs, which is far
smaller than its rows. Merging takes minima, so neither the grouping into batches nor repeated
or late rows matter, and a row with an earlier time moves a user's first day back whenever
it arrives. All history is read once, by the run that starts the table; later runs read only
the files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.time import utc_date
from feedpulse.operators.reporting import user_first_seen
from feedpulse.sources.delivered import DeliveredTable
from feedpulse.streaming.arrivals import take_in


def _earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "source").agg(F.min("first_time").alias("first_time"))


def first_seen_table(spark: SparkSession, path: str) -> DeliveredTable:
    return DeliveredTable(spark, f"{path}/pairs", "user_id bigint, source string, first_time timestamp", _earliest)


def read_streamed_first_seen(spark: SparkSession, path: str) -> DataFrame:
    """First feed day and time per (user_id, source) over everything that has arrived."""
    return first_seen_table(spark, path).read().select("user_id", "source", utc_date("first_time").alias("first_date"), "first_time")


def run_stream_first_seen(spark: SparkSession, feed: DataFrame, path: str, timeout_s: float | None = None, partitions: int | None = None) -> DataFrame:
    """Take in all newly arrived rows of the stream ``feed``, then stop; return the table.

    The stream's position is kept beside the table under ``path``, so a missing table is
    built from all history and a run after a stop goes on where the last one ended.
    """
    earliest = lambda rows: user_first_seen(rows).drop("first_date")
    take_in(feed.select("user_id", "source", "time"), first_seen_table(spark, path), earliest, f"{path}/position", timeout_s, partitions)
    return read_streamed_first_seen(spark, path)
