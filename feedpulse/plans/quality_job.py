"""Writes the per-day log quality table (partitioned by date, dates replaced on rerun)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators.quality import log_quality_report
from feedpulse.session import small_tasks
from feedpulse.sources.tables import replace_partitions


def run_log_quality(spark: SparkSession, feed: DataFrame, messages: DataFrame, out_path: str, first=None, last=None) -> DataFrame:
    """Compute the quality counts of both logs (optionally for ``first``..``last`` only)
    and replace the dates they cover."""
    with small_tasks(spark):
        replace_partitions(log_quality_report(feed, messages, first, last), out_path, ["date"])
    return spark.read.parquet(out_path).select("log", "date", "rows", "repeated_rows", "null_rows", "unexpected_rows")
