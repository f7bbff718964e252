"""Running SQL over the logs: temp views with the declared schemas, named parameters.

Analysts who prefer SQL get the same tables the operators read, with parameters bound
by Spark (``:name`` markers) rather than pasted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.sources.logs import (
    FEED_TABLE,
    MESSAGE_TABLE,
    SUMMARY_TABLE,
    read_feed,
    read_messages,
    read_summary_table,
)


def register_tables(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register ``feed_actions``, ``message_actions`` and ``activity_summary`` as temp views."""
    read_feed(spark, tables_dir).createOrReplaceTempView(FEED_TABLE)
    read_messages(spark, tables_dir).createOrReplaceTempView(MESSAGE_TABLE)
    read_summary_table(spark, tables_dir).createOrReplaceTempView(SUMMARY_TABLE)
    return [FEED_TABLE, MESSAGE_TABLE, SUMMARY_TABLE]


def run_sql(spark: SparkSession, query: str, **args) -> DataFrame:
    """Run ``query`` with named parameter markers bound from ``args``."""
    return spark.sql(query, args=args or None)
