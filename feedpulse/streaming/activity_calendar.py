"""The calendar of every user's active feed days, kept from newly arrived rows.

A run reads only the files that arrived since the last one and adds their days to the stored
rows. Late and repeated rows need no care, since a day is in the calendar or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators.calendar import active_days, calendar_figures, merged_days
from feedpulse.sources.delivered import DeliveredTable
from feedpulse.streaming.arrivals import take_in


def calendar_table(spark: SparkSession, path: str) -> DeliveredTable:
    return DeliveredTable(spark, f"{path}/calendar", "user_id bigint, source string, days array<date>", merged_days)


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """One row per (user_id, source) with its active days and their figures."""
    return calendar_figures(calendar_table(spark, path).read())


def run_activity_calendar(spark: SparkSession, feed: DataFrame, path: str, timeout_s: float | None = None) -> DataFrame:
    """Take all newly arrived rows of the stream ``feed`` into the calendar at ``path``; return the calendar."""
    take_in(feed.select("user_id", "source", "time"), calendar_table(spark, path), active_days, f"{path}/position", timeout_s)
    return read_calendar(spark, path)
