"""Store the daily audience states that questions about any period are answered from."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, DateType, StringType, StructField, StructType

from feedpulse.operators.audience import audience_states
from feedpulse.params import as_date
from feedpulse.session import ensure_checkpoint_dir
from feedpulse.sources.tables import create_table_if_missing, replace_days

STATES = StructType([
    StructField("dimension", StringType()), StructField("dimension_value", StringType()),
    StructField("users", BinaryType()), StructField("date", DateType()),
])


def read_audience_states(spark: SparkSession, path: str) -> DataFrame:
    """One state per date, dimension and value."""
    return spark.read.schema(STATES).parquet(path)


def run_audience_states(spark: SparkSession, feed: DataFrame, messages: DataFrame, path: str, first, last, days_per_job: int = 31) -> DataFrame:
    """Compute the states of every date from ``first`` to ``last`` and replace those dates; return the table.

    A corrected day is run alone: it replaces its own states and no others.
    """
    first, last = as_date(first), as_date(last)
    create_table_if_missing(spark, path, STATES, ["date"])
    ensure_checkpoint_dir(spark)
    dates = [first + timedelta(days=k) for k in range((last - first).days + 1)]
    for at in range(0, len(dates), days_per_job):
        days = dates[at : at + days_per_job]
        replace_days(spark, audience_states(feed, messages, days[0], days[-1]).checkpoint(), path, "date", days)
    return read_audience_states(spark, path)
