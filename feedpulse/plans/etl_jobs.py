"""The daily summary load and its backfill.

Both jobs write the long-form summary table (Parquet, partitioned by ``event_date``)
by replacing whole days: a rerun, or a run after a failed attempt, leaves the same
content, and days the job does not compute are never touched, repeats included.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.time import utc_date
from feedpulse.operators.common import between_dates, on_dates
from feedpulse.operators.etl import summary_rows
from feedpulse.params import as_date
from feedpulse.session import ensure_checkpoint_dir
from feedpulse.sources.logs import SUMMARY_SCHEMA, read_summary
from feedpulse.sources.tables import create_table_if_missing, replace_days, table_exists

PARTITION = ["event_date"]


def create_summary_table(spark: SparkSession, path: str) -> None:
    """Create the summary table at ``path`` if it is missing."""
    create_table_if_missing(spark, path, SUMMARY_SCHEMA, PARTITION)


def seed_summary_table(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Load existing summary rows (e.g. an unpartitioned export) into a new table at ``path``."""
    if table_exists(spark, path):
        raise FileExistsError(path)
    rows.select(*SUMMARY_SCHEMA.fieldNames()).write.partitionBy(*PARTITION).parquet(path)


def run_daily_etl(
    spark: SparkSession, feed: DataFrame, messages: DataFrame, summary_path: str, run_date, mode: str = "replace"
) -> DataFrame:
    """Summarise the day before ``run_date`` from both logs and load it into the table.

    ``mode='replace'`` (default) replaces the day, so reruns are safe; ``'append'`` adds
    the rows as a plain append, as loaders without partition replacement do (a rerun
    then stores the day twice).  Returns the table's content after the load.
    """
    day = as_date(run_date) - timedelta(days=1)
    create_summary_table(spark, summary_path)
    rows = summary_rows(feed, messages, day)
    if mode == "replace":
        ensure_checkpoint_dir(spark)
        replace_days(spark, rows.checkpoint(), summary_path, *PARTITION, [day])
    elif mode == "append":
        rows.write.mode("append").partitionBy(*PARTITION).parquet(summary_path)
    else:
        raise ValueError("mode must be 'replace' or 'append'")
    return read_summary(spark, summary_path)


def run_summary_backfill(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    summary_path: str,
    first,
    last,
    days_per_job: int = 31,
) -> DataFrame:
    """Rebuild the summary for every date from ``first`` to ``last`` that the logs cover.

    Dates are processed in chunks of ``days_per_job``; each chunk is one Spark job whose
    output replaces exactly the dates it holds, so the order of chunks does not matter
    and a restart after a stop simply reruns chunks without duplicating any date. A date
    whose log rows give no summary is left empty. Dates outside the range, and dates
    without log rows, keep their stored rows.
    """
    first, last = as_date(first), as_date(last)
    create_summary_table(spark, summary_path)
    ensure_checkpoint_dir(spark)
    start = first
    while start <= last:
        end = min(last, start + timedelta(days=days_per_job - 1))
        rows = summary_rows(feed, messages, start, end).checkpoint()
        held = {r.event_date for r in rows.select("event_date").distinct().collect()}
        absent = [day for day in (start + timedelta(days=k) for k in range((end - start).days + 1)) if day not in held]
        # a day can have log rows and yet no summary; only those few days are looked up in the logs
        empty = logged_days(feed, messages, absent) if absent else []
        replace_days(spark, rows, summary_path, *PARTITION, empty)
        start = end + timedelta(days=1)
    return read_summary(spark, summary_path)


def logged_days(feed: DataFrame, messages: DataFrame, days: list) -> list:
    """Those of ``days`` on which either log has a row."""
    dates = on_dates(feed, days).select("date").union(on_dates(messages, days).select("date"))
    return sorted(r.date for r in dates.distinct().collect())


def run_summary_restatement(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    summary_path: str,
    first,
    last,
    users: Iterable[int] = (),
    dates: Iterable = (),
    days_per_job: int = 31,
) -> DataFrame:
    """Correct the stored summary after log rows of ``users`` or ``dates`` were withdrawn.

    A row is withdrawn if its user, or a message's receiver, is one of ``users``, or its UTC date
    one of ``dates``. Every day from ``first`` to ``last`` with a withdrawn row is rebuilt from
    the rows that remain and replaced as a whole; a day without any is left empty. All other
    days stay as stored, so a repeated run, or one after a stop, gives the same table.
    """
    first, last = as_date(first), as_date(last)
    users, dates = list(users), [as_date(d) for d in dates]

    def withdrawn(rows: DataFrame, people: list[str]) -> Column:
        hit = utc_date("time").isin(dates)
        for person in people:
            hit = hit | F.coalesce(F.col(person).isin(users), F.lit(False))
        return hit

    logs = [(feed, withdrawn(feed, ["user_id"])), (messages, withdrawn(messages, ["user_id", "receiver_id"]))]
    touched = [between_dates(rows.filter(hit), first, last).select("date") for rows, hit in logs]
    affected = sorted(r.date for r in touched[0].union(touched[1]).distinct().collect())
    remaining = [rows.filter(~hit) for rows, hit in logs]
    ensure_checkpoint_dir(spark)
    for at in range(0, len(affected), days_per_job):
        days = affected[at : at + days_per_job]
        kept = [on_dates(rows, days).drop("date") for rows in remaining]
        replace_days(spark, summary_rows(*kept, days[0], days[-1]).checkpoint(), summary_path, *PARTITION, days)
    return read_summary(spark, summary_path)
