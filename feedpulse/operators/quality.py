"""Data-quality counts for the raw logs: repeats, missing attributes, unknown values.

Rows are grouped by all their columns once (nulls equal), which yields the repeated
deliveries and carries the row-level null and vocabulary flags, so each log is read and
shuffled once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.time import utc_date
from feedpulse.operators.common import between_dates

# Values the apps are expected to write, compared exactly (case and blanks count).
ACTIONS = ["view", "like"]
OPERATING_SYSTEMS = ["Android", "iOS"]
SOURCES = ["ads", "organic"]
GENDERS = [0, 1]
EXP_GROUPS = [0, 1, 2, 3, 4]


def _outside(col: str, allowed: list) -> Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(allowed)


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def _quality(rows: DataFrame, log: str, nullable: list[str], unexpected: Column) -> DataFrame:
    keyed = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    flagged = keyed.select(
        utc_date("time").alias("date"),
        "copies",
        _any([F.col(c).isNull() for c in nullable]).alias("has_null"),
        F.coalesce(unexpected, F.lit(False)).alias("is_unexpected"),
    )
    return flagged.groupBy("date").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.sum(F.when(F.col("has_null"), F.col("copies")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.col("is_unexpected"), F.col("copies")).otherwise(0)).alias("unexpected_rows"),
    ).select(F.lit(log).alias("log"), "date", *[F.col(c).cast("bigint").alias(c) for c in ["rows", "repeated_rows", "null_rows", "unexpected_rows"]])


def log_quality_report(feed: DataFrame, messages: DataFrame, first=None, last=None) -> DataFrame:
    """Per log and UTC date: rows, repeated rows, rows with a null attribute and rows
    with a value outside its vocabulary.

    Finding exact repeats groups whole rows, so a scheduled run should pass the dates
    it reports (``first``..``last``); the range reaches the scan as a pushed filter.
    Without a range every date is reported.
    """
    if first is not None:
        feed = between_dates(feed, first, last or first).drop("date")
        messages = between_dates(messages, first, last or first).drop("date")
    feed_q = _quality(
        feed,
        "feed",
        [c for c in feed.columns if c not in ("user_id", "time")],
        _any([
            _outside("action", ACTIONS), _outside("os", OPERATING_SYSTEMS), _outside("source", SOURCES),
            _outside("gender", GENDERS), _outside("exp_group", EXP_GROUPS),
        ]),
    )
    msg_q = _quality(
        messages,
        "message",
        [c for c in messages.columns if c not in ("user_id", "time")],
        _any([_outside("os", OPERATING_SYSTEMS), _outside("gender", GENDERS)]),
    )
    return feed_q.unionByName(msg_q)


def attribute_conflicts(feed: DataFrame) -> DataFrame:
    """Per UTC date: feed users, users whose rows carry more than one (age, gender, os)
    set (nulls compared as values), their share, and the rows of those users.

    Such users appear under several values of a dimension in the daily summary, so this
    shows how much of a day's slices double-count users.
    """
    per_user_set = feed.groupBy(utc_date("time").alias("date"), "user_id", "age", "gender", "os").agg(
        F.count(F.lit(1)).alias("set_rows")
    )
    per_user = per_user_set.groupBy("date", "user_id").agg(
        F.count(F.lit(1)).alias("sets"), F.sum("set_rows").alias("user_rows")
    )
    conflicted = F.col("sets") > 1
    return per_user.groupBy("date").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(conflicted).alias("conflicted_users"),
        (F.count_if(conflicted) / F.count(F.lit(1))).alias("conflicted_share"),
        F.coalesce(F.sum(F.when(conflicted, F.col("user_rows"))), F.lit(0)).cast("bigint").alias("conflicted_rows"),
    )
