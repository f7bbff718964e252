"""Each user's active feed days as one row, and what follows from it without the log.

Log rows are first folded into bit masks of 64 days, which tasks combine before the shuffle:
an account with millions of rows sends a few numbers, and a usual user one instead of a row per
active day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.time import MICROS_PER_DAY
from feedpulse.operators.dashboards import retention_shares

PAIR = ["user_id", "source"]
BLOCK = 64


def merged_days(rows: DataFrame) -> DataFrame:
    """One row per (user_id, source) with all distinct ``days`` of its rows, ascending."""
    return rows.groupBy(*PAIR).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("days")))).alias("days"))


def active_days(feed: DataFrame) -> DataFrame:
    """The distinct UTC dates with a feed row per (user_id, source), ascending; a null source counts as a value."""
    day = F.floor(F.unix_micros("time") / MICROS_PER_DAY)
    dated = feed.select(*PAIR, F.floor(day / BLOCK).alias("block"), F.pmod(day, F.lit(BLOCK)).cast("int").alias("bit"))
    masks = dated.groupBy(*PAIR, "block").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))).alias("mask"))
    bits = F.filter(F.sequence(F.lit(0), F.lit(BLOCK - 1)), lambda bit: F.call_function("getbit", F.col("mask"), bit) == 1)
    days = F.transform(bits, lambda bit: F.date_from_unix_date((F.col("block") * BLOCK + bit).cast("int")))
    return merged_days(masks.select(*PAIR, days.alias("days")))


def calendar_figures(calendar: DataFrame) -> DataFrame:
    """First and last day, number of days, longest run of consecutive days and longest gap between two days."""
    number = lambda value: F.lit(value).cast("int")

    def step(seen, day):
        gap = F.datediff(day, seen["last"])
        streak = F.when(gap == 1, seen["streak"] + 1).otherwise(number(1))
        return F.struct(
            day.alias("last"),
            streak.alias("streak"),
            F.greatest(seen["longest_streak"], streak).alias("longest_streak"),
            F.greatest(seen["longest_pause"], gap - 1).alias("longest_pause"),  # greatest() skips the first day's null
        )

    start = F.struct(F.lit(None).cast("date").alias("last"), *[number(0).alias(name) for name in ("streak", "longest_streak", "longest_pause")])
    found = calendar.withColumn("found", F.aggregate("days", start, step))
    return found.select(
        *PAIR,
        F.element_at("days", 1).alias("first_date"),
        F.element_at("days", -1).alias("last_date"),
        F.size("days").alias("active_days"),
        "found.longest_streak",
        "found.longest_pause",
        "days",
    )


def retention_from_calendar(calendar: DataFrame) -> DataFrame:
    """``retention_matrix`` from calendar rows alone: one row per pair is shuffled, not one per active day.

    A user counts as active on a day under any source, so a user's pairs are brought together first.
    """
    users = calendar.groupBy("user_id").agg(
        F.collect_list(F.struct("source", F.element_at("days", 1).alias("first_date"))).alias("cohorts"),
        F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
    )
    return retention_shares(users.select(F.inline("cohorts"), "days").select("source", "first_date", F.explode("days").alias("date")))
