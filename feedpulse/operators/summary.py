"""Checks and trends over the daily summary table itself.

The summary table is appended to by loaders, so it can hold missing days, exact
reloads and conflicting reruns; these operators make that visible and compute trends
that are robust to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.metrics import pct_change, ratio
from feedpulse.sources.logs import COUNTERS

SLICE = ["event_date", "dimension", "dimension_value"]


def summary_audit(summary: DataFrame) -> DataFrame:
    """Per calendar date from the first to the last loaded date: rows, slices, repeats,
    conflicting copies and dimensions; dates with no rows are flagged missing."""
    per_slice = summary.groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(*COUNTERS).alias("versions"),
    )
    per_date = per_slice.groupBy("event_date").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("slices"),
        F.count_if(F.col("copies") > 1).alias("repeated_slices"),
        F.count_if(F.col("versions") > 1).alias("conflicting_slices"),
        F.count_distinct("dimension").alias("dimensions"),
    )
    calendar = summary.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("event_date")
    )
    out = calendar.join(per_date, "event_date", "left")
    return out.select(
        "event_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["rows", "slices", "repeated_slices", "conflicting_slices", "dimensions"]],
        F.col("rows").isNull().alias("missing"),
    )


def summary_dimension_trend(summary: DataFrame, lag_days: int = 7) -> DataFrame:
    """Views, likes and CTR per day and dimension value, with views change vs ``lag_days``
    earlier.  Exact repeated rows count once; differing copies of a slice are summed."""
    per_slice = summary.distinct().groupBy(*SLICE).agg(
        F.sum("views").alias("views"), F.sum("likes").alias("likes")
    )
    earlier = per_slice.select(
        F.date_add("event_date", lag_days).alias("event_date"), "dimension", "dimension_value", F.col("views").alias("earlier_views")
    )
    joined = per_slice.join(earlier, SLICE, "left")
    return joined.select(
        *SLICE,
        F.col("views").cast("bigint").alias("views"),
        F.col("likes").cast("bigint").alias("likes"),
        ratio(F.col("likes"), F.col("views")).alias("ctr"),
        pct_change(F.col("views"), F.col("earlier_views"), places=None).alias("views_wow_pct"),
    )


def summary_dimension_totals(summary: DataFrame) -> DataFrame:
    """Rows and the six counters summed per day and dimension, every stored row counted."""
    return summary.groupBy("event_date", "dimension").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(c).cast("bigint").alias(c) for c in COUNTERS]
    )
