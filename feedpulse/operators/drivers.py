"""Which user segments drive a day's change in views, likes and CTR against a week earlier."""

from __future__ import annotations

from datetime import timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.metrics import LIKE, VIEW, ratio
from feedpulse.operators.common import on_dates
from feedpulse.params import as_date

DIMENSIONS = ["os", "gender", "age", "source", "exp_group"]
SEGMENT = ["dimension_1", "value_1", "dimension_2", "value_2"]


def change_drivers(feed: DataFrame, run_date, dimensions: list[str] = DIMENSIONS) -> DataFrame:
    """Value on R-1 and R-8 and contribution to the overall change, per metric and segment.

    Segments are the values of each dimension and of each pair of dimensions, null being a
    value. Contributions of one dimension or pair add up to the overall change. For CTR a
    segment's likes are compared with what its views would have brought at last week's overall
    CTR, so a segment contributes by its own CTR and by its share of views. Rows are
    counted per full attribute set first; only these counts are copied to the segments.
    """
    run = as_date(run_date)
    days = {"now": run - timedelta(days=1), "ago": run - timedelta(days=8)}
    counts = {
        f"{name}_{when}": F.count_if((F.col("action") == action) & (F.col("date") == F.lit(day)))
        for name, action in (("views", VIEW), ("likes", LIKE)) for when, day in days.items()
    }
    sets = on_dates(feed, days.values()).groupBy(*dimensions).agg(*[count.alias(name) for name, count in counts.items()])

    def segment(*parts: str) -> Column:
        cells = [cell for name in parts for cell in (F.lit(name), F.col(name).cast("string"))]
        cells += [F.lit(None).cast("string")] * (4 - len(cells))
        return F.struct(*[cell.alias(name) for name, cell in zip(SEGMENT, cells)])

    segments = F.array(*[segment(d) for d in dimensions], *[segment(*pair) for pair in combinations(dimensions, 2)])
    sums = [F.sum(name).alias(name) for name in counts]
    by_segment = sets.select(F.inline(segments), *counts).groupBy(*SEGMENT).agg(*sums)
    overall = sets.agg(F.struct(*[F.sum(name).alias(name) for name in counts]).alias("overall")).scalar()
    rows = by_segment.withColumn("overall", overall)

    usual = ratio(F.col("overall.likes_ago"), F.col("overall.views_ago"))
    above_usual = lambda when: ratio(F.col(f"likes_{when}") - usual * F.col(f"views_{when}"), F.col(f"overall.views_{when}"))

    def metric(name: str, value: Column, week_ago: Column, contribution: Column) -> Column:
        cells = {"value": value, "week_ago": week_ago, "contribution": contribution}
        return F.struct(F.lit(name).alias("metric"), *[cell.cast("double").alias(key) for key, cell in cells.items()])

    metrics = [metric(n, F.col(f"{n}_now"), F.col(f"{n}_ago"), F.col(f"{n}_now") - F.col(f"{n}_ago")) for n in ("views", "likes")]
    ctr = [ratio(F.col(f"likes_{when}"), F.col(f"views_{when}")) for when in days]
    metrics.append(metric("ctr", *ctr, above_usual("now") - above_usual("ago")))
    return rows.select(*SEGMENT, F.inline(F.array(*metrics))).select("metric", *SEGMENT, "value", "week_ago", "contribution")
