"""Datasets behind the product dashboards: overviews, new users, retention, campaigns.

Split-by-attribute overviews count events per user-day and attribute set first and copy only
those counts once per dimension, so every split comes from one scan.  Retention joins each user's first-seen
date to their distinct active days; both sides are one row per user-day at most, so a
heavy user costs no more than a light one.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.metrics import LIKE, VIEW, count_action, ratio
from feedpulse.functions.time import utc_date
from feedpulse.operators.common import between_dates
from feedpulse.operators.reporting import user_first_seen
from feedpulse.params import as_date

FEED_SPLITS = ["os", "gender", "age", "source"]
MESSENGER_SPLITS = ["os", "gender", "age"]


def expand_dimensions(rows: DataFrame, dims: list[str]) -> DataFrame:
    """One row per input row and split: ('total', NULL) plus (dim, value-as-text) per
    non-null attribute value."""
    pairs = F.array(
        F.struct(F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("dimension_value")),
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in dims],
    )
    expanded = rows.select("*", F.inline(pairs))
    return expanded.filter((F.col("dimension") == "total") | F.col("dimension_value").isNotNull())


def feed_overview(feed: DataFrame, first, last, dims: list[str] = FEED_SPLITS) -> DataFrame:
    """Feed DAU, views, likes and CTR per date, overall and per value of each split."""
    user_days = between_dates(feed, first, last).groupBy("date", "user_id", *dims).agg(
        count_action(VIEW).alias("views"), count_action(LIKE).alias("likes")
    )
    rows = expand_dimensions(user_days, dims)
    likes, views = F.sum("likes"), F.sum("views")
    return rows.groupBy("date", "dimension", "dimension_value").agg(
        F.count_distinct("user_id").alias("dau"),
        views.alias("views"),
        likes.alias("likes"),
        ratio(likes, views).alias("ctr"),
    )


def messenger_overview(messages: DataFrame, first, last, dims: list[str] = MESSENGER_SPLITS) -> DataFrame:
    """Senders, messages and messages per sender per date, overall and per split value."""
    user_days = between_dates(messages, first, last).groupBy("date", "user_id", *dims).agg(F.count("receiver_id").alias("sent"))
    rows = expand_dimensions(user_days, dims)
    senders, sent = F.count_distinct("user_id"), F.sum("sent")
    return rows.groupBy("date", "dimension", "dimension_value").agg(
        senders.alias("senders"), sent.alias("messages"), ratio(sent, senders).alias("messages_per_sender")
    )


def new_users_daily(feed: DataFrame, first_seen: DataFrame | None = None) -> DataFrame:
    """New (user, source) pairs per first-seen date and source, over all history."""
    first_seen = first_seen if first_seen is not None else user_first_seen(feed)
    return first_seen.groupBy("first_date", "source").agg(F.count(F.lit(1)).alias("new_users"))


def _active_days(feed: DataFrame) -> DataFrame:
    return feed.select("user_id", utc_date("time").alias("date")).distinct()


def retention_matrix(feed: DataFrame, first_seen: DataFrame | None = None) -> DataFrame:
    """Every daily cohort (first_date, source) by days since first visit: users active
    that day (under any source), cohort size (day 0) and retention share."""
    first_seen = first_seen if first_seen is not None else user_first_seen(feed)
    cohorts = first_seen.select("user_id", "source", "first_date")
    return retention_shares(cohorts.join(_active_days(feed), "user_id"))


def retention_shares(cohort_days: DataFrame) -> DataFrame:
    """The retention matrix from each cohort member's (first_date, source) and active ``date``s."""
    later = cohort_days.filter(F.col("date") >= F.col("first_date"))
    counts = later.groupBy(F.col("first_date").alias("cohort_date"), "source", F.datediff("date", "first_date").alias("day_number")).agg(
        F.count(F.lit(1)).alias("users")
    )
    cohort = Window.partitionBy("cohort_date", "source")
    size = F.max(F.when(F.col("day_number") == 0, F.col("users"))).over(cohort)
    return counts.select(
        "cohort_date", "source", F.col("day_number").cast("int"), "users",
        size.alias("cohort_size"), ratio(F.col("users"), size).alias("retention"),
    )


def campaign_analysis(feed: DataFrame, campaign: tuple, cohorts: tuple, first_seen: DataFrame | None = None) -> DataFrame:
    """Users first seen on campaign dates against other new users of the cohort dates.

    Per (kind, source): users, share active on day 1 and day 7, views per user and CTR
    over days 0-6 since first visit (activity under any source).
    """
    c_first, c_last = as_date(campaign[0]), as_date(campaign[1])
    k_first, k_last = as_date(cohorts[0]), as_date(cohorts[1])
    first_seen = first_seen if first_seen is not None else user_first_seen(feed)
    units = first_seen.filter(F.col("first_date").between(F.lit(k_first), F.lit(k_last)))
    units = units.select(
        "user_id", "source", "first_date",
        F.when(F.col("first_date").between(F.lit(c_first), F.lit(c_last)), F.lit("campaign")).otherwise(F.lit("other")).alias("kind"),
    )
    daily = between_dates(feed, k_first, k_last + timedelta(days=7)).groupBy("user_id", "date").agg(
        count_action(VIEW).alias("views"), count_action(LIKE).alias("likes")
    )
    joined = units.join(daily, "user_id").withColumn("day_number", F.datediff("date", "first_date"))
    in_first_week = F.col("day_number").between(0, 6)
    per_unit = joined.groupBy("kind", "source", "user_id").agg(
        F.max((F.col("day_number") == 1).cast("int")).alias("d1"),
        F.max((F.col("day_number") == 7).cast("int")).alias("d7"),
        F.sum(F.when(in_first_week, F.col("views")).otherwise(0)).alias("views"),
        F.sum(F.when(in_first_week, F.col("likes")).otherwise(0)).alias("likes"),
    )
    users = F.count(F.lit(1))
    return per_unit.groupBy("kind", "source").agg(
        users.alias("users"),
        (F.sum("d1") / users).alias("retained_d1"),
        (F.sum("d7") / users).alias("retained_d7"),
        ratio(F.sum("views"), users).alias("views_per_user"),
        ratio(F.sum("likes"), F.sum("views")).alias("ctr"),
    )


