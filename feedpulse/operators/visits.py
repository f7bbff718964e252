"""Visits: a user's feed and messenger actions without a long pause between them.

Rows are first folded into slots as long as the greatest pause. Rows of one slot always belong
to one visit, so an account that acts all day sends 48 rows a day to the window, not all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.metrics import LIKE, VIEW, count_action, ratio
from feedpulse.functions.time import MICROS_PER_MINUTE, utc_date
from feedpulse.operators.common import between_dates


def user_visits(feed: DataFrame, messages: DataFrame, first, last, pause_minutes: int = 30) -> DataFrame:
    """One row per visit: user, start, end, feed rows, views, likes and messages, and the ``date`` of its start.

    An action more than ``pause_minutes`` after the user's previous one starts a new visit. Only
    rows dated ``first`` to ``last`` are read. The counters count log rows, repeated deliveries too.
    """
    pause = pause_minutes * MICROS_PER_MINUTE
    acted = between_dates(feed, first, last).select("user_id", "time", "action", F.lit(1).alias("in_feed"))
    sent = between_dates(messages, first, last).select("user_id", "time", F.lit(1).alias("in_messenger"))
    rows = acted.unionByName(sent, allowMissingColumns=True).withColumn("at", F.unix_micros("time"))
    slots = rows.groupBy("user_id", F.floor(F.col("at") / pause).alias("slot")).agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.count("in_feed").alias("feed_rows"),
        count_action(VIEW).alias("views"), count_action(LIKE).alias("likes"), F.count("in_messenger").alias("messages"),
    )
    order = Window.partitionBy("user_id").orderBy("slot")
    begins = F.coalesce(F.col("start") - F.lag("end").over(order) > pause, F.lit(True))
    numbered = slots.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(order))
    visits = numbered.groupBy("user_id", "visit").agg(
        F.timestamp_micros(F.min("start")).alias("start"), F.timestamp_micros(F.max("end")).alias("end"),
        *[F.sum(c).alias(c) for c in ("feed_rows", "views", "likes", "messages")],
    )
    return visits.drop("visit").withColumn("date", utc_date("start"))


def daily_visits(visits: DataFrame) -> DataFrame:
    """Per date on which visits start: users, visits, mean minutes, and the share of visits to both feed and messenger."""
    minutes = (F.unix_micros("end") - F.unix_micros("start")) / MICROS_PER_MINUTE
    both = F.count_if((F.col("feed_rows") > 0) & (F.col("messages") > 0))
    by_user = visits.groupBy("date", "user_id").agg(F.count(F.lit(1)).alias("visits"), F.sum(minutes).alias("minutes"), both.alias("both"))
    count = F.sum("visits")
    return by_user.groupBy("date").agg(
        F.count(F.lit(1)).alias("users"), count.alias("visits"),
        ratio(F.sum("minutes"), count).alias("mean_minutes"), ratio(F.sum("both"), count).alias("both_share"),
    )
