"""Daily activity ETL: per-user counters from both logs, rolled up by user attribute.

Every operator takes an inclusive range of UTC dates (one day by default) and keeps
``event_date`` in its keys, so a backfill of many days is one plan rather than a loop.
A user's attribute set is (age, gender, os) exactly as stored; a null attribute is a
value of its own, so users with two attribute sets in a day get two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.metrics import LIKE, VIEW, count_action
from feedpulse.operators.common import between_dates
from feedpulse.sources.logs import COUNTERS, as_summary_types

ATTRIBUTES = ["age", "gender", "os"]
USER_KEY = ["event_date", "user_id", *ATTRIBUTES]
DIMENSIONS = ["age", "gender", "os"]
MESSAGE_COUNTERS = ["messages_received", "messages_sent", "users_received", "users_sent"]


def feed_user_day(feed: DataFrame, first, last=None) -> DataFrame:
    """Likes and views per (event_date, user_id, age, gender, os).

    Rows with other action spellings still form their group, with zero counts.
    """
    rows = between_dates(feed, first, last or first).withColumnRenamed("date", "event_date")
    return rows.groupBy(*USER_KEY).agg(count_action(LIKE).alias("likes"), count_action(VIEW).alias("views"))


def message_pairs(messages: DataFrame, first, last=None) -> DataFrame:
    """Messages per (event_date, sender, sender attributes, receiver): the partial
    aggregate every message counter can be rebuilt from.  A null receiver is a value
    of its own (those rows count as sent rows but not as messages)."""
    rows = between_dates(messages, first, last or first).withColumnRenamed("date", "event_date")
    return rows.groupBy(*USER_KEY, "receiver_id").agg(F.count(F.lit(1)).alias("messages"))


def message_user_day_from_pairs(pairs: DataFrame, how: str = "inner") -> DataFrame:
    """``message_user_day`` from pair counts (which may repeat a pair across batches)."""
    pairs = pairs.groupBy(*USER_KEY, "receiver_id").agg(F.sum("messages").alias("messages"))
    sent = pairs.groupBy(*USER_KEY).agg(
        F.coalesce(F.sum(F.when(F.col("receiver_id").isNotNull(), F.col("messages"))), F.lit(0)).alias("messages_sent"),
        F.count("receiver_id").alias("users_sent"),
    )
    received = (
        pairs.filter(F.col("receiver_id").isNotNull())
        .select("event_date", F.col("receiver_id").alias("user_id"), F.col("user_id").alias("sender_id"), "messages")
        .groupBy("event_date", "user_id")
        .agg(F.sum("messages").alias("messages_received"), F.count_distinct("sender_id").alias("users_received"))
    )
    if how == "inner":
        joined = sent.join(received, ["event_date", "user_id"], "inner")
    elif how == "full":
        joined = sent.join(received, ["event_date", "user_id"], "full")
    else:
        raise ValueError("how must be 'inner' or 'full'")
    return joined.select(
        *USER_KEY, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in MESSAGE_COUNTERS]
    )


def message_user_day(messages: DataFrame, first, last=None, how: str = "inner") -> DataFrame:
    """Messages and distinct partners sent and received per user and attribute set.

    ``how='inner'`` keeps only users who both sent and received that day (the daily
    summary's definition); ``how='full'`` also keeps send-only groups and adds one row
    with null attributes per receive-only user.  Received counters are per user and
    repeat on each of the user's attribute sets.  Computed from sender-receiver pair
    counts, so a heavy sender or receiver is one row per partner before any join.
    """
    return message_user_day_from_pairs(message_pairs(messages, first, last), how)


def user_day_activity_from(feed_days: DataFrame, message_days: DataFrame) -> DataFrame:
    """Full outer join of feed and message user-day counters on (event_date, user_id,
    age, gender, os), null attributes matching each other; missing counters are 0."""
    f = feed_days.groupBy(*USER_KEY).agg(F.sum("likes").alias("likes"), F.sum("views").alias("views")).alias("f")
    m = message_days.alias("m")
    cond = (F.col("f.event_date") == F.col("m.event_date")) & (F.col("f.user_id") == F.col("m.user_id"))
    for attr in ATTRIBUTES:
        cond = cond & F.col(f"f.{attr}").eqNullSafe(F.col(f"m.{attr}"))
    joined = f.join(m, cond, "full")
    keys = [F.coalesce(F.col(f"f.{k}"), F.col(f"m.{k}")).alias(k) for k in USER_KEY]
    counters = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["likes", "views", *MESSAGE_COUNTERS]]
    return joined.select(*keys, *counters)


def user_day_activity(feed: DataFrame, messages: DataFrame, first, last=None) -> DataFrame:
    """Feed and messenger counters side by side per user and attribute set.

    A full outer join on (event_date, user_id, age, gender, os) where null attributes
    match each other; counters of the missing side are 0.
    """
    return user_day_activity_from(feed_user_day(feed, first, last), message_user_day(messages, first, last))


def dimension_slice(activity: DataFrame, dimension: str = "os", keep_null: bool = False) -> DataFrame:
    """The six counters summed per day and value of one attribute, value as text.

    Rows with a null value are left out unless ``keep_null`` is set, in which case they
    form a slice with a null ``dimension_value``.
    """
    if dimension not in DIMENSIONS:
        raise ValueError(f"dimension must be one of {DIMENSIONS}")
    rows = activity if keep_null else activity.filter(F.col(dimension).isNotNull())
    return rows.groupBy("event_date", F.col(dimension).cast("string").alias("dimension_value")).agg(
        *[F.sum(c).alias(c) for c in COUNTERS]
    ).select("event_date", F.lit(dimension).alias("dimension"), "dimension_value", *COUNTERS)


def daily_summary(activity: DataFrame, dimensions: list[str] = DIMENSIONS, keep_null: bool = False) -> DataFrame:
    """All attribute slices of each day stacked in the nine-column long form.

    One scan and one shuffle for every slice: each activity row is expanded into one
    (dimension, value) row per attribute before a single aggregation.  Null values are
    dropped from their slice unless ``keep_null`` is set.
    """
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in dimensions]
    )
    expanded = activity.select("event_date", *COUNTERS, F.inline(pairs))
    if not keep_null:
        expanded = expanded.filter(F.col("dimension_value").isNotNull())
    return expanded.groupBy("event_date", "dimension", "dimension_value").agg(
        *[F.sum(c).alias(c) for c in COUNTERS]
    )


def summary_rows(feed: DataFrame, messages: DataFrame, first, last=None) -> DataFrame:
    """``daily_summary`` of the dates ``first`` to ``last``, typed for the summary table."""
    return as_summary_types(daily_summary(user_day_activity(feed, messages, first, last)))
