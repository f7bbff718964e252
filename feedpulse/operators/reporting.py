"""The daily report: active users, CTR, actions, retention and week-over-week change.

All "last eight days" operators take the run date R and cover R-8 to R-1; rows at or
after R (future device clocks) are never read.  Days are UTC dates of ``time``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.metrics import LIKE, VIEW, count_action, pct_change, ratio
from feedpulse.functions.time import utc_date
from feedpulse.operators.common import on_dates, report_dates
from feedpulse.params import as_date, day_start

# Headline metrics of the report, in the order the digest lists them.
HEADLINE_METRICS = ["total_dau", "feed_dau", "ctr", "likes", "views", "overlap_dau", "messages"]


def _active_user_days(feed: DataFrame, messages: DataFrame, dates) -> DataFrame:
    """Distinct (date, user_id) of feed users and message senders on ``dates``."""
    feed_days = on_dates(feed, dates).select("date", "user_id")
    sender_days = on_dates(messages, dates).select("date", "user_id")
    return feed_days.unionByName(sender_days)


def total_dau(feed: DataFrame, messages: DataFrame, run_date, days: int = 8, approx: bool = False) -> DataFrame:
    """Users active in the feed or as message senders, per day from R-8 to R-1.

    ``approx=True`` counts with a mergeable HLL sketch (lgK 14, about 0.8% relative
    error) instead of exact distinct sets, for traffic where exact sets are too costly.
    """
    active = _active_user_days(feed, messages, report_dates(run_date, days))
    if approx:
        users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14))
    else:
        users = F.count_distinct("user_id")
    return active.groupBy("date").agg(users.cast("bigint").alias("users"))


def feed_daily(feed: DataFrame, run_date, days: int = 8) -> DataFrame:
    """Feed DAU and pooled CTR (likes / views, exact action values) per day."""
    rows = on_dates(feed, report_dates(run_date, days))
    return rows.groupBy("date").agg(
        F.count_distinct("user_id").alias("dau"),
        ratio(count_action(LIKE), count_action(VIEW)).alias("ctr"),
    )


def action_daily(feed: DataFrame, run_date, days: int = 8) -> DataFrame:
    """Feed events per day and action value exactly as stored."""
    rows = on_dates(feed, report_dates(run_date, days))
    return rows.groupBy("date", "action").agg(F.count(F.lit(1)).alias("events"))


def message_daily(messages: DataFrame, run_date, days: int = 8) -> DataFrame:
    """Messages (non-null receiver) per day, and messages per distinct sender to 2 places."""
    rows = on_dates(messages, report_dates(run_date, days))
    sent = F.count("receiver_id")
    return rows.groupBy("date").agg(
        sent.alias("messages"),
        F.bround(ratio(sent, F.count_distinct("user_id")), 2).alias("avg_messages"),
    )


def overlap_dau(feed: DataFrame, messages: DataFrame, run_date, days: int = 8) -> DataFrame:
    """Users with a feed row and a sent message on the same day.

    Both sides are reduced to distinct user-days before the semi join, so a heavy user
    contributes one row per day instead of one per event.
    """
    dates = report_dates(run_date, days)
    feed_days = on_dates(feed, dates).select("date", "user_id").distinct()
    sender_days = on_dates(messages, dates).select("date", "user_id").distinct()
    both = feed_days.join(sender_days, ["date", "user_id"], "left_semi")
    return both.groupBy("date").agg(F.count(F.lit(1)).alias("dau"))


def user_first_seen(feed: DataFrame) -> DataFrame:
    """First feed day and time per (user_id, source) over all history."""
    first = feed.groupBy("user_id", "source").agg(F.min("time").alias("first_time"))
    return first.select("user_id", "source", utc_date("first_time").alias("first_date"), "first_time")


def weekly_audience_flow(feed: DataFrame, messages: DataFrame, run_date) -> DataFrame:
    """Per week (Monday to Sunday) before ``run_date``: active, new, retained, returned and lost users.

    Users are active with a feed row or as message senders. Rows are reduced to one per user
    and week first; then each user's weeks, in order, tell how the user came into a week and
    whether the next one lost them. Weeks without any activity are listed too.
    """
    before, monday = day_start(as_date(run_date)), 4  # 1970-01-05 was a Monday
    weeks = [
        rows.filter(F.col("time") < F.lit(before)).select("user_id", F.floor((F.unix_date(utc_date("time")) - monday) / 7).alias("week"))
        for rows in (feed, messages)
    ]
    order = Window.partitionBy("user_id").orderBy("week")
    steps = weeks[0].union(weeks[1]).distinct().select("week", F.lag("week").over(order).alias("last"), F.lead("week").over(order).alias("next"))
    week, last = F.col("week"), F.col("last")

    def step(at: Column, **counted: Column) -> Column:
        names = ["active", "new_users", "retained", "returned", "lost"]
        return F.struct(at.alias("week"), *[counted.get(name, F.lit(False)).cast("bigint").alias(name) for name in names])

    here = step(week, active=F.lit(True), new_users=last.isNull(), retained=F.coalesce(last == week - 1, F.lit(False)), returned=F.coalesce(last < week - 1, F.lit(False)))
    gone = step(week + 1, lost=F.coalesce(F.col("next") > week + 1, F.lit(True)))
    counts = steps.select(F.inline(F.array(here, gone))).groupBy("week").agg(*[F.sum(c).alias(c) for c in ("active", "new_users", "retained", "returned", "lost")])
    end = (as_date(run_date) - timedelta(days=1) - date(1970, 1, 1 + monday)).days // 7
    span = counts.agg(F.min("week").alias("first")).where("first is not null").select(F.explode(F.sequence("first", F.lit(end).cast("bigint"))).alias("week"))
    start = F.date_from_unix_date((week * 7 + monday).cast("int")).alias("week_start")
    return span.join(counts, "week", "left").select(start, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns[1:]])


def cohort_retention(feed: DataFrame, run_date, cohort_offset: int = 7, first_seen: DataFrame | None = None, since=None) -> DataFrame:
    """Users first seen on R-7 (all-history first-seen), active per later day and source.

    First-seen must see the whole log, so no report-window filter is applied to it;
    pass a maintained ``first_seen`` table (see ``plans.first_seen_job``) to avoid
    rescanning all history.  The activity side reads days before R only, from ``since``
    on if that is given (a user may have been active earlier under another source).
    """
    run = as_date(run_date)
    first_seen = first_seen if first_seen is not None else user_first_seen(feed)
    cohort = first_seen.filter(F.col("first_date") == F.lit(run - timedelta(days=cohort_offset)))
    before = feed.filter(F.col("time") < F.lit(day_start(run)))
    activity = (
        (before.filter(F.col("time") >= F.lit(day_start(as_date(since)))) if since else before)
        .select("user_id", utc_date("time").alias("date"))
        .distinct()
    )
    joined = cohort.select("user_id", "source").join(activity, "user_id")
    return joined.groupBy("date", "source").agg(F.count_distinct("user_id").alias("total_users"))


def _headline_by_day(feed: DataFrame, messages: DataFrame, dates) -> DataFrame:
    """The seven headline metrics and messages per sender, one row per date with rows.

    One pass per log: each is reduced to user-days, the two are full-outer joined on
    (date, user_id), and a single aggregate yields every metric of a day.
    """
    feed_days = on_dates(feed, dates).groupBy("date", "user_id").agg(
        count_action(LIKE).alias("likes"), count_action(VIEW).alias("views")
    )
    sender_days = on_dates(messages, dates).groupBy("date", "user_id").agg(F.count("receiver_id").alias("messages"))
    joined = feed_days.withColumn("in_feed", F.lit(1)).join(
        sender_days.withColumn("in_messenger", F.lit(1)), ["date", "user_id"], "full"
    )
    feed_users = F.count("in_feed")
    sender_users = F.count("in_messenger")
    overlap = F.count_if(F.col("in_feed").isNotNull() & F.col("in_messenger").isNotNull())
    likes = F.sum("likes")
    views = F.sum("views")
    return joined.groupBy("date").agg(
        F.count(F.lit(1)).cast("double").alias("total_dau"),
        F.when(feed_users > 0, feed_users).cast("double").alias("feed_dau"),
        ratio(likes, views).alias("ctr"),
        F.when(likes > 0, likes).cast("double").alias("likes"),
        F.when(views > 0, views).cast("double").alias("views"),
        F.when(overlap > 0, overlap).cast("double").alias("overlap_dau"),
        F.when(sender_users > 0, F.sum("messages")).cast("double").alias("messages"),
        F.bround(ratio(F.sum("messages"), sender_users), 2).alias("avg_messages"),
    )


def week_over_week(feed: DataFrame, messages: DataFrame, run_date) -> DataFrame:
    """The seven headline metrics on R-1 against R-8, with percentage change (2 places).

    Always seven rows; a metric without a row on a day is NULL there, and the change is
    NULL when either side is NULL or the week-ago value is 0.
    """
    run = as_date(run_date)
    day1, day8 = run - timedelta(days=1), run - timedelta(days=8)
    long = _headline_by_day(feed, messages, [day8, day1]).unpivot("date", HEADLINE_METRICS, "metric", "value")
    values = long.groupBy("metric").agg(
        F.max(F.when(F.col("date") == F.lit(day1), F.col("value"))).alias("value"),
        F.max(F.when(F.col("date") == F.lit(day8), F.col("value"))).alias("week_ago"),
    )
    spark = feed.sparkSession
    names = spark.createDataFrame([(i, m) for i, m in enumerate(HEADLINE_METRICS)], "position int, metric string")
    out = F.broadcast(names).join(values, "metric", "left")
    return out.select(
        "metric",
        "value",
        "week_ago",
        pct_change(F.col("value"), F.col("week_ago")).alias("change_pct"),
        "position",
    ).orderBy("position").drop("position")


def report_text(wow: DataFrame, run_date) -> DataFrame:
    """One digest text for the report date from the week-over-week rows.

    Each metric line reads ``name: value (week ago: x, change: y%)``; CTR shows three
    decimals, counts none.  Missing values print as ``n/a``.
    """
    run = as_date(run_date)
    order = F.array_position(F.array(*[F.lit(m) for m in HEADLINE_METRICS]), F.col("metric"))

    def shown(col: str):
        fmt = F.when(F.col("metric") == "ctr", F.format_number(F.col(col), 3)).otherwise(
            F.format_string("%.0f", F.col(col))
        )
        return F.coalesce(fmt, F.lit("n/a"))

    line = F.format_string(
        "%s: %s (week ago: %s, change: %s)",
        F.col("metric"),
        shown("value"),
        shown("week_ago"),
        F.coalesce(F.format_string("%+.2f%%", F.col("change_pct")), F.lit("n/a")),
    )
    lines = wow.select(order.alias("position"), line.alias("line"))
    header = F.lit(f"Daily report for {run - timedelta(days=1)} (run {run})")
    return lines.agg(
        F.concat_ws(
            "\n", header, F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "line"))), lambda s: s["line"]), "\n")
        ).alias("text")
    ).select(F.lit(run).alias("report_date"), "text")


def report_series(feed: DataFrame, messages: DataFrame, run_date, first_seen: DataFrame | None = None) -> DataFrame:
    """The seven-day series behind the report's chart panels: (panel, series, date, value).

    The panels of one value a day share one pass over each log.
    """
    run = as_date(run_date)
    first = run - timedelta(days=7)

    def panel(df: DataFrame, name: str, series: Column, value: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("panel"),
            series.cast("string").alias("series"),
            F.col("date"),
            F.col(value).cast("double").alias("value"),
        )

    # panel: (series, value, the value that a day with a row in this panel has)
    single = {
        "total_dau": ("users", "total_dau", "total_dau"),
        "feed_dau": ("dau", "feed_dau", "feed_dau"),
        "ctr": ("ctr", "ctr", "feed_dau"),
        "overlap_dau": ("dau", "overlap_dau", "overlap_dau"),
        "avg_messages": ("avg_messages", "avg_messages", "messages"),
    }
    cells = [
        F.struct(F.lit(name).alias("panel"), F.lit(series).alias("series"), F.col(value).alias("value"), F.col(has).isNotNull().alias("shown"))
        for name, (series, value, has) in single.items()
    ]
    daily = _headline_by_day(feed, messages, report_dates(run, 7)).select("date", F.inline(F.array(*cells))).filter("shown")
    retention = cohort_retention(feed, run, first_seen=first_seen, since=first)
    return (
        daily.select("panel", "series", "date", "value")
        .unionByName(panel(action_daily(feed, run, 7), "actions", F.col("action"), "events"))
        .unionByName(panel(retention, "retention", F.col("source"), "total_users"))
    )
