"""Fifteen-minute monitoring: bucket metrics, rolling three-sigma bands and alerts.

Both logs are cut into closed 15-minute buckets aligned to UTC midnight.  Six metrics
(feed users, views, likes, CTR; senders, messages) become one long series table
``(metric, ts, value)``, and the detector runs as window functions partitioned by
metric (plus any segment keys), so all metrics and segments are judged in one job.

The band of row i is mean +- a*sd of the previous n rows (all n present and non-null),
smoothed by the mean of the bands of rows i-3..i+2 (centred, for charts) or of rows
i-3..i (causal, for verdicts: equal to judging each bucket when it was the latest).
Series windows hold one row per bucket, so their size grows with time, not with data
volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.metrics import LIKE, VIEW, count_action, pct_change, ratio
from feedpulse.functions.time import MICROS_PER_DAY, bucket_start, hm_label, in_instants, utc_date
from feedpulse.params import as_date, as_instant, bucket_floor, day_range, day_start

FEED_METRICS = ["users_feed", "views", "likes", "ctr"]
MESSAGE_METRICS = ["users_messager", "messages"]
BUCKET_MINUTES = 15


def monitoring_window(now) -> tuple:
    """[00:00 of the day before now's UTC date, start of now's bucket)."""
    now = as_instant(now)
    return day_start(now.date() - timedelta(days=1)), bucket_floor(now, BUCKET_MINUTES)


def _bucketed(df: DataFrame, now=None) -> DataFrame:
    if now is not None:
        df = df.filter(in_instants("time", *monitoring_window(now)))
    return df.withColumn("ts", bucket_start("time", BUCKET_MINUTES))


def feed_bucket_metrics(feed: DataFrame, now=None, by: list[str] = ()) -> DataFrame:
    """users_feed, views, likes and ctr per closed bucket (all history when ``now`` is None)."""
    likes, views = count_action(LIKE), count_action(VIEW)
    return _bucketed(feed, now).groupBy(*by, "ts").agg(
        F.count_distinct("user_id").alias("users_feed"),
        views.alias("views"),
        likes.alias("likes"),
        ratio(likes, views).alias("ctr"),
    )


def message_bucket_metrics(messages: DataFrame, now=None, by: list[str] = ()) -> DataFrame:
    """users_messager (distinct senders) and messages (non-null receiver) per bucket."""
    return _bucketed(messages, now).groupBy(*by, "ts").agg(
        F.count_distinct("user_id").alias("users_messager"),
        F.count("receiver_id").alias("messages"),
    )


def with_labels(buckets: DataFrame) -> DataFrame:
    """Add the bucket's UTC ``date`` and ``hm`` ('HH:mm') after ``ts``."""
    rest = [c for c in buckets.columns if c != "ts"]
    return buckets.select("ts", utc_date("ts").alias("date"), hm_label("ts").alias("hm"), *rest)


def feed_buckets(feed: DataFrame, now) -> DataFrame:
    return with_labels(feed_bucket_metrics(feed, now))


def message_buckets(messages: DataFrame, now) -> DataFrame:
    return with_labels(message_bucket_metrics(messages, now))


def _bucket_grid(spark, now) -> DataFrame:
    """Every bucket start of the monitoring window (at most two days: a bounded table)."""
    start, end = monitoring_window(now)
    n = int((end - start) / timedelta(minutes=BUCKET_MINUTES))
    step = BUCKET_MINUTES * 60 * 1_000_000
    first = int(start.timestamp()) * 1_000_000
    return spark.range(n).select(F.timestamp_micros(F.lit(first) + F.col("id") * step).alias("ts"))


def _fill(grid: DataFrame, buckets: DataFrame, counts: list[str], ratios: list[str] = ()) -> DataFrame:
    filled = grid.join(buckets, "ts", "left")
    return filled.select(
        "ts", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts], *ratios
    )


def feed_buckets_filled(feed: DataFrame, now) -> DataFrame:
    """feed_buckets with every bucket of the window present; empty ones count zero."""
    grid = _bucket_grid(feed.sparkSession, now)
    return with_labels(_fill(grid, feed_bucket_metrics(feed, now), ["users_feed", "views", "likes"], ["ctr"]))


def metric_series(feed: DataFrame, messages: DataFrame, now=None, by: list[str] = (), fill_gaps: bool = False) -> DataFrame:
    """Long series (``by``..., metric, ts, value) of the six monitored metrics.

    Buckets without rows are absent, so the detector's windows span gaps and an outage
    is never flagged; ``fill_gaps=True`` (with ``now``, no ``by``) adds every bucket of the
    window with zero counts and a NULL CTR, so an outage shows as a drop.
    """
    feed_b = feed_bucket_metrics(feed, now, by)
    msg_b = message_bucket_metrics(messages, now, by)
    if fill_gaps:
        if now is None or by:
            raise ValueError("fill_gaps needs now and no segment keys")
        grid = _bucket_grid(feed.sparkSession, now)
        feed_b = _fill(grid, feed_b, ["users_feed", "views", "likes"], ["ctr"])
        msg_b = _fill(grid, msg_b, ["users_messager", "messages"])
    feed_long = feed_b.select(
        *by, "ts", *[F.col(m).cast("double").alias(m) for m in FEED_METRICS]
    ).unpivot([*by, "ts"], FEED_METRICS, "metric", "value")
    msg_long = msg_b.select(
        *by, "ts", *[F.col(m).cast("double").alias(m) for m in MESSAGE_METRICS]
    ).unpivot([*by, "ts"], MESSAGE_METRICS, "metric", "value")
    return feed_long.unionByName(msg_long).select(*by, "metric", "ts", "value")


def anomaly_bands(series: DataFrame, a: float = 3.0, n: int = 6, by: list[str] = (), causal: bool = False) -> DataFrame:
    """Rolling a-sigma band of the previous ``n`` rows, smoothed over neighbouring rows.

    Rows are counted by position within each (``by``, metric) series ordered by ts.
    ``causal=False`` smooths over rows i-n//2 .. i+(n-1)//2 (the chart band);
    ``causal=True`` over rows i-n//2 .. i only.
    """
    keys = [*by, "metric"]
    order = Window.partitionBy(*keys).orderBy("ts")
    prev = order.rowsBetween(-n, -1)
    full = F.count("value").over(prev) == n
    mean = F.when(full, F.avg("value").over(prev))
    sd = F.when(full, F.stddev_samp("value").over(prev))
    raw = series.withColumn("_m", mean).withColumn("_s", sd).select(
        "*",
        (F.col("_m") + F.lit(a) * F.col("_s")).alias("raw_upper"),
        (F.col("_m") - F.lit(a) * F.col("_s")).alias("raw_lower"),
    )
    smooth = order.rowsBetween(-(n // 2), 0 if causal else (n - 1) // 2)
    return raw.select(
        *by, "metric", "ts", "value",
        F.avg("raw_upper").over(smooth).alias("upper"),
        F.avg("raw_lower").over(smooth).alias("lower"),
    )


def alert_flag(value="value", upper="upper", lower="lower"):
    """1 when value is strictly outside [lower, upper]; nulls give 0."""
    outside = (F.col(value) < F.col(lower)) | (F.col(value) > F.col(upper))
    return F.when(outside, F.lit(1)).otherwise(F.lit(0)).cast("int")


def latest_anomalies(bands: DataFrame, by: list[str] = ()) -> DataFrame:
    """The last bucket of each series with its band and a 0/1 ``is_alert``."""
    last = bands.groupBy(*by, "metric").agg(F.max("ts").alias("ts"))
    latest = bands.join(last, [*by, "metric", "ts"])
    return latest.select(*by, "metric", "ts", "value", "upper", "lower", alert_flag().alias("is_alert"))


def anomaly_verdicts(series: DataFrame, a: float = 3.0, n: int = 6, by: list[str] = ()) -> DataFrame:
    """A verdict for every bucket using past rows only (the causal band)."""
    bands = anomaly_bands(series, a, n, by, causal=True)
    return bands.withColumn("is_alert", alert_flag())


def platform(os: str = "os") -> Column:
    """'android' or 'ios' for every spelling of the two, 'other' for anything else and null."""
    name = F.lower(F.btrim(F.col(os), F.lit(" \t\r\n")))
    return F.when(name.isin("android", "ios"), name).otherwise("other")


def segment_outage_verdicts(feed: DataFrame, messages: DataFrame, first, last, a: float = 3.0, n: int = 6) -> DataFrame:
    """Causal verdicts for every metric and bucket of each platform from ``first`` to ``last``.

    Buckets without a row of the metric's log are ``silent`` and count as zero, with a null
    ctr, so an outage of one platform shows as a drop although the others go on.
    """
    start, end = day_range(as_date(first), as_date(last))
    step, segments = BUCKET_MINUTES * 60 * 1_000_000, F.array(*map(F.lit, ["android", "ios", "other"]))
    buckets = int((end - start) / timedelta(minutes=BUCKET_MINUTES))
    ts = F.timestamp_micros(F.lit(int(start.timestamp()) * 1_000_000) + F.col("id") * step)
    grid = feed.sparkSession.range(buckets).select(ts.alias("ts"), F.explode(segments).alias("segment"))
    series = []
    for rows, measure, names in ((feed, feed_bucket_metrics, FEED_METRICS), (messages, message_bucket_metrics, MESSAGE_METRICS)):
        found = measure(rows.filter(in_instants("time", start, end)).withColumn("segment", platform()), by=["segment"])
        filled = grid.join(found, ["segment", "ts"], "left").withColumn("silent", F.col(names[0]).isNull())
        values = [(F.col(m) if m == "ctr" else F.coalesce(F.col(m), F.lit(0))).cast("double").alias(m) for m in names]
        series.append(filled.select("segment", "ts", "silent", *values).unpivot(["segment", "ts", "silent"], names, "metric", "value"))
    series = series[0].union(series[1])
    verdicts = anomaly_verdicts(series, a, n, ["segment"])
    silent = series.select("segment", "metric", "ts", "silent")
    return verdicts.join(silent, ["segment", "metric", "ts"]).select("segment", "metric", "ts", "value", "upper", "lower", "silent", "is_alert")


def alert_context(series: DataFrame, latest: DataFrame) -> DataFrame:
    """Value of each alerting metric's last bucket with change from the previous bucket
    and from the bucket exactly 24 hours earlier (both rounded to 2 places)."""
    order = Window.partitionBy("metric").orderBy("ts")
    with_prev = series.withColumn("prev_value", F.lag("value").over(order))
    # Exactly 24 hours later, in microseconds (independent of the session time zone).
    next_day = F.timestamp_micros(F.unix_micros("ts") + F.lit(MICROS_PER_DAY))
    day_ago = series.select("metric", next_day.alias("ts"), F.col("value").alias("day_value"))
    alerts = latest.filter(F.col("is_alert") == 1).select("metric", "ts")
    joined = alerts.join(with_prev, ["metric", "ts"]).join(day_ago, ["metric", "ts"], "left")
    return joined.select(
        "metric", "ts", hm_label("ts").alias("hm"), "value",
        pct_change(F.col("value"), F.col("prev_value")).alias("prev_change_pct"),
        pct_change(F.col("value"), F.col("day_value")).alias("day_change_pct"),
    )


def alert_messages(context: DataFrame, dashboard_url: str = "") -> DataFrame:
    """A notification text per alert: metric, time, value, both changes and a link."""
    def pct(col):
        return F.coalesce(F.format_string("%+.2f%%", F.col(col)), F.lit("n/a"))

    text = F.format_string(
        "%s left its usual range in the 15 minutes from %s UTC: %.2f (%s within a quarter of an hour, %s within a day). See %s",
        F.col("metric"), F.col("hm"), F.col("value"), pct("prev_change_pct"), pct("day_change_pct"), F.lit(dashboard_url),
    )
    return context.select("metric", "ts", text.alias("text"))


def alert_chart_series(bands: DataFrame, latest: DataFrame) -> DataFrame:
    """All band rows of the metrics whose last bucket alerts, with an 'HH:mm' label."""
    alerting = latest.filter(F.col("is_alert") == 1).select("metric")
    return bands.join(alerting, "metric", "left_semi").select(
        "metric", "ts", hm_label("ts").alias("hm"), "value", "upper", "lower"
    )


def feed_today(feed: DataFrame, now) -> DataFrame:
    """Today's feed per closed bucket (level 'bucket') and for the day so far ('total', zero before the first row)."""
    now = as_instant(now)
    rows = feed.filter(in_instants("time", day_start(now.date()), bucket_floor(now, BUCKET_MINUTES)))
    rows = rows.select(bucket_start("time", BUCKET_MINUTES).alias("ts"), "user_id", "action")
    nobody = feed.sparkSession.range(1).select(*[F.lit(None).cast(kind).alias(name) for name, kind in rows.dtypes])
    rows = rows.union(nobody)
    likes, views = count_action(LIKE), count_action(VIEW)
    rolled = rows.rollup("ts").agg(
        F.count_distinct("user_id").alias("users"),
        views.alias("views"),
        likes.alias("likes"),
        ratio(likes, views).alias("ctr"),
        F.grouping("ts").alias("is_total"),
    )
    return rolled.filter("is_total = 1 or users > 0").select(
        F.when(F.col("is_total") == 1, F.lit("total")).otherwise(F.lit("bucket")).alias("level"),
        "ts",
        F.when(F.col("is_total") == 0, hm_label("ts")).alias("hm"),
        "users", "views", "likes", "ctr",
    )
