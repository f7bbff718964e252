"""A/B experiment unit tables and metric transforms.

The unit table (one row per experiment group and user with likes, views and CTR) is
the input of every test.  Transforms that need a group-level scalar (pooled CTR of the
user's group, or of the control group) join a per-group aggregate whose size is bounded
by the number of groups, so it is always broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.distributions import chi2_p_value
from feedpulse.functions.hashing import hash_bucket
from feedpulse.functions.metrics import LIKE, VIEW, count_action, ratio
from feedpulse.functions.time import in_instants
from feedpulse.operators.common import between_dates
from feedpulse.params import as_date, day_range


def user_ctr(feed: DataFrame, first, last, groups: Iterable[int] = (1, 2), by: list[str] = ()) -> DataFrame:
    """Likes, views and CTR per (exp_group, user_id) over UTC dates ``first``..``last``.

    ``by`` adds row-level keys (e.g. ``os``) so units are computed per segment; rows
    with a null ``by`` value are dropped.
    """
    rows = between_dates(feed, first, last).filter(F.col("exp_group").isin(list(groups)))
    for key in by:
        rows = rows.filter(F.col(key).isNotNull())
    units = rows.groupBy(*by, "exp_group", "user_id").agg(
        count_action(LIKE).alias("likes"), count_action(VIEW).alias("views")
    )
    return units.withColumn("ctr", ratio(F.col("likes"), F.col("views")))


def experiment_audience(feed: DataFrame, first, last) -> DataFrame:
    """Distinct users in the period overall (level 'total') and per exp_group ('group').

    A rollup computes both levels from one scan; a null exp_group is a group of its own. A
    period without rows gives a total of 0 users.
    """
    nobody = feed.sparkSession.range(1).select(F.lit(None).cast("int").alias("exp_group"), F.lit(None).cast("bigint").alias("user_id"))
    rows = between_dates(feed, first, last).select("exp_group", "user_id").union(nobody)
    rolled = rows.rollup("exp_group").agg(
        F.count_distinct("user_id").alias("users"), F.grouping("exp_group").alias("is_total")
    )
    return rolled.filter("is_total = 1 or users > 0").select(
        F.when(F.col("is_total") == 1, F.lit("total")).otherwise(F.lit("group")).alias("level"),
        "exp_group",
        "users",
    )


def group_summary(feed: DataFrame, pre: tuple, test: tuple, groups: Iterable[int] = (1, 2)) -> DataFrame:
    """Units, mean user CTR and pooled CTR per group for the pre and test periods (one scan)."""
    (pre_first, pre_last), (test_first, test_last) = [(as_date(a), as_date(b)) for a, b in (pre, test)]
    in_pre = in_instants("time", *day_range(pre_first, pre_last))
    in_test = in_instants("time", *day_range(test_first, test_last))
    rows = feed.filter((in_pre | in_test) & F.col("exp_group").isin(list(groups)))
    # A date may sit in both periods when they overlap; count it in each.
    periods = F.filter(
        F.array(F.when(in_pre, F.lit("pre")), F.when(in_test, F.lit("test"))), lambda p: p.isNotNull()
    )
    units = (
        rows.select("exp_group", "user_id", "action", F.explode(periods).alias("period"))
        .groupBy("period", "exp_group", "user_id")
        .agg(count_action(LIKE).alias("likes"), count_action(VIEW).alias("views"))
        .withColumn("ctr", ratio(F.col("likes"), F.col("views")))
    )
    return units.groupBy("period", "exp_group").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("ctr").alias("mean_ctr"),
        ratio(F.sum("likes"), F.sum("views")).alias("pooled_ctr"),
    )


def group_pooled_ctr(units: DataFrame, keys: list[str] = ("exp_group",)) -> DataFrame:
    """Pooled CTR (sum likes / sum views) per group: a tiny, broadcastable table."""
    return units.groupBy(*keys).agg(ratio(F.sum("likes"), F.sum("views")).alias("pooled_ctr"))


def smoothed_ctr(units: DataFrame, alpha: float = 5.0) -> DataFrame:
    """(likes + alpha * g) / (views + alpha), g the pooled CTR of the unit's own group.

    Defined for users without views; NULL only when the group has no views at all.
    """
    pooled = group_pooled_ctr(units)
    joined = units.join(F.broadcast(pooled), "exp_group", "left")
    smoothed = (F.col("likes") + F.lit(alpha) * F.col("pooled_ctr")) / (F.col("views") + F.lit(alpha))
    return joined.select("exp_group", "user_id", "likes", "views", smoothed.alias("smoothed_ctr"))


def bucket_ctr(units: DataFrame, buckets: int = 50) -> DataFrame:
    """Users hashed into ``buckets`` per group; each bucket's pooled CTR is one test unit."""
    hashed = units.withColumn("bucket", hash_bucket(F.col("user_id"), buckets))
    return hashed.groupBy("exp_group", "bucket").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("likes").alias("likes"),
        F.sum("views").alias("views"),
        ratio(F.sum("likes"), F.sum("views")).alias("bucket_ctr"),
    )


def linearized_likes(units: DataFrame, pairs: Iterable[tuple[int, int]] = ((1, 2), (0, 3))) -> DataFrame:
    """likes - c * views per unit and (control, treatment) pair, c the control's pooled CTR.

    Over the control group the values sum to zero, which is what makes the metric a
    lower-variance stand-in for CTR in a t-test.
    """
    pairs = list(pairs)
    spark = units.sparkSession
    membership = spark.createDataFrame(
        [(c, t, g) for c, t in pairs for g in (c, t)], "control_group int, treatment_group int, exp_group int"
    )
    paired = units.join(F.broadcast(membership), "exp_group")
    control_ctr = group_pooled_ctr(
        paired.filter(F.col("exp_group") == F.col("control_group")), ["control_group", "treatment_group"]
    ).withColumnRenamed("pooled_ctr", "c")
    joined = paired.join(F.broadcast(control_ctr), ["control_group", "treatment_group"], "left")
    return joined.select(
        "control_group", "treatment_group", "exp_group", "user_id", "likes", "views",
        (F.col("likes") - F.col("c") * F.col("views")).alias("linearized_likes"),
    )


def metric_histogram(
    units: DataFrame, value: str = "ctr", group: str = "exp_group", bins: int | str = 30
) -> DataFrame:
    """Counts per group in equal-width bins over [min, max] shared by all groups.

    Bin b covers [lo + (b-1)w, lo + bw); the maximum lands in the last bin, and a single
    distinct value puts everything in bin 1.  Every (group, bin) appears, zeros included.
    ``bins='auto'`` picks the narrower of the Sturges and Freedman–Diaconis widths
    (quartiles from an approximate percentile).
    """
    values = units.filter(F.col(value).isNotNull()).select(F.col(group), F.col(value).cast("double").alias("v"))
    # Edges and bin count are scalar subqueries over the values: computed once, no join.
    lo = values.agg(F.min("v")).scalar()
    hi = values.agg(F.max("v")).scalar()
    if bins == "auto":
        n = values.agg(F.count(F.lit(1))).scalar()
        quartiles = values.agg(F.percentile_approx("v", [0.25, 0.75], 10_000)).scalar()
        span = hi - lo
        sturges = span / (F.ceil(F.log2(n)) + 1)
        fd = 2.0 * (quartiles[1] - quartiles[0]) / F.pow(n, 1.0 / 3.0)
        bin_width = F.when(fd > 0, F.least(sturges, fd)).otherwise(sturges)
        nbins = F.when(span > 0, F.greatest(F.lit(1), F.ceil(span / bin_width))).otherwise(F.lit(1))
        nbins = nbins.cast("int")
    else:
        nbins = F.lit(int(bins))
    width = (hi - lo) / nbins
    # Division can round across an edge, so the bin is checked against the printed edges.
    guess = F.floor((F.col("v") - lo) / width)
    guess = guess + F.when(F.col("v") < lo + guess * width, -1).when(F.col("v") >= lo + (guess + 1) * width, 1).otherwise(0)
    binned = values.select(
        group, F.when(hi == lo, F.lit(1)).otherwise(F.least(guess + 1, nbins)).cast("int").alias("bin")
    )
    counts = binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("units"))
    grid = values.select(group).distinct().select(group, F.explode(F.sequence(F.lit(1), nbins)).alias("bin"))
    out = grid.join(counts, [group, "bin"], "left")
    return out.select(
        group,
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_start"),
        (lo + F.col("bin") * width).alias("bin_end"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
    )


def experiment_daily_ctr(feed: DataFrame, first, last) -> DataFrame:
    """Users, likes, views and pooled CTR per UTC date and (non-null) experiment group."""
    rows = between_dates(feed, first, last).filter(F.col("exp_group").isNotNull())
    likes, views = count_action(LIKE), count_action(VIEW)
    return rows.groupBy("date", "exp_group").agg(
        F.count_distinct("user_id").alias("users"),
        likes.alias("likes"),
        views.alias("views"),
        ratio(likes, views).alias("ctr"),
    )




def sample_ratio_mismatch(feed: DataFrame, first, last, groups: Iterable[int] = (0, 1, 2, 3, 4)) -> DataFrame:
    """Chi-square test that the experiment groups received equal shares of users.

    Users are counted per group over the period (a user seen under two groups counts in
    both).  One row per group with its users, expected users and share, plus the test's
    statistic, degrees of freedom and p-value repeated on every row; a small p-value
    means the split itself is broken and no comparison between the groups can be trusted.
    """
    groups = list(groups)
    rows = between_dates(feed, first, last).filter(F.col("exp_group").isin(groups))
    per_group = rows.groupBy("exp_group").agg(F.count_distinct("user_id").alias("users"))
    spark = feed.sparkSession
    wanted = spark.createDataFrame([(g,) for g in groups], "exp_group int")
    full = F.broadcast(wanted).join(per_group, "exp_group", "left").select(
        "exp_group", F.coalesce(F.col("users"), F.lit(0)).alias("users")
    )
    total = F.sum("users").over(Window.partitionBy())
    k = len(groups)
    with_expected = full.select("exp_group", "users", (total / F.lit(float(k))).alias("expected_users"))
    contribution = F.try_divide((F.col("users") - F.col("expected_users")) ** 2, F.col("expected_users"))
    statistic = F.sum(contribution).over(Window.partitionBy())
    out = with_expected.select(
        "exp_group", "users", "expected_users",
        F.try_divide(F.col("users").cast("double"), F.col("expected_users") * k).alias("share"),
        statistic.alias("chi2"),
        F.lit(k - 1).alias("df"),
    )
    return out.withColumn("p_value", chi2_p_value(F.col("chi2"), F.col("df").cast("double")))


def treatment_response_profile(feed: DataFrame, pre: tuple, test: tuple, groups: Iterable[int] = (1, 2)) -> DataFrame:
    """Who raised and who lowered their CTR from the period ``pre`` to the period ``test``.

    Units are the users of each group with a CTR in both periods; their response is 'up',
    'down' or 'same'. Rows give, per group and response, the units overall (dimension
    'total') and per value of os, gender, age and source found on their rows of the test
    period, with their share among all responses and their mean views and CTR. A unit with
    two values counts under each.
    """
    before, after = (user_ctr(feed, *period, groups).filter(F.col("ctr").isNotNull()) for period in (pre, test))
    response = F.when(F.col("test_ctr") > F.col("pre_ctr"), "up").when(F.col("test_ctr") < F.col("pre_ctr"), "down").otherwise("same")
    units = (
        before.select("exp_group", "user_id", F.col("views").alias("pre_views"), F.col("ctr").alias("pre_ctr"))
        .join(after.select("exp_group", "user_id", F.col("ctr").alias("test_ctr")), ["exp_group", "user_id"])
        .withColumn("response", response)
    )
    dimensions = ["os", "gender", "age", "source"]
    values = F.array(
        F.struct(F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("dimension_value")),
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in dimensions],
    )
    rows = between_dates(feed, *test).filter(F.col("exp_group").isin(list(groups)))
    # one row per user and attribute set, then per user and value, before any join
    held = rows.select("exp_group", "user_id", *dimensions).distinct().select("exp_group", "user_id", F.inline(values))
    held = held.filter((F.col("dimension") == "total") | F.col("dimension_value").isNotNull()).distinct()
    found = units.join(held, ["exp_group", "user_id"]).groupBy("exp_group", "response", "dimension", "dimension_value").agg(
        F.count(F.lit(1)).alias("units"),
        F.avg("pre_views").alias("mean_pre_views"),
        F.avg("pre_ctr").alias("mean_pre_ctr"),
        F.avg("test_ctr").alias("mean_test_ctr"),
    )
    everyone = F.sum("units").over(Window.partitionBy("exp_group", "dimension", "dimension_value"))
    return found.withColumn("share", F.col("units") / everyone).select(
        "exp_group", "response", "dimension", "dimension_value", "units", "share", "mean_pre_views", "mean_pre_ctr", "mean_test_ctr"
    )
