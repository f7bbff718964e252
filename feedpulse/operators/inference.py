"""Two-sample tests computed as distributed aggregates.

Both tests take a unit table (one row per unit with a group column and a metric) and
optional ``by`` keys, so one job tests many segments, replicates or experiments.  Units
are reduced to per-group moments or per-value counts inside Spark; only the final
aggregated rows reach Python for the p-value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.distributions import t_p_value, z_p_value
from feedpulse.session import new_work_dir, stored

WELCH_COLUMNS = [
    "control_group", "treatment_group", "n_control", "n_treatment",
    "mean_control", "mean_treatment", "t", "df", "p_value",
]
MANN_WHITNEY_COLUMNS = ["control_group", "treatment_group", "n_control", "n_treatment", "u_stat", "z", "p_value"]


def _pair_units(units: DataFrame, value: str, group: str, control: int, treatment: int) -> DataFrame:
    return units.filter(F.col(value).isNotNull() & F.col(group).isin(control, treatment))


def welch_moments(units: DataFrame, value: str, group: str, control: int, treatment: int, by: list[str] = ()) -> DataFrame:
    """n, mean and sample variance of each group in one pass, keyed by ``by``."""
    rows = _pair_units(units, value, group, control, treatment)
    is_c = F.col(group) == F.lit(control)
    is_t = F.col(group) == F.lit(treatment)
    x = F.col(value).cast("double")
    return rows.groupBy(*by).agg(
        F.count(F.when(is_c, x)).alias("n_control"),
        F.count(F.when(is_t, x)).alias("n_treatment"),
        F.avg(F.when(is_c, x)).alias("mean_control"),
        F.avg(F.when(is_t, x)).alias("mean_treatment"),
        F.var_samp(F.when(is_c, x)).alias("var_control"),
        F.var_samp(F.when(is_t, x)).alias("var_treatment"),
    )


def welch_from_moments(moments: DataFrame, control: int, treatment: int, by: list[str] = ()) -> DataFrame:
    """Welch's t, Welch–Satterthwaite df and the two-sided p-value from group moments.

    Control comes first, so a positive t means the control mean is higher.  t, df and p
    are NULL when a group has under two units or both variances are zero.
    """
    vc = F.col("var_control") / F.col("n_control")
    vt = F.col("var_treatment") / F.col("n_treatment")
    ok = (F.col("n_control") >= 2) & (F.col("n_treatment") >= 2) & ((vc + vt) > 0)
    t = F.when(ok, (F.col("mean_control") - F.col("mean_treatment")) / F.sqrt(vc + vt))
    df = F.when(
        ok, (vc + vt) * (vc + vt) / (vc * vc / (F.col("n_control") - 1) + vt * vt / (F.col("n_treatment") - 1))
    )
    out = moments.select(
        *by,
        F.lit(control).alias("control_group"),
        F.lit(treatment).alias("treatment_group"),
        "n_control", "n_treatment", "mean_control", "mean_treatment",
        t.alias("t"), df.alias("df"),
    )
    return out.withColumn("p_value", t_p_value(F.col("t"), F.col("df")))


def welch_test(units: DataFrame, value: str, group: str, control: int, treatment: int, by: list[str] = ()) -> DataFrame:
    """Two-sided unequal-variance t-test of ``value`` between two groups, per ``by`` key."""
    by = list(by)
    return welch_from_moments(welch_moments(units, value, group, control, treatment, by), control, treatment, by)


def mann_whitney_test(
    units: DataFrame,
    value: str,
    group: str,
    control: int,
    treatment: int,
    by: list[str] = (),
    range_buckets: int | None = None,
) -> DataFrame:
    """Two-sided Mann–Whitney U test with tie and continuity corrections (normal approximation).

    U counts, over control units, treatment units with a smaller value plus half of the
    equal ones.  Instead of a global rank (one partition for all units) the units are
    counted per distinct value, the values are split into ranges at approximate quantiles
    of the stored counts, the "treatment units below" running sum is computed within each range,
    and each range is shifted by the total of the ranges before it (a table with one row
    per range).  ``range_buckets`` defaults to the cluster's parallelism.
    """
    by = list(by)
    spark = units.sparkSession
    ranges = range_buckets or max(8, spark.sparkContext.defaultParallelism)
    rows = _pair_units(units, value, group, control, treatment)
    x = F.col(value).cast("double")
    per_value = rows.groupBy(*by, x.alias("v")).agg(
        F.count_if(F.col(group) == F.lit(control)).alias("a"),
        F.count_if(F.col(group) == F.lit(treatment)).alias("b"),
    )
    per_value = stored(per_value, new_work_dir(spark, "rank_counts"))  # read for the cut points and for the ranks
    key = by if by else ["_all"]
    keyed = per_value if by else per_value.withColumn("_all", F.lit(0))
    # The cut points are constants (one short list), so totals and ranks see the same ranges.
    quantiles = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(per_value.agg(F.percentile_approx("v", quantiles)).first()[0] or []))
    cut_array = F.array(*[F.lit(c) for c in cuts]).cast("array<double>")
    with_range = keyed.withColumn("range_id", F.size(F.filter(cut_array, lambda c: c <= F.col("v"))))
    range_totals = with_range.groupBy(*key, "range_id").agg(F.sum("b").alias("range_b"))
    offsets = range_totals.withColumn(
        "b_before_range",
        F.coalesce(
            F.sum("range_b").over(Window.partitionBy(*key).orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("range_b")
    inside = Window.partitionBy(*key, "range_id").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = with_range.join(F.broadcast(offsets) if not by else offsets, [*key, "range_id"]).withColumn(
        "b_below", F.col("b_before_range") + F.coalesce(F.sum("b").over(inside), F.lit(0))
    )
    k = (F.col("a") + F.col("b")).cast("double")
    stats = ranked.groupBy(*key).agg(
        F.sum("a").alias("n_control"),
        F.sum("b").alias("n_treatment"),
        F.sum(F.col("a") * (F.col("b_below") + F.col("b") / 2.0)).alias("u_raw"),
        F.sum(k * k * k - k).alias("ties"),
    )
    if not by:
        # A global test always yields one row, even with no units at all.
        stats = spark.range(1).select(F.lit(0).alias("_all")).join(stats, "_all", "left")
    nc = F.coalesce(F.col("n_control"), F.lit(0)).cast("bigint")
    nt = F.coalesce(F.col("n_treatment"), F.lit(0)).cast("bigint")
    n = (nc + nt).cast("double")
    prod = (nc * nt).cast("double")
    sigma = F.sqrt(prod / 12.0 * (n + 1.0 - F.try_divide(F.col("ties"), n * (n - 1.0))))
    u = F.when((nc > 0) & (nt > 0), F.col("u_raw").cast("double"))
    z = F.when(u.isNotNull() & (sigma > 0), (F.abs(u - prod / 2.0) - 0.5) / sigma)
    out = stats.select(
        *by,
        F.lit(control).alias("control_group"),
        F.lit(treatment).alias("treatment_group"),
        nc.alias("n_control"), nt.alias("n_treatment"),
        u.alias("u_stat"), z.alias("z"),
    )
    return out.withColumn("p_value", z_p_value(F.col("z")))
