"""The experiment readout: every metric and test of an A/B test as one stored table.

The unit tables (pre and test period) are computed once and written under
``<out_dir>/units``; all transforms and tests read them back, so the raw log is scanned
once per period however many tests run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import experiments, inference
from feedpulse.sources.tables import overwrite_table

READOUT_COLUMNS = [
    "period", "metric", "test", "control_group", "treatment_group",
    "n_control", "n_treatment", "statistic", "p_value",
]


def _welch(units: DataFrame, value: str, control: int, treatment: int, period: str, metric: str) -> DataFrame:
    out = inference.welch_test(units, value, "exp_group", control, treatment)
    return out.select(
        F.lit(period).alias("period"), F.lit(metric).alias("metric"), F.lit("welch").alias("test"),
        "control_group", "treatment_group", "n_control", "n_treatment", F.col("t").alias("statistic"), "p_value",
    )


def _mann_whitney(units: DataFrame, value: str, control: int, treatment: int, period: str, metric: str) -> DataFrame:
    out = inference.mann_whitney_test(units, value, "exp_group", control, treatment)
    return out.select(
        F.lit(period).alias("period"), F.lit(metric).alias("metric"), F.lit("mann_whitney").alias("test"),
        "control_group", "treatment_group", "n_control", "n_treatment", F.col("u_stat").alias("statistic"), "p_value",
    )


def experiment_readout(pre_units: DataFrame, test_units: DataFrame, control: int, treatment: int, pairs, alpha: float = 5.0, buckets: int = 50) -> DataFrame:
    """The readout rows from unit tables of the pre and the test period."""
    main = test_units.filter(F.col("exp_group").isin(control, treatment))
    smoothed = experiments.smoothed_ctr(main, alpha)
    bucketed = experiments.bucket_ctr(main, buckets)
    linear = experiments.linearized_likes(test_units, pairs)
    parts = [
        _welch(pre_units, "ctr", control, treatment, "pre", "ctr"),
        _welch(main, "ctr", control, treatment, "test", "ctr"),
        _mann_whitney(main, "ctr", control, treatment, "test", "ctr"),
        _welch(smoothed, "smoothed_ctr", control, treatment, "test", "smoothed_ctr"),
        _mann_whitney(smoothed, "smoothed_ctr", control, treatment, "test", "smoothed_ctr"),
        _welch(bucketed, "bucket_ctr", control, treatment, "test", "bucket_ctr"),
        _mann_whitney(bucketed, "bucket_ctr", control, treatment, "test", "bucket_ctr"),
    ]
    for c, t in pairs:
        pair = linear.filter((F.col("control_group") == c) & (F.col("treatment_group") == t))
        parts.append(_welch(pair, "linearized_likes", c, t, "test", "linearized_likes"))
        if (c, t) != (control, treatment):
            parts.append(_welch(test_units, "ctr", c, t, "test", "ctr"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_experiment_readout(
    spark: SparkSession,
    feed: DataFrame,
    out_dir: str,
    pre: tuple,
    test: tuple,
    control: int = 1,
    treatment: int = 2,
    pairs=((1, 2), (0, 3)),
) -> DataFrame:
    """Compute the unit tables once, run every test and store the readout table."""
    groups = sorted({control, treatment} | {g for pair in pairs for g in pair})
    units_path = f"{out_dir}/units"
    pre_units = experiments.user_ctr(feed, *pre, (control, treatment)).withColumn("period", F.lit("pre"))
    test_units = experiments.user_ctr(feed, *test, groups).withColumn("period", F.lit("test"))
    overwrite_table(pre_units.unionByName(test_units), units_path, ["period"])
    stored = spark.read.parquet(units_path)
    readout = experiment_readout(
        stored.filter(F.col("period") == "pre").drop("period"),
        stored.filter(F.col("period") == "test").drop("period"),
        control, treatment, pairs,
    )
    overwrite_table(readout, f"{out_dir}/readout")
    return spark.read.parquet(f"{out_dir}/readout").select(*READOUT_COLUMNS)
