"""The morning report job: headline metrics, digest text and chart series per run date.

Three tables under ``out_dir``, each partitioned by ``report_date``: ``week_over_week``,
``report_series`` and ``report_text``.  A rerun for the same date replaces that date's
partitions and leaves other dates alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators.reporting import report_series, report_text, week_over_week
from feedpulse.params import as_date
from feedpulse.plans.first_seen_job import refresh_first_seen
from feedpulse.sources.tables import replace_partitions, table_exists, with_literal

PARTITION = ["report_date"]


def run_daily_report(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    out_dir: str,
    run_date,
    first_seen_path: str | None = None,
    arrived: DataFrame | None = None,
) -> DataFrame:
    """Compute and store the report for ``run_date``; return its week-over-week rows.

    With ``first_seen_path`` the cohort reads a maintained first-seen table. A new table is
    built from all of ``feed``. Later runs merge ``arrived``, the feed rows delivered since
    the last run, however old their time; without it they merge all of ``feed`` again.
    """
    run = as_date(run_date)
    first_seen = None
    if first_seen_path:
        new_rows = arrived if arrived is not None and table_exists(spark, first_seen_path) else feed
        first_seen = refresh_first_seen(spark, new_rows, first_seen_path)
    wow_path = f"{out_dir}/week_over_week"
    replace_partitions(with_literal(week_over_week(feed, messages, run), "report_date", run), wow_path, PARTITION)
    stored = spark.read.parquet(wow_path).filter(F.col("report_date") == F.lit(run))
    wow = stored.select("metric", "value", "week_ago", "change_pct")
    replace_partitions(
        with_literal(report_series(feed, messages, run, first_seen), "report_date", run), f"{out_dir}/report_series", PARTITION
    )
    replace_partitions(report_text(wow, run), f"{out_dir}/report_text", PARTITION)
    return stored.select(F.col("report_date").cast("date"), "metric", "value", "week_ago", "change_pct")
