"""The maintained first-seen table equals first-seen over the whole log."""

import uuid

from pyspark.sql import functions as F

from feedpulse.operators import dashboards, reporting
from feedpulse.plans.first_seen_job import read_first_seen, refresh_first_seen
from feedpulse.plans.report_job import run_daily_report
from feedpulse.session import shared_dir
from feedpulse.sources.logs import FEED_SCHEMA, read_feed, read_messages, stream_feed
from feedpulse.streaming.first_seen import first_seen_table, run_stream_first_seen


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_in_overlapping_batches_equals_full_history(spark, sf_dir):
    feed = read_feed(spark, sf_dir)
    path = f"{shared_dir(spark)}/test-first-seen-{uuid.uuid4().hex[:8]}"
    late = feed.filter(F.col("time") >= "2025-02-20")
    early = feed.filter(F.col("time") < "2025-02-25")
    refresh_first_seen(spark, late, path)
    refresh_first_seen(spark, early, path)
    refresh_first_seen(spark, late, path)
    table = read_first_seen(spark, path)
    assert _rows(table) == _rows(reporting.user_first_seen(feed).select(*table.columns))
    assert _rows(reporting.cohort_retention(feed, "2025-03-03", first_seen=table)) == _rows(
        reporting.cohort_retention(feed, "2025-03-03")
    )
    assert _rows(dashboards.retention_matrix(feed, table)) == _rows(dashboards.retention_matrix(feed))


def test_report_with_maintained_first_seen(spark, sf_dir):
    feed, msgs = read_feed(spark, sf_dir), read_messages(spark, sf_dir)
    base = f"{shared_dir(spark)}/test-report-{uuid.uuid4().hex[:8]}"
    seen = f"{base}/first_seen"
    refresh_first_seen(spark, feed.filter(F.col("time") < "2025-02-28"), seen)
    run_daily_report(spark, feed, msgs, f"{base}/a", "2025-03-03", first_seen_path=seen)
    run_daily_report(spark, feed, msgs, f"{base}/b", "2025-03-03")
    a = spark.read.parquet(f"{base}/a/report_series")
    b = spark.read.parquet(f"{base}/b/report_series")
    assert _rows(a) == _rows(b)


def test_stream_takes_in_late_rows_and_goes_on_after_a_stop(spark, sf_dir, tmp_path):
    feed = read_feed(spark, sf_dir)
    arrivals, table = f"{tmp_path}/arrivals", f"{tmp_path}/first_seen"
    stream = lambda: stream_feed(spark, arrivals, max_files_per_trigger=2)
    for part in ("time >= '2025-02-20'", "time < '2025-02-10'", "time between '2025-02-10' and '2025-02-25'"):
        feed.where(part).repartition(3).write.mode("append").parquet(arrivals)
        got = run_stream_first_seen(spark, stream(), table)
        assert _rows(got) == _rows(reporting.user_first_seen(spark.read.schema(FEED_SCHEMA).parquet(arrivals)))
    assert _rows(got) == _rows(reporting.user_first_seen(feed))
    merged = first_seen_table(spark, table).merged_up_to()
    assert _rows(run_stream_first_seen(spark, stream(), table)) == _rows(got)
    assert first_seen_table(spark, table).merged_up_to() == merged
