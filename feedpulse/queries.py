"""Named queries over a folder of tables, each a function of (spark, tables_dir).

``tables_dir`` holds ``feed_actions.parquet``, ``message_actions.parquet`` and
``activity_summary.parquet``.  Each function reads what it needs and calls the operator
with the parameters a product team runs by default for this data set (the four weeks
from 2025-02-03 to 2025-03-02, an A/B test week of 2025-02-24 to 2025-03-02).
Jobs that write tables keep them in a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import (
    audience,
    dashboards,
    drivers,
    etl,
    experiments,
    inference,
    monitoring,
    profiles,
    quality,
    reporting,
    resampling,
    summary,
    visits,
)
from feedpulse.plans import alert_job, audience_job, etl_jobs, ingest_job, quality_job, readout_job, report_job
from feedpulse.session import new_work_dir, small_tasks, stored
from feedpulse.sources.logs import (
    FEED_TABLE,
    MESSAGE_TABLE,
    read_feed,
    read_messages,
    read_summary_table,
    stream_feed,
    stream_messages,
)
from feedpulse.streaming import alerts as stream_alert_job
from feedpulse.streaming import buckets
from feedpulse.streaming.activity_calendar import run_activity_calendar
from feedpulse.streaming import summary as stream_summary
from feedpulse.streaming.first_seen import run_stream_first_seen

RUN_DATE = date(2025, 3, 3)
ETL_DAY = date(2025, 3, 2)
NOW = datetime(2025, 3, 2, 15, 20, tzinfo=timezone.utc)
MORNING = datetime(2025, 2, 24, 6, 15, tzinfo=timezone.utc)
WITHDRAWN_USERS, WITHDRAWN_DATES = [4108266417, 4390551208], [date(2025, 2, 16)]
LOG_FIRST, LOG_LAST = date(2025, 2, 3), date(2025, 3, 2)
PRE_FIRST, PRE_LAST = date(2025, 2, 17), date(2025, 2, 23)
TEST_FIRST, TEST_LAST = date(2025, 2, 24), date(2025, 3, 2)
CAMPAIGN_FIRST, CAMPAIGN_LAST = date(2025, 2, 17), date(2025, 2, 19)
COHORT_FIRST, COHORT_LAST = date(2025, 2, 4), date(2025, 2, 23)
DASHBOARD_URL = "https://dashboards.example.com/feed-monitoring"


# Daily report -------------------------------------------------------------------------


def total_dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users active in the feed or as message senders per day, R-8 to R-1."""
    return reporting.total_dau(read_feed(spark, tables_dir), read_messages(spark, tables_dir), RUN_DATE)


def total_dau_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """total_dau counted with an HLL sketch, for traffic where exact sets are too costly."""
    return reporting.total_dau(read_feed(spark, tables_dir), read_messages(spark, tables_dir), RUN_DATE, approx=True)


def feed_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed DAU and pooled CTR per day, R-8 to R-1."""
    return reporting.feed_daily(read_feed(spark, tables_dir), RUN_DATE)


def action_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed events per day and action value as stored, R-8 to R-1."""
    return reporting.action_daily(read_feed(spark, tables_dir), RUN_DATE)


def message_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and messages per sender (2 places) per day, R-8 to R-1."""
    return reporting.message_daily(read_messages(spark, tables_dir), RUN_DATE)


def overlap_dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who used the feed and sent a message on the same day, R-8 to R-1."""
    return reporting.overlap_dau(read_feed(spark, tables_dir), read_messages(spark, tables_dir), RUN_DATE)


def user_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First feed day and time of every (user, source) over all history."""
    return reporting.user_first_seen(read_feed(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users first seen on R-7, active per later day and source."""
    return reporting.cohort_retention(read_feed(spark, tables_dir), RUN_DATE)


def weekly_audience_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, retained, returned and lost users of every week."""
    return reporting.weekly_audience_flow(read_feed(spark, tables_dir), read_messages(spark, tables_dir), RUN_DATE)


def week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven headline metrics on R-1 against R-8 with percentage change."""
    return reporting.week_over_week(read_feed(spark, tables_dir), read_messages(spark, tables_dir), RUN_DATE)


def change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user segment's contribution to the change in views, likes and CTR from R-8 to R-1."""
    return drivers.change_drivers(read_feed(spark, tables_dir), RUN_DATE)


def report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The morning digest text built from week_over_week."""
    return reporting.report_text(week_over_week(spark, tables_dir), RUN_DATE)


def report_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-day series behind the report's chart panels."""
    return reporting.report_series(read_feed(spark, tables_dir), read_messages(spark, tables_dir), RUN_DATE)


# Daily ETL ----------------------------------------------------------------------------


def feed_user_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes and views per user and attribute set on the ETL day."""
    return etl.feed_user_day(read_feed(spark, tables_dir), ETL_DAY)


def message_user_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent and received message counters of users who did both on the ETL day."""
    return etl.message_user_day(read_messages(spark, tables_dir), ETL_DAY)


def message_user_day_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """message_user_day keeping send-only and receive-only users."""
    return etl.message_user_day(read_messages(spark, tables_dir), ETL_DAY, how="full")


def user_day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed and messenger counters side by side per user and attribute set."""
    return etl.user_day_activity(read_feed(spark, tables_dir), read_messages(spark, tables_dir), ETL_DAY)


def dimension_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day's six counters summed per OS value."""
    return etl.dimension_slice(user_day_activity(spark, tables_dir), "os")


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day's age, gender and OS slices in the long summary form."""
    return etl.daily_summary(user_day_activity(spark, tables_dir))


def daily_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load yesterday into a copy of the summary table, replacing that day; returns the table."""
    path = f"{new_work_dir(spark, 'daily_etl')}/activity_summary"
    etl_jobs.seed_summary_table(spark, read_summary_table(spark, tables_dir), path)
    return etl_jobs.run_daily_etl(spark, read_feed(spark, tables_dir), read_messages(spark, tables_dir), path, RUN_DATE)


def summary_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every day the logs cover in a copy of the summary table; returns the table."""
    path = f"{new_work_dir(spark, 'summary_backfill')}/activity_summary"
    etl_jobs.seed_summary_table(spark, read_summary_table(spark, tables_dir), path)
    return etl_jobs.run_summary_backfill(
        spark, read_feed(spark, tables_dir), read_messages(spark, tables_dir), path, LOG_FIRST, LOG_LAST
    )


def summary_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct a backfilled summary after two accounts and one day of logs are withdrawn; returns the table."""
    path = f"{new_work_dir(spark, 'summary_restatement')}/activity_summary"
    feed, messages = read_feed(spark, tables_dir), read_messages(spark, tables_dir)
    etl_jobs.seed_summary_table(spark, read_summary_table(spark, tables_dir), path)
    etl_jobs.run_summary_backfill(spark, feed, messages, path, LOG_FIRST, LOG_LAST)
    return etl_jobs.run_summary_restatement(spark, feed, messages, path, LOG_FIRST, LOG_LAST, WITHDRAWN_USERS, WITHDRAWN_DATES)


def _clean_logs(spark: SparkSession, tables_dir: str) -> str:
    out = new_work_dir(spark, "log_ingest")
    ingest_job.ingest_log(spark, read_feed(spark, tables_dir), "feed", out, LOG_FIRST, LOG_LAST)
    ingest_job.ingest_log(spark, read_messages(spark, tables_dir), "message", out, LOG_FIRST, LOG_LAST)
    return out


def log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both raw logs into clean tables by date; returns all rows held, those set aside marked."""
    return ingest_job.all_ingested(spark, _clean_logs(spark, tables_dir)).withColumnRenamed("receiver_id", "reciever_id")


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per user, settled from the clean tables of both logs."""
    out = _clean_logs(spark, tables_dir)
    return profiles.user_profiles(*[ingest_job.read_clean(spark, out, log) for log in ("feed", "message")])


# Summary table checks -----------------------------------------------------------------


def summary_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load history of the summary table per date: gaps, repeats, conflicting copies."""
    return summary.summary_audit(read_summary_table(spark, tables_dir))


def summary_dimension_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, likes, CTR per dimension value with change against a week earlier."""
    return summary.summary_dimension_trend(read_summary_table(spark, tables_dir))


def summary_dimension_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter totals per day and dimension of the summary table."""
    return summary.summary_dimension_totals(read_summary_table(spark, tables_dir))


# Experiments --------------------------------------------------------------------------

PAIRS = ((1, 2), (0, 3))


def _test_units(spark: SparkSession, tables_dir: str, groups=(1, 2)) -> DataFrame:
    return experiments.user_ctr(read_feed(spark, tables_dir), TEST_FIRST, TEST_LAST, groups)


def user_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The experiment unit table: likes, views, CTR per group and user in the test week."""
    return _test_units(spark, tables_dir)


def experiment_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users in the pre week overall and per experiment group."""
    return experiments.experiment_audience(read_feed(spark, tables_dir), PRE_FIRST, PRE_LAST)


def group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean user CTR and pooled CTR per group, pre and test week."""
    return experiments.group_summary(read_feed(spark, tables_dir), (PRE_FIRST, PRE_LAST), (TEST_FIRST, TEST_LAST))


def smoothed_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User CTR shrunk toward the own group's pooled CTR (alpha 5)."""
    return experiments.smoothed_ctr(_test_units(spark, tables_dir), alpha=5.0)


def bucket_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled CTR of 50 hashed user buckets per group."""
    return experiments.bucket_ctr(_test_units(spark, tables_dir), buckets=50)


def linearized_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes minus control pooled CTR times views, for pairs 1-2 and 0-3."""
    return experiments.linearized_likes(_test_units(spark, tables_dir, (0, 1, 2, 3)), PAIRS)


def metric_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User CTR of groups 1 and 2 in 30 shared equal-width bins."""
    return experiments.metric_histogram(_test_units(spark, tables_dir), "ctr", "exp_group", bins=30)


def treatment_response_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who liked more and less in the test week than before, and their attributes."""
    return experiments.treatment_response_profile(read_feed(spark, tables_dir), (PRE_FIRST, PRE_LAST), (TEST_FIRST, TEST_LAST), (1, 2))


def experiment_daily_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily users, likes, views and CTR per experiment group."""
    return experiments.experiment_daily_ctr(read_feed(spark, tables_dir), PRE_FIRST, TEST_LAST)


def _welch(units: DataFrame, value: str, metric: str, control: int = 1, treatment: int = 2) -> DataFrame:
    out = inference.welch_test(units, value, "exp_group", control, treatment)
    return out.select(F.lit(metric).alias("metric"), *inference.WELCH_COLUMNS)


def _mann_whitney(units: DataFrame, value: str, metric: str, control: int = 1, treatment: int = 2) -> DataFrame:
    out = inference.mann_whitney_test(units, value, "exp_group", control, treatment)
    return out.select(F.lit(metric).alias("metric"), *inference.MANN_WHITNEY_COLUMNS)


def welch_ttest_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch t-test of user CTR, group 1 against 2, test week."""
    return _welch(_test_units(spark, tables_dir), "ctr", "ctr")


def welch_ttest_pre_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same Welch test in the pre week, as a balance check."""
    units = experiments.user_ctr(read_feed(spark, tables_dir), PRE_FIRST, PRE_LAST, (1, 2))
    return _welch(units, "ctr", "ctr")


def mann_whitney_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mann-Whitney test of user CTR, group 1 against 2, test week."""
    return _mann_whitney(_test_units(spark, tables_dir), "ctr", "ctr")


def welch_ttest_smoothed_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch test of smoothed user CTR."""
    return _welch(smoothed_ctr(spark, tables_dir), "smoothed_ctr", "smoothed_ctr")


def mann_whitney_smoothed_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mann-Whitney test of smoothed user CTR."""
    return _mann_whitney(smoothed_ctr(spark, tables_dir), "smoothed_ctr", "smoothed_ctr")


def welch_ttest_bucket_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch test over the 50 hashed buckets per group."""
    return _welch(bucket_ctr(spark, tables_dir), "bucket_ctr", "bucket_ctr")


def mann_whitney_bucket_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mann-Whitney test over the 50 hashed buckets per group."""
    return _mann_whitney(bucket_ctr(spark, tables_dir), "bucket_ctr", "bucket_ctr")


def welch_ttest_linearized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch tests of linearized likes and of CTR for pairs 1-2 and 0-3."""
    units = stored(_test_units(spark, tables_dir, (0, 1, 2, 3)), new_work_dir(spark, "units"))
    lin = experiments.linearized_likes(units, PAIRS)
    parts = []
    for control, treatment in PAIRS:
        pair = lin.filter((F.col("control_group") == control) & (F.col("treatment_group") == treatment))
        parts.append(_welch(pair, "linearized_likes", "linearized_likes", control, treatment))
        parts.append(_welch(units, "ctr", "ctr", control, treatment))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def welch_ctr_by_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch test of user CTR within each OS segment."""
    units = experiments.user_ctr(read_feed(spark, tables_dir), TEST_FIRST, TEST_LAST, (1, 2), by=["os"])
    out = inference.welch_test(units, "ctr", "exp_group", 1, 2, by=["os"])
    return out.select("os", *inference.WELCH_COLUMNS)


def poisson_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap pooled CTR per group: 2,000 seeded Poisson(1) replicates."""
    return resampling.poisson_bootstrap(_test_units(spark, tables_dir), replicates=2000, seed=42)


def bootstrap_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treatment minus control bootstrap CTR: mean, range, 95% interval."""
    return resampling.bootstrap_difference(poisson_bootstrap(spark, tables_dir), 1, 2)


def aa_pvalues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A/A split check: Welch p-values of 10,000 seeded draws of 500 users from groups 2 and 3."""
    units = experiments.user_ctr(read_feed(spark, tables_dir), PRE_FIRST, PRE_LAST, (2, 3))
    return resampling.aa_pvalues(units, 2, 3, replicates=10_000, k=500, seed=42)


def aa_false_positive_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of A/A p-values at or below 0.05."""
    return resampling.aa_false_positive_rate(aa_pvalues(spark, tables_dir), 0.05)


def aa_pvalue_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A/A p-values in twenty equal bins."""
    return resampling.aa_pvalue_histogram(aa_pvalues(spark, tables_dir), 20)


# Monitoring ---------------------------------------------------------------------------


def feed_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed metrics per closed 15-minute bucket since yesterday's midnight."""
    return monitoring.feed_buckets(read_feed(spark, tables_dir), NOW)


def message_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messenger metrics per closed 15-minute bucket since yesterday's midnight."""
    return monitoring.message_buckets(read_messages(spark, tables_dir), NOW)


def feed_buckets_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """feed_buckets with empty buckets present as zeros."""
    return monitoring.feed_buckets_filled(read_feed(spark, tables_dir), NOW)


def metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six monitored metrics in long form."""
    return monitoring.metric_series(read_feed(spark, tables_dir), read_messages(spark, tables_dir), NOW)


def anomaly_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling three-sigma bands of the monitored metrics, centred smoothing."""
    return monitoring.anomaly_bands(metric_series(spark, tables_dir), a=3.0, n=6)


def latest_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the latest closed bucket of each metric."""
    return monitoring.latest_anomalies(anomaly_bands(spark, tables_dir))


def alert_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value and changes (previous bucket, a day earlier) of alerting metrics."""
    series = metric_series(spark, tables_dir)
    return monitoring.alert_context(series, monitoring.latest_anomalies(monitoring.anomaly_bands(series)))


def alert_context_at_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """alert_context on a Monday morning, when the rise of traffic sets off alerts."""
    series = monitoring.metric_series(read_feed(spark, tables_dir), read_messages(spark, tables_dir), MORNING)
    return monitoring.alert_context(series, monitoring.latest_anomalies(monitoring.anomaly_bands(series)))


def alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notification text per alert."""
    return monitoring.alert_messages(alert_context(spark, tables_dir), DASHBOARD_URL)


def alert_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value and band series of alerting metrics, for their charts."""
    bands = anomaly_bands(spark, tables_dir)
    return monitoring.alert_chart_series(bands, monitoring.latest_anomalies(bands))


def anomaly_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detector replayed over all history, past rows only."""
    series = monitoring.metric_series(read_feed(spark, tables_dir), read_messages(spark, tables_dir))
    return monitoring.anomaly_verdicts(series, a=3.0, n=6)


def segment_anomaly_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detector replayed per OS segment."""
    feed = read_feed(spark, tables_dir).filter(F.col("os").isNotNull())
    messages = read_messages(spark, tables_dir).filter(F.col("os").isNotNull())
    series = monitoring.metric_series(feed, messages, by=["os"])
    return monitoring.anomaly_verdicts(series, a=3.0, n=6, by=["os"])


def segment_outage_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for every bucket of every platform, silent ones as zero."""
    return monitoring.segment_outage_verdicts(read_feed(spark, tables_dir), read_messages(spark, tables_dir), LOG_FIRST, LOG_LAST)


def feed_today(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's feed per closed bucket and in total."""
    return monitoring.feed_today(read_feed(spark, tables_dir), NOW)


# Dashboards and data quality ----------------------------------------------------------


def feed_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed DAU, views, likes, CTR per day, overall and per user attribute."""
    with small_tasks(spark):
        return stored(dashboards.feed_overview(read_feed(spark, tables_dir), LOG_FIRST, LOG_LAST), new_work_dir(spark, "overview"))


def messenger_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders, messages, messages per sender per day, overall and per attribute."""
    with small_tasks(spark):
        return stored(dashboards.messenger_overview(read_messages(spark, tables_dir), LOG_FIRST, LOG_LAST), new_work_dir(spark, "overview"))


def audience_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users of every day, week and four weeks per attribute, from stored daily states."""
    states = audience_job.run_audience_states(
        spark, read_feed(spark, tables_dir), read_messages(spark, tables_dir), new_work_dir(spark, "audience"), LOG_FIRST, LOG_LAST
    )
    return audience.audience_periods(states, LOG_LAST)


def app_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and length of visits per day, from a stored table of all visits."""
    found = visits.user_visits(read_feed(spark, tables_dir), read_messages(spark, tables_dir), LOG_FIRST, LOG_LAST)
    return visits.daily_visits(stored(found, new_work_dir(spark, "visits")))


def new_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New (user, source) pairs per first-seen day."""
    return dashboards.new_users_daily(read_feed(spark, tables_dir))


def retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily cohort's retention by days since first visit."""
    return dashboards.retention_matrix(read_feed(spark, tables_dir))


def campaign_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users acquired in the ad campaign against other new users."""
    return dashboards.campaign_analysis(
        read_feed(spark, tables_dir), (CAMPAIGN_FIRST, CAMPAIGN_LAST), (COHORT_FIRST, COHORT_LAST)
    )


def log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeats, missing attributes and unknown values per log and day, stored and read back."""
    return quality_job.run_log_quality(
        spark, read_feed(spark, tables_dir), read_messages(spark, tables_dir), new_work_dir(spark, "log-quality")
    )


def attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per day whose rows carry more than one attribute set."""
    return quality.attribute_conflicts(read_feed(spark, tables_dir))


def sample_ratio_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square test that the experiment groups got equal shares of users."""
    return experiments.sample_ratio_mismatch(read_feed(spark, tables_dir), TEST_FIRST, TEST_LAST)


# Scheduled jobs -----------------------------------------------------------------------


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The morning report job for the run date; returns its week-over-week rows."""
    out = new_work_dir(spark, "daily_report")
    return report_job.run_daily_report(spark, read_feed(spark, tables_dir), read_messages(spark, tables_dir), out, RUN_DATE)


def anomaly_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen-minute alert job at now; returns the alerting rows."""
    out = new_work_dir(spark, "anomaly_check")
    return alert_job.run_anomaly_check(
        spark, read_feed(spark, tables_dir), read_messages(spark, tables_dir), out, NOW, dashboard_url=DASHBOARD_URL
    )


def experiment_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The experiment readout job: every test of the A/B test in one stored table."""
    out = new_work_dir(spark, "experiment_readout")
    return readout_job.run_experiment_readout(
        spark, read_feed(spark, tables_dir), out, (PRE_FIRST, PRE_LAST), (TEST_FIRST, TEST_LAST), 1, 2, PAIRS
    )


# Streams ------------------------------------------------------------------------------

STREAM_START = datetime(2025, 2, 3, tzinfo=timezone.utc)
STREAM_END = datetime(2025, 3, 3, tzinfo=timezone.utc)
LATENESS = "2 hours"


#: Log files a keyed table takes in per batch, so that a first run need not hold all history at once.
FILES_PER_BATCH = 500


def _feed_stream(spark: SparkSession, tables_dir: str, files: int | None = None) -> DataFrame:
    return stream_feed(spark, tables_dir, f"{FEED_TABLE}.parquet", files)


def _message_stream(spark: SparkSession, tables_dir: str, files: int | None = None) -> DataFrame:
    return stream_messages(spark, tables_dir, f"{MESSAGE_TABLE}.parquet", files)


def stream_feed_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed bucket metrics from the feed log read as a stream."""
    out = new_work_dir(spark, "stream_feed_buckets")
    stream = buckets.feed_bucket_stream(_feed_stream(spark, tables_dir), LATENESS, False, STREAM_START, STREAM_END)
    buckets.run_to_table(stream, f"{out}/buckets", f"{out}/_checkpoint")
    return buckets.read_emitted(spark, f"{out}/buckets", buckets.FEED_BUCKET_COLUMNS)


def stream_feed_buckets_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """stream_feed_buckets with HLL-estimated users."""
    out = new_work_dir(spark, "stream_feed_buckets_approx")
    stream = buckets.feed_bucket_stream(_feed_stream(spark, tables_dir), LATENESS, True, STREAM_START, STREAM_END)
    buckets.run_to_table(stream, f"{out}/buckets", f"{out}/_checkpoint")
    return buckets.read_emitted(spark, f"{out}/buckets", buckets.FEED_BUCKET_COLUMNS)


def stream_message_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messenger bucket metrics from the message log read as a stream."""
    out = new_work_dir(spark, "stream_message_buckets")
    stream = buckets.message_bucket_stream(_message_stream(spark, tables_dir), LATENESS, False, STREAM_START, STREAM_END)
    buckets.run_to_table(stream, f"{out}/buckets", f"{out}/_checkpoint")
    return buckets.read_emitted(spark, f"{out}/buckets", buckets.MESSAGE_BUCKET_COLUMNS)


def stream_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts judged as buckets close on both log streams."""
    out = new_work_dir(spark, "stream_alerts")
    return stream_alert_job.run_stream_alerts(
        spark, _feed_stream(spark, tables_dir), _message_stream(spark, tables_dir), out, LATENESS, STREAM_START, STREAM_END
    )


def stream_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First feed day per user and source, kept from the feed log read as a stream."""
    return run_stream_first_seen(spark, _feed_stream(spark, tables_dir, FILES_PER_BATCH), new_work_dir(spark, "stream_first_seen"))


def activity_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's active feed days as one row, kept from the feed log read as a stream."""
    return run_activity_calendar(spark, _feed_stream(spark, tables_dir, FILES_PER_BATCH), new_work_dir(spark, "activity_calendar"))


def stream_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary table kept current from the logs read as streams."""
    out = new_work_dir(spark, "stream_daily_summary")
    path = f"{out}/activity_summary"
    etl_jobs.seed_summary_table(spark, read_summary_table(spark, tables_dir), path)
    logs = [open_log(spark, tables_dir, FILES_PER_BATCH) for open_log in (_feed_stream, _message_stream)]
    return stream_summary.run_stream_daily_summary(spark, *logs, path, out, STREAM_START, STREAM_END)
