"""Physical plan checks: pushed filters, pruned columns, no row-at-a-time Python."""

from feedpulse import queries


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_and_columns_reach_the_scan(spark, sf_dir):
    plan = _plan(queries.feed_daily(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in plan
    assert "ReadSchema: struct<user_id:bigint,time:timestamp,action:string>" in plan


def test_no_row_at_a_time_python(spark, sf_dir):
    for name in ["welch_ttest_ctr", "mann_whitney_ctr", "poisson_bootstrap", "daily_summary", "anomaly_verdicts"]:
        plan = _plan(getattr(queries, name)(spark, sf_dir))
        assert "BatchEvalPython" not in plan, name


def test_summary_slices_share_one_aggregation(spark, sf_dir):
    plan = _plan(queries.daily_summary(spark, sf_dir))
    assert plan.count("Generate inline") == 1


def test_results_do_not_depend_on_session_time_zone(spark, sf_dir):
    from pyspark.sql import functions as F

    def snapshot(name):
        df = getattr(queries, name)(spark, sf_dir)
        cols = [F.unix_micros(F.col(c)).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)

    names = ["feed_daily", "feed_buckets", "anomaly_verdicts", "cohort_retention", "daily_summary"]
    utc = {n: snapshot(n) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for n in names:
            assert snapshot(n) == utc[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
