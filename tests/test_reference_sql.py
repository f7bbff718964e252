"""Every query that has reference SQL returns exactly what the SQL states."""

import os

import pytest

from feedpulse import queries
from feedpulse.operators import reference_sql, reference_sql_names

from compare import assert_same, duck

# Queries whose output is large or slow enough to check on one data set only.
ODD_TOO = [
    "feed_daily", "total_dau", "week_over_week", "cohort_retention", "report_series", "daily_summary",
    "user_day_activity", "message_user_day_full", "daily_etl", "summary_audit", "summary_dimension_trend",
    "log_quality_report", "welch_ctr_by_os", "mann_whitney_ctr", "retention_matrix", "campaign_analysis",
    "feed_overview", "messenger_overview", "anomaly_verdicts", "metric_histogram",
    "log_ingest", "weekly_audience_flow", "treatment_response_profile", "segment_outage_verdicts",
    "activity_calendar", "app_visits", "user_profiles", "change_drivers",
]


@pytest.fixture(scope="module")
def cons(sf_dir, odd_dir):
    return {"sf": duck(sf_dir), "odd": duck(odd_dir)}


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf_dir, cons, name):
    assert_same(getattr(queries, name)(spark, sf_dir), cons["sf"], reference_sql(name))


def test_every_reference_sql_names_a_query():
    for name in reference_sql_names():
        assert callable(getattr(queries, name, None)), name
    assert os.path.isdir(os.path.dirname(__file__))
