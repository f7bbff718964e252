"""Streams against batch: closed buckets, late rows, restarts, alerts and the summary."""

import os
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedpulse.operators import monitoring
from feedpulse.plans import etl_jobs
from feedpulse.sources.logs import read_feed, read_messages, read_summary_table, stream_feed, stream_messages
from feedpulse.streaming import alerts as stream_alerts
from feedpulse.streaming import buckets
from feedpulse.streaming import summary as stream_summary

START = datetime(2025, 2, 3, tzinfo=timezone.utc)
END = datetime(2025, 3, 3, tzinfo=timezone.utc)
LATE = timedelta(hours=2)


def _split(df, folder, pieces):
    """Write ``df`` (stored order kept) as ``pieces`` files that arrive one per batch."""
    pdf = df.toPandas()
    pdf["time"] = pdf["time"].dt.tz_localize("UTC")
    for name, kind in df.dtypes:
        if kind in ("bigint", "int"):
            pdf[name] = pdf[name].astype("Int64" if kind == "bigint" else "Int32")
    os.makedirs(folder, exist_ok=True)
    size = -(-len(pdf) // pieces)
    for i in range(pieces):
        pdf.iloc[i * size:(i + 1) * size].to_parquet(
            f"{folder}/part-{i:03d}.parquet", index=False, coerce_timestamps="us", allow_truncated_timestamps=True
        )
    return pdf


def _late_flags(pdf):
    """Rows more than two hours older than the greatest earlier kept row."""
    flags, top = [], None
    for t in pdf["time"]:
        late = top is not None and t < top - LATE
        flags.append(late)
        if not late:
            top = t if top is None else max(top, t)
    return pd.Series(flags, index=pdf.index)


@pytest.fixture(scope="module")
def feed_files(spark, sf_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed-arrivals"))
    rows = read_feed(spark, sf_dir).limit(30_000)
    pdf = _split(rows, folder, 12)
    return folder, pdf


def _check_against_batch(got, pdf):
    """Emitted buckets follow the closing rule, equal batch where no row was late and
    lie between the batch counts without and with the late rows elsewhere."""
    assert not got["ts"].duplicated().any()
    pdf = pdf[(pdf["time"] >= START) & (pdf["time"] < END)].copy()
    pdf["late"] = _late_flags(pdf)
    pdf["ts"] = pdf["time"].dt.floor("15min").dt.tz_localize(None)
    kept_max = pdf.loc[~pdf["late"], "time"].max().tz_localize(None)
    closed = set(pdf.loc[pdf["ts"] + timedelta(minutes=15) <= kept_max - LATE, "ts"])

    def counts(frame):
        g = frame.groupby("ts")
        return pd.DataFrame({"views": g["action"].apply(lambda a: (a == "view").sum()), "users": g["user_id"].nunique()})

    with_late, without = counts(pdf), counts(pdf[~pdf["late"]])
    late_buckets = set(pdf.loc[pdf["late"], "ts"])
    got = got.set_index("ts")
    assert set(got.index) <= closed
    for ts in closed - late_buckets:
        assert ts in got.index
        assert got.loc[ts, "views"] == with_late.loc[ts, "views"]
        assert got.loc[ts, "users_feed"] == with_late.loc[ts, "users"]
    for ts in late_buckets & set(got.index):
        low = without.loc[ts, "views"] if ts in without.index else 0
        assert low <= got.loc[ts, "views"] <= with_late.loc[ts, "views"]


def test_closed_buckets_equal_batch_without_late_rows(spark, feed_files, tmp_path):
    folder, pdf = feed_files
    stream = buckets.feed_bucket_stream(stream_feed(spark, folder, max_files_per_trigger=1), "2 hours", False, START, END)
    buckets.run_to_table(stream, f"{tmp_path}/t", f"{tmp_path}/c")
    got = buckets.read_emitted(spark, f"{tmp_path}/t", buckets.FEED_BUCKET_COLUMNS).toPandas()
    _check_against_batch(got, pdf)


def test_restart_adds_no_duplicates(spark, feed_files, tmp_path):
    folder, pdf = feed_files
    files = sorted(os.listdir(folder))
    first = tmp_path / "arrive"
    first.mkdir()
    for name in files[:5]:
        os.link(f"{folder}/{name}", first / name)
    stream = lambda: buckets.feed_bucket_stream(stream_feed(spark, str(first), max_files_per_trigger=2), "2 hours", False, START, END)
    buckets.run_to_table(stream(), f"{tmp_path}/t", f"{tmp_path}/c")
    for name in files[5:]:
        os.link(f"{folder}/{name}", first / name)
    buckets.run_to_table(stream(), f"{tmp_path}/t", f"{tmp_path}/c")
    restarted = buckets.read_emitted(spark, f"{tmp_path}/t", buckets.FEED_BUCKET_COLUMNS).toPandas()
    _check_against_batch(restarted, pdf)
    one_go = buckets.feed_bucket_stream(stream_feed(spark, folder, max_files_per_trigger=2), "2 hours", False, START, END)
    buckets.run_to_table(one_go, f"{tmp_path}/t2", f"{tmp_path}/c2")
    single = buckets.read_emitted(spark, f"{tmp_path}/t2", buckets.FEED_BUCKET_COLUMNS).toPandas()
    assert set(restarted["ts"]) == set(single["ts"])


def test_approx_users_within_bound(spark, sf_dir, tmp_path):
    exact = buckets.feed_bucket_stream(stream_feed(spark, sf_dir, "feed_actions.parquet"), "2 hours", False, START, END)
    approx = buckets.feed_bucket_stream(stream_feed(spark, sf_dir, "feed_actions.parquet"), "2 hours", True, START, END)
    buckets.run_to_table(exact, f"{tmp_path}/e", f"{tmp_path}/ce")
    buckets.run_to_table(approx, f"{tmp_path}/a", f"{tmp_path}/ca")
    e = {r.ts: r.users_feed for r in buckets.read_emitted(spark, f"{tmp_path}/e", buckets.FEED_BUCKET_COLUMNS).collect()}
    a = {r.ts: r.users_feed for r in buckets.read_emitted(spark, f"{tmp_path}/a", buckets.FEED_BUCKET_COLUMNS).collect()}
    assert set(e) == set(a)
    for ts, n in e.items():
        assert abs(a[ts] - n) <= 0.05 * n and (n >= 100 or a[ts] == n)


def test_stream_alerts_equal_batch_verdicts_and_survive_restart(spark, sf_dir, feed_files, tmp_path):
    folder, _ = feed_files
    msg_folder = str(tmp_path / "messages")
    _split(read_messages(spark, sf_dir).withColumnRenamed("receiver_id", "reciever_id").limit(8_000), msg_folder, 6)
    out = str(tmp_path / "alerts")
    feed = lambda: stream_feed(spark, folder, max_files_per_trigger=3)
    msgs = lambda: stream_messages(spark, msg_folder, max_files_per_trigger=2)
    stream_alerts.run_stream_alerts(spark, feed(), msgs(), out, "2 hours", START, END)
    again = stream_alerts.run_stream_alerts(spark, feed(), msgs(), out, "2 hours", START, END)
    got = sorted(map(tuple, again.collect()))
    assert len(got) == len({(m, ts) for m, ts, *_ in got})
    feed_series, message_series = (spark.read.parquet(f"{out}/{log}/series") for log in ("feed", "message"))
    series = feed_series.union(message_series).select("metric", "ts", "value")
    want = monitoring.anomaly_verdicts(series).filter(F.col("is_alert") == 1).select(*stream_alerts.ALERT_COLUMNS)
    assert got == sorted(map(tuple, want.collect()))


def test_stream_summary_equals_backfill(spark, sf_dir, tmp_path):
    feed_dir, msg_dir = str(tmp_path / "f"), str(tmp_path / "m")
    _split(read_feed(spark, sf_dir), feed_dir, 5)
    _split(read_messages(spark, sf_dir).withColumnRenamed("receiver_id", "reciever_id"), msg_dir, 3)
    path = str(tmp_path / "summary")
    etl_jobs.seed_summary_table(spark, read_summary_table(spark, sf_dir), path)
    streamed = stream_summary.run_stream_daily_summary(
        spark, stream_feed(spark, feed_dir, max_files_per_trigger=2), stream_messages(spark, msg_dir, max_files_per_trigger=1),
        path, str(tmp_path / "work"), START, END,
    )
    other = str(tmp_path / "summary2")
    etl_jobs.seed_summary_table(spark, read_summary_table(spark, sf_dir), other)
    batch = etl_jobs.run_summary_backfill(spark, read_feed(spark, sf_dir), read_messages(spark, sf_dir), other, "2025-02-03", "2025-03-02")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_message_stream_equals_batch_on_buckets_without_late_rows(spark, sf_dir, tmp_path):
    folder = str(tmp_path / "messages")
    pdf = _split(read_messages(spark, sf_dir).withColumnRenamed("receiver_id", "reciever_id"), folder, 4)
    stream = buckets.message_bucket_stream(stream_messages(spark, folder, max_files_per_trigger=1), "2 hours", False, START, END)
    buckets.run_to_table(stream, f"{tmp_path}/t", f"{tmp_path}/c")
    got = buckets.read_emitted(spark, f"{tmp_path}/t", buckets.MESSAGE_BUCKET_COLUMNS).toPandas().set_index("ts")
    assert not got.index.duplicated().any()
    pdf = pdf[(pdf["time"] >= START) & (pdf["time"] < END)].copy()
    pdf["late"] = _late_flags(pdf)
    pdf["ts"] = pdf["time"].dt.floor("15min").dt.tz_localize(None)
    late_buckets = set(pdf.loc[pdf["late"], "ts"])
    grouped = pdf.groupby("ts")
    senders, sent = grouped["user_id"].nunique(), grouped["reciever_id"].count()
    for ts, row in got.iterrows():
        if ts not in late_buckets:
            assert row["users_messager"] == senders[ts] and row["messages"] == sent[ts]
