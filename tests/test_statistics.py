"""Hand-computed fixtures for the tests, transforms, hashing and random draws."""

import math
import struct

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from feedpulse.functions.distributions import normal_two_sided, t_two_sided
from feedpulse.functions.hashing import hash_bucket, poisson_cdf, poisson_weight, seeded_uniform
from feedpulse.operators import experiments, inference

CONTROL = [(1, 10), (2, 10), (3, 10), (4, 10)]
TREATMENT = [(2, 10), (6, 20), (4, 10), (18, 30)]


@pytest.fixture(scope="module")
def units(spark):
    rows = [(1, 100 + i, l, v) for i, (l, v) in enumerate(CONTROL)] + [(2, 200 + i, l, v) for i, (l, v) in enumerate(TREATMENT)]
    df = spark.createDataFrame(rows, "exp_group int, user_id bigint, likes bigint, views bigint")
    return df.withColumn("ctr", F.col("likes") / F.col("views"))


def test_t_tail_values():
    assert t_two_sided(1.0, 1.0) == pytest.approx(0.5, abs=1e-12)
    assert t_two_sided(2.228139, 10.0) == pytest.approx(0.05, abs=1e-6)
    assert normal_two_sided(1.959963985) == pytest.approx(0.05, abs=1e-9)


def test_welch_on_ctr(units):
    row = inference.welch_test(units, "ctr", "exp_group", 1, 2).collect()[0]
    assert row.t == pytest.approx(-1.167748, abs=1e-6)
    assert row.df == pytest.approx(5.584615, abs=1e-6)
    assert row.p_value == pytest.approx(0.290334, abs=1e-6)


def test_mann_whitney_on_ctr(units):
    row = inference.mann_whitney_test(units, "ctr", "exp_group", 1, 2).collect()[0]
    assert row.u_stat == pytest.approx(4.5)
    assert row.z == pytest.approx(0.881917, abs=1e-6)
    assert row.p_value == pytest.approx(0.377822, abs=1e-6)


def test_mann_whitney_range_split_does_not_change_result(spark):
    # Many ties and several ranges: the distributed running sum must equal brute force.
    rows = [(1 + (i % 2), i, float((i * 7) % 13)) for i in range(400)]
    df = spark.createDataFrame(rows, "exp_group int, user_id bigint, v double")
    a = [r[2] for r in rows if r[0] == 1]
    b = [r[2] for r in rows if r[0] == 2]
    u = sum(sum(1.0 for y in b if y < x) + 0.5 * sum(1.0 for y in b if y == x) for x in a)
    for buckets in (1, 4, 64):
        row = inference.mann_whitney_test(df, "v", "exp_group", 1, 2, range_buckets=buckets).collect()[0]
        assert row.u_stat == pytest.approx(u)


def test_welch_null_rules(spark):
    df = spark.createDataFrame([(1, 1, 0.5), (2, 2, 0.5), (2, 3, 0.5)], "exp_group int, user_id bigint, ctr double")
    row = inference.welch_test(df, "ctr", "exp_group", 1, 2).collect()[0]
    assert row.n_control == 1 and row.t is None and row.p_value is None
    empty = inference.welch_test(df.limit(0), "ctr", "exp_group", 1, 2).collect()
    assert len(empty) == 1 and empty[0].n_control == 0 and empty[0].mean_control is None


def test_smoothed_and_linearized(units):
    sm = {r.user_id: r.smoothed_ctr for r in experiments.smoothed_ctr(units, 5.0).collect()}
    assert [round(sm[100 + i], 6) for i in range(4)] == [0.15, 0.216667, 0.283333, 0.35]
    assert [round(sm[200 + i], 6) for i in range(4)] == [0.27619, 0.325714, 0.409524, 0.57551]
    lin = experiments.linearized_likes(units, [(1, 2)])
    got = {r.user_id: r.linearized_likes for r in lin.collect()}
    assert [round(got[100 + i], 6) for i in range(4)] == [-1.5, -0.5, 0.5, 1.5]
    assert [round(got[200 + i], 6) for i in range(4)] == [-0.5, 1.0, 1.5, 10.5]
    row = inference.welch_test(lin, "linearized_likes", "exp_group", 1, 2).collect()[0]
    assert row.t == pytest.approx(-1.212678, abs=1e-6)
    assert row.df == pytest.approx(3.399881, abs=1e-6)
    assert row.p_value == pytest.approx(0.302731, abs=1e-6)


def test_hash_buckets_match_xxh64(spark):
    ids = [0, 1, 2, 3, 4, 5, -1, 5000000743, 2**62 + 17, -(2**63)]
    df = spark.createDataFrame([(i,) for i in ids], "user_id bigint")
    got = [r.b for r in df.select(hash_bucket(F.col("user_id"), 50).alias("b")).collect()]
    want = [xxhash.xxh64_intdigest(struct.pack("<q", i), seed=0) % 50 for i in ids]
    assert got == want


def test_seeded_uniform_and_poisson(spark):
    df = spark.createDataFrame([(7, 0)], "r int, u bigint")
    x = df.select(seeded_uniform(42, F.col("r"), F.col("u")).alias("x")).collect()[0].x
    assert x == pytest.approx(0.0742577893613956, abs=1e-15)
    cdf = poisson_cdf(1.0)
    assert cdf[0] == pytest.approx(math.exp(-1)) and cdf[-1] == 1.0
    grid = spark.range(0, 200_000).select((F.col("id") / 200_000.0).alias("x"))
    stats = grid.select(poisson_weight(F.col("x")).alias("w")).agg(F.avg("w"), F.variance("w")).collect()[0]
    assert stats[0] == pytest.approx(1.0, abs=0.01) and stats[1] == pytest.approx(1.0, abs=0.02)


def test_chi_square_tail_values():
    from feedpulse.functions.distributions import chi2_upper

    assert chi2_upper(3.841459, 1) == pytest.approx(0.05, abs=1e-6)
    assert chi2_upper(9.487729, 4) == pytest.approx(0.05, abs=1e-6)
    assert chi2_upper(0.5, 4) == pytest.approx(math.exp(-0.25) * (1 + 0.25), abs=1e-12)


def test_sample_ratio_mismatch_flags_an_uneven_split(spark):
    from datetime import datetime, timezone

    from feedpulse.sources.logs import FEED_SCHEMA

    t = datetime(2025, 2, 25, 12, tzinfo=timezone.utc)
    # Made-up split: group 0 got twice the users of group 1.
    rows = [(i, t, "view", 0 if i < 200 else 1, "ads", 20, 0, "iOS") for i in range(300)]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    out = {r.exp_group: r for r in experiments.sample_ratio_mismatch(feed, "2025-02-24", "2025-03-02", (0, 1)).collect()}
    assert out[0].users == 200 and out[1].expected_users == 150.0
    assert out[0].chi2 == pytest.approx(2 * 50**2 / 150)
    assert out[0].p_value < 1e-6 and out[0].df == 1


def test_auto_histogram_bins(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    vals = rng.normal(size=2000)
    df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(vals)], "exp_group int, user_id bigint, v double")
    out = experiments.metric_histogram(df, "v", "exp_group", bins="auto").collect()
    assert sum(r.units for r in out) == 2000
    assert abs(len(out) - len(np.histogram_bin_edges(vals, bins="auto")) + 1) <= 2


def test_mann_whitney_equals_brute_force_on_many_distinct_values(spark):
    # made-up units: values spread over 60,000 distinct numbers, with some ties
    rng = np.random.default_rng(3)
    control, treatment = rng.integers(0, 60_000, 30_000) / 7.0, rng.integers(0, 61_000, 30_000) / 7.0
    frame = pd.DataFrame({"exp_group": [1] * len(control) + [2] * len(treatment), "v": np.concatenate([control, treatment])})
    ordered = np.sort(treatment)
    below, upto = np.searchsorted(ordered, control, "left"), np.searchsorted(ordered, control, "right")
    expected = float((below + (upto - below) / 2).sum())
    df = spark.createDataFrame(frame).repartition(8)
    for _ in range(3):
        assert inference.mann_whitney_test(df, "v", "exp_group", 1, 2).first()["u_stat"] == expected
