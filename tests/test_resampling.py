"""Seeded resampling against brute force, and independence from partitioning."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.functions.hashing import digits_to_uniform, poisson_cdf, uniform_to_digits
from feedpulse.functions import md5
from feedpulse.functions.md5 import leading_digits
from feedpulse.operators import resampling


def _uniform(seed, r, u):
    return int(hashlib.md5(f"{seed}:{r}:{u}".encode()).hexdigest()[:13], 16) / 2**52


@pytest.fixture(scope="module")
def units(spark):
    # Made-up units: 60 users in group 2, 45 in group 3, with a null CTR among them.
    rows = [(2 if i < 60 else 3, 1000 + i, i % 7, 5 + i % 11) for i in range(105)]
    df = spark.createDataFrame(rows, "exp_group int, user_id bigint, likes bigint, views bigint")
    return df.withColumn("ctr", F.when(F.col("user_id") != 1003, F.col("likes") / F.col("views")))


def test_resample_matches_brute_force(units):
    rows = units.collect()
    got = {}
    for r in resampling.resample_units(units, replicates=30, k=8, seed=7).collect():
        got.setdefault((r.replicate, r.exp_group), set()).add(r.user_id)
    for rep in range(1, 31):
        for g in (2, 3):
            ids = [x.user_id for x in rows if x.exp_group == g]
            want = sorted(ids, key=lambda u: (_uniform(7, rep, u), u))[:8]
            assert got[(rep, g)] == set(want)


def test_small_groups_are_taken_whole(units):
    sample = resampling.resample_units(units, replicates=3, k=100, seed=1)
    assert sample.count() == 3 * 105


def test_aa_pvalues_equal_welch_on_brute_force_samples(spark, units):
    from feedpulse.operators.inference import welch_test

    pool = units.filter(F.col("ctr").isNotNull())
    got = {r.replicate: r.p_value for r in resampling.aa_pvalues(units, 2, 3, replicates=20, k=10, seed=3).collect()}
    sample = resampling.resample_units(pool, replicates=20, k=10, seed=3)
    want = {r.replicate: r.p_value for r in welch_test(sample, "ctr", "exp_group", 2, 3, by=["replicate"]).collect()}
    assert set(got) == set(range(1, 21))
    for rep, p in want.items():
        assert got[rep] == pytest.approx(p, abs=1e-12)


def test_bootstrap_is_independent_of_partitioning(units):
    a = {(r.exp_group, r.replicate): r.boot_ctr for r in resampling.poisson_bootstrap(units, 50, 42, partitions=1).collect()}
    b = {(r.exp_group, r.replicate): r.boot_ctr for r in resampling.poisson_bootstrap(units.repartition(5), 50, 42, partitions=13).collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key] == pytest.approx(b[key], rel=1e-12)


def test_bootstrap_brute_force_one_replicate(units):
    cdf = poisson_cdf(1.0)
    rows = [r for r in units.collect() if r.exp_group == 2]
    w = [next(k for k, c in enumerate(cdf) if _uniform(42, 4, r.user_id) < c) for r in rows]
    want = sum(wi * r.likes for wi, r in zip(w, rows)) / sum(wi * r.views for wi, r in zip(w, rows))
    got = resampling.poisson_bootstrap(units, 4, 42).filter("exp_group = 2 AND replicate = 4").collect()[0].boot_ctr
    assert got == pytest.approx(want, rel=1e-12)


def test_bootstrap_difference_detects_shift(spark):
    # Made-up groups: treatment likes clearly above control.
    rows = [(1, i, 2, 10) for i in range(200)] + [(2, 1000 + i, 4, 10) for i in range(200)]
    df = spark.createDataFrame(rows, "exp_group int, user_id bigint, likes bigint, views bigint")
    out = resampling.bootstrap_difference(resampling.poisson_bootstrap(df, 200, 42)).collect()[0]
    assert out.replicates == 200 and out.crosses_zero is False and out.ci_low > 0
    assert math.isclose(out.mean_diff, 0.2, abs_tol=0.02)


def test_false_positive_rate_and_histogram(spark):
    p = spark.createDataFrame([(i, 0.0, v) for i, v in enumerate([0.01, 0.05, 0.5, 1.0, None])], "replicate int, t double, p_value double")
    rate = resampling.aa_false_positive_rate(p).collect()[0]
    assert (rate.replicates, rate.significant, rate.percent) == (4, 2, 50.0)
    hist = {r.bin: r.replicates for r in resampling.aa_pvalue_histogram(p).collect()}
    assert len(hist) == 20 and hist[1] == 1 and hist[2] == 1 and hist[11] == 1 and hist[20] == 1


def test_short_draws_are_redrawn_exactly(spark, units):
    keep, _, ranked, large = resampling._draw_plan(units, replicates=6, k=8, seed=11, partitions=4)
    # Pretend every draw of replicates 2 and 5 came up short.
    complete = ranked.select("replicate", "exp_group").distinct().filter(~F.col("replicate").isin(2, 5))
    short = resampling._short_draws(keep, complete, 6, 8)
    assert sorted(tuple(r) for r in short.select("replicate", "exp_group").collect()) == [(2, 2), (2, 3), (5, 2), (5, 3)]
    redrawn = {}
    for r in resampling._redraw(large, short, 11, 8).collect():
        redrawn.setdefault((r.replicate, r.exp_group), set()).add(r.user_id)
    rows = units.collect()
    for (rep, g), got in redrawn.items():
        ids = [x.user_id for x in rows if x.exp_group == g]
        assert got == set(sorted(ids, key=lambda u: (_uniform(11, rep, u), u))[:8])
    assert len(redrawn) == 4


def test_digits_compare_like_their_numbers(spark):
    digits = ["0000000000000", "0000000000001", "7ffffffffffff", "8000000000000", "8000000000001", "fffffffffffff"]
    limits = [0.0, 2.0**-52, 1.5 * 2.0**-52, 0.5, 1 - 2.0**-52, 1.0, 3.7]
    rows = spark.createDataFrame([(d, x) for d in digits for x in limits], "digits string, x double")
    by_text, by_number = F.col("digits") < uniform_to_digits(F.col("x")), digits_to_uniform(F.col("digits")) < F.col("x")
    assert rows.filter(by_text != by_number).collect() == []


@pytest.mark.parametrize("length", [0, 1, 6, 44, 45, 52, 53, 130])
def test_texts_hashed_together_equal_single_hashes(length):
    heads, tails = [b"42:%d" % r for r in range(100, 140)], [bytes([97 + i]) * length for i in range(3)]
    below = np.array([1 << 52, 1 << 50, 12345 << 36])
    want = {}
    for h, head in enumerate(heads):
        for t, tail in enumerate(tails):
            number = int(hashlib.md5(head + tail).hexdigest()[:13], 16)
            if number < below[t]:
                want[(h, t)] = number
    at_head, at_tail, numbers = leading_digits(heads, tails, below)
    assert dict(zip(zip(at_head.tolist(), at_tail.tolist()), numbers.tolist())) == want


@pytest.mark.parametrize("start", [3, 8, 60, 64, 70])
def test_texts_over_several_blocks_equal_single_hashes(monkeypatch, start):
    monkeypatch.setattr(md5, "HASHED_TOGETHER", 8)
    heads, tails = [(b"%d:" % r).rjust(start, b"x") for r in range(10, 21)], [b"a", b"b", b"c"]
    at_head, at_tail, numbers = leading_digits(heads, tails, np.full(3, 1 << 52))
    want = [int(hashlib.md5(h + t).hexdigest()[:13], 16) for h in heads for t in tails]
    assert (at_head * 3 + at_tail).tolist() == list(range(33)) and numbers.tolist() == want


def test_users_left_out_of_a_draw_are_hashed_in_part_only(monkeypatch):
    stepped, done = md5._stepped, []

    def counted(registers, words, steps):
        done.append(len(registers[0]) * len(steps))
        return stepped(registers, words, steps)

    monkeypatch.setattr(md5, "_stepped", counted)
    heads, tails = [b"42:%d:" % r for r in range(1000, 1020)], [b"%d" % u for u in range(10**9, 10**9 + 5000)]
    assert len(leading_digits(heads, tails, np.full(5000, 1 << 42))[0]) < 1000
    assert sum(done) < 60 * 20 * 5000  # of 64 steps


def test_more_users_are_drawn_in_more_tasks_of_one_size():
    assert resampling._draw_tasks(100, 2) == 8 and resampling._draw_tasks(6000, 12) == 24
    for units in (1_000_000, 4_000_000, 40_000_000):
        tasks = resampling._draw_tasks(units, 12)
        assert tasks % 12 == 0 and units / tasks < md5.HASHED_TOGETHER < 2 * units / tasks


def test_draws_make_no_row_per_unit_and_replicate(units):
    ranked = resampling._draw_plan(units, replicates=1200, k=8, seed=5, partitions=2)[2]
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "md5" not in plan
    assert ranked.count() == 2 * 1200 * 8


def test_units_without_id_and_with_long_ids_are_drawn_like_others(spark):
    # Made-up ids of many lengths, and one unit without an id.
    ids = [None, *["u" * i for i in range(1, 80)]]
    df = spark.createDataFrame([(2, u, 0.5) for u in ids], "exp_group int, user_id string, ctr double")
    low = resampling._low_draws(df.withColumn("threshold", F.lit("4000000000000")), 12, 9)
    texts = {(r, u): f"9:{r}" if u is None else f"9:{r}:{u}" for r in range(1, 13) for u in ids}
    want = {key: int(hashlib.md5(t.encode()).hexdigest()[:13], 16) / 2**52 for key, t in texts.items()}
    assert {(r.replicate, r.user_id): r.x for r in low.collect()} == {key: x for key, x in want.items() if x < 0.25}


def test_histogram_reads_the_pvalues_once(spark):
    p = spark.createDataFrame([(1, 0.0, 0.5)], "replicate int, t double, p_value double")
    hist = resampling.aa_pvalue_histogram(p)
    plan = hist._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") == 1 and hist.count() == 20
