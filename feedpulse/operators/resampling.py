"""Resampling: Poisson bootstrap of pooled CTR and A/A split validation.

Randomness is a seeded hash of (seed, replicate, user), so every replicate is
reproducible under any partitioning and after task retries.  Units are spread over
``partitions`` tasks before replicates are generated, and the replicate rows are folded
by map-side partial aggregation, so the shuffle carries (group, replicate) partial
sums rather than units x replicates rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from feedpulse.functions.hashing import TWO_POW_52, poisson_weight, seeded_uniform, uniform_to_digits
from feedpulse.functions.md5 import HASHED_TOGETHER, leading_digits
from feedpulse.functions.metrics import ratio
from feedpulse.operators.inference import welch_from_moments
from feedpulse.session import new_work_dir, stored

#: Blocks of texts hashed in one call, which lays out the users' part of the texts once.
BLOCKS_PER_CALL = 16


def _spread(units: DataFrame, partitions: int | None) -> DataFrame:
    spark = units.sparkSession
    n = partitions or max(8, spark.sparkContext.defaultParallelism * 2)
    return units.repartition(n, "user_id")


def _draw_tasks(units: int, cores: int) -> int:
    """Tasks that hash ``units`` in every replicate: full rounds of all cores, at least two.

    A task's units can be hashed together, so more units make more tasks, not longer ones.
    """
    # a little room, since tasks get slightly unequal shares
    rounds = max(2, math.ceil(units / (cores * 0.9 * HASHED_TOGETHER)))
    return max(8, cores * rounds)


def poisson_bootstrap(
    units: DataFrame, replicates: int = 2000, seed: int = 42, partitions: int | None = None
) -> DataFrame:
    """Bootstrap pooled CTR per (exp_group, replicate): sum(w * likes) / sum(w * views).

    One Poisson(1) weight per user and replicate serves both sums.
    """
    reps = _spread(units.select("exp_group", "user_id", "likes", "views"), partitions).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate")
    )
    weighted = reps.withColumn("w", poisson_weight(seeded_uniform(seed, F.col("replicate"), F.col("user_id"))))
    return weighted.groupBy("exp_group", "replicate").agg(
        ratio(F.sum(F.col("w") * F.col("likes")), F.sum(F.col("w") * F.col("views"))).alias("boot_ctr")
    )


def bootstrap_difference(boot: DataFrame, control: int = 1, treatment: int = 2, level: float = 0.95) -> DataFrame:
    """Treatment minus control bootstrap CTR per replicate, summarised in one row.

    The interval holds the (1-level)/2 and (1+level)/2 percentiles with linear
    interpolation between closest ranks; ``crosses_zero`` says whether it contains 0.
    """
    wide = boot.groupBy("replicate").agg(
        F.max(F.when(F.col("exp_group") == control, F.col("boot_ctr"))).alias("c"),
        F.max(F.when(F.col("exp_group") == treatment, F.col("boot_ctr"))).alias("t"),
    )
    diffs = wide.select((F.col("t") - F.col("c")).alias("d")).filter(F.col("d").isNotNull())
    lo_q, hi_q = (1 - level) / 2, (1 + level) / 2
    summary = diffs.agg(
        F.count(F.lit(1)).alias("replicates"),
        F.avg("d").alias("mean_diff"),
        F.min("d").alias("min_diff"),
        F.max("d").alias("max_diff"),
        F.percentile("d", lo_q).alias("ci_low"),
        F.percentile("d", hi_q).alias("ci_high"),
    )
    return summary.withColumn("crosses_zero", (F.col("ci_low") <= 0) & (F.col("ci_high") >= 0))


def _ranked_sample(candidates: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("replicate", "exp_group").orderBy("x", "user_id")
    return candidates.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).drop("rank")


def _low_draws(units: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Every unit with each ``replicate`` in which its seeded uniform ``x`` lies under the unit's ``threshold``.

    Equal to hashing in SQL (``seeded_uniform``), but only the rows kept are ever made.
    """
    kept = units.drop("threshold")
    shape = StructType([*kept.schema.fields]).add("replicate", IntegerType()).add("x", DoubleType())
    # as in seeded_uniform, a null id adds neither text nor colon
    tail = F.concat_ws(":", F.lit(""), F.col("user_id").cast("string"))

    def draw(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        tails = [t.encode() for t in rows["tail"].to_pylist()]
        below = np.array([1 << 52 if t == "g" else int(t, 16) for t in rows["threshold"].to_pylist()], np.int64)
        units = rows.drop_columns(["tail", "threshold"])
        found, size = [], 0

        def made() -> Iterator[pa.RecordBatch]:
            at, replicate, number = (np.concatenate(x) for x in zip(*found, strict=True))
            columns = [*units.take(pa.array(at)).columns, pa.array(replicate.astype(np.int32)), pa.array(number / TWO_POW_52)]
            yield from pa.table(columns, shape.fieldNames()).combine_chunks().to_batches(HASHED_TOGETHER)

        for _, alike in groupby(sorted(range(len(tails)), key=lambda i: len(tails[i])), key=lambda i: len(tails[i])):
            at = np.fromiter(alike, np.int64)
            texts, step = [tails[i] for i in at], BLOCKS_PER_CALL * max(1, HASHED_TOGETHER // len(at))
            first = 1
            while first <= replicates:
                # heads of one length: up to the next power of ten
                end = min(first + step, 10 ** len(str(first)), replicates + 1)
                heads = [f"{seed}:{r}".encode() for r in range(first, end)]
                head, unit, number = leading_digits(heads, texts, below[at])
                found.append((at[unit], first + head, number))
                size += len(number)
                first = end
                if size >= HASHED_TOGETHER:
                    yield from made()
                    found, size = [], 0
        if size:
            yield from made()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for i in range(0, batch.num_rows, HASHED_TOGETHER):
                part = batch.slice(i, HASHED_TOGETHER)
                if held and sum(b.num_rows for b in held) + part.num_rows > HASHED_TOGETHER:
                    yield from draw(pa.Table.from_batches(held))
                    held = []
                held.append(part)
        if held:
            yield from draw(pa.Table.from_batches(held))

    return units.select(*kept.columns, "threshold", tail.alias("tail")).mapInArrow(run, shape)


def _draw_plan(units: DataFrame, replicates: int, k: int, seed: int, partitions: int | None):
    """Shared pieces of seeded sampling: group sizes, whole groups and ranked candidates.

    Returns (keep, whole, candidates_ranked, large): ``keep`` holds each group's size and
    hash threshold; ``whole`` the groups no larger than k (sampled whole, no hashing);
    ``candidates_ranked`` the k smallest-hash candidates of each (replicate, group) of the
    larger groups; ``large`` the units of those groups (for exact redraws).
    """
    sizes = units.groupBy("exp_group").agg(F.count(F.lit(1)).alias("group_size"))
    margin = k + 4.0 * math.sqrt(k) + 5.0
    keep = sizes.withColumn("threshold", uniform_to_digits(F.lit(margin) / F.col("group_size")))
    with_size = units.join(F.broadcast(keep), "exp_group")
    whole = with_size.filter(F.col("group_size") <= k).drop("group_size", "threshold")
    large = with_size.filter(F.col("group_size") > k)
    candidates = _low_draws(_spread(large.drop("group_size"), partitions), replicates, seed)
    return keep, whole, _ranked_sample(candidates, k), large.drop("group_size", "threshold")


def _short_draws(keep: DataFrame, complete: DataFrame, replicates: int, k: int) -> DataFrame:
    """(replicate, exp_group) of the larger groups whose candidates held fewer than k units."""
    all_draws = keep.filter(F.col("group_size") > k).select(
        "exp_group", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate")
    )
    return all_draws.join(complete, ["replicate", "exp_group"], "left_anti")


def _redraw(large: DataFrame, short: DataFrame, seed: int, k: int) -> DataFrame:
    # at most one row per replicate and group
    scored = large.join(F.broadcast(short), "exp_group").withColumn("x", seeded_uniform(seed, F.col("replicate"), F.col("user_id")))
    return _ranked_sample(scored, k)


def resample_units(
    units: DataFrame,
    replicates: int = 10_000,
    k: int = 500,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """For each replicate and group, the ``k`` units with the smallest seeded uniform.

    Sampling without replacement by hash order (ties by smaller user_id).  Only units
    whose uniform lies under a per-group threshold (about k + 4 sqrt(k)
    expected survivors) are ranked; any (replicate, group) that comes up short is
    redrawn from all of its units, so the sample is always exact.  A group with at most
    ``k`` units contributes all of them to every replicate.
    """
    keep, whole, ranked, large = _draw_plan(units, replicates, k, seed, partitions)
    cols = [c for c in units.columns] + ["replicate"]
    complete = ranked.groupBy("replicate", "exp_group").agg(F.count(F.lit(1)).alias("found")).filter(
        F.col("found") >= k
    ).select("replicate", "exp_group")
    short = _short_draws(keep, complete, replicates, k)
    good = ranked.join(short, ["replicate", "exp_group"], "left_anti")
    every = whole.select("*", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
    return every.select(*cols).unionByName(good.select(*cols)).unionByName(_redraw(large, short, seed, k).select(*cols))


def _moments(sample: DataFrame, value: str, keys: list[str]) -> DataFrame:
    x = F.col(value).cast("double")
    return sample.groupBy(*keys).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_samp(x).alias("var"), F.count(F.lit(1)).alias("found")
    )


def aa_pvalues(
    units: DataFrame,
    first_group: int = 2,
    second_group: int = 3,
    replicates: int = 10_000,
    k: int = 500,
    seed: int = 42,
    value: str = "ctr",
    partitions: int | None = None,
) -> DataFrame:
    """Welch test of ``value`` between two seeded samples of ``k`` units, per replicate.

    The units are stored once, so the log is read once.  Samples are reduced to
    per-(replicate, group) moments right after ranking, and only those moments (two rows per
    replicate) are stored, so the hashing and ranking run once.  Groups of at most ``k`` units have the same moments in every replicate
    and are summarised once.
    """
    folder = new_work_dir(units.sparkSession, "aa-draws")
    pool = units.filter(F.col(value).isNotNull() & F.col("exp_group").isin(first_group, second_group)).select(
        "exp_group", "user_id", value
    )
    pool = stored(pool, folder)
    partitions = partitions or _draw_tasks(pool.count(), pool.sparkSession.sparkContext.defaultParallelism)
    keep, whole, ranked, large = _draw_plan(pool, replicates, k, seed, partitions)
    drawn = stored(_moments(ranked, value, ["replicate", "exp_group"]), folder)
    complete = drawn.filter(F.col("found") >= k).select("replicate", "exp_group", "n", "mean", "var")
    short = _short_draws(keep, complete.select("replicate", "exp_group"), replicates, k)
    redrawn = _moments(_redraw(large, short, seed, k), value, ["replicate", "exp_group"]).drop("found")
    whole_moments = _moments(whole, value, ["exp_group"]).drop("found").select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate")
    )
    per_draw = complete.unionByName(redrawn).unionByName(whole_moments)

    def pick(col: str, g: int):
        return F.max(F.when(F.col("exp_group") == g, F.col(col)))

    wide = per_draw.groupBy("replicate").agg(
        F.coalesce(pick("n", first_group), F.lit(0)).alias("n_control"),
        F.coalesce(pick("n", second_group), F.lit(0)).alias("n_treatment"),
        pick("mean", first_group).alias("mean_control"),
        pick("mean", second_group).alias("mean_treatment"),
        pick("var", first_group).alias("var_control"),
        pick("var", second_group).alias("var_treatment"),
    )
    tests = welch_from_moments(wide, first_group, second_group, ["replicate"])
    return tests.select(F.col("replicate").cast("int"), "t", "p_value")


def aa_false_positive_rate(pvalues: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Share (in percent, 2 places half-even) of non-null p-values at or below ``alpha``."""
    p = F.col("p_value")
    counted = pvalues.agg(F.count(p).alias("replicates"), F.count_if(p <= alpha).alias("significant"))
    return counted.withColumn(
        "percent", F.bround(F.try_divide(F.col("significant") * 100.0, F.col("replicates").cast("double")), 2)
    )


def aa_pvalue_histogram(pvalues: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of non-null p-values in ``bins`` equal bins of [0, 1]; 1.0 in the last bin."""
    p = pvalues.filter(F.col("p_value").isNotNull())
    binned = p.select(F.least(F.floor(F.col("p_value") * bins) + 1, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("replicates"))
    grid = pvalues.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin",
        ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_start"),
        (F.col("bin") / F.lit(float(bins))).alias("bin_end"),
        F.coalesce(F.col("replicates"), F.lit(0)).cast("bigint").alias("replicates"),
    )
