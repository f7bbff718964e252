"""Mix sources to target weights, with DataFrame operations only.

Each source's share of all tokens is raised to an exponent between 0 (all sources equal) and
1 (as they are) and normalised. The exponent is bisected to meet a target entropy, a limit
on how often a source repeats, or both. Each source is then dealt into blocks of about equal
tokens; every pass over a source takes its blocks in a new order until the source's token
budget is met, so weights hold without ordering a whole source.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.session import new_work_dir

BLOCK_TOKENS = 10_000_000
#: Exponents compared at once, and rounds: the result is exact to 64 ** -5.
SECTIONS, ROUNDS = 64, 5


@dataclass(frozen=True)
class Mixing:
    """Targets of a mixture.

    ``max_repeats``: a source is used at most this many times. ``entropy``: at least this
    share of the entropy of equal weights, where the repetition limit allows it.
    ``budget``: tokens to draw; None takes just enough that every document is used once.
    """

    max_repeats: float = 2.0
    entropy: float = 1.0
    budget: float | None = None


def estimated_tokens(text: str = "text") -> Column:
    """A quarter of the UTF-8 bytes, at least one token per document."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("bigint")


def mixing_exponent(totals: DataFrame, target: Mixing) -> float:
    """The smallest exponent that keeps the repetition limit, or the largest that still meets
    the entropy target if that is larger. ``totals`` has one row per source with ``tokens``."""
    summed = totals.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens"), F.count("*")).first()
    if not summed or not summed[3]:
        return 1.0
    all_tokens, largest, smallest, n = summed
    share = F.col("tokens") / F.lit(float(all_tokens))
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        step = (high - low) / SECTIONS
        power = F.pow(share, F.col("a"))
        tried = (
            totals.select("tokens", F.explode(F.array([F.lit(low + i * step) for i in range(SECTIONS + 1)])).alias("a"))
            .groupBy("a")
            .agg(F.sum(power).alias("z"), F.sum(power * F.log(power)).alias("s"))
        )
        entropy = F.log("z") - F.col("s") / F.col("z")
        # repeats fall and entropy falls as the exponent grows
        top = F.pow(F.lit(smallest / all_tokens), F.col("a") - 1) / F.col("z")
        least = F.pow(F.lit(largest / all_tokens), F.col("a") - 1) / F.col("z")
        repeats = top / least if target.budget is None else top * target.budget / all_tokens
        too_flat = (repeats > target.max_repeats) | ((entropy > target.entropy * math.log(n)) & (F.col("a") < 1))
        found = tried.where(too_flat).agg(F.max("a")).first()[0]
        if found is None:
            return low
        low, high = found, min(1.0, found + step)
    return high


def _passes(totals: DataFrame, target: Mixing) -> DataFrame:
    """Per source its weight and how many times it is used (a fraction means part of a pass)."""
    exponent = mixing_exponent(totals, target)
    power = F.pow(F.col("tokens") / F.col("all_tokens"), F.lit(exponent))
    sums = totals.agg(F.sum("tokens").alias("all_tokens"), F.max("tokens").alias("largest"))
    rows = totals.crossJoin(F.broadcast(sums))  # one row
    rows = rows.crossJoin(F.broadcast(rows.agg(F.sum(power).alias("z"))))  # one row
    if target.budget is None:
        passes = F.pow(F.col("tokens") / F.col("largest"), F.lit(exponent - 1))
    else:
        passes = power / F.col("z") * F.lit(float(target.budget)) / F.col("tokens")
    return rows.select("key", "tokens", (power / F.col("z")).alias("weight"), passes.alias("passes"))


def mix_sources(
    docs: DataFrame,
    target: Mixing = Mixing(),
    id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """One row per use of a document: all columns of ``docs`` in a struct ``doc``, and its use.

    ``weight`` is the source's share of the mixture, ``pass`` counts the uses of the source
    from 0, ``block`` and ``place`` are the document's block and that block's place in the
    pass. ``tokens`` is a column of token counts; they are estimated from the text's length
    by default. Rows with a null source form a source of their own. Rows of equal id are
    used alike. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    at = F.xxhash64(F.col(id).cast("string"), F.lit(seed))
    sizes = docs.select(key.alias("key"), at.alias("at"), (estimated_tokens(text) if tokens is None else tokens).alias("tokens"))
    # written tables are small and of known size, so Spark broadcasts them where they are
    folder = new_work_dir(spark, "mixture")
    sizes.groupBy("key").agg(F.sum("tokens").alias("tokens")).write.parquet(f"{folder}/totals")
    passes = _passes(spark.read.parquet(f"{folder}/totals"), target).withColumn("blocks", F.ceil(F.col("tokens") / BLOCK_TOKENS))
    passes.write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")

    block = F.pmod("at", "blocks")
    blocks = sizes.join(sources.select("key", "blocks"), "key").groupBy("key", block.alias("block")).agg(F.sum("tokens").alias("tokens"))
    dealt = blocks.join(sources.withColumnRenamed("tokens", "source_tokens"), "key").withColumn(
        "pass", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil("passes").cast("int") - 1)))
    )
    shuffled = Window.partitionBy("key", "pass").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block")
    before = F.coalesce(F.sum("tokens").over(shuffled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    room = F.least(F.lit(1.0), F.col("passes") - F.col("pass")) * F.col("source_tokens") - before
    dealt = dealt.select("key", "block", "pass", "tokens", "weight", "blocks", F.row_number().over(shuffled).alias("place"), room.alias("room"))
    dealt.where("room > 0").write.parquet(f"{folder}/blocks")
    used = spark.read.parquet(f"{folder}/blocks")

    # in the order of document hashes, the last block is used up to the one that meets the budget
    last = used.where(F.col("room") < F.col("tokens") - 0.5).select("key", "block", "pass", "room", "blocks")
    inside = sizes.join(last, (sizes["key"] == last["key"]) & (F.pmod(sizes["at"], last["blocks"]) == last["block"])).select(
        last["key"], "block", "pass", "room", "at", sizes["tokens"], F.sum("tokens").over(Window.partitionBy(last["key"], "pass").orderBy("at")).alias("upto")
    )
    inside.groupBy("key", "block", "pass").agg(F.max(F.when(F.col("upto") - F.col("tokens") < F.col("room"), F.col("at"))).alias("cut")).write.parquet(f"{folder}/cuts")
    cuts = spark.read.parquet(f"{folder}/cuts").withColumn("partial", F.lit(True))
    used = used.join(cuts, ["key", "block", "pass"], "left").where("partial is null or cut is not null")

    rows = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key"), at.alias("at"))
    rows = rows.join(sources.select("key", "blocks"), "key").withColumn("block", block)
    return (
        rows.join(used.drop("blocks", "tokens"), ["key", "block"])
        .where("cut is null or at <= cut")
        .select("doc", "weight", "pass", "block", "place")
    )
