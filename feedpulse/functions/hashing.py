"""Deterministic hashing: user buckets and seeded random numbers.

Both give the same value for a unit wherever and however often it is computed, so
results do not depend on partitioning, retries or the number of executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 starts from seed 42 and feeds each argument's hash to the next one
# as its seed.  This BIGINT hashes to 0 under seed 42, so hashing it first makes the
# following argument's hash the standard XXH64 with seed 0.
SEED_ZERO_PREFIX = -365884300664092260

TWO_POW_52 = float(2**52)


def xxh64_seed0(col: Column) -> Column:
    """Standard XXH64 (seed 0) of a BIGINT's 8 little-endian bytes, as a signed BIGINT."""
    return F.xxhash64(F.lit(SEED_ZERO_PREFIX).cast("bigint"), col.cast("bigint"))


def unsigned_mod(signed_hash: Column, modulus: int) -> Column:
    """The hash read as an unsigned 64-bit number, modulo ``modulus``."""
    wrap = (1 << 64) % modulus
    base = F.pmod(signed_hash, F.lit(modulus).cast("bigint"))
    return F.pmod(base + F.when(signed_hash < 0, F.lit(wrap)).otherwise(F.lit(0)), F.lit(modulus).cast("bigint")).cast("int")


def hash_bucket(user_id: Column, buckets: int) -> Column:
    """Bucket 0..buckets-1 of a user: unsigned seed-0 XXH64 of the id modulo ``buckets``."""
    return unsigned_mod(xxh64_seed0(user_id), buckets)


def seeded_digits(seed: int, replicate: Column, unit: Column) -> Column:
    """The first 13 hex digits of MD5 of the text ``'seed:replicate:unit'``."""
    text = F.concat_ws(":", F.lit(str(seed)), replicate.cast("string"), unit.cast("string"))
    return F.substring(F.md5(text), 1, 13)


def digits_to_uniform(digits: Column) -> Column:
    """13 hex digits read as an integer and divided by 2^52: a number in [0, 1)."""
    return F.conv(digits, 16, 10).cast("bigint") / F.lit(TWO_POW_52)


def uniform_to_digits(limit: Column) -> Column:
    """Text that the digits of exactly the uniforms under ``limit`` sort before.

    Comparing digits as text is much cheaper than turning each into a number first.
    """
    digits = F.lpad(F.lower(F.hex(F.ceil(limit * TWO_POW_52).cast("bigint"))), 13, "0")
    return F.when(limit < 1, digits).otherwise(F.lit("g"))


def seeded_uniform(seed: int, replicate: Column, unit: Column) -> Column:
    """Uniform number in [0, 1) for (seed, replicate, unit)."""
    return digits_to_uniform(seeded_digits(seed, replicate, unit))


def poisson_cdf(mean: float = 1.0) -> list[float]:
    """P(K <= k) for k = 0, 1, ... of a Poisson(mean), up to where it reaches 1.0 in doubles."""
    values, term, total, k = [], math.exp(-mean), 0.0, 0
    while True:
        total += term
        values.append(total)
        if total >= 1.0 or k > 60:
            return values
        k += 1
        term *= mean / k


def poisson_weight(uniform: Column, mean: float = 1.0) -> Column:
    """Inverse-CDF Poisson draw: the least k with uniform < P(K <= k).

    Written as a CASE chain over the CDF so it stays inside whole-stage codegen.
    """
    cdf = poisson_cdf(mean)
    expr = F.when(uniform < F.lit(cdf[0]), F.lit(0))
    for k, threshold in enumerate(cdf[1:], start=1):
        expr = expr.when(uniform < F.lit(threshold), F.lit(k))
    return expr.otherwise(F.lit(len(cdf))).cast("int")
