"""Tail probabilities of Student's t, chi-square and the standard normal distribution.

Spark has no incomplete beta or error function, so the p-values are vectorized
pandas UDFs.  They only ever run on aggregated rows (one per test or replicate), never
on unit rows.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


# Ship these functions to Python workers by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    # Modified Lentz evaluation of the incomplete beta continued fraction.
    tiny, eps = 1e-300, 1e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_continued_fraction(a, b, x) / a
    return 1.0 - front * _beta_continued_fraction(b, a, 1.0 - x) / b


def regularized_gamma_upper(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a), by series below a + 1 and continued fraction above."""
    if x <= 0.0:
        return 1.0
    log_front = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1.0 - a
    c, d = 1.0 / tiny, 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = b + an / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(log_front) * h


def chi2_upper(statistic: float, df: float) -> float | None:
    """P(X >= statistic) for a chi-square variable with ``df`` degrees of freedom."""
    if statistic is None or df is None or not math.isfinite(statistic) or not df > 0:
        return None
    return min(1.0, max(0.0, regularized_gamma_upper(df / 2.0, statistic / 2.0)))


def t_two_sided(t: float, df: float) -> float | None:
    """P(|T| >= |t|) for Student's t with ``df`` (possibly fractional) degrees of freedom."""
    if t is None or df is None or not math.isfinite(t) or not df > 0:
        return None
    return min(1.0, max(0.0, regularized_beta(df / 2.0, 0.5, df / (df + t * t))))


def normal_two_sided(z: float) -> float | None:
    """2 * (1 - Phi(z)), capped at 1."""
    if z is None or not math.isfinite(z):
        return None
    return min(1.0, math.erfc(z / math.sqrt(2.0)))


@pandas_udf(DoubleType())
def t_test_p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student's t p-value per row; NULL where t or df is NULL."""
    out = [
        None if (pd.isna(a) or pd.isna(b)) else t_two_sided(float(a), float(b)) for a, b in zip(t, df)
    ]
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def normal_p_value(z: pd.Series) -> pd.Series:
    """Two-sided standard normal p-value 2 * (1 - Phi(z)), at most 1; NULL for NULL z."""
    return pd.Series([None if pd.isna(v) else normal_two_sided(float(v)) for v in z], dtype="float64")


@pandas_udf(DoubleType())
def chi2_p_value_udf(statistic: pd.Series, df: pd.Series) -> pd.Series:
    """Upper chi-square tail per row; NULL where either input is NULL."""
    out = [None if (pd.isna(a) or pd.isna(b)) else chi2_upper(float(a), float(b)) for a, b in zip(statistic, df)]
    return pd.Series(out, dtype="float64")


def chi2_p_value(statistic: Column, df: Column) -> Column:
    return chi2_p_value_udf(statistic, df)


def t_p_value(t: Column, df: Column) -> Column:
    return t_test_p_value(t, df)


def z_p_value(z: Column) -> Column:
    return normal_p_value(z)
