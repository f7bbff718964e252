"""Row selection helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.time import in_instants, utc_date
from feedpulse.params import as_date, day_range


def date_spans(dates: Iterable[date]) -> list[tuple[date, date]]:
    """Sorted inclusive spans of consecutive dates."""
    spans: list[list[date]] = []
    for d in sorted(set(dates)):
        if spans and spans[-1][1] + timedelta(days=1) == d:
            spans[-1][1] = d
        else:
            spans.append([d, d])
    return [(a, b) for a, b in spans]


def on_dates_filter(dates: Iterable[date], column: str = "time") -> Column:
    """Rows whose UTC date is one of ``dates``, as instant ranges the scan can push down."""
    spans = date_spans(dates)
    if not spans:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [in_instants(column, *day_range(a, b)) for a, b in spans])


def between_dates(df: DataFrame, first, last, column: str = "time") -> DataFrame:
    """Rows with UTC date from ``first`` to ``last`` inclusive, plus a ``date`` column."""
    start, end = day_range(as_date(first), as_date(last))
    return df.filter(in_instants(column, start, end)).withColumn("date", utc_date(column))


def on_dates(df: DataFrame, dates: Iterable[date], column: str = "time") -> DataFrame:
    """Rows on any of ``dates`` (UTC), plus a ``date`` column."""
    return df.filter(on_dates_filter(dates, column)).withColumn("date", utc_date(column))


def report_dates(run_date, days: int = 8) -> list[date]:
    """The ``days`` complete days before ``run_date``: R-days to R-1."""
    run = as_date(run_date)
    return [run - timedelta(days=k) for k in range(days, 0, -1)]
