"""Counting, ratio and change expressions used across reports and tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "view"
LIKE = "like"


def count_action(action: str, column: str = "action") -> Column:
    """Rows whose action equals ``action`` exactly (case and blanks matter)."""
    return F.count_if(F.col(column) == F.lit(action))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pct_change(new: Column, old: Column, places: int | None = 2) -> Column:
    """Percentage change from ``old`` to ``new``; NULL when ``old`` is 0 or NULL.

    Rounded half-to-even to ``places`` decimals (None keeps full precision).
    """
    change = F.try_divide((new - old).cast("double"), old.cast("double")) * F.lit(100.0)
    return F.bround(change, places) if places is not None else change
