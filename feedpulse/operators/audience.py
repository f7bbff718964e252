"""How many different people used the app in any period, from one small state per day and attribute.

Distinct users of several days cannot be added up, but their sketches can be merged. A state
is an HLL sketch of at most some 16 KB, however many users a day has; below about a thousand
users it holds their hashes and counts exactly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.operators.common import between_dates
from feedpulse.operators.dashboards import FEED_SPLITS, MESSENGER_SPLITS, expand_dimensions
from feedpulse.params import as_date

LG_SIZE = 14  # relative error about 0.8%
VALUE = ["dimension", "dimension_value"]


def audience_states(feed: DataFrame, messages: DataFrame, first, last) -> DataFrame:
    """A sketch of the users active per date, overall and per attribute value found on their rows.

    Feed users and message senders are active. They are reduced to one row per day and
    attribute set before each of these is copied to its attributes.
    """
    seen = between_dates(feed, first, last).select("date", "user_id", *FEED_SPLITS)
    sent = between_dates(messages, first, last).select("date", "user_id", *MESSENGER_SPLITS)
    people = seen.unionByName(sent, allowMissingColumns=True).distinct()
    return expand_dimensions(people, FEED_SPLITS).groupBy("date", *VALUE).agg(F.hll_sketch_agg("user_id", LG_SIZE).alias("users"))


def audience_periods(states: DataFrame, last, periods: Iterable[int] = (1, 7, 28)) -> DataFrame:
    """Distinct users of the ``period_days`` dates ending with each date up to ``last``, per attribute value.

    Dates without a state of their own are listed while the period still reaches one. Each
    state is shuffled once; the periods are frames over the days of its attribute value.
    """
    periods = sorted(periods)
    by_day = Window.partitionBy(*VALUE).orderBy("day")
    dated = states.select(*VALUE, "users", F.unix_date("date").alias("day"))
    until = F.least(F.col("day") + periods[-1] - 1, F.unix_date(F.lit(as_date(last))), F.lead("day").over(by_day) - 1)
    days = dated.withColumn("until", until).select(*VALUE, "users", F.col("day").alias("own"), F.explode(F.sequence("day", "until")).alias("day"))
    days = days.withColumn("users", F.when(F.col("day") == F.col("own"), F.col("users")))

    def period(length: int):
        frame = by_day.rangeBetween(1 - length, 0)
        users = F.hll_sketch_estimate(F.hll_union_agg("users").over(frame))
        return F.when(F.count("users").over(frame) > 0, users)

    counted = days.select(F.date_from_unix_date("day").alias("date"), *VALUE, *[period(p).alias(f"last_{p}") for p in periods])
    lengths = F.array(*[F.struct(F.lit(p).alias("period_days"), F.col(f"last_{p}").alias("users")) for p in periods])
    return counted.select("date", *VALUE, F.inline(lengths)).where("users is not null").select("date", "period_days", *VALUE, "users")
