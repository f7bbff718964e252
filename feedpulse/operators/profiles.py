"""One profile per user, settled from the conflicting attributes on the user's log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXTS, NUMBERS = ["os", "source"], ["gender", "age", "exp_group"]


def user_profiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Attributes, first and last time of every feed user and message sender.

    An attribute is the non-null value on most of the user's rows; of equally frequent ones
    the latest seen, then the smallest. ``conflicting`` marks users with several values of any
    attribute. Rows should be free of repeats (see ``plans.ingest_job``).
    """
    names = [*TEXTS, *NUMBERS]
    sent = messages.select("user_id", "time", "os", "gender", "age")
    rows = feed.select("user_id", "time", *names).unionByName(sent, allowMissingColumns=True)
    sets = rows.groupBy("user_id", *names).agg(F.count(F.lit(1)).alias("rows"), F.min("time").alias("first"), F.max("time").alias("last"))

    def cell(name: str):
        text, number = (F.col(name), F.lit(None).cast("int")) if name in TEXTS else (F.lit(None).cast("string"), F.col(name))
        return F.struct(F.lit(name).alias("name"), text.alias("text"), number.alias("number"))

    values = sets.select("user_id", "rows", "first", "last", F.inline(F.array(*[cell(name) for name in names])))
    counted = values.groupBy("user_id", "name", "text", "number").agg(F.sum("rows").alias("rows"), F.min("first").alias("first"), F.max("last").alias("last"))
    known = F.coalesce("text", F.col("number").cast("string")).isNotNull()
    best = F.struct((-F.col("rows")).alias("rows"), (-F.unix_micros("last")).alias("last"), "number", "text")
    users = counted.groupBy("user_id").agg(
        *[F.min(F.when(known & (F.col("name") == name), best)).alias(name) for name in names],
        F.greatest(*[F.count_if(known & (F.col("name") == name)) for name in names]).alias("most_values"),
        F.min("first").alias("first_time"), F.max("last").alias("last_time"),
    )
    settled = {name: F.col(f"{name}.{'text' if name in TEXTS else 'number'}").alias(name) for name in names}
    return users.select(
        "user_id", *[settled[name] for name in ("os", "gender", "age", "source", "exp_group")],
        (F.col("most_values") > 1).alias("conflicting"), "first_time", "last_time",
    )
