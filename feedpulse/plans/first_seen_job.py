"""An incrementally maintained first-seen table for cohort queries.

Cohort retention needs each (user, source)'s first feed day over all history.  Scanning
the whole log every morning grows with the log; instead this table keeps one row per
(user_id, source) and is refreshed with newly arrived rows only.  The merge takes the
minimum time, so it is idempotent and order-free: refreshing with overlapping or
repeated batches (for example the last three days every morning, to absorb late rows)
gives the same table as computing first-seen from the whole log.

Each refresh writes a new snapshot folder (``snapshot=<n>``) and readers take the
latest, so a reader never sees a half-written table; old snapshots are left for the
caller's retention policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.time import utc_date
from feedpulse.operators.reporting import user_first_seen
from feedpulse.sources.tables import table_exists

COLUMNS = ["user_id", "source", "first_date", "first_time"]


def _snapshots(spark: SparkSession, path: str) -> list[int]:
    if not table_exists(spark, path):
        return []
    rows = spark.read.parquet(path).select("snapshot").distinct().collect()
    return sorted(r.snapshot for r in rows)


def read_first_seen(spark: SparkSession, path: str) -> DataFrame:
    """The latest snapshot of the first-seen table at ``path``."""
    latest = _snapshots(spark, path)
    if not latest:
        return spark.createDataFrame([], "user_id bigint, source string, first_date date, first_time timestamp")
    return spark.read.parquet(path).filter(F.col("snapshot") == latest[-1]).select(*COLUMNS)


def refresh_first_seen(spark: SparkSession, new_rows: DataFrame, path: str) -> DataFrame:
    """Merge the first-seen of ``new_rows`` (feed rows) into the table; return the new snapshot."""
    existing = read_first_seen(spark, path).select("user_id", "source", "first_time")
    incoming = user_first_seen(new_rows).select("user_id", "source", "first_time")
    merged = existing.unionByName(incoming).groupBy("user_id", "source").agg(F.min("first_time").alias("first_time"))
    snapshot = (_snapshots(spark, path) or [0])[-1] + 1
    out = merged.select("user_id", "source", utc_date("first_time").alias("first_date"), "first_time")
    out.withColumn("snapshot", F.lit(snapshot)).write.mode("append").partitionBy("snapshot").parquet(path)
    return read_first_seen(spark, path)
