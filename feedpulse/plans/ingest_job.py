"""Load delivered log rows into clean tables by date.

Both logs arrive with repeated rows, several spellings of one value and rows from wrong device
clocks. The job unifies the spellings, keeps every distinct row once and writes one table per log,
partitioned by UTC date, so that later jobs read only the days they need. Rows that no
report may count go to a quarantine table with the reason.

Loading is repeatable: rows that a table already holds are left out, whether they come again
in the same delivery, in a later one or because a stopped run is started again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from feedpulse.functions.metrics import LIKE, VIEW
from feedpulse.functions.time import in_instants, utc_date
from feedpulse.operators.quality import OPERATING_SYSTEMS
from feedpulse.params import as_date, day_range
from feedpulse.session import new_work_dir, stored
from feedpulse.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA
from feedpulse.sources.tables import table_exists

CLOCK, ACTION = "time outside the log's period", "unknown action"
#: Columns of the clean tables, named as the readers of the raw logs name them.
LOGS = {"feed": FEED_SCHEMA, "message": StructType([StructField(f.name.replace("reciever", "receiver"), f.dataType) for f in MESSAGE_SCHEMA])}
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def unified(column: str, known: list[str]) -> Column:
    """The value of ``known`` that ``column`` spells in another case or with white space around; else as stored."""
    key = F.translate(F.btrim(F.col(column), F.lit(" \t\r\n")), CAPITALS, CAPITALS.lower())
    found = F.col(column)
    for value in known:
        found = F.when(key == value.lower(), F.lit(value)).otherwise(found)
    return found


def clean_rows(rows: DataFrame, log: str, first, last) -> DataFrame:
    """Distinct rows of a log with unified values, their UTC ``date`` and a ``reason`` to set them aside, or null."""
    rows = rows.select(*LOGS[log].fieldNames()).withColumn("os", unified("os", OPERATING_SYSTEMS))
    surely = lambda condition: F.coalesce(condition, F.lit(False))
    reason = F.when(~surely(in_instants("time", *day_range(as_date(first), as_date(last)))), F.lit(CLOCK))
    if log == "feed":
        rows = rows.withColumn("action", unified("action", [VIEW, LIKE]))
        reason = reason.when(~surely(F.col("action").isin(VIEW, LIKE)), F.lit(ACTION))
    # Equal rows have equal times: rows are compared and brought together by day in one shuffle.
    return rows.repartitionByRange("time").distinct().select(utc_date("time").alias("date"), *rows.columns, reason.alias("reason"))


def _add_new(spark: SparkSession, rows: DataFrame, path: str, partition: str, together: bool = False) -> None:
    """Append the distinct ``rows`` that the table does not hold yet.

    ``together`` says that the rows of a partition already lie in few files.

    Only partitions that the rows fall in are read. Rows are compared by all their columns in
    one grouping, which spreads a heavy user's rows evenly and treats nulls as equal.
    """
    if table_exists(spark, path):
        touched = [r[0] for r in rows.select(partition).distinct().collect()]  # one value per day
        held = spark.read.schema(rows.schema).parquet(path).where(F.col(partition).isin(touched)).select(*rows.columns)
        both = rows.withColumn("held", F.lit(0)).unionByName(held.withColumn("held", F.lit(1)))
        rows = both.groupBy(*rows.columns).agg(F.max("held").alias("held")).where("held = 0").drop("held")
        together = False
    # few files per day, but several tasks for a day with many rows
    (rows if together else rows.hint("rebalance", partition)).write.mode("append").partitionBy(partition).parquet(path)


def ingest_log(spark: SparkSession, rows: DataFrame, log: str, out_dir: str, first, last) -> None:
    """Load delivered rows of one log ('feed' or 'message'); the log's period is ``first`` to ``last``."""
    cleaned = stored(clean_rows(rows, log, first, last), new_work_dir(spark, "ingest"))
    _add_new(spark, cleaned.where("reason is null").drop("reason"), f"{out_dir}/{log}", "date", together=True)
    _add_new(spark, cleaned.where("reason is not null"), f"{out_dir}/{log}_quarantine", "reason")


def read_clean(spark: SparkSession, out_dir: str, log: str, first=None, last=None) -> DataFrame:
    """Clean rows of a log with their ``date``; a range of dates limits the partitions that are read."""
    shape = StructType([*LOGS[log].fields, StructField("date", DateType())])
    rows = spark.read.schema(shape).parquet(f"{out_dir}/{log}")
    return rows if first is None else rows.where(F.col("date").between(F.lit(as_date(first)), F.lit(as_date(last or first))))


def read_quarantine(spark: SparkSession, out_dir: str, log: str) -> DataFrame:
    """Rows of a log that were set aside, with their ``date`` and ``reason``."""
    shape = StructType([*LOGS[log].fields, StructField("date", DateType()), StructField("reason", StringType())])
    return spark.read.schema(shape).parquet(f"{out_dir}/{log}_quarantine")


def all_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every row held of both logs in one frame, with ``log`` and ``quarantined``."""
    parts = [
        rows.select(F.lit(log).alias("log"), *rows.columns, F.lit(aside).alias("quarantined"))
        for log in LOGS
        for aside, rows in ((False, read_clean(spark, out_dir, log)), (True, read_quarantine(spark, out_dir, log).drop("reason")))
    ]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    columns = ["log", "date", "user_id", "time", "action", "receiver_id", "exp_group", "source", "age", "gender", "os", "quarantined"]
    return whole.select(*columns)
