"""Declared schemas and readers for the two raw logs and the daily summary table.

The logs are read with fixed schemas (never inferred), so a malformed file fails at the
scan instead of changing the plan.  The message log stores the receiver as
``reciever_id``; readers expose it as ``receiver_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEED_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("time", TimestampType()),
        StructField("action", StringType()),
        StructField("exp_group", IntegerType()),
        StructField("source", StringType()),
        StructField("age", IntegerType()),
        StructField("gender", IntegerType()),
        StructField("os", StringType()),
    ]
)

# As stored: the receiver column keeps the loader's spelling.
MESSAGE_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("reciever_id", LongType()),
        StructField("time", TimestampType()),
        StructField("age", IntegerType()),
        StructField("gender", IntegerType()),
        StructField("os", StringType()),
    ]
)

COUNTERS = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]

SUMMARY_SCHEMA = StructType(
    [
        StructField("event_date", DateType()),
        StructField("dimension", StringType()),
        StructField("dimension_value", StringType()),
    ]
    + [StructField(name, IntegerType()) for name in COUNTERS]
)

FEED_TABLE = "feed_actions"
MESSAGE_TABLE = "message_actions"
SUMMARY_TABLE = "activity_summary"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _rename_receiver(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("reciever_id", "receiver_id")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed log: one row per view or like."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(tables_dir, FEED_TABLE))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log: one row per message, ``receiver_id`` renamed from the stored name."""
    return _rename_receiver(spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, MESSAGE_TABLE)))


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """A daily summary table at ``path`` (a file or a folder partitioned by event_date)."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).select(*SUMMARY_SCHEMA.fieldNames())


def read_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary table delivered beside the logs."""
    return read_summary(spark, table_path(tables_dir, SUMMARY_TABLE))


def _stream(spark: SparkSession, schema: StructType, folder: str, table: str | None, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the name fits a table stored as one file as well as one stored as a folder.
    return reader.parquet(f"{folder}/{table[:-1]}[{table[-1]}]" if table else folder)


def stream_feed(
    spark: SparkSession, folder: str, table: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed log files in ``folder`` (optionally those of one ``table`` in it) as a
    stream with the declared schema; new files are picked up as they land."""
    return _stream(spark, FEED_SCHEMA, folder, table, max_files_per_trigger)


def stream_messages(
    spark: SparkSession, folder: str, table: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The message log files in ``folder`` as a stream, ``receiver_id`` renamed."""
    return _rename_receiver(_stream(spark, MESSAGE_SCHEMA, folder, table, max_files_per_trigger))


def as_summary_types(df: DataFrame) -> DataFrame:
    """Columns of the summary table in order, counters cast to the table's INT columns."""
    return df.select(
        F.col("event_date").cast("date"),
        F.col("dimension").cast("string"),
        F.col("dimension_value").cast("string"),
        *[F.col(name).cast("int").alias(name) for name in COUNTERS],
    )
