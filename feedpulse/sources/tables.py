"""Writers for the tables jobs maintain: partition replacement and keyed appends.

Tables are Parquet folders partitioned by a date column.  Replacing a day uses
Spark's dynamic partition overwrite: new files are staged and swapped in per
partition at commit, so readers never see a half-written day and a rerun leaves the
same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table (possibly empty) exists at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def create_table_if_missing(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> None:
    """Create an empty partitioned Parquet table at ``path`` unless one is there."""
    if table_exists(spark, path):
        return
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partition_by).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; all others stay as they are.

    Rows are clustered by the partition columns first, so each partition value is
    written by one task as one file instead of one small file per upstream task.
    """
    (
        df.repartition(*partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible folders in ``path``, none if it is missing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = store.listStatus(folder) if store.exists(folder) else []
    return [f.getPath().getName() for f in found if f.isDirectory() and f.getPath().getName()[0] not in "._"]


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose Spark write has been committed as a whole."""
    mark = lambda name: spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS")
    return [name for name in subfolders(spark, path) if mark(name).getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark(name))]


def write_batch_partition(batch: DataFrame, batch_id: int, path: str, extra_partitions: list[str] = ()) -> None:
    """Write one micro-batch under ``batch_id=<id>``, replacing a previous attempt of it."""
    out = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if extra_partitions:
        # Few files per partition value, but several tasks where one value has most rows.
        out = out.hint("rebalance", *extra_partitions)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*extra_partitions, "batch_id")
        .parquet(path)
    )


def replace_days(spark: SparkSession, rows: DataFrame, path: str, column: str, days: list) -> None:
    """Replace the partitions ``column=day`` of ``days`` by ``rows``; days without rows are left empty.

    ``rows`` is read twice, so it should be stored, and holds no other days.
    """
    replace_partitions(rows, path, [column])
    filled = {r[0] for r in rows.select(column).distinct().collect()}
    clear_partitions(spark, path, column, [day for day in days if day not in filled])


def clear_partitions(spark: SparkSession, path: str, column: str, values: list) -> None:
    """Leave no rows in the partitions ``column=value`` of a table partitioned by ``column``.

    A partition overwrite only touches partitions that get new rows; a day whose new result
    is empty is overwritten by this instead. ``values`` without stored rows are skipped.
    """
    table = spark.read.parquet(path)
    held = [r[0] for r in table.filter(F.col(column).isin(values)).select(column).distinct().collect()] if values else []
    for value in held:
        table.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def append_new_keys(spark: SparkSession, df: DataFrame, path: str, keys: list[str], partition_by: list[str]) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not yet in the table; return those rows.

    The anti join makes the write idempotent: rerunning with the same rows stores
    nothing twice.  Meant for small candidate sets (such as one alert per metric), whose
    partition values prune the read of the table.  The new rows are staged once
    (checkpointed) so the write and the returned frame agree even though the table
    changes underneath.
    """
    candidates = df.checkpoint(eager=True)
    if table_exists(spark, path):
        existing = spark.read.schema(df.schema).parquet(path)
        # Read only the partitions the candidates can fall in (one value per candidate
        # row at most, so a short list).
        for col in partition_by:
            values = [r[0] for r in candidates.select(col).distinct().collect()]
            existing = existing.filter(F.col(col).isin(values))
        fresh = candidates.join(existing.select(*keys), keys, "left_anti")
    else:
        fresh = candidates
    fresh = fresh.checkpoint(eager=True)
    fresh.write.mode("append").partitionBy(*partition_by).parquet(path)
    return fresh


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the whole content of the table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def with_literal(df: DataFrame, name: str, value) -> DataFrame:
    """``df`` with a constant column (e.g. the report date a job writes under)."""
    return df.withColumn(name, F.lit(value))
