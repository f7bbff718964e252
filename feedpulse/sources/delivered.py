"""Keyed tables that streams extend by small deliveries and a job merges now and then.

A stream writes each micro-batch as a numbered delivery beside the earlier ones. Merging
writes a new version of the whole table, named for the last delivery it holds. Readers take
the newest complete version and the deliveries after it, so they see every row once before,
while and after a merge runs, and a merge that was stopped halfway changes nothing. Old
versions and merged deliveries stay until a retention job of the storage removes them.

Delivery numbers must keep rising: a stream that starts over with a new checkpoint needs a
new table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.sources.tables import complete_folders, subfolders, write_batch_partition

NUMBER = "batch_id"


@dataclass(frozen=True)
class DeliveredTable:
    """``merge`` turns rows of ``schema``, with their delivery number, into one row per key.

    Versions are partitioned by ``partition_by``, with one file per value.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    partition_by: tuple[str, ...] = ()

    @property
    def _versions(self) -> str:
        return f"{self.path}_merged"

    def deliver(self, rows: DataFrame, number: int) -> None:
        """Store the rows of one micro-batch; a repeated delivery replaces itself."""
        write_batch_partition(rows, number, self.path)

    def delivery(self, number: int) -> DataFrame:
        """The rows of one delivery (none if it was empty)."""
        return self._rows().where(F.col(NUMBER) == number)

    def _rows(self) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {NUMBER} bigint")
        return reader.parquet(self.path) if subfolders(self.spark, self.path) else self.spark.createDataFrame([], f"{self.schema}, {NUMBER} bigint")

    def _newest(self) -> tuple[int, str]:
        """Last delivery in the newest complete version and the version's folder, (-1, "") without one."""
        names = complete_folders(self.spark, self._versions)
        return max(((int(name.partition("-")[0]), name) for name in names), default=(-1, ""))

    def merged_up_to(self) -> int:
        """Number of the last delivery in the newest version, -1 without one."""
        return self._newest()[0]

    def _merged(self, last: int | None, only: Column | None) -> DataFrame:
        done, version = self._newest()
        rows = self._rows().where(F.col(NUMBER) > done)
        if last is not None:
            rows = rows.where(F.col(NUMBER) <= last)
        if done >= 0:
            merged = self.spark.read.schema(self.schema).parquet(f"{self._versions}/{version}")
            rows = rows.unionByName(merged.withColumn(NUMBER, F.lit(-1).cast("bigint")))
        return self.merge(rows if only is None else rows.where(only))

    def read(self, only: Column | None = None) -> DataFrame:
        """One row per key; ``only`` selects rows before they are merged, so it must hold for
        all rows of a key or none. On partition columns it limits what is read."""
        return self._merged(None, only)

    def compact(self, settled: bool = False) -> None:
        """Merge all deliveries into a new version.

        The newest delivery may still be in the making and waits for the next run, unless the
        caller knows that all deliveries are ``settled``.
        """
        numbers = sorted(int(name.partition("=")[2]) for name in subfolders(self.spark, self.path) if name.startswith(f"{NUMBER}="))
        if not settled:
            numbers = numbers[:-1]
        if not numbers or numbers[-1] <= self.merged_up_to():
            return
        rows = self._merged(numbers[-1], None)
        if self.partition_by:
            rows = rows.repartition(*self.partition_by)
        # a name of its own, so that what a stopped run left behind is neither read nor touched
        rows.write.partitionBy(*self.partition_by).parquet(f"{self._versions}/{numbers[-1]}-{uuid.uuid4().hex[:8]}")
