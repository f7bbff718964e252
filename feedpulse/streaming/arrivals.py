"""Take newly arrived log rows into a keyed table, each file of the log once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedpulse.session import session_conf, state_partitions
from feedpulse.sources.delivered import DeliveredTable
from feedpulse.streaming.buckets import finish


def take_in(
    stream: DataFrame,
    table: DeliveredTable,
    reduce: Callable[[DataFrame], DataFrame],
    position: str,
    timeout_s: float | None = None,
    partitions: int | None = None,
) -> None:
    """Deliver ``reduce(rows)`` of everything that arrived since the last run, then merge the table.

    The stream's place in the log is kept at ``position``: the first run takes in all
    history, a run after a stop goes on where the last one ended.
    """
    with session_conf(table.spark, "spark.sql.shuffle.partitions", state_partitions(table.spark, partitions) if partitions else None):
        query = (
            stream.writeStream.option("checkpointLocation", position)
            .foreachBatch(lambda rows, number: table.deliver(reduce(rows), number))
            .trigger(availableNow=True)
            .start()
        )
        finish(query, timeout_s)
    table.compact(settled=True)
