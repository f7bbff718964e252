"""feedpulse: product analytics for feed and messenger event logs on Apache Spark.

The package turns raw app logs (``feed_actions`` and ``message_actions``) into the
tables a product team reads every day: experiment tests, the daily activity summary,
the morning report, fifteen-minute anomaly alerts and dashboard datasets.

Every operator is a function from DataFrames (and plain parameters) to a DataFrame,
so Catalyst sees one declarative plan per query.  Jobs in :mod:`feedpulse.plans` and
:mod:`feedpulse.streaming` add the writes: partitioned tables, idempotent reruns and
checkpointed streams.
"""

__version__ = "0.1.0"
