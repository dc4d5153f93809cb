"""shoppulse: real-time shop analytics on Spark.

From raw app logs and database change records the package computes daily
active devices, order revenue with masked phone numbers, first-order flags,
sliding-window coupon-abuse alerts, searchable sale lines with demographic
and regional breakdowns, and today-versus-yesterday reports.  Every job is
a DataFrame (or Structured Streaming) plan; batch and streaming share the
same column expressions.

Layout:

* ``sources``   -- table readers, stream readers and idempotent sinks
* ``functions`` -- column expressions (dates from epoch ms, masking, ids)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- named queries: ``(spark, data_dir, **params) -> DataFrame``
* ``streaming`` -- the continuous jobs, checkpointed and restartable
"""

__version__ = "0.1.0"
