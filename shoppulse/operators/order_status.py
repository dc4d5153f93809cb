"""Order status over time, from the order changes that message routing drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoppulse.functions import create_date_part
from shoppulse.operators import changes
from shoppulse.operators.orders import order_reject_reason

INSERTED, UPDATED, DELETED = "inserted", "updated", "deleted"
ROUTES = [("order_info", "INSERT", INSERTED), ("order_info", "UPDATE", UPDATED), ("order_info", "DELETE", DELETED)]

#: Last statuses of an order that earns nothing.
CANCELLED = ("closed", DELETED)


def status_records(entries: DataFrame) -> DataFrame:
    """Usable order images of any change with their ``id`` and ``status`` (copies of an entry kept)."""
    rows = changes.change_rows(entries, routes=ROUTES)
    status = F.when(F.col("topic") == DELETED, F.lit(DELETED)).otherwise(F.col("m")["order_status"])
    return (rows.where(~F.col("repeated"))
            .select("*", F.col("m")["id"].alias("id"), status.alias("status"))
            .where(F.col("id").isNotNull()))


def status_history(records: DataFrame) -> DataFrame:
    """``order_id, step, status, changed_at, ended_at``: one row per change of an order's status.

    Records are read in log order, whatever order they arrived in.  A copy of
    an entry follows its original with the same status, so it adds no step.
    Both windows share one shuffle on the order id.
    """
    log_order = Window.partitionBy("id").orderBy("seq", "pos")
    is_step = F.lag("seq").over(log_order).isNull() | ~F.col("status").eqNullSafe(F.lag("status").over(log_order))
    steps = (records.select("id", "seq", "pos", "status", "exec_time")
             .withColumn("is_step", is_step).where("is_step"))
    return steps.select(
        F.col("id").alias("order_id"), F.row_number().over(log_order).alias("step"), "status",
        F.col("exec_time").alias("changed_at"), F.lead("exec_time").over(log_order).alias("ended_at"))


def net_revenue(records: DataFrame) -> DataFrame:
    """Per creation date: accepted orders and their amount, before and after cancellations.

    The accepted order and its last status come from one aggregate per order
    id.  A cancellation counts on the date on which the order was created.
    """
    accepted = (F.col("topic") == INSERTED) & order_reject_reason().isNull()
    order = F.expr("struct(seq, pos, m['create_time'] AS create_time, m['total_amount'] AS total_amount)")
    orders = (records.groupBy("id")
              .agg(F.max(F.when(accepted, order)).alias("o"), F.max(F.struct("seq", "pos", "status")).alias("last"))
              .where(F.col("o").isNotNull())
              .select(create_date_part(F.col("o.create_time")).alias("create_date"),
                      F.coalesce(F.col("o.total_amount").try_cast("decimal(18,2)"), F.lit(0)).alias("amount"),
                      F.coalesce(F.col("last.status").isin(*CANCELLED), F.lit(False)).alias("cancelled")))
    lost = F.when(F.col("cancelled"), F.col("amount")).otherwise(F.lit(0))
    money = "decimal(38,2)"
    return (orders.groupBy("create_date")
            .agg(F.count("*").alias("orders"), F.sum("amount").cast(money).alias("gross_amount"),
                 F.count_if("cancelled").alias("cancelled_orders"), F.sum(lost).cast(money).alias("cancelled_amount"))
            .withColumn("net_amount", (F.col("gross_amount") - F.col("cancelled_amount")).cast(money)))
