"""Orders from the change log: typed rows, rejects and first-order flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoppulse import schemas
from shoppulse.functions import (
    create_date_part, create_hour_part, has_create_hour, mask_phone, order_time)

REPEATED_COLUMN = "repeated_column"
NO_ID = "no_id"
BAD_CREATE_TIME = "bad_create_time"


def _field(name: str) -> Column:
    return F.col("m").getItem(name)


def order_reject_reason() -> Column:
    return (F.when(F.col("repeated"), F.lit(REPEATED_COLUMN))
            .when(_field("id").isNull(), F.lit(NO_ID))
            .when(~F.coalesce(has_create_hour(_field("create_time")), F.lit(False)),
                  F.lit(BAD_CREATE_TIME)))


def order_rejects(rows: DataFrame) -> DataFrame:
    """``seq, pos, reason`` for order messages that cannot become order rows."""
    return (rows.where(F.col("topic") == "order")
            .select("seq", "pos", order_reject_reason().alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["seq", "pos"]))


def _latest_by_key(df: DataFrame, key: Column, fields: list[str]) -> DataFrame:
    """Per key, the field values of the message with the largest ``(seq, pos)``.

    The projections are built as SQL expressions: one call each instead of
    one per field.
    """
    picks = ", ".join(f"m['{f}'] AS `{f}`" for f in fields)
    return (df.select(key.alias("_k"), F.expr(f"struct(seq, pos, {picks})").alias("r"))
            .groupBy("_k").agg(F.max("r").alias("r"))
            .selectExpr(*[f"r.`{f}` AS `{f}`" for f in fields], "r.seq AS seq", "r.pos AS pos"))


def accepted_order_fields(rows: DataFrame) -> DataFrame:
    """The 18 order fields as text, latest accepted message per id."""
    accepted = rows.where((F.col("topic") == "order") & order_reject_reason().isNull())
    return _latest_by_key(accepted, _field("id"), schemas.ORDER_FIELDS)


def shape_orders(fields: DataFrame, *more: str) -> DataFrame:
    """Typed order rows: masked phone, decimal amount, creation date and hour.

    ``is_first_order`` is ``yes`` on every row, as the order table stores it;
    ``flag_first_orders`` gives the true flag.  ``more`` names further columns
    of ``fields`` to carry along.
    """
    amount = F.col("total_amount")
    if dict(fields.dtypes)["total_amount"] == "string":
        amount = amount.try_cast("decimal(18,2)")
    typed = fields.withColumn("total_amount", amount.cast("decimal(18,2)"))
    return typed.select(
        *[mask_phone(F.col(f)).alias(f) if f == "consignee_tel" else F.col(f)
          for f in schemas.ORDER_FIELDS],
        create_date_part(F.col("create_time")).alias("create_date"),
        create_hour_part(F.col("create_time")).alias("create_hour"),
        F.lit("yes").alias("is_first_order"), *more)


def ingest_orders(rows: DataFrame) -> DataFrame:
    """The order table: one row per accepted order id."""
    return shape_orders(accepted_order_fields(rows))


def parse_order_messages(messages: DataFrame) -> DataFrame:
    """Order messages (``seq, pos, value`` JSON) typed with the explicit order schema.

    Returns ``seq, pos`` and the 18 fields, the amount already a decimal.
    """
    parsed = F.from_json("value", schemas.ORDER_MESSAGE)
    return messages.select("seq", "pos", parsed.alias("o")).select("seq", "pos", "o.*")


def _order_sort_key() -> Column:
    """Creation time (unparsed text last), then id as an integer, then id text."""
    t = order_time(F.col("create_time"))
    return F.struct(t.isNull().alias("unparsed"), t.alias("t"),
                    F.col("id").try_cast("decimal(38,0)").alias("n"), F.col("id").alias("id"))


def buyer_first_orders(orders: DataFrame) -> DataFrame:
    """Per non-null buyer: the first order by creation time, and the order count.

    A partial aggregate, so a buyer with a third of all orders costs one row
    per map task before the shuffle.
    """
    return (orders.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.min(F.struct(_order_sort_key().alias("k"), F.col("id"),
                                F.col("create_time"))).alias("f"),
                 F.count("*").alias("orders"))
            .select("user_id", F.col("f.id").alias("first_order_id"),
                    F.col("f.create_time").alias("first_create_time"), "orders"))


def flag_first_orders(orders: DataFrame, *more: str) -> DataFrame:
    """``id, user_id, create_time, is_first_order``: yes for each buyer's first order.

    ``more`` names further columns of ``orders`` to carry along.

    The flag is a join on ``(user_id, id)``, a unique key of the orders, so no
    buyer's orders are ever gathered in one task.
    """
    firsts = (buyer_first_orders(orders)
              .select("user_id", F.col("first_order_id").alias("id"),
                      F.lit(True).alias("_first")))
    return (orders.select("id", "user_id", "create_time", *more)
            .join(firsts, ["user_id", "id"], "left")
            .select("id", "user_id", "create_time", *more,
                    F.when(F.col("user_id").isNull(), F.lit(None).cast("string"))
                    .when(F.col("_first"), F.lit("yes")).otherwise(F.lit("no"))
                    .alias("is_first_order")))


def order_day(create_time: Column) -> Column:
    """Calendar date of the parsed creation time; NULL when it does not parse."""
    return F.to_date(order_time(create_time))


def mark_known_buyers(orders: DataFrame, date: str) -> DataFrame:
    """The day's orders flagged ``no`` when their buyer ordered on an earlier day."""
    day = F.lit(date).cast("date")
    dated = orders.select("id", "user_id", order_day(F.col("create_time")).alias("d"))
    known = (dated.where((F.col("d") < day) & F.col("user_id").isNotNull())
             .select("user_id").distinct().withColumn("_known", F.lit(True)))
    return (dated.where(F.col("d") == day)
            .join(known, "user_id", "left")
            .select("id", "user_id",
                    F.when(F.col("_known"), F.lit("no")).otherwise(F.lit("yes"))
                    .alias("known_buyer")))
