"""Queries about buyers: their profiles over time, their value, and whether their orders add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shoppulse import session
from shoppulse.functions import order_time
from shoppulse.operators import orders, sales
from shoppulse.operators.positions import SortedRows
from shoppulse.plans import common

_PROFILE = ["login_name", "user_gender", "user_age", "user_level"]
#: Scores run from 1 to this.
SCORES = 5


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every user's profile with the time it held.

    A message that changes none of the four profile values makes no version.
    """
    profile = "struct(m['login_name'] as login_name, m['user_gender'] as user_gender, " \
              "try_cast(m['user_age'] as int) as user_age, try_cast(m['user_level'] as int) as user_level)"
    messages = (common.change_rows(spark, data_dir).where("topic = 'user' and not repeated and m['id'] is not null")
                .select(F.expr("m['id']").alias("id"), "seq", "pos", "exec_time", F.expr(profile).alias("p"))
                .dropDuplicates(["seq", "pos"]))
    by_user = Window.partitionBy("id").orderBy("seq", "pos")
    versions = (messages.withColumn("before", F.lag("p").over(by_user))
                .where(F.col("before").isNull() | ~F.col("p").eqNullSafe(F.col("before"))))
    return versions.select("id", F.row_number().over(by_user).alias("version"), *[f"p.{c}" for c in _PROFILE],
                           F.col("exec_time").alias("valid_from"), F.lead("exec_time").over(by_user).alias("valid_to"))


def _score(buyers: DataFrame, column: str) -> Column:
    """1 to 5 by the share of buyers with a smaller value; four values of the sorted column are the borders."""
    ranked = SortedRows(buyers.select(column), F.col(column).asc_nulls_first())
    score = F.lit(1)
    for part in range(1, SCORES):
        position = -(-part * ranked.total // SCORES) - 1
        row = ranked.between(position, position + 1).first()
        if row is not None:
            above = F.col(column).isNotNull() if row[0] is None else F.coalesce(F.col(column) > F.lit(row[0]), F.lit(False))
            score = score + above.cast("int")
    return score


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer scored from 1 to 5 by how recently, how often and for how much they ordered.

    Buyers with equal values get equal scores; a buyer whose order times do not parse counts as the least recent.
    """
    placed = F.expr("timestampdiff(SECOND, timestamp_ntz'1970-01-01 00:00:00', t)")
    amount = F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)")
    buyers = (common.order_table(spark, data_dir).where("user_id is not null")
              .withColumn("t", order_time(F.col("create_time"))).groupBy("user_id")
              .agg(F.max(placed).alias("last"), F.count("*").alias("orders"), amount.alias("amount")))
    buyers = session.cut_lineage(buyers, "buyers")
    return buyers.select("user_id", F.timestamp_seconds("last").alias("last_order"), "orders", "amount",
                         _score(buyers, "last").alias("recency_score"), _score(buyers, "orders").alias("frequency_score"),
                         _score(buyers, "amount").alias("amount_score"))


def order_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's stated amount beside the sum of its lines, and whether both agree."""
    rows = common.change_rows(spark, data_dir)
    placed = orders.ingest_orders(rows).select(F.col("id").alias("order_id"), "total_amount")
    priced = (sales.order_details(rows).groupBy("order_id").agg(
        F.count("*").alias("lines"), F.count(F.expr("sku_price * sku_num")).alias("known"),
        F.sum(F.expr("sku_price * sku_num")).cast("decimal(38,2)").alias("amount")))
    lines_amount = F.when(F.col("known") == F.col("lines"), F.col("amount"))
    return (placed.join(priced, "order_id", "left")
            .select("order_id", "total_amount", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    lines_amount.alias("lines_amount"))
            .withColumn("result", F.expr("""case when lines = 0 then 'no_lines'
                when total_amount is null or lines_amount is null then 'unknown'
                when total_amount = lines_amount then 'equal' else 'different' end""")))


def recommend_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every buyer the products not yet bought that are most like a purchase, with that purchase."""
    rows = common.change_rows(spark, data_dir)
    lines = sales.order_lines(sales.order_details(rows), orders.ingest_orders(rows))
    bought = lines.select("user_id", "sku_id").dropna().distinct()
    return sales.recommendations(session.cut_lineage(bought, "purchases"), n)
