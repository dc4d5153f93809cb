"""The parts that sale rows are made of, and what new messages change about them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, functions as F

from shoppulse.functions import create_date_part, create_hour_part, text_words
from shoppulse.operators import orders, sales
from shoppulse.operators.keyed import first_per_key

POSITION = ["seq", "pos"]


class SaleState(NamedTuple):
    """Accepted orders, order lines and users: per id the latest message, with its log position."""
    orders: DataFrame
    lines: DataFrame
    users: DataFrame


def state_of(rows: DataFrame) -> SaleState:
    """The state that change rows lead to."""
    return SaleState(
        orders.accepted_order_fields(rows).select(
            "id", "user_id", "province_id", create_date_part(F.col("create_time")).alias("create_date"),
            create_hour_part(F.col("create_time")).alias("create_hour"), *POSITION),
        sales.order_details(rows),
        sales.latest_users_with_position(rows).select("id", "user_gender", "user_age", "user_level", *POSITION))


def merged(before: SaleState, new: SaleState) -> SaleState:
    """The later message of every id."""
    return SaleState(*[first_per_key(old.unionByName(more), [old.columns[0]], POSITION, "max")
                       for old, more in zip(before, new)])


def touched_lines(after: SaleState, new: SaleState) -> DataFrame:
    """``order_detail_id`` of lines that new messages may change: their own, their order's or their buyer's."""
    bought = after.orders.join(new.users.select(F.col("id").alias("user_id")), "user_id", "left_semi").select("id")
    changed = new.orders.select("id").union(bought).select(F.col("id").alias("order_id"))
    return (after.lines.join(changed, "order_id", "left_semi").select("order_detail_id")
            .union(new.lines.select("order_detail_id")).distinct())


def sale_rows(state: SaleState, line_ids: DataFrame) -> DataFrame:
    """Sale rows of the given lines only."""
    lines = state.lines.join(line_ids, "order_detail_id", "left_semi")
    return sales.sale_details(sales.order_lines(lines, state.orders), state.users)


def name_words(rows: DataFrame) -> DataFrame:
    """``dt, word, order_detail_id``: each word of a sale row's product name, once."""
    return rows.select("dt", F.explode(F.array_distinct(text_words(F.col("sku_name")))).alias("word"), "order_detail_id")


def word_index(words: DataFrame) -> DataFrame:
    """``dt, word, lines, order_detail_ids`` from single entries."""
    return (words.groupBy("dt", "word").agg(F.sort_array(F.collect_list("order_detail_id")).alias("order_detail_ids"))
            .select("dt", "word", F.size("order_detail_ids").cast("bigint").alias("lines"), "order_detail_ids"))
