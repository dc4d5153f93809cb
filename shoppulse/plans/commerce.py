"""Order, user and sale queries from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoppulse import session
from shoppulse.operators import order_status, orders, sales
from shoppulse.plans import common, sale_index
from shoppulse.sources import sinks, tables


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table: masked phone, creation date and hour, first-order flag."""
    return common.order_table(spark, data_dir)


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages that cannot become order rows, with the reason."""
    return orders.order_rejects(common.change_rows(spark, data_dir))


def flag_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's first order over all accepted orders is ``yes``, later ones ``no``."""
    return orders.flag_first_orders(common.order_table(spark, data_dir))


def buyer_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: first order id and creation time, and the number of orders."""
    return orders.buyer_first_orders(common.order_table(spark, data_dir))


def mark_known_buyers(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """The day's orders flagged by whether the buyer ordered on an earlier day."""
    date = common.order_report_date(spark, data_dir, date)
    return orders.mark_known_buyers(common.order_table(spark, data_dir), date)


def new_buyer_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation date: first and repeat orders and their amounts."""
    flagged = orders.flag_first_orders(common.order_table(spark, data_dir), "create_date", "total_amount").where(
        F.col("is_first_order").isNotNull())
    first = F.col("is_first_order") == "yes"
    zero = F.lit(0).cast("decimal(38,2)")
    return (flagged.groupBy("create_date")
            .agg(F.count_if(first).alias("first_orders"),
                 F.count_if(~first).alias("repeat_orders"),
                 F.sum(F.when(first, F.col("total_amount"))).alias("fa"),
                 F.sum(F.when(~first, F.col("total_amount"))).alias("ra"))
            .select("create_date", "first_orders", "repeat_orders",
                    F.coalesce(F.col("fa"), zero).cast("decimal(38,2)").alias("first_amount"),
                    F.coalesce(F.col("ra"), zero).cast("decimal(38,2)").alias("repeat_amount")))


def order_amount_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amount per creation date and hour."""
    return (common.order_table(spark, data_dir)
            .groupBy("create_date", "create_hour")
            .agg(F.count("*").alias("orders"),
                 F.sum("total_amount").cast("decimal(38,2)").alias("order_amount")))


def order_revenue_by_province_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amount per creation date and province id, with the province name."""
    per = (common.order_table(spark, data_dir)
           .groupBy("create_date", "province_id")
           .agg(F.count("*").alias("orders"),
                F.sum("total_amount").cast("decimal(38,2)").alias("amount")))
    names = tables.provinces(spark, data_dir).select(
        F.col("province_id").cast("string").alias("province_id"),
        F.col("name").alias("province_name"))
    return (per.join(names, "province_id", "left")
            .select("create_date", "province_id", "province_name", "orders", "amount"))


def latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profile of every user from inserts and updates."""
    return sales.latest_users(common.change_rows(spark, data_dir))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines joined to their accepted orders."""
    rows = common.change_rows(spark, data_dir)
    return sales.order_lines(sales.order_details(rows), orders.ingest_orders(rows))


def order_detail_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose order never arrived or was rejected."""
    rows = common.change_rows(spark, data_dir)
    return sales.order_detail_orphans(sales.order_details(rows), orders.ingest_orders(rows),
                                      rows)


def sale_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The searchable sale row: order line plus buyer gender, age and level."""
    return common.sale_rows(spark, data_dir)


def save_sale_details(spark: SparkSession, data_dir: str, table_dir: str, run_id: str) -> None:
    """Write the sale rows to ``table_dir`` partitioned by ``dt`` as run ``run_id``.

    Readers of the table keep one row per ``order_detail_id``.
    """
    sinks.write_batch(sale_details(spark, data_dir), table_dir, run_id, ["dt"])


def sale_keyword_matches(spark: SparkSession, data_dir: str, date: str | None = None,
                         keyword: str = "", index_dir: str | None = None) -> DataFrame:
    """Sale rows of ``date`` whose product name holds every keyword word.

    With ``index_dir`` this and the searches below read that sale index instead
    of the change log, and need a ``date``.
    """
    if index_dir is not None:
        return sale_index.indexed_sales(spark, index_dir, date, keyword)
    date = common.order_report_date(spark, data_dir, date)
    return sales.keyword_matches(common.sale_rows(spark, data_dir), date, keyword)


def sale_detail_search(spark: SparkSession, data_dir: str, date: str | None = None,
                       keyword: str = "", index_dir: str | None = None) -> DataFrame:
    """Match count and gender and age-band breakdowns of a sale search."""
    return sales.search_facets(sale_keyword_matches(spark, data_dir, date, keyword, index_dir))


def facet_shares(spark: SparkSession, data_dir: str, date: str | None = None,
                 keyword: str = "", index_dir: str | None = None) -> DataFrame:
    """Each search breakdown slice as a percentage of its facet."""
    return sales.facet_shares(sale_detail_search(spark, data_dir, date, keyword, index_dir))


def page_sales(spark: SparkSession, data_dir: str, date: str | None = None, keyword: str = "",
               page: int = 1, size: int = 10, index_dir: str | None = None) -> DataFrame:
    """One page of the sale search results, ordered by order-detail id."""
    return sales.page_of(sale_keyword_matches(spark, data_dir, date, keyword, index_dir), page, size)


def province_sales_map(spark: SparkSession, data_dir: str, date: str | None = None,
                       index_dir: str | None = None) -> DataFrame:
    """Units sold per province on ``date`` with a colour band."""
    if index_dir is not None:
        rows = sale_index.indexed_sales(spark, index_dir, date)
    else:
        date = common.order_report_date(spark, data_dir, date)
        rows = common.sale_rows(spark, data_dir)
    return sales.province_volume(rows, tables.provinces(spark, data_dir), date)


def user_sku_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, buyer and product: units, orders and amount."""
    return sales.user_sku_daily(common.sale_rows(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status timeline of every order: placed, paid, cancelled, deleted."""
    return order_status.status_history(order_status.status_records(tables.change_entries(spark, data_dir)))


def net_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order revenue per creation date before and after cancellations."""
    return order_status.net_revenue(order_status.status_records(tables.change_entries(spark, data_dir)))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in the same order, and how much more often than chance."""
    baskets = order_lines(spark, data_dir).select("order_id", "sku_id").where("sku_id is not null").distinct()
    return sales.products_bought_together(session.cut_lineage(baskets, "baskets"))
