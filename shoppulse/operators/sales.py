"""Users, order lines and the searchable sale rows behind the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoppulse import schemas
from shoppulse.functions import age_band, keyword_words, text_words
from shoppulse.operators.orders import _latest_by_key
from shoppulse.operators.positions import SortedRows

ORDER_REJECTED = "order_rejected"
ORDER_MISSING = "order_missing"

# Page sizes the dashboard offers.
PAGE_SIZES = (10, 20, 50, 100)

# Similar products that a recommendation reads at once.
LIST_BLOCK = 16


def latest_users_with_position(rows: DataFrame) -> DataFrame:
    """``latest_users`` plus the ``seq, pos`` of each winning message."""
    users = rows.where((F.col("topic") == "user") & ~F.col("repeated")
                       & F.col("m").getItem("id").isNotNull())
    latest = _latest_by_key(users, F.col("m").getItem("id"), schemas.USER_FIELDS)
    return latest.select(
        "id", "login_name", "user_gender",
        F.col("user_age").try_cast("int").alias("user_age"),
        F.col("user_level").try_cast("int").alias("user_level"),
        "create_time", "operate_time", "seq", "pos")


def latest_users(rows: DataFrame) -> DataFrame:
    """Current profile per user id: the message with the largest ``(seq, pos)``.

    Inserts and updates compete on log position, not arrival order; deletes
    are not routed, so a deleted user keeps its last row.
    """
    return latest_users_with_position(rows).select(*schemas.USER_FIELDS)


def order_details(rows: DataFrame) -> DataFrame:
    """Order lines, latest message per detail id; price and quantity typed."""
    details = rows.where((F.col("topic") == "order_detail") & ~F.col("repeated")
                         & F.col("m").getItem("id").isNotNull())
    latest = _latest_by_key(details, F.col("m").getItem("id"), schemas.DETAIL_FIELDS)
    return latest.select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name", "sku_tm_id",
        F.col("sku_price").try_cast("decimal(18,2)").alias("sku_price"),
        F.col("sku_num").try_cast("bigint").alias("sku_num"), "seq", "pos")


def order_lines(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines joined to their accepted order (inner): buyer, province, creation date."""
    o = orders.select(F.col("id").alias("order_id"), "user_id", "province_id",
                      "create_date", "create_hour")
    return details.join(o, "order_id", "inner").select(*schemas.ORDER_LINE_COLUMNS)


def order_detail_orphans(details: DataFrame, orders: DataFrame, rows: DataFrame) -> DataFrame:
    """Lines whose order is not accepted: rejected when any order image names that id."""
    unmatched = details.join(orders.select(F.col("id").alias("order_id")), "order_id",
                             "left_anti")
    named = (rows.where(F.col("topic") == "order")
             .select(F.explode(F.filter("after", lambda p: p["name"] == "id")).alias("p"))
             .select(F.col("p.value").alias("order_id"))
             .where(F.col("order_id").isNotNull())
             .distinct()
             .withColumn("_named", F.lit(True)))
    return (unmatched.join(named, "order_id", "left")
            .select("order_detail_id", "order_id", "seq",
                    F.when(F.col("_named"), F.lit(ORDER_REJECTED))
                    .otherwise(F.lit(ORDER_MISSING)).alias("reason")))


def sale_details(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Each order line with its buyer's gender, age and level (left join).

    A buyer with many lines makes one join key hot; adaptive execution splits
    that partition of the line side (skew join) since the user side holds one
    row per key.
    """
    u = users.select(F.col("id").alias("user_id"), "user_gender", "user_age", "user_level")
    return (lines.join(u, "user_id", "left")
            .withColumn("dt", F.col("create_date"))
            .select(*schemas.SALE_COLUMNS))


def keyword_matches(sales: DataFrame, date: str, keyword: str) -> DataFrame:
    """Sale rows of ``date`` whose product name holds every word of ``keyword``.

    Matching ignores case and word order; a keyword without words matches
    every row of the day.
    """
    wanted = keyword_words(keyword)
    name_words = F.coalesce(text_words(F.col("sku_name")), F.array().cast("array<string>"))
    hit = F.forall(wanted, lambda w: F.array_contains(name_words, w))
    return sales.where((F.col("dt") == date) & hit)


def search_facets(matches: DataFrame) -> DataFrame:
    """``facet, name, value``: total, gender and age-band counts of sale lines.

    One grouping-sets aggregate over the matches; the total row is present
    even without matches.
    """
    tagged = matches.select(
        F.coalesce(F.col("user_gender"), F.lit("unknown")).alias("gender"),
        age_band(F.col("user_age")).alias("age"))
    sets = (tagged.groupingSets([["gender"], ["age"], []], "gender", "age")
            .agg(F.count("*").alias("value"), F.grouping_id().alias("g")))
    rows = sets.select(
        F.when(F.col("g") == 3, F.lit("total")).when(F.col("g") == 1, F.lit("gender"))
        .otherwise(F.lit("age")).alias("facet"),
        F.when(F.col("g") == 3, F.lit("total")).when(F.col("g") == 1, F.col("gender"))
        .otherwise(F.col("age")).alias("name"),
        "value")
    zero = matches.sparkSession.createDataFrame([("total", "total", 0)],
                                                "facet string, name string, value bigint")
    return (rows.unionByName(zero)
            .groupBy("facet", "name").agg(F.sum("value").cast("bigint").alias("value")))


def facet_shares(facets: DataFrame) -> DataFrame:
    """Each slice's percentage of its facet (a window over the small facet table)."""
    total = F.sum("value").over(Window.partitionBy("facet"))
    return facets.withColumn(
        "pct", F.when(total == 0, F.lit(None).cast("double"))
        .otherwise(F.lit(100.0) * F.col("value") / total))


def page_of(matches: DataFrame, page: int, size: int) -> DataFrame:
    """Matches at positions ``(page-1)*size+1 .. page*size`` by ``order_detail_id``.

    For a later page the matches are sorted once into ranges; the number of rows
    per range tells where the page starts, so no more than ``size`` rows are gathered.
    """
    if size not in PAGE_SIZES:
        raise ValueError(f"page size must be one of {PAGE_SIZES}, got {size}")
    if page < 1:
        raise ValueError(f"page numbers start at 1, got {page}")
    if page == 1:
        return matches.orderBy("order_detail_id").limit(size)
    return SortedRows(matches, "order_detail_id").between((page - 1) * size, page * size).orderBy("order_detail_id")


def province_volume(sales: DataFrame, provinces: DataFrame, date: str) -> DataFrame:
    """Units sold per province on ``date`` with a colour band of 100 units each."""
    per = (sales.where(F.col("dt") == date)
           .groupBy("province_id").agg(F.sum("sku_num").alias("v")))
    p = provinces.select(F.col("province_id").alias("pid"), "name",
                         F.col("province_id").cast("string").alias("province_id"))
    value = F.coalesce(F.col("v"), F.lit(0)).cast("bigint")
    return (p.join(per, "province_id", "left")
            .select(F.col("pid").alias("province_id"), "name", value.alias("value"))
            .withColumn("band", (F.lit(1) + F.least(F.lit(5), F.floor(F.col("value") / 100)))
                        .cast("int")))


def user_sku_daily(sales: DataFrame) -> DataFrame:
    """Per day, buyer and product: units, distinct orders and amount."""
    line_amount = F.when(F.col("sku_price").isNotNull() & F.col("sku_num").isNotNull(),
                         F.col("sku_price") * F.col("sku_num"))
    return (sales.groupBy("dt", "user_id", "sku_id")
            .agg(F.sum("sku_num").alias("sku_num"),
                 F.countDistinct("order_id").alias("order_count"),
                 F.sum(line_amount).cast("decimal(38,2)").alias("order_amount")))


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """``sku_a, sku_b, orders, orders_a, orders_b, lift`` per pair of products sharing an order.

    ``baskets`` has distinct ``order_id, sku_id`` without null products.  Pairs
    form within one order only and are counted before they are shuffled.
    ``lift`` compares the shared orders with those expected by chance.
    """
    other = baskets.select("order_id", F.col("sku_id").alias("sku_b"))
    pairs = (baskets.select("order_id", F.col("sku_id").alias("sku_a")).join(other, "order_id")
             .where(F.col("sku_a") < F.col("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders")))
    sold = baskets.groupBy("sku_id").agg(F.count("*").alias("n"))
    total = baskets.agg(F.countDistinct("order_id")).scalar()
    return (pairs.join(sold.select(F.col("sku_id").alias("sku_a"), F.col("n").alias("orders_a")), "sku_a")
            .join(sold.select(F.col("sku_id").alias("sku_b"), F.col("n").alias("orders_b")), "sku_b")
            .select("sku_a", "sku_b", "orders", "orders_a", "orders_b",
                    (F.col("orders").cast("double") * total
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def recommendation_candidates(bought: DataFrame, n: int) -> DataFrame:
    """``user_id, sku_id, score, have``: products like something a buyer bought, among them the ``n`` best new ones.

    Every product lists the products like it, best first, in blocks of
    ``LIST_BLOCK``.  A buyer of ``m`` products reads the first ``n + m`` of each
    list: before any later one stand ``n`` better ones that are not yet bought.
    """
    one = bought.select("user_id", F.col("sku_id").alias("sku_a"))
    pairs = (one.join(bought.select("user_id", F.col("sku_id").alias("sku_b")), "user_id").where("sku_a < sku_b")
             .groupBy("sku_a", "sku_b").agg(F.count("*").alias("both")))
    buyers = bought.groupBy("sku_id").agg(F.count("*").alias("n"))
    score = F.col("both").cast("double") / (F.col("n_a") + F.col("n_b") - F.col("both"))
    similar = (pairs.join(buyers.select(F.col("sku_id").alias("sku_a"), F.col("n").alias("n_a")), "sku_a")
               .join(buyers.select(F.col("sku_id").alias("sku_b"), F.col("n").alias("n_b")), "sku_b")
               .select(score.alias("score"), F.explode(F.expr("array(struct(sku_a as have, sku_b as sku_id), struct(sku_b as have, sku_a as sku_id))")).alias("p"))
               .select("score", "p.have", "p.sku_id"))
    place = F.row_number().over(Window.partitionBy("have").orderBy(F.desc("score"), "sku_id"))
    lists = similar.withColumn("place", place).withColumn("block", F.expr(f"(place - 1) div {LIST_BLOCK}"))
    reach = bought.groupBy("user_id").agg((F.count("*") + n).alias("reach"))
    reads = (bought.join(reach, "user_id")
             .select("user_id", F.col("sku_id").alias("have"), "reach",
                     F.explode(F.expr(f"sequence(0L, (reach - 1) div {LIST_BLOCK})")).alias("block")))
    return (reads.join(lists, ["have", "block"]).where("place <= reach")
            .select("user_id", "sku_id", "score", "have"))


def recommendations(bought: DataFrame, n: int = 10) -> DataFrame:
    """``user_id, rank, sku_id, score, because_of``: the ``n`` products most like something a buyer bought.

    ``bought`` has distinct ``user_id, sku_id``.  Two products are as similar as
    the share of buyers of either that bought both.  Equal scores go to the
    smaller id, also among the purchases that explain a product.
    """
    best = (recommendation_candidates(bought, n)
            .groupBy("user_id", "sku_id").agg(F.min(F.struct((-F.col("score")).alias("less"), "have")).alias("b"))
            .join(bought, ["user_id", "sku_id"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("b.less", "sku_id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= n)
            .select("user_id", "rank", "sku_id", (-F.col("b.less")).alias("score"), F.col("b.have").alias("because_of")))


def sale_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Sale rows that differ between two states: ``added``, ``changed`` or ``removed``.

    The other columns hold the new row, and are NULL for a removed one.
    """
    columns = [c for c in schemas.SALE_COLUMNS if c != "order_detail_id"]
    before = old.select("order_detail_id", F.struct(*columns).alias("old"))
    after = new.select("order_detail_id", F.struct(*columns).alias("new"))
    change = (F.when(F.col("old").isNull(), F.lit("added"))
              .when(F.col("new").isNull(), F.lit("removed")).otherwise(F.lit("changed")))
    return (before.join(after, "order_detail_id", "full")
            .where(~F.col("old").eqNullSafe(F.col("new")))
            .select("order_detail_id", change.alias("change"), *[f"new.{c}" for c in schemas.SALE_COLUMNS
                                                                 if c != "order_detail_id"]))
