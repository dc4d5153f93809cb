import os

from shoppulse.operators import changes, orders as O, sales as S
from shoppulse.plans import commerce
from tests.builders import entries, entry, order, provinces, write_tables


def rows_of(spark, es):
    return changes.change_rows(entries(spark, es))


def test_routing_keeps_four_of_nine(spark):
    es = []
    seq = 1
    for table in ["order_info", "order_detail", "user_info"]:
        for op in ["INSERT", "UPDATE", "DELETE"]:
            es.append(entry(seq, table, op, [{"id": str(seq)}]))
            seq += 1
    es += [entry(20, "order_info", "INSERT", [{"id": "x"}], database="ops_audit"),
           entry(21, "", None, None, entry_type="TRANSACTIONBEGIN"),
           entry(22, "order_info", "INSERT", []),
           entry(23, "payment_info", "INSERT", [{"id": "p"}])]
    msgs = changes.messages(rows_of(spark, es)).collect()
    assert sorted((m.seq, m.topic) for m in msgs) == [
        (1, "order"), (4, "order_detail"), (7, "user"), (8, "user")]


def test_one_message_per_row_and_copies_once(spark):
    e = entry(5, "order_detail", "INSERT", [{"id": "a", "n": None}, {"id": "b"}, {"id": "c"}])
    msgs = changes.messages(rows_of(spark, [e, e])).collect()
    assert sorted((m.pos, m.value) for m in msgs) == [
        (1, '{"id":"a","n":null}'), (2, '{"id":"b"}'), (3, '{"id":"c"}')]


def test_order_shaping_and_rejects(spark):
    es = [entry(1, "order_info", "INSERT", [
        order("1", "7", "2025-06-01 07:05:00", tel="13800000042"),
        order("2", "7", "2025/06/02 08:00:00", tel="13"),
        order("3", "8", "2025-06-03 09:00:00", tel=None, amount="abc"),
        order("4", "8", "2025-06-03"),
        order(None, "8", "2025-06-03 09:00:00"),
        [("id", "6"), ("user_id", "1"), ("user_id", "2"), ("create_time", "2025-06-01 01:00:00")],
    ])]
    rows = rows_of(spark, es)
    got = {r.id: r for r in O.ingest_orders(rows).collect()}
    assert sorted(got) == ["1", "2", "3"]
    assert got["1"].consignee_tel == "138********" and got["2"].consignee_tel == "13********"
    assert got["3"].consignee_tel is None and got["3"].total_amount is None
    assert (got["2"].create_date, got["2"].create_hour) == ("2025/06/02", "08")
    assert {r.is_first_order for r in got.values()} == {"yes"}
    rej = {r.pos: r.reason for r in O.order_rejects(rows).collect()}
    assert rej == {4: "bad_create_time", 5: "no_id", 6: "repeated_column"}


def test_latest_message_wins_per_id(spark):
    es = [entry(9, "order_info", "INSERT", [order("1", "7", "2025-06-01 07:00:00", amount="9.00")]),
          entry(3, "order_info", "INSERT", [order("1", "7", "2025-06-01 07:00:00", amount="3.00")])]
    assert O.ingest_orders(rows_of(spark, es)).first().total_amount == 9
    placed = O.shape_orders(O.accepted_order_fields(rows_of(spark, es)), "seq", "pos")
    assert [(r.total_amount, r.seq, r.pos) for r in placed.collect()] == [(9, 9, 1)]


def test_first_order_flags(spark):
    es = [entry(1, "order_info", "INSERT", [
        order("10", "1", "2025-06-01 08:00:00"), order("11", "1", "2025-06-02 08:00:00"),
        order("21", "2", "2025-06-05 08:00:00"), order("20", "2", "2025-06-05 08:00:00"),
        order("30", "3", "bad time x:y"), order("31", "3", "2025/06/09 08:00:00"),
        order("40", None, "2025-06-01 08:00:00")])]
    o = O.ingest_orders(rows_of(spark, es))
    flags = {r.id: r.is_first_order for r in O.flag_first_orders(o).collect()}
    assert flags == {"10": "yes", "11": "no", "20": "yes", "21": "no", "31": "yes", "30": "no",
                     "40": None}
    firsts = {r.user_id: (r.first_order_id, r.orders) for r in O.buyer_first_orders(o).collect()}
    assert firsts == {"1": ("10", 2), "2": ("20", 2), "3": ("31", 2)}
    known = {r.id: r.known_buyer for r in O.mark_known_buyers(o, "2025-06-05").collect()}
    assert known == {"20": "yes", "21": "yes"}
    known = {r.id: r.known_buyer for r in O.mark_known_buyers(o, "2025-06-02").collect()}
    assert known == {"11": "no"}


def test_update_before_insert_keeps_update(spark):
    es = [entry(8, "user_info", "UPDATE", [{"id": "5", "user_level": "2", "user_age": "x"}]),
          entry(2, "user_info", "INSERT", [{"id": "5", "user_level": "1", "user_age": "30"}]),
          entry(9, "user_info", "DELETE", [{"id": "5", "user_level": "3"}])]
    u = S.latest_users(rows_of(spark, es)).collect()
    assert [(r.id, r.user_level, r.user_age) for r in u] == [("5", 2, None)]


def test_lines_sales_and_orphans(spark, scratch_dir):
    es = [entry(1, "order_info", "INSERT", [order("1", "7", "2025-06-10 07:00:00"),
                                            order("2", "7", "2025-06-10")]),
          entry(2, "order_detail", "INSERT", [
              {"id": "d1", "order_id": "1", "sku_name": "Red  Rain JACKET", "sku_price": "2.50",
               "sku_num": "3"},
              {"id": "d2", "order_id": "2", "sku_name": "red lamp", "sku_num": "x"},
              {"id": "d3", "order_id": "3", "sku_name": None}]),
          entry(3, "user_info", "INSERT", [{"id": "7", "user_gender": "m", "user_age": "20"}])]
    path = write_tables(scratch_dir, change_entries=entries(spark, es), provinces=provinces(spark))
    lines = commerce.order_lines(spark, path).collect()
    assert [(r.order_detail_id, r.sku_num, float(r.sku_price)) for r in lines] == [("d1", 3, 2.5)]
    orphans = {r.order_detail_id: r.reason for r in commerce.order_detail_orphans(spark, path).collect()}
    assert orphans == {"d2": "order_rejected", "d3": "order_missing"}
    sale = commerce.sale_details(spark, path).first()
    assert (sale.user_gender, sale.user_age, sale.dt) == ("m", 20, "2025-06-10")
    daily = commerce.user_sku_daily(spark, path).first()
    assert (daily.sku_num, daily.order_count, float(daily.order_amount)) == (3, 1, 7.5)
    pmap = {r.province_id: (r.value, r.band) for r in
            commerce.province_sales_map(spark, path, date="2025-06-10").collect()}
    assert pmap == {1: (3, 1), 2: (0, 1)}


def test_order_messages_parse_with_explicit_schema(spark):
    """Orders parsed from published JSON messages equal orders built from the change rows."""
    es = [entry(1, "order_info", "INSERT", [order("1", "7", "2025-06-01 07:05:00", amount="12.50"),
                                            order("2", "8", "2025/06/02 08:00:00", amount=None)])]
    rows = rows_of(spark, es)
    msgs = changes.messages(rows).where("topic = 'order'")
    parsed = O.parse_order_messages(msgs)
    assert dict(parsed.dtypes)["total_amount"] == "decimal(18,2)"
    via_json = sorted(map(tuple, O.shape_orders(parsed).collect()))
    assert via_json == sorted(map(tuple, O.ingest_orders(rows).collect()))


def test_scan_day_reads_one_partition(spark, tmp_path):
    from shoppulse.sources import sinks
    df = spark.createDataFrame([("a", 1, "2025-06-01"), ("a", 2, "2025-06-01"), ("b", 1, "2025-06-02")],
                               "k string, v int, d string")
    sinks.write_batch(df, str(tmp_path / "t"), 0, ["d"])
    sinks.write_batch(df.where("v = 2").selectExpr("k", "3 AS v", "d"), str(tmp_path / "t"), 1, ["d"])
    got = sinks.scan_day(spark, str(tmp_path / "t"), "d", "2025-06-01", ["k"], ["v"],
                         schema="k string, v int, batch string, attempt string, d string")
    assert [tuple(r) for r in got.collect()] == [("a", 3, "2025-06-01")]


def test_batches_are_written_once_and_nothing_is_removed(spark, tmp_path):
    from shoppulse.sources import sinks
    path = str(tmp_path / "t")
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    sinks.write_batch(df, path, 7)
    sinks.write_batch(df.selectExpr("k", "v + 1 AS v"), path, 7)
    attempts = os.listdir(os.path.join(path, "batch=7"))
    assert len(attempts) == 1
    # An attempt that never committed (no _SUCCESS marker) is left in place and superseded.
    os.makedirs(os.path.join(path, "batch=8", "attempt=dead", "_temporary"))
    sinks.write_batch(df.selectExpr("k", "5 AS v"), path, 8)
    assert len(os.listdir(os.path.join(path, "batch=8"))) == 2
    got = sinks.read_keyed(spark, path, ["k"], ["v"], schema="k string, v int, batch string, attempt string")
    assert [tuple(r) for r in got.collect()] == [("a", 5)]


def test_documents_rewrite_replaces_and_empty_writes_nothing(spark, tmp_path):
    from shoppulse.plans import backfill
    path = str(tmp_path / "docs")
    docs = spark.createDataFrame([("m_2025-06-10", '{"a":1}'), ("m2_2025-06-10", '{"a":2}')],
                                 "doc_id string, doc string")
    backfill.write_documents(docs, path, 1)
    newer = spark.createDataFrame([("m_2025-06-10", '{"a":9}')], "doc_id string, doc string")
    backfill.write_documents(newer, path, 2)
    backfill.write_documents(docs.where("false"), path, 3)
    assert not os.path.exists(os.path.join(path, "batch=3"))
    got = dict(map(tuple, backfill.read_documents(spark, path).collect()))
    assert got == {"m_2025-06-10": '{"a":9}', "m2_2025-06-10": '{"a":2}'}


def test_save_sale_details_by_day(spark, scratch_dir, tmp_path):
    es = [entry(1, "order_info", "INSERT", [order("1", "7", "2025-06-10 07:00:00")]),
          entry(2, "order_detail", "INSERT", [{"id": "d1", "order_id": "1", "sku_num": "2"}])]
    path = write_tables(scratch_dir, change_entries=entries(spark, es), provinces=provinces(spark))
    out = str(tmp_path / "sales")
    commerce.save_sale_details(spark, path, out, "r1")
    commerce.save_sale_details(spark, path, out, "r1")
    assert os.listdir(os.path.join(out, "batch=r1", os.listdir(os.path.join(out, "batch=r1"))[0])) \
        .count("dt=2025-06-10") == 1
