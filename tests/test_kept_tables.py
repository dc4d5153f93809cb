"""Tables kept between runs end where a full computation does.  All rows are made up for the tests."""

import os
import re
from collections import Counter

from shoppulse.plans import backfill, commerce, device_tables, sale_index
from tests import builders as b


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _devices(spark, path):
    """Four load hours: repeats, a copy, an earlier launch and a whole day that arrive late."""
    def start(log_id, minutes, mid, uid="1"):
        return log_id, b.at(60 * minutes), b.body(type="startup", mid=mid, uid=uid)

    return b.write_tables(path, app_logs=b.logs(spark, [
        start(1, 10, "a"), start(2, 20, "b"), start(2, 20, "b"), start(3, 30, "a", "2"),
        start(4, 70, "a"), start(5, 5, "a", "3"), start(6, 75, "c", None),
        (7, b.at(60 * 130), b.body(type="event", mid="a", evid="coupon")), start(8, -1440, "a"), start(9, -1440, "d"),
        start(10, 190, "b"), start(11, 190, "a"), (12, b.at(60 * 200), "{")]))


def test_an_interrupted_load_counts_for_nothing(spark, scratch_dir):
    data, tables = _devices(spark, f"{scratch_dir}/data"), f"{scratch_dir}/tables"
    device_tables.load_active_devices(spark, data, f"{scratch_dir}/whole", "2025-06-10 11")
    # Only the first table of the load was written before it stopped.
    part = spark.read.parquet(f"{scratch_dir}/whole/generation=0/active_devices/batch=to-6")
    part.drop("attempt").write.partitionBy("log_date").parquet(
        f"{tables}/generation=0/active_devices/batch=to-6/attempt=stopped")
    assert device_tables.active_devices(spark, tables).count() == 0
    got = _rows(device_tables.load_active_devices(spark, data, tables))
    assert got == _rows(device_tables.load_active_devices(spark, data))


def test_daily_refreshes_build_the_sale_index(spark, scratch_dir):
    day = 86400

    def detail(oid, order_id, name="cup"):
        return {"id": oid, "order_id": order_id, "sku_id": "9", "sku_name": name, "sku_price": "2.50", "sku_num": "1"}

    def when(days):
        return b.at(days * day)

    data = b.write_tables(scratch_dir, change_entries=b.entries(spark, [
        b.entry(1, "user_info", "INSERT", [{"id": "7", "user_age": "30"}], exec_time=when(0)),
        b.entry(2, "order_info", "INSERT", [b.order("1", "7", "2025-06-10 09:00:00")], exec_time=when(0)),
        b.entry(3, "order_detail", "INSERT", [detail("11", "1"), detail("12", "2")], exec_time=when(0)),
        b.entry(4, "user_info", "UPDATE", [{"id": "7", "user_age": "31"}], exec_time=when(1)),
        b.entry(5, "order_info", "INSERT", [b.order("2", "8", "2025-06-10 09:00:00")], exec_time=when(1)),
        b.entry(6, "order_detail", "INSERT", [detail("11", "none")], exec_time=when(3))]))
    index = f"{scratch_dir}/index"

    def refresh(date):
        changed = sale_index.refresh_sale_index(spark, data, date, index)
        return sorted((r.order_detail_id, r.change, r.user_age) for r in changed.collect())

    assert refresh("2025-06-10") == [("11", "added", 30)]
    assert refresh("2025-06-11") == [("11", "changed", 31), ("12", "added", None)]
    before = _rows(backfill.read_documents(spark, index))
    assert refresh("2025-06-12") == []
    refresh("2025-06-11")
    assert _rows(backfill.read_documents(spark, index)) == before
    assert refresh("2025-06-13") == [("11", "removed", None)]
    left = {r.doc_id for r in backfill.read_documents(spark, index).collect()}
    assert left == {r.order_detail_id for r in commerce.sale_details(spark, data).collect()} == {"12"}


def test_searches_read_the_kept_sale_index(spark, scratch_dir, data_root):
    """Refreshed over the last days only, the index answers like the change log."""
    data = os.path.join(data_root, "odd")
    index = f"{scratch_dir}/index"
    days = [r.dt for r in commerce.sale_details(spark, data).select("dt").distinct().orderBy("dt").collect()]
    for date in ("2025-06-12", "2025-06-14", "2025-06-25"):  # days between are caught up on
        sale_index.refresh_sale_index(spark, data, date, index)
    assert _rows(sale_index.refresh_sale_index(spark, data, "2025-06-12", index)) == Counter()

    def words(*where):
        return {(r.dt, r.word): (r.lines, tuple(r.order_detail_ids)) for r in sale_index.sale_word_index(spark, data, *where).collect()}

    expected = words()
    assert words(index) == expected
    (_, word), _ = max(expected.items(), key=lambda e: e[1][0])
    for date, keyword in ((days[1], ""), (days[2], word.upper() + " "), (days[3], f"{word} nothing-like-it")):
        got = commerce.sale_keyword_matches(spark, "", date, keyword, index)
        assert _rows(got) == _rows(commerce.sale_keyword_matches(spark, data, date, keyword))
        scans = [x for x in got._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in x]
        assert scans and all(re.search(rf"PartitionFilters: \[[^\]]*= {date}\)", x) for x in scans)
