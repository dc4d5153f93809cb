import datetime as dt
import json

import pytest

from shoppulse.plans import reports
from tests.builders import body, entries, entry, logs, order, provinces, write_tables

D = dt.datetime(2025, 6, 10, tzinfo=dt.timezone.utc)


@pytest.fixture()
def shop(spark, scratch_dir):
    lg = logs(spark, [(1, D.replace(hour=7), body(type="startup", mid="m1", uid="1", area="norsi")),
                      (2, D.replace(hour=9), body(type="startup", mid="m2", uid="2", area="luri")),
                      (3, D - dt.timedelta(hours=20), body(type="startup", mid="m1", uid="1"))])
    es = [entry(1, "order_info", "INSERT", [
        order("1", "1", "2025-06-10 07:30:00", amount="10.50"),
        order("2", "1", "2025-06-10 07:45:00", amount=None),
        order("3", "2", "2025-06-09 23:00:00", amount="1.25", province="2")])]
    return write_tables(scratch_dir, app_logs=lg, change_entries=entries(spark, es),
                        provinces=provinces(spark))


def test_realtime_totals(spark, shop):
    got = [(r.position, r.id, r.value) for r in reports.realtime_totals(spark, shop, "2025-06-10").collect()]
    assert got == [(1, "dau", 2.0), (2, "new_mid", 1.0), (3, "order_amount", 10.5)]
    empty = [r.value for r in reports.realtime_totals(spark, shop, "2025-01-01").collect()]
    assert empty == [0.0, 0.0, None]


def test_hourly_comparisons(spark, shop):
    dau = {r.hour: (r.today, r.yesterday) for r in
           reports.hourly_dau_comparison(spark, shop, "2025-06-10").collect()}
    assert len(dau) == 24 and dau["07"] == (1, 0) and dau["09"] == (1, 0) and dau["04"] == (0, 1)
    amt = {r.hour: (r.today, r.yesterday) for r in
           reports.hourly_order_amount_comparison(spark, shop, "2025-06-10").collect()}
    assert amt["07"] == (10.5, 0.0) and amt["23"] == (0.0, 1.25)


def test_hourly_maps(spark, shop):
    r = reports.hourly_maps_report(spark, shop, "order_amount", "2025-06-10").first()
    assert r.today == {"07": 10.5} and r.yesterday == {"23": 1.25}
    assert json.loads(r.report) == {"today": {"07": 10.5}, "yesterday": {"23": 1.25}}
    r = reports.hourly_maps_report(spark, shop, "dau", "2025-01-01").first()
    assert r.today == {} and r.yesterday == {}
    with pytest.raises(ValueError):
        reports.hourly_maps_report(spark, shop, "visits", "2025-06-10")


def test_kpi_and_province_history(spark, shop):
    kpi = {r.day: (r.dau, r.new_devices, r.orders) for r in reports.daily_kpi_history(spark, shop).collect()}
    assert kpi["2025-06-10"] == (2, 1, 2) and kpi["2025-06-09"] == (1, 1, 1)
    prov = {(r.day, r.province_id): (r.dau, r.orders) for r in
            reports.province_activity_by_day(spark, shop).collect()}
    assert prov[("2025-06-10", 1)] == (1, 2) and prov[("2025-06-10", 2)] == (1, 0)
    assert len(prov) == 4
