"""Physical-plan checks: no Python in the hot path, filters at the scan, one log parse for alerts."""

import contextlib
import io
import os

import pytest

from shoppulse.catalog import BATCH_QUERIES


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_no_python_udf(spark, small, name):
    plan = formatted(BATCH_QUERIES[name](spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("name", ["hourly_dau_comparison"
                                  ])
def test_report_day_reaches_the_scan(spark, small, name):
    plan = formatted(BATCH_QUERIES[name](spark, small, date="2025-06-10"))
    assert "LessThan(received_at,2025-06-11" in plan


def test_change_filters_pushed_and_columns_pruned(spark, small):
    plan = formatted(BATCH_QUERIES["ingest_orders"](spark, small))
    assert "EqualTo(database,shop)" in plan and "EqualTo(entry_type,ROWDATA)" in plan
    assert "exec_time" not in plan.split("ReadSchema")[1].splitlines()[0]


def test_alert_plan_reads_materialised_events(spark, small):
    plan = formatted(BATCH_QUERIES["coupon_abuse_alerts"](spark, small))
    assert "body" not in plan
