"""Small input tables built by the tests.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from shoppulse import schemas

T0 = dt.datetime(2025, 6, 10, 10, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float, base: dt.datetime = T0) -> dt.datetime:
    return base + dt.timedelta(seconds=seconds)


def body(**kw) -> str:
    return json.dumps(kw)


def logs(spark, rows):
    """rows: (log_id, received_at datetime, body text)."""
    return spark.createDataFrame(rows, schemas.APP_LOGS)


def entry(seq, table, op, images, database="shop", entry_type="ROWDATA", exec_time=None):
    """One change entry; images is a list of dicts (or lists of pairs) or None."""
    rows = None
    if images is not None:
        rows = []
        for img in images:
            pairs = list(img.items()) if isinstance(img, dict) else img
            rows.append({"after": [{"name": k, "value": v} for k, v in pairs]})
    return (seq, exec_time or at(seq), database, entry_type, table, op, rows)


def entries(spark, rows):
    return spark.createDataFrame(rows, schemas.CHANGE_ENTRIES)


def provinces(spark, rows=None):
    rows = rows or [(1, "Norsi", "norsi", "west", "XP-01"), (2, "Luri", "luri", "north", "XP-02")]
    return spark.createDataFrame(rows, schemas.PROVINCES)


def write_tables(path: str, **tables) -> str:
    """Write the given DataFrames as <path>/<name>.parquet and return path."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(path, f"{name}.parquet"))
    return path


def order(oid, user_id, create_time, amount="10.00", tel="13800000042", province="1", **extra):
    img = {"id": oid, "consignee": "Ann", "consignee_tel": tel, "total_amount": amount,
           "order_status": "1001", "user_id": user_id, "create_time": create_time,
           "province_id": province}
    img.update(extra)
    return img
