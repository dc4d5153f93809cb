"""Command line: run one batch query, start one streaming job, or keep a table up to date.

    python -m shoppulse query daily_active_devices --data DIR --out PATH [--param k=v ...]
    python -m shoppulse stream daily_active_devices --source DIR --out DIR --checkpoint DIR
    python -m shoppulse repair-order-lines --data DIR --table DIR
    python -m shoppulse load-devices --data DIR --tables DIR [--through "2025-06-14 09"]
    python -m shoppulse report-devices --tables DIR --date 2025-06-14
    python -m shoppulse compact-devices --tables DIR
    python -m shoppulse refresh-sale-index --data DIR --index DIR --date 2025-06-14

Batch results are written as Parquet to a new folder ``--out`` (or shown
when it is omitted).  Streams run every five seconds until stopped; ``--until-done``
consumes the available input and stops.  The Spark master and settings come
from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shoppulse.catalog import BATCH_QUERIES
from shoppulse.plans import device_tables, sale_index
from shoppulse.sources import tables
from shoppulse.streaming import jobs

STREAMS = {
    "log_routing": lambda s, a: jobs.start_log_routing(s, a.source, a.out, a.checkpoint, a.every),
    "daily_active_devices": lambda s, a: jobs.start_daily_active_devices(
        s, a.source, a.out, a.checkpoint, a.every),
    "coupon_alerts": lambda s, a: jobs.start_coupon_alerts(s, a.source, a.out, a.checkpoint,
                                                           a.every),
    "change_routing": lambda s, a: jobs.start_change_routing(s, a.source, a.out, a.checkpoint,
                                                             a.every),
    "order_ingest": lambda s, a: jobs.start_order_ingest(s, a.source, a.out, a.checkpoint,
                                                         a.every),
    "user_upserts": lambda s, a: jobs.start_user_upserts(s, a.source, a.out, a.checkpoint,
                                                         a.every),
    "order_lines": lambda s, a: jobs.start_order_lines(s, a.source, a.out, a.checkpoint, a.every),
    "first_orders": lambda s, a: jobs.start_first_orders(s, a.source, a.out, a.checkpoint,
                                                         a.every),
    "sale_details": lambda s, a: jobs.start_sale_details(s, a.source, a.users, a.out,
                                                         a.checkpoint, a.every),
    "realtime_reports": lambda s, a: jobs.start_realtime_reports(s, a.source, a.orders, a.out,
                                                                 a.checkpoint, a.every),
}


def _params(pairs: list[str]) -> dict:
    out = {}
    for p in pairs:
        k, _, v = p.partition("=")
        out[k] = int(v) if v.isdigit() and k in ("page", "size", "chunk_size") else v
    return out


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="shoppulse")
    sub = ap.add_subparsers(dest="cmd", required=True)
    q = sub.add_parser("query", help="run a batch query")
    q.add_argument("name", choices=sorted(BATCH_QUERIES))
    q.add_argument("--data", required=True, help="folder holding <table>.parquet")
    q.add_argument("--out", help="write the result here as Parquet")
    q.add_argument("--param", action="append", default=[], help="k=v, e.g. date=2025-06-14")
    st = sub.add_parser("stream", help="start a streaming job")
    st.add_argument("name", choices=sorted(STREAMS))
    st.add_argument("--source", required=True,
                    help="landing folder (tables for first_orders/sale_details/realtime_reports)")
    st.add_argument("--out", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--users", help="user table (sale_details)")
    st.add_argument("--orders", help="order job output (realtime_reports)")
    st.add_argument("--until-done", action="store_true")
    repair = sub.add_parser("repair-order-lines", help="restore order lines that came too late for the stream")
    repair.add_argument("--data", required=True, help="folder holding change_entries.parquet")
    repair.add_argument("--table", required=True, help="output folder of the order_lines stream")
    load = sub.add_parser("load-devices", help="add new logs to the kept device tables")
    load.add_argument("--data", required=True, help="folder holding app_logs.parquet")
    load.add_argument("--through", help="last hour to load, yyyy-MM-dd HH (default: all)")
    report = sub.add_parser("report-devices", help="active and new devices of a day, from the kept tables")
    report.add_argument("--date", required=True)
    compact = sub.add_parser("compact-devices", help="merge the batches of the kept device tables")
    for p in (load, report, compact):
        p.add_argument("--tables", required=True, help="folder of the kept device tables")
    index = sub.add_parser("refresh-sale-index", help="apply one day of changes to the sale search index")
    index.add_argument("--data", required=True, help="folder holding change_entries.parquet")
    index.add_argument("--index", required=True, help="folder of the index documents")
    index.add_argument("--date", required=True)
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName(f"shoppulse-{getattr(args, 'name', args.cmd)}").getOrCreate()
    if args.cmd == "repair-order-lines":
        jobs.repair_order_lines(spark, tables.change_entries(spark, args.data), args.table)
        return 0
    if args.cmd == "load-devices":
        device_tables.load(tables.app_logs(spark, args.data), args.tables, args.through)
        return 0
    if args.cmd == "report-devices":
        device_tables.day_report(spark, args.tables, args.date).orderBy("name", "hour").show(50)
        return 0
    if args.cmd == "compact-devices":
        device_tables.compact(spark, args.tables)
        return 0
    if args.cmd == "refresh-sale-index":
        sale_index.refresh_sale_index(spark, args.data, args.date, args.index)
        return 0
    if args.cmd == "query":
        df = BATCH_QUERIES[args.name](spark, args.data, **_params(args.param))
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(50, truncate=False)
        return 0
    args.every = None if args.until_done else jobs.EVERY
    query = STREAMS[args.name](spark, args)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
