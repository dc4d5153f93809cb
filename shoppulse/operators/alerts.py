"""Coupon-abuse alerts over five-minute windows sliding every five seconds.

A device window ``[s, s + 300000)`` ms (``s`` a multiple of 5000) alerts when
its coupon claims name at least three distinct accounts and none of its
events is an item click.  One alert is kept per device and minute.

Batch plan ("panes"): events are first aggregated per device and 5-second
pane.  Running totals over a device's panes then give the windows; no pane is
copied to the 60 windows that hold it.  The event-name list, which only
alerts carry, is attached afterwards to the few windows that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoppulse.functions import alert_id
from shoppulse.functions.scalars import DAY_MS

COUPON = "coupon"
CLICK = "clickItem"
WINDOW_MS = 300_000
SLIDE_MS = 5_000
MIN_ACCOUNTS = 3


def _panes_per_window(window_ms: int, slide_ms: int) -> int:
    if window_ms % slide_ms:
        raise ValueError("the window length must be a multiple of the slide")
    return window_ms // slide_ms


def pane_profiles(events: DataFrame, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Per ``(mid, pane)``: coupon accounts and items, distinct logs, click flag.

    Copies of a log id collapse here because logs are counted by distinct id.
    """
    coupon = F.col("evid") == COUPON
    return (events
            .withColumn("pane", F.floor(F.col("ts") / F.lit(slide_ms)))
            .groupBy("mid", "pane")
            .agg(F.collect_set(F.when(coupon, F.col("uid"))).alias("uids"),
                 F.collect_set(F.when(coupon, F.col("itemid"))).alias("item_ids"),
                 F.collect_set("log_id").alias("log_ids"),
                 F.max(F.coalesce(F.col("evid") == CLICK, F.lit(False))).alias("clicked"))
            .withColumn("n", F.size("log_ids")).drop("log_ids"))


def windows_from_panes(panes: DataFrame, window_ms: int = WINDOW_MS,
                       slide_ms: int = SLIDE_MS) -> DataFrame:
    """Running totals of a device's panes for every window that holds one.

    What a window holds changes only where a pane enters or leaves.  Totals are
    taken at these two points of each pane, over the panes ahead, and hold for all
    windows up to the next point.  A device's days are summed apart, so a busy
    device is shared among tasks.
    """
    n = _panes_per_window(window_ms, slide_ms)
    day = max(DAY_MS // slide_ms, n)
    # A pane near midnight also belongs to windows that begin on the day before.
    by_day = panes.select(
        "mid", "pane", "uids", "item_ids", "n", F.col("clicked").cast("int").alias("c"),
        F.explode(F.expr(f"array_distinct(array(floor((pane - {n - 1}) / {day}), floor(pane / {day})))")).alias("day"))
    here = "struct(pane as at, false as is_point, n, c, uids, item_ids)"
    point = "struct({at} as at, true as is_point, null as n, null as c, null as uids, null as item_ids)"
    enters, leaves = (point.format(at=x) for x in (f"greatest(pane - {n - 1}, day * {day})", "pane + 1"))
    rows = by_day.select("mid", "day", F.expr(f"inline(array({here}, {enters}, {leaves}))"))
    days = Window.partitionBy("mid", "day").orderBy("at")
    ahead = days.rangeBetween(0, n - 1)
    totals = (rows.withColumn("event_count", F.sum("n").over(ahead)).withColumn("clicks", F.max("c").over(ahead))
              .withColumn("all_uids", F.collect_list("uids").over(ahead))
              .withColumn("all_items", F.collect_list("item_ids").over(ahead))
              .where("is_point")
              .withColumn("until", F.least(F.coalesce(F.lead("at").over(days), (F.col("day") + 1) * day), (F.col("day") + 1) * day))
              .where("until > at and event_count > 0"))

    def members(column: str):
        return F.array_sort(F.array_distinct(F.flatten(column)))

    return (totals.select("mid", "at", "until", members("all_uids").alias("uids"), members("all_items").alias("item_ids"),
                          F.col("event_count").cast("bigint").alias("event_count"), (F.col("clicks") == 1).alias("clicked"))
            .withColumn("start", F.explode(F.expr("sequence(at, until - 1)")))
            .select((F.col("start") * slide_ms).cast("bigint").alias("window_start"), "mid", "uids", "item_ids",
                    "event_count", "clicked"))


def device_window_profiles(events: DataFrame, window_ms: int = WINDOW_MS,
                           slide_ms: int = SLIDE_MS) -> DataFrame:
    """``window_start, mid, uids, item_ids, event_count, clicked`` for every
    device window holding at least one event."""
    return windows_from_panes(pane_profiles(events, slide_ms), window_ms, slide_ms)


def panes_near_enough_accounts(panes: DataFrame, window_ms: int = WINDOW_MS,
                               slide_ms: int = SLIDE_MS,
                               min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Panes that can belong to an alerting window; the others are dropped early.

    Time is cut into fixed buckets of one window length.  A sliding window
    overlaps at most two neighbouring buckets, so it can reach
    ``min_accounts`` coupon accounts only if that bucket pair does.  Keeping
    every pane of such "hot" pairs leaves each possibly-alerting window
    complete; windows built from the rest cannot alert.  The bucket tables
    hold one row per device and five minutes.
    """
    per_bucket = window_ms // slide_ms
    bucketed = panes.withColumn("bucket", F.floor(F.col("pane") / F.lit(per_bucket)))
    buckets = (bucketed.groupBy("mid", "bucket")
               .agg(F.array_distinct(F.flatten(F.collect_list("uids"))).alias("u")))
    # Rows per device are bounded by the time span (one per five minutes),
    # not by the data volume, so a per-device window is safe for a hot device.
    nxt = Window.partitionBy("mid").orderBy("bucket")
    following = F.when(F.lead("bucket").over(nxt) == F.col("bucket") + 1, F.lead("u").over(nxt))
    empty = F.array().cast("array<string>")
    pair_accounts = F.size(F.array_union(F.col("u"), F.coalesce(following, empty)))
    wanted = (buckets.withColumn("pair_accounts", pair_accounts)
              .where(F.col("pair_accounts") >= min_accounts)
              .select("mid", F.explode(F.array(F.col("bucket"), F.col("bucket") + 1))
                      .alias("bucket"))
              .distinct())
    return bucketed.join(wanted, ["mid", "bucket"], "left_semi").drop("bucket")


def candidate_windows(profiles: DataFrame, window_ms: int = WINDOW_MS,
                      min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Windows meeting the rule, with alert ``ts`` (window end - 1) and ``alert_id``."""
    ts = F.col("window_start") + F.lit(window_ms - 1)
    return (profiles.where((F.size("uids") >= min_accounts) & ~F.col("clicked"))
            .select("window_start", "mid", alert_id(F.col("mid"), ts).alias("alert_id"),
                    ts.alias("ts"), "uids", "item_ids"))


def throttle(candidates: DataFrame) -> DataFrame:
    """One alert per ``alert_id`` (device and minute): the window that ends last."""
    return (candidates
            .groupBy("alert_id")
            .agg(F.max(F.struct("window_start", "mid", "ts", "uids", "item_ids")).alias("a"))
            .select("alert_id", F.col("a.window_start").alias("window_start"),
                    F.col("a.mid").alias("mid"), F.col("a.ts").alias("ts"),
                    F.col("a.uids").alias("uids"), F.col("a.item_ids").alias("item_ids")))


def attach_events(windows: DataFrame, events: DataFrame, window_ms: int = WINDOW_MS,
                  slide_ms: int = SLIDE_MS) -> DataFrame:
    """Add ``events``: every event name in each window, ordered by ``(ts, evid)``.

    Windows are spread to their panes and equi-joined with the events on
    ``(mid, pane)``; each distinct log appears once, repeats of a name stay.
    """
    n = _panes_per_window(window_ms, slide_ms)
    wanted = (windows.select("mid", "window_start")
              .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
              .select("mid", "window_start",
                      (F.floor(F.col("window_start") / F.lit(slide_ms)) + F.col("k"))
                      .alias("pane")))
    ev = (events.where(F.col("evid").isNotNull())
          .select("mid", F.floor(F.col("ts") / F.lit(slide_ms)).alias("pane"),
                  F.struct("ts", "evid", "log_id").alias("e")))
    lists = (wanted.join(ev, ["mid", "pane"], "inner")
             .groupBy("mid", "window_start")
             .agg(F.array_sort(F.collect_set("e")).alias("es"))
             .select("mid", "window_start",
                     F.transform("es", lambda e: e["evid"]).alias("events")))
    empty = F.array().cast("array<string>")
    return (windows.join(lists, ["mid", "window_start"], "left")
            .withColumn("events", F.coalesce(F.col("events"), empty)))


def alert_windows(events: DataFrame, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                  min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Every window meeting the rule (``candidate_windows`` over pruned panes)."""
    return alert_windows_from_panes(pane_profiles(events, slide_ms), window_ms, slide_ms,
                                    min_accounts)


def alert_windows_from_panes(panes: DataFrame, window_ms: int = WINDOW_MS,
                             slide_ms: int = SLIDE_MS,
                             min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """``alert_windows`` from already aggregated pane profiles."""
    kept = panes_near_enough_accounts(panes, window_ms, slide_ms, min_accounts)
    return candidate_windows(windows_from_panes(kept, window_ms, slide_ms), window_ms,
                             min_accounts)


def coupon_alerts(events: DataFrame, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                  min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Stored alerts: ``alert_id, mid, uids, item_ids, events, ts``."""
    kept = throttle(alert_windows(events, window_ms, slide_ms, min_accounts))
    return (attach_events(kept, events, window_ms, slide_ms)
            .select("alert_id", "mid", "uids", "item_ids", "events", "ts"))


def alert_summary(events: DataFrame, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                  min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Stored alerts without the event list: ``alert_id, mid, uids, item_ids, ts``."""
    return alert_summary_from_panes(pane_profiles(events, slide_ms), window_ms, slide_ms,
                                    min_accounts)


def alert_summary_from_panes(panes: DataFrame, window_ms: int = WINDOW_MS,
                             slide_ms: int = SLIDE_MS,
                             min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """``alert_summary`` from already aggregated pane profiles."""
    return (throttle(alert_windows_from_panes(panes, window_ms, slide_ms, min_accounts))
            .select("alert_id", "mid", "uids", "item_ids", "ts"))
