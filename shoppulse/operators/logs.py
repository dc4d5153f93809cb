"""App-log collection: parse, stamp, route and quarantine.

A log body is parsed once into a struct with an explicit schema, which is null
if the body is not exactly one JSON object.  The device id is kept as a variant
so that only JSON text counts as a device id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from shoppulse import schemas
from shoppulse.functions import epoch_millis, utc_date, utc_hour

STARTUP = "startup"
EVENT = "event"
REJECTED = "rejected"

BAD_JSON = "bad_json"
NO_MID = "no_mid"


#: Stands behind a body while it is parsed; no app sends it.
_END = "end of body 0f6a2c"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_parsed(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``j``, the text parsed with the explicit log schema.

    The text is read as the first of two array elements; the second marks the
    end.  Blank texts, several values, and anything behind the closing brace
    change what comes back, and are refused.  The parsed body passes through
    ``explode_outer``, which keeps Spark from repeating the parse in each filter.
    """
    both = F.from_json(F.concat(F.lit("["), F.col(text_col), F.lit(f',{{"evid":"{_END}"}}]')),
                       T.ArrayType(schemas.LOG_BODY), _STRICT)
    body = F.expr(f"array(if(size(_both) = 2 and _both[1].evid = '{_END}', _both[0], null))")
    return df.withColumn("_both", both).select(*[F.col(c) for c in df.columns], F.explode_outer(body).alias("j"))


def parse_logs(logs: DataFrame) -> DataFrame:
    """Add ``ts`` (receive time in epoch ms), ``log_date`` and the parsed body ``j``.

    The receive time is the log's official time; a client ``ts`` inside the
    body is never used.
    """
    return _with_parsed(
        logs.withColumn("ts", epoch_millis(F.col("received_at"))).withColumn("log_date", utc_date(F.col("ts"))), "body")


def is_object() -> Column:
    """True when the body is a JSON object."""
    return F.col("j").isNotNull()


def mid_text() -> Column:
    """The device id when it is non-empty JSON text, else NULL."""
    mid = F.col("j.mid")
    text = F.when(F.schema_of_variant(mid) == "STRING", F.variant_get(mid, "$", "string"))
    return F.when(text != "", text)


def topic() -> Column:
    """``rejected`` for non-objects, ``startup`` for type exactly ``startup``, else ``event``."""
    return (F.when(~is_object(), F.lit(REJECTED))
            .when(F.col("j.type") == STARTUP, F.lit(STARTUP))
            .otherwise(F.lit(EVENT)))


def reject_reason() -> Column:
    return (F.when(~is_object(), F.lit(BAD_JSON))
            .when(mid_text().isNull(), F.lit(NO_MID)))


#: A top-level or nested key ``ts`` with a simple value.
_TS_KEY = r'"ts"\s*:\s*'
_SIMPLE_TS = _TS_KEY + r'("(?:[^"\\]|\\.)*+"|[-+.0-9eE]+|true|false|null)(?=\s*[,}])'


def stamped_value() -> Column:
    """The body with key ``ts`` set to the receive time in epoch ms.

    Every other key, value and nesting level is kept.  A body without a
    top-level ``ts`` (nearly all) gets ``"ts":<ms>`` appended as text, so its
    bytes stay as sent.  If the body names ``ts`` once, with a simple value, that
    value is replaced in the text.  Otherwise the body is rebuilt from its parsed
    map.  A body whose keys repeat cannot be a map; it keeps its text, and the
    appended ``ts`` is the one that readers take, the last.
    """
    ms = F.col("ts").cast("string")
    # Behind the closing brace of a JSON object stands at most white space.
    closed = F.rtrim(F.col("body"), F.lit(" \t\r\n"))
    open_part = F.left(closed, F.length(closed) - 1)
    appended = F.concat(open_part, F.when(F.trim(open_part) == "{", F.lit("")).otherwise(F.lit(",")),
                        F.lit('"ts":'), ms, F.lit("}"))
    once = (F.regexp_count("body", F.lit(_TS_KEY)) == 1) & F.col("body").rlike(_SIMPLE_TS)
    replaced = F.regexp_replace(F.col("body"), F.lit(_SIMPLE_TS), F.concat(F.lit('"ts":'), ms))
    as_map = F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>")
    rebuilt = F.to_json(F.map_concat(
        F.map_filter(as_map, lambda k, _: k != "ts"),
        F.create_map(F.lit("ts"), F.col("ts").cast("variant"))))
    return (F.when(~is_object(), F.lit(None).cast("string"))
            .when(F.col("j.ts").isNull(), appended)
            .when(once, replaced)
            .when(as_map.isNotNull(), rebuilt)
            .otherwise(appended))


def route_logs(logs: DataFrame, with_value: bool = True) -> DataFrame:
    """``log_id, topic, log_date, value`` for every delivered line (copies kept)."""
    parsed = parse_logs(logs)
    cols = [F.col("log_id"), topic().alias("topic"), F.col("log_date")]
    if with_value:
        cols.append(stamped_value().alias("value"))
    return parsed.select(*cols)


def collect_logs(logs: DataFrame) -> DataFrame:
    """Routed logs, one row per distinct ``log_id`` (copies are identical)."""
    return route_logs(logs).dropDuplicates(["log_id"])


def log_rejects(logs: DataFrame) -> DataFrame:
    """Logs that cannot be used, with ``bad_json`` or ``no_mid``; one row per log_id."""
    parsed = parse_logs(logs)
    return (parsed
            .select("log_id", "received_at", reject_reason().alias("reason"), "body")
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["log_id"]))


_STARTUP_TEXT = ["uid", "appid", "area", "os", "ch", "vs"]


def _typed_startups(parsed: DataFrame) -> DataFrame:
    return (parsed
            .where(is_object() & (F.col("j.type") == STARTUP))
            .select("log_id", "ts", "log_date", mid_text().alias("mid"),
                    *[F.expr(f"j.{c} AS {c}") for c in _STARTUP_TEXT],
                    F.expr("j.type AS log_type"))
            .where(F.col("mid").isNotNull())
            .withColumn("log_hour", utc_hour(F.col("ts"))))


def startup_logs(logs: DataFrame) -> DataFrame:
    """Typed startup logs with a usable device id (copies of a log_id kept).

    Columns: ``log_id, ts, log_date, mid, uid, appid, area, os, ch, log_type,
    vs, log_hour``.  A body of type ``startup`` holds that word, unless it
    escapes a letter with a backslash; no other body is parsed.
    """
    possible = F.col("body").contains(STARTUP) | F.col("body").contains("\\")
    return _typed_startups(parse_logs(logs.where(possible)))


def event_logs(logs: DataFrame) -> DataFrame:
    """Typed behaviour logs with a usable device id (copies of a log_id kept).

    Columns: ``log_id, ts, log_date, mid, uid, evid, itemid``.
    """
    parsed = parse_logs(logs).where(
        is_object() & (F.col("j.type").isNull() | (F.col("j.type") != STARTUP)))
    return (parsed
            .select("log_id", "ts", "log_date", mid_text().alias("mid"),
                    F.expr("j.uid AS uid"), F.expr("j.evid AS evid"), F.expr("j.itemid AS itemid"))
            .where(F.col("mid").isNotNull()))


def device_logs(logs: DataFrame) -> DataFrame:
    """Startup and behaviour logs with a usable device id, told apart by ``is_launch``.

    Columns: ``log_id, ts, log_date, mid, uid, ch, evid, is_launch`` (copies of a log_id kept).
    """
    return (parse_logs(logs).where(is_object())
            .select("log_id", "ts", "log_date", mid_text().alias("mid"),
                    F.expr("j.uid AS uid"), F.expr("j.ch AS ch"), F.expr("j.evid AS evid"),
                    F.coalesce(F.col("j.type") == STARTUP, F.lit(False)).alias("is_launch"))
            .where(F.col("mid").isNotNull()))


def parse_routed(messages: DataFrame) -> DataFrame:
    """Re-type routed messages (``log_id, value``) read back from a topic or archive.

    The stamped ``ts`` in the value is the receive time, so the same typed
    startup and event columns come out as from the raw table.
    """
    return (_with_parsed(messages, "value")
            .withColumn("ts", F.variant_get(F.col("j.ts"), "$", "bigint"))
            .withColumn("log_date", utc_date(F.col("ts")))
            .withColumnRenamed("value", "body"))


def startup_logs_from_routed(messages: DataFrame) -> DataFrame:
    """Typed startup logs from routed messages; same columns as ``startup_logs``."""
    return _typed_startups(parse_routed(messages))
