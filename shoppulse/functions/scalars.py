"""Scalar column expressions.

Dates and hours are computed from epoch milliseconds with integer arithmetic,
so the results are UTC whatever the session time zone is, and every
expression stays inside whole-stage code generation.
"""

from pyspark.sql import Column, functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Stars appended after the first three characters of a phone number.
PHONE_STARS = "********"

# Characters that separate words in product names and search keywords.
WORD_SEPARATORS = "[ \\t\\r\\n]+"


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch of a timestamp (time-zone independent)."""
    return F.unix_millis(ts)


def utc_date(ms: Column) -> Column:
    """``yyyy-MM-dd`` text of the UTC calendar day holding ``ms``."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int")).cast("string")


def utc_hour(ms: Column) -> Column:
    """Two-digit UTC hour ``00``..``23`` of ``ms``."""
    return F.lpad(F.floor(F.pmod(ms, F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("string"), 2, "0")


def mask_phone(tel: Column) -> Column:
    """Keep three characters and append exactly eight stars; NULL stays NULL."""
    return F.concat(F.substring(tel, 1, 3), F.lit(PHONE_STARS))


def _after_space(text: Column) -> Column:
    return F.substring(text, F.instr(text, " ") + 1, F.lit(1 << 30))


def has_create_hour(create_time: Column) -> Column:
    """True when the text has a space followed by text holding a colon."""
    return (F.coalesce(F.instr(create_time, " "), F.lit(0)) > 0) & (
        F.instr(_after_space(create_time), ":") > 0)


def create_date_part(create_time: Column) -> Column:
    """Text before the first space, not reformatted."""
    return F.substring_index(create_time, " ", 1)


def create_hour_part(create_time: Column) -> Column:
    """Text between the first space and the next colon."""
    return F.substring_index(_after_space(create_time), ":", 1)


def order_time(create_time: Column) -> Column:
    """Creation time read as ``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd HH:mm:ss``.

    The result is a wall-clock ``timestamp_ntz``: parsing and casting back in
    the same session zone keeps it independent of that zone.  Text in neither
    form gives NULL.
    """
    parsed = F.coalesce(
        F.try_to_timestamp(create_time, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(create_time, F.lit("yyyy/MM/dd HH:mm:ss")),
    )
    return parsed.cast("timestamp_ntz")


def previous_day(date_text: Column) -> Column:
    """The calendar day before a ``yyyy-MM-dd`` text; NULL when it does not parse."""
    return F.date_sub(F.try_to_date(date_text, "yyyy-MM-dd"), 1).cast("string")


def alert_id(mid: Column, ts: Column) -> Column:
    """Device id, ``_``, then the alert minute ``floor(ts / 60000)``."""
    return F.concat(mid, F.lit("_"), F.floor(ts / F.lit(MINUTE_MS)).cast("string"))


def text_words(text: Column) -> Column:
    """Lower-cased words of a text, split at runs of spaces, tabs or line breaks."""
    return F.filter(F.split(F.lower(text), WORD_SEPARATORS), lambda w: w != "")


def keyword_words(keyword: str) -> Column:
    """Words of a search keyword, tokenised exactly as product names are."""
    return text_words(F.lit(keyword if keyword is not None else ""))


def age_band(age: Column) -> Column:
    """Age facet: under 20, 20-30 (both ends included), over 30, or unknown."""
    return (F.when(age.isNull(), "unknown")
            .when(age < 20, "under 20")
            .when(age <= 30, "20-30")
            .otherwise("over 30"))
