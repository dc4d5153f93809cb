"""Column expressions shared by batch and streaming plans."""

from shoppulse.functions.scalars import (
    DAY_MS, HOUR_MS, MINUTE_MS,
    alert_id, age_band, create_date_part, create_hour_part, epoch_millis,
    has_create_hour, keyword_words, mask_phone, order_time, previous_day, text_words,
    utc_date, utc_hour,
)
