"""Column expressions against plain-Python models on generated text (made-up strings)."""

import re

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from shoppulse.functions import (
    create_date_part, create_hour_part, has_create_hour, mask_phone, text_words)

ALPHABET = "ab:9 \t\n/-+ÄéßZ"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)),
                 min_size=1, max_size=60)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def model_mask(t):
    return None if t is None else t[:3] + "********"


def model_valid(t):
    return t is not None and " " in t and ":" in t[t.index(" ") + 1:]


def model_parts(t):
    rest = t[t.index(" ") + 1:]
    return t.split(" ", 1)[0], rest.split(":", 1)[0]


def model_words(t):
    return None if t is None else [w for w in re.split("[ \t\r\n]+", t.lower()) if w]


@SETTINGS
@given(values=texts)
def test_scalars_match_models(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select(
        "i", mask_phone(F.col("t")).alias("m"), has_create_hour(F.col("t")).alias("ok"),
        create_date_part(F.col("t")).alias("d"), create_hour_part(F.col("t")).alias("h"),
        text_words(F.col("t")).alias("w")).orderBy("i").collect()
    for v, r in zip(values, rows):
        assert r.m == model_mask(v)
        assert bool(r.ok) == model_valid(v)
        if model_valid(v):
            assert (r.d, r.h) == model_parts(v)
        assert r.w == model_words(v)
