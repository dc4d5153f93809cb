import os
import re
from hashlib import sha256

import pytest

from shoppulse.llm import personal_data, queries
from tests.llm.tables import documents, odd_rows, texts_of

# All addresses and numbers below are made up for the tests; the card and account numbers only have right check digits.
TEXT = ("Write to ann.lee+x@mail.example.com or bob@@b.co, host 10.0.0.256 or 192.168.001.7, "
        "card 4111 1111-1111 1111 not 4111 1111 1111 1112, call +1 (017) 555-7713. "
        "Bank transfer to GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32. Phone: 0171 555 7713, or 0171 555 7713x")


def plain_spans(text):
    """The base kinds by their plain patterns, one pass each."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and sum(
            int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits(s)[::-1])) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    found = [(m.start(), list(tests).index(kind), m.end(), kind) for kind, (pattern, valid) in tests.items()
             for m in re.finditer(pattern, text) if valid(m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def base(text):
    return [(s.kind, s.start, s.end) for s in personal_data.find_spans(text) if s.kind in personal_data.BASE_KINDS]


@pytest.mark.parametrize("text", [
    TEXT, "a@b@c.de", "x@a.b@c.d", "@a.b %@a..b a@b.c.", "1.2.3.4.5 1.2.3", "+1 2", "+123456789012345678",
    "é1.1.1.1 文a@b.cc", "4111111111111111 4111111111111111", "00000.1.1.0255", ""])
def test_base_spans_equal_plain_patterns(text):
    assert base(text) == plain_spans(text)


def test_checksums_and_context_add_spans():
    more = [TEXT[s.start:s.end] for s in personal_data.find_spans(TEXT) if s.kind not in personal_data.BASE_KINDS]
    assert more == ["GB82 WEST 1234 5698 7654 32", "0171 555 7713", "0171 555 7713"]
    assert personal_data.find_spans("Chapters 0171 555 7713 of the book") == []
    near, far = (personal_data.find_spans(x + "4111111111111111")[0].score for x in ("visa card ", ""))
    assert near > far


@pytest.mark.parametrize("before, after", [
    ("", " BIC COBADEFFXXX"), ("", " A company"), ("", " 2024 and"), ("REF AB12 ", " X"), ("", " GB82 WEST 1234 5698 7654 32"),
    ("IBAN", "")])
def test_account_numbers_among_capitals_and_numbers(before, after):
    # Published sample account numbers, not real ones.
    account = "DE89 3704 0044 0532 0130 00"
    text = f"{before} {account}{after}"
    found = [text[s.start:s.end] for s in personal_data.find_spans(text) if s.kind == "iban"]
    assert found == [account] + [after.strip()] * after.startswith(" GB82")


@pytest.mark.parametrize("number", [
    # Made-up numbers.
    "01 42 68 53 00", "01.42.68.53.00", "01711234567", "044 668 18 00", "(01) 42 68 53 00", "12 34 56 78", "0171 555 7713"])
def test_local_phone_numbers_need_context(number):
    text = f"Téléphone: {number}, or 2024-01-15 12:30."
    for text, found in ((text, [number.lstrip("(")]), (f"Item {number} of the list", [])):
        assert [text[s.start:s.end] for s in personal_data.find_spans(text) if s.kind != "ip"] == found


def test_query_on_the_odd_sample(spark, data_root):
    texts = texts_of(data_root, spark)
    got = queries.personal_data_spans(spark, os.path.join(data_root, "odd")).collect()
    for r in got:
        spans = plain_spans(texts[r.doc_id] or "")
        assert r.base_sha256 == sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [
            sum(s[0] == k for s in spans) for k in personal_data.BASE_KINDS]


def test_odd_rows(spark):
    got = personal_data.find_personal_data(documents(spark, odd_rows())).collect()
    assert len(got) == len(odd_rows()) and not any(r.spans for r in got)
    assert personal_data.find_personal_data(documents(spark, [])).collect() == []


def test_a_million_digits_take_seconds():
    assert personal_data.find_spans("7" * 1_000_000 + " 10.0.0.1")[-1].kind == "ip"
    assert [s.kind for s in personal_data.find_spans("1." * 300_000)].count("ip") == 75_000
