"""Find personal data: patterns propose spans, checks confirm them, words around them weigh in.

Four kinds have a fixed definition and are always reported: e-mail addresses,
IP addresses, payment cards and international phone numbers.  Account numbers
(IBAN) and phone numbers without a country code look like ordinary text or
numbers; they are reported when checksum and context together make them likely.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoppulse.llm.common import slices

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")
#: Spans of the kinds that context decides on need this score.
THRESHOLD = 0.6
#: Characters before and after a span that are searched for context words.
NEAR = 40

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
#: Starts only where a number starts; elsewhere a long number would be tried again at every digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.])(?<![0-9][ -])[0-9]{2,5}\)?[ /.-][0-9]{3,4}[ .-]?[0-9]{2,4}(?![ -]?[0-9])")
#: Four groups or more with pairs among them (three could be a date), or digits without separators.
_GROUPED_PHONE = re.compile(r"(?<![0-9+.])(?<![0-9][ -])(?:[0-9]{2,5}\)?[ /.-][0-9]{2,4}([ .-])[0-9]{2,4}(?:\1[0-9]{2,4}){1,3}"
                            r"|[0-9]{8,12})(?![ -]?[0-9]|\.[0-9])")
#: Characters of an account number by country; those of other countries may have any length.
IBAN_LENGTHS = {x[:2]: int(x[2:]) for x in """AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28
CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23
IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23
PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24
XK20 YE30""".split()}
#: Words that make a kind likelier when they stand near a span.
CONTEXT = {
    "email": ("email", "e-mail", "mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "credit", "visa", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "telefon", "téléphone", "teléfono"),
    "iban": ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    "local_phone": ("phone", "call", "tel", "mobile", "fax", "telefon", "téléphone", "teléfono"),
}
#: Scores of a confirmed span by itself and of context words near it.
_ALONE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.4}
_CONTEXT_SCORE = 0.2
_CONTEXT_WORDS = {kind: re.compile(r"\b(?:%s)\b" % "|".join(map(re.escape, words)), re.I)
                  for kind, words in CONTEXT.items()}


class Span(NamedTuple):
    """A stretch of code points, ``end`` exclusive."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """True if the last digit is the Luhn check digit of the others."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """True if an IBAN without spaces has right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Goes from one @ to the next; a plain pattern would try every word of the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """A match may take in capitals and numbers around the account number, so each of its words can be the last."""
    m = _IBAN.search(text)
    while m:
        ends = [i for i in range(len(m[0]), 14, -1) if m[0][i:i + 1] in ("", " ")]
        valid = [i for i in ends if 15 <= len(account := m[0][:i].replace(" ", "")) <= 34 and mod97(account)]
        length = IBAN_LENGTHS.get(m[0][:2])
        exact = [i for i in valid if i - m[0].count(" ", 0, i) == length]
        # With a known length, a shorter part that passes by chance is no account number.
        if found := exact or [i for i in valid if length is None or i == len(m[0])]:
            yield m.start(), m.start() + found[0]
        m = _IBAN.search(text, m.start() + (found[0] if found else 1))


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that match a pattern and pass its check."""
    yield from (("email", *span) for span in _emails(text))
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    yield from (("iban", *span) for span in _ibans(text))
    for pattern in (_GROUPED_PHONE, _LOCAL_PHONE):
        for m in pattern.finditer(text):
            if 8 <= len(_digits(m[0])) <= 12:
                yield "local_phone", *m.span()


def find_spans(text: str) -> list[Span]:
    """All personal data of a text, by start and then in the order of ``KINDS``."""
    found: list[Span] = []
    for kind, start, end in _proposed(text):
        around = text[max(0, start - NEAR):start] + " \n " + text[end:end + NEAR]
        score = _ALONE[kind] + _CONTEXT_SCORE * bool(_CONTEXT_WORDS[kind].search(around))
        base = kind in BASE_KINDS
        # Four groups of a longer dotted number look like an IP address, which does not hide the number.
        if base or score >= THRESHOLD and not any(
                s.start < end and start < s.end and (s.kind != "ip" or s.end - s.start >= end - start) for s in found):
            found.append(Span(kind, start, end, round(score, 2)))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, spans``: an array of ``kind, start, end, score`` for every row.

    Offsets count code points.  Base kinds are the leftmost non-overlapping
    matches of their patterns that pass their check; they may overlap spans of
    another kind.  Null and empty texts have no spans.  Other columns are not
    read.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                ("score", pa.float64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[s._asdict() for s in find_spans(x or "")] for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], names=["doc_id", "spans"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(find, "doc_id long, "
                              "spans array<struct<kind: string, start: bigint, end: bigint, score: double>>"))
