"""Language of each text, with spans for texts that mix languages.

Every word gets a score per language from the letter trigrams it holds.  The
script of the word narrows which languages can have written it.  Viterbi's
algorithm then finds the best labelling of all words, where each change of
language costs a fixed penalty, so that single foreign-looking words do not
break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoppulse.llm.common import slices

#: Letter trigrams are hashed to so many numbers.
WIDTH = 1 << 16
#: Trigram counts come from at most about so many texts of each language.
MAX_FIT_ROWS = 12_000
#: Cost of changing the language between two words, in nats.
SWITCH = 12.0
UNKNOWN = "und"
#: First code points of writing systems that one or a few languages use, and of what follows them.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"),
    (0x0A80, "gujarati"), (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"),
    (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"),
    (0x1000, "burmese"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"),
    (0x1780, "khmer"), (0x1800, "mongolian"), (0x18B0, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x32000, "other"))
_NAMES = sorted({name for _, name in SCRIPTS})


@cache
def _letters() -> np.ndarray:
    """For each code point 0 if it is no letter, else 1 + the number of its script."""
    table = np.zeros(0x110000, np.uint8)
    for (start, name), end in zip(SCRIPTS, [s for s, _ in SCRIPTS[1:]] + [0x110000]):
        table[start:end] = 1 + _NAMES.index(name)
    table[[c for c in range(0x110000) if not chr(c).isalpha()]] = 0
    return table


def letter_trigrams(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per letter: its trigram's number; per word: first letter, start in the text, script.

    A word is a run of letters; trigrams reach one character over its ends,
    which count as blanks.
    """
    lower = text.lower()
    if len(lower) != len(text):  # a few letters get longer; spans refer to the given text
        lower = "".join(x if len(x := c.lower()) == 1 else c for c in text)
    points = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _letters()[points]
    padded = np.zeros(len(points) + 2, np.uint32)
    padded[1:-1] = np.where(kinds > 0, points, 0)
    at = np.flatnonzero(kinds)
    hashed = padded[at] * np.uint32(0x9E3779B1) ^ padded[at + 1] * np.uint32(0x85EBCA77) ^ padded[at + 2] * np.uint32(
        0xC2B2AE3D)
    first = np.flatnonzero(padded[at] == 0)
    return (hashed >> np.uint32(16)).astype(np.int64), first, at[first], kinds[at[first]]


@dataclass
class LanguageModel:
    """Log probabilities of trigrams, and which language writes which script."""

    languages: list[str]
    trigrams: np.ndarray  # WIDTH x languages
    writes: np.ndarray  # 1 + scripts x languages
    switch: float = SWITCH

    def word_scores(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores (words x languages), start and letters of each word."""
        if not self.languages:
            text = ""
        grams, first, starts, scripts = letter_trigrams(text)
        lengths = np.diff(np.r_[first, len(grams)])
        if not len(first):
            return np.zeros((0, len(self.languages))), starts, lengths
        scores = np.add.reduceat(self.trigrams[grams], first, axis=0)
        fits = self.writes[scripts]
        return np.where(fits, scores, scores.min() - 100.0), starts, lengths

    def label(self, scores: np.ndarray) -> np.ndarray:
        """The language number of every word on the best path."""
        best = int(scores.sum(axis=0).argmax())
        if len(self.languages) == 1:
            return np.zeros(len(scores), int)
        # Leaving `best` for any stretch costs a penalty at least.  If no stretch gains as much, none is left.
        gain = np.cumsum(np.delete(scores, best, axis=1).max(axis=1) - scores[:, best])
        if (gain - np.minimum.accumulate(np.r_[0.0, gain[:-1]])).max() <= self.switch:
            return np.full(len(scores), best)
        return viterbi(scores, self.switch)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with most letters and its share of them."""
        scores, _, lengths = self.word_scores(text or "")
        if not len(scores):
            return UNKNOWN, 0.0
        letters = np.bincount(self.label(scores), lengths, len(self.languages))
        return self.languages[int(letters.argmax())], float(letters.max() / lengths.sum())

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """Start, end (exclusive, from the first to the last letter) and language of each stretch."""
        scores, starts, lengths = self.word_scores(text or "")
        if not len(scores):
            return []
        labels = self.label(scores)
        new = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1]])
        last = np.r_[new[1:], len(labels)] - 1
        return [(int(starts[a]), int(starts[b] + lengths[b]), self.languages[labels[a]]) for a, b in zip(new, last)]


def viterbi(scores: np.ndarray, switch: float) -> np.ndarray:
    """Best labelling of a sequence of scores where each change of label costs ``switch``."""
    total, back = scores[0].tolist(), np.empty(scores.shape, np.int32)
    labels = range(scores.shape[1])
    for i, row in enumerate(scores.tolist()[1:], 1):
        top = max(total)
        source, top = total.index(top), top - switch
        back[i] = [k if total[k] >= top else source for k in labels]
        total = [(t if t >= top else top) + s for t, s in zip(total, row)]
    path = np.empty(len(scores), int)
    path[-1] = total.index(max(total))
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def _sample(documents: DataFrame, max_rows: int) -> DataFrame:
    """All labelled texts of a language if there are at most ``max_rows``, else about that many."""
    rows = documents.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).where(
        "lang is not null and text is not null")
    large = rows.groupBy("lang").count().where(F.col("count") > max_rows).collect()
    if not large:
        return rows
    slots = 1 << 30
    taken = F.create_map(*[F.lit(x) for r in large for x in (r["lang"], int(slots * max_rows / r["count"]))])
    slot = F.expr(f"pmod(if(doc_id is null, xxhash64(text, 'sample'), xxhash64(doc_id, 'sample')), {slots})")
    return rows.where(slot < F.coalesce(taken[F.col("lang")], F.lit(slots)))


def fit_languages(documents: DataFrame, max_fit_rows: int = MAX_FIT_ROWS, switch: float = SWITCH) -> LanguageModel:
    """Count trigrams and scripts per ``lang`` over at most about ``max_fit_rows`` texts of each.

    A rare language is thus learned from all its texts, however large the
    table is.  Texts are chosen by a hash of ``doc_id`` (of the text where it
    is null) and counted where they are stored; rows without ``lang`` or text
    are left out.  Without any row the model knows no language and answers
    "und".
    """
    rows = _sample(documents, max_fit_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                grams, first, _, scripts = letter_trigrams(text)
                own = counts.setdefault(lang, np.zeros(WIDTH + 256, np.int64))
                own[:WIDTH] += np.bincount(grams, minlength=WIDTH)
                own[WIDTH:] += np.bincount(scripts, minlength=256)
        for lang, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(own[at])],
                                             names=["lang", "item", "n"])

    found = (rows.select("text", "lang")
             .mapInArrow(count, "lang string, item long, n long")
             .groupBy("lang", "item").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    counts = np.zeros((WIDTH + 256, len(languages)))
    counts[found["item"], found["lang"].map({x: i for i, x in enumerate(languages)}).astype(int)] = found["n"]
    trigrams, scripts = counts[:WIDTH] + 0.05, counts[WIDTH:]
    writes = scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1)
    writes |= ~writes.any(axis=1, keepdims=True)  # a script that nobody writes excludes nobody
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), writes, switch)


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` of every row.

    ``lang_pred`` is the language with most letters ("und" without letters or
    text), ``score`` its share of the letters, and ``spans`` lists the
    stretches ``start, end, lang`` of texts that mix languages (null
    otherwise).  Ties go to the language that comes first by name.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            found = [model.predict(x) for x in texts]
            mixed = [[dict(zip(("start", "end", "lang"), s)) for s in model.spans(x)] if 0 < p < 1 else None
                     for x, (_, p) in zip(texts, found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()),
                 pa.array([p for _, p in found], pa.float64()), pa.array(mixed, spans)],
                names=["doc_id", "lang_pred", "score", "spans"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double, "
                                 "spans array<struct<start: bigint, end: bigint, lang: string>>"))
