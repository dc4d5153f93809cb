"""Text quality by a support vector machine over naive Bayes features.

A text is the set of its n-grams: lower-case words, and pairs and single
*shapes* of words ("THE!!" has the shape ``A!``), each shape in a few levels of
how much of the text it makes up.  Each indicator is scaled by the log ratio of
its share in both classes, and a linear hinge-loss model is fitted over the
scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoppulse.llm.common import ASCII_LOWER, as_bytes, bounded_sample, slices

#: Indicators are hashed to so many numbers.
WIDTH = 1 << 18
#: The model is fitted on at most about so many labelled texts.
MAX_FIT_ROWS = 12_000
#: Shares of the words above which a shape counts once more.
LEVELS = (0.0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9)
#: Scores from here on count as good.
THRESHOLD = 0.7

_SHAPE = bytes.maketrans(bytes(range(256)), bytes(
    65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256)))
_RUN = re.compile(rb"(.)\1+", re.DOTALL)


@lru_cache(100_000)
def _shorter(shape: bytes) -> bytes:
    """A shape with each run of equal characters cut to one: AAA!! gives A!.  A checksum stands for long ones."""
    shorter = _RUN.sub(rb"\1", shape)
    return shorter if len(shorter) <= 12 else b"%08x" % zlib.crc32(shorter)


def indicators(text: bytes) -> np.ndarray:
    """Sorted numbers of the n-grams that a UTF-8 text holds."""
    words = text.split()
    if not words:
        return np.array([_number(b"empty")], np.int32)
    found = Counter()
    raw = text.translate(_SHAPE).split()
    for pair, n in Counter(zip(raw, raw[1:] + [b""])).items():
        left, right = map(_shorter, pair)
        found[left] += n
        found[left + b" " + right] += n
    found[b"again"] = sum(map(eq, words, words[1:]))  # a word right after itself
    names = [b"%d:%s" % (level, gram) for gram, n in found.items()
             for level, share in enumerate(LEVELS) if n > share * len(words)]
    return np.unique(np.array([_number(x) for x in names] + [
        _number(x) for x in set(text.translate(ASCII_LOWER).split())], np.int32))


def _number(gram: bytes) -> int:
    return zlib.crc32(gram) % WIDTH


@dataclass
class QualityModel:
    """Weights over indicators, and the slope and offset that turn a margin into a score."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, found: np.ndarray) -> float:
        margin = float(self.weights[found].sum())
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log ratio of each indicator's share among good texts to its share among bad ones."""
    counts = [smoothing + np.bincount(np.concatenate([t for t, g in zip(texts, good) if g == which]),
                                      minlength=WIDTH) for which in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def dual_coordinate_descent(texts: list[np.ndarray], scale: np.ndarray, good: np.ndarray, cost: float = 1.0,
                            passes: int = 12, seed: int = 42) -> np.ndarray:
    """Weights of the linear hinge-loss model over scaled indicators.

    Each text has one dual variable between 0 and the cost of its class; the
    rarer class costs more, so that both weigh the same.  One step solves for
    one variable and keeps the weights in step with it.
    """
    sign = np.where(good, 1.0, -1.0)
    most = cost * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    norms = [max(float((scale[t] ** 2).sum()), 1e-12) for t in texts]
    dual, weights, random = np.zeros(len(texts)), np.zeros(WIDTH), np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(texts)):
            t = texts[i]
            slack = sign[i] * float((weights[t] * scale[t]).sum()) - 1
            new = min(max(dual[i] - slack / norms[i], 0.0), most[i])
            if new != dual[i]:
                weights[t] += (new - dual[i]) * sign[i] * scale[t]
                dual[i] = new
    return weights * scale


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through margins of unseen texts, by Newton steps."""
    spread = max(float(margins.std()), 1e-9)
    x = np.c_[margins / spread, np.ones(len(margins))]
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w)
        w -= np.clip(step, -2, 2)
    return max(float(w[0]), 1e-3) / spread, float(w[1])


def fit_quality(documents: DataFrame, labels: DataFrame, max_fit_rows: int = MAX_FIT_ROWS) -> QualityModel:
    """Fit on labelled texts; ``labels`` has ``doc_id, quality`` (1 good, 0 bad).

    Reads at most about ``max_fit_rows`` texts, chosen by a hash of their id.
    Rows without label or id are left out.  Without a bad example every text
    scores 1, without a good one 0.
    """
    known = bounded_sample(
        labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where("quality in (0, 1)").dropna()
        .dropDuplicates(["doc_id"]), "doc_id", max_fit_rows)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams = [indicators(x or b"").tobytes() for x in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.binary()), batch.column(2)],
                                             names=["doc_id", "grams", "quality"])

    rows = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .join(F.broadcast(known), "doc_id")  # as many rows as the model may be fitted on
            .mapInArrow(found, "doc_id long, grams binary, quality int").toArrow().sort_by("doc_id"))
    texts = [np.frombuffer(x, np.int32) for x in rows["grams"].to_pylist()]
    good = rows["quality"].to_numpy() == 1
    if good.all() or not good.any():
        return QualityModel(np.zeros(WIDTH, np.float32), 1.0, 30.0 if good.all() else -30.0)
    # Margins of texts that the weights were fitted on are too good to calibrate by.
    fold = np.arange(len(texts)) % 5 == 0
    if len(set(good[fold])) == len(set(good[~fold])) == 2:
        part = [t for t, f in zip(texts, fold) if not f]
        weights = dual_coordinate_descent(part, log_count_ratios(part, good[~fold]), good[~fold])
        slope, offset = _calibrate(np.array([weights[t].sum() for t, f in zip(texts, fold) if f]), good[fold])
    else:
        slope, offset = 1.0, 0.0
    weights = dual_coordinate_descent(texts, log_count_ratios(texts, good), good)
    return QualityModel(weights.astype(np.float32), slope, offset)


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 if at least ``threshold``).

    Only ``text`` is judged; null counts as empty.  Columns of ``documents``
    named like the new ones are replaced.
    """
    rest = [c for c in documents.columns if c.lower() not in ("score", "predicted")]

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array([model.score(indicators(x.as_py() or b"")) for x in text.cast(pa.binary())], pa.float64())

    return (documents.select(*[F.col(f"`{c}`") for c in rest], score(F.col("text").cast("string")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
