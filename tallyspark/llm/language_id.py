"""Language identification with averaged subword embeddings and a linear softmax.

A text is the mean embedding of its hashed two- and three-byte pieces. Embeddings and
softmax weights are trained together by stochastic gradient descent on a bounded sample
of texts. For prediction their product is one small table of scores per piece, so a text
costs one count of its pieces and one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.sampling import sampled
from tallyspark.llm.staging import text_rows
from tallyspark.llm.words import slices, text_buffer

BUCKETS = 1 << 12
MOST_ROWS = 256  #: texts counted at a time; each takes one number per bucket, however short it is
_FOLD = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint32)


def piece_shares(texts: pa.Array) -> np.ndarray:
    """Share of each hashed subword in each text; white space and ASCII signs all count as one character."""
    data, offsets = text_buffer(texts)
    rows = len(offsets) - 1
    letter = (data >= 128) | ((data | 32) >= 97) & ((data | 32) <= 122)
    byte = np.where(letter, _FOLD[data], np.uint32(32))
    row = np.repeat(np.arange(rows, dtype=np.int64), np.diff(offsets)) * BUCKETS
    total = np.zeros(rows * BUCKETS, np.int64)
    code = byte * np.uint32(0x9E3779B1)
    for k, step in ((1, 0x85EBCA77), (2, 0xC2B2AE3D)):
        if len(byte) <= k:
            break
        code = code[:-1] + byte[k:] * np.uint32(step)
        mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        same = row[:-k] == row[k:]
        total += np.bincount((row[:-k] + (mixed >> np.uint32(20)))[same], minlength=len(total))
    total = total.reshape(rows, BUCKETS).astype(np.float32)
    return total / np.maximum(1, total.sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  #: (bucket, language)
    bias: np.ndarray
    sharpness: float  #: factor that makes confidences match how often they are right
    least_score: float  #: below it a prediction is not to be relied on

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text, and its calibrated probability."""
        p = _softmax((piece_shares(texts) @ self.scores + self.bias) * self.sharpness)
        return p.argmax(axis=1), p.max(axis=1)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train_language_model(shares: np.ndarray, labels: list[str], size: int = 16, epochs: int = 12, wrong_rate: float = 0.01) -> LanguageModel:
    """Fit on texts given as ``piece_shares``; a fifth of them calibrates.

    ``least_score`` is the smallest score above which at most ``wrong_rate`` of the
    calibration texts are wrong.
    """
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    random = np.random.default_rng(7)
    order = random.permutation(len(y))
    held, used = order[: len(y) // 5], order[len(y) // 5 :]
    embed = random.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    weight, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for at in np.array_split(random.permutation(used), max(1, len(used) // 16)):
            x = shares[at]
            mean = x @ embed
            wrong = _softmax(mean @ weight + bias)
            wrong[np.arange(len(at)), y[at]] -= 1
            wrong /= max(1, len(at))
            back = wrong @ weight.T
            weight -= rate * (mean.T @ wrong)
            bias -= 0.1 * rate * wrong.sum(axis=0)
            embed -= 20 * rate * (x.T @ back)
    check = held if len(held) else used
    logits = (shares[check] @ (embed @ weight)) + bias
    loss = lambda s: -np.log(_softmax(logits * s)[np.arange(len(check)), y[check]] + 1e-9).mean()
    sharpness = min((0.25, 0.5, 1.0, 2.0, 4.0, 8.0), key=loss)
    p = _softmax(logits * sharpness)
    rank = np.argsort(-p.max(axis=1))
    wrong = np.cumsum((p.argmax(axis=1) != y[check])[rank]) / np.arange(1, len(check) + 1)
    fine = np.flatnonzero(wrong <= wrong_rate)
    least = float(p.max(axis=1)[rank[fine[-1]]]) if len(fine) else 1.0
    return LanguageModel(languages, (embed @ weight).astype(np.float32), bias, sharpness, least)


def identify_languages(
    docs: DataFrame, train_on: DataFrame, most: int = 4000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The language of every document: doc_id, lang_pred, score, reliable.

    Learns from at most ``most`` documents of ``train_on`` that have a text and a
    language, and from nothing else. ``lang_pred`` is one of their languages, or ``und``
    with score 0 for a text that is null or has no letter, and for all texts if there is
    nothing to learn from. ``score`` is the calibrated probability, and ``reliable``
    tells whether it passes the threshold set in training. Rows without an id or
    repeating one are predicted like any other. Other columns are ignored.
    """
    known = train_on.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", most=MOST_ROWS):
            shares = [x.astype(np.float16).tobytes() for x in piece_shares(piece.column("text"))]
            yield pa.record_batch([piece.column("lang"), pa.array(shares, pa.binary())], names=["lang", "shares"])

    learned = sampled(known, "doc_id", most).select("text", "lang").mapInArrow(count, "lang string, shares binary").toPandas()
    model = None
    if len(learned):
        learned = learned.sort_values(["lang", "shares"])
        model = train_language_model(np.stack([np.frombuffer(x, np.float16) for x in learned.shares]).astype(np.float32), list(learned.lang))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for piece in slices(batches, "text", most=MOST_ROWS):
            texts = piece.column("text").to_pylist()
            readable = np.array([model is not None and any(map(str.isalpha, t or "")) for t in texts])
            best, score = model.predict(piece.column("text")) if model else (np.zeros(len(texts), int), np.zeros(len(texts)))
            lang = [model.languages[i] if r else "und" for i, r in zip(best, readable, strict=True)]
            score = np.where(readable, score, 0.0).astype(np.float64)
            sure = readable & (score >= model.least_score) if model else readable
            yield pa.record_batch([piece.column("doc_id"), pa.array(lang), pa.array(score), pa.array(sure)], names=["doc_id", "lang_pred", "score", "reliable"])

    rows = text_rows(docs, id_col, text_col)
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, reliable boolean")
