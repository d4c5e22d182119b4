"""Ordinal quality model: graded ratings from hashed text, by cumulative-link regression.

One weight per hashed feature gives each text a single score; ordered thresholds on it
separate the grades. So all ratings train the same weights, and one model answers both
"how good" (expected grade) and "at least this good" (tail probabilities).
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
from tallyspark.llm.words import ALNUM_LOWER, U64, mix, slices, words_of

WORD_BUCKETS = 1 << 16
STEM_BUCKETS = 1 << 15
PAIR_BUCKETS = 1 << 10
SIZE = WORD_BUCKETS + STEM_BUCKETS + PAIR_BUCKETS
_STEM = 4
MOST_ROWS = 1024  #: texts counted at a time; each takes one number per pair bucket, however short it is


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hashed feature and value: the words and word beginnings that occur, and the shares of byte pairs as written."""
    words = words_of(texts, ALNUM_LOWER)
    n, data = len(words.first) - 1, words.data
    row = words.row.astype(np.int64)
    long = np.flatnonzero(words.end - words.start >= _STEM)
    stem = np.zeros(len(long), U64)
    for k in range(_STEM):
        stem = (stem << U64(8)) | ALNUM_LOWER.folded[data[words.start[long] + k]]
    word = np.concatenate([
        row * SIZE + (words.key >> U64(48)).astype(np.int64),
        row[long] * SIZE + WORD_BUCKETS + (mix(stem) >> U64(49)).astype(np.int64),
    ])
    row, feature = np.divmod(np.unique(word), SIZE)

    pair = (data[:-1].astype(np.uint32) * np.uint32(0x9E3779B1) + data[1:] * np.uint32(0x85EBCA77)) >> np.uint32(22)
    at = np.repeat(np.arange(n), np.diff(words.offsets))
    inside = at[:-1] == at[1:]
    count = np.bincount((at[:-1] * PAIR_BUCKETS + pair)[inside], minlength=n * PAIR_BUCKETS).reshape(n, PAIR_BUCKETS)
    r, c = np.nonzero(count)
    share = np.sqrt(count[r, c] / np.maximum(1, count.sum(axis=1))[r])
    values = np.concatenate([np.ones(len(row)), 3 * share]).astype(np.float32)
    return np.concatenate([row, r]), np.concatenate([feature, c + WORD_BUCKETS + STEM_BUCKETS]), values


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  #: ascending; grade k or more means a score above the k-th

    def tails(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        """Probability that each text has at least grade 1, 2, ..."""
        score = np.bincount(row, self.weights[feature] * value, minlength=n)
        return _sigmoid(score[:, None] - self.thresholds)


def _threshold_pull(low: np.ndarray, high: np.ndarray, grades: np.ndarray, top: int) -> np.ndarray:
    """Derivative of the mean log likelihood by each threshold.

    ``low`` and ``high``: the chances that a text passes the thresholds below and above its own grade.
    """
    chance = np.maximum(low - high, 1e-3)
    below = np.bincount(grades, low * (1 - low) / chance, minlength=top + 1)[1:]
    above = np.bincount(grades, high * (1 - high) / chance, minlength=top + 1)[:-1]
    return (above - below) / len(grades)


def train_grade_model(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, epochs: int = 10, shrink: float = 1e-3) -> GradeModel:
    """Fit by mini-batches with per-weight step sizes.

    A row is (features, values): the values belong to its last features, those before count 1.
    """
    top = int(grades.max())
    share = np.array([(grades >= k).mean() for k in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)
    thresholds = np.sort(-np.log(share / (1 - share)))
    weights, seen = np.zeros(SIZE), np.full(SIZE, 1e-3)
    random = np.random.default_rng(11)
    for epoch in range(epochs):
        for at in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 64)):
            feature = np.concatenate([rows[i][0] for i in at])
            value = np.concatenate([x for i in at for x in (np.ones(len(rows[i][0]) - len(rows[i][1]), np.float32), rows[i][1])])
            row = np.repeat(np.arange(len(at)), [len(rows[i][0]) for i in at])
            score = np.bincount(row, weights[feature] * value, minlength=len(at))
            # a grade lies between two thresholds; open ends have probability 0 and 1
            edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
            g = grades[at]
            low, high = _sigmoid(score - edges[g]), _sigmoid(score - edges[g + 1])
            pull = 1 - low - high  # derivative of the log likelihood
            step = np.bincount(feature, pull[row] * value, minlength=SIZE) / len(at) - shrink * weights
            seen += step**2
            weights += 0.1 * step / np.sqrt(seen)
            thresholds = np.sort(thresholds + 0.5 / (1 + epoch) * _threshold_pull(low, high, g, top))
    return GradeModel(weights, thresholds)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model learned from counted texts (doc_id, grade, features, vals); no row if none has a grade above 0."""
    found = list(batches)
    if not found:
        return
    learned = pa.Table.from_batches(found)
    grades, ids = (learned.column(c).to_numpy() for c in ("grade", "doc_id"))
    if len(grades) and grades.max() > 0:
        order = np.lexsort((grades, ids))
        features, values = _cells(learned.column("features"), np.int32), _cells(learned.column("vals"), np.float16)
        model = train_grade_model([(features[i], values[i]) for i in order], grades[order])
        yield pa.record_batch([pa.array([model.weights.tobytes()]), pa.array([model.thresholds.tobytes()])], names=["weights", "thresholds"])


def _cells(column: pa.ChunkedArray, kind: type[np.generic]) -> list[np.ndarray]:
    """The cells of a binary column as number arrays, without a copy."""
    found = []
    for chunk in column.chunks:
        _, offsets, data = chunk.buffers()
        ends = np.frombuffer(offsets, np.int32)[chunk.offset : chunk.offset + len(chunk) + 1].tolist()
        found += [np.frombuffer(data, kind, (b - a) // kind().itemsize, a) if b > a else np.empty(0, kind) for a, b in zip(ends, ends[1:], strict=False)]
    return found


def grade_documents(docs: DataFrame, ratings: DataFrame, most: int = 20_000, least_grade: int = 1, least_chance: float = 0.5, id_col: str = "doc_id", text_col: str = "text", examples: DataFrame | None = None) -> DataFrame:
    """The expected grade of every document: doc_id, expected_grade, tails, selected.

    Learns from at most ``most`` documents with a grade (0, 1, ...) in ``ratings``
    (doc_id, grade); a document rated differently counts with its lowest grade.
    ``tails[k - 1]`` is the probability of grade k or more, and a document is selected
    if that of ``least_grade`` (or of the best known one) is at least ``least_chance``. A null or empty text has no
    features and is graded by the thresholds alone. Without any rating all are selected,
    with null grades. Rows without an id or repeating one are graded like any other.
    The rated texts are looked up in ``examples`` (columns as in ``docs``) if given, else
    in ``docs``. Other columns are ignored.
    """
    rows = text_rows(docs, id_col, text_col)
    graded = ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    chosen = sampled(graded, "doc_id", most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", most=MOST_ROWS):
            row, feature, value = text_features(piece.column("text"))
            order = np.argsort(row, kind="stable")
            ends = np.searchsorted(row[order], np.arange(piece.num_rows + 1))
            shares = feature[order] >= WORD_BUCKETS + STEM_BUCKETS  # the last ones of each row; the others count 1
            share_ends = np.concatenate([[0], np.cumsum(shares)])[ends]
            cut = lambda x, e: [x[a:b].tobytes() for a, b in zip(e[:-1], e[1:], strict=True)]
            yield pa.record_batch(
                [piece.column("doc_id"), piece.column("grade"), pa.array(cut(feature[order].astype(np.int32), ends), pa.binary()), pa.array(cut(value[order][shares].astype(np.float16), share_ends), pa.binary())],
                names=["doc_id", "grade", "features", "vals"],
            )

    known = (rows if examples is None else text_rows(examples, id_col, text_col)).where("text is not null").join(F.broadcast(chosen), "doc_id")  # at most ``most`` ratings
    learned = known.mapInArrow(count, "doc_id long, grade int, features binary, vals binary")
    # at most ``most`` rows, learned from on a worker: the driver gets the weights only
    fitted = learned.repartition(1).mapInArrow(_fit, "weights binary, thresholds binary").collect()
    model = GradeModel(*(np.frombuffer(x) for x in fitted[0])) if fitted else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for piece in slices(batches, "text", most=MOST_ROWS):
            n = piece.num_rows
            if model:
                tails = model.tails(*text_features(piece.column("text")), n)
                columns = [pa.array(tails.sum(axis=1)), pa.array(tails.tolist(), pa.list_(pa.float64())), pa.array(tails[:, min(least_grade, tails.shape[1]) - 1] >= least_chance)]
            else:
                columns = [pa.nulls(n, pa.float64()), pa.nulls(n, pa.list_(pa.float64())), pa.array([True] * n)]
            yield pa.record_batch([piece.column("doc_id"), *columns], names=["doc_id", "expected_grade", "tails", "selected"])

    return rows.mapInArrow(grade, "doc_id long, expected_grade double, tails array<double>, selected boolean")
