"""Remove word passages that already occur earlier in the corpus.

Every ``window`` consecutive words whose sequence also starts earlier (in a document
with a smaller id, or earlier in the same one) are removed. The search has two steps:

1. *Anchors.* Non-overlapping blocks of ``window // 2`` words are the index; every
   rolling run of that length probes it. Any repeated window holds a whole block of its
   earliest copy, so each of its copies gets an anchor.
2. *Extension.* Around anchors only, whole windows are compared, and all but the
   earliest copy of each are kept as repeats. Overlapping ones join into maximal spans.

No pair of documents is ever formed, so large groups of copies cost no more than their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.occurrences import Spots, decided_places, not_first, places_of, repeated
from tallyspark.llm.staging import staged, text_rows
from tallyspark.llm.words import SPACED, slices, words_of

RESULT = "doc_id long, n_words long, n_removed long, spans array<struct<start:int,end:int>>, kept_text string"


def _runs(at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal spans covered by windows of ``length`` that start at the sorted places ``at``."""
    if not len(at):
        return at, at
    cut = np.flatnonzero(np.diff(at) > length)
    return at[np.concatenate([[0], cut + 1])], at[np.concatenate([cut, [len(at) - 1]])] + length


def _inside(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(ends, n), -1)
    return np.cumsum(change[:-1]) > 0


def _probe(block: int):
    def spots_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Spots]:
        for piece in slices(batches, "text"):
            words = words_of(piece.column("text"), SPACED)
            at, key = words.grams(block)
            row = words.row[at]
            yield key, piece.column("doc_id").to_numpy()[row], (at - words.first[row]).astype(np.uint32)

    return spots_of


def _extend(window: int, block: int):
    """Whole windows that hold an anchor, the anchors being the first words of repeated blocks."""

    def spots_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Spots]:
        for piece in slices(batches, "text"):
            words = words_of(piece.column("text"), SPACED)
            near = np.zeros(len(words.key) + 1, np.int32)
            for i, raw in enumerate(piece.column("places").to_pylist()):
                low, high = words.first[i], words.first[i + 1]
                anchors = low + places_of(raw)
                anchors = anchors[anchors < high]
                np.add.at(near, np.maximum(anchors - (window - block), low), 1)
                np.add.at(near, anchors + 1, -1)
            at, key = words.grams(window)
            keep = np.cumsum(near)[at] > 0
            at, key = at[keep], key[keep]
            row = words.row[at]
            yield key, piece.column("doc_id").to_numpy()[row], (at - words.first[row]).astype(np.uint32)

    return spots_of


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            out: list[tuple] = []
            for doc_id, text, raw in zip(*(piece.column(c).to_pylist() for c in ("doc_id", "text", "places")), strict=True):
                words = (text or "").encode().split()  # bytes split at ASCII white space only
                n, spans = len(words), []
                if raw:
                    starts, ends = _runs(places_of(raw), window)
                    gone = _inside(starts, ends, n)
                    words = [w for w, g in zip(words, gone, strict=True) if not g]
                    spans = [{"start": int(a), "end": int(b)} for a, b in zip(starts, ends, strict=True)]
                out.append((doc_id, n, n - len(words), spans, b" ".join(words).decode()))
            columns = list(zip(*out, strict=True))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.string())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "n_words", "n_removed", "spans", "kept_text"])

    return cut


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the passages that occur earlier in the corpus.

    Returns doc_id, n_words, n_removed, spans (removed word ranges, end exclusive) and
    kept_text (remaining words joined by one space). Words are runs of anything but
    ASCII white space, compared as written. Defined for every input: a null or empty
    text has no words; a text shorter than ``window`` is kept whole; of equal passages
    the one in the smallest id stays. Rows that repeat an id count as copies of one
    document, neither earlier than the other; rows without an id are kept whole. Other
    columns are ignored.
    """
    rows = text_rows(docs, id_col, text_col)
    known, block = rows.where(F.col("doc_id").isNotNull()), window // 2
    # five bytes beside the bucket's bits: a chance match is sorted out by the whole windows below
    anchors = staged(decided_places(known, _probe(block), repeated(block), width=5), "anchors")
    repeats = staged(decided_places(known.join(anchors, "doc_id"), _extend(window, block), not_first, width=8), "repeats")
    return rows.join(repeats, "doc_id", "left").mapInArrow(_cut(window), RESULT)
