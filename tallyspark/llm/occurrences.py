"""Find which hashed word windows occur at several places, without pairing places.

A place is (document, word index). Windows travel packed, many to a row, dealt by
the leading bits of their hash. Before and after the shuffle the same rule settles
what is already decided, so a window that a third of all documents share sends one
place per slice of text instead of one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyspark.llm.words import U64

PACKED = "bucket int, settled boolean, n int, hashes binary, docs binary, runs binary, places binary"
_ARROW = pa.schema(
    [("bucket", pa.int32()), ("settled", pa.bool_()), ("n", pa.int32())]
    + [(x, pa.binary()) for x in ("hashes", "docs", "runs", "places")]
)
FOUND = "doc_id long, places binary"
_FLUSH = 2_000_000

#: (hash, document, place) in any order; the top bit of a place is the rule's own mark.
Spots = tuple[np.ndarray, np.ndarray, np.ndarray]
#: Splits spots into those still open and the (document, place) that are decided.
Rule = Callable[[Spots], tuple[Spots, tuple[np.ndarray, np.ndarray]]]
MARK = np.uint32(1 << 31)


def _planes(x: np.ndarray) -> bytes:
    """Values byte plane by byte plane: the high bytes of small numbers compress away."""
    return np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1).T).tobytes()


def _values(raw: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _pack(spots: Spots, bits: int, width: int, settled: bool) -> pa.RecordBatch:
    """One row per bucket. ``width``: hash bytes kept beside the bucket's bits, 8 for all."""
    key, doc, place = spots
    bucket = (key >> U64(64 - bits)).astype(np.uint32)
    order = np.argsort(bucket.astype(np.uint16) if bits <= 16 else bucket, kind="stable")
    bucket, key, doc, place = bucket[order], key[order], doc[order], place[order]
    if settled:
        rest = None
    elif width == 8:
        rest = key.view(np.uint8).reshape(-1, 8)
    else:
        rest = ((key << U64(bits)) >> U64(64 - 8 * width)).view(np.uint8).reshape(-1, 8)[:, :width]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else np.empty(0, int)
    columns: list[list] = [[] for _ in _ARROW]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        d, p = doc[a:b], place[a:b]
        head = np.flatnonzero(np.concatenate([[True], d[1:] != d[:-1]]))
        step = np.diff(p, prepend=np.uint32(0))
        step[head] = p[head]
        row = (
            int(bucket[a]), settled, int(b - a), b"" if rest is None else rest[a:b].tobytes(),
            _planes(np.diff(d[head], prepend=np.int64(0))), _planes(np.diff(head, append=b - a).astype(np.uint32)), _planes(step),
        )
        for column, x in zip(columns, row, strict=True):
            column.append(x)
    return pa.record_batch([pa.array(c, t.type) for c, t in zip(columns, _ARROW, strict=True)], schema=_ARROW)


def _unpack(row: dict, bits: int, width: int) -> Spots:
    runs = _values(row["runs"], np.uint32).astype(np.int64)
    doc = np.repeat(np.cumsum(_values(row["docs"], np.int64)), runs)
    step = _values(row["places"], np.uint32)
    total = np.cumsum(step, dtype=np.uint32)
    head = np.cumsum(runs) - runs
    place = total - np.repeat(total[head] - step[head], runs)
    if row["settled"]:
        return np.empty(0, U64), doc, place
    if width == 8:
        return np.frombuffer(row["hashes"], U64), doc, place
    rest = np.zeros((row["n"], 8), np.uint8)
    rest[:, :width] = np.frombuffer(row["hashes"], np.uint8).reshape(-1, width)
    return (rest.view(U64).ravel() << U64(64 - 8 * width - bits)) | (U64(row["bucket"]) << U64(64 - bits)), doc, place


def _by_document(docs: list[np.ndarray], places: list[np.ndarray]) -> pa.RecordBatch:
    """One row per document with its sorted places."""
    doc, place = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (docs, places))
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order].astype(np.uint32)
    head = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])) if len(doc) else np.empty(0, int)
    tail = np.append(head[1:], len(doc))[: len(head)]
    return pa.record_batch(
        [pa.array(doc[head], pa.int64()), pa.array([place[a:b].tobytes() for a, b in zip(head, tail, strict=True)], pa.binary())],
        names=["doc_id", "places"],
    )


def places_of(raw: bytes | None) -> np.ndarray:
    """Sorted places of one document, as ``decided_places`` gave them."""
    return np.unique(np.frombuffer(raw or b"", np.uint32)).astype(np.int64)


def decided_places(
    rows: DataFrame, spots_of: Callable[[Iterator[pa.RecordBatch]], Iterator[Spots]], rule: Rule, width: int
) -> DataFrame:
    """The places that ``rule`` decides over all spots of all rows: doc_id, places.

    ``spots_of`` turns a task's record batches into spots, a bounded slice at a
    time. ``width``: bytes of each hash that travel beside the bucket's bits; 8
    compares whole hashes, fewer may also decide a few places wrongly.
    """
    spark = rows.sparkSession
    bits = min(24, max(4, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1))

    def by_document(doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
        return _pack((doc.astype(U64) * U64(0x9E3779B97F4A7C15), doc, place), bits, width, True)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spots in spots_of(batches):
            still, done = rule(spots)
            yield _pack(still, bits, width, False)
            yield by_document(*done)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[Spots] = []
        held, least = 0, _FLUSH
        for batch in batches:
            done = batch["settled"]
            yield batch.filter(done)
            for row in batch.filter(pc.invert(done)).to_pylist():
                waiting.append(_unpack(row, bits, width))
                held += row["n"]
                if held >= least:
                    still, found = rule(tuple(map(np.concatenate, zip(*waiting, strict=True))))
                    yield by_document(*found)
                    waiting, held = [still], len(still[0])
                    least = max(_FLUSH, 2 * held)
        if waiting:
            yield by_document(*rule(tuple(map(np.concatenate, zip(*waiting, strict=True))))[1])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_unpack(row, bits, width)[1:] for batch in batches for row in batch.to_pylist()]
        yield _by_document([doc for doc, _ in found], [place for _, place in found])

    settled = rows.mapInArrow(send, PACKED).repartition("bucket").mapInArrow(settle, PACKED)
    return settled.repartition("bucket").mapInArrow(gather, FOUND)


def repeated(block: int) -> Rule:
    """Decides every place whose window also occurs elsewhere, at a multiple of ``block`` in one of the places.

    One marked place of a decided window stays open, so that later ones are decided too.
    """

    def rule(spots: Spots) -> tuple[Spots, tuple[np.ndarray, np.ndarray]]:
        key, doc, place = spots
        order = np.argsort(key, kind="stable")
        key, doc, place = key[order], doc[order], place[order]
        head = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, int)
        size = np.diff(head, append=len(key))
        marked = place >= MARK
        known = marked | ((place & ~MARK) % np.uint32(block) == 0)
        hit = (size > 1) & np.logical_or.reduceat(known, head) if len(key) else np.empty(0, bool)
        each = np.repeat(hit, size)
        done = each & ~marked
        stay = ~each
        stay[head[hit]] = True
        kept = np.where(each, place | MARK, place)
        return (key[stay], doc[stay], kept[stay]), (doc[done], place[done])

    return rule


def not_first(spots: Spots) -> tuple[Spots, tuple[np.ndarray, np.ndarray]]:
    """Decides every place whose window also occurs at an earlier (document, place)."""
    key, doc, place = spots
    order = np.lexsort((place, doc, key))
    key, doc, place = key[order], doc[order], place[order]
    later = np.concatenate([[False], key[1:] == key[:-1]]) if len(key) else np.empty(0, bool)
    # repeated rows of one document hold the same place: it is no earlier than itself
    head = np.flatnonzero(~later)
    least = np.repeat(head, np.diff(head, append=len(key)))
    done = later & ~((doc == doc[least]) & (place == place[least]))
    return (key[~later], doc[~later], place[~later]), (doc[done], place[done])
