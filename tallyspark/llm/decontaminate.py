"""Find benchmark passages in documents by winnowed fingerprints.

Of every run of neighbouring k-word hashes the smallest is kept, on both sides. A
document that shares ``window`` consecutive words with a benchmark item therefore
shares a fingerprint inside them. Fingerprints are joined, and each hit is extended to
the whole windows around it, which are joined with the items' windows by hash. No text
of an item travels with a document, however many items share a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.staging import staged, text_rows
from tallyspark.llm.words import ALNUM_LOWER, U64, Words, mix, slices, words_of


def fingerprints(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word index and hash of the smallest k-gram of every ``window`` words (the last one, if equal)."""
    k = (window + 1) // 2
    at, key = words.grams(k)
    wide = window - k + 1
    m = len(at) - wide + 1
    if m <= 0:
        return np.empty(0, np.int64), np.empty(0, U64)
    least, pick = key[:m].copy(), np.arange(m)
    for j in range(1, wide):
        lower = key[j : j + m] <= least
        least[lower] = key[j : j + m][lower]
        pick[lower] = np.flatnonzero(lower) + j
    pick = np.unique(pick[words.row[at[:m]] == words.row[at[wide - 1 :]]])
    return at[pick], mix(key[pick] + U64(window))


def _printed(sizes: list[int]):
    """Fingerprints of every text for windows of each of ``sizes``: print, id, place, size."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            words, ids = words_of(piece.column("text"), ALNUM_LOWER), piece.column("doc_id").to_numpy()
            for size in sizes:
                at, key = fingerprints(words, size)
                row = words.row[at]
                yield pa.record_batch(
                    [pa.array(key.view(np.int64)), pa.array(ids[row]), pa.array((at - words.first[row]).astype(np.int32)), pa.array(np.full(len(at), size, np.int32))],
                    names=["print", "doc_id", "place", "size"],
                )

    return emit


def _item_windows(window: int):
    """Every window of every item, and the fingerprints it takes to find them; a shorter item is one window."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            words, ids = words_of(piece.column("text"), ALNUM_LOWER), piece.column("item_id").to_numpy()
            length = np.minimum(np.diff(words.first), window)
            for size in np.unique(length[length > 0]).tolist():
                for is_print, (at, key) in ((False, words.grams(size)), (True, fingerprints(words, size))):
                    fits = length[words.row[at]] == size
                    at, key = at[fits], key[fits] if is_print else mix(key[fits] + U64(size))
                    yield pa.record_batch(
                        [pa.array(key.view(np.int64)), pa.array(ids[words.row[at]]), pa.array(np.full(len(at), size, np.int32)), pa.array(np.full(len(at), is_print))],
                        names=["key", "item_id", "size", "is_print"],
                    )

    return emit


def _listed(column: pa.Array, *fields: str) -> tuple[np.ndarray, ...]:
    """The row of every struct in a column of lists, and the structs' ``fields``."""
    inner = column.flatten()
    return np.repeat(np.arange(len(column)), column.value_lengths().to_numpy()), *(inner.field(f).to_numpy() for f in fields)


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window around a document's matched fingerprints, by its hash."""
    for piece in slices(batches, "text"):
        words = words_of(piece.column("text"), ALNUM_LOWER)
        row, place, size_of = _listed(piece.column("met"), "place", "size")
        for size in np.unique(size_of).tolist():
            printed = (words.first[row] + place)[size_of == size]
            at, key = words.grams(size)
            near = np.isin(at, printed[:, None] - np.arange(size - (size + 1) // 2 + 1))
            at, key = at[near], mix(key[near] + U64(size))
            of = words.row[at]
            yield pa.record_batch(
                [piece.column("doc_id").take(pa.array(of)), piece.column("text_hash").take(pa.array(of)), pa.array(key.view(np.int64))]
                + [pa.array((at - words.first[of]).astype(np.int32)), pa.array(np.full(len(at), size, np.int32))],
                names=["doc_id", "text_hash", "key", "start", "size"],
            )


def _cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and join up the words of each document that lie in its hit windows."""
    for batch in batches:
        row, start, size = _listed(batch.column("hits"), "start", "size")
        order = np.lexsort((start, row))
        row, start = row[order], start[order].astype(np.int64)
        end = start + size[order]
        past = np.zeros(batch.num_rows, np.int64)
        np.maximum.at(past, row, end + 1)
        shift = (np.cumsum(past) - past)[row]  # lays the documents end to end, a word apart
        reach = np.maximum.accumulate(end + shift)
        opens = np.concatenate([[True], (start + shift)[1:] > reach[:-1]])[: len(row)]
        closes = np.concatenate([opens[1:], [True]])[: len(row)]
        of, low, high = row[opens], start[opens], (reach - shift)[closes]
        spans = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (low, high)], ["start", "end"])
        edges = np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32)
        n_hit = np.bincount(of, high - low, minlength=batch.num_rows).astype(np.int64)
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(n_hit), batch.column("items"), pa.ListArray.from_arrays(pa.array(edges), spans)],
            names=["doc_id", "text_hash", "n_hit", "items", "spans"],
        )


def _sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of each document."""
    for piece in slices(batches, "text"):
        n_words = np.diff(words_of(piece.column("text"), ALNUM_LOWER).first)
        yield pa.record_batch([piece.column("doc_id"), piece.column("text_hash"), pa.array(n_words.astype(np.int64))], names=["doc_id", "text_hash", "n_words"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", short_items: bool = True) -> DataFrame:
    """Benchmark words in every document: doc_id, n_words, n_hit, items, spans.

    A word is hit if it lies in a run of ``window`` words that also occurs in an item of
    ``benchmark`` (item_id, text); an item with fewer words counts as one run, or
    matches nothing without ``short_items``. ``items``
    are the ids of items with such runs, ``spans`` the hit word ranges (end exclusive).
    Words are runs of digits, letters and non-ASCII characters, A-Z read as a-z. A null
    or empty text has no words and no hits; so has a document without an id. Items
    without an id or without words match nothing; items with equal texts are all named.
    Rows that repeat an id are each judged by their own text. Other columns are ignored.
    """
    rows = text_rows(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    theirs = items.mapInArrow(_item_windows(window), "key long, item_id long, size int, is_print boolean")
    theirs = staged(theirs if short_items else theirs.where(F.col("size") == window), "items")
    sizes = sorted(r["size"] for r in theirs.select("size").distinct().collect())  # at most ``window`` numbers
    prints = theirs.where("is_print").select(F.col("key").alias("print")).distinct()
    named = theirs.where("not is_print").groupBy("key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))

    ours = rows.where("doc_id is not null").select("doc_id", "text").mapInArrow(_printed(sizes), "print long, doc_id long, place int, size int")
    met = staged(ours.join(prints, "print").groupBy("doc_id").agg(F.collect_set(F.struct("place", "size")).alias("met")), "met")
    around = rows.join(met, "doc_id").mapInArrow(_extend, "doc_id long, text_hash long, key long, start int, size int")
    hits = around.join(named, "key").groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items"), F.collect_set(F.struct("start", "size")).alias("hits")
    )
    spans = "array<struct<start:int,end:int>>"
    covered = staged(hits.mapInArrow(_cover, f"doc_id long, text_hash long, n_hit long, items array<long>, spans {spans}"), "hits")
    # only word counts meet the hits, so no text is shuffled for them
    return rows.mapInArrow(_sized, "doc_id long, text_hash long, n_words long").join(covered, ["doc_id", "text_hash"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<long>")).alias("items"), F.coalesce("spans", F.array().cast(spans)).alias("spans"),
    )
