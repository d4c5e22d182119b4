"""Near-duplicate documents: an exact Jaccard join of word n-gram sets.

Two sets that agree enough must share something early in a common order of all
n-grams, rarest first. Each document therefore publishes only signatures of a prefix:

* a rare n-gram is a signature by itself;
* where frequent n-grams are needed, the prefix is extended and two of them from one
  hash group together form a signature. Losing any permitted number of n-grams still
  leaves a whole pair in some group.

Prefixes are one n-gram longer than needed for one common signature, so linked
documents always share two. That and the overlap which the positions still allow drop
nearly all chance meetings; the rest are verified on whole sets. Within a signature every document is first compared
with one hub; only documents still in different components then meet each other, so a
large group of copies costs about one comparison a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import components
from tallyspark.llm.staging import staged, text_rows
from tallyspark.llm.words import SPACED_LOWER, U64, Words, mix, slices, words_of

CELLS = 1 << 21  #: counters of the n-gram frequency sketch (8 MB), whatever the corpus size
_CHUNK = 1 << 13
SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, places array<int>"


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct ``n``-grams of each row, sorted by row and hash.

    A row with fewer words has its whole word sequence as its only member.
    """
    at, key = words.grams(n)
    rows, keys = [words.row[at]], [key]
    count = np.diff(words.first)
    for short in range(1, n):
        at, key = words.grams(short)
        whole = count[words.row[at]] == short
        rows.append(words.row[at][whole])
        keys.append(key[whole])
    row, key = np.concatenate(rows), np.concatenate(keys)
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    if len(row):
        new = np.concatenate([[True], (row[1:] != row[:-1]) | (key[1:] != key[:-1])])
        row, key = row[new], key[new]
    return row, key


def _cell(key: np.ndarray) -> np.ndarray:
    return (key & U64(CELLS - 1)).astype(np.int64)


def _frequencies(rows: DataFrame, n: int) -> np.ndarray:
    """How many documents hold an n-gram of each sketch cell, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for piece in slices(batches, "text"):
            cells += np.bincount(_cell(shingle_sets(words_of(piece.column("text"), SPACED_LOWER), n)[1]), minlength=CELLS)
        parts = cells.reshape(-1, _CHUNK)
        used = np.flatnonzero(parts.any(axis=1))
        planes = [parts[i].view(np.uint8).reshape(-1, 8).T.tobytes() for i in used]
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array(planes, pa.binary())], names=["part", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, raw in zip(batch["part"].to_pylist(), batch["cells"], strict=True):
                cells = np.ascontiguousarray(np.frombuffer(raw.as_buffer(), np.uint8).reshape(8, -1).T).view(np.int64).ravel()
                total[part] = total.get(part, 0) + cells
        yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], names=["part", "cells"])

    form = "part int, cells binary"
    cells = np.zeros((CELLS // _CHUNK, _CHUNK), np.int64)
    for part, raw in rows.mapInArrow(count, form).repartition("part").mapInArrow(add, form).collect():
        cells[part] = np.frombuffer(raw, np.int64)
    return np.minimum(cells.ravel(), np.iinfo(np.int32).max).astype(np.int32)


def _allowed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many members a set of ``size`` can lack in any set it links with."""
    return size - -(-size * percent // 100)


def _pairs(keys: np.ndarray, rare: int, percent: int) -> np.ndarray:
    """Pair signatures of a set given in order, ``rare`` members first, then frequent ones.

    Pairs stay within hash groups, whose number follows the size class of the smaller
    of two linked sets; a set publishes for each class that its partners can have.
    """
    size = len(keys)
    need = int(_allowed(size, percent)) + 2 - rare
    found = []
    for c in range((-(-size * percent // 100)).bit_length() - 1, size.bit_length()):
        groups = max(1, (1 << c) * (100 - percent) // 100)
        tail = keys[rare:]
        group = (mix(tail + U64(c)) % U64(groups)).astype(np.int64)
        _, first = np.unique(group, return_index=True)
        gain = np.ones(len(tail), np.int64)
        gain[first] = 0  # one member of each group may be left alone
        stop = int(np.searchsorted(np.cumsum(gain), need)) + 1
        tail, group = tail[:stop], group[:stop]
        order = np.argsort(group, kind="stable")
        tail, group = tail[order], group[order]
        for gap in range(1, int(np.bincount(group).max())):
            both = group[gap:] == group[:-gap]
            found.append(mix(tail[:-gap][both] * U64(3) + mix(tail[gap:][both] + U64(c))))
    return np.concatenate(found) if found else np.empty(0, U64)


def _signatures(rows: DataFrame, n: int, percent: int, counts: np.ndarray) -> DataFrame:
    mean = float(counts.mean())
    frequent = mean + 8 * mean**0.5 + 32
    shared = rows.sparkSession.sparkContext.broadcast(counts)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for piece in slices(batches, "text"):
            row, key = shingle_sets(words_of(piece.column("text"), SPACED_LOWER), n)
            size = np.bincount(row, minlength=piece.num_rows)
            first = np.cumsum(size) - size
            ends = np.concatenate([first, [len(key)]])
            sums = [np.concatenate([[U64(0)], np.cumsum(x, dtype=U64)]) for x in (key, mix(key ^ U64(0x5851F42D4C957F2D)))]
            set_a, set_b = ((s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums)
            often = counts[_cell(key)]
            order = np.lexsort((key, often, row))
            key, often = key[order], often[order]
            place = np.arange(len(key)) - first[row]
            single = (often <= frequent) & (place <= _allowed(size, percent)[row] + 1) & (size[row] > 1)
            n_rare = np.bincount(row[often <= frequent], minlength=len(size))
            extend = np.flatnonzero((n_rare <= _allowed(size, percent) + 1) & (size > 1))
            keys, places = key[single], place[single].astype(np.int32)
            edges = np.concatenate([[0], np.cumsum(np.bincount(row[single], minlength=len(size)))])
            if len(extend):
                parts_k, parts_p, done = [], [], 0
                length = np.diff(edges)
                for i in extend:  # the places of pairs are stored below 0
                    more = _pairs(key[first[i] : first[i] + size[i]], int(n_rare[i]), percent)
                    parts_k += [keys[done : edges[i + 1]], more]
                    parts_p += [places[done : edges[i + 1]], np.full(len(more), -1 - n_rare[i], np.int32)]
                    done = edges[i + 1]
                    length[i] += len(more)
                keys, places = np.concatenate([*parts_k, keys[done:]]), np.concatenate([*parts_p, places[done:]])
                edges = np.concatenate([[0], np.cumsum(length)])
            at = pa.array(edges, pa.int32())
            yield pa.record_batch(
                [piece.column("doc_id"), pa.array(size, pa.int64()), pa.array(set_a), pa.array(set_b)]
                + [pa.ListArray.from_arrays(at, pa.array(keys.view(np.int64))), pa.ListArray.from_arrays(at, pa.array(places))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "keys", "places"],
            )

    return rows.mapInArrow(sign, SIGNATURES)


def _sets(rows: DataFrame, n: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            row, key = shingle_sets(words_of(piece.column("text"), SPACED_LOWER), n)
            ends = np.searchsorted(row, np.arange(piece.num_rows + 1))
            members = [key[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch([piece.column("doc_id"), pa.array(members, pa.binary())], names=["doc_id", "members"])

    return rows.mapInArrow(build, "doc_id long, members binary")


def _meetings(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b), the smaller id first, that meet at two signatures or more."""
    ends = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return ends.groupBy("a", "b").count().where("count > 1").select("a", "b")


def _linked(pairs: DataFrame, rows: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets agree enough."""
    ids = staged(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired")
    sets = staged(_sets(rows.join(ids, "doc_id", "left_semi"), n), "sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["left"], batch["right"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_sets = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return with_sets.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _may_link(percent: int, x: str, y: str):
    """Whether the sizes and signature positions of two documents leave enough overlap."""
    most = F.least(F.col(f"{x}_n") - F.col(f"{x}_place"), F.col(f"{y}_n") - F.col(f"{y}_place")) + 1  # one common n-gram may come before
    return most * 100 >= (F.col(f"{x}_n") + F.col(f"{y}_n") - most) * percent


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document: doc_id, n_shingles, component_id.

    Documents link when the Jaccard similarity of their sets of ``shingle_words``-word
    runs is at least ``percent`` (67 to 100) per cent; ``component_id`` is the smallest
    id reachable by links. Words are runs of anything but ASCII white space, A-Z read as
    a-z. A text with fewer words has its whole sequence as only member; a null or empty
    text has none and links with nothing. Rows that repeat an id are each compared and
    share a component. A row without an id keeps a null component. Other columns are
    ignored.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must lie between 67 and 100")
    rows = text_rows(docs, id_col, text_col)
    signed = staged(_signatures(rows, shingle_words, percent, _frequencies(rows, shingle_words)), "signatures")

    known = signed.where("doc_id is not null and n_shingles > 0")
    same = ["n_shingles", "set_a", "set_b"]
    equal = known.groupBy(same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    equal = staged(equal, "equal")  # with both sides read from tables, the join can split a large group of copies
    copies = staged(known.select("doc_id", *same).join(equal, same).where("doc_id <> first_id"), "copies")
    spread = (
        known.join(copies, ["doc_id", *same], "left_anti")  # another row of the id may have another text
        .select("doc_id", F.col("n_shingles").cast("int").alias("n"), F.explode(F.arrays_zip("keys", "places")).alias("s"))
        .select(F.col("s.keys").alias("key"), F.col("doc_id").alias("b"), F.col("n").alias("b_n"), F.when(F.col("s.places") < 0, -1 - F.col("s.places")).otherwise(F.col("s.places")).alias("b_place"), (F.col("s.places") < 0).alias("b_pair"))
    )
    hubs = staged(
        spread.groupBy("key").agg(F.min(F.struct("b_place", "b", "b_n")).alias("hub"), F.count("*").alias("n")).where("n > 1")
        .select("key", F.col("hub.b").alias("a"), F.col("hub.b_n").alias("a_n"), F.col("hub.b_place").alias("a_place")),
        "hubs",
    )
    met = staged(spread.join(hubs, "key"), "met")
    compared = staged(_meetings(met.where("a <> b").where(_may_link(percent, "a", "b"))), "pairs")
    links = staged(_linked(compared, rows, shingle_words, percent), "linked")
    place = components(links).toDF("b", "component")
    apart = met.select("key", "b", "b_n", "b_place", "b_pair").join(place, "b", "left").withColumn("component", F.coalesce("component", "b"))
    mixed = apart.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    apart = staged(apart.join(mixed, "key", "left_semi"), "apart")
    # pair signatures of two documents pass or fail the position test together, so two of them are enough
    text = ["b", "b_n", "b_place"]  # the place of all pairs of a text is the same
    lowest = apart.where("b_pair").groupBy(text).agg(F.slice(F.sort_array(F.collect_set("key")), 1, 8).alias("b_low"))
    apart = apart.join(lowest, text, "left")
    other = apart.toDF(*(c.replace("b", "a", 1) if c.startswith("b") else "other" if c == "component" else c for c in apart.columns))
    earlier = F.size(F.filter(F.array_intersect("a_low", "b_low"), lambda k: k < F.col("key")))
    told = F.col("b_pair") & F.col("a_pair") & (earlier >= 2)
    rest = _meetings(apart.join(other, "key").where("a < b and component <> other").where(_may_link(percent, "a", "b")).where(~F.coalesce(told, F.lit(False))))
    rest = staged(rest.join(compared, ["a", "b"], "left_anti"), "pairs")
    links = links.unionByName(_linked(rest, rows, shingle_words, percent))

    groups = components(links.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))))
    return (
        signed.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
