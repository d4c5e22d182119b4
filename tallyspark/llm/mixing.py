"""Mix sources to target shares by repeating or dropping whole documents.

A source that should give 1.3 times its words takes every document once and three tenths
of them again. Which ones is decided by pivotal rounding: two documents with fractional
copies meet, words move from one to the other in a random direction until one of them has
a whole number of copies, and the other meets the next. So a source's total never moves,
and each document keeps its expected share. Blocks of documents are rounded in parallel,
then what they leave over meets in the next round, down to one document a source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 1_000  #: documents that one round brings down to one, on average
_ROW = "source_no long, block long, doc_id long, size long, mark long, part double, copies long, cut long"


def _numbered(sources: DataFrame) -> DataFrame:
    """The sources with ``source_no``, counting from 0 by name, null last; sorted and counted in many tasks."""
    ranged = sources.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("range", F.spark_partition_id())
    ranged = staged(ranged, "ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))  # a row per task
    within = Window.partitionBy("range").orderBy(F.col("source").asc_nulls_last())
    return ranged.join(F.broadcast(starts), "range").withColumn("source_no", F.col("begin") + F.row_number().over(within) - 1).drop("range", "begin")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``sources`` (source, source_size, rows) with source_no and ``target``, the words to take from each.

    Sources by name, null last, weigh ``weights`` in turn and share all words by weight. None
    gives over ``most`` times its size; what it can't give is shared among the others. That
    is one level of words per weight for all sources below their limit, found by Newton's steps.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights)).cast("int") + 1)
    sources = staged(_numbered(sources).withColumn("weight", weight).withColumn("limit", F.col("source_size") * most), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        is_full = F.col("limit") <= F.col("weight") * level
        capped, open_weight, count = sources.agg(
            F.sum(F.when(is_full, F.col("limit"))), F.sum(F.when(~is_full, F.col("weight"))), F.count(F.when(is_full, 1))
        ).first()
        if count == full or not open_weight:
            break
        level, full = (total - (capped or 0)) / open_weight, count
    return sources.withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.lit(float(level)))).drop("weight", "limit")


def _uniform(marks: np.ndarray, turn: int) -> np.ndarray:
    """A number from 0 to 1 for each mark, another one in every round."""
    x = marks.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.uint64(turn + 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


def _meet(size_0: int, part_0: float, size: int, part: float, chance: float) -> tuple[float, float]:
    """Move words between two fractional copies until one is whole; neither gains or loses on average."""
    has_0, has = part_0 * size_0, part * size
    room_0, room = size_0 - has_0, size - has
    gain, loss = min(room_0, has), min(has_0, room)
    if chance * (gain + loss) < loss:  # the first document gains
        return (1.0, (has - room_0) / size) if room_0 <= has else ((has_0 + has) / size_0, 0.0)
    return (0.0, (has + has_0) / size) if has_0 <= room else ((has_0 - room) / size_0, 1.0)


def _rounding(turn: int):
    """Rounds the blocks of a sorted partition; one open document is held at a time."""
    names = [field.split()[0] for field in _ROW.split(", ")]
    size, part = names.index("size"), names.index("part")

    def is_open(row: list) -> bool:
        return row[size] > 0 and 0 < row[part] < 1

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, []
        for batch in batches:
            chances = _uniform(batch.column("mark").to_numpy(), turn).tolist()
            for row, chance in zip(map(list, zip(*(c.to_pylist() for c in batch.columns), strict=True)), chances, strict=True):
                if held and held[:2] != row[:2]:
                    done.append(held)
                    held = None
                if held and is_open(row):
                    held[part], row[part] = _meet(held[size], held[part], row[size], row[part], chance)
                    if not is_open(held):
                        done.append(held)
                        held = None
                if is_open(row):
                    held = row
                else:
                    done.append(row)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), batch.schema.types, strict=True)], names)
                done = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(held, batch.schema.types, strict=True)], names)

    return rounded


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """How often to take each document: doc_id, source, size, source_size, target, copies, cut, taken.

    ``size`` counts words, ``target`` is the words wanted from the document's source (see
    :func:`source_targets`). Take the text ``copies`` times, and the first ``cut`` words of it
    once more; only one document a source is cut, where its target is reached. ``taken`` is
    the words that makes. The choice depends on ids, texts and sources alone.

    A null text has no words and is never taken; a null source is a source of its own. Null
    and repeated ids are mixed like others. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), F.xxhash64(id_col, text_col).alias("mark")),
        "sizes",
    )
    counted = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = staged(source_targets(counted, weights, most), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("rows") / BLOCK)
    known = targets.select(F.col("source").alias("name"), "source_no", ratio.alias("ratio"), blocks.alias("blocks"))
    open_rows = rows.join(known, F.col("source").eqNullSafe(F.col("name"))).select(
        "source_no", F.pmod("mark", "blocks").alias("block"), "doc_id", "size", "mark",
        (F.col("ratio") - F.floor("ratio")).alias("part"), F.floor("ratio").alias("copies"), F.lit(0).cast("long").alias("cut"),
    )
    widest, done, turn = (targets.agg(F.max(blocks)).first()[0] or 1), [], 0
    while True:
        keys = ["source_no", "block"]
        dealt = open_rows.repartition(*keys).sortWithinPartitions(*keys, F.desc("size"), "mark", "doc_id")
        rounded = staged(dealt.mapInArrow(_rounding(turn), _ROW), "rounded")
        is_open = (F.col("part") > 0) & (F.col("part") < 1) & (F.col("size") > 0)
        whole = F.col("copies") + F.when(F.col("size") > 0, F.floor("part")).otherwise(0)
        done.append(rounded.where(~is_open).withColumn("copies", whole))
        open_rows = rounded.where(is_open)
        if widest == 1:
            break
        widest, turn = -(-widest // BLOCK), turn + 1
        open_rows = open_rows.withColumn("block", F.floor(F.col("block") / BLOCK))
    mixed = open_rows.withColumn("cut", F.round(F.col("part") * F.col("size")).cast("long"))
    for part in done:
        mixed = mixed.unionByName(part)
    return mixed.join(targets, "source_no").select(
        "doc_id", "source", "size", "source_size", "target", "copies", "cut", (F.col("copies") * F.col("size") + F.col("cut")).alias("taken")
    )
