"""Put documents into shards of equal count by balanced label propagation.

Documents with the same text are neighbours, and a cut link is one between two shards.
Every document starts with a shard by chance as its label. Round by round, documents move
to the shard that most of their neighbours name, among those with room for all of them;
where more want to go than the quota allows, the largest groups go first and the others
look again in the next round. Documents without links then fill each shard up to exactly
its share.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.staging import staged

_PARTS = 256
_BROADCAST_GROUPS = 50_000  #: groups holding one row in so many or more are joined by broadcast, the others by shuffle


def _part(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns, F.lit("part")), F.lit(_PARTS))


def _with_begin(rows: DataFrame, key: str, order: list[str | Column], weight: str) -> DataFrame:
    """``rows`` with ``begin``: the ``weight`` of all rows of their ``key`` before them, by ``part`` and then ``order``.

    No key is gathered in one task, only each of its parts.
    """
    sizes = rows.groupBy(key, "part").agg(F.sum(weight).alias("part_weight"))
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(key, "part", F.coalesce(F.sum("part_weight").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(key, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("inner", F.coalesce(F.sum(weight).over(within), F.lit(0))).join(F.broadcast(starts), [key, "part"])
        .withColumn("begin", F.col("start") + F.col("inner")).drop("part", "start", "inner")
    )  # starts has a row for each key and part, whatever the number of rows


def _pick(values: np.ndarray, index: str | Column) -> Column:
    return F.element_at(F.array(*(F.lit(x.item()) for x in values)), (F.col(index) if isinstance(index, str) else index) + 1)


def _aim(room: np.ndarray, turn: int) -> Column:
    """The shard that most neighbours name among those with room for the whole group, else one by chance, else null."""
    chance = lambda s: F.pmod(F.xxhash64("group", s, F.lit(turn)), F.lit(1 << 30))
    named = F.filter("labels", lambda x: _pick(room, x["shard"]) >= F.col("n"))
    named = F.array_max(F.transform(named, lambda x: F.struct(x["n"].alias("n"), chance(x["shard"]).alias("c"), x["shard"].alias("shard"))))
    open_shards = F.filter(F.array(*(F.lit(s) for s in range(len(room)))), lambda s: _pick(room, s) >= F.col("n"))
    # the smallest of these waiting times falls to each shard in proportion to its room
    wait = lambda s: -F.log((chance(s) + 1) / float((1 << 30) + 1)) / _pick(room, s)
    other = F.array_min(F.transform(open_shards, lambda s: F.struct(wait(s).alias("wait"), s.alias("shard"))))
    return F.coalesce(named["shard"], other["shard"])


def propagate_labels(groups: DataFrame, room: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """A shard for each group that fits one whole: (group, n, shard), and the room left.

    ``groups``: group, n (its documents) and labels (n, shard), how many of them name which
    shard. Every round settles at least the largest group that wants to go to each shard,
    so the rounds end; a group that no shard can take whole any more is left out.
    """
    room, settled, turn = room.copy(), [], 0
    while True:
        wishes = groups.withColumn("aim", _aim(room, turn)).where("aim is not null")
        size_class = F.lit(511) - F.floor(F.log2("n") * 8).cast("int")  # larger groups first, to within a tenth
        wishes = _with_begin(wishes.withColumn("part", size_class * _PARTS + _part("group")), "aim", [F.desc("n"), "group"], "n")
        moved = staged(wishes.withColumn("goes", F.col("begin") + F.col("n") <= _pick(room, "aim")), "moves")
        settled.append(moved.where("goes").select("group", "n", F.col("aim").alias("shard")))
        for shard, n in settled[-1].groupBy("shard").agg(F.sum("n")).collect():  # a row per shard
            room[shard] -= n
        groups, turn = moved.where("not goes").select("group", "n", "labels"), turn + 1
        if groups.isEmpty():
            return reduce(DataFrame.unionByName, settled), room


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of every document: doc_id, size, text_crc32, shard, slot.

    Shard counts differ by one at most, and slots count from 0 in each shard without
    gaps. ``size`` is the text's UTF-8 length plus one. Equal texts share a shard as far
    as quotas allow; a group larger than a shard fills whole shards, and what is left of
    it goes where room is. A null text counts as empty and is linked with nothing. Rows
    without an id or repeating one are placed like any other; which of two identical rows
    gets which slot is not fixed. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(
        docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.when(F.col(text_col).isNotNull(), F.xxhash64(text)).alias("group")),
        "sizes",
    )
    total = rows.count()
    quota = np.array([total // shards + (s < total % shards) for s in range(shards)])
    label = F.pmod(F.xxhash64("doc_id", "size"), F.lit(shards)).cast("int").alias("shard")
    named = rows.where("group is not null").groupBy("group", label).agg(F.count("*").alias("n"))
    groups = named.groupBy("group").agg(F.sum("n").alias("n"), F.collect_list(F.struct("n", "shard")).alias("labels")).where("n > 1")
    groups = staged(groups, "groups")

    # groups larger than a shard, fewer than there are shards, get the last shards for themselves
    large = sorted(groups.where(F.col("n") > int(quota.max(initial=0))).select("group", "n").collect(), key=lambda r: (-r.n, r.group))
    taken = sum(r.n // int(quota.max()) for r in large)
    room = np.where(np.arange(shards) < shards - taken, quota, 0)
    known, room = propagate_labels(groups.where(F.col("n") <= int(quota.max(initial=0))), room)
    load = np.where(np.arange(shards) < shards - taken, quota - room, 0)

    often = F.col("n") * _BROADCAST_GROUPS >= total
    linked = rows.join(F.broadcast(known.where(often).select("group", "shard")), "group", "left")
    rarely = known.where(~often).select("group", F.col("shard").alias("other"))
    free = linked.where("shard is null").join(rarely, "group", "left").withColumn("shard", F.col("other")).drop("other")
    linked = staged(linked.where("shard is not null").unionByName(free).withColumn("one", F.lit(1)), "linked")

    order, columns = ["doc_id", "text_crc32", "size"], ["doc_id", "size", "text_crc32", "shard", "slot"]
    placed = _with_begin(linked.where("shard is not null").withColumn("part", _part("doc_id")), "shard", order, "one").withColumnRenamed("begin", "slot")
    # the others fill the shards from the last to the first, the large groups before all
    turn = F.lit(len(large))
    for i, r in enumerate(large):
        turn = F.when(F.col("group") == r.group, i).otherwise(turn)
    rest = linked.where("shard is null").withColumn("all", F.lit(0)).withColumn("part", turn * _PARTS + _part("doc_id"))
    rest = _with_begin(rest, "all", order, "one")
    ends = np.cumsum((quota - load)[::-1])
    step = reduce(lambda s, end: s + (F.col("begin") >= int(end)).cast("int"), ends[:-1], F.lit(0))
    rest = rest.withColumn("step", step).withColumn("slot", F.col("begin") - _pick(ends - quota[::-1], "step")).withColumn("shard", F.lit(shards - 1) - F.col("step"))
    return placed.select(*columns).unionByName(rest.select(*columns))
