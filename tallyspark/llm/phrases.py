"""Mine phrases: runs of words that occur together more often than their words suggest.

The corpus is cut into shards of one language each. A shard indexes its text, held as word
numbers, by an FM-index in both reading directions. A phrase is a range of the sorted text;
the words beside that range are its extensions, with their counts. So one scan of a range
gives all phrases of one word more at once, to the right and to the left in turn. Counts are
summed over the shards, one length after another. Only words that are frequent in the whole
corpus are numbered, and only phrases that are frequent in it grow, since no frequent phrase
can hold another one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.staging import bound_batches, staged
from tallyspark.llm.words import CLAUSE_ENDS, CLAUSE_LOWER, Words, slices, words_of

SHARD_WORDS = 1 << 19  #: words of one language that make a shard
OPEN_SHARDS = 8  #: as many full shards' words are gathered at a time, whatever the number of languages
PIECE_WORDS = 1 << 11  #: word numbers in one row of a shard's text; Parquet holds many rows in memory at a time
_PARTS = 64
_MARK = np.isin(np.arange(256), CLAUSE_ENDS)


@dataclass
class Ranges:
    """Phrases of a shard: their words by column, where each range starts in both orders, and its length."""

    words: list[np.ndarray]
    start: dict[str, np.ndarray]
    size: np.ndarray

    def only(self, kept: np.ndarray) -> Ranges:
        return Ranges([w[kept] for w in self.words], {side: at[kept] for side, at in self.start.items()}, self.size[kept])


class Side:
    """One reading direction: the word before each place of the text, sorted by the ``depth`` words from there on."""

    def __init__(self, text: np.ndarray, depth: int):
        self.base = int(text.max(initial=0)) + 1
        key = text.astype(np.int64)
        for ahead in range(1, depth):
            if ahead > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = key * self.base + np.roll(text, -ahead)
        self.before = np.roll(text, 1)[np.argsort(key, kind="stable")]

    @cached_property
    def _places(self) -> np.ndarray:
        return np.sort(self.before.astype(np.int64) * len(self.before) + np.arange(len(self.before)))

    def step(self, word: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Where the range of each phrase that begins at ``start`` starts once ``word`` is put before it."""
        return np.searchsorted(self._places, word * len(self.before) + start)


class PhraseIndex:
    """An FM-index of a text of word numbers in both directions; 0 parts clauses and is in no phrase."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text = text
        self.sides = {"left": Side(text, depth), "right": Side(text[::-1], depth)}

    def words(self) -> Ranges:
        count = np.bincount(self.text)
        start, word = np.cumsum(count) - count, np.flatnonzero(count)
        word = word[word > 0]
        return Ranges([word], {"left": start[word], "right": start[word]}, count[word])

    def extended(self, known: Ranges, to: str, last: bool = False) -> Ranges:
        """Every phrase of one word more on the side ``to``; the ``last`` ones need no ranges."""
        side, other = self.sides[to], "right" if to == "left" else "left"
        begin = np.cumsum(known.size) - known.size
        rows = np.arange(known.size.sum()) + np.repeat(known.start[to] - begin, known.size)
        key, size = np.unique(np.repeat(np.arange(len(begin)), known.size) * side.base + side.before[rows], return_counts=True)
        owner, word = np.divmod(key, side.base)
        passed = np.cumsum(size) - size - begin[owner]  # places in the range that have a smaller word beside them
        kept = word > 0
        owner, word, size, passed = owner[kept], word[kept], size[kept], passed[kept]
        words = [column[owner] for column in known.words]
        start = {} if last else {to: side.step(word, known.start[to][owner]), other: known.start[other][owner] + passed}
        return Ranges([word, *words] if to == "left" else [*words, word], start, size)


def _keys(words: list[np.ndarray]) -> np.ndarray:
    """One number for each phrase. Two phrases may rarely share one; then one too many is counted, and dropped for its small total."""
    key = np.zeros(len(words[0]), np.uint64)
    for word in words:
        key = (key + word.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return key


def phrases_of(text: np.ndarray, length: int, within: list[np.ndarray] | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Words by column, and counts, of all phrases of ``length`` words, two or more.

    With ``within``, the words of phrases one word shorter, only those whose first and last words are both among them.
    """
    index = PhraseIndex(text, length - 1)
    found = index.words()
    allowed = None if within is None else _keys(within)
    for size in range(2, length + 1):
        found = index.extended(found, "left" if size % 2 else "right", last=size == length)
        if allowed is not None and size == length - 1:
            found = found.only(np.isin(_keys(found.words), allowed))
    if allowed is not None:
        found = found.only(np.isin(_keys(found.words[1:]), allowed) & np.isin(_keys(found.words[:-1]), allowed))
    return found.words, found.size


def _spelled(words: Words, at: np.ndarray) -> pa.Array:
    """The chosen words as strings, in lower case."""
    size = words.end[at] - words.start[at]
    ends = np.cumsum(size)
    taken = np.arange(size.sum()) + np.repeat(words.start[at] - (ends - size), size)
    letters = CLAUSE_LOWER.folded[words.data[taken]].astype(np.uint8)
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(letters))


class _Shard:
    """Words of one language, gathered from many documents."""

    def __init__(self):
        self.keys, self.begins, self.seen, self.spelled, self.size = [], [], [], [], 0

    def add(self, words: Words, at: np.ndarray, begins: np.ndarray) -> None:
        key = words.key[at]
        seen, first = np.unique(key, return_index=True)
        self.keys.append(key)
        self.begins.append(begins)
        self.seen.append(seen)
        self.spelled.append(_spelled(words, at[first]))
        self.size += len(key)

    def rows(self, number: int, lang: str) -> pa.RecordBatch:
        """The shard as rows: its words with their counts, then its text in pieces: word numbers from 1, each clause led by 0."""
        known, first = np.unique(np.concatenate(self.seen), return_index=True)
        word = np.searchsorted(known, np.concatenate(self.keys)).astype(np.int32) + 1
        begins = np.concatenate(self.begins)
        text = np.zeros(len(word) + begins.sum(), np.int32)
        text[np.arange(len(word)) + np.cumsum(begins)] = word
        pieces = [text[at : at + PIECE_WORDS].tobytes() for at in range(0, len(text), PIECE_WORDS)]
        spelled = pa.chunked_array(self.spelled).take(pa.array(first)).combine_chunks().cast(pa.string())
        counts = pa.array(np.bincount(word, minlength=len(known) + 1)[1:].astype(np.int64))
        words, size = len(known), len(known) + len(pieces)
        columns = {
            "shard": pa.array(np.full(size, number)),
            "lang": pa.repeat(lang, size),
            "place": pa.array(np.concatenate([np.arange(words), np.arange(len(pieces))])),
            "word": pa.concat_arrays([spelled, pa.nulls(len(pieces), pa.string())]),
            "n": pa.concat_arrays([counts, pa.nulls(len(pieces), pa.int64())]),
            "text": pa.concat_arrays([pa.nulls(words, pa.binary()), pa.array(pieces, pa.binary())]),
        }
        return pa.record_batch(columns)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gathers the words of each language until a shard is full."""
    open_shards, number = {}, TaskContext.get().partitionId() << 32
    for batch in slices(batches, "text"):
        words = words_of(batch.column("text"), CLAUSE_LOWER)
        if not len(words.key):
            continue
        marks = np.concatenate([[0], np.cumsum(_MARK[words.data])])
        parted = (np.diff(words.row) > 0) | (marks[words.start[1:]] > marks[words.end[:-1]])
        begins = np.concatenate([[True], parted])
        langs = batch.column("lang").dictionary_encode()
        of_word = langs.indices.to_numpy()[words.row]
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            at = np.flatnonzero(of_word == i)
            if len(at):
                open_shards.setdefault(lang, _Shard()).add(words, at, begins[at])
        while open_shards:
            lang = max(open_shards, key=lambda x: open_shards[x].size)
            if open_shards[lang].size < SHARD_WORDS and sum(s.size for s in open_shards.values()) < OPEN_SHARDS * SHARD_WORDS:
                break
            yield open_shards.pop(lang).rows(number, lang)
            number += 1
    for lang, shard in open_shards.items():
        yield shard.rows(number, lang)
        number += 1


def _counted(length: int):
    """Counts the phrases of ``length`` words in one shard; words without a corpus-wide number part clauses.

    ``known`` numbers the shard's words (``place`` and w0) and, from three words on, lists its frequent phrases one word shorter.
    """
    names = [f"w{i}" for i in range(length)]

    def counted(shard: pa.Table, known: pa.Table) -> pa.Table:
        place = known.column("place").to_numpy()
        is_word = place >= 0
        ids, place = known.column("w0").to_numpy()[is_word], place[is_word]
        ids, place = ids[order := np.argsort(ids)], place[order]
        within = [np.searchsorted(ids, known.column(name).to_numpy()[~is_word]) + 1 for name in names[:-1]] if length > 2 else None
        found = []
        if len(ids) and len(shard):
            pieces = shard.sort_by("place").column("text").to_pylist()
            text = np.frombuffer(b"".join(pieces), np.int32)
            number = np.zeros(text.max(initial=0) + 1, np.int32)
            number[place + 1] = np.arange(1, len(ids) + 1)
            words, count = phrases_of(number[text], length, within)
            found.append([np.full(len(count), shard.column("shard")[0].as_py()), *(ids[word - 1] for word in words), count])
        columns = [pa.chunked_array(c, pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * (length + 2)
        return pa.table(columns, ["shard", *names, "n"])

    return counted


def _scored(counts: DataFrame) -> DataFrame:
    """``counts`` (words, n) of phrases, with l, r and score of the cut that scores lowest."""
    size = F.size("words")
    cuts = F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(k.alias("k"), F.slice("words", 1, k).alias("first"), F.slice("words", k + 1, size).alias("rest")))
    cut = counts.where(size > 1).select("words", F.col("n").alias("a"), F.inline(cuts))
    part = lambda key, n: counts.select(F.col("words").alias(key), F.col("n").alias(n))
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    cut = cut.join(part("first", "l"), "first").join(part("rest", "r"), "rest").withColumn("above", exact("a") * exact("a") * 1_000_000).withColumn("below", exact("l") * exact("r"))
    best = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("best")
    return cut.groupBy("words", "a").agg(best).select("words", "a", "best.l", "best.r", "best.score")


def _inside(counts: DataFrame) -> DataFrame:
    """For each shorter phrase, the count of the most frequent longer one that holds it."""
    size = F.size("words")
    parts = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("words", at, n))))
    return counts.where(size > 2).select(F.explode(parts).alias("words"), "n").groupBy("words").agg(F.max("n").alias("longer"))


def mine_phrases(
    docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The phrases of each language whose words keep together most: lang, rank, phrase, a, l, r, n, score.

    Phrases have 2 to ``longest`` words of one clause, in lower case, and occur ``least``
    times or more. Cut in two, a phrase has a count ``a`` and parts with counts ``l`` and
    ``r``; ``score`` is a million times a * a / (l * r), rounded down, at the lowest-scoring
    cut. ``n`` counts all words of the language. A phrase is left out if ``covered`` per cent
    or more of its occurrences lie in one longer phrase. The best ``top`` are ranked by score,
    then count, then text.

    A null text is empty and a null language is "und". Repeated rows count each time, and
    texts are never cut. An empty table gives no rows. Words are told apart within a shard
    by 64-bit hashes.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    shards = staged(texts.mapInArrow(_shards, "shard long, lang string, place long, word string, n long, text binary"), "phrase-shards")
    words = shards.where(F.col("word").isNotNull()).drop("text")
    pieces = shards.where(F.col("text").isNotNull()).select("shard", "place", "text")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    frequent = staged(frequent.withColumn("id", F.monotonically_increasing_id()), "phrase-words")  # written, so ids stay
    known = words.drop("n").join(frequent.drop("n"), ["lang", "word"]).select(F.col("shard").alias("of_shard"), "place", F.col("id").alias("w0"))
    known = staged(known, "phrase-places")

    counts = frequent.select(F.array("id").alias("words"), "n")
    beside = known
    for length in range(2, longest + 1):
        names = [f"w{i}" for i in range(length)]
        schema = ", ".join(f"{name} long" for name in ["shard", *names, "n"])
        found = pieces.groupBy("shard").cogroup(beside.groupBy("of_shard")).applyInArrow(_counted(length), schema)
        total = F.sum("n").over(Window.partitionBy(*names))  # a phrase has one row a shard
        found = staged(found.withColumn("n", total).where(F.col("n") >= least), f"phrases-{length}")
        counts = counts.unionByName(found.groupBy(*names).agg(F.first("n").alias("n")).select(F.array(*names).alias("words"), "n"))
        beside = found.select(F.col("shard").alias("of_shard"), F.lit(-1).alias("place"), *names).unionByName(known, allowMissingColumns=True)
    counts = staged(counts, "phrase-counts")

    kept = _scored(counts).join(_inside(counts), "words", "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True)))
    spelled = (
        kept.select("words", "a", "l", "r", "score", F.posexplode("words").alias("place", "id")).join(frequent.select("id", "lang", "word"), "id")
        .groupBy("words", "lang", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelled"))
        .select("lang", F.array_join("spelled.word", " ").alias("phrase"), "a", "l", "r", "score")
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    some = spelled.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(_PARTS)))  # a language may hold most phrases
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
