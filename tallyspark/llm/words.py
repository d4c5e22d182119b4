"""Words and word n-grams of whole text columns, hashed from Arrow buffers.

A text column arrives as one UTF-8 buffer, so a few numpy passes find and hash
the words of many documents at once. Both word rules below only look at ASCII
bytes, which never occur inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
SLICE_BYTES = 2 << 20
_SEGMENT = 1 << 18
_BASE = U64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, how each is read, and what it adds to a word's hash."""

    is_word: np.ndarray
    folded: np.ndarray
    value: np.ndarray


def _rule(breaks: list[int], lower: bool) -> WordRule:
    byte = np.arange(256, dtype=np.uint64)
    folded = np.where((byte >= 65) & (byte <= 90), byte + U64(32), byte) if lower else byte
    is_word = np.ones(256, dtype=bool)
    is_word[breaks] = False
    return WordRule(is_word, folded, mix((folded + U64(1)) * _BASE))


_SPACES = [0x20, *range(0x09, 0x0E)]
_MARKS = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
CLAUSE_ENDS = [*b".,;:!?", *range(0x0A, 0x0E)]
SPACED = _rule(_SPACES, lower=False)  #: runs of anything but ASCII white space, as written
SPACED_LOWER = _rule(_SPACES, lower=True)  #: the same, A-Z read as a-z
ALNUM_LOWER = _rule(_MARKS, lower=True)  #: runs of digits, letters and non-ASCII characters, A-Z read as a-z
#: runs within a clause, A-Z read as a-z: blanks, tabs, line ends and the marks .,;:!? part them
CLAUSE_LOWER = _rule([0x20, 0x09, *CLAUSE_ENDS], lower=True)


def _powers(n: int, kept: dict[str, np.ndarray] = {}) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(kept.get("up", ())) < n:
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 1 << 64))):
            steps = np.full(max(n, _SEGMENT), U64(base))
            steps[0] = 1
            kept[name] = np.multiply.accumulate(steps)
    return kept["up"][:n], kept["down"][:n]


@dataclass(frozen=True)
class Words:
    """Words of a text column in reading order.

    ``offsets``: each row's first byte in ``data``; ``row``: each word's row; ``first``: each row's first word, then the number of
    words; ``start``, ``end``: byte range in ``data``; ``key``: 64-bit hash.
    """

    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word, and hash, of every run of ``n`` words within one row."""
        m = len(self.key) - n + 1
        if m <= 0:
            return np.empty(0, np.int64), np.empty(0, U64)
        at = np.flatnonzero(self.row[:m] == self.row[n - 1 :])
        total = self.key[:m].copy()
        for k in range(1, n):
            total *= _BASE
            total += self.key[k : k + m]
        return at, mix(total[at])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offset; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def words_of(texts: pa.Array, rule: WordRule) -> Words:
    data, offsets = text_buffer(texts)
    inside = rule.is_word[data]
    step = np.diff(np.concatenate([[False], inside, [False]]).view(np.int8))
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    seam = np.unique(offsets[1:-1])
    seam = seam[(seam > 0) & (seam < len(data))]
    seam = seam[inside[seam] & inside[seam - 1]]  # a row ends and the next begins inside a run
    if len(seam):
        start, end = np.sort(np.concatenate([start, seam])), np.sort(np.concatenate([end, seam]))
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    key = np.empty(len(start), U64)
    at = 0
    while at < len(start):
        base = start[at]
        stop = max(at + 1, int(np.searchsorted(end, base + _SEGMENT, side="right")))
        up, down = _powers(int(end[stop - 1] - base))
        total = np.zeros(len(up) + 1, U64)
        np.cumsum(rule.value[data[base : end[stop - 1]]] * up, out=total[1:])
        s = start[at:stop] - base
        key[at:stop] = (total[end[at:stop] - base] - total[s]) * down[s]
        at = stop
    return Words(data, offsets, row, first, start, end, mix(key))


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES, most: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``limit`` bytes of text and ``most`` rows, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(text))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            stop = min(stop, at + most)
            yield batch.slice(at, stop - at)
            at = stop
