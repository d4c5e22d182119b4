"""Byte-level BPE: whole texts to token ids and back.

Merging follows a segment tree over the ranks of adjacent pairs: its root names the
leftmost pair of lowest rank, each merge changes three leaves and their ancestors, and
a word is done when no pair can merge. Many words advance together, one numpy column
each, so a word of any length costs a logarithmic update per merge.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tallyspark.llm.staging import text_rows
from tallyspark.llm.words import slices

#: How byte-level BPE vocabularies of this family cut a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same cut for texts of ASCII and Latin letters only, where the plainer engine is several times faster.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af"
_LATIN_WORD = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LATIN}]+| ?[0-9]+| ?[^ \t-\r{_LATIN}0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
)
_OTHER = re.compile(rf"[^\x00-\x7f{_LATIN}]")
_NONE = np.int64(1) << 62
_KEPT_WORDS = 250_000
_COLUMN_CELLS = 1 << 18


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, mapped back.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def cut_words(text: str) -> list[str]:
    """The pieces of a text that are merged on their own."""
    return (WORD if _OTHER.search(text) else _LATIN_WORD).findall(text)


class Vocabulary:
    """Merge ranks and token bytes of a ``tokenizers`` JSON file with a byte-level BPE model."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, letters = spec["model"]["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        as_bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in self.special}
        as_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.token_bytes = [as_bytes.get(i, b"") for i in range(max(as_bytes) + 1)]
        self.byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = ids[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of token ids; a large number where they never merge."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.order[at], _NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids (little-endian, 32 bits each) of words of similar length."""
        count, size = len(words), np.array([len(w) for w in words])
        width = 1 << int(size.max() - 1).bit_length()
        token = np.full((count, width + 1), -1, np.int64)  # the last column stands for "no neighbour"
        token[:, :width][np.arange(width) < size[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (count, 1))
        before = np.tile(np.concatenate([[width], np.arange(width)]), (count, 1))
        rank = self.ranks(token[:, :-1], token[:, 1:])
        place = np.arange(width)
        tree = np.full((count, 2 * width), _NONE)
        tree[:, width:] = np.where(rank < _NONE, rank * width + place, _NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        # flat views: row r of a table with c columns starts at r * c
        tree, token_of, after, before = tree.ravel(), token.ravel(), after.ravel(), before.ravel()
        row = np.flatnonzero(tree[1 :: 2 * width] < _NONE) if width > 1 else np.empty(0, np.int64)
        while len(row):
            top, base = row * (2 * width), row * (width + 1)
            rank, at = np.divmod(tree[top + 1], width)
            new = self.merged[rank]
            gone = after[base + at]
            right, left = after[base + gone], before[base + at]
            token_of[base + at], token_of[base + gone] = new, -1
            after[base + at], before[base + right] = right, at
            leaf = np.concatenate([at, left, gone])
            ends = np.concatenate([new, token_of[base + left]]), np.concatenate([token_of[base + right], new])
            value = np.full(len(leaf), _NONE)
            value[: 2 * len(row)] = self.ranks(*ends)
            value = np.where(value < _NONE, value * width + leaf, _NONE)
            real = leaf < width
            node, tops = leaf[real] + width, np.tile(top, 3)[real]
            tree[tops + node] = value[real]
            for _ in range(width.bit_length() - 1):
                node >>= 1
                below = tops + 2 * node
                tree[tops + node] = np.minimum(tree[below], tree[below + 1])
            row = row[tree[top + 1] < _NONE]
        token = token[:, :width]
        used = token >= 0
        flat, ends = token[used].astype("<u4").tobytes(), 4 * np.cumsum(used.sum(axis=1))
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def learn(self, words: set[str]) -> None:
        """Encode words not met before, those of similar length together."""
        if len(self.known) + len(words) > _KEPT_WORDS:
            self.known.clear()
        by_size = sorted(((len(b := w.encode()), w, b) for w in words), key=lambda x: x[0])
        start = 0
        while start < len(by_size):
            width = 1 << (by_size[start][0] - 1).bit_length()
            stop, most = start, start + max(1, _COLUMN_CELLS // width)
            while stop < min(len(by_size), most) and by_size[stop][0] <= width:
                stop += 1
            group = by_size[start:stop]
            self.known.update(zip((w for _, w, _ in group), self.merge([b for _, _, b in group]), strict=True))
            start = stop

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts; the vocabulary's special strings become their own ids."""
        cut = []
        for text in texts:
            if self.split and any(s in text for s in self.special):
                cut.append([x for part in self.split.split(text) for x in ([part] if part in self.special else cut_words(part))])
            else:
                cut.append(cut_words(text))
        distinct = set().union(*cut)
        new = distinct - self.known.keys() - self.special.keys()
        if new:
            if len(self.known) + len(new) > _KEPT_WORDS:
                new = distinct - self.special.keys()
            self.learn(new)
        ids = self.known | {s: i.to_bytes(4, "little") for s, i in self.special.items()} if distinct & self.special.keys() else self.known
        return [b"".join(map(ids.__getitem__, words)) for words in cut]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def encode_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text they decode to.

    ``vocabulary`` is the path of a byte-level BPE file of the ``tokenizers`` library
    (default: ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names), read where
    the job starts. Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit
    integers) and decoded. A null or empty text has no tokens; rows without an id or
    repeating one are encoded like any other. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for piece in slices(batches, "text"):
            ids = words.encode([t or "" for t in piece.column("text").to_pylist()])
            yield pa.record_batch(
                [piece.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(map(words.decode, ids), pa.string())],
                names=["doc_id", "n_tokens", "ids", "decoded"],
            )

    rows = text_rows(docs, id_col, text_col)
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded string")
