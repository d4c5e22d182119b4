"""Format conversations for fine-tuning, with a loss mask aligned to tokens.

A conversation is rendered as one string and encoded once. The tokenizer's offsets and
the turns' character spans are both in order, so a binary search finds the tokens of
each assistant turn. Control strings inside a text get a backslash after their first
character, which reading back removes, so any text survives and none can open or close
a turn.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Opening and closing string of each turn; other roles are named in the turn itself.
TURNS = {"user": ("[INST] ", " [/INST]"), "assistant": ("[OUT] ", " </s>")}
OTHER = ("[ROLE] ", " [SAYS] ", " [/ROLE]")
_INNER = r"(?:/?INST\]|OUT\]|/?ROLE\]|SAYS\]|/s>)"
_PLAIN = re.compile(rf"([\[<])(\\*)(?={_INNER})")
_ESCAPED = re.compile(rf"([\[<])\\(\\*)(?={_INNER})")
_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|\[OUT\] (.*?) </s>|\[ROLE\] (.*?) \[SAYS\] (.*?) \[/ROLE\]", re.S)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The whole conversation, and where each turn's text lies in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        opening, closing = TURNS.get(role) or (f"{OTHER[0]}{escape(role)}{OTHER[1]}", OTHER[2])
        body = escape(text)
        spans.append((at + len(opening), at + len(opening) + len(body)))
        parts += [opening, body, closing]
        at += len(opening) + len(body) + len(closing)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation, as they were."""
    found = []
    for m in _TURN.finditer(formatted):
        kind = next(k for k in (1, 2, 4) if m[k] is not None)
        role = {1: "user", 2: "assistant"}.get(kind) or unescape(m[3])
        found.append((role if kind != 4 else unescape(m[3]), unescape(m[kind])))
    return found


def loss_tokens(offsets: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Which tokens touch a span, and the characters they share with it.

    ``offsets`` and ``spans`` (start, end) are in order. A token that begins before its
    turn is masked in; only its characters inside the turn count as loss text.
    """
    mask, shared = np.zeros(len(offsets), bool), []
    first = np.searchsorted(offsets[:, 1], spans[:, 0], side="right")
    last = np.searchsorted(offsets[:, 0], spans[:, 1], side="left")
    for (start, end), a, b in zip(spans, first, last, strict=True):
        if start < end and a < b:
            mask[a:b] = True
            shared.append((max(int(start), int(offsets[a, 0])), min(int(end), int(offsets[b - 1, 1]))))
    return mask, shared


RESULT = "conv_id long, n_turns long, formatted string, ids array<int>, loss_mask array<boolean>, loss_spans array<struct<start:int,end:int>>"
READ = "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long"


def format_conversations(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One training example per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, n_turns, formatted, ids, loss_mask (one flag per token: part of an
    assistant turn) and loss_spans (the same in characters of ``formatted``).
    ``vocabulary`` is a ``tokenizers`` file (default: ``byte_bpe_50k.json`` in the folder
    that TOKENIZER_DIR names). Turns are ordered by turn, then role and text, nulls
    first; repeated rows are all kept. A null text or role is read as empty. Rows without
    a conversation id form one conversation. Other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    shared = turns.sparkSession.sparkContext.broadcast(spec)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.encode_special_tokens = True
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                piece = batch.slice(at, 200)
                talks = [[(t["role"] or "", t["text"] or "") for t in talk] for talk in piece.column("turns").to_pylist()]
                out = []
                for conv_id, talk in zip(piece.column("conv_id").to_pylist(), talks, strict=True):
                    formatted, spans = render(talk)
                    code = tokenizer.encode(formatted, add_special_tokens=False)
                    theirs = np.array([s for s, (role, _) in zip(spans, talk, strict=True) if role == "assistant"], np.int64).reshape(-1, 2)
                    mask, loss = loss_tokens(np.array(code.offsets, np.int64).reshape(-1, 2), theirs)
                    out.append((conv_id, len(talk), formatted, code.ids, mask.tolist(), [{"start": a, "end": b} for a, b in loss]))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_()), span)
                names = ["conv_id", "n_turns", "formatted", "ids", "loss_mask", "loss_spans"]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

    talks = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return talks.mapInArrow(form, RESULT)


def read_back(examples: DataFrame) -> DataFrame:
    """What ``format_conversations`` wrote: conv_id, turns, loss_text, formatted_chars.

    ``loss_text`` joins the unescaped characters under the loss mask.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            talks = [[{"role": r, "text": t} for r, t in read_turns(x)] for x in texts]
            loss = ["".join(unescape(x[s["start"] : s["end"]]) for s in spans) for x, spans in zip(texts, batch.column("loss_spans").to_pylist(), strict=True)]
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.record_batch([batch.column("conv_id"), pa.array(talks, kind), pa.array(loss, pa.string()), pa.array(map(len, texts), pa.int64())], names=["conv_id", "turns", "loss_text", "formatted_chars"])

    return examples.select("conv_id", "formatted", "loss_spans").mapInArrow(read, READ)


def conversation_digests(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Format every conversation, read it back, and digest its turns and loss text."""
    back = read_back(format_conversations(turns, vocabulary))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars",
    )
