"""Find secrets in texts: known formats, and passwords too costly to guess.

Three patterns catch values whose form or label gives them away. Besides these, any
value in a credential context ("password is ...", "login: ...") is rated by what a
guesser would pay for it: dynamic programming finds the cheapest way to put it together
from common words, dates, repeats, keyboard walks and characters tried one by one.
Common are the words listed here and those that a fixed share of the corpus uses, so that
"the password is required" costs little in any language. Random letters never become
common, but for about one string in ten, however many texts repeat them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.staging import text_rows
from tallyspark.llm.words import slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")
#: A label, an optional verb or sign, and the value up to white space or a quote. The label
#: may be a part of a longer name: AWS_SECRET_ACCESS_KEY, db-password.old, dbPassword.
CONTEXT = re.compile(
    r"""(?:(?<![A-Z0-9])|(?-i:(?<=[a-z0-9])(?=[A-Z])))"""
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|credentials?|login|bearer|(?:api|access|private|secret)[_\x20-]?key)"""
    r"""(?:[_.-][A-Z0-9]{1,20}|(?-i:[A-Z][a-z0-9]{1,20})){0,4}["']?"""
    r"""(?:\x20+(?:is|was)\x20+|\x20*(?::=|=>|[:=])\x20*|\x20+(?=[^\s"']*\d))["']?([^\s"'<>]{6,})""",
    re.I | re.A,
)
#: Every match of the patterns above holds one of these, in either case.
_ASSIGN_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_CONTEXT_HINTS = ("pass", "pwd", "pin", "secret", "token", "credential", "login", "bearer", "key")
KINDS = ("assign", "access", "hex", "guess")

#: Words that guessers try first, then words that often follow a label.
WORDS = (
    "password passwort secret admin login welcome letmein master dragon monkey qwerty sunshine princess football "
    "baseball shadow superman batman trustno hello freedom whatever ninja mustang access flower love summer winter "
    "spring autumn monday friday january july october test user guest root default changeme example sample demo "
    "token key pass word your my the and new old "
    "required invalid incorrect correct wrong missing expired empty optional needed necessary mandatory valid unknown null none true false "
    "string value hidden secure secured protected encrypted hashed stored saved sent shared used using provided given created changed "
    "updated deleted removed reset revoked rejected accepted denied disabled enabled locked unlocked blocked forgotten lost stolen leaked "
    "compromised exposed public private confidential personal temporary permanent unique random strong weak simple short long safe "
    "username account email address administrator manager service server system client customer database application website browser "
    "computer network security authentication authorization session request response message number letter character digits name "
    "always never already still only also just really actually usually probably currently successful successfully failed failure error "
    "possible impossible available unavailable important different another something nothing anything everything someone everyone "
    "because before after during between without within about above below please contact enter click follow following supposed "
    "redacted removed placeholder undefined working simply called located known found written printed"
).split()
LETTERS = re.compile(r"[^\W\d_]+")
COMMON_SHARE = 1e-4  #: part of all texts, two at least, that hold a common word
_LONGEST = 24
_FLUSH = 200_000
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:(?:19|20)\d\d|\d\d)|(?:19|20)\d\d")
_SWAPS = str.maketrans("@430!$57", "aaeoisst")
_STEPS = {a + b for row in ROWS for a, b in zip(row, row[1:], strict=False)} | {b + a for row in ROWS for a, b in zip(row, row[1:], strict=False)}
_RANK = {w: i + 1 for i, w in enumerate(dict.fromkeys(WORDS))}
_PAIRS = Counter(a + b for w in WORDS for a, b in zip(w, w[1:], strict=False))
_FIRSTS = Counter(a for w in WORDS for a in w[:-1])


def _spans(value: str, ranks: Mapping[str, int]) -> Iterator[tuple[int, int, float]]:
    """Parts of a value with a pattern: start, end and the tenfold powers of guesses they cost."""
    low = value.lower()
    plain = low.translate(_SWAPS)
    for i in range(len(value)):
        for j in range(i + 3, min(len(value), i + _LONGEST) + 1):
            rank = ranks.get(low[i:j]) or ranks.get(plain[i:j])
            if rank:
                changed = (value[i:j] != low[i:j]) + (low[i:j] not in ranks)
                yield i, j, math.log10(rank) + 1 + changed
        found = DATE.match(value, i)
        if found:
            yield i, found.end(), 2.0 if found.end() - i == 4 else 4.5
    for kind in (lambda a, b: a == b, lambda a, b: a + b in _STEPS or abs(ord(a) - ord(b)) == 1):
        start = 0
        for i in range(1, len(value) + 1):
            if i == len(value) or not kind(low[i - 1], low[i]):
                if i - start >= 3:
                    yield start, i, 1.5 + math.log10(i - start)
                start = i


def guess_cost(value: str, ranks: Mapping[str, int] = _RANK) -> float:
    """Tenfold powers of guesses that the cheapest segmentation of ``value`` takes.

    ``ranks``: common words in lower case and their places in a guesser's list.
    """
    sets = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26))
    alphabet = sum(n for test, n in sets if any(map(test, value))) + 33 * any(not c.isalnum() for c in value)
    one = math.log10(max(10, alphabet))
    ends: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in _spans(value, ranks):
        ends.setdefault(end, []).append((start, cost))
    best = [0.0]
    for end in range(1, len(value) + 1):
        best.append(min([best[-1] + one, *(best[start] + cost for start, cost in ends.get(end, ()))]))
    return best[-1]


def is_wordlike(word: str) -> bool:
    """Whether the letters a-z of a lower-case word follow each other as in words rather than by chance.

    Other letters are not judged. The limit lets through German, Spanish or Finnish words,
    whose letters follow each other otherwise than in the listed ones, and about a tenth of random strings.
    """
    pairs = [a + b for a, b in zip(word, word[1:], strict=False) if "a" <= a <= "z" and "a" <= b <= "z"]
    return sum(math.log(26 * (_PAIRS[p] + 0.5) / (_FIRSTS[p[0]] + 13)) for p in pairs) >= -0.15 * len(pairs)


def common_words(rows: DataFrame, share: float = COMMON_SHARE) -> dict[str, int]:
    """Ranks of the listed words and, after them, of the word-like ones that ``share`` of all texts hold.

    A word counts once a text, and not in a text that has it as a labelled value: a
    password does not become common by the copies of its text. The number of words is
    at most that of different words in a mean text, divided by ``share``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            words = [w for w in seen if 3 <= len(w) <= _LONGEST]
            out = pa.record_batch([pa.array(words, pa.string()), pa.array([seen[w] for w in words], pa.int64())], names=["word", "n"])
            seen.clear()
            return out

        for piece in slices(batches, "text"):
            for text in piece.column("text").to_pylist():
                low = (text or "").lower()
                words = set(LETTERS.findall(low))
                if any(h in low for h in _CONTEXT_HINTS):
                    words.difference_update(*(LETTERS.findall(m[1].lower()) for m in CONTEXT.finditer(text)))
                seen.update(words)
                if len(seen) > _FLUSH:
                    yield flush()
        yield flush()

    counted = rows.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    least = max(2, math.ceil(rows.count() * share))
    ranks = dict(_RANK)
    for word, _ in sorted(counted.where(F.col("n") >= least).collect(), key=lambda r: (-r.n, r.word)):
        if is_wordlike(word):
            ranks.setdefault(word, len(ranks) + 1)
    return ranks


def find_secrets(text: str, least_cost: float, ranks: Mapping[str, int] = _RANK) -> list[tuple[int, int, int]]:
    """Spans of one text as (start, kind number, end), in order."""
    low = text.lower()
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if any(h in low for h in _ASSIGN_HINTS) else []
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if any(h in low for h in _CONTEXT_HINTS):
        known = list(found)
        for m in CONTEXT.finditer(text):
            value = m[1].rstrip(".,;:!?)")
            start, end = m.start(1), m.start(1) + len(value)
            if len(value) < 6 or any(a <= start and end <= b for a, _, b in known):
                continue
            if guess_cost(value, ranks) >= least_cost:
                found.append((start, 3, end))
    return sorted(found)


def scan_secrets(docs: DataFrame, least_cost: float = 8.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every text: doc_id, secrets (kind, start, end) and redacted.

    ``secrets`` come in order of start, then kind: ``assign`` (a labelled value of 8
    characters or more, label included), ``access`` (cloud access key ids), ``hex`` (32
    digits or more) and ``guess`` (a value in a credential context that takes
    10**``least_cost`` guesses or more, words common in ``docs`` being cheap, and that none of the others covers whole). Positions count characters, end exclusive.
    ``redacted`` is the text with every secret replaced by its kind in brackets. A null
    text has no secrets and stays null; rows without an id or repeating one are scanned
    like any other. Other columns are ignored.
    """
    form = "doc_id long, secrets array<struct<kind:string,start:int,end:int>>, redacted string"
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def redact(text: str, found: list[tuple[int, int, int]]) -> str:
        parts, at = [], 0
        for start, kind, end in found:
            if start >= at:
                parts += [text[at:start], f"[{KINDS[kind]}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    rows = text_rows(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(common_words(rows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        for piece in slices(batches, "text"):
            texts = piece.column("text").to_pylist()
            found = [find_secrets(t, least_cost, ranks) if t else [] for t in texts]
            secrets = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in f] for f in found]
            clean = [redact(t, f) if f else t for t, f in zip(texts, found, strict=True)]
            yield pa.record_batch([piece.column("doc_id"), pa.array(secrets, pa.list_(item)), pa.array(clean, pa.string())], names=["doc_id", "secrets", "redacted"])

    return rows.mapInArrow(scan, form)
