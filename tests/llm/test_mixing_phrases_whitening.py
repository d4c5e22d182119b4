"""Phrase mining, embedding whitening and source mixing against brute force, odd rows among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyspark.llm import mixing, phrases
from tallyspark.llm.mixing import mix_sources
from tallyspark.llm.phrases import mine_phrases, phrases_of
from tallyspark.llm.whitening import above, leading_components, whiten

TEXTS = "doc_id long, text string, lang string, source string, n long, words int, x string"  # the last three clash with inner names


def _documents() -> list[tuple]:
    """Made-up texts of few words, so that phrases recur; some null, empty, repeated or very long."""
    pick = random.Random(5)
    words = ["The", "red", "fox", "ran", "Überall", "to", "x\x00y", "a", "b", "c", "d"]
    text = lambda n: "".join(pick.choice(words) + pick.choice(["", " ", " ", " ", "\t", ", ", ".", "\n"]) for _ in range(n))
    rows = [(i, text(pick.randrange(60)), pick.choice(["en", "en", "de", None]), pick.choice(["a", "a", "B", "ü", "", None])) for i in range(150)]
    rows += [(200, text(5000), "en", "a"), (201, None, "en", "a"), (202, "", None, "B"), (None, "the fox", "en", None), (203, " ,. \n", "fr", "only blanks")]
    return [(*row, 1, 2, "x") for row in rows + rows[:5]]


@pytest.fixture(scope="module")
def rows():
    return _documents()


def _phrases(rows, longest, least, covered, top):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        common = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        held = Counter()
        for p, a in common.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        held[p[i:j]] = max(held[p[i:j]], a)
        for p, a in common.items():
            score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if not 100 * held[p] >= covered * a:
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_shards_are_written_in_small_rows(spark, rows, monkeypatch):
    written = {}
    staged = phrases.staged
    monkeypatch.setattr(phrases, "staged", lambda df, name: written.setdefault(name, staged(df, name)))
    mine_phrases(spark.createDataFrame(rows, TEXTS).coalesce(1)).count()
    texts = written["phrase-shards"].where("text is not null").selectExpr("octet_length(text) as size").collect()
    assert len(texts) > 4 and max(r.size for r in texts) == 4 * phrases.PIECE_WORDS


@pytest.mark.parametrize(("longest", "least", "top", "shard"), [(3, 10, 2000, 1 << 21), (3, 2, 20, 700), (5, 3, 2000, 1 << 21)])
def test_phrases_equal_a_full_count(spark, rows, monkeypatch, longest, least, top, shard):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    docs = spark.createDataFrame(rows, TEXTS).repartition(3)
    got = mine_phrases(docs, longest=longest, least=least, top=top)
    assert sorted(map(tuple, got.collect())) == _phrases(rows, longest, least, 50, top)


def test_phrase_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_001, 3_000_000_019, 9_000_000_001
    counts = spark.createDataFrame([([1, 2], a), ([1], left), ([2], right)], "words array<long>, n long")
    assert phrases._scored(counts).first().score == 1_000_000 * a * a // (left * right)


def test_an_index_counts_every_phrase():
    text = np.random.default_rng(1).integers(0, 4, 500)
    text[0] = 0
    got = Counter()
    for words, counts in (phrases_of(text, length) for length in range(2, 6)):
        got.update(dict(zip(zip(*(w.tolist() for w in words), strict=True), counts.tolist(), strict=True)))
    runs = (tuple(text[i : i + n].tolist()) for n in range(2, 6) for i in range(len(text) - n + 1))
    assert got == Counter(r for r in runs if 0 not in r)


def test_slicing_the_spectrum_finds_every_eigenvalue():
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((12, 12)))[0]
    for values in ([9, 5, 5, 5, 1, 1e-3, 1e-7, 0, 0, 0, 0, 0], range(12, 0, -1), [1] * 12, [1 + 1e-9, 1, *[0.5] * 10]):
        values = np.array([*values], float)
        matrix = (turn * values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        assert [above(matrix, s) for s in (-1, 2.5, 6, 20)] == [(values > s).sum() for s in (-1, 2.5, 6, 20)]
        found, vectors = leading_components(matrix, 5)
        assert np.allclose(found, values[:5], atol=1e-13 * 12)
        assert np.allclose(vectors @ vectors.T, np.eye(5), atol=1e-12)
        assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12)
    assert above(np.array([[0.0, 1], [1, 0]]), 0) == 1
    assert len(leading_components(np.zeros((3, 3)), 4)[0]) == 0


def test_whitening_equals_a_plain_eigensolver(spark):
    data = np.random.default_rng(3).standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.1] + [100, 0, 0, 0, 0, -3]
    vectors = [[float(v) for v in row] for row in data.astype(np.float32)]
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf, *[0.0] * 5]]
    table = [(i, v, "x") for i, v in enumerate([*vectors, *[vectors[0]] * 200, *odd])] + [(None, vectors[1], "x")]
    got = whiten(spark.createDataFrame(table, "vec_id long, embedding array<float>, x string").repartition(4)).collect()

    x = np.floor(np.array(vectors) * 256).astype(int)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * 501
    by_key = {(r.vec_id, r.component): r for r in got}
    for k in range(1, 5):
        expected = (x - fit.mean(axis=0)) @ axes[:, -k] / values[-k] ** 0.5
        mine = np.array([by_key[i, k].whitened for i in range(300)])
        assert min(np.abs(mine - expected).max(), np.abs(mine + expected).max()) < 1e-10
        assert by_key[7, k].explained == pytest.approx(values[-k] / values.sum(), rel=1e-10)
    assert by_key[9, 1].deviation == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[9], fit.sum(axis=0), strict=True))
    assert {r.n for r in got} == {len(fit)} and {r.identity_error for r in got}.pop() < 1e-10
    assert by_key[None, 2].whitened == by_key[1, 2].whitened


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3, [[3e38, 1.0], [-3e38, 2.0], [0.0, 0.0]]])
def test_whitening_of_tables_without_variance_or_with_huge_entries(spark, vectors):
    got = whiten(spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()
    assert all(math.isfinite(r.whitened) for r in got)
    assert len(got) % 3 == 0 and bool(got) == (len({str(v) for v in vectors}) > 1)


def _targets(sizes):
    """Targets by sharing the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / open_weight for s in order}
        over = {s for s in order if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("block", [1000, 3])
def test_mixed_sources_reach_their_targets(spark, rows, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK", block)
    docs = spark.createDataFrame(rows, TEXTS)
    got = mix_sources(docs.repartition(5)).collect()
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.taken)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(docs.repartition(2)).collect()), key=str)
    assert sorted((str(r.doc_id), r.size) for r in got) == sorted((str(r[0]), len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))) for r in rows)
    sizes, taken, cut = Counter(), Counter(), Counter()
    for r in sorted(got, key=key):
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        cut[r.source] += r.cut > 0
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size + r.cut
    target = _targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes) and max(cut.values()) <= 1


def test_documents_keep_their_expected_share(spark):
    """Over many made-up sources alike in all but ids, each place of the source is taken as often as the others."""
    rows = [(s * 10 + i, "w " * 20 * (i + 1), f"s{s:04}") for s in range(900) for i in range(5)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 1, 4)).collect()
    first = [r for r in got if int(r.source[1:]) % 3 == 0]
    for i in range(5):
        share = np.mean([r.taken / r.size for r in first if r.size == 20 * (i + 1)])
        assert share == pytest.approx(0.5, abs=0.09)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], TEXTS)
    assert mine_phrases(empty).count() == 0
    assert mix_sources(empty).count() == 0
