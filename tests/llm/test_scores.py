"""Scores and fitted models against plain calculations."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyspark.llm import language_id, secret_scan
from tallyspark.llm.quality_classifier import train_grade_model
from tallyspark.llm.quality_rules import js_distance, quality_rules
from tallyspark.llm.secret_scan import scan_secrets
from tallyspark.llm.words import slices


def test_grade_model_recovers_known_thresholds():
    draw = np.random.default_rng(1)
    n, weights = 20_000, draw.normal(0, 0.8, 40)
    weights -= weights.mean()
    rows = [draw.choice(40, 6, replace=False).astype(np.int32) for _ in range(n)]
    score = np.array([weights[r].sum() for r in rows])
    grades = (score[:, None] + draw.logistic(size=(n, 1)) > np.array([-1, 1])).sum(axis=1)
    model = train_grade_model([(r, np.empty(0, np.float16)) for r in rows], grades)
    assert np.allclose(model.thresholds, [-1, 1], atol=0.15)
    tails = model.tails(np.repeat(np.arange(n), 6), np.concatenate(rows), np.float32(1), n)
    assert np.abs(tails - 1 / (1 + np.exp(np.array([-1, 1]) - score[:, None]))).mean() < 0.03


def test_guess_cost_is_the_cheapest_of_all_segmentations():
    # Made-up values.
    for value in ("password1", "aaa2019qwe", "Summer!x7", "k7$Gz!q9", "p@ssw0rd", "x"):
        parts = {}
        for a, b, cost in secret_scan._spans(value, secret_scan._RANK):
            parts[a, b] = min(cost, parts.get((a, b), math.inf))
        sets = 10 * any(map(str.isdigit, value)) + 26 * any(map(str.islower, value)) + 26 * any(map(str.isupper, value)) + 33 * (not value.isalnum())
        one = math.log10(max(10, sets))
        costs = []
        for k in range(len(value)):
            for cuts in combinations(range(1, len(value)), k):
                ends = [0, *cuts, len(value)]
                costs.append(sum(min(parts.get((a, b), math.inf), one * (b - a)) for a, b in zip(ends, ends[1:], strict=False)))
        assert math.isclose(secret_scan.guess_cost(value), min(costs))


def test_a_secret_that_other_texts_repeat_is_still_found(spark):
    # Made-up credentials.
    texts = ["the password is qzxkvjwpmtrh", "so type qzxkvjwpmtrh", "qzxkvjwpmtrh works", "the password is required"]
    got = {r.doc_id: r.redacted for r in scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0] == "the password is [guess]" and got[3] == texts[3]


def test_many_short_texts_are_counted_in_small_pieces():
    batch = pa.record_batch([pa.array(["ab"] * 10_000)], names=["text"])
    pieces = [p.num_rows for p in slices([batch], "text", most=language_id.MOST_ROWS)]
    assert sum(pieces) == 10_000 and max(pieces) == language_id.MOST_ROWS


def _distance(p, q):
    p, q = ([*x, max(0.0, 1 - sum(x))] for x in (p, q))
    part = lambda a, b: a * math.log2(2 * a / (a + b)) if a else 0.0
    return math.sqrt(max(0.0, sum(part(a, b) + part(b, a) for a, b in zip(p, q, strict=True)) / 2))


def test_distance_of_histograms(spark):
    pick = random.Random(1)
    rows = [([1.0, 0.0], [0.0, 1.0]), ([0.5, 0.5], [0.5, 0.5]), ([0.0, 0.0], [0.2, 0.1])]
    rows += [tuple([pick.random() / 4 for _ in range(4)] for _ in "pq") for _ in range(20)]
    got = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, p array<double>, q array<double>").select("i", js_distance(F.col("p"), F.col("q")).alias("d"))
    assert all(math.isclose(r.d, _distance(*rows[r.i]), abs_tol=1e-7) for r in got.collect())


def test_texts_unlike_their_language_are_rejected(spark):
    # Made-up texts: prose, and tables of signs and digits.
    pick = random.Random(2)
    common, rare = "the of and to in a is that it for".split(), "river stone cloud walks under bridge evening letter garden".split()
    prose = [" ".join(pick.choice(common if i % 2 else rare) + str(pick.randrange(10)) * (i % 7 == 0) for i in range(80)) for _ in range(60)]
    noise = [" ".join("".join(pick.choice("#$%&|<>0123456789") for _ in range(6)) for _ in range(80)) for _ in range(5)]
    odd = ["a line\nb\na line\n\nb #", "", None]
    texts = prose + noise + odd
    got = {r.doc_id: r for r in quality_rules(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")).collect()}
    assert all(got[i].kept for i in range(60)) and not any(got[i].kept for i in range(60, len(texts)))
    assert all(not got[i].base_failed and got[i].class_distance > 0.19 for i in range(60, 65))
    for i, text in enumerate(texts):
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (got[i].n_symbols, got[i].n_dup_lines) == (sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)))
