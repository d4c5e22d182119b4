"""The corpus pipeline end to end, on small made-up tables with odd rows and clashing columns."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from tallyspark.session import shared_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row_key string, redacted int"  # the last two clash with inner names


def _write(spark, tables_dir, docs):
    """Made-up ratings and one made-up benchmark item beside ``docs``."""
    benchmark = " ".join(f"item{i}" for i in range(30))
    spark.createDataFrame(docs, DOCS).repartition(3).write.parquet(f"{tables_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tables_dir}/labels.parquet")
    spark.createDataFrame([(1, benchmark), (2, "yes"), (3, None)], "item_id long, text string").write.parquet(f"{tables_dir}/benchmark.parquet")
    return benchmark


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, work):
    pick = random.Random(2)
    text = lambda: " ".join(pick.choice(["yes", "river", "stone", "cloud", "walks", "under"]) + str(pick.randrange(50)) for _ in range(60))
    docs = [(i, text()) for i in range(40)]
    secret = "password = k7Qz9mW2xL4v"  # made up for the test
    docs += [(50, docs[3][1]), (51, docs[3][1]), (None, docs[3][1]), (52, text() + " " + secret), (53, None), (54, "")]
    rows = [(i, t, "en", "s", len(t or ""), "k", 1) for i, t in docs]
    leak = " ".join(f"item{i}" for i in range(5, 25))
    rows.append((60, text() + " " + leak, "en", "s", 1, "k", 1))
    _write(spark, work, rows)

    stages = spark.read.parquet(f"{work}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = f"{work}/{stage.__name__}"
        stage(spark, stages, work).write.parquet(out)
        stages = spark.read.parquet(out)
        assert stages.columns == [c.split()[0] for c in DOCS.split(", ")]
    kept = {r.doc_id: r for r in stages.collect()}
    assert set(kept) == {*range(40), 52, 53, 54}
    assert secret.split()[-1] not in kept[52].text and kept[52].n_chars == len(kept[52].text)
    assert all(kept[i].text == docs[i][1] for i in range(40))

    before = set(os.listdir(shared_dir(spark).removeprefix("file:")))
    tokens = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, work).collect()}
    assert set(tokens) == set(kept) and tokens[53] == tokens[54] == 0
    left = set(os.listdir(shared_dir(spark).removeprefix("file:"))) - before
    assert len(left) == 1  # only the result


def test_pipeline_of_an_empty_table(spark, work):
    _write(spark, work, [])
    assert corpus_pipeline.run(spark, work).count() == 0
