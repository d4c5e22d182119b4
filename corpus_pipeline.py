"""The corpus pipeline: from raw documents to tokens, stage by stage.

Each stage is ``(name, function)``; the function takes the session, the documents that
the stage before it kept, and the folder of input tables. Every stage but the last
returns documents with their columns unchanged. Stages judge rows, not ids: an id may be
null or occur twice, with the same text or another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.bpe import encode_documents
from tallyspark.llm.decontaminate import find_leaks
from tallyspark.llm.jaccard_join import near_duplicates
from tallyspark.llm.jobs import rated_labels
from tallyspark.llm.quality_classifier import grade_documents
from tallyspark.llm.secret_scan import scan_secrets
from tallyspark.llm.staging import scratch_removed, staged, with_row_keys
from tallyspark.sources.tables import read_table


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    while any(c.lower().startswith(name) for c in docs.columns):
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str, DataFrame]:
    """The documents with a number of each row's own, the name of that column, and (doc_id, text) with it as id."""
    key = _free_name(docs, "row_key")
    docs = with_row_keys(docs, key)
    return docs, key, docs.select(F.col(key).alias("doc_id"), "text")


def _without(docs: DataFrame, key: str, dropped: DataFrame, name: str) -> DataFrame:
    """The numbered documents but those whose number is a doc_id of ``dropped``."""
    gone = staged(dropped.select(F.col("doc_id").alias(key)), name)
    return docs.join(gone, key, "left_anti").drop(key)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model finds more likely toxic or poor than good."""
    numbered, key, texts = _numbered(docs)
    graded = grade_documents(texts, rated_labels(spark, tables_dir), least_grade=2, examples=docs)
    return _without(numbered, key, graded.where("not selected"), "rejected")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, one without an id only if none has one.

    Texts without words are in no group and stay.
    """
    numbered, key, texts = _numbered(docs)
    groups = staged(near_duplicates(texts, shingle_words=5, percent=80).select("doc_id", "component_id"), "groups")
    order = F.struct(F.col("id").isNull(), "id", "hash", "doc_id")  # the hash decides between texts of one id
    ids = numbered.select(F.col(key).alias("doc_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    first = groups.join(ids, "doc_id").groupBy("component_id").agg(F.min_by("doc_id", order).alias("doc_id"))
    return _without(numbered, key, groups.join(first.select("doc_id"), "doc_id", "left_anti"), "copies")


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item.

    Items of fewer words, such as "yes", drop nothing: clean documents hold them too.
    """
    numbered, key, texts = _numbered(docs)
    leaks = find_leaks(texts, read_table(spark, tables_dir, "benchmark"), short_items=False).where("n_hit > 0")
    return _without(numbered, key, leaks, "leaks")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts by its kind; a character count in ``n_chars`` follows."""
    numbered, key, texts = _numbered(docs)
    new = _free_name(docs, "redacted")
    found = staged(scan_secrets(texts).where(F.size("secrets") > 0).select(F.col("doc_id").alias(key), F.col("redacted").alias(new)), "redacted")
    changed = {"text": F.coalesce(new, "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col(new).isNull(), F.col("n_chars")).otherwise(F.char_length(new))
    return numbered.join(found, key, "left").withColumns(changed).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return encode_documents(docs).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", redact_secrets),
    ("BPE encoding", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the document table, each written to the shared folder and read again.

    What a stage wrote on its way is deleted once its output is there.
    """
    docs, output = read_table(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        with scratch_removed(spark) as made:
            docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
            done, output = output, made.pop()  # this output stays; the one before has been read
            made += [done] if done else []
    return docs
