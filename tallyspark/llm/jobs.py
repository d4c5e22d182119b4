"""Named corpus jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, runs one operator over a whole table and
returns one row per document or conversation, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.bpe import encode_documents
from tallyspark.llm.decontaminate import find_leaks
from tallyspark.llm.jaccard_join import near_duplicates
from tallyspark.llm.language_id import identify_languages
from tallyspark.llm.mixing import mix_sources
from tallyspark.llm.phrases import mine_phrases
from tallyspark.llm.quality_classifier import grade_documents
from tallyspark.llm.quality_rules import quality_rules
from tallyspark.llm.secret_scan import scan_secrets
from tallyspark.llm.sharding import shard_documents
from tallyspark.llm.substring_dedup import remove_repeats
from tallyspark.llm.whitening import whiten
from tallyspark.sources.tables import read_table


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every 20-word passage that occurs earlier in the corpus; digest what is left."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "spans")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words it shares with benchmark items in runs of ten, and which items."""
    found = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its near-duplicate group: sets of three-word runs at 90 per cent Jaccard."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=90)


def encode_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary, decode it again, digest both."""
    done = encode_documents(read_table(spark, tables_dir, "documents"))
    return done.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its plain text counts and whether the quality rules keep it."""
    return quality_rules(read_table(spark, tables_dir, "documents"))


def shard_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents in 16 shards of equal count, equal texts together."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def scan_corpus_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, where its secrets lie, with counts and a digest of those in known formats."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    names = lambda items: F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(names(base), 256).alias("base_sha256"), names(F.col("secrets")).alias("spans"))


def identify_corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its predicted language; a quarter of all documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable")


def rated_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades from the label table: 0 toxic, 1 poor, 2 good; labels with a null are left out."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, 1 + F.col("quality"))
    return read_table(spark, tables_dir, "labels").select("doc_id", grade.alias("grade"))


def grade_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its expected quality grade and whether it is more likely good than not."""
    return grade_documents(read_table(spark, tables_dir, "documents"), rated_labels(spark, tables_dir), least_grade=2)


def mine_corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading components of all different ones, scaled to unit variance."""
    return whiten(read_table(spark, tables_dir, "embeddings"))


def mix_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words to take of each document so that sources reach shares of 1, 2 and 3 parts in turn."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")
