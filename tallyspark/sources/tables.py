"""Reading the input tables: the delivery listing, the line feeds and the history.

``tables_dir`` is any folder (local, HDFS, object store) holding one Parquet
dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

INBOX_TABLES = ("inbox_files", "sale_feed", "store_feed")
HISTORY_TABLES = ("store_history", "fact_history", "batch_history")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inbox:
    """The listing of delivered files and their lines, bound to column names.

    ``files``: delivery_id, path, file_name, size_bytes, modified_at, run_id, header.
    ``sale_feed`` / ``store_feed``: delivery_id, line_no and the text cells.
    ``faults``: delivery_id and fault of files that can't be read, if any.
    """

    files: DataFrame
    sale_feed: DataFrame
    store_feed: DataFrame
    faults: DataFrame | None = None


@dataclass(frozen=True)
class History:
    """Warehouse state before the inbox: store dimension, sales fact, batch log."""

    stores: DataFrame
    facts: DataFrame
    log: DataFrame


def read_inbox(spark: SparkSession, tables_dir: str) -> Inbox:
    return Inbox(*(read_table(spark, tables_dir, t) for t in INBOX_TABLES))


def read_history(spark: SparkSession, tables_dir: str) -> History:
    return History(*(read_table(spark, tables_dir, t) for t in HISTORY_TABLES))
