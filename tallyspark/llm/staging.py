"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import new_work_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = 8 << 20


_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch_removed(spark: SparkSession) -> Iterator[list[str]]:
    """Deletes the tables that :func:`staged` writes within this block when the block ends well.

    Take a path out of the list to keep its table.
    """
    made: list[str] = []
    token = _scratch.set(made)
    try:
        yield made
    finally:
        _scratch.reset(token)
    for path in made:
        at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Cuts the lineage, so a lost executor costs no more than the stage that reads
    the table, and frees the shuffle files that led to it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    if (made := _scratch.get()) is not None:
        made.append(path)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's limit on the bytes of an Arrow batch, so that a worker holds a few megabytes of text at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents as (doc_id, text), to be handed to Python in batches of bounded size."""
    bound_batches(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


def with_row_keys(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with a number of each row's own in ``key``, the same in every reading.

    Rows read straight from Parquet are numbered by file and place, so nothing is written;
    others are written once first.
    """
    try:
        placed = docs.withColumn(key, F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return with_row_keys(staged(docs, "rows"), key)
    files = docs.select(F.col("_metadata.file_path").alias("path")).distinct()
    number = F.row_number().over(Window.orderBy("path")).cast("long")  # a row per file
    files = files.select("path", F.shiftleft(number, 36).alias("first")).withColumnsRenamed({"path": f"{key}_path", "first": f"{key}_first"})
    found = placed.join(F.broadcast(files), F.col(f"{key}.file_path") == F.col(f"{key}_path"))
    return found.withColumn(key, F.col(f"{key}_first") + F.col(f"{key}.row_index")).drop(f"{key}_path", f"{key}_first")
