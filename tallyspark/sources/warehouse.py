"""The warehouse: Parquet change logs, table snapshots and commit markers.

Layout under ``root``:

* ``dim_stores/commit=C/bucket=B``, ``fact_sales/...``, ``sys_batch_log/...``: the
  key buckets of the three tables that commit C changed, written whole (with
  ``first_seq`` and ``last_seq`` so later merges stay order-independent);
* ``versions/commit=C``: for each bucket of each table after commit C, the commit
  that wrote it, so buckets a commit didn't touch are shared, not copied;
* ``sale_lines/commit=C``, ``store_lines/commit=C``: every line that commit C validated,
  with its ``outcome`` (accepted or rejected);
* ``deliveries/commit=C``: one status row per delivery handled by commit C;
* ``commits``: one marker row per commit, written last.

A commit counts only once its marker exists. Every attempt writes under a fresh
commit id, so a stopped attempt leaves folders that no marker names and readers
never see; nothing is overwritten or deleted. Commit ids sort in commit order.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Collection, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.cleaning import pack_keys, unpack_keys
from tallyspark.schemas import DIM_COLUMNS, FACT_COLUMNS, LOG_COLUMNS, TABLE_KEYS, TABLE_SCHEMAS

TABLES = ("fact_sales", "dim_stores", "sys_batch_log")
FACT_BUCKETS = 32
CODEC = "zstd"  #: tokens are hexadecimal text, which only a codec with entropy coding makes smaller
TASK_ROWS = 1 << 19  #: table rows that one task merges, about 300 MB of memory

MARKER_SCHEMA = T.StructType(
    [
        T.StructField("commit", T.StringType(), False),
        T.StructField("number", T.LongType(), False),
        T.StructField("run_id", T.LongType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("mode", T.StringType()),
        T.StructField("snapshot", T.BooleanType()),
        T.StructField("stream_batch", T.LongType()),
        T.StructField("changes", T.LongType()),
        T.StructField("stream", T.StringType()),
    ]
)


def new_commit_id(number: int) -> str:
    return f"c{number:012d}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Versioned warehouse tables in a folder; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, fact_buckets: int = FACT_BUCKETS):
        """``fact_buckets`` counts for a new warehouse only."""
        self.spark = spark
        self._new_buckets = {"fact_sales": fact_buckets}
        self._versions: dict[str, dict[str, dict[int, str]]] = {}
        self.root = root.rstrip("/")
        self._rows: list | None = None

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return None
            raise

    # ---- commits -----------------------------------------------------------------
    def markers(self) -> DataFrame:
        df = self._read("commits")
        if df is None:
            return self.spark.createDataFrame([], MARKER_SCHEMA)
        return df

    def commit_rows(self) -> list:
        """Committed markers in commit order. One small row per commit.

        Read once per object and refreshed after this object writes markers;
        one writer at a time is assumed.
        """
        if self._rows is None:
            self._rows = self.markers().orderBy("number").collect()
        return self._rows

    def is_empty(self) -> bool:
        return len(self.commit_rows()) == 0

    def write_markers(self, rows: Sequence[tuple]) -> None:
        """Marks commits as done. Must be the last write of a commit."""
        df = self.spark.createDataFrame(list(rows), MARKER_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self.path("commits"))
        self._rows = None

    def latest_snapshot_commit(self) -> str | None:
        rows = [r for r in self.commit_rows() if r["snapshot"]]
        return rows[-1]["commit"] if rows else None

    def committed_ids(self) -> list[str]:
        return [r["commit"] for r in self.commit_rows()]

    # ---- logs --------------------------------------------------------------------
    def write_log(self, df: DataFrame, name: str, commit: str) -> None:
        """Adds the rows of ``commit``. They are written as they come: a partition by value would sort them first."""
        df.drop("commit").write.mode("errorifexists").option("compression", CODEC).parquet(self.path(name, f"commit={commit}"))

    def read_log(self, name: str, schema: T.StructType, commits: Sequence[str] | None = None) -> DataFrame:
        """Rows of committed commits only (or of ``commits`` when given)."""
        ids = list(commits) if commits is not None else self.committed_ids()
        df = self._read(name)
        if df is None or not ids:
            return self.spark.createDataFrame([], schema)
        return df.where(F.col("commit").isin(ids))

    # ---- table versions ------------------------------------------------------------
    def version(self, commit: str | None) -> dict[str, dict[int, str]]:
        """For each table after ``commit``, the commit that wrote each of its buckets; null where a bucket has no rows."""
        if commit is None:
            return {t: dict.fromkeys(range(self._new_buckets.get(t, 1))) for t in TABLES}
        if commit not in self._versions:
            found: dict[str, dict[int, str]] = {t: {} for t in TABLES}
            for r in self.spark.read.parquet(self.path("versions", f"commit={commit}")).collect():  # a row per bucket
                found[r["table"]][r["bucket"]] = r["written_by"]
            self._versions[commit] = found
        return self._versions[commit]

    def write_version(self, commit: str, tables: dict[str, dict[int, str]]) -> None:
        rows = [(t, b, c) for t, buckets in tables.items() for b, c in buckets.items()]
        df = self.spark.createDataFrame(rows, "table string, bucket int, written_by string")
        df.coalesce(1).write.mode("errorifexists").parquet(self.path("versions", f"commit={commit}"))

    def part_of(self, table: str, base: str | None, parts: int) -> Column:
        """The part of a row by its key, each bucket being cut into ``parts``. Part p lies in bucket p modulo their number."""
        return F.pmod(F.xxhash64(*TABLE_KEYS[table]), F.lit(len(self.version(base)[table]) * parts)).cast("int")

    def dealt(self, rows: DataFrame, table: str, base: str | None, count: int) -> DataFrame:
        """``rows``, about ``count``, with their ``bucket`` and ``part``; each part is one task's, however large the buckets are."""
        buckets = len(self.version(base)[table])
        parts = max(1, -(-count // (buckets * TASK_ROWS)))
        keyed = rows.withColumn("part", self.part_of(table, base, parts)).withColumn("bucket", F.col("part") % buckets)
        tokens = [key for key in TABLE_KEYS[table] if key != "file_name"]
        # most rows arrived once, so their last position is the first and need not be shuffled
        once = keyed.withColumn("last_seq", F.when(F.col("last_seq") != F.col("first_seq"), F.col("last_seq")))
        dealt = unpack_keys(pack_keys(once, tokens).repartitionById(buckets * parts, F.col("part")), tokens)
        return dealt.withColumn("last_seq", F.coalesce("last_seq", "first_seq"))

    def write_buckets(self, rows: DataFrame, table: str, commit: str, base: str | None, touched: Collection[int]) -> dict[int, str]:
        """Writes the ``touched`` buckets of ``table`` anew from ``rows`` (with their ``bucket``).

        Returns who wrote each bucket after this commit: the others stay as they were after ``base``.
        """
        path = self.path(table, f"commit={commit}")
        rows.write.mode("errorifexists").option("compression", CODEC).partitionBy("bucket").parquet(path)
        kept = {b: None if b in touched else c for b, c in self.version(base)[table].items()}
        try:
            files = self.spark.read.parquet(path).inputFiles()
        except AnalysisException:  # no rows at all
            files = []
        return kept | {int(re.search(r"/bucket=(\d+)/", f)[1]): commit for f in files}

    def snapshot(self, table: str, commit: str | None = None, buckets: Collection[int] | None = None) -> DataFrame:
        """``table`` after ``commit`` (the last one when None), or only some ``buckets`` of it."""
        commit = commit or self.latest_snapshot_commit()
        if commit is None:
            raise ValueError(f"warehouse {self.root} has no committed {table}")
        written = self.version(commit)[table].items()
        paths = [self.path(table, f"commit={c}", f"bucket={b}") for b, c in written if c and (buckets is None or b in buckets)]
        if not paths:
            return self.spark.createDataFrame([], TABLE_SCHEMAS[table])
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(*paths)

    def table(self, table: str, upto: int | None = None) -> DataFrame:
        """The table after the latest commit (or commit number ``upto``),
        declared columns only; see ``tallyspark.plans.ingest.current_table``."""
        from tallyspark.plans.ingest import current_table

        cols = {"dim_stores": DIM_COLUMNS, "fact_sales": FACT_COLUMNS, "sys_batch_log": LOG_COLUMNS}[table]
        return current_table(self, table, upto).select(cols)


def marker_row(
    commit: str,
    number: int,
    run_id: int | None,
    as_of: dt.date | None,
    run_ts: dt.datetime | None,
    mode: str,
    snapshot: bool,
    stream_batch: int | None = None,
    changes: int | None = None,
    stream: str | None = None,
) -> tuple:
    return (commit, number, run_id, as_of, run_ts, mode, snapshot, stream_batch, changes, stream)
