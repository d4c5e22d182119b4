"""Ingestion: load delivered files into the warehouse tables.

One call of :func:`ingest_inbox` is one daily run. It picks the deliveries
that are still pending, routes them by file name, validates every line, writes
the accepted lines, the rejected lines and one status row per delivery, folds
the accepted lines into new snapshots of the store dimension, the sales fact
and the batch log, and finally writes the commit marker. A run stopped at any
point leaves no marker, so a restart redoes exactly the uncommitted work.

:func:`replay_runs` loads a whole inbox as the sequence of daily runs it
arrived in, in one pass: every line carries its run's date and stamp, and the
tables after any run are the fold of the history and the lines up to that run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions import cleaning as C
from tallyspark.operators import merge as M
from tallyspark.operators.validate import (
    check_sale_lines,
    check_store_lines,
    delivery_line_stats,
    line_seq,
    sale_raw_cells,
    store_raw_cells,
)
from tallyspark.schemas import AMOUNT_TYPE, SEQ_TYPE, TABLE_SCHEMAS
from tallyspark.sources.tables import History, Inbox
from tallyspark.sources.warehouse import TABLES, TASK_ROWS, Warehouse, marker_row, new_commit_id

SKIP_ROW = "skip_row"
REJECT_FILE = "reject_file"
WITHDRAWN = "withdrawn"
ROLLED_BACK = "rolled_back"

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("processed_at", T.TimestampNTZType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("valid_rows", T.LongType()),
        T.StructField("invalid_rows", T.LongType()),
        T.StructField("fatal_lines", T.LongType()),
        T.StructField("first_fault", T.StringType()),
        T.StructField("commit", T.StringType()),
    ]
)


def _line_schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(
        [T.StructField(n, t) for n, t in fields]
        + [
            T.StructField("first_seq", SEQ_TYPE),
            T.StructField("last_seq", SEQ_TYPE),
            T.StructField("delivery_id", T.LongType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("fault", T.StringType()),
            T.StructField("fault_class", T.StringType()),
            T.StructField("raw", T.ArrayType(T.StringType())),
            T.StructField("commit", T.StringType()),
            T.StructField("outcome", T.StringType()),
        ]
    )


SALE_LINE_SCHEMA = _line_schema(
    ("store_token", T.StringType()),
    ("transaction_id", T.StringType()),
    ("receipt_token", T.StringType()),
    ("user_role", T.StringType()),
    ("batch_date", T.DateType()),
    ("loaded_at", T.TimestampNTZType()),
    ("transaction_time", T.TimestampNTZType()),
    ("amount", AMOUNT_TYPE),
)
STORE_LINE_SCHEMA = _line_schema(
    ("store_token", T.StringType()),
    ("store_group", T.StringType()),
    ("store_name", T.StringType()),
    ("updated_at", T.TimestampNTZType()),
)


def _ts(value: dt.datetime) -> Column:
    return C.ntz_literal(value)


def bootstrap(wh: Warehouse, history: History) -> None:
    """Commit 0: the warehouse tables as they stood before the inbox."""
    commit = new_commit_id(0)
    rows = {
        "dim_stores": M.dim_rows_from_history(history.stores),
        "fact_sales": M.fact_rows_from_history(history.facts),
        "sys_batch_log": M.log_rows_from_history(history.log),
    }
    version = {}
    for table in TABLES:
        dealt = wh.dealt(rows[table], table, None, rows[table].count()).drop("part")
        version[table] = wh.write_buckets(dealt, table, commit, None, wh.version(None)[table])
    wh.write_version(commit, version)
    wh.write_markers([marker_row(commit, 0, None, None, None, "history", True)])


def latest_statuses(wh: Warehouse) -> DataFrame:
    """Each handled delivery's last status row. A delivery loads again only after it was taken back."""
    statuses = wh.read_log("deliveries", STATUS_SCHEMA)
    last = F.max_by(F.struct(*statuses.columns), "commit").alias("s")
    return statuses.groupBy("delivery_id").agg(last).select("s.*")


def consumed_deliveries(wh: Warehouse) -> DataFrame:
    """Deliveries that no run needs to load: loaded, ignored or withdrawn.

    Rejected and failed ones stay pending, and so do those whose runs were rolled back.
    """
    return latest_statuses(wh).where(F.col("status").isin("loaded", "ignored", WITHDRAWN)).select("delivery_id")


def pending_deliveries(wh: Warehouse, files: DataFrame, run_id: int | None = None) -> DataFrame:
    """Picked deliveries seen by ``run_id`` (all when None) and not yet consumed."""
    picked = files.where(C.is_picked("file_name"))
    if run_id is not None:
        picked = picked.where(F.col("run_id") <= run_id)
    picked = picked.select("delivery_id", "file_name", "run_id", C.file_kind("file_name").alias("kind"))
    return picked.join(consumed_deliveries(wh), "delivery_id", "left_anti")


def delivery_status(wh: Warehouse, files: DataFrame) -> DataFrame:
    """One row per listed file with its latest committed outcome.

    Unpicked files are 'not_picked'; picked files not yet handled by any commit
    have a null status.
    """
    latest = latest_statuses(wh).select(
        "delivery_id", F.struct("status", "batch_date", "total_rows", "valid_rows", "invalid_rows").alias("s")
    )
    kind = C.file_kind("file_name")
    return files.select("delivery_id", "file_name", kind.alias("kind")).join(
        latest, "delivery_id", "left"
    ).select(
        "delivery_id",
        "file_name",
        "kind",
        F.when(F.col("kind").isNull(), F.lit("not_picked")).otherwise(F.col("s.status")).alias("status"),
        F.col("s.batch_date").alias("batch_date"),
        F.col("s.total_rows").alias("total_rows"),
        F.col("s.valid_rows").alias("valid_rows"),
        F.col("s.invalid_rows").alias("invalid_rows"),
    )


def _status_rows(batch: DataFrame, stats: DataFrame, on_error: str) -> DataFrame:
    counted = F.col("kind").isin("stores", "sales") & F.col("unreadable").isNull()
    total = F.when(counted, F.coalesce(F.col("total_rows"), F.lit(0)))
    valid = F.when(counted, F.coalesce(F.col("valid_rows"), F.lit(0)))
    fatal = F.coalesce(F.col("fatal_lines"), F.lit(0))
    status = F.when(F.col("kind") == "ignored", F.lit("ignored")).when(F.col("unreadable").isNotNull(), F.lit("failed"))
    if on_error == REJECT_FILE:
        status = status.when(fatal > 0, F.lit("rejected"))
    status = status.otherwise(F.lit("loaded"))
    return batch.join(stats, "delivery_id", "left").select(
        F.col("delivery_id").cast("bigint"),
        "file_name",
        F.col("run_id").cast("bigint"),
        "kind",
        status.alias("status"),
        F.when(F.col("kind") == "sales", C.batch_date_from_name("file_name", F.col("as_of"))).alias(
            "batch_date"
        ),
        F.col("run_ts").alias("processed_at"),
        total.cast("bigint").alias("total_rows"),
        valid.cast("bigint").alias("valid_rows"),
        (total - valid).cast("bigint").alias("invalid_rows"),
        F.when(counted, fatal).cast("bigint").alias("fatal_lines"),
        F.coalesce("unreadable", "first_fault").alias("first_fault"),
        "commit",
    )


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spreads a scan that arrives in fewer partitions than the cluster has cores.

    Validation is CPU-bound; a feed stored as a few large row groups would
    otherwise be checked by a few tasks. Large inputs already come in many
    splits and pass through untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _sale_line_rows(checked: DataFrame, outcome: Column) -> DataFrame:
    seq = line_seq()
    bad = F.col("fault").isNotNull()
    return checked.select(
        F.col("c_store_token").alias("store_token"),
        F.col("c_transaction_id").alias("transaction_id"),
        F.col("c_receipt_token").alias("receipt_token"),
        F.col("c_user_role").alias("user_role"),
        C.batch_date_from_name("file_name", F.col("as_of")).alias("batch_date"),
        F.col("run_ts").alias("loaded_at"),
        F.col("c_transaction_time").alias("transaction_time"),
        F.col("c_amount").alias("amount"),
        seq.alias("first_seq"),
        seq.alias("last_seq"),
        "delivery_id",
        "line_no",
        "file_name",
        "fault",
        "fault_class",
        F.when(bad, sale_raw_cells()).alias("raw"),
        "commit",
        outcome.alias("outcome"),
    )


def _store_line_rows(checked: DataFrame, outcome: Column) -> DataFrame:
    seq = line_seq()
    bad = F.col("fault").isNotNull()
    return checked.select(
        F.col("c_store_token").alias("store_token"),
        F.col("c_store_group").alias("store_group"),
        F.col("c_store_name").alias("store_name"),
        F.col("run_ts").alias("updated_at"),
        seq.alias("first_seq"),
        seq.alias("last_seq"),
        "delivery_id",
        "line_no",
        "file_name",
        "fault",
        "fault_class",
        F.when(bad, store_raw_cells()).alias("raw"),
        "commit",
        outcome.alias("outcome"),
    )


def _outcome() -> Column:
    """'rejected' for a faulty line, else 'accepted'."""
    return F.when(F.col("fault").isNotNull(), F.lit("rejected")).otherwise(F.lit("accepted"))


def apply_deliveries(wh: Warehouse, batch: DataFrame, inbox: Inbox, marker: tuple, on_error: str = SKIP_ROW) -> None:
    """Loads ``batch`` deliveries and commits them.

    ``batch`` has delivery_id, file_name, run_id, kind, as_of, run_ts and
    commit; ``marker`` is the row that makes that commit count.

    The feed is scanned and validated once: every line is written to the line
    logs with its outcome, and all later steps read those files. A delivery's accepted lines load only if the delivery's status is
    'loaded' (in strict mode a delivery holding a fatal line is 'rejected', and
    one whose file can't be read is 'failed' in any mode). Only the table
    buckets that hold a key of these lines are written.
    """
    if on_error not in (SKIP_ROW, REJECT_FILE):
        raise ValueError(f"on_error must be {SKIP_ROW!r} or {REJECT_FILE!r}")
    commit = marker[0]
    if inbox.faults is None:
        batch = batch.withColumn("unreadable", F.lit(None).cast("string"))
    else:
        batch = batch.join(inbox.faults.withColumnRenamed("fault", "unreadable"), "delivery_id", "left")
    attrs = ["delivery_id", "file_name", "run_id", "as_of", "run_ts", "commit"]
    sales_files = batch.where(F.col("kind") == "sales").select(attrs)
    store_files = batch.where(F.col("kind") == "stores").select(attrs)
    if inbox.faults is None:
        sale_feed = spread_small_scan(inbox.sale_feed)
    else:
        # files' lines come in enough tasks, and counting those would parse the files once more; a
        # shuffle by delivery would put all lines of a large file in one task
        sale_feed, sales_files, store_files = inbox.sale_feed, F.broadcast(sales_files), F.broadcast(store_files)
    sale_checked = check_sale_lines(sale_feed.join(sales_files, "delivery_id", "inner"))
    store_checked = check_store_lines(inbox.store_feed.join(store_files, "delivery_id", "inner"))
    _together(
        lambda: wh.write_log(_sale_line_rows(sale_checked, _outcome()), "sale_lines", commit),
        lambda: wh.write_log(_store_line_rows(store_checked, _outcome()), "store_lines", commit),
    )

    outcome = ["delivery_id", "line_no", "fault", "fault_class"]
    new_sales = wh.read_log("sale_lines", SALE_LINE_SCHEMA, [commit])
    new_stores = wh.read_log("store_lines", STORE_LINE_SCHEMA, [commit])
    stats = delivery_line_stats(new_sales.select(outcome).unionByName(new_stores.select(outcome)))
    wh.write_log(_status_rows(batch, stats, on_error), "deliveries", commit)

    base = wh.latest_snapshot_commit()
    wh.version(base)
    merged = _together(*(partial(_write_merged, wh, t, commit, base, table_changes(wh, t, [commit])) for t in TABLES))
    wh.write_version(commit, dict(zip(TABLES, merged, strict=True)))
    wh.write_markers([marker])


def _together(*writes: Callable[[], Any]) -> list:
    """Runs independent writes at the same time, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(len(writes)) as pool:
        return [w.result() for w in [pool.submit(inheritable_thread_target(w)) for w in writes]]


def _part_sizes(wh: Warehouse, table: str, base: str, rows: DataFrame) -> dict[int, int]:
    """How many of ``rows`` fall in each of 64 parts of every bucket."""
    parts = rows.groupBy(wh.part_of(table, base, 64).alias("part")).agg(F.count(F.lit(1)).alias("n"))
    return {r.part: r.n for r in parts.collect()}


def _write_merged(
    wh: Warehouse, table: str, commit: str, base: str, changes: DataFrame, anew: set[int] | None = None
) -> dict[int, str]:
    """Writes the buckets of ``table`` that hold keys of ``changes``, merged with their rows after ``base``.

    With ``anew``, writes those buckets from ``changes`` alone. Rows are shuffled once, in parts that
    fit a task; only if a few keys hold most changes are those folded before.
    """
    rows = changes.select(TABLE_SCHEMAS[table].names)
    sizes = _part_sizes(wh, table, base, rows)
    total, buckets = sum(sizes.values()), len(wh.version(base)[table])
    if max(sizes.values(), default=0) > max(TASK_ROWS // 4, 4 * total // (64 * buckets)):
        rows = M.fold_table(table, rows)
    touched = anew
    if touched is None:
        touched = {p % buckets for p in sizes}
        old = wh.snapshot(table, base, touched)
        total += old.count()
        rows = old.select(rows.columns).unionByName(rows)
    rows = wh.dealt(rows, table, base, total)
    return wh.write_buckets(M.fold_table(table, rows, ["bucket", "part"]).drop("part"), table, commit, base, touched)


def take_back(wh: Warehouse, deliveries: DataFrame, status: str, run_ts: dt.datetime) -> None:
    """Takes loaded ``deliveries`` (delivery_id) out of the warehouse, as if they had never arrived.

    With status ``WITHDRAWN`` they never load again; with ``ROLLED_BACK`` they are pending
    again. The table buckets that they touched are folded anew, from the history and the lines of
    all other loaded deliveries, so a sale whose first row or correction goes gets the next
    one left. Their rejected lines leave the quarantine. Taking back nothing changes nothing.
    """
    rows = wh.commit_rows()
    number, base, history = rows[-1]["number"] + 1, rows[-1]["commit"], rows[0]["commit"]
    commit = new_commit_id(number)
    states = (F.lit(status).alias("status"), _ts(run_ts).alias("processed_at"), F.lit(commit).alias("commit"))
    handled = latest_statuses(wh).where(~F.col("status").isin(WITHDRAWN, ROLLED_BACK)).join(deliveries.select("delivery_id").distinct(), "delivery_id", "left_semi")
    taken = handled.select(*[c for c in STATUS_SCHEMA.names if c not in ("status", "processed_at", "commit")], *states)
    wh.write_log(taken.select(STATUS_SCHEMA.names), "deliveries", commit)
    taken = wh.read_log("deliveries", STATUS_SCHEMA, [commit]).select("delivery_id")
    if taken.isEmpty():
        return
    version = {}
    for table in TABLES:
        live = live_changes(wh, table)
        of_taken = live["last_seq.delivery_id"] == taken["delivery_id"]
        bucket = wh.part_of(table, base, 1)
        touched = {r.bucket for r in live.join(taken, of_taken, "left_semi").select(bucket.alias("bucket")).distinct().collect()}
        left = live.join(taken, of_taken, "left_anti").unionByName(wh.snapshot(table, history).select(live.columns))
        version[table] = _write_merged(wh, table, commit, base, left.where(bucket.isin(touched)), touched)
    wh.write_version(commit, version)
    wh.write_markers([marker_row(commit, number, None, None, run_ts, status, True)])


def roll_back(wh: Warehouse, run_id: int, run_ts: dt.datetime) -> None:
    """Takes the warehouse back to its state after run ``run_id``; deliveries of later runs are pending again."""
    take_back(wh, latest_statuses(wh).where(F.col("run_id") > run_id), ROLLED_BACK, run_ts)


def _log_change_rows(statuses: DataFrame) -> DataFrame:
    seq = F.struct("run_id", "file_name", "delivery_id", F.lit(0).cast("bigint").alias("line_no"))
    return statuses.where((F.col("kind") == "sales") & (F.col("status") == "loaded")).select(
        "file_name",
        "batch_date",
        F.lit("sales").alias("file_type"),
        "processed_at",
        "total_rows",
        "valid_rows",
        "invalid_rows",
        seq.alias("first_seq"),
        seq.alias("last_seq"),
    )


def table_changes(wh: Warehouse, table: str, commit_ids: Sequence[str]) -> DataFrame:
    """Fold input for ``table`` from the logs of ``commit_ids``."""
    return _changes(wh, table, wh.read_log("deliveries", STATUS_SCHEMA, commit_ids), commit_ids)


def live_changes(wh: Warehouse, table: str) -> DataFrame:
    """Fold input for ``table`` from all deliveries that are loaded now."""
    return _changes(wh, table, latest_statuses(wh), None).select(TABLE_SCHEMAS[table].names)


def _changes(wh: Warehouse, table: str, statuses: DataFrame, commit_ids: Sequence[str] | None) -> DataFrame:
    if table == "sys_batch_log":
        return _log_change_rows(statuses)
    name, schema = ("sale_lines", SALE_LINE_SCHEMA) if table == "fact_sales" else ("store_lines", STORE_LINE_SCHEMA)
    return _loaded_only(wh.read_log(name, schema, commit_ids).where(F.col("outcome") == "accepted"), statuses)


def current_table(wh: Warehouse, table: str, upto: int | None = None) -> DataFrame:
    """``table`` after the latest commit, or after commit number ``upto``."""
    rows = [r for r in wh.commit_rows() if upto is None or r["number"] <= upto]
    if not rows:
        raise ValueError(f"warehouse {wh.root} has no commit")
    return wh.snapshot(table, rows[-1]["commit"])


def _loaded_only(lines: DataFrame, statuses: DataFrame) -> DataFrame:
    """Lines of deliveries whose status in the same commit is 'loaded'."""
    loaded = statuses.where(F.col("status") == "loaded").select("commit", "delivery_id")
    return lines.join(loaded, ["commit", "delivery_id"], "left_semi")


def accepted_sale_lines(wh: Warehouse) -> DataFrame:
    """Committed sale lines that are loaded into the fact table."""
    return _changes(wh, "fact_sales", latest_statuses(wh), None)


def accepted_store_lines(wh: Warehouse) -> DataFrame:
    """Committed store lines that are loaded into the dimension."""
    return _changes(wh, "dim_stores", latest_statuses(wh), None)


def quarantine(wh: Warehouse) -> DataFrame:
    """Every rejected line, once: a delivery retried by later runs keeps the
    lines of the first commit that rejected them. Deliveries taken back have none."""
    cols = ["delivery_id", "line_no", "file_name", "fault", "fault_class", "raw", "commit"]
    sales = wh.read_log("sale_lines", SALE_LINE_SCHEMA).where(F.col("outcome") == "rejected")
    stores = wh.read_log("store_lines", STORE_LINE_SCHEMA).where(F.col("outcome") == "rejected")
    rows = sales.select(F.lit("sale").alias("source"), *cols).unionByName(
        stores.select(F.lit("store").alias("source"), *cols)
    )
    first = rows.groupBy("source", "delivery_id").agg(F.min("commit").alias("commit"))
    taken_back = latest_statuses(wh).where(F.col("status").isin(WITHDRAWN, ROLLED_BACK))
    return rows.join(first, ["source", "delivery_id", "commit"]).join(taken_back, "delivery_id", "left_anti").select(
        "source", "delivery_id", "line_no", "file_name", "fault", "fault_class", "raw"
    )


def ingest_inbox(
    spark: SparkSession,
    inbox: Inbox,
    warehouse: str | Warehouse,
    history: History | None,
    as_of: dt.date,
    run_ts: dt.datetime,
    on_error: str = SKIP_ROW,
    run_id: int | None = None,
) -> DataFrame:
    """One ingestion run; returns the outcome of every listed delivery.

    ``history`` seeds an empty warehouse. ``run_id`` limits the run to
    deliveries listed up to that run (all when None). ``warehouse`` is its folder,
    or an open :class:`Warehouse`.
    """
    wh = warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)
    rows = wh.commit_rows()
    if not rows:
        if history is None:
            raise ValueError("an empty warehouse needs the history tables")
        bootstrap(wh, history)
        rows = wh.commit_rows()
    pending = pending_deliveries(wh, inbox.files, run_id)
    if not pending.isEmpty():
        number = rows[-1]["number"] + 1
        commit = new_commit_id(number)
        batch = pending.select(
            "delivery_id",
            "file_name",
            "run_id",
            "kind",
            F.lit(as_of).alias("as_of"),
            _ts(run_ts).alias("run_ts"),
            F.lit(commit).alias("commit"),
        )
        marker = marker_row(commit, number, run_id, as_of, run_ts, on_error, True)
        apply_deliveries(wh, batch, inbox, marker, on_error)
    return delivery_status(wh, inbox.files)


def run_dates(epoch: dt.date, run_hour: dt.time):
    """Column builders for a run's as_of date and run timestamp from its run_id."""

    def as_of(run_id: Column) -> Column:
        return F.date_add(F.lit(epoch), run_id.cast("int"))

    def run_ts(run_id: Column) -> Column:
        return F.make_timestamp_ntz(
            F.year(as_of(run_id)),
            F.month(as_of(run_id)),
            F.dayofmonth(as_of(run_id)),
            F.lit(run_hour.hour),
            F.lit(run_hour.minute),
            F.lit(run_hour.second),
        )

    return as_of, run_ts


DEFAULT_EPOCH = dt.date(2023, 1, 1)
DEFAULT_RUN_HOUR = dt.time(6, 0, 0)


def replay_runs(
    spark: SparkSession,
    inbox: Inbox,
    warehouse: str,
    history: History,
    on_error: str = SKIP_ROW,
    epoch: dt.date = DEFAULT_EPOCH,
    run_hour: dt.time = DEFAULT_RUN_HOUR,
) -> Warehouse:
    """Loads the inbox as its daily runs into a new warehouse, in one pass.

    Run r is dated ``epoch`` + r days and stamped at ``run_hour``; it loads the
    deliveries first listed in run r, so every delivery is consumed by exactly
    one run and every line carries its run in its arrival position. Because
    merges are order-independent, one fold over all lines gives the tables
    after the last run, and the tables after any run r are the fold of the
    lines with run_id <= r (see ``tallyspark.operators.history``). Rejected
    deliveries (strict mode) never load, since every run would reject them
    again; the status log records them at their first run.
    """
    wh = Warehouse(spark, warehouse)
    if not wh.is_empty():
        raise ValueError("replay_runs needs an empty warehouse")
    bootstrap(wh, history)
    last_run = inbox.files.agg(F.max("run_id")).first()[0]
    commit = new_commit_id(1)
    as_of_of, run_ts_of = run_dates(epoch, run_hour)
    batch = inbox.files.where(C.is_picked("file_name")).select(
        "delivery_id",
        "file_name",
        "run_id",
        C.file_kind("file_name").alias("kind"),
        as_of_of(F.col("run_id")).alias("as_of"),
        run_ts_of(F.col("run_id")).alias("run_ts"),
        F.lit(commit).alias("commit"),
    )
    last_as_of = epoch + dt.timedelta(days=int(last_run or 0))
    marker = marker_row(
        commit, 1, last_run, last_as_of, dt.datetime.combine(last_as_of, run_hour), f"replay_{on_error}", True
    )
    apply_deliveries(wh, batch, inbox, marker, on_error)
    return wh
