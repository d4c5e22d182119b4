"""Keyed merges of change rows into the warehouse tables.

A merge here is a fold: for each key, some columns keep the value of the key's
first row and others take the value of its last row, in arrival order. Each
stored row keeps ``first_seq`` and ``last_seq`` (the arrival positions its
first-kept and last-taken values came from), so folding is associative and
commutative: applying change sets one by one, all at once, or split across
micro-batches gives the same table.

The fold is a ``groupBy`` with ``min_by``/``max_by``, which aggregates partially
before the shuffle, so a key repeated on a third of all rows still costs one
row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.schemas import (
    DIM_FIRST,
    DIM_KEY,
    DIM_LAST,
    FACT_FIRST,
    FACT_KEY,
    FACT_LAST,
    HISTORY_RUN,
    LOG_COLUMNS,
    LOG_KEY,
    TABLE_KEYS,
)


def history_seq() -> Column:
    """Arrival position of rows already in the warehouse: before every delivery."""
    return F.struct(
        F.lit(HISTORY_RUN).cast("bigint").alias("run_id"),
        F.lit("").alias("file_name"),
        F.lit(HISTORY_RUN).cast("bigint").alias("delivery_id"),
        F.lit(HISTORY_RUN).cast("bigint").alias("line_no"),
    )


def fold(
    rows: DataFrame,
    keys: Sequence[str],
    first_cols: Sequence[str],
    last_cols: Sequence[str],
) -> DataFrame:
    """One row per key: ``first_cols`` from the row with the least ``first_seq``,
    ``last_cols`` from the row with the greatest ``last_seq``. Null values are
    kept as values, not skipped."""
    first = F.min(F.struct("first_seq", *first_cols)).alias("_f")
    last = F.max(F.struct("last_seq", *last_cols)).alias("_l")
    agg = rows.groupBy(*keys).agg(first, last)
    return agg.select(
        *keys,
        *[F.col(f"_f.{c}").alias(c) for c in first_cols],
        *[F.col(f"_l.{c}").alias(c) for c in last_cols],
        F.col("_f.first_seq").alias("first_seq"),
        F.col("_l.last_seq").alias("last_seq"),
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    first_cols: Sequence[str],
    last_cols: Sequence[str],
) -> DataFrame:
    """Merges ``changes`` into ``target``, both with keys, values and seqs, in one shuffle."""
    cols = [*keys, *first_cols, *last_cols, "first_seq", "last_seq"]
    target, changes = target.select(cols), changes.select(cols)
    return fold(target.unionByName(changes), keys, first_cols, last_cols).select(cols)


def fact_rows_from_history(history: DataFrame) -> DataFrame:
    """History facts as fold input, positioned before every delivered line."""
    return history.select(
        *FACT_KEY, *FACT_FIRST, *FACT_LAST, history_seq().alias("first_seq"), history_seq().alias("last_seq")
    )


def dim_rows_from_history(history: DataFrame) -> DataFrame:
    return history.select(
        *DIM_KEY, *DIM_FIRST, *DIM_LAST, history_seq().alias("first_seq"), history_seq().alias("last_seq")
    )


def log_rows_from_history(history: DataFrame) -> DataFrame:
    return history.select(*LOG_COLUMNS, history_seq().alias("first_seq"), history_seq().alias("last_seq"))


def fold_facts(rows: DataFrame) -> DataFrame:
    """Sales fact fold: amount and time from the last row, the rest from the first."""
    return fold(rows, FACT_KEY, FACT_FIRST, FACT_LAST)


def fold_stores(rows: DataFrame) -> DataFrame:
    """Store dimension fold (SCD type 1): first group, last name and stamp."""
    return fold(rows, DIM_KEY, DIM_FIRST, DIM_LAST)


def fold_log(rows: DataFrame) -> DataFrame:
    """Batch log fold: insert once, the whole first row of a file name wins."""
    rest = [c for c in LOG_COLUMNS if c not in LOG_KEY]
    return fold(rows, LOG_KEY, rest, [])


def fold_table(table: str, rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The fold of one warehouse table. ``within`` are further columns that a key's rows share."""
    first, last = {
        "fact_sales": (FACT_FIRST, FACT_LAST),
        "dim_stores": (DIM_FIRST, DIM_LAST),
        "sys_batch_log": ([c for c in LOG_COLUMNS if c not in LOG_KEY], []),
    }[table]
    return fold(rows, [*within, *TABLE_KEYS[table]], first, last)


def upsert_facts(target: DataFrame, changes: DataFrame) -> DataFrame:
    return upsert(target, changes, FACT_KEY, FACT_FIRST, FACT_LAST)


def upsert_stores(target: DataFrame, changes: DataFrame) -> DataFrame:
    return upsert(target, changes, DIM_KEY, DIM_FIRST, DIM_LAST)


def upsert_log(target: DataFrame, changes: DataFrame) -> DataFrame:
    rest = [c for c in LOG_COLUMNS if c not in LOG_KEY]
    return upsert(target, changes, LOG_KEY, rest, [])
