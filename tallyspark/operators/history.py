"""Tables and reports as they stood after each daily run, computed in one pass.

A key's state changes only in the runs that deliver a version of it, so each
state is valid from its run up to the key's next changing run. The functions
below build those validity ranges with aggregations and small per-key windows,
then spread them over the runs with a range join against the run list, which
holds one row per day and is therefore broadcast safely at any data size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.cleaning import pack_keys, unpack_keys
from tallyspark.schemas import FACT_KEY, MONEY_SUM_TYPE

BEFORE_RUNS = -1


def _run_of(seq: str) -> Column:
    """Run of a version; history versions count as before the first run."""
    return F.greatest(F.col(f"{seq}.run_id"), F.lit(BEFORE_RUNS)).cast("bigint")


def _spread(states: DataFrame, key: list[str], runs: DataFrame) -> DataFrame:
    """Repeats each (key, run) state for every run until the key's next state.

    ``states`` has ``key``, ``run`` and values; ``runs`` has ``run_id``.
    """
    w = Window.partitionBy(*key).orderBy("run")
    ranged = states.withColumn("next_run", F.lead("run").over(w))
    r = F.broadcast(runs.select("run_id"))
    cond = (F.col("run_id") >= F.col("run")) & (F.col("next_run").isNull() | (F.col("run_id") < F.col("next_run")))
    return ranged.join(r, cond, "inner").drop("run", "next_run")


def store_dimension_by_run(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """The store dimension after every run: one row per (run_id, store).

    ``versions``: store_token, store_group, store_name, updated_at, first_seq
    for every history row and accepted store line.
    """
    first_group = versions.groupBy("store_token").agg(
        F.min_by("store_group", "first_seq").alias("store_group")
    )
    states = versions.groupBy("store_token", _run_of("first_seq").alias("run")).agg(
        F.max_by(F.struct("store_name", "updated_at"), "first_seq").alias("_s")
    )
    # joined before the rows are repeated for every run, so that only one row a state is shuffled
    return _spread(states.join(first_group, "store_token"), ["store_token"], runs).select(
        "run_id",
        "store_token",
        "store_group",
        F.col("_s.store_name").alias("store_name"),
        F.col("_s.updated_at").alias("updated_at"),
    )


def day_states(versions: DataFrame) -> DataFrame:
    """Each day's totals after every run that touched it: day, run, total_sales, facts, amounts, active_stores.

    A run touches the days that its sales lay on before and after it.
    ``versions``: the fact key, transaction_time, amount, last_seq for every
    history row and accepted sale line.
    """
    state = pack_keys(versions, FACT_KEY).groupBy(*FACT_KEY, _run_of("last_seq").alias("run")).agg(
        F.max_by(F.struct("transaction_time", "amount"), "last_seq").alias("_s")
    )
    w = Window.partitionBy(*FACT_KEY).orderBy("run")
    state = state.select(
        *FACT_KEY,
        "run",
        F.to_date("_s.transaction_time").alias("day"),
        F.col("_s.amount").alias("amount"),
        F.lead("run").over(w).alias("next_run"),
    )
    # A state adds itself to its day at its run and leaves at the key's next run.
    adds = state.select(
        "store_token", "run", "day", "amount", F.lit(1).alias("facts"),
        F.when(F.col("amount").isNotNull(), 1).otherwise(0).alias("amounts"),
    )
    leaves = state.where(F.col("next_run").isNotNull()).select(
        "store_token", F.col("next_run").alias("run"), "day", (-F.col("amount")).alias("amount"),
        F.lit(-1).alias("facts"),
        F.when(F.col("amount").isNotNull(), -1).otherwise(0).alias("amounts"),
    )
    events = adds.unionByName(leaves).where(F.col("day").isNotNull())
    per_store = events.groupBy("day", "store_token", "run").agg(
        F.sum("amount").alias("d_amount"), F.sum("facts").alias("d_facts"), F.sum("amounts").alias("d_amounts")
    )
    ws = Window.partitionBy("day", "store_token").orderBy("run")
    running = F.sum("d_facts").over(ws.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_store = per_store.withColumn("_n", running)
    per_store = per_store.withColumn("_prev", F.coalesce(F.lag("_n").over(ws), F.lit(0)))
    per_store = per_store.withColumn(
        "d_active",
        F.when((F.col("_prev") == 0) & (F.col("_n") > 0), 1).when((F.col("_prev") > 0) & (F.col("_n") == 0), -1).otherwise(0),
    )
    per_day = per_store.groupBy("day", "run").agg(
        F.sum("d_amount").alias("d_amount"),
        F.sum("d_facts").alias("d_facts"),
        F.sum("d_amounts").alias("d_amounts"),
        F.sum("d_active").alias("d_active"),
    )
    wd = Window.partitionBy("day").orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "day",
        "run",
        F.sum("d_amount").over(wd).alias("total_sales"),
        F.sum("d_facts").over(wd).alias("facts"),
        F.sum("d_amounts").over(wd).alias("amounts"),
        F.sum("d_active").over(wd).alias("active_stores"),
    )


def refreshed_days(states: DataFrame) -> DataFrame:
    """The daily sales table that results from the refreshes in ``states`` (see :func:`day_states`).

    A day shows its last refresh, in ``last_run_id``; one that lost its last sale has no row.
    Month-to-date totals follow the days before, refreshed or not.
    """
    last = states.groupBy("day").agg(F.max_by(F.struct("run", "total_sales", "facts", "amounts", "active_stores"), "run").alias("s"))
    rows = last.select("day", "s.*").where(F.col("facts") > 0)
    month = Window.partitionBy(F.trunc("day", "month")).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        F.col("day").alias("transaction_date"),
        F.col("active_stores").cast("bigint").alias("active_stores"),
        F.when(F.col("amounts") > 0, F.col("total_sales")).cast(MONEY_SUM_TYPE).alias("total_sales"),
        F.try_divide(F.col("total_sales").cast("double"), "amounts").alias("avg_sales"),
        F.sum(F.when(F.col("amounts") > 0, F.col("total_sales"))).over(month).cast(MONEY_SUM_TYPE).alias("mtd_sales_accumulated"),
        F.when(F.col("run") > BEFORE_RUNS, F.col("run")).alias("last_run_id"),
    )


def daily_sales_by_run(versions: DataFrame, runs: DataFrame, epoch: dt.date, days: int = 40) -> DataFrame:
    """The daily sales report as it stood after every run.

    ``versions``: as for :func:`day_states`. ``runs``: run_id. Run r's report is
    dated ``epoch`` + r days.
    """
    grid = _spread(day_states(versions), ["day"], runs).where(F.col("facts") > 0)
    month = Window.partitionBy("run_id", F.trunc("day", "month")).orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest = Window.partitionBy("run_id").orderBy(F.desc("day"))
    report = grid.select(
        "run_id",
        F.date_add(F.lit(epoch), F.col("run_id").cast("int")).alias("snapshot_date"),
        F.col("day").alias("transaction_date"),
        F.col("active_stores").cast("bigint").alias("active_stores"),
        F.col("total_sales").cast(MONEY_SUM_TYPE).alias("total_sales"),
        (F.col("total_sales").cast("double") / F.col("amounts")).alias("avg_sales"),
        F.sum("total_sales").over(month).cast(MONEY_SUM_TYPE).alias("mtd_sales_accumulated"),
        F.row_number().over(latest).alias("_pos"),
    )
    return report.where(F.col("_pos") <= days).drop("_pos")


def fact_changes_by_run(versions: DataFrame) -> DataFrame:
    """What every run changed in the sales fact: one row per (run_id, fact key) with a net effect.

    ``versions``: the fact key, transaction_time, amount, last_seq for every history
    row and accepted sale line. A sale that is new to the run is an 'insert' without
    old values; one whose amount or time differs after the run is an 'update'. Two
    nulls are equal.
    """
    value = F.struct("amount", "transaction_time")
    versions = pack_keys(versions, FACT_KEY)
    state = versions.groupBy(*FACT_KEY, _run_of("last_seq").alias("run_id")).agg(F.max_by(value, "last_seq").alias("new"))
    state = state.withColumn("old", F.lag("new").over(Window.partitionBy(*FACT_KEY).orderBy("run_id")))
    same = F.col("old.amount").eqNullSafe(F.col("new.amount")) & F.col("old.transaction_time").eqNullSafe(
        F.col("new.transaction_time")
    )
    changed = state.where((F.col("run_id") > BEFORE_RUNS) & (F.col("old").isNull() | ~same))
    return unpack_keys(changed, FACT_KEY).select(
        "run_id",
        *FACT_KEY,
        F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        F.col("old.amount").alias("old_amount"),
        F.col("new.amount").alias("new_amount"),
        F.col("old.transaction_time").alias("old_time"),
        F.col("new.transaction_time").alias("new_time"),
    )


def pending_by_run(files: DataFrame, rejected: DataFrame, runs: DataFrame) -> DataFrame:
    """Picked deliveries waiting at each run in strict mode.

    A delivery is pending at the run that first lists it; a rejected one stays
    pending at every later run, since each run rejects it again.
    ``files``: delivery_id, file_name, kind, run_id of picked deliveries;
    ``rejected``: delivery_id.
    """
    flagged = files.join(rejected.select("delivery_id", F.lit(True).alias("_rej")), "delivery_id", "left")
    once = flagged.where(F.col("_rej").isNull()).select("run_id", "delivery_id", "file_name", "kind")
    r = F.broadcast(runs.select(F.col("run_id").alias("r")))
    again = flagged.where(F.col("_rej")).join(r, F.col("r") >= F.col("run_id")).select(
        F.col("r").alias("run_id"), "delivery_id", "file_name", "kind"
    )
    return once.unionByName(again)
