"""The three warehouse reports and the steps they are built from.

* batch summary: line counts per batch date from the batch log;
* daily sales: active stores, total, mean and month-to-date total per day;
* top stores: per day, the stores holding the five highest distinct totals.

All functions take DataFrames (the fact table, the store dimension, the batch
log) and a snapshot date, and return DataFrames. Money sums are decimal(22,2).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.schemas import MONEY_SUM_TYPE

REPORT_DAYS = 40
TOP_RANKS = 5


def _lit_date(d: dt.date | Column) -> Column:
    return d if isinstance(d, Column) else F.lit(d)


def batch_summary_all_dates(log: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Sums of processed, valid and ignored lines per batch date."""
    return log.groupBy("batch_date").agg(
        F.sum("total_rows").cast("bigint").alias("total_processed"),
        F.sum("valid_rows").cast("bigint").alias("valid_rows"),
        F.sum("invalid_rows").cast("bigint").alias("ignored_rows"),
    ).select(
        _lit_date(as_of).alias("snapshot_date"),
        "batch_date",
        "total_processed",
        "valid_rows",
        "ignored_rows",
    )


def report_batch_summary(log: DataFrame, as_of: dt.date | Column, days: int = REPORT_DAYS) -> DataFrame:
    """The batch summary report: the ``days`` latest batch dates, newest first."""
    return batch_summary_all_dates(log, as_of).orderBy(F.desc_nulls_first("batch_date")).limit(days)


def daily_totals(facts: DataFrame) -> DataFrame:
    """Per day of sale: active stores, total, number of amounts, number of facts.

    Facts without a time are left out. The distinct store count is exact; Spark
    plans it as an aggregation on (day, store) below the one on day.
    """
    return (
        facts.where(F.col("transaction_time").isNotNull())
        .groupBy(F.to_date("transaction_time").alias("transaction_date"))
        .agg(
            F.count_distinct("store_token").alias("active_stores"),
            F.sum("amount").cast(MONEY_SUM_TYPE).alias("total_sales"),
            F.count("amount").alias("amounts"),
            F.count(F.lit(1)).alias("sales"),
        )
    )


def with_month_to_date(daily: DataFrame) -> DataFrame:
    """Adds the running total of ``total_sales`` within each calendar month.

    Days are unique, so a rows frame equals the SQL default range frame. The
    input is one row per day, so each month partition holds at most 31 rows.
    """
    month = Window.partitionBy(F.trunc("transaction_date", "month")).orderBy("transaction_date")
    frame = month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn(
        "mtd_sales_accumulated", F.sum("total_sales").over(frame).cast(MONEY_SUM_TYPE)
    )


def daily_sales_aggregates(facts: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Every day with sales: active stores, total, per-sale mean and month to date.

    The mean divides the day's total by the number of amounts, as a double.
    """
    daily = with_month_to_date(daily_totals(facts))
    return daily.select(
        _lit_date(as_of).alias("snapshot_date"),
        "transaction_date",
        F.col("active_stores").cast("bigint").alias("active_stores"),
        "total_sales",
        (F.col("total_sales").cast("double") / F.col("amounts")).alias("avg_sales"),
        "mtd_sales_accumulated",
    )


def month_to_date_totals(facts: DataFrame) -> DataFrame:
    return with_month_to_date(daily_totals(facts)).select(
        "transaction_date", "total_sales", "mtd_sales_accumulated"
    )


def report_daily_sales(facts: DataFrame, as_of: dt.date | Column, days: int = REPORT_DAYS) -> DataFrame:
    """The daily sales report: the ``days`` latest days with sales, newest first.

    The month-to-date total is computed over all days before the limit.
    """
    return daily_sales_aggregates(facts, as_of).orderBy(F.desc_nulls_first("transaction_date")).limit(days)


def sales_with_store(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Facts of known stores with the store's current name and group."""
    return facts.select("store_token", "transaction_id", "transaction_time", "amount").join(
        stores.select("store_token", "store_name", "store_group"), "store_token", "inner"
    )


def store_day_sums(facts: DataFrame) -> DataFrame:
    """Sum of amounts per (day, store), over all stores in the facts."""
    return (
        facts.where(F.col("transaction_time").isNotNull())
        .groupBy(F.to_date("transaction_time").alias("t_date"), "store_token")
        .agg(F.sum("amount").cast(MONEY_SUM_TYPE).alias("total"))
    )


def store_day_totals(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Total per (day, store) for stores the dimension knows, with the store name.

    The sum runs before the join (safe because the dimension key is unique), so
    the join sees one row per store and day instead of one per sale.
    """
    sums = store_day_sums(facts)
    return sums.join(stores.select("store_token", "store_name"), "store_token", "inner").select(
        "t_date", "store_token", "store_name", "total"
    )


def store_day_totals_all_stores(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Total per (day, store) for every store with sales; an unknown store has a null name."""
    return store_day_sums(facts).join(stores.select("store_token", "store_name"), "store_token", "left").select(
        "t_date", "store_token", "store_name", "total"
    )


def dense_rank_by_day(totals: DataFrame) -> DataFrame:
    """Dense rank of stores within each day, highest total first (a null total first)."""
    w = Window.partitionBy("t_date").orderBy(F.desc_nulls_first("total"))
    return totals.withColumn("rnk", F.dense_rank().over(w).cast("bigint"))


def store_daily_dense_rank(facts: DataFrame, stores: DataFrame) -> DataFrame:
    return dense_rank_by_day(store_day_totals(facts, stores)).select(
        "t_date", "store_token", "store_name", "total", "rnk"
    )


def top_stores(facts: DataFrame, stores: DataFrame, as_of: dt.date | Column, ranks: int = TOP_RANKS) -> DataFrame:
    """Per day, the stores holding the ``ranks`` highest distinct totals, ties kept.

    The rank filter lets Spark cut each day's rows to the top ranks on both
    sides of the shuffle (a window group limit).
    """
    ranked = dense_rank_by_day(store_day_totals(facts, stores)).where(F.col("rnk") <= ranks)
    return ranked.select(
        _lit_date(as_of).alias("snapshot_date"), "t_date", "rnk", "total", "store_token", "store_name"
    )


def report_top_stores(facts: DataFrame, stores: DataFrame, as_of: dt.date | Column, ranks: int = TOP_RANKS) -> DataFrame:
    """The top stores report, newest day first, then rank, then store token."""
    return top_stores(facts, stores, as_of, ranks).orderBy(
        F.desc_nulls_first("t_date"), F.asc("rnk"), F.asc("store_token")
    )
