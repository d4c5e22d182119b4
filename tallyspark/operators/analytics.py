"""Analyses over the loaded warehouse and the delivery lines.

Each function takes warehouse tables or line sets as DataFrames. Aggregations
run before joins wherever the join key allows, so the big side of a join is
already reduced to one row per group; every aggregation is partial before the
shuffle, which keeps a very hot store or key cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.cleaning import normalize_role, ntz_literal
from tallyspark.schemas import FACT_KEY, MONEY_SUM_TYPE, SALE_CELLS


def _money_sum(c: Column | str) -> Column:
    return F.sum(c).cast(MONEY_SUM_TYPE)


def _day() -> Column:
    return F.to_date("transaction_time")


def _dated(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("transaction_time").isNotNull())


def unknown_store_sales(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores with sales but no dimension row: sales, total, first and last day."""
    per_store = facts.groupBy("store_token").agg(
        F.count(F.lit(1)).alias("sales"),
        _money_sum("amount").alias("total_amount"),
        F.min(_day()).alias("first_day"),
        F.max(_day()).alias("last_day"),
    )
    return per_store.join(stores.select("store_token"), "store_token", "left_anti")


def stores_without_sales(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Dimension stores that have no fact at all."""
    sold = facts.select("store_token").distinct()
    return stores.select("store_token", "store_group", "store_name").join(sold, "store_token", "left_anti")


def store_sales_gaps(facts: DataFrame) -> DataFrame:
    """Every spell of days without sales between two successive sale days of a store."""
    days = _dated(facts).select("store_token", _day().alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("store_token").orderBy("day"))
    length = F.datediff("next_day", "day") - 1
    return days.withColumn("next_day", following).where(length > 0).select(
        "store_token",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("next_day", 1).alias("gap_end"),
        length.cast("bigint").alias("days"),
    )


def monthly_store_sales(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Per (month, store), known or not: sales, total and refund count."""
    per = _dated(facts).groupBy(F.trunc(_day(), "month").alias("month"), "store_token").agg(
        F.count(F.lit(1)).alias("sales"),
        _money_sum("amount").alias("total_amount"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
    )
    return per.join(stores.select("store_token", "store_name"), "store_token", "left").select(
        "month", "store_token", "store_name", "sales", "total_amount", "refunds"
    )


def store_group_daily_sales(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Per (day, current store group) of known stores: stores, sales, total."""
    per_store = _dated(facts).groupBy(_day().alias("t_date"), "store_token").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )
    joined = per_store.join(stores.select("store_token", "store_group"), "store_token", "inner")
    return joined.groupBy("t_date", "store_group").agg(
        F.count(F.lit(1)).alias("stores"),
        F.sum("n").cast("bigint").alias("sales"),
        F.sum("s").cast(MONEY_SUM_TYPE).alias("total_amount"),
    )


def role_daily_sales(facts: DataFrame) -> DataFrame:
    """Per (day, role normalised for case and padding): sales and total."""
    return _dated(facts).groupBy(_day().alias("t_date"), normalize_role("user_role").alias("role")).agg(
        F.count(F.lit(1)).alias("sales"), _money_sum("amount").alias("total_amount")
    )


def refund_daily_summary(facts: DataFrame) -> DataFrame:
    """Per day: refunds (negative amounts) against gross positive sales."""
    daily = _dated(facts).groupBy(_day().alias("t_date")).agg(
        F.count_if(F.col("amount") < 0).alias("refunds"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0))
        .cast(MONEY_SUM_TYPE)
        .alias("refund_amount"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0))
        .cast(MONEY_SUM_TYPE)
        .alias("gross_amount"),
    )
    share = F.when(
        F.col("gross_amount") != 0, -F.col("refund_amount").cast("double") / F.col("gross_amount").cast("double")
    )
    return daily.withColumn("refund_share", share)


def reconcile_log_with_facts(log: DataFrame, facts: DataFrame) -> DataFrame:
    """Per batch date: valid lines the log records against facts carrying the date."""
    logged = log.groupBy("batch_date").agg(F.sum("valid_rows").alias("logged_valid"))
    counted = facts.groupBy("batch_date").agg(F.count(F.lit(1)).alias("facts"))
    both = logged.join(counted, "batch_date", "full_outer")
    lv = F.coalesce(F.col("logged_valid"), F.lit(0)).cast("bigint")
    fc = F.coalesce(F.col("facts"), F.lit(0)).cast("bigint")
    return both.select("batch_date", lv.alias("logged_valid"), fc.alias("facts"), (lv - fc).alias("gap"))


def rejects_by_reason_and_file(quarantine: DataFrame, statuses: DataFrame) -> DataFrame:
    """Rejected lines per (delivery, fault) and their share of the delivery's lines."""
    per = quarantine.groupBy("delivery_id", "fault").agg(F.count(F.lit(1)).alias("lines"))
    totals = statuses.select("delivery_id", "file_name", "total_rows")
    return per.join(totals, "delivery_id", "inner").select(
        "delivery_id",
        "file_name",
        "fault",
        "lines",
        (F.col("lines") / F.col("total_rows")).cast("double").alias("share"),
    )


def late_line_lag_by_batch(accepted_lines: DataFrame) -> DataFrame:
    """Accepted lines per (batch date, days between sale day and batch date)."""
    lag = F.datediff(F.col("batch_date"), F.to_date("transaction_time")).cast("bigint")
    return accepted_lines.groupBy("batch_date", lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def store_sales_7day_rolling(facts: DataFrame) -> DataFrame:
    """Per (day, store) with sales: the day's total and the 7-calendar-day total.

    The window is a range over day numbers, so missing days shorten it. Facts
    are summed per store and day first; each store's partition then holds at
    most one row per calendar day.
    """
    daily = _dated(facts).groupBy(_day().alias("t_date"), "store_token").agg(
        F.sum("amount").cast(MONEY_SUM_TYPE).alias("day_total")
    )
    w = Window.partitionBy("store_token").orderBy(F.unix_date("t_date")).rangeBetween(-6, 0)
    return daily.select(
        "t_date", "store_token", "day_total", F.sum("day_total").over(w).cast(MONEY_SUM_TYPE).alias("rolling_7d")
    )


def store_first_last_sale(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store in the facts: first and last sale time, sales, total, known flag."""
    per = facts.groupBy("store_token").agg(
        F.min("transaction_time").alias("first_sale"),
        F.max("transaction_time").alias("last_sale"),
        F.count(F.lit(1)).alias("sales"),
        _money_sum("amount").alias("total_amount"),
    )
    known = stores.select("store_token", F.lit(True).alias("_known"))
    return per.join(known, "store_token", "left").select(
        "store_token",
        "first_sale",
        "last_sale",
        "sales",
        "total_amount",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
    )


def fact_versions(versions: DataFrame) -> DataFrame:
    """Per sale key: number of versions, first and final amount, time and batch date.

    ``versions`` holds the key, ``amount``, ``transaction_time``, ``batch_date``
    and ``first_seq``/``last_seq`` of every history row and accepted line.
    """
    return versions.groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(F.struct("amount", "transaction_time", "batch_date"), "first_seq").alias("_f"),
        F.max_by(F.struct("amount", "transaction_time"), "last_seq").alias("_l"),
    ).select(
        *FACT_KEY,
        "versions",
        F.col("_f.amount").alias("first_amount"),
        F.col("_f.transaction_time").alias("first_time"),
        F.col("_l.amount").alias("final_amount"),
        F.col("_l.transaction_time").alias("final_time"),
        F.col("_f.batch_date").alias("batch_date"),
    )


def fact_versions_per_key(versions: DataFrame) -> DataFrame:
    """Keys delivered more than once, with their first and final amount and time."""
    return (
        fact_versions(versions)
        .where(F.col("versions") >= 2)
        .select(*FACT_KEY, "versions", "first_amount", "first_time", "final_amount", "final_time")
    )


def corrections_moving_day(versions: DataFrame) -> DataFrame:
    """Keys whose final version lies on another calendar day than the first."""
    v = fact_versions(versions).where(F.col("versions") >= 2)
    first_day = F.to_date("first_time")
    final_day = F.to_date("final_time")
    return v.where(~first_day.eqNullSafe(final_day)).select(
        *FACT_KEY,
        first_day.alias("first_day"),
        final_day.alias("final_day"),
        "batch_date",
        (~F.trunc(first_day, "month").eqNullSafe(F.trunc(final_day, "month"))).alias("moved_month"),
    )


def store_rename_history(versions: DataFrame) -> DataFrame:
    """Every change of a store's name between consecutive versions, in arrival order.

    ``versions`` holds store_token, store_name, first_seq, delivery_id and
    line_no for every history row and accepted store line. A store's versions
    number at most its store lines, so one window partition per store is small.
    """
    w = Window.partitionBy("store_token").orderBy("first_seq")
    lagged = versions.select(
        "store_token",
        "delivery_id",
        "line_no",
        F.lag("store_name").over(w).alias("old_name"),
        F.col("store_name").alias("new_name"),
        F.row_number().over(w).alias("_n"),
    )
    return lagged.where((F.col("_n") > 1) & ~F.col("old_name").eqNullSafe(F.col("new_name"))).drop("_n")


def exact_repeated_lines(sale_feed: DataFrame) -> DataFrame:
    """Cell-for-cell repeated sale lines within one delivery."""
    return (
        sale_feed.groupBy("delivery_id", *SALE_CELLS)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line"))
        .where(F.col("copies") >= 2)
    )


def transaction_ids_at_many_stores(facts: DataFrame) -> DataFrame:
    """Transaction ids held by two or more facts (at different stores)."""
    return (
        facts.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("stores"), _money_sum("amount").alias("total_amount"))
        .where(F.col("stores") >= 2)
    )


def redelivered_file_names(sales_files: DataFrame, line_counts: DataFrame, log: DataFrame) -> DataFrame:
    """Sales file names delivered more than once: first delivery, logged counts, later lines.

    ``sales_files``: delivery_id, file_name, run_id of sales deliveries;
    ``line_counts``: delivery_id, lines; ``log``: the batch log after loading.
    """
    f = sales_files.join(line_counts, "delivery_id", "left").withColumn(
        "lines", F.coalesce(F.col("lines"), F.lit(0))
    )
    per = f.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by(F.struct("delivery_id", "lines"), F.struct("run_id", "delivery_id")).alias("_first"),
        F.sum("lines").alias("_all_lines"),
    ).where(F.col("deliveries") >= 2)
    return per.join(log.select("file_name", "total_rows", "valid_rows"), "file_name", "left").select(
        "file_name",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        F.col("_first.delivery_id").alias("first_delivery_id"),
        F.col("total_rows").alias("logged_total_rows"),
        F.col("valid_rows").alias("logged_valid_rows"),
        (F.col("_all_lines") - F.col("_first.lines")).cast("bigint").alias("later_lines"),
    )


def audit_stamps(stores: DataFrame, facts: DataFrame, log: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rows per table split by whether their load stamp equals the run's timestamp."""
    ts = ntz_literal(run_ts)

    def count(df: DataFrame, name: str, stamp: str) -> DataFrame:
        return df.groupBy(F.coalesce(F.col(stamp) == ts, F.lit(False)).alias("stamped")).agg(
            F.count(F.lit(1)).alias("rows")
        ).select(F.lit(name).alias("table_name"), "stamped", "rows")

    return (
        count(stores, "dim_stores", "updated_at")
        .unionByName(count(facts, "fact_sales", "loaded_at"))
        .unionByName(count(log, "sys_batch_log", "processed_at"))
    )


def like_for_like_sales(facts: DataFrame) -> DataFrame:
    """Each month's sales beside those of the same month a year earlier, over stores that sold in both.

    A store counts if it has a fact in both months, whatever the amounts. Sums without any
    amount are null, and so is the ratio then, or where the earlier sum is 0.
    """
    monthly = (
        facts.where(F.col("transaction_time").isNotNull())
        .groupBy("store_token", F.trunc("transaction_time", "month").alias("month"))
        .agg(F.sum("amount").alias("total"))
    )
    earlier = monthly.select("store_token", F.add_months("month", 12).alias("month"), F.col("total").alias("before"))
    sums = monthly.join(earlier, ["store_token", "month"]).groupBy("month").agg(
        F.count(F.lit(1)).alias("stores"),
        F.sum("total").cast(MONEY_SUM_TYPE).alias("total_sales"),
        F.sum("before").cast(MONEY_SUM_TYPE).alias("year_ago_sales"),
    )
    return sums.withColumn("ratio", F.try_divide(F.col("total_sales").cast("double"), F.col("year_ago_sales").cast("double")))


def group_sales_at_sale_time(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly sales per store group, each sale counted for the group its store had on that day.

    ``versions``: store_token, store_group, valid_from (null: always) and first_seq, the
    order of arrival. A sale before a store's first version counts for that version's group;
    sales of unknown stores have a null group.
    """
    dated = versions.withColumn("start", F.coalesce("valid_from", F.lit("0001-01-01").cast("date")))
    spans = dated.groupBy("store_token", "start").agg(F.max(F.struct("first_seq", "store_group")).alias("v"))
    spans = spans.withColumn("until", F.lead("start").over(Window.partitionBy("store_token").orderBy("start")))
    before = dated.groupBy("store_token").agg(F.min("start").alias("until"), F.min(F.struct("first_seq", "store_group")).alias("v"))
    spans = spans.unionByName(before, allowMissingColumns=True).select(
        F.col("store_token").alias("of_store"), F.col("v.store_group").alias("store_group"), "start", "until"
    )
    day = F.to_date("transaction_time")
    daily = (
        facts.where(F.col("transaction_time").isNotNull()).groupBy("store_token", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("total"))
    )
    holds = (F.col("start").isNull() | (F.col("day") >= F.col("start"))) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    return (
        daily.join(spans, (F.col("store_token") == F.col("of_store")) & holds, "left")
        .groupBy(F.trunc("day", "month").alias("month"), "store_group")
        .agg(F.sum("sales").alias("sales"), F.sum("total").cast(MONEY_SUM_TYPE).alias("total_amount"))
    )
