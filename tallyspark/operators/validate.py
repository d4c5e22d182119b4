"""Routing of deliveries and line-level validation of sales and store lines.

A delivery is one listed file; its lines arrive as rows of all-text cells bound
to column names. Validation gives each line its first fault (or none) and the
cleaned values of accepted lines. All checks are built-in column expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import cleaning as C
from tallyspark.schemas import SALE_CELLS, STORE_CELLS

# Fault codes in the order they are checked; a line gets the first that applies.
# An 'invalid' fault only skips the line; a 'fatal' one also rejects the
# delivery in strict mode.
SALE_FAULTS_INVALID = ["amount_not_number"]
SALE_FAULTS_FATAL = [
    "bad_store_token",
    "bad_transaction_id",
    "bad_time",
    "amount_overflow",
    "long_receipt",
    "long_role",
]
STORE_FAULTS = ["bad_store_token", "long_group", "long_name"]


def route_deliveries(files: DataFrame) -> DataFrame:
    """One row per listed file: delivery_id, file_name, picked, kind."""
    return files.select(
        "delivery_id",
        "file_name",
        C.is_picked("file_name").alias("picked"),
        C.file_kind("file_name").alias("kind"),
    )


def with_run_dates(files: DataFrame, as_of: Column | dt.date) -> DataFrame:
    """Adds kind and, for sales deliveries, the batch date (``as_of`` may be a column)."""
    kind = C.file_kind("file_name")
    return files.withColumn("kind", kind).withColumn(
        "batch_date",
        F.when(kind == "sales", C.batch_date_from_name("file_name", as_of)),
    )


def line_seq() -> Column:
    """Arrival order of a line: (run_id, file_name, delivery_id, line_no)."""
    return F.struct(
        F.col("run_id").cast("bigint").alias("run_id"),
        F.col("file_name").alias("file_name"),
        F.col("delivery_id").cast("bigint").alias("delivery_id"),
        F.col("line_no").cast("bigint").alias("line_no"),
    )


def check_sale_lines(lines: DataFrame) -> DataFrame:
    """Validates sale lines.

    Input: ``delivery_id``, ``line_no`` and the six raw sale cells (other
    columns are kept). Output adds ``fault``, ``fault_class`` and the cleaned
    cells ``c_store_token``, ``c_transaction_id``, ``c_receipt_token``,
    ``c_transaction_time``, ``c_amount``, ``c_user_role`` (null when faulty).
    """
    # Staged projections: each cleaned cell is computed once and then referenced
    # by name, so the fault chain below does not repeat the regex work.
    staged = lines.select(
        "*",
        *[C.missing_to_null(F.col(c)).alias(f"_m_{c}") for c in SALE_CELLS],
    ).select(
        "*",
        C.normalize_uuid("_m_store_token").alias("_store"),
        C.normalize_uuid("_m_transaction_id").alias("_txn"),
        C.parse_timestamp("_m_transaction_time").alias("_time"),
        C.amount_text("_m_amount").alias("_amount_text"),
        F.col("_m_receipt_token").alias("_receipt"),
        F.col("_m_user_role").alias("_role"),
    )
    staged = staged.withColumn("_amount", C.amount_from_text(F.col("_amount_text")))
    staged = staged.withColumn(
        "_amount_status", C.amount_status_from(F.col("_amount_text"), F.col("_amount"))
    )
    fault = (
        F.when(F.col("_amount_status") == "not_number", F.lit("amount_not_number"))
        .when(F.col("_store").isNull(), F.lit("bad_store_token"))
        .when(F.col("_txn").isNull(), F.lit("bad_transaction_id"))
        .when(F.col("_time").isNull(), F.lit("bad_time"))
        .when(F.col("_amount_status") == "overflow", F.lit("amount_overflow"))
        .when(C.receipt_too_long("_receipt"), F.lit("long_receipt"))
        .when(C.role_too_long("_role"), F.lit("long_role"))
    )
    staged = staged.withColumn("fault", fault).withColumn(
        "fault_class",
        F.when(F.col("fault") == "amount_not_number", F.lit("invalid")).when(
            F.col("fault").isNotNull(), F.lit("fatal")
        ),
    )
    ok = F.col("fault").isNull()
    out = staged.select(
        *[c for c in lines.columns],
        "fault",
        "fault_class",
        F.when(ok, F.col("_store")).alias("c_store_token"),
        F.when(ok, F.col("_txn")).alias("c_transaction_id"),
        F.when(ok, F.col("_receipt")).alias("c_receipt_token"),
        F.when(ok, F.col("_time")).alias("c_transaction_time"),
        F.when(ok, F.col("_amount")).alias("c_amount"),
        F.when(ok, F.col("_role")).alias("c_user_role"),
    )
    return out


def check_store_lines(lines: DataFrame) -> DataFrame:
    """Validates store lines; every store fault is fatal.

    Output adds ``fault``, ``fault_class`` and ``c_store_token``,
    ``c_store_group``, ``c_store_name`` (null when faulty).
    """
    m = {c: C.missing_to_null(F.col(c)) for c in STORE_CELLS}
    staged = lines.select(
        "*",
        C.normalize_uuid(m["store_token"]).alias("_store"),
        m["store_group"].alias("_group"),
        m["store_name"].alias("_name"),
    )
    fault = (
        F.when(F.col("_store").isNull(), F.lit("bad_store_token"))
        .when(C.group_too_long("_group"), F.lit("long_group"))
        .when(C.name_too_long("_name"), F.lit("long_name"))
    )
    staged = staged.withColumn("fault", fault).withColumn(
        "fault_class", F.when(F.col("fault").isNotNull(), F.lit("fatal"))
    )
    ok = F.col("fault").isNull()
    return staged.select(
        *[c for c in lines.columns],
        "fault",
        "fault_class",
        F.when(ok, F.col("_store")).alias("c_store_token"),
        F.when(ok, F.col("_group")).alias("c_store_group"),
        F.when(ok, F.col("_name")).alias("c_store_name"),
    )


def lines_of_kind(files: DataFrame, feed: DataFrame, kind: str) -> DataFrame:
    """Feed lines of the deliveries routed as ``kind``, with their delivery columns.

    ``files`` must carry ``delivery_id``, ``file_name`` and ``kind`` (plus any run
    attributes to keep). The join is left to adaptive execution: it becomes a
    broadcast only when the delivery list is measured to be small.
    """
    routed = files.where(F.col("kind") == kind)
    return feed.join(routed, "delivery_id", "inner")


def validate_sale_rows(files: DataFrame, sale_feed: DataFrame) -> DataFrame:
    """One row per sale line of a sales delivery, with its fault and cleaned values."""
    routed = route_deliveries(files).select("delivery_id", "kind")
    checked = check_sale_lines(lines_of_kind(routed, sale_feed, "sales"))
    return checked.select(
        "delivery_id",
        "line_no",
        "fault",
        "fault_class",
        F.col("c_store_token").alias("store_token"),
        F.col("c_transaction_id").alias("transaction_id"),
        F.col("c_receipt_token").alias("receipt_token"),
        F.col("c_transaction_time").alias("transaction_time"),
        F.col("c_amount").alias("amount"),
        F.col("c_user_role").alias("user_role"),
    )


def validate_store_rows(files: DataFrame, store_feed: DataFrame) -> DataFrame:
    """One row per store line of a stores delivery, with its fault and cleaned values."""
    routed = route_deliveries(files).select("delivery_id", "kind")
    checked = check_store_lines(lines_of_kind(routed, store_feed, "stores"))
    return checked.select(
        "delivery_id",
        "line_no",
        "fault",
        F.col("c_store_token").alias("store_token"),
        F.col("c_store_group").alias("store_group"),
        F.col("c_store_name").alias("store_name"),
    )


def sale_raw_cells() -> Column:
    return F.array(*[F.col(c) for c in SALE_CELLS])


def store_raw_cells() -> Column:
    return F.array(*[F.col(c) for c in STORE_CELLS])


def quarantine_rows(files: DataFrame, sale_feed: DataFrame, store_feed: DataFrame) -> DataFrame:
    """Every rejected sale or store line with its raw cells, fault and file name."""
    routed = route_deliveries(files).select("delivery_id", "file_name", "kind")
    sales = check_sale_lines(lines_of_kind(routed, sale_feed, "sales")).where(
        F.col("fault").isNotNull()
    )
    stores = check_store_lines(lines_of_kind(routed, store_feed, "stores")).where(
        F.col("fault").isNotNull()
    )
    cols = ["source", "delivery_id", "line_no", "file_name", "fault", "fault_class", "raw"]
    return sales.select(
        F.lit("sale").alias("source"), "*", sale_raw_cells().alias("raw")
    ).select(cols).unionByName(
        stores.select(F.lit("store").alias("source"), "*", store_raw_cells().alias("raw")).select(cols)
    )


def delivery_line_stats(checked: DataFrame) -> DataFrame:
    """Per delivery: total, accepted, invalid-class and fatal-class line counts.

    Partial aggregation runs before the shuffle, so a very large delivery costs
    one row per map task.
    """
    return checked.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("fault").isNull()).alias("valid_rows"),
        F.count_if(F.col("fault_class") == "invalid").alias("invalid_class_lines"),
        F.count_if(F.col("fault_class") == "fatal").alias("fatal_lines"),
        F.min_by("fault", F.when(F.col("fault_class") == "fatal", F.col("line_no"))).alias(
            "first_fault"
        ),
    )
