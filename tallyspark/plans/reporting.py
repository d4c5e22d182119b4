"""Writing the three reports from a loaded warehouse, and the whole daily run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import reports as R
from tallyspark.plans import ingest as I
from tallyspark.sources.report_csv import read_report, write_report
from tallyspark.sources.tables import History, Inbox
from tallyspark.sources.warehouse import Warehouse

REPORT_NAMES = ("output_1_batches", "output_2_daily_sales", "output_3_top_stores")


def build_report(wh: Warehouse, name: str, as_of: dt.date) -> DataFrame:
    if name == "output_1_batches":
        return R.report_batch_summary(wh.table("sys_batch_log"), as_of)
    if name == "output_2_daily_sales":
        return R.report_daily_sales(wh.table("fact_sales"), as_of)
    return R.report_top_stores(wh.table("fact_sales"), wh.table("dim_stores"), as_of)


def write_reports(spark: SparkSession, wh: Warehouse, reports_dir: str, as_of: dt.date) -> DataFrame:
    """Writes the three reports as CSV folders; one status row per report.

    A report that cannot be built or written is marked 'failed' with its error and
    the others are still written. ``rows`` is the number of data rows read back from
    the written folder. Top stores has no row limit, so it may fill several files, in
    order.
    """
    results = []
    for name in REPORT_NAMES:
        try:
            df = build_report(wh, name, as_of)
            path = write_report(df, reports_dir, name, single_file=name != "output_3_top_stores")
            results.append((name, "written", read_report(spark, path, df.schema).count(), path, None))
        except Exception as e:  # one report's failure must not stop the others
            results.append((name, "failed", None, None, f"{type(e).__name__}: {e}"))
    return spark.createDataFrame(
        results, "report string, status string, rows bigint, path string, error string"
    )


def run_daily(
    spark: SparkSession,
    inbox: Inbox,
    warehouse: str,
    history: History | None,
    reports_dir: str,
    as_of: dt.date,
    run_ts: dt.datetime,
    on_error: str = I.SKIP_ROW,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ingest, then write the reports. Returns (delivery status, report status,
    daily sales report). An ingestion error stops the run before any report."""
    status = I.ingest_inbox(spark, inbox, warehouse, history, as_of, run_ts, on_error)
    wh = Warehouse(spark, warehouse)
    report_status = write_reports(spark, wh, reports_dir, as_of)
    return status, report_status, R.report_daily_sales(wh.table("fact_sales"), as_of)
