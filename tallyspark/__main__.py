"""Command line: one daily run (ingest the inbox, then write the reports).

    python -m tallyspark --inbox <landing folder> --warehouse <folder> \
        --reports <folder> [--history <tables folder>] [--run-id N] [--as-of YYYY-MM-DD] \
        [--on-error skip_row|reject_file]

``--inbox`` is a folder of delivered CSV files; with ``--tables`` instead, the
listing and line feeds are read from Parquet tables (inbox_files, sale_feed,
store_feed). ``--history`` seeds an empty warehouse from store_history,
fact_history and batch_history.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from tallyspark.plans import ingest as I
from tallyspark.plans.reporting import run_daily
from tallyspark.session import build_session
from tallyspark.sources.inbox_folder import read_inbox_folder
from tallyspark.sources.tables import Inbox, read_history, read_inbox
from tallyspark.sources.warehouse import Warehouse


def folder_inbox(spark: SparkSession, inbox_dir: str, warehouse: str, run_id: int | None = None) -> Inbox:
    """The folder's deliveries that ``warehouse`` has not loaded yet, as its next run sees them.

    Runs are numbered like commits, so a later run's corrections always win.
    """
    wh = Warehouse(spark, warehouse)
    rows = wh.commit_rows()
    if run_id is None:
        run_id = rows[-1]["number"] + 1 if rows else 1
    return read_inbox_folder(spark, inbox_dir, run_id, consumed=I.consumed_deliveries(wh) if rows else None)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="tallyspark", description=__doc__.splitlines()[0])
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--inbox", help="landing folder of delivered CSV files")
    src.add_argument("--tables", help="folder of Parquet tables inbox_files, sale_feed, store_feed")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--reports", required=True)
    p.add_argument("--history", help="folder of Parquet history tables for an empty warehouse")
    p.add_argument("--run-id", type=int, default=None)
    p.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today())
    p.add_argument("--on-error", choices=[I.SKIP_ROW, I.REJECT_FILE], default=I.SKIP_ROW)
    args = p.parse_args(argv)

    spark = build_session()
    run_ts = dt.datetime.now().replace(microsecond=0)
    if args.inbox:
        inbox = folder_inbox(spark, args.inbox, args.warehouse, args.run_id)
    else:
        inbox = read_inbox(spark, args.tables)
    history = read_history(spark, args.history) if args.history else None
    status, reports, _ = run_daily(
        spark, inbox, args.warehouse, history, args.reports, args.as_of, run_ts, args.on_error
    )
    summary = {
        "deliveries": {r["status"]: r["n"] for r in status.groupBy("status").count().withColumnRenamed("count", "n").collect()},
        "reports": [r.asDict() for r in reports.collect()],
    }
    print(json.dumps(summary, default=str))
    spark.stop()


if __name__ == "__main__":
    main()
