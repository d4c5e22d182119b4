"""Runs write only the key buckets they touch, and deliveries can be taken back; made-up inboxes."""

from __future__ import annotations

import datetime as dt

import fixtures as X
from tallyspark.plans import ingest as I
from tallyspark.sources import warehouse
from tallyspark.sources.warehouse import Warehouse

DAY, NOW = dt.date(2025, 12, 1), dt.datetime(2025, 12, 1)


def _rows(wh, table):
    return sorted(map(str, wh.table(table).collect()))


def test_one_changed_sale_writes_one_bucket(spark, work):
    sale = lambda delivery, n, amount: (delivery, n, X.st(n), X.tx(n), "r", "2024-01-30 09:00:00", amount, "Cashier")
    files = [(1, "sales_20240131.csv", 1), (2, "sales_20240201.csv", 2)]
    inbox = X.inbox(spark, files, [*(sale(1, n, "$1.00") for n in range(1, 60)), sale(2, 7, "$2.00")], [])
    wh = Warehouse(spark, work, fact_buckets=8)
    for run in (1, 2):
        I.ingest_inbox(spark, inbox, wh, X.empty_history(spark), DAY, NOW, run_id=run)
    first, second = (wh.version(r["commit"])["fact_sales"] for r in wh.commit_rows()[1:])
    assert len(second) == 8 and sum(first[b] != second[b] for b in second) == 1
    amounts = {r.transaction_id: str(r.amount) for r in wh.table("fact_sales").collect()}
    assert len(amounts) == 59 and amounts.pop(X.tx(7)) == "2.00" and set(amounts.values()) == {"1.00"}


def test_taken_back_runs_leave_no_trace_and_load_again(spark, work):
    inbox, history = X.three_runs(spark), X.empty_history(spark)
    wh = Warehouse(spark, work)
    states = []
    for run in (1, 2, 3):
        I.ingest_inbox(spark, inbox, wh, history, DAY, NOW, run_id=run)
        states.append([_rows(wh, t) for t in ("fact_sales", "dim_stores", "sys_batch_log")])
    bad = I.quarantine(wh).count()
    I.roll_back(wh, 1, NOW)
    assert [_rows(wh, t) for t in ("fact_sales", "dim_stores", "sys_batch_log")] == states[0]
    assert I.quarantine(wh).count() < bad
    commits = len(wh.commit_rows())
    I.roll_back(wh, 1, NOW)
    assert len(wh.commit_rows()) == commits  # nothing left to take back
    I.ingest_inbox(spark, inbox, wh, history, DAY, NOW)
    assert [_rows(wh, t) for t in ("fact_sales", "dim_stores", "sys_batch_log")] == states[2]
    assert I.quarantine(wh).count() == bad

    # the sale's first row came from delivery 4; without it, the row of delivery 5 takes its place
    I.take_back(wh, spark.createDataFrame([(4,)], "delivery_id long"), I.WITHDRAWN, NOW)
    (left,) = [r for r in wh.table("fact_sales").collect() if r.transaction_id == X.tx(6)]
    assert (left.receipt_token, left.user_role) == ("r11", "Manager")
    I.ingest_inbox(spark, inbox, wh, history, DAY, NOW)
    assert X.tx(6) in str(_rows(wh, "fact_sales")) and "r9" not in str(_rows(wh, "fact_sales"))


def test_taking_back_joins_no_sale_by_its_key(spark, work, monkeypatch):
    inbox, wh = X.three_runs(spark), Warehouse(spark, work)
    I.ingest_inbox(spark, inbox, wh, X.empty_history(spark), DAY, NOW)
    plans, write = [], Warehouse.write_buckets
    monkeypatch.setattr(Warehouse, "write_buckets", lambda self, rows, *a: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or write(self, rows, *a))
    I.roll_back(wh, 1, NOW)
    joins = [line for plan in plans for line in plan.splitlines() if "Join " in line]
    assert joins and not [line for line in joins if "transaction_id" in line]


def test_large_buckets_are_merged_by_several_tasks(spark, work, monkeypatch):
    monkeypatch.setattr(warehouse, "TASK_ROWS", 20)
    monkeypatch.setattr(I, "TASK_ROWS", 20)  # the corrections of sale 1 make up most lines, and are folded first
    sale = lambda n, line, amount: (1, line, X.st(n), X.tx(n), "r", "2024-01-30 09:00:00", amount, "Cashier")
    lines = [sale(n, n, "$1.00") for n in range(1, 201)] + [sale(1, 200 + n, f"${n}.00") for n in range(1, 301)]
    wh = Warehouse(spark, work, fact_buckets=2)
    I.ingest_inbox(spark, X.inbox(spark, [(1, "sales_20240131.csv", 1)], lines, []), wh, X.empty_history(spark), DAY, NOW)
    amounts = {r.transaction_id: str(r.amount) for r in wh.table("fact_sales").collect()}
    assert len(amounts) == wh.table("fact_sales").count() == 200 and amounts[X.tx(1)] == "300.00"
    files = wh.snapshot("fact_sales").inputFiles()
    assert len(files) > 2 * len(wh.version(wh.commit_rows()[-1]["commit"])["fact_sales"])
    assert max(spark.read.parquet(f).count() for f in files) <= 40
