"""End-to-end loads of hand-built inboxes: merges, batch log, reports, modes,
restart after a stop, replay by runs and streaming."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fixtures as X
from tallyspark.operators import reports as R
from tallyspark.plans import ingest as I
from tallyspark.sources import warehouse as W

AS_OF = dt.date(2025, 12, 1)
RUN_TS = dt.datetime(2025, 12, 1)


def facts_of(wh):
    return {
        (r.store_token, r.transaction_id, r.receipt_token, r.transaction_time, str(r.amount), r.user_role, r.batch_date)
        for r in wh.table("fact_sales").collect()
    }


def stores_of(wh):
    return {(r.store_token, r.store_group, r.store_name) for r in wh.table("dim_stores").collect()}


def reports_of(wh):
    facts, stores, log = wh.table("fact_sales"), wh.table("dim_stores"), wh.table("sys_batch_log")
    batches = [tuple(r)[1:] for r in R.report_batch_summary(log, AS_OF).collect()]
    daily = [
        (r.transaction_date, r.active_stores, str(r.total_sales), r.avg_sales, str(r.mtd_sales_accumulated))
        for r in R.report_daily_sales(facts, AS_OF).collect()
    ]
    top = [(r.t_date, r.rnk, str(r.total), r.store_token, r.store_name) for r in R.report_top_stores(facts, stores, AS_OF).collect()]
    return batches, daily, top


def check_expected(wh):
    assert stores_of(wh) == X.EXPECTED_STORES
    assert facts_of(wh) == X.EXPECTED_FACTS
    batches, daily, top = reports_of(wh)
    assert batches == X.EXPECTED_BATCHES
    assert daily == X.EXPECTED_DAILY
    assert top == X.EXPECTED_TOP


def test_three_runs_one_by_one(spark, work):
    inbox = X.three_runs(spark)
    for run in (1, 2, 3):
        I.ingest_inbox(spark, inbox, work, X.empty_history(spark), AS_OF, RUN_TS, run_id=run)
    check_expected(W.Warehouse(spark, work))


def test_one_run_equals_three(spark, work):
    status = I.ingest_inbox(spark, X.three_runs(spark), work, X.empty_history(spark), AS_OF, RUN_TS)
    check_expected(W.Warehouse(spark, work))
    rows = {r.delivery_id: (r.kind, r.status, r.total_rows, r.valid_rows) for r in status.collect()}
    assert rows[2] == ("sales", "loaded", 7, 6)
    assert rows[5] == ("sales", "loaded", 1, 1)
    assert rows[1] == ("stores", "loaded", 4, 4)


def test_replay_by_runs_equals_expected(spark, work):
    wh = I.replay_runs(spark, X.three_runs(spark), work, X.empty_history(spark))
    assert stores_of(wh) == X.EXPECTED_STORES
    assert facts_of(wh) == X.EXPECTED_FACTS
    stamps = {r.transaction_id: r.loaded_at for r in wh.table("fact_sales").collect() if r.store_token == X.st(2)}
    assert stamps[X.tx(6)] == dt.datetime(2023, 1, 3, 6)


def test_rerun_changes_nothing(spark, work):
    inbox = X.three_runs(spark)
    I.ingest_inbox(spark, inbox, work, X.empty_history(spark), AS_OF, RUN_TS)
    wh = W.Warehouse(spark, work)
    before = len(wh.commit_rows())
    I.ingest_inbox(spark, inbox, work, X.empty_history(spark), AS_OF, RUN_TS)
    assert len(wh.commit_rows()) == before
    check_expected(wh)


def test_restart_after_stop_before_commit(spark, work, monkeypatch):
    inbox = X.three_runs(spark)
    original = W.Warehouse.write_markers
    calls = {"n": 0}

    def stop_on_second(self, rows):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped before the commit marker")
        return original(self, rows)

    monkeypatch.setattr(W.Warehouse, "write_markers", stop_on_second)
    with pytest.raises(RuntimeError):
        I.ingest_inbox(spark, inbox, work, X.empty_history(spark), AS_OF, RUN_TS)
    monkeypatch.setattr(W.Warehouse, "write_markers", original)
    status = I.ingest_inbox(spark, inbox, work, X.empty_history(spark), AS_OF, RUN_TS)
    check_expected(W.Warehouse(spark, work))
    assert status.where(F.col("status") == "loaded").count() == 5


def test_partial_then_rest(spark, work):
    inbox = X.three_runs(spark)
    I.ingest_inbox(spark, inbox, work, X.empty_history(spark), AS_OF, RUN_TS, run_id=1)
    I.ingest_inbox(spark, inbox, work, X.empty_history(spark), AS_OF, RUN_TS)
    check_expected(W.Warehouse(spark, work))


def test_reject_file_mode(spark, work):
    bad = X.inbox(
        spark,
        [(1, "sales_20240131.csv", 1), (2, "sales_20240201.csv", 1)],
        [
            (1, 1, X.st(1), X.tx(1), "r1", "2024-01-30 09:00:00", "$10.00", "Cashier"),
            (1, 2, X.st(1), X.tx(2), "r2", "2024-02-30 09:00:00", "$10.00", "Cashier"),
            (1, 3, X.st(1), X.tx(3), "r3", "2024-01-30 09:00:00", "abc", "Cashier"),
            (2, 1, X.st(2), X.tx(4), "r4", "2024-01-31 09:00:00", "$5.00", "Cashier"),
            (2, 2, X.st(2), X.tx(5), "r5", "2024-01-31 09:00:00", "x", "Cashier"),
        ],
        [],
    )
    status = I.ingest_inbox(spark, bad, work, X.empty_history(spark), AS_OF, RUN_TS, on_error=I.REJECT_FILE)
    rows = {r.delivery_id: (r.status, r.total_rows, r.valid_rows, r.invalid_rows) for r in status.collect()}
    assert rows == {1: ("rejected", 3, 1, 2), 2: ("loaded", 2, 1, 1)}
    wh = W.Warehouse(spark, work)
    assert {r.transaction_id for r in wh.table("fact_sales").collect()} == {X.tx(4)}
    assert [r.file_name for r in wh.table("sys_batch_log").collect()] == ["sales_20240201.csv"]
    pending = I.pending_deliveries(wh, bad.files).collect()
    assert [r.delivery_id for r in pending] == [1]
    q = I.quarantine(wh).collect()
    assert sorted((r.delivery_id, r.line_no, r.fault) for r in q) == [
        (1, 2, "bad_time"), (1, 3, "amount_not_number"), (2, 2, "amount_not_number"),
    ]
    # A retry rejects the delivery again but keeps its quarantined lines once.
    I.ingest_inbox(spark, bad, work, X.empty_history(spark), AS_OF, RUN_TS, on_error=I.REJECT_FILE)
    assert I.quarantine(wh).count() == 3


def test_odd_files(spark, work):
    odd = X.inbox(
        spark,
        [
            (1, "sales_20240131.csv", 1), (2, "sales_20240131_v2.csv", 1), (3, "sales.csv", 1),
            (4, "stores_sales_20240131.csv", 1), (5, "Sales_20240131.csv", 1), (6, "notes.txt", 1),
            (7, "sales_20240131_empty.csv", 1),
        ],
        [
            (1, 1, X.st(1), X.tx(1), "r1", "2024-01-30 09:00:00", "$10.00", "Cashier"),
            (2, 1, X.st(1), X.tx(2), "r2", "2024-01-30 09:00:00", None, "Cashier"),
            (3, 1, X.st(1), X.tx(3), "r3", "2024-01-30 09:00:00", "$1.00", "Cashier"),
            (5, 1, X.st(1), X.tx(4), "r4", "2024-01-30 09:00:00", "$1.00", "Cashier"),
        ],
        [(4, 1, "G1", X.st(1).upper(), "One")],
    )
    status = I.ingest_inbox(spark, odd, work, X.empty_history(spark), AS_OF, RUN_TS)
    rows = {r.delivery_id: (r.kind, r.status, r.batch_date, r.total_rows, r.valid_rows) for r in status.collect()}
    jan31 = dt.date(2024, 1, 31)
    assert rows[1] == ("sales", "loaded", jan31, 1, 1)
    assert rows[2] == ("sales", "loaded", jan31, 1, 0)
    assert rows[3] == ("sales", "loaded", AS_OF, 1, 1)
    assert rows[4] == ("stores", "loaded", None, 1, 1)
    assert rows[5] == ("ignored", "ignored", None, None, None)
    assert rows[6] == (None, "not_picked", None, None, None)
    assert rows[7] == ("sales", "loaded", jan31, 0, 0)
    wh = W.Warehouse(spark, work)
    assert {r.transaction_id for r in wh.table("fact_sales").collect()} == {X.tx(1), X.tx(3)}
    assert stores_of(wh) == {(X.st(1), "G1", "One")}
    log = {r.file_name: (r.total_rows, r.valid_rows, r.invalid_rows) for r in wh.table("sys_batch_log").collect()}
    assert log == {
        "sales_20240131.csv": (1, 1, 0),
        "sales_20240131_v2.csv": (1, 0, 1),
        "sales.csv": (1, 1, 0),
        "sales_20240131_empty.csv": (0, 0, 0),
    }
