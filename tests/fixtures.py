"""Small hand-built inboxes for the pipeline tests.

Store and transaction ids, names and amounts are made up for the tests.
``stN`` / ``txN`` stand for fixed UUIDs.
"""

from __future__ import annotations

import datetime as dt

from tallyspark.schemas import DIM_SCHEMA, FACT_SCHEMA, LOG_SCHEMA, SALE_CELLS, STORE_CELLS
from tallyspark.sources.tables import History, Inbox


def st(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def tx(n: int) -> str:
    return f"11111111-0000-4000-8000-{n:012d}"


FILES_SCHEMA = (
    "delivery_id bigint, path string, file_name string, size_bytes bigint, "
    "modified_at timestamp_ntz, run_id bigint, header array<string>"
)
SALE_FEED_SCHEMA = "delivery_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in SALE_CELLS)
STORE_FEED_SCHEMA = "delivery_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in STORE_CELLS)


def inbox(spark, files, sales, stores) -> Inbox:
    """files: (delivery_id, file_name, run_id); sales/stores: (delivery_id, line_no, *cells)."""
    rows = [
        (d, f"/landing/r00/inbox/{name}", name, 100, dt.datetime(2024, 1, 1) + dt.timedelta(days=r), r,
         SALE_CELLS if "sales" in name and "stores" not in name else STORE_CELLS)
        for d, name, r in files
    ]
    return Inbox(
        spark.createDataFrame(rows, FILES_SCHEMA),
        spark.createDataFrame(sales, SALE_FEED_SCHEMA),
        spark.createDataFrame(stores, STORE_FEED_SCHEMA),
    )


def empty_history(spark) -> History:
    return History(
        spark.createDataFrame([], DIM_SCHEMA),
        spark.createDataFrame([], FACT_SCHEMA),
        spark.createDataFrame([], LOG_SCHEMA),
    )


def three_runs(spark) -> Inbox:
    """Merges over three runs; run 3 delivers run 2's sales file name again."""
    files = [
        (1, "stores_20240131.csv", 1),
        (2, "sales_20240131.csv", 1),
        (3, "stores_20240201.csv", 2),
        (4, "sales_20240201.csv", 2),
        (5, "sales_20240201.csv", 3),
    ]
    stores = [
        (1, 1, "G1", st(1), "Alpha"),
        (1, 2, "G1", st(2), "Beta"),
        (1, 3, "G2", st(3), "Gamma"),
        (1, 4, "G9", st(1), "Alpha Two"),
        (3, 1, "G7", st(2), "Beta Two"),
    ]
    sales = [
        (2, 1, st(1), tx(1), "r1", "2024-01-30 09:00:00", "$10.00", "Cashier"),
        (2, 2, st(1), tx(2), "r2", "2024-01-31 09:00:00", "$20.00", "Cashier"),
        (2, 3, st(2), tx(1), "r3", "2024-01-31 10:00:00", "$25.00", "Manager"),
        (2, 4, st(1), tx(2), "r4", "2024-01-31 08:00:00", "$25.00", "Manager"),
        (2, 5, st(3), tx(3), "r5", "2024-01-31 12:00:00", "$1,234.50", "Cashier"),
        (2, 6, st(9), tx(4), "r6", "2024-01-31 13:00:00", "$1.005", "Cashier"),
        (2, 7, st(3), tx(5), "r7", "2024-01-31 14:00:00", "-$5.00", "Cashier"),
        (4, 1, st(1), tx(1), "r8", "2024-02-01 08:00:00", "$12.00", "Manager"),
        (4, 2, st(2), tx(6), "r9", "2024-02-02 08:00:00", "$8.00", "Cashier"),
        (4, 3, st(2), tx(7), "r10", "2024-02-02 09:00:00", "abc", "Cashier"),
        (5, 1, st(2), tx(6), "r11", "2024-02-02 08:00:00", "$9.00", "Manager"),
    ]
    return inbox(spark, files, sales, stores)


EXPECTED_STORES = {
    (st(1), "G1", "Alpha Two"),
    (st(2), "G1", "Beta Two"),
    (st(3), "G2", "Gamma"),
}

EXPECTED_FACTS = {
    (st(1), tx(1), "r1", dt.datetime(2024, 2, 1, 8), "12.00", "Cashier", dt.date(2024, 1, 31)),
    (st(1), tx(2), "r2", dt.datetime(2024, 1, 31, 8), "25.00", "Cashier", dt.date(2024, 1, 31)),
    (st(2), tx(1), "r3", dt.datetime(2024, 1, 31, 10), "25.00", "Manager", dt.date(2024, 1, 31)),
    (st(2), tx(6), "r9", dt.datetime(2024, 2, 2, 8), "9.00", "Cashier", dt.date(2024, 2, 1)),
    (st(3), tx(5), "r7", dt.datetime(2024, 1, 31, 14), "-5.00", "Cashier", dt.date(2024, 1, 31)),
    (st(9), tx(4), "r6", dt.datetime(2024, 1, 31, 13), "1.01", "Cashier", dt.date(2024, 1, 31)),
}

EXPECTED_BATCHES = [
    (dt.date(2024, 2, 1), 3, 2, 1),
    (dt.date(2024, 1, 31), 7, 6, 1),
]

EXPECTED_DAILY = [
    (dt.date(2024, 2, 2), 1, "9.00", 9.0, "21.00"),
    (dt.date(2024, 2, 1), 1, "12.00", 12.0, "12.00"),
    (dt.date(2024, 1, 31), 4, "46.01", 11.5025, "46.01"),
]

EXPECTED_TOP = [
    (dt.date(2024, 2, 2), 1, "9.00", st(2), "Beta Two"),
    (dt.date(2024, 2, 1), 1, "12.00", st(1), "Alpha Two"),
    (dt.date(2024, 1, 31), 1, "25.00", st(1), "Alpha Two"),
    (dt.date(2024, 1, 31), 1, "25.00", st(2), "Beta Two"),
    (dt.date(2024, 1, 31), 2, "-5.00", st(3), "Gamma"),
]
