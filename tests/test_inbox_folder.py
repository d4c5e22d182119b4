"""Loading a landing folder of real CSV files end to end."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tallyspark.plans import ingest as I
from tallyspark.sources.warehouse import Warehouse

import fixtures as X

# Made-up deliveries: reordered and extra columns, quoted commas and quotes,
# a header-only file, a text file and a file name in capitals.
FILES = {
    "stores_20240131.csv": "store_token,store_name,store_group,terminal_id\n"
    f'{X.st(1)},"Alpha, ""Centro""",G1,7\n'
    f"{X.st(2).upper()},  Beta  ,G2,8\n",
    "sales_20240131.csv": "transaction_id,store_token,amount,transaction_time,receipt_token,user_role\n"
    f'{X.tx(1)},{X.st(1)},"$1,234.50",2024-01-30 10:00:00,r1,Cashier\n'
    f"{X.tx(2)},{X.st(1)},$12.30,2024-01-30 11:00:00,r2,Manager\n"
    f"{X.tx(3)},{X.st(2)},-$5.00,2024-01-31T09:00:00Z,,Cashier\n",
    "sales_20240201_empty.csv": "store_token,transaction_id,receipt_token,transaction_time,amount,user_role\n",
    "notes.txt": "not a delivery\n",
    "Sales_20240131.csv": "store_token,transaction_id,receipt_token,transaction_time,amount,user_role\n"
    f"{X.st(1)},{X.tx(9)},r9,2024-01-30 10:00:00,$1.00,Cashier\n",
}


HEADER = "store_token,transaction_id,receipt_token,transaction_time,amount,user_role\n"


def _deliver(inbox_dir, name, text):
    os.makedirs(inbox_dir, exist_ok=True)
    with open(os.path.join(inbox_dir, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_second_day_corrects_the_first(spark, work):
    # Made-up deliveries: the correction's file name sorts before the first day's.
    from tallyspark.__main__ import folder_inbox

    inbox_dir, wh_dir = os.path.join(work, "inbox"), os.path.join(work, "wh")
    line = f"{X.st(1)},{X.tx(1)},{{}},2024-01-30 10:00:00,{{}},Cashier\n"
    for day, (name, receipt, amount) in enumerate([("sales_20240202.csv", "r1", "$10.00"), ("sales_20240201.csv", "r2", "$99.00")]):
        _deliver(inbox_dir, name, HEADER + line.format(receipt, amount))
        inbox = folder_inbox(spark, inbox_dir, wh_dir)
        assert inbox.sale_feed.count() == 1  # the loaded file is not parsed again
        I.ingest_inbox(spark, inbox, wh_dir, X.empty_history(spark), dt.date(2025, 12, 1 + day), dt.datetime(2025, 12, 1 + day))
    (fact,) = Warehouse(spark, wh_dir).table("fact_sales").collect()
    assert (str(fact.amount), fact.receipt_token, str(fact.loaded_at)) == ("99.00", "r1", "2025-12-01 00:00:00")
