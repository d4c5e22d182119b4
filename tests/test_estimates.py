"""Sketch estimates against exact answers, and the models against brute force."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tallyspark.operators import models as ML


def _sales(spark, rows):
    """Facts from (store, transaction, day, amount), all rung up by a cashier at ten."""
    facts = spark.createDataFrame([(s, str(t), f"{d} 10:00:00", float(a)) for s, t, d, a in rows], "store_token string, transaction_id string, t string, amount double")
    return facts.select(
        "store_token", "transaction_id", F.col("t").cast("timestamp_ntz").alias("transaction_time"),
        F.col("amount").cast("decimal(12,2)").alias("amount"), F.lit("Cashier").alias("user_role"),
    )


def test_forecast_of_new_closed_and_sunday_closed_stores(spark):
    # Made-up sales up to Sunday 2024-03-31: a store a week old, one that never opens on Sunday, one closed in January.
    days = [d.date() for d in pd.date_range("2024-01-01", "2024-03-31")]
    rows = [("new", i, d, 70) for i, d in enumerate(days[-7:])]
    rows += [("weekdays", i, d, 60) for i, d in enumerate(days) if d.weekday() != 6]
    rows += [("closed", i, d, 50) for i, d in enumerate(days[:14])]
    got = ML.daily_sales_forecast(_sales(spark, rows), horizon_days=7).toPandas()
    assert sorted(set(got.forecast_date.astype(str))) == [f"2024-04-0{i}" for i in range(1, 8)]
    of = lambda store: [float(x) for x in got[got.store_token == store].sort_values("forecast_date").forecast_amount]
    assert of("new") == [70.0] * 7
    assert of("weekdays") == [60.0] * 6 + [0.0]
    assert max(of("closed")) < 15


def test_outlier_in_a_small_group(spark):
    # Made-up sales: the odd one is the store's only Tuesday sale, so the whole store judges it.
    rows = [("s1", i, "2024-01-01", 10 + i % 3) for i in range(20)] + [("s1", "big", "2024-01-02", 90)]
    flagged = ML.amount_anomaly_flags(_sales(spark, rows)).collect()
    assert [(r.transaction_id, r.group_sales) for r in flagged] == [("big", 20)]


def test_anomaly_flags_brute_force(spark):
    # Made-up amounts: one store and role, twenty ordinary sales on Mondays and one outlier.
    rows = [("s1", f"t{i}", "2024-01-01 10:00:00", 10.0 + (i % 3), "Cashier") for i in range(20)]
    rows.append(("s1", "big", "2024-01-08 10:00:00", 500.0, " cashier "))
    facts = spark.createDataFrame(
        rows, "store_token string, transaction_id string, t string, amount double, user_role string"
    ).select(
        "store_token", "transaction_id", F.col("t").cast("timestamp_ntz").alias("transaction_time"),
        F.col("amount").cast("decimal(12,2)").alias("amount"), "user_role",
    )
    flagged = [r.transaction_id for r in ML.amount_anomaly_flags(facts).collect()]
    amounts = pd.Series([r[3] for r in rows])
    z = (amounts - amounts.mean()) / amounts.std()
    assert flagged == [rows[i][1] for i in range(len(rows)) if abs(z[i]) > 3]
