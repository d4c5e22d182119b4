"""Plan shape checks and results that must not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tallyspark.operators.history import day_states
from tallyspark.operators.models import amount_anomaly_flags


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_states_shuffle_short_keys(spark, data_dir):
    seq = F.struct(F.lit(1).alias("run_id"))
    facts = spark.read.parquet(f"{data_dir}/sf0.001/fact_history.parquet").withColumn("last_seq", seq)
    assert "unhex" in plan_text(day_states(facts))


def test_anomaly_flags_do_not_sort_sales(spark, data_dir):
    facts = spark.read.parquet(f"{data_dir}/sf0.001/fact_history.parquet")
    assert "ShuffledHashJoin" in plan_text(amount_anomaly_flags(facts))


def test_shuffle_partitions_scale_with_input():
    from tallyspark.session import shuffle_partitions_for

    assert shuffle_partitions_for(1 << 20) == 16
    assert shuffle_partitions_for(10 * (1 << 40)) == 20480
    assert shuffle_partitions_for(100 * (1 << 40)) == 100_000
