"""The one-pass replay of daily runs against running each daily ingest in turn."""

from __future__ import annotations

import datetime as dt
from tallyspark.operators import history as H
from tallyspark.plans import ingest as I
from tallyspark.sources.warehouse import Warehouse


def test_store_states_are_shuffled_before_they_are_repeated_for_every_run(spark):
    seq = "first_seq struct<run_id:long,file_name:string,delivery_id:long,line_no:long>"
    versions = spark.createDataFrame([], f"store_token string, store_group string, store_name string, updated_at timestamp_ntz, {seq}")
    found = H.store_dimension_by_run(versions, spark.range(3).toDF("run_id"))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("BroadcastNestedLoopJoin") < plan.index("Join", plan.index("BroadcastNestedLoopJoin") + 30)
