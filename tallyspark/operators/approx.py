"""Sketch-based estimates: distinct counts, quantiles and heavy hitters.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``), which
aggregate partially per task and merge after the shuffle; below a few hundred
distinct values the sketch keeps its items as a list, so small counts come out
exact. Quantiles use Spark's ``percentile_approx`` summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.schemas import AMOUNT_TYPE

# log2 of the HLL register count: 2^14 registers give about 0.8% relative
# standard error.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_active_stores_daily(facts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per day: estimated distinct stores and the exact number of facts."""
    daily = facts.where(F.col("transaction_time").isNotNull()).groupBy(
        F.to_date("transaction_time").alias("transaction_date")
    ).agg(
        F.hll_sketch_agg("store_token", lg_k).alias("_sketch"),
        F.count(F.lit(1)).alias("sales"),
    )
    return daily.select(
        "transaction_date",
        F.hll_sketch_estimate("_sketch").cast("double").alias("active_stores_est"),
        "sales",
    )


def approx_daily_amount_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day: the median, 90th and 99th percentile of amounts, and the number of facts."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    daily = facts.where(F.col("transaction_time").isNotNull()).groupBy(
        F.to_date("transaction_time").alias("transaction_date")
    ).agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
    return daily.select(
        "transaction_date",
        "sales",
        *[F.col("_q")[i].cast(AMOUNT_TYPE).alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def top_stores_by_lines(accepted_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stores sending at least ``min_share`` of all accepted lines.

    One pass: line counts per store are combined inside each task before the
    shuffle, so the shuffle carries one row per (task, store) whatever the skew.
    The total comes from the same per-store counts.
    """
    per = accepted_lines.groupBy("store_token").agg(F.count(F.lit(1)).alias("lines_est"))
    n = per.agg(F.sum("lines_est")).first()[0] or 0
    result = per.where(F.col("lines_est") >= F.lit(n * min_share)).select(
        "store_token", "lines_est", (F.col("lines_est") / F.lit(max(n, 1))).cast("double").alias("share_est")
    )
    return result


def approx_distinct_transactions_by_batch(accepted_lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per batch date: estimated distinct (store, transaction) keys and exact lines."""
    key = F.concat_ws("/", "store_token", "transaction_id")
    daily = accepted_lines.groupBy("batch_date").agg(
        F.hll_sketch_agg(key, lg_k).alias("_sketch"), F.count(F.lit(1)).alias("lines")
    )
    return daily.select(
        "batch_date", F.hll_sketch_estimate("_sketch").cast("double").alias("transactions_est"), "lines"
    )
