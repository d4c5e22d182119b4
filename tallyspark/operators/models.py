"""Simple learned views of the loaded sales: per-store forecasts and outlier flags.

Both are aggregations over the fact table with no per-row Python: statistics
are learned per group with a partial aggregation and joined back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.cleaning import normalize_role
from tallyspark.schemas import AMOUNT_TYPE, MONEY_SUM_TYPE

FORECAST_DAYS = 14
WEEK_WEIGHT = 0.85  #: what a week counts for next to the week after it
STEADY_WEEK_WEIGHT = 0.98  #: the same where sales are too noisy to follow recent weeks closely
ANOMALY_Z = 3.0
ANOMALY_OTHERS = 10  #: other sales that a group needs to judge a sale


def daily_sales_forecast(
    facts: DataFrame, horizon_days: int = FORECAST_DAYS, week_weight: float = WEEK_WEIGHT, today: dt.date | None = None
) -> DataFrame:
    """Forecast every store's daily sales for the ``horizon_days`` after ``today``.

    ``today`` is the last day that ``facts`` cover: by default, the last sale day of all stores.

    A store's forecast for a weekday is the mean of its totals on all such days since
    its first sale, later weeks counting more. Days without sales count as zero, so a
    weekday on which the store never opens gives 0 and a closed store fades out. A
    weekday that a new store has not yet seen takes the mean of its days so far.
    """
    daily = (
        facts.where(F.col("transaction_time").isNotNull())
        .groupBy("store_token", F.to_date("transaction_time").alias("day"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("total"))
    )
    today = today or daily.agg(F.max("day").alias("today")).first()["today"]
    if today is None:
        return daily.select("store_token", F.col("day").alias("forecast_date"), F.col("total").cast(AMOUNT_TYPE).alias("forecast_amount"), F.lit(0).cast("bigint").alias("basis_days"))
    ago = F.datediff(F.lit(today), "day")
    by_weekday = daily.groupBy("store_token", F.dayofweek("day").alias("weekday")).agg(
        F.sum(F.col("total") * F.pow(F.lit(week_weight), F.floor(ago / 7))).alias("weighted")
    )
    stores = daily.groupBy("store_token").agg(F.max(ago).alias("age"), F.sum("total").alias("total"), F.count(F.lit(1)).alias("basis_days"))
    horizon = stores.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))).withColumn("forecast_date", F.date_add(F.lit(today), F.col("ahead")))
    seen = horizon.withColumn("weekday", F.dayofweek("forecast_date")).join(by_weekday, ["store_token", "weekday"], "left")
    # the weekday's latest day lies (-ahead mod 7) days back; count it and those of earlier weeks
    weeks = F.floor((F.col("age") - F.pmod(-F.col("ahead"), F.lit(7))) / 7) + 1
    weight = (1 - F.pow(F.lit(week_weight), weeks)) / (1 - week_weight)
    mean = F.when(weeks > 0, F.coalesce("weighted", F.lit(0.0)) / weight).otherwise(F.col("total") / (F.col("age") + 1))
    return seen.select("store_token", "forecast_date", mean.cast(AMOUNT_TYPE).alias("forecast_amount"), F.col("basis_days").cast("bigint").alias("basis_days"))


def forecast_backtest(
    facts: DataFrame, first_day: dt.date, days: int = FORECAST_DAYS, week_weight: float = STEADY_WEEK_WEIGHT
) -> DataFrame:
    """Forecasts for ``days`` past days from ``first_day``, beside the real sales.

    Learns only from sales before ``first_day``, and covers every store that has one.
    Sales without a time or an amount are left out.
    """
    day = F.to_date("transaction_time")
    whole = facts.where(F.col("transaction_time").isNotNull() & F.col("amount").isNotNull())
    forecast = daily_sales_forecast(whole.where(day < F.lit(first_day)), days, week_weight, first_day - dt.timedelta(days=1))
    actual = (
        whole.where(day.between(F.lit(first_day), F.lit(first_day + dt.timedelta(days=days - 1))))
        .groupBy(day.alias("t_date"), "store_token").agg(F.sum("amount").alias("actual"))
    )
    return forecast.withColumnRenamed("forecast_date", "t_date").join(actual, ["t_date", "store_token"], "left").select(
        "t_date", "store_token", F.coalesce("actual", F.lit(0)).cast(MONEY_SUM_TYPE).alias("actual"),
        F.col("forecast_amount").cast("double").alias("forecast"),
    )


def amount_anomaly_flags(facts: DataFrame, z_limit: float = ANOMALY_Z, others: int = ANOMALY_OTHERS) -> DataFrame:
    """Facts whose amount is unusual for their store, role and weekday.

    Each amount is compared with the mean and deviation of the *other* sales of its
    group: same store, role and weekday, or, if those are fewer than ``others``, same
    store, or else all stores. It is flagged beyond ``z_limit`` deviations (of a cent at
    least). ``group_sales`` counts the sales it was compared with.
    """
    keyed = facts.where(F.col("transaction_time").isNotNull() & F.col("amount").isNotNull()).select(
        "store_token", "transaction_id", "transaction_time", "amount",
        normalize_role("user_role").alias("role"), F.dayofweek("transaction_time").alias("weekday"),
    )
    x = F.col("amount").cast("double")
    sums = lambda c: F.struct(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("var")).alias(c)
    narrow = keyed.groupBy("store_token", "role", "weekday").agg(sums("g0"))
    store = keyed.groupBy("store_token").agg(sums("g1"))
    whole = keyed.agg(sums("g2")).first()["g2"]
    # a missing role is a group of its own, hence the null-safe match
    k, g = keyed.alias("k"), narrow.join(store, "store_token").alias("g")
    # only the groups' figures are held in memory, and the sales are not sorted
    at = k.join(g.hint("shuffle_hash"), reduce(lambda a, b: a & b, (F.col(f"k.{c}").eqNullSafe(F.col(f"g.{c}")) for c in ("store_token", "role", "weekday")))).select("k.*", "g.g0", "g.g1")
    at = at.withColumn("g2", F.struct(F.lit(whole.n).alias("n"), F.lit(whole["mean"]).cast("double").alias("mean"), F.lit(whole["var"]).cast("double").alias("var")))

    def without(c: str) -> Column:
        """The group's figures once this sale is left out."""
        n, mean, var = F.col(f"{c}.n"), F.col(f"{c}.mean"), F.col(f"{c}.var")
        rest = n - 1
        middle = (n * mean - x) / F.nullif(rest, F.lit(0))
        spread = (n * var - (x - mean) * (x - middle)) / F.nullif(rest - 1, F.lit(0))
        return F.struct(rest.alias("n"), middle.alias("mean"), F.sqrt(F.greatest(spread, F.lit(1e-4))).alias("std"))

    at = at.withColumn("g", F.when(F.col("g0.n") > others, without("g0")).when(F.col("g1.n") > others, without("g1")).when(F.col("g2.n") > others, without("g2")))
    return at.select(
        "store_token", "transaction_id", "transaction_time", "amount", "role", "weekday", F.col("g.n").alias("group_sales"),
        F.round("g.mean", 2).alias("group_mean"), F.round("g.std", 2).alias("group_std"), ((x - F.col("g.mean")) / F.col("g.std")).alias("z_score"),
    ).where(F.abs(F.col("z_score")) > z_limit)
