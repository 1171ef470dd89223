"""What the cover still to run will earn and cost.

Policies that start on one day with one tenure are covered on the same days. So the
book is first counted per segment, start and tenure, and only those few groups are
spread over the months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policybook.functions.columns import KEY, month_index
from policybook.operators.premium import DAYS_PER_YEAR, tenure_days


def runoff_profit_forecast(policies: DataFrame, claims: DataFrame, as_of: str | dt.date, growth: float = 0.05,
                           days_per_year: int = DAYS_PER_YEAR) -> DataFrame:
    """Premium still to be earned, claims to expect and profit, per month until the last cover ends.

    Each segment is expected to cost per policy-day what it has cost so far: its claims on
    covered days before ``as_of`` over its covered policy-days before then, nothing where
    it has none. The cost grows by ``growth`` with every full year after ``as_of``'s month.
    A null segment is one of its own. A row per month with cover on or after ``as_of``.
    """
    valued, length = F.to_date(F.lit(str(as_of))), tenure_days(days_per_year)
    groups = policies.groupBy("vehicle_class", "start_date", "policy_tenure").agg(
        F.count(F.lit(1)).alias("n"), F.sum("premium").cast("double").alias("premium")).withColumns(
        {"days": length, "end_day": F.date_add("start_date", length)})
    so_far = F.greatest(F.lit(0), F.datediff(F.least("end_day", valued), "start_date"))
    covered = groups.groupBy("vehicle_class").agg(F.sum(F.col("n") * so_far).alias("past_days"))
    on_cover = (F.col("claim_date") >= F.col("start_date")) & (F.col("claim_date") < F.least(F.date_add("start_date", length), valued))
    cost = (policies.select(*KEY, "vehicle_class", "start_date", "policy_tenure").join(claims.select(*KEY, "claim_date", "claim_amount"), KEY)
            .filter(on_cover).groupBy(F.col("vehicle_class").alias("_class")).agg(F.sum("claim_amount").cast("double").alias("cost")))
    daily = covered.join(cost, F.col("vehicle_class").eqNullSafe(F.col("_class")), "left").select(
        F.col("vehicle_class").alias("_class"),
        F.coalesce(F.when(F.col("past_days") > 0, F.col("cost") / F.col("past_days")), F.lit(0.0)).alias("daily_cost"))

    first = F.greatest("start_date", valued)
    months = groups.filter(first < F.col("end_day")).withColumn("month", F.explode(F.sequence(
        F.trunc(first, "month"), F.trunc(F.date_sub("end_day", 1), "month"), F.expr("INTERVAL 1 MONTH"))))
    days = F.datediff(F.least("end_day", F.add_months("month", 1)), F.greatest(first, "month"))
    by_class = months.groupBy("month", "vehicle_class").agg(
        F.sum(F.col("premium") / F.col("days") * days).alias("earned"), F.sum(F.col("n") * days).alias("policy_days"))
    years = F.floor((month_index("month") - month_index(valued)) / 12)
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        by_class.join(daily, F.col("vehicle_class").eqNullSafe(F.col("_class")))
        .groupBy("month").agg(
            F.sum("earned").alias("earned_premium"),
            F.sum(F.col("daily_cost") * F.col("policy_days") * F.pow(F.lit(1.0 + growth), years)).alias("expected_claim_cost"))
        .withColumn("profit", F.col("earned_premium") - F.col("expected_claim_cost"))
        .withColumn("cumulative_profit", F.sum("profit").over(running))
        .orderBy("month")
    )
