"""How far claim cost can rise, and when policies first claim."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policybook.functions.columns import KEY, MONEY_SUM, money_sum, ratio
from policybook.operators.profitability import claim_cost_by_key

QUANTILES = (0.5, 0.75, 0.9, 0.95, 0.99)


def worst_days_by_year(claims: DataFrame, days: int = 7) -> DataFrame:
    """The ``days`` consecutive days with the largest claim cost, for each year in which such a window starts.

    Windows start on days with claims; ties go to the earliest. Claims are summed per
    day first, so the moving window sees a row per day, whatever the number of claims.
    """
    daily = claims.groupBy(F.col("claim_date").alias("first_day")).agg(F.count(F.lit(1)).alias("n"), F.sum("claim_amount").alias("cost"))
    ahead = Window.orderBy(F.unix_date("first_day")).rangeBetween(0, days - 1)
    windows = daily.filter(F.col("first_day").isNotNull()).select(
        F.year("first_day").alias("claim_year"), "first_day",
        F.sum("n").over(ahead).alias("claims"), F.sum("cost").over(ahead).cast(MONEY_SUM).alias("total_claim_cost"))
    largest = Window.partitionBy("claim_year").orderBy(F.desc("total_claim_cost"), "first_day")
    return (windows.withColumn("_place", F.row_number().over(largest)).filter("_place = 1").drop("_place")
            .orderBy("claim_year"))


def time_to_first_claim(policies: DataFrame, claims: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Share of each tenure's policies without a claim, by day of cover (product-limit estimate).

    A policy is observed from its start to the earlier of its end and ``as_of``, both
    excluded, and leaves without a claim after that. A row per tenure and day on which a
    policy first claims. Policies are counted per last day first, so the running sums
    see a row per day of cover.
    """
    observed = policies.select(
        *KEY, "policy_tenure", "start_date",
        F.datediff(F.least("end_date", F.to_date(F.lit(str(as_of)))), "start_date").alias("_days")).filter("_days >= 1")
    day = F.datediff("claim_date", "start_date")
    per_policy = observed.join(claims.select(*KEY, "claim_date"), KEY, "left").groupBy(*KEY, "policy_tenure", "_days").agg(
        F.min(F.when((day >= 0) & (day < F.col("_days")), day)).alias("_claimed"))
    last_days = per_policy.groupBy("policy_tenure", F.coalesce("_claimed", F.col("_days") - 1).alias("day")).agg(
        F.count(F.lit(1)).alias("leaving"), F.count("_claimed").alias("first_claims"))
    by_day = Window.partitionBy("policy_tenure").orderBy("day")
    at_risk = F.sum("leaving").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (last_days.withColumn("at_risk", at_risk).filter("first_claims > 0")
            .select("policy_tenure", "day", "at_risk", "first_claims",
                    F.product(1 - F.col("first_claims") / F.col("at_risk")).over(so_far).alias("share_without_claim"))
            .orderBy("policy_tenure", "day"))


def simulate_claim_cost(policies: DataFrame, claims: DataFrame, trials: int = 2000, seed: int = 42,
                        probabilities: Sequence[float] = QUANTILES) -> DataFrame:
    """Quantiles of the claim cost of a like book, by a Poisson bootstrap over the policies.

    In each trial every policy counts as often as a Poisson draw of mean 1 says.
    Policies of equal cost need one draw together, as such draws add up to a Poisson draw
    of their number. Draws are seeded by the cost and summed in cents, so the result is
    the same on any partitioning. A row per probability: the least cost of a trial that
    this share of the trials doesn't exceed, and its ratio to the book's premium.
    """
    costs = (policies.select(*KEY).join(claim_cost_by_key(claims), KEY).groupBy(F.col("claim_cost").cast(MONEY_SUM).alias("cost"))
             .agg(F.count(F.lit(1)).alias("n")).filter("cost != 0")
             .select((F.col("cost") * 100).cast("long").alias("cents"), "n"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Whole numbers in two parts, so that no sum of a task overflows.
        high, low = np.zeros(trials, np.int64), np.zeros(trials, np.int64)
        for batch in batches:
            for cents, n in zip(*(c.to_pylist() for c in batch.columns)):
                drawn = np.random.default_rng([seed, abs(cents), int(cents < 0)]).poisson(n, trials)
                high += drawn * (cents >> 20)
                low += drawn * (cents & 0xFFFFF)
        yield pa.RecordBatch.from_pydict({"trial": np.arange(trials), "high": high, "low": low})

    drawn = costs.mapInArrow(draw, "trial long, high long, low long")
    whole = F.col("high").cast("decimal(38,0)") * 1048576 + F.col("low")
    # Every trial has a row, also in a book without claims.
    trial_costs = (drawn.select("trial", whole.cast("decimal(38,0)").alias("cents"))
                   .union(policies.sparkSession.range(trials).select("id", F.lit(0).cast("decimal(38,0)")))
                   .groupBy("trial").agg((F.sum("cents").cast("decimal(36,0)") / 100).cast(MONEY_SUM).alias("claim_cost")))
    ranks = F.array(*[F.struct(F.lit(p).alias("probability"), F.lit(ceil(round(p * trials, 6))).alias("rank")) for p in probabilities])
    premium = policies.agg(money_sum("premium")).scalar()
    return (trial_costs.withColumn("_rank", F.row_number().over(Window.orderBy("claim_cost")))
            .select("claim_cost", F.explode(F.filter(ranks, lambda r: r["rank"] == F.col("_rank"))).alias("at"))
            .select("at.probability", "claim_cost", ratio("claim_cost", premium).alias("loss_ratio"))
            .orderBy("probability"))
