"""Exposure, frequency, severity and reserves.

Exposure is cover measured in policy-years: a policy earns ``1 / 365`` of
a year per day of cover, like its premium. Claim frequency is claims per
earned policy-year, severity the average cost of a claim, and pure premium
the claim cost per earned policy-year.

The chain-ladder reserve estimates what claims of each sale cohort will
still cost beyond what has been reported by the valuation date. Every report
of a claim counts in the month it arrived with what it changed, so a claim
stands at the amount then known, whatever it was revised to later. Cumulative
reported cost per cohort and months from sale to report forms a triangle. Each
development month's factor is the ratio of next-month to this-month
cumulative cost over the cohorts old enough to show both, and a cohort's
ultimate cost is its latest cumulative cost times the product of the
factors still ahead of it. Once claims are grouped into the triangle the
work is on a few thousand rows, whatever the size of the book.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policybook.functions.columns import KEY, MONEY_SUM, money_sum, month_index, ratio, utc_date
from policybook.operators.ledger import book_claims
from policybook.operators.premium import DAYS_PER_YEAR, coverage_days, daily_earning

AS_OF = "2026-02-28"


def _date(d: str | dt.date):
    return F.to_date(F.lit(str(d)))


def earned_exposure_by_month(policies: DataFrame, days_per_year: int = DAYS_PER_YEAR) -> DataFrame:
    """Policy-years of cover earned per calendar month."""
    daily = daily_earning(policies, None, days_per_year, amount=F.col("policy_tenure"))
    return (
        daily.groupBy(F.trunc("day", "month").alias("month"))
        .agg(F.sum("earned").alias("_years"), F.max("earning_policies").alias("_n"))
        .filter(F.col("_n") > 0)
        .select("month", F.col("_years").cast("double").alias("exposure_years"))
        .orderBy("month")
    )


def claim_frequency_severity(policies: DataFrame, claims: DataFrame, as_of: str | dt.date = AS_OF,
                             by: str = "vehicle_class", days_per_year: int = DAYS_PER_YEAR) -> DataFrame:
    """Per group: earned policy-years to ``as_of``, claims dated before it,
    their cost, and frequency, severity and pure premium."""
    occurred = claims.filter(F.col("claim_date") < _date(as_of))
    per_key = occurred.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_claims"), F.sum("claim_amount").alias("_cost"))
    joined = policies.select(*KEY, by, "start_date", "policy_tenure").join(per_key, KEY, "left")
    grouped = joined.groupBy(by).agg(
        F.count(F.lit(1)).alias("policies"),
        (F.sum(coverage_days(as_of, days_per_year)) / F.lit(float(days_per_year))).alias("exposure_years"),
        F.coalesce(F.sum("_claims"), F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce(money_sum("_cost"), F.lit(0).cast(MONEY_SUM)).alias("claim_cost"),
    )
    return grouped.select(
        by, "policies", "exposure_years", "claims", "claim_cost",
        ratio("claims", "exposure_years").alias("frequency"),
        ratio("claim_cost", "claims").alias("severity"),
        ratio("claim_cost", "exposure_years").alias("pure_premium"),
    ).orderBy(by)


def chain_ladder_reserve(policies: DataFrame, claims: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Reported cost, development factor, ultimate cost and reserve per sale cohort.

    ``claims`` are all reports of claims with an amount, revisions included. Those of
    policies in the book that arrived (UTC date) on or before ``as_of`` enter the
    triangle. Development is counted in months from the sale month to the month of the
    report; claims reported before the sale count in month 0. A factor whose base is
    zero is taken as 1.
    """
    as_of_c = _date(as_of)
    reports = book_claims(claims).select(*KEY, utc_date("arrived_at").alias("reported_on"), "amount").filter(F.col("reported_on") <= as_of_c)
    # A left join from the book keeps every cohort, with or without claims,
    # so the cohort list and the triangle come from one pass over the book.
    joined = policies.select(*KEY, "purchase_date").join(reports, KEY, "left")
    cohort_m = month_index("purchase_date")
    development = F.when(F.col("reported_on").isNotNull(),
                         F.greatest(month_index("reported_on") - cohort_m, F.lit(0)))
    grouped = joined.groupBy(
        F.year("purchase_date").alias("cohort_year"), F.month("purchase_date").alias("cohort_month"),
        development.alias("development"),
    ).agg(F.sum("amount").alias("cost"))
    cells = grouped.filter(F.col("development").isNotNull())
    cohorts = grouped.select("cohort_year", "cohort_month").distinct()
    age = (month_index(as_of_c) - (F.col("cohort_year") * 12 + F.col("cohort_month") - 1)).cast("int")
    grid = (
        cohorts.withColumn("age_months", age).filter(F.col("age_months") >= 0)
        .withColumn("development", F.explode(F.sequence(F.lit(0), F.col("age_months"))))
    )
    running = (Window.partitionBy("cohort_year", "cohort_month").orderBy("development")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    by_cohort = Window.partitionBy("cohort_year", "cohort_month").orderBy("development")
    cumulative = (
        grid.join(cells, ["cohort_year", "cohort_month", "development"], "left")
        .withColumn("reported_cost", F.coalesce(F.sum("cost").over(running), F.lit(0)).cast(MONEY_SUM))
        .withColumn("cumulative", F.col("reported_cost").cast("double"))
        .withColumn("next_reported", F.lead("reported_cost").over(by_cohort))
        .withColumn("next_cumulative", F.col("next_reported").cast("double"))
    )
    factors = (
        cumulative.filter(F.col("next_cumulative").isNotNull())
        .groupBy("development")
        .agg(F.sum("reported_cost").alias("_base"), F.sum("next_reported").alias("_next"))
        .select("development", F.coalesce(ratio("_next", "_base"), F.lit(1.0)).alias("factor"))
    )
    ahead = Window.orderBy("development").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    tails = factors.select("development", F.product("factor").over(ahead).alias("tail_factor"))
    latest = cumulative.filter(F.col("development") == F.col("age_months"))
    return (
        latest.join(tails, "development", "left")
        .select(
            "cohort_year", "cohort_month", "age_months", "reported_cost",
            F.coalesce("tail_factor", F.lit(1.0)).alias("development_factor"),
            (F.col("cumulative") * F.coalesce("tail_factor", F.lit(1.0))).alias("ultimate_cost"),
        )
        .withColumn("reserve", F.col("ultimate_cost") - F.col("reported_cost").cast("double"))
        .orderBy("cohort_year", "cohort_month")
    )
