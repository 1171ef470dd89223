"""Claim reports: costs over time, claims joined to their policies, data checks.

Monthly and per-type reports group the claim table directly, with Spark's
partial aggregation before the shuffle; the grouped result has one row per
month, so the running totals and month-over-month windows that follow run
over a few hundred rows at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policybook.functions.columns import KEY, MONEY_SUM, money_sum, month_index, ratio, utc_date
from policybook.operators.profitability import policies_with_claim_cost


def claims_with_policies(claims: DataFrame, policies: DataFrame,
                         claim_columns: tuple[str, ...] = ("claim_date", "claim_amount"),
                         policy_columns: tuple[str, ...] = ("policy_tenure", "purchase_date", "premium"),
                         ) -> DataFrame:
    """Each claim of a policy in the book with chosen policy columns.

    An inner join on the key: orphans and null keys drop out, and a policy's
    columns repeat on each of its claims.
    """
    return (
        claims.select(*KEY, *claim_columns)
        .join(policies.select(*KEY, *policy_columns), KEY, "inner")
        .select(*KEY, *claim_columns, *policy_columns)
    )


def claim_detail(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """The claim detail table: each matched claim with its policy's terms."""
    return claims_with_policies(
        claims, policies,
        claim_columns=("claim_ref", "claim_date", "claim_amount", "claim_type", "claim_year", "claim_month"),
        policy_columns=("policy_tenure", "purchase_date", "start_date", "end_date", "premium"),
    ).select(*KEY, "policy_tenure", "purchase_date", "start_date", "end_date", "premium",
             "claim_ref", "claim_date", "claim_amount", "claim_type", "claim_year", "claim_month")


def monthly_claim_cost(claims: DataFrame) -> DataFrame:
    """Total claim cost per (claim_year, claim_month); empty months are absent."""
    return (
        claims.groupBy(F.year("claim_date").alias("claim_year"), F.month("claim_date").alias("claim_month"))
        .agg(money_sum("claim_amount").alias("total_claim_cost"))
        .orderBy("claim_year", "claim_month")
    )


def claim_cost_by_type_and_month(claims: DataFrame) -> DataFrame:
    """Claim count and cost per month and claim type; null type is its own group."""
    return (
        claims.groupBy(F.year("claim_date").alias("claim_year"), F.month("claim_date").alias("claim_month"),
                       "claim_type")
        .agg(F.count(F.lit(1)).alias("claims"), money_sum("claim_amount").alias("total_claim_cost"))
        .orderBy("claim_year", "claim_month", "claim_type")
    )


def cumulative_claim_cost(claims: DataFrame) -> DataFrame:
    """Monthly claim cost with its running total in month order."""
    running = Window.orderBy("claim_year", "claim_month").rowsBetween(Window.unboundedPreceding,
                                                                     Window.currentRow)
    return (
        monthly_claim_cost(claims)
        .withColumn("cumulative_claim_cost", F.sum("total_claim_cost").over(running).cast(MONEY_SUM))
        .orderBy("claim_year", "claim_month")
    )


def claim_cost_month_over_month(claims: DataFrame) -> DataFrame:
    """Each month's claim cost beside the calendar month before it, and the change.

    The previous value is taken only when the row before is exactly one
    calendar month earlier; a gap leaves it null.
    """
    monthly = monthly_claim_cost(claims).withColumn(
        "_m", F.col("claim_year") * 12 + F.col("claim_month") - 1)
    order = Window.orderBy("_m")
    prev_m, prev_cost = F.lag("_m").over(order), F.lag("total_claim_cost").over(order)
    previous = F.when(prev_m == F.col("_m") - 1, prev_cost)
    return (
        monthly.withColumn("previous_cost", previous.cast(MONEY_SUM))
        .withColumn("change", (F.col("total_claim_cost") - F.col("previous_cost")).cast(MONEY_SUM))
        .select("claim_year", "claim_month", "total_claim_cost", "previous_cost", "change")
        .orderBy("claim_year", "claim_month")
    )


def claim_frequency(policies: DataFrame, claims: DataFrame, by: str = "policy_tenure") -> DataFrame:
    """Per group: policies, their claims, claimants and claims per policy."""
    per_policy = policies_with_claim_cost(policies, claims, [by])
    return (
        per_policy.groupBy(by)
        .agg(F.count(F.lit(1)).alias("policies"), F.sum("claims").cast("bigint").alias("claims"),
             F.count(F.when(F.col("claims") > 0, 1)).alias("claimants"))
        .withColumn("frequency", ratio("claims", "policies"))
        .orderBy(by)
    )


def claims_per_policy_histogram(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """How many policies have 0, 1, 2, ... claims."""
    per_policy = policies_with_claim_cost(policies, claims)
    return (
        per_policy.groupBy("claims").agg(F.count(F.lit(1)).alias("policies"))
        .select(F.col("claims").cast("bigint"), "policies")
        .orderBy("claims")
    )


def repeat_claimants(policies: DataFrame, claims: DataFrame, min_claims: int = 2) -> DataFrame:
    """Policies with at least ``min_claims`` claims, with count, cost and dates."""
    per_key = (
        claims.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("claims"), money_sum("claim_amount").alias("total_claim_cost"),
             F.min("claim_date").alias("first_claim_date"), F.max("claim_date").alias("last_claim_date"))
        .filter(F.col("claims") >= min_claims)
    )
    return (
        per_key.join(policies.select(*KEY, "policy_tenure"), KEY, "inner")
        .select(*KEY, "policy_tenure", "claims", "total_claim_cost", "first_claim_date", "last_claim_date")
    )


def claim_development_triangle(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Claim cost by sale-month cohort and months from cover start to loss.

    The running cost per cohort is a window over the grouped triangle, one
    row per cohort and development month.
    """
    joined = claims_with_policies(claims, policies, policy_columns=("purchase_date", "start_date"))
    development = month_index("claim_date") - month_index("start_date")
    cells = (
        joined.groupBy(F.year("purchase_date").alias("cohort_year"),
                       F.month("purchase_date").alias("cohort_month"),
                       development.alias("development"))
        .agg(F.count(F.lit(1)).alias("claims"), money_sum("claim_amount").alias("claim_cost"))
    )
    running = (Window.partitionBy("cohort_year", "cohort_month").orderBy("development")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        cells.withColumn("cumulative_cost", F.sum("claim_cost").over(running).cast(MONEY_SUM))
        .orderBy("cohort_year", "cohort_month", "development")
    )


def orphan_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims with a null key part, or a key that is not in the policy book.

    One left join of the claims to the book's keys marks both kinds in a
    single pass; a null key part never matches.
    """
    cols = ["claim_ref", "customer_id", "vehicle_id", "claim_date", "claim_amount", "reported_at"]
    null_key = F.col("customer_id").isNull() | F.col("vehicle_id").isNull()
    known = policies.select(*KEY, F.lit(True).alias("_in_book"))
    reason = (F.when(null_key, F.lit("null_key"))
              .when(F.col("_in_book").isNull(), F.lit("unknown_key")))
    return (
        claims.select(*cols).join(known, KEY, "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*cols, "reason")
    )


def claims_outside_cover(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Matched claims dated before the start of cover or on or after its end."""
    joined = claims_with_policies(
        claims, policies, claim_columns=("claim_ref", "claim_date", "claim_amount"),
        policy_columns=("start_date", "end_date"))
    before = F.col("claim_date") < F.col("start_date")
    after = F.col("claim_date") >= F.col("end_date")
    return (
        joined.filter(before | after)
        .select(
            "claim_ref", *KEY, "claim_date", "start_date", "end_date", "claim_amount",
            F.when(before, F.lit("before_start")).otherwise(F.lit("after_end")).alias("reason"),
            F.when(before, F.datediff("start_date", "claim_date"))
            .otherwise(F.datediff("claim_date", "end_date") + 1).cast("int").alias("days_outside"),
        )
    )


def reporting_lag():
    """Days from the date of loss to the UTC date the claim was reported."""
    return F.datediff(utc_date("reported_at"), F.col("claim_date")).cast("int")


def late_reported_claims(claims: DataFrame, lag_days: int = 90) -> DataFrame:
    """Claims reported more than ``lag_days`` after the date of loss."""
    return (
        claims.withColumn("lag", reporting_lag())
        .filter(F.col("lag") > lag_days)
        .select("claim_ref", *KEY, "claim_date", "reported_at", "lag", "claim_amount")
    )
