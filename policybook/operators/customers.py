"""Customer-level views of the book.

A fleet account may hold a large share of all policies and claims. Grouping
by customer runs after the per-policy join, with partial aggregation on the
map side, so a fleet's rows are combined in each task before the shuffle
and one customer never gathers its detail rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policybook.functions.columns import money_sum, ratio
from policybook.operators.profitability import policies_with_claim_cost


def customer_portfolio_summary(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Per customer: vehicles, premium, claims, claim cost and loss ratio.

    Claims count only through a policy of the book, so an orphan claim with
    a known customer does not count.
    """
    per_policy = policies_with_claim_cost(policies, claims, ["premium"])
    return (
        per_policy.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("vehicles"), money_sum("premium").alias("total_premium"),
             F.sum("claims").cast("bigint").alias("claims"),
             money_sum("claim_cost").alias("total_claim_cost"))
        .withColumn("loss_ratio", ratio("total_claim_cost", "total_premium"))
    )


def top_customers_by_claim_cost(policies: DataFrame, claims: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest claim cost, ties by customer id.

    ``orderBy().limit(k)`` is planned as a per-partition top-k merged on one
    task, so only ``k`` rows per partition move.
    """
    order = [F.col("total_claim_cost").desc(), F.col("customer_id").asc()]
    top = customer_portfolio_summary(policies, claims).orderBy(*order).limit(k)
    return (
        top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", "customer_id", "vehicles", "total_premium", "total_claim_cost")
        .orderBy("rank")
    )
