"""Approximate statistics: quantiles, distinct counts and sampled estimates.

Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna sketch) and
distinct counts ``approx_count_distinct`` (HyperLogLog++). Both merge
partial sketches per task before the shuffle, so a month or claim type
holding a large share of the rows costs one small sketch per task rather
than moving its rows to one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policybook.functions.columns import KEY, MONEY, keep_by_key, money_sum, ratio
from policybook.operators.claims import reporting_lag

# 1 / accuracy bounds the rank error of percentile_approx.
QUANTILE_ACCURACY = 10_000


def reporting_lag_quantiles(claims: DataFrame, quantiles: Sequence[float] = (0.5, 0.9),
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact claim count and approximate lag quantiles per month of loss."""
    qs = F.percentile_approx(reporting_lag(), list(quantiles), accuracy)
    names = [f"p{int(round(q * 100))}_lag" for q in quantiles]
    return (
        claims.groupBy(F.year("claim_date").alias("claim_year"), F.month("claim_date").alias("claim_month"))
        .agg(F.count(F.lit(1)).alias("claims"), qs.alias("_q"))
        .select("claim_year", "claim_month", "claims",
                *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])
        .orderBy("claim_year", "claim_month")
    )


def claim_amount_quantiles(claims: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact claim count and approximate amount quantiles per claim type."""
    qs = F.percentile_approx("claim_amount", list(quantiles), accuracy)
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return (
        claims.groupBy("claim_type")
        .agg(F.count(F.lit(1)).alias("claims"), qs.alias("_q"))
        .select("claim_type", "claims", *[F.col("_q")[i].cast(MONEY).alias(n) for i, n in enumerate(names)])
        .orderBy("claim_type")
    )


def distinct_claimants_by_month(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact claim count and approximate distinct claiming policies per month.

    Rows with a null key part are not claimants. The two key parts are
    counted together as one struct value.
    """
    both = F.col("customer_id").isNotNull() & F.col("vehicle_id").isNotNull()
    key = F.when(both, F.struct(*KEY))
    return (
        claims.groupBy(F.year("claim_date").alias("claim_year"), F.month("claim_date").alias("claim_month"))
        .agg(F.count(F.lit(1)).alias("claims"), F.approx_count_distinct(key, rsd).alias("claimants"))
        .orderBy("claim_year", "claim_month")
    )


def sampled_loss_ratio(policies: DataFrame, claims: DataFrame, fraction: float = 0.01, seed: int = 42,
                       salt: str = "estimate") -> DataFrame:
    """Book-basis portfolio loss ratio estimated from a keyed sample of policies.

    The sample is decided by key alone, so the same predicate selects the
    sampled policies' claims before the join: only a ``fraction`` of either
    table is shuffled.
    """
    keep = keep_by_key(fraction, seed, salt, *KEY)
    book = policies.filter(keep).select(*KEY, "premium")
    sampled_claims = (
        claims.filter(keep)
        .groupBy(*KEY).agg(F.count(F.lit(1)).alias("_claims"), F.sum("claim_amount").alias("_cost"))
    )
    joined = book.join(sampled_claims, KEY, "left")
    return joined.agg(
        F.count(F.lit(1)).alias("sampled_policies"),
        F.coalesce(F.sum("_claims"), F.lit(0)).cast("bigint").alias("sampled_claims"),
        F.coalesce(money_sum("_cost"), F.lit(0)).alias("_cost"),
        money_sum("premium").alias("_premium"),
    ).select("sampled_policies", "sampled_claims", ratio("_cost", "_premium").alias("estimated_loss_ratio"))
