"""Loss ratios, profit and claim-growth scenarios.

Every metric here is premium and claim cost summed per group, on one of two
bases, which must be named:

``"claim_rows"``
    Each claim of a policy is joined to its policy and both sums run over
    the joined rows. A policy's premium counts once per claim and policies
    without claims drop out. This inflates ratios; it is kept so reports
    computed that way can be reproduced and compared.
``"book"``
    Each policy counts its premium once, and its claim cost is the sum of
    its claims, 0 when it has none.

On the book basis claims are first summed per policy key, which Spark does
with a map-side partial aggregate, so the join carries at most one claim row
per policy. The policy book is hash-partitioned on the key by its own
de-duplication, so that side of the join needs no second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policybook.functions.columns import KEY, MONEY, MONEY_SUM, money_sum, ratio
from policybook.operators.preparation import with_valid_rates

BASES = ("claim_rows", "book")


def _check_basis(basis: str) -> None:
    if basis not in BASES:
        raise ValueError(f"basis must be one of {BASES}, got {basis!r}")


def claim_cost_by_key(claims: DataFrame) -> DataFrame:
    """Claim count and cost per policy key; claims with a null key drop out."""
    return (
        claims.filter(F.col("customer_id").isNotNull() & F.col("vehicle_id").isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("claim_cost"))
    )


def policies_with_claim_cost(policies: DataFrame, claims: DataFrame,
                             columns: Sequence[str] = ()) -> DataFrame:
    """Each policy once, with its claim count and cost (0 when none)."""
    cost = claim_cost_by_key(claims)
    return (
        policies.select(*KEY, *[c for c in columns if c not in KEY])
        .join(cost, KEY, "left")
        .withColumns({
            "claims": F.coalesce("claims", F.lit(0)).cast("bigint"),
            "claim_cost": F.coalesce("claim_cost", F.lit(0)),
        })
    )


def premium_and_cost(policies: DataFrame, claims: DataFrame, by: Sequence[str],
                     basis: str, extra: Sequence[Column] = ()) -> DataFrame:
    """``total_premium`` and ``total_claim_cost`` per group of policy columns ``by``.

    ``extra`` adds aggregates over the joined rows. An empty ``by`` gives one
    row for the whole portfolio.
    """
    _check_basis(basis)
    if basis == "claim_rows":
        joined = claims.select(*KEY, "claim_amount").join(policies, KEY, "inner")
        amount = F.col("claim_amount")
    else:
        joined = policies_with_claim_cost(policies, claims, policies.columns)
        amount = F.col("claim_cost")
    aggs = [money_sum(amount).alias("total_claim_cost"), money_sum("premium").alias("total_premium"),
            *extra]
    grouped = joined.groupBy(*by) if by else joined
    return grouped.agg(*aggs)


def loss_ratio(policies: DataFrame, claims: DataFrame, by: Sequence[str], basis: str,
               extra: Sequence[Column] = ()) -> DataFrame:
    """Claim cost over premium per group, as a double; null on zero premium."""
    out = premium_and_cost(policies, claims, by, basis, extra)
    out = out.withColumn("loss_ratio", ratio("total_claim_cost", "total_premium"))
    return out.orderBy(*by) if by else out


def rate_adequacy(policies: DataFrame, claims: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Rate-card premium against claim cost per segment and tenure, flagging cells priced below cost.

    Of several valid rates the latest applies. Policies without one are counted
    as ``unpriced`` and left out of both sums.
    """
    rate = F.array_max("_valid")["annual_rate"]
    priced = with_valid_rates(policies, rate_card).withColumn("_card", (rate * F.col("policy_tenure")).cast(MONEY))
    both = priced.join(claim_cost_by_key(claims), KEY, "left")
    return (
        both.groupBy("vehicle_class", "policy_tenure")
        .agg(F.count("*").alias("policies"), F.count_if(F.col("_card").isNull()).alias("unpriced"),
             F.coalesce(money_sum("_card"), F.lit(0)).cast(MONEY_SUM).alias("card_premium"),
             F.coalesce(money_sum(F.when(F.col("_card").isNotNull(), F.col("claim_cost"))), F.lit(0)).cast(MONEY_SUM).alias("claim_cost"))
        .withColumns({"cost_ratio": ratio("claim_cost", "card_premium"), "underpriced": F.col("claim_cost") > F.col("card_premium")})
        .orderBy("vehicle_class", "policy_tenure")
    )


def profit(policies: DataFrame, claims: DataFrame, by: Sequence[str], basis: str) -> DataFrame:
    """Premium, claim cost and profit (premium minus cost) per group."""
    out = premium_and_cost(policies, claims, by, basis)
    return out.select(
        *by, "total_premium", "total_claim_cost",
        (F.col("total_premium") - F.col("total_claim_cost")).cast(MONEY_SUM).alias("profit"),
    ).orderBy(*by)


def most_profitable(policies: DataFrame, claims: DataFrame, by: Sequence[str], basis: str) -> DataFrame:
    """The one group with the highest profit; ties go to the lowest group.

    The ordering runs over the grouped report, which has one row per group,
    and Spark keeps only the best row per partition before merging.
    """
    return (
        profit(policies, claims, by, basis)
        .orderBy(F.col("profit").desc(), *[F.col(b).asc() for b in by])
        .limit(1)
    )


def claim_growth_scenario(policies: DataFrame, claims: DataFrame, basis: str,
                          growth: float = 0.05, years: int = 1) -> DataFrame:
    """Portfolio claim cost grown by ``(1 + growth) ** years`` against flat premium."""
    factor = float((1.0 + growth) ** years)
    base = premium_and_cost(policies, claims, [], basis)
    future = F.col("current_claim_cost").cast("double") * F.lit(factor)
    return base.select(
        F.col("total_claim_cost").alias("current_claim_cost"), "total_premium",
    ).withColumns({"future_claim_cost": future}).withColumns({
        "future_loss_ratio": ratio("future_claim_cost", "total_premium"),
        "future_profit": F.col("total_premium").cast("double") - F.col("future_claim_cost"),
    })


def claim_growth_compounded(policies: DataFrame, claims: DataFrame, growth: float = 0.05,
                            horizon: int = 5, by: Sequence[str] = ("policy_tenure",)) -> DataFrame:
    """Year-by-year claim cost compounding at ``growth`` per group, premium flat."""
    base = premium_and_cost(policies, claims, list(by), "book")
    years = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("year")
    future = F.col("total_claim_cost").cast("double") * F.pow(F.lit(1.0 + growth), F.col("year"))
    return (
        base.select(*by, "total_premium", "total_claim_cost", years)
        .withColumn("future_claim_cost", future)
        .select(
            *by, "year", "future_claim_cost",
            ratio("future_claim_cost", "total_premium").alias("future_loss_ratio"),
            (F.col("total_premium").cast("double") - F.col("future_claim_cost")).alias("future_profit"),
        )
        .orderBy(*by, "year")
    )


def profit_ranked(policies: DataFrame, claims: DataFrame, by: Sequence[str]) -> DataFrame:
    """Book-basis profit per group with its rank, 1 for the highest profit.

    The rank window runs over the grouped report, one row per group.
    """
    out = profit(policies, claims, by, "book")
    rank = Window.orderBy(F.col("profit").desc())
    return out.withColumn("profit_rank", F.rank().over(rank)).orderBy("profit_rank", *by)


def loss_ratio_subtotals(policies: DataFrame, claims: DataFrame,
                         by: Sequence[str] = ("vehicle_class", "policy_tenure", "sales_channel"),
                         flags: Sequence[str] = ("by_class", "by_tenure", "by_channel")) -> DataFrame:
    """Book-basis loss ratio for every subset of ``by``, from the finest grouping to the grand total.

    ``flags`` tell which columns a row is grouped by, so a group of nulls differs from
    a subtotal. All groupings come from one pass over the policies. An empty book has
    its grand total only.
    """
    per_policy = policies_with_claim_cost(policies, claims, [*by, "premium"]).select(
        *by, "premium", "claim_cost", F.lit(1).alias("policies"))
    # A row that counts nothing, so that there is always a grand total.
    nothing = policies.sparkSession.range(1).select(
        *[F.lit(None).cast(policies.schema[c].dataType).alias(c) for c in by],
        F.lit(0).cast(MONEY).alias("premium"), F.lit(0).alias("claim_cost"), F.lit(0).alias("policies"))
    grouped = per_policy.unionByName(nothing).cube(*by).agg(
        *[(F.grouping(c) == 0).alias(flag) for c, flag in zip(by, flags)],
        F.sum("policies").alias("policies"), money_sum("premium").alias("total_premium"), money_sum("claim_cost").alias("total_claim_cost"))
    is_total = ~F.greatest(*flags)
    return (grouped.filter((F.col("policies") > 0) | is_total)
            .select(*flags, *by, "policies", "total_premium", "total_claim_cost", ratio("total_claim_cost", "total_premium").alias("loss_ratio"))
            .orderBy(*flags, *by))
