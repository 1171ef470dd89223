"""Importing another system's policy and claim tables by a column mapping."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policybook.functions.columns import KEY, MONEY_SUM, money_sum, ratio
from policybook.operators.profitability import policies_with_claim_cost
from policybook.plans.storage import new_run_dir, write_table
from policybook.sources.schema import as_claims, as_policies

#: Columns that a mapping must give.
POLICY_NEEDS = ("customer_id", "vehicle_id", "purchase_date", "premium")
CLAIM_NEEDS = ("vehicle_id", "claim_date", "claim_amount")


def _mapped(source: DataFrame, columns: Mapping[str, str | Column], needs: tuple[str, ...], adapt) -> DataFrame:
    """The distinct rows of ``source`` under the library's names, with values of a wrong type as null."""
    rows = adapt(source.distinct(), columns, strict=False)
    if missing := [name for name in needs if name not in rows.columns]:
        raise ValueError(f"the mapping gives no {', '.join(missing)}")
    return rows


def import_book(policies: DataFrame, claims: DataFrame, policy_columns: Mapping[str, str | Column],
                claim_columns: Mapping[str, str | Column], out_dir: str | None = None) -> tuple[DataFrame, DataFrame, str]:
    """Maps and checks both tables, writes them, and returns them with their folder.

    The mappings go from the library's columns to source columns or expressions; one
    that names a column the source lacks is an error. Rows equal in every source column
    count once. Claims may lack a customer: they then take that of their vehicle's
    policy, and vehicle ids must be unique.

    The folder gets ``policies``, ``claims``, ``rejected_policies`` and
    ``rejected_claims``. Rejected rows keep their mapped values, with the first reason
    that applies: ``missing_key``, ``missing_purchase_date``, ``bad_premium`` (null, not
    finite or negative), ``missing_claim_date``, ``bad_amount`` or ``no_policy``.
    """
    folder = new_run_dir(policies.sparkSession, "import_book", out_dir)
    p = _mapped(policies, policy_columns, POLICY_NEEDS, as_policies)
    checked = write_table(p.withColumn(
        "reason", F.when(F.col("customer_id").isNull() | F.col("vehicle_id").isNull(), "missing_key")
        .when(F.col("purchase_date").isNull(), "missing_purchase_date")
        .when(F.col("premium").isNull() | (F.col("premium") < 0), "bad_premium")), f"{folder}/checked_policies")
    accepted = write_table(checked.filter("reason IS NULL").drop("reason"), f"{folder}/policies")
    write_table(checked.filter("reason IS NOT NULL"), f"{folder}/rejected_policies")

    # Without a mapped customer the adapter may only have found a column of that name.
    c = _mapped(claims, claim_columns, CLAIM_NEEDS, as_claims)
    keys = [k for k in KEY if k in c.columns]
    known = accepted.select(*KEY).withColumn("_known", F.lit(True))
    matched = write_table(c.join(known, keys, "left").withColumn(
        "reason", F.when(F.col("claim_date").isNull(), "missing_claim_date").when(F.col("claim_amount").isNull(), "bad_amount")
        .when(F.col("_known").isNull(), "no_policy")).select(*KEY, *[n for n in c.columns if n not in KEY], "reason"), f"{folder}/checked_claims")
    imported = write_table(matched.filter("reason IS NULL").drop("reason"), f"{folder}/claims")
    write_table(matched.filter("reason IS NOT NULL"), f"{folder}/rejected_claims")
    return accepted, imported, folder


def loss_ratio_by_sale_date(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Policies, claims, premium, cost and loss ratio per year and month of sale, each premium once."""
    per_policy = policies_with_claim_cost(policies, claims, ["purchase_date", "premium"])
    return (per_policy.groupBy(F.year("purchase_date").alias("sale_year"), F.month("purchase_date").alias("sale_month"))
            .agg(F.count(F.lit(1)).alias("policies"), F.sum("claims").alias("claims"), money_sum("premium").alias("total_premium"),
                 F.sum("claim_cost").cast(MONEY_SUM).alias("total_claim_cost"))
            .withColumn("loss_ratio", ratio("total_claim_cost", "total_premium")).orderBy("sale_year", "sale_month"))
