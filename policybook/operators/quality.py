"""Data-quality reports over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policybook.functions.columns import KEY
from policybook.sources.curated import rejected_claims, rejected_policies


def quarantine_summary(raw_policies: DataFrame, raw_claims: DataFrame) -> DataFrame:
    """Rows rejected by validation, by table and first failed rule.

    Exact repeats count each time they appear.
    """
    policies = rejected_policies(raw_policies).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    claims = rejected_claims(raw_claims).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    return (
        policies.select(F.lit("policies").alias("table_name"), "reason", "rows")
        .unionByName(claims.select(F.lit("claims").alias("table_name"), "reason", "rows"))
        .orderBy("table_name", "reason")
    )


def duplicate_policy_records(raw_policies: DataFrame) -> DataFrame:
    """Policy keys that arrive more than once, valid or not.

    ``distinct_versions`` counts distinct rows over all columns and
    ``premium_changed`` flags keys whose non-null premiums differ.
    """
    row = F.struct(*[F.col(c) for c in raw_policies.columns])
    return (
        raw_policies.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_distinct(row).alias("distinct_versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.coalesce(F.min("premium") != F.max("premium"), F.lit(False)).alias("premium_changed"),
        )
        .filter(F.col("raw_rows") >= 2)
    )
