"""Whole jobs that write tables: ingest, merge, renewal terms, rating factors, simulation and the portfolio run.

Each run writes into a new folder of its own under ``out_dir`` (by default
the shared folder named by ``spark.checkpoint.dir``), never replacing an
existing table, and returns its main table read back from what it wrote.
Running a job again on the same input writes the same tables again.
"""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policybook.functions.columns import KEY, MONEY_SUM, money_sum, ratio
from policybook.operators import claims as claim_ops, preparation, premium, profitability, rating, renewals, scenarios
from policybook.operators.profitability import claim_cost_by_key
from policybook.plans import upkeep
from policybook.plans.appended import AppendedTables
from policybook.plans.storage import new_run_dir, write_bucketed_table, write_table
from policybook.sources import raw
from policybook.sources.curated import (
    curate_claims, curate_policies, rejected_claims, rejected_policies, superseded_claim_revisions,
    valid_policies,
)

AS_OF = "2026-02-28"


def _bucketed(spark: SparkSession, df: DataFrame, run: str, table: str, buckets: int | None) -> DataFrame:
    """Writes a curated table of the run bucketed on the policy key, registered
    in the catalog under a name unique to the run."""
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = "policybook_" + re.sub(r"[^0-9a-zA-Z]", "_", run.rsplit("/", 2)[-2] + "_" + run.rsplit("/", 1)[-1])
    return write_bucketed_table(df, f"{run}/{table}", f"{name}_{table}", KEY, count)


def ingest_policies(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    buckets: int | None = None) -> DataFrame:
    """Validates the raw policy extract and writes the curated book.

    Writes ``policy_quarantine`` (rejected rows with their reason) and
    ``policies`` (one row per key, bucketed on the key) and returns the
    curated book.
    """
    run = new_run_dir(spark, "ingest_policies", out_dir)
    source = raw.read_policies(spark, data_dir)
    write_table(rejected_policies(source), f"{run}/policy_quarantine")
    return _bucketed(spark, curate_policies(source), run, "policies", buckets)


def ingest_claims(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  buckets: int | None = None) -> DataFrame:
    """Validates the raw claim feed and writes the curated claim table.

    Writes ``claim_quarantine`` (rows without an amount), ``claim_revisions``
    (superseded versions of each claim reference) and ``claims`` (the latest
    revision of each claim, bucketed on the policy key like the curated book)
    and returns the curated claims.
    """
    run = new_run_dir(spark, "ingest_claims", out_dir)
    source = raw.read_claims(spark, data_dir)
    write_table(rejected_claims(source), f"{run}/claim_quarantine")
    write_table(superseded_claim_revisions(source), f"{run}/claim_revisions")
    return _bucketed(spark, curate_claims(source), run, "claims", buckets)


def _updated_book(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    """Brings the policy tables at ``table_dir`` up to date with the feeds, setting them up if needed."""
    changes = raw.read_policy_changes(spark, data_dir)
    if AppendedTables(spark, table_dir).holds("versions"):
        upkeep.apply_changes(spark, table_dir, changes)
    else:
        upkeep.start_book(spark, table_dir, valid_policies(raw.read_policies(spark, data_dir)), changes)


def merge_policy_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None, table_dir: str | None = None) -> DataFrame:
    """Applies the change feed to the curated book, in place, and returns the merged book.

    ``table_dir`` holds the book's own tables: the first run sets them up, later ones
    recompute only policies with new changes. The same feed applied again changes
    nothing, and a run that was stopped can be repeated. Without it the book is built in
    a new folder of ``out_dir``.
    """
    table_dir = table_dir or new_run_dir(spark, "merge_policy_changes", out_dir)
    _updated_book(spark, data_dir, table_dir)
    return upkeep.merged_book(spark, table_dir)


def policy_history_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None, table_dir: str | None = None) -> DataFrame:
    """Brings the version history of every policy up to date and returns it; folders as in ``merge_policy_changes``."""
    table_dir = table_dir or new_run_dir(spark, "policy_history_versions", out_dir)
    _updated_book(spark, data_dir, table_dir)
    return upkeep.policy_versions(spark, table_dir)


def add_renewal_terms(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extends the merged book by the terms of the renewal feed and returns it.

    Writes ``rejected_renewals`` (with their reason) and ``policy_terms``.
    """
    run = new_run_dir(spark, "add_renewal_terms", out_dir)
    merged = merge_policy_changes(spark, data_dir, table_dir=f"{run}/book")
    checked = write_table(renewals.checked_renewals(merged, raw.read_renewals(spark, data_dir)), f"{run}/checked_renewals")
    write_table(checked.filter("reason is not null"), f"{run}/rejected_renewals")
    return write_table(renewals.with_renewal_terms(merged, checked.filter("reason is null")), f"{run}/policy_terms")


def claim_frequency_factors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Observed and expected claims per segment, tenure and channel, from factors fitted together.

    Writes ``factors``, the factor of every level, besides the steps of the fit.
    """
    run = new_run_dir(spark, "claim_frequency_factors", out_dir)
    counts = rating.claim_counts(curate_policies(raw.read_policies(spark, data_dir)), curate_claims(raw.read_claims(spark, data_dir)))
    fitted = rating.fit_factors(write_table(counts, f"{run}/counts"), f"{run}/fit")
    write_table(rating.factor_table(fitted), f"{run}/factors")
    return fitted.select(*rating.RATED_BY, "policies", "claims", "expected_claims")


def simulate_portfolio(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Simulates tenures, sale dates, terms and claims for the book's keys and reports them per tenure.

    Writes ``policies``, ``claims``, ``monthly_claim_cost`` and ``by_tenure``, which is
    returned. Claims are drawn by key and seed, so the same keys give the same tables.
    """
    run = new_run_dir(spark, "simulate_portfolio", out_dir)
    keys = preparation.dense_ordinals(curate_policies(raw.read_policies(spark, data_dir)).select(*KEY), count_out="n_rows")
    simulated = preparation.policy_terms(preparation.spread_dates(preparation.assign_bands(keys)))
    book = write_table(simulated.drop("ordinal", "n_rows"), f"{run}/policies")
    rules = [scenarios.CalendarRule(seed=seed), scenarios.SegmentRule(seed=seed)]
    claims = write_table(scenarios.combine_claims(scenarios.rule_claims(book, rules)), f"{run}/claims")
    write_table(claim_ops.monthly_claim_cost(claims), f"{run}/monthly_claim_cost")
    by_tenure = (
        profitability.policies_with_claim_cost(book, claims, ["policy_tenure", "premium"]).groupBy("policy_tenure")
        .agg(F.count(F.lit(1)).alias("policies"), money_sum("premium").alias("total_premium"),
             F.sum("claims").cast("bigint").alias("claims"), money_sum("claim_cost").alias("total_claim_cost"),
             F.sum(F.col("premium") * F.col("claims")).alias("_row_premium"))
        .withColumns({"loss_ratio_book": ratio("total_claim_cost", "total_premium"),
                      "loss_ratio_claim_rows": ratio("total_claim_cost", "_row_premium")})
        .drop("_row_premium"))
    return write_table(by_tenure, f"{run}/by_tenure")


def portfolio_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   as_of: str = AS_OF, amount: float | Decimal = 10_000, growth: float = 0.05,
                   buckets: int | None = None) -> DataFrame:
    """The whole analysis as one job, returning its headline figures in one row.

    The curated book and claim table are written first and every report is
    computed from those files, so de-duplication runs once. Both are
    bucketed on the policy key with the same number of buckets (by default
    ``spark.sql.shuffle.partitions``) and registered as catalog tables named
    after the run, so every join of claims to policies, and every sum of
    claims per policy, reads matching buckets without a shuffle. Report
    tables written: monthly claim cost, loss ratio by tenure on both bases,
    profit by tenure and the claim-growth scenario.

    The headline row is one pass over the book joined to its per-policy
    claim totals: the claim-rows premium is each premium times the policy's
    claim count, and a policy without claims is unclaimed. The claim total
    with orphans is a second one-row aggregate over the claims, merged in
    by a union rather than a join.
    """
    run = new_run_dir(spark, "portfolio_kpis", out_dir)
    book = _bucketed(spark, curate_policies(raw.read_policies(spark, data_dir)), run, "policies", buckets)
    claims = _bucketed(spark, curate_claims(raw.read_claims(spark, data_dir)), run, "claims", buckets)

    reports = {
        "monthly_claim_cost": claim_ops.monthly_claim_cost(claims),
        "loss_ratio_by_tenure_book": profitability.loss_ratio(book, claims, ["policy_tenure"], "book"),
        "loss_ratio_by_tenure_claim_rows": profitability.loss_ratio(book, claims, ["policy_tenure"], "claim_rows"),
        "profit_by_tenure_book": profitability.profit(book, claims, ["policy_tenure"], "book"),
        "claim_growth_scenario_book": profitability.claim_growth_scenario(book, claims, "book", growth),
    }
    for name, report in reports.items():
        write_table(report, f"{run}/{name}")

    amount_lit = F.lit(Decimal(str(amount))).cast(MONEY_SUM)
    per_policy = book.join(claim_cost_by_key(claims), KEY, "left")
    n_claims = F.coalesce(F.col("claims"), F.lit(0))
    td = premium.tenure_days()
    elapsed = F.least(F.greatest(F.datediff(F.to_date(F.lit(as_of)), F.col("start_date")), F.lit(0)), td)
    per_tenure = per_policy.groupBy("policy_tenure").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("premium").alias("prem"),
        F.sum("claim_cost").alias("matched"),
        F.sum(F.when(n_claims > 0, F.col("premium") * n_claims)).alias("row_prem"),
        F.count(F.when(n_claims == 0, 1)).alias("unclaimed"),
        F.sum((F.col("premium") * elapsed).cast(MONEY_SUM)).alias("weighted"),
    )
    headline = per_tenure.agg(
        F.sum("n").alias("policies"),
        money_sum("prem").alias("total_premium"),
        money_sum("matched").alias("matched_claim_cost"),
        money_sum("row_prem").alias("_row_premium"),
        F.sum("unclaimed").alias("unclaimed_policies"),
        F.sum((F.col("weighted") / (F.col("policy_tenure") * F.lit(365))).cast(premium.RATE))
        .cast("double").alias("earned_premium_coverage"),
        F.lit(None).cast(MONEY_SUM).alias("total_claim_cost"),
    )
    claim_total = claims.agg(money_sum("claim_amount").alias("total_claim_cost"))
    row = headline.unionByName(claim_total, allowMissingColumns=True).agg(
        F.coalesce(F.max("policies"), F.lit(0)).cast("bigint").alias("policies"),
        F.max("total_premium").alias("total_premium"),
        F.max("total_claim_cost").alias("total_claim_cost"),
        F.max("matched_claim_cost").alias("matched_claim_cost"),
        F.max("_row_premium").alias("_row_premium"),
        F.coalesce(F.max("unclaimed_policies"), F.lit(0)).cast("bigint").alias("unclaimed_policies"),
        F.max("earned_premium_coverage").alias("earned_premium_coverage"),
    )
    kpis = row.select(
        "policies", "total_premium", "total_claim_cost", "matched_claim_cost",
        ratio("matched_claim_cost", "total_premium").alias("loss_ratio_book"),
        ratio("matched_claim_cost", "_row_premium").alias("loss_ratio_claim_rows"),
        "unclaimed_policies",
        (F.col("unclaimed_policies") * amount_lit).cast(MONEY_SUM).alias("potential_liability"),
        "earned_premium_coverage",
    )
    return write_table(kpis, f"{run}/portfolio_kpis")
