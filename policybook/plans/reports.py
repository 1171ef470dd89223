"""Ready-made reports over a folder of raw feeds.

Each function takes a Spark session and the folder holding the raw Parquet
feeds (``policies``, ``claims``, ``policy_changes``, ``claim_rules``,
``rate_card``), curates what it needs and returns the report as a lazy
DataFrame. Defaults: sale year 2024, valuation date 2026-02-28, a 10,000
claim amount and 5% claim growth.

Each report is one Spark plan from the scans to the result, so Catalyst
prunes columns and pushes filters through the whole of it. A job that runs
many reports over the same data should curate once and write the curated
tables first (see ``policybook.plans.jobs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policybook.functions.columns import KEY
from policybook.operators import (
    actuarial, approximate, changes, claims as claim_ops, customers, development, exposure, forecast, preparation, premium,
    profitability, quality, renewals, risk, scenarios, scoring,
)
from policybook.sources import raw
from policybook.sources.curated import curate_claims, curate_policies, superseded_claim_revisions, valid_policies

AS_OF = "2026-02-28"
SALE_YEAR = 2024
CLAIM_AMOUNT = 10_000
GROWTH = 0.05
SEED = 42
SNAPSHOT_AT = "2025-06-30T00:00:00Z"


def policy_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated policy book P."""
    return curate_policies(raw.read_policies(spark, data_dir))


def claim_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated claim table C."""
    return curate_claims(raw.read_claims(spark, data_dir))


def _pc(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return policy_book(spark, data_dir), claim_table(spark, data_dir)


def _book_and_changes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid policy rows, not yet de-duplicated, and the change feed.

    The version window keeps each key's latest valid row itself, so the book
    is shuffled once, together with the feed.
    """
    return valid_policies(raw.read_policies(spark, data_dir)), raw.read_policy_changes(spark, data_dir)


# Loss ratios -----------------------------------------------------------------

def _ratio(spark, data_dir, by, basis, policies=None):
    p, c = _pc(spark, data_dir)
    p = policies(p) if policies else p
    return profitability.loss_ratio(p, c, by, basis).select(
        *by, "total_claim_cost", "total_premium", "loss_ratio")


def loss_ratio_by_tenure_claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss ratio per tenure over joined claim rows, premium counted per claim."""
    return _ratio(spark, data_dir, ["policy_tenure"], "claim_rows")


def loss_ratio_by_tenure_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss ratio per tenure with each policy's premium counted once."""
    return _ratio(spark, data_dir, ["policy_tenure"], "book")


def loss_ratio_by_sale_month_in_year_claim_rows(spark: SparkSession, data_dir: str,
                                                year: int = SALE_YEAR) -> DataFrame:
    """Loss ratio per sale month of one sale year, over claim rows."""
    return _ratio(spark, data_dir, ["purchase_month"], "claim_rows",
                  lambda p: premium.sold_in_year(p, year))


def loss_ratio_by_sale_month_in_year_book(spark: SparkSession, data_dir: str,
                                          year: int = SALE_YEAR) -> DataFrame:
    """Loss ratio per sale month of one sale year, each premium once."""
    return _ratio(spark, data_dir, ["purchase_month"], "book", lambda p: premium.sold_in_year(p, year))


def _with_sale_month(p: DataFrame) -> DataFrame:
    return p.withColumn("purchase_month", F.month("purchase_date"))


def loss_ratio_by_sale_month_claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss ratio per sale month pooling all sale years, over claim rows."""
    return _ratio(spark, data_dir, ["purchase_month"], "claim_rows", _with_sale_month)


def loss_ratio_by_sale_month_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss ratio per sale month pooling all sale years, each premium once."""
    return _ratio(spark, data_dir, ["purchase_month"], "book", _with_sale_month)


def portfolio_loss_ratio_claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One portfolio loss ratio over claim rows."""
    return _ratio(spark, data_dir, [], "claim_rows")


def portfolio_loss_ratio_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """One portfolio loss ratio with each premium once."""
    return _ratio(spark, data_dir, [], "book")


def _segment_ratio(spark, data_dir, by):
    p, c = _pc(spark, data_dir)
    return profitability.loss_ratio(p, c, by, "book", [F.count(F.lit(1)).alias("policies")]).select(
        *by, "policies", "total_claim_cost", "total_premium", "loss_ratio")


def loss_ratio_by_vehicle_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book-basis loss ratio per normalised vehicle segment."""
    return _segment_ratio(spark, data_dir, ["vehicle_class"])


def loss_ratio_by_tenure_and_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book-basis loss ratio per tenure and vehicle segment."""
    return _segment_ratio(spark, data_dir, ["policy_tenure", "vehicle_class"])


def loss_ratio_by_sales_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book-basis loss ratio per sales channel."""
    return _segment_ratio(spark, data_dir, ["sales_channel"])


def loss_ratio_by_tenure_merged_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book-basis loss ratio per tenure after the change feed is merged."""
    merged = changes.merge_policy_changes(*_book_and_changes(spark, data_dir))
    return changes.merged_book_loss_ratio(merged, claim_table(spark, data_dir))


def loss_ratio_as_of(spark: SparkSession, data_dir: str, instants: list[str] | None = None) -> DataFrame:
    """Book-basis loss ratio as known at each instant, by default the first of each month from 2025-01 to 2026-03."""
    instants = instants or [f"{day}T00:00:00Z" for day in development.month_starts("2025-01", "2026-03")]
    versions = changes.policy_history(*_book_and_changes(spark, data_dir))
    return development.loss_ratio_as_of(versions, raw.read_claims(spark, data_dir), instants)


def rate_adequacy_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-card premium against observed claim cost per segment and tenure."""
    return profitability.rate_adequacy(*_pc(spark, data_dir), raw.read_rate_card(spark, data_dir))


# Profit and growth -----------------------------------------------------------

def profit_by_tenure_claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium, claim cost and profit per tenure over claim rows."""
    return profitability.profit(*_pc(spark, data_dir), ["policy_tenure"], "claim_rows")


def profit_by_tenure_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium, claim cost and profit per tenure, each premium once."""
    return profitability.profit(*_pc(spark, data_dir), ["policy_tenure"], "book")


def most_profitable_tenure_claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenure with the highest profit over claim rows."""
    return profitability.most_profitable(*_pc(spark, data_dir), ["policy_tenure"], "claim_rows")


def most_profitable_tenure_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenure with the highest profit, each premium once."""
    return profitability.most_profitable(*_pc(spark, data_dir), ["policy_tenure"], "book")


def claim_growth_scenario_claim_rows(spark: SparkSession, data_dir: str, growth: float = GROWTH,
                                     years: int = 1) -> DataFrame:
    """Portfolio ratio and profit with claim cost grown, over claim rows."""
    return profitability.claim_growth_scenario(*_pc(spark, data_dir), "claim_rows", growth, years)


def claim_growth_scenario_book(spark: SparkSession, data_dir: str, growth: float = GROWTH,
                               years: int = 1) -> DataFrame:
    """Portfolio ratio and profit with claim cost grown, each premium once."""
    return profitability.claim_growth_scenario(*_pc(spark, data_dir), "book", growth, years)


def claim_growth_compounded(spark: SparkSession, data_dir: str, growth: float = GROWTH,
                            horizon: int = 5) -> DataFrame:
    """Per tenure and year, claim cost compounding at ``growth`` against flat premium."""
    return profitability.claim_growth_compounded(*_pc(spark, data_dir), growth, horizon)


def profit_by_vehicle_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book-basis profit per vehicle segment, ranked."""
    return profitability.profit_ranked(*_pc(spark, data_dir), ["vehicle_class"])


# Premium ----------------------------------------------------------------------

def total_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium written over the whole book."""
    return premium.total_premium(policy_book(spark, data_dir))


def total_premium_for_year(spark: SparkSession, data_dir: str, year: int = SALE_YEAR) -> DataFrame:
    """Premium written on policies sold in one year."""
    return premium.total_premium(policy_book(spark, data_dir), year)


def daily_premium_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total premium over total tenure days."""
    return premium.daily_premium_rate(policy_book(spark, data_dir))


def earned_premium_since_purchase(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Pooled daily rate times days since each sale, uncapped."""
    return premium.earned_premium(policy_book(spark, data_dir), as_of, "since_purchase")


def earned_premium_coverage(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Premium earned pro rata over each policy's days of cover."""
    return premium.earned_premium(policy_book(spark, data_dir), as_of, "coverage")


def monthly_premium_forecast_per_policy(spark: SparkSession, data_dir: str, months: int = 46) -> DataFrame:
    """Pooled daily rate times a 30-day month."""
    return premium.monthly_premium_forecast(policy_book(spark, data_dir), "per_policy", months=months)


def monthly_premium_forecast_runoff(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                                    months: int = 46) -> DataFrame:
    """Premium unearned at the valuation date spread over the remaining months."""
    return premium.monthly_premium_forecast(policy_book(spark, data_dir), "runoff", as_of=as_of, months=months)


def monthly_new_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies sold and premium written per month of sale."""
    return premium.monthly_new_business(policy_book(spark, data_dir))


def policies_in_force_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies and premium in force at each month end."""
    return premium.policies_in_force_by_month(policy_book(spark, data_dir))


def earned_premium_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium earned per calendar month."""
    return premium.earned_premium_by_month(policy_book(spark, data_dir))


def unearned_premium_by_tenure(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Written, earned and unearned premium per tenure at the valuation date."""
    return premium.unearned_premium(policy_book(spark, data_dir), as_of, ["policy_tenure"])


def runoff_schedule(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Monthly release of the premium unearned at the valuation date."""
    return premium.runoff_schedule(policy_book(spark, data_dir), as_of)


def tenure_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy counts, premium and shares per tenure."""
    return premium.tenure_mix(policy_book(spark, data_dir))


def premium_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of premium held by the 1, 10, 100 and 1000 largest customers."""
    return premium.premium_concentration(policy_book(spark, data_dir))


def expired_policies_on(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Expired and in-force policies per tenure at the valuation date."""
    return premium.expired_policies(policy_book(spark, data_dir), as_of)


# Exposure ---------------------------------------------------------------------

def unclaimed_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies without a claim."""
    p, c = _pc(spark, data_dir)
    return exposure.unclaimed_policies(p, c).select(*exposure.UNCLAIMED_COLUMNS)


def potential_liability(spark: SparkSession, data_dir: str, amount: float = CLAIM_AMOUNT) -> DataFrame:
    """Unclaimed policies times a fixed claim amount, expired ones included."""
    return exposure.potential_liability(*_pc(spark, data_dir), amount)


def potential_liability_unexpired(spark: SparkSession, data_dir: str, amount: float = CLAIM_AMOUNT,
                                  as_of: str = AS_OF) -> DataFrame:
    """Liability of unclaimed policies still in force after the valuation date."""
    return exposure.potential_liability(*_pc(spark, data_dir), amount, unexpired_on=as_of)


def liability_by_expiry_year(spark: SparkSession, data_dir: str, amount: float = CLAIM_AMOUNT,
                             as_of: str = AS_OF) -> DataFrame:
    """Unexpired unclaimed liability by year of end of cover."""
    return exposure.liability_by_expiry_year(*_pc(spark, data_dir), as_of, amount)


# Claims -----------------------------------------------------------------------

def monthly_claim_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim cost per month of loss, orphans included."""
    return claim_ops.monthly_claim_cost(claim_table(spark, data_dir))


def claim_cost_by_type_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim count and cost per month and claim type."""
    return claim_ops.claim_cost_by_type_and_month(claim_table(spark, data_dir))


def cumulative_claim_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly claim cost with its running total."""
    return claim_ops.cumulative_claim_cost(claim_table(spark, data_dir))


def claim_cost_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly claim cost beside the previous calendar month's."""
    return claim_ops.claim_cost_month_over_month(claim_table(spark, data_dir))


def claims_with_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matched claim with its policy's tenure, sale date and premium."""
    p, c = _pc(spark, data_dir)
    return claim_ops.claims_with_policies(c, p)


def claim_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matched claim with its policy's terms, claim year and month."""
    p, c = _pc(spark, data_dir)
    return claim_ops.claim_detail(c, p)


def claim_frequency_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per policy for each tenure."""
    return claim_ops.claim_frequency(*_pc(spark, data_dir))


def claims_per_policy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of policies with each claim count, zero included."""
    return claim_ops.claims_per_policy_histogram(*_pc(spark, data_dir))


def repeat_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies with two or more claims."""
    return claim_ops.repeat_claimants(*_pc(spark, data_dir))


def claim_development_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim cost by sale cohort and development month, with running totals."""
    return claim_ops.claim_development_triangle(*_pc(spark, data_dir))


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims with a null key or a key not in the book."""
    p, c = _pc(spark, data_dir)
    return claim_ops.orphan_claims(c, p)


def claims_outside_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched claims dated outside the policy's cover."""
    p, c = _pc(spark, data_dir)
    return claim_ops.claims_outside_cover(c, p)


def late_reported_claims(spark: SparkSession, data_dir: str, lag_days: int = 90) -> DataFrame:
    """Claims reported more than ``lag_days`` after the loss."""
    return claim_ops.late_reported_claims(claim_table(spark, data_dir), lag_days)


def claims_latest_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim revisions that a later report replaced."""
    return superseded_claim_revisions(raw.read_claims(spark, data_dir))


# Customers --------------------------------------------------------------------

def customer_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: vehicles, premium, claims, cost and loss ratio."""
    return customers.customer_portfolio_summary(*_pc(spark, data_dir))


def top_customers_by_claim_cost(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest claim cost."""
    return customers.top_customers_by_claim_cost(*_pc(spark, data_dir), k)


# Data quality -----------------------------------------------------------------

def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows by table and reason."""
    return quality.quarantine_summary(raw.read_policies(spark, data_dir), raw.read_claims(spark, data_dir))


def duplicate_policy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy keys delivered more than once in the raw extract."""
    return quality.duplicate_policy_records(raw.read_policies(spark, data_dir))


# Change feed ------------------------------------------------------------------

def policy_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned history of each policy from the book and the change feed."""
    return changes.policy_history(*_book_and_changes(spark, data_dir))


def policy_snapshot_as_of(spark: SparkSession, data_dir: str, at: str = SNAPSHOT_AT) -> DataFrame:
    """The book as it stood at instant ``at``."""
    versions = changes.policy_history(*_book_and_changes(spark, data_dir))
    return changes.snapshot_as_of(versions, at)


def cancellations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applied cancellations per month of effect with the premium cancelled."""
    return changes.cancellations_by_month(*_book_and_changes(spark, data_dir))


def premium_movement_by_month(spark: SparkSession, data_dir: str, first: str = "2024-01", last: str = "2026-02") -> DataFrame:
    """Premium on the books at the start and end of each month, and what moved it."""
    return development.premium_movement(changes.policy_history(*_book_and_changes(spark, data_dir)), first, last)


def renewal_retention(spark: SparkSession, data_dir: str, first: str = "2025-12-01", last: str = "2026-05-31",
                      grace_days: int = 30) -> DataFrame:
    """Share of expiring policies and premium that renews, per month of expiry and segment."""
    merged = changes.merge_policy_changes(*_book_and_changes(spark, data_dir))
    return renewals.renewal_retention(merged, raw.read_renewals(spark, data_dir), first, last, grace_days)


def cancellation_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium to refund on each cancelled policy."""
    return renewals.cancellation_refunds(changes.merge_policy_changes(*_book_and_changes(spark, data_dir)))


# Preparation ------------------------------------------------------------------

def policy_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1..N numbering of the book in key order."""
    return preparation.dense_ordinals(policy_book(spark, data_dir).select(*KEY)).select(*KEY, "ordinal")


def assign_tenure_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure bands 1-4 by shares 0.2, 0.3, 0.4, 0.1 of the book in key order."""
    numbered = preparation.dense_ordinals(policy_book(spark, data_dir).select(*KEY), count_out="n_rows")
    return preparation.assign_bands(numbered).select(*KEY, "ordinal", "policy_tenure")


def spread_purchase_dates(spark: SparkSession, data_dir: str, start: str = "2024-01-01",
                          days: int = 365) -> DataFrame:
    """Sale dates scheduled over consecutive days for the book in key order."""
    numbered = preparation.dense_ordinals(policy_book(spark, data_dir).select(*KEY), count_out="n_rows")
    return preparation.spread_dates(numbered, start=start, days=days).select(*KEY, "ordinal", "purchase_date")


def derive_policy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end and premium recomputed with the standard terms."""
    book = policy_book(spark, data_dir).select(*KEY, "policy_tenure", "purchase_date")
    return preparation.policy_terms(book).select(
        *KEY, "policy_tenure", "purchase_date", "start_date", "end_date", "premium")


def reprice_from_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each policy priced from the rate card valid on its sale date."""
    return preparation.reprice_from_rate_card(policy_book(spark, data_dir), raw.read_rate_card(spark, data_dir))


def policies_sold_on_days(spark: SparkSession, data_dir: str, days: tuple[int, ...] = (7, 14, 21, 28)) -> DataFrame:
    """Policies sold on given days of the month."""
    return preparation.filter_days_of_month(policy_book(spark, data_dir), days).select(
        *KEY, "purchase_date", "purchase_day", "policy_tenure", "premium")


def policies_sold_in_year(spark: SparkSession, data_dir: str, year: int = SALE_YEAR) -> DataFrame:
    """Policies sold in one year with their sale month."""
    return premium.sold_in_year(policy_book(spark, data_dir), year).select(
        *KEY, "purchase_date", "purchase_month", "policy_tenure", "premium")


def sample_policies_by_key(spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int = SEED,
                           salt: str = "sample") -> DataFrame:
    """A repeatable keyed Bernoulli sample of the book."""
    return preparation.sample_by_key(policy_book(spark, data_dir), fraction, seed, salt).select(
        *KEY, "policy_tenure", "purchase_date", "premium")


def assign_window_claim_dates(spark: SparkSession, data_dir: str, first: str = "2026-01-01",
                              last: str = "2026-02-28", seed: int = SEED) -> DataFrame:
    """A repeatable day of a window for each policy."""
    return preparation.assign_window_date(
        policy_book(spark, data_dir).select(*KEY), first, last, seed).select(*KEY, "claim_date")


def calendar_rule_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario claims for a sample of policies sold on days 7, 14, 21 and 28."""
    return scenarios.calendar_rule_claims(policy_book(spark, data_dir))


def segment_window_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario claims for a sample of four-year policies in early 2026."""
    return scenarios.segment_window_claims(policy_book(spark, data_dir))


def combine_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both default scenario claim sets as one claim table."""
    both = scenarios.rule_claims(policy_book(spark, data_dir), [scenarios.CalendarRule(), scenarios.SegmentRule()])
    return scenarios.combine_claims(both)


def scenario_claims_from_rules(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """One claim per scenario rule and selected policy."""
    return scenarios.scenario_claims_from_rules(policy_book(spark, data_dir), raw.read_claim_rules(spark, data_dir),
                                                seed)


def scenario_loss_ratios(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Per scenario rule: eligible, claims, cost and loss ratio on the book."""
    return scenarios.scenario_loss_ratios(policy_book(spark, data_dir), raw.read_claim_rules(spark, data_dir), seed)


def policy_detail(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each policy with sale day, sale month, tenure days and days elapsed."""
    return premium.policy_detail(policy_book(spark, data_dir), as_of)


# Approximate ------------------------------------------------------------------

def approx_reporting_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile reporting lag per month of loss."""
    return approximate.reporting_lag_quantiles(claim_table(spark, data_dir))


def approx_claim_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate claim amount quantiles per claim type."""
    return approximate.claim_amount_quantiles(claim_table(spark, data_dir))


def approx_distinct_claimants_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct claiming policies per month of loss."""
    return approximate.distinct_claimants_by_month(claim_table(spark, data_dir))


def approx_loss_ratio_from_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                                  seed: int = SEED, salt: str = "estimate") -> DataFrame:
    """Portfolio loss ratio estimated from a keyed 1% sample of policies."""
    return approximate.sampled_loss_ratio(*_pc(spark, data_dir), fraction, seed, salt)


# Scoring ----------------------------------------------------------------------

def claim_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every policy scored with its estimated chance of claiming."""
    return scoring.claim_propensity_scores(*_pc(spark, data_dir))


# Actuarial --------------------------------------------------------------------

def earned_exposure_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy-years of cover earned per calendar month."""
    return actuarial.earned_exposure_by_month(policy_book(spark, data_dir))


def claim_frequency_severity_by_class(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Claims per earned policy-year, average claim cost and pure premium per segment."""
    return actuarial.claim_frequency_severity(*_pc(spark, data_dir), as_of)


def chain_ladder_reserve(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Reserve for claims not yet reported, per sale cohort, by the chain-ladder method."""
    reported = raw.read_claims(spark, data_dir).filter(F.col("claim_amount").isNotNull())
    return actuarial.chain_ladder_reserve(policy_book(spark, data_dir), reported, as_of)


# Risk ------------------------------------------------------------------------

def loss_ratio_all_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss ratio by segment, tenure and channel with every subtotal and the grand total."""
    return profitability.loss_ratio_subtotals(*_pc(spark, data_dir))


def claim_terms_at_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim with the policy terms in force on the day of loss, and whether they covered it."""
    return changes.claim_terms_at_loss(changes.applied_versions(*_book_and_changes(spark, data_dir)), claim_table(spark, data_dir))


def time_to_first_claim(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Share of policies still without a claim by day of cover, per tenure."""
    return risk.time_to_first_claim(*_pc(spark, data_dir), as_of)


def worst_seven_days_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven consecutive days with the largest claim cost in each year."""
    return risk.worst_days_by_year(claim_table(spark, data_dir))


def simulate_claim_cost_distribution(spark: SparkSession, data_dir: str, trials: int = 2000, seed: int = SEED) -> DataFrame:
    """Claim cost and loss ratio that a like book exceeds by chance, at several probabilities."""
    return risk.simulate_claim_cost(*_pc(spark, data_dir), trials, seed)


def runoff_profit_forecast(spark: SparkSession, data_dir: str, as_of: str = AS_OF, growth: float = GROWTH) -> DataFrame:
    """Premium still to be earned, claims to expect and profit, per month until the last cover ends."""
    return forecast.runoff_profit_forecast(*_pc(spark, data_dir), as_of, growth)
