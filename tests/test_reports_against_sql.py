"""Every exactly-stated report against its SQL statement, on clean and odd data.

The odd tables hold nulls, repeated rows and repeated keys in every feed.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from policybook.plans import reports, sql

CASES = [
    (reports.loss_ratio_by_tenure_claim_rows, sql.LOSS_RATIO_BY_TENURE_CLAIM_ROWS_SQL),
    (reports.loss_ratio_by_tenure_book, sql.LOSS_RATIO_BY_TENURE_BOOK_SQL),
    (reports.loss_ratio_by_sale_month_in_year_claim_rows, sql.LOSS_RATIO_BY_SALE_MONTH_IN_YEAR_CLAIM_ROWS_SQL),
    (reports.loss_ratio_by_sale_month_in_year_book, sql.LOSS_RATIO_BY_SALE_MONTH_IN_YEAR_BOOK_SQL),
    (reports.loss_ratio_by_sale_month_claim_rows, sql.LOSS_RATIO_BY_SALE_MONTH_CLAIM_ROWS_SQL),
    (reports.loss_ratio_by_sale_month_book, sql.LOSS_RATIO_BY_SALE_MONTH_BOOK_SQL),
    (reports.portfolio_loss_ratio_claim_rows, sql.PORTFOLIO_LOSS_RATIO_CLAIM_ROWS_SQL),
    (reports.portfolio_loss_ratio_book, sql.PORTFOLIO_LOSS_RATIO_BOOK_SQL),
    (reports.loss_ratio_by_vehicle_class, sql.LOSS_RATIO_BY_VEHICLE_CLASS_SQL),
    (reports.loss_ratio_by_tenure_and_class, sql.LOSS_RATIO_BY_TENURE_AND_CLASS_SQL),
    (reports.loss_ratio_by_sales_channel, sql.LOSS_RATIO_BY_SALES_CHANNEL_SQL),
    (reports.loss_ratio_by_tenure_merged_book, sql.LOSS_RATIO_BY_TENURE_MERGED_BOOK_SQL),
    (reports.profit_by_tenure_claim_rows, sql.PROFIT_BY_TENURE_CLAIM_ROWS_SQL),
    (reports.profit_by_tenure_book, sql.PROFIT_BY_TENURE_BOOK_SQL),
    (reports.most_profitable_tenure_claim_rows, sql.MOST_PROFITABLE_TENURE_CLAIM_ROWS_SQL),
    (reports.most_profitable_tenure_book, sql.MOST_PROFITABLE_TENURE_BOOK_SQL),
    (reports.claim_growth_scenario_claim_rows, sql.CLAIM_GROWTH_SCENARIO_CLAIM_ROWS_SQL),
    (reports.claim_growth_scenario_book, sql.CLAIM_GROWTH_SCENARIO_BOOK_SQL),
    (reports.claim_growth_compounded, sql.CLAIM_GROWTH_COMPOUNDED_SQL),
    (reports.profit_by_vehicle_class, sql.PROFIT_BY_VEHICLE_CLASS_SQL),
    (reports.total_premium, sql.TOTAL_PREMIUM_SQL),
    (reports.total_premium_for_year, sql.TOTAL_PREMIUM_FOR_YEAR_SQL),
    (reports.daily_premium_rate, sql.DAILY_PREMIUM_RATE_SQL),
    (reports.earned_premium_since_purchase, sql.EARNED_PREMIUM_SINCE_PURCHASE_SQL),
    (reports.earned_premium_coverage, sql.EARNED_PREMIUM_COVERAGE_SQL),
    (reports.monthly_premium_forecast_per_policy, sql.MONTHLY_PREMIUM_FORECAST_PER_POLICY_SQL),
    (reports.monthly_premium_forecast_runoff, sql.MONTHLY_PREMIUM_FORECAST_RUNOFF_SQL),
    (reports.unearned_premium_by_tenure, sql.UNEARNED_PREMIUM_BY_TENURE_SQL),
    (reports.monthly_new_business, sql.MONTHLY_NEW_BUSINESS_SQL),
    (reports.policies_in_force_by_month, sql.POLICIES_IN_FORCE_BY_MONTH_SQL),
    (reports.earned_premium_by_month, sql.EARNED_PREMIUM_BY_MONTH_SQL),
    (reports.runoff_schedule, sql.RUNOFF_SCHEDULE_SQL),
    (reports.tenure_mix, sql.TENURE_MIX_SQL),
    (reports.premium_concentration, sql.PREMIUM_CONCENTRATION_SQL),
    (reports.expired_policies_on, sql.EXPIRED_POLICIES_ON_SQL),
    (reports.unclaimed_policies, sql.UNCLAIMED_POLICIES_SQL),
    (reports.potential_liability, sql.POTENTIAL_LIABILITY_SQL),
    (reports.potential_liability_unexpired, sql.POTENTIAL_LIABILITY_UNEXPIRED_SQL),
    (reports.liability_by_expiry_year, sql.LIABILITY_BY_EXPIRY_YEAR_SQL),
    (reports.monthly_claim_cost, sql.MONTHLY_CLAIM_COST_SQL),
    (reports.claim_cost_by_type_and_month, sql.CLAIM_COST_BY_TYPE_AND_MONTH_SQL),
    (reports.cumulative_claim_cost, sql.CUMULATIVE_CLAIM_COST_SQL),
    (reports.claim_cost_month_over_month, sql.CLAIM_COST_MONTH_OVER_MONTH_SQL),
    (reports.claims_with_policies, sql.CLAIMS_WITH_POLICIES_SQL),
    (reports.claim_detail, sql.CLAIM_DETAIL_SQL),
    (reports.claim_frequency_by_tenure, sql.CLAIM_FREQUENCY_BY_TENURE_SQL),
    (reports.claims_per_policy_histogram, sql.CLAIMS_PER_POLICY_HISTOGRAM_SQL),
    (reports.repeat_claimants, sql.REPEAT_CLAIMANTS_SQL),
    (reports.claim_development_triangle, sql.CLAIM_DEVELOPMENT_TRIANGLE_SQL),
    (reports.orphan_claims, sql.ORPHAN_CLAIMS_SQL),
    (reports.claims_outside_cover, sql.CLAIMS_OUTSIDE_COVER_SQL),
    (reports.late_reported_claims, sql.LATE_REPORTED_CLAIMS_SQL),
    (reports.claims_latest_revision_history, sql.CLAIMS_LATEST_REVISION_HISTORY_SQL),
    (reports.customer_portfolio_summary, sql.CUSTOMER_PORTFOLIO_SUMMARY_SQL),
    (reports.top_customers_by_claim_cost, sql.TOP_CUSTOMERS_BY_CLAIM_COST_SQL),
    (reports.quarantine_summary, sql.QUARANTINE_SUMMARY_SQL),
    (reports.duplicate_policy_records, sql.DUPLICATE_POLICY_RECORDS_SQL),
    (reports.policy_history_versions, sql.POLICY_HISTORY_VERSIONS_SQL),
    (reports.policy_snapshot_as_of, sql.POLICY_SNAPSHOT_AS_OF_SQL),
    (reports.cancellations_by_month, sql.CANCELLATIONS_BY_MONTH_SQL),
    (reports.policy_ordinals, sql.POLICY_ORDINALS_SQL),
    (reports.assign_tenure_bands, sql.ASSIGN_TENURE_BANDS_SQL),
    (reports.spread_purchase_dates, sql.SPREAD_PURCHASE_DATES_SQL),
    (reports.derive_policy_terms, sql.DERIVE_POLICY_TERMS_SQL),
    (reports.reprice_from_rate_card, sql.REPRICE_FROM_RATE_CARD_SQL),
    (reports.policies_sold_on_days, sql.POLICIES_SOLD_ON_DAYS_SQL),
    (reports.policies_sold_in_year, sql.POLICIES_SOLD_IN_YEAR_SQL),
    (reports.sample_policies_by_key, sql.SAMPLE_POLICIES_BY_KEY_SQL),
    (reports.assign_window_claim_dates, sql.ASSIGN_WINDOW_CLAIM_DATES_SQL),
    (reports.calendar_rule_claims, sql.CALENDAR_RULE_CLAIMS_SQL),
    (reports.segment_window_claims, sql.SEGMENT_WINDOW_CLAIMS_SQL),
    (reports.combine_claims, sql.COMBINE_CLAIMS_SQL),
    (reports.scenario_claims_from_rules, sql.SCENARIO_CLAIMS_FROM_RULES_SQL),
    (reports.scenario_loss_ratios, sql.SCENARIO_LOSS_RATIOS_SQL),
    (reports.policy_detail, sql.POLICY_DETAIL_SQL),
    (reports.approx_loss_ratio_from_sample, sql.APPROX_LOSS_RATIO_FROM_SAMPLE_SQL),
    (reports.earned_exposure_by_month, sql.EARNED_EXPOSURE_BY_MONTH_SQL),
    (reports.claim_frequency_severity_by_class, sql.CLAIM_FREQUENCY_SEVERITY_BY_CLASS_SQL),
    (reports.chain_ladder_reserve, sql.CHAIN_LADDER_RESERVE_SQL),
    (reports.loss_ratio_all_subtotals, sql.LOSS_RATIO_ALL_SUBTOTALS_SQL),
    (reports.claim_terms_at_loss, sql.CLAIM_TERMS_AT_LOSS_SQL),
    (reports.time_to_first_claim, sql.TIME_TO_FIRST_CLAIM_SQL),
    (reports.worst_seven_days_by_year, sql.WORST_SEVEN_DAYS_BY_YEAR_SQL),
    (reports.runoff_profit_forecast, sql.RUNOFF_PROFIT_FORECAST_SQL),
]


def _ids(cases):
    return [fn.__name__ for fn, _ in cases]


@pytest.mark.parametrize("report, statement", CASES, ids=_ids(CASES))
def test_report_matches_sql(spark, sf001, report, statement):
    assert_same_rows(report(spark, sf001), statement, sf001)


@pytest.mark.parametrize("report, statement", CASES, ids=_ids(CASES))
def test_report_matches_sql_on_odd_rows(spark, odd, report, statement):
    assert_same_rows(report(spark, odd), statement, odd)
