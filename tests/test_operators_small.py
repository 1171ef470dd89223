"""Operators on a five-policy book with hand-checked answers.

The book covers a customer with two vehicles, a leap-day sale, a policy with
two claims, a sale after the valuation date, a zero premium and an orphan
claim. Valuation date 2026-02-28.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from policybook.operators import claims as claim_ops
from policybook.operators import premium, profitability

D = dt.date
AS_OF = "2026-02-28"

POLICY_SCHEMA = ("customer_id long, vehicle_id long, policy_tenure int, purchase_date date, start_date date, "
                 "end_date date, premium decimal(18,2)")
CLAIM_SCHEMA = "customer_id long, vehicle_id long, claim_date date, claim_amount decimal(18,2), claim_type int"

POLICIES = [
    (1, 10, 1, D(2024, 1, 1), D(2024, 12, 31), D(2025, 12, 31), Decimal(100)),
    (1, 11, 1, D(2024, 2, 29), D(2025, 2, 28), D(2026, 2, 28), Decimal(100)),
    (2, 20, 4, D(2024, 12, 7), D(2025, 12, 7), D(2029, 12, 7), Decimal(400)),
    (3, 30, 2, D(2026, 3, 10), D(2027, 3, 10), D(2029, 3, 10), Decimal(200)),
    (4, 40, 3, D(2024, 7, 14), D(2025, 7, 14), D(2028, 7, 14), Decimal(0)),
]

CLAIMS = [
    (1, 11, D(2025, 2, 28), Decimal(50), 1),
    (2, 20, D(2025, 12, 7), Decimal(300), 1),
    (2, 20, D(2026, 1, 15), Decimal(500), 2),
    (4, 40, D(2025, 7, 14), Decimal(70), 1),
    (9, 90, D(2026, 1, 20), Decimal(999), 2),
]


@pytest.fixture(scope="module")
def book(spark):
    return spark.createDataFrame(POLICIES, POLICY_SCHEMA)


@pytest.fixture(scope="module")
def claims(spark):
    return spark.createDataFrame(CLAIMS, CLAIM_SCHEMA)


def _by(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_total_premium(book):
    assert premium.total_premium(book).first()["total_premium"] == Decimal(800)
    assert premium.total_premium(book, 2024).first()["total_premium"] == Decimal(600)


def test_monthly_claim_cost_counts_orphans(claims):
    rows = [(r.claim_year, r.claim_month, r.total_claim_cost) for r in claim_ops.monthly_claim_cost(claims).collect()]
    assert rows == [(2025, 2, Decimal(50)), (2025, 7, Decimal(70)), (2025, 12, Decimal(300)),
                    (2026, 1, Decimal(1499))]


def test_loss_ratio_on_claim_rows(book, claims):
    ratios = _by(profitability.loss_ratio(book, claims, ["policy_tenure"], "claim_rows"), "policy_tenure", "loss_ratio")
    assert ratios == {1: 0.5, 3: None, 4: 1.0}


def test_loss_ratio_on_the_book(book, claims):
    ratios = _by(profitability.loss_ratio(book, claims, ["policy_tenure"], "book"), "policy_tenure", "loss_ratio")
    assert ratios == {1: 0.25, 2: 0.0, 3: None, 4: 2.0}


def test_portfolio_ratio_on_both_bases(book, claims):
    rows = profitability.loss_ratio(book, claims, [], "claim_rows").first()
    assert rows.loss_ratio == pytest.approx(920 / 900)
    assert profitability.loss_ratio(book, claims, [], "book").first().loss_ratio == pytest.approx(920 / 800)


def test_unknown_basis_is_rejected(book, claims):
    with pytest.raises(ValueError):
        profitability.loss_ratio(book, claims, ["policy_tenure"], "premium")


def test_earned_premium_both_methods(book):
    since = premium.earned_premium(book, AS_OF, "since_purchase").first().earned_premium
    assert since == pytest.approx(800 / 4015 * 2551)
    coverage = premium.earned_premium(book, AS_OF, "coverage").first().earned_premium
    assert round(coverage, 2) == pytest.approx(222.74)
    with pytest.raises(ValueError):
        premium.earned_premium(book, AS_OF, "straight_line")


def test_most_profitable_on_both_bases(book, claims):
    assert profitability.most_profitable(book, claims, ["policy_tenure"], "claim_rows").first().policy_tenure == 1
    assert profitability.most_profitable(book, claims, ["policy_tenure"], "book").first().policy_tenure == 2


def test_earning_by_month_adds_up(book):
    months = premium.earned_premium_by_month(book).collect()
    assert sum(r.earned_premium for r in months) == pytest.approx(800)
    before = sum(r.earned_premium for r in months if r.month < D(2026, 2, 1))
    feb = [r for r in premium.runoff_schedule(book, AS_OF).collect()]
    assert feb[-1].cumulative_earned == pytest.approx(800 - 222.7397, abs=1e-3)
    assert before > 0


def test_in_force_by_month_spans_every_month(book):
    rows = premium.policies_in_force_by_month(book).collect()
    months = [r.month for r in rows]
    assert months[0] == D(2024, 12, 1) and months[-1] == D(2029, 12, 1)
    assert len(months) == 61
    at = {r.month: r.in_force for r in rows}
    assert at[D(2024, 12, 1)] == 1
    assert at[D(2026, 1, 1)] == 3
