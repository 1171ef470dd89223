"""Month-end closing and risk reports on small books worked out by hand. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from policybook.operators import actuarial, profitability, risk
from policybook.sources.raw import CLAIMS_SCHEMA, POLICIES_SCHEMA

D = dt.date


def at(month: int, day: int) -> dt.datetime:
    return dt.datetime(2025, month, day, tzinfo=dt.timezone.utc)


def policy(customer: int, premium: int | None, loaded: dt.datetime, tenure: int = 1):
    return (customer, 1, tenure, "2025-01-01", D(2025, 1, 1), D(2026, 1, 1), premium and Decimal(premium), "taxi", "agent", loaded)


def claim(ref: str | None, customer: int, amount: int | None, reported: dt.datetime, day: dt.date = D(2025, 1, 5)):
    return (ref, customer, 1, day, amount and Decimal(amount), 1, reported, None)


@pytest.fixture()
def feeds(spark, scratch_dir):
    """Policy 1 is corrected twice, once in its own month; claim "a" is revised in February and March."""
    policies = [policy(1, 100, at(1, 5)), policy(1, 120, at(1, 20)), policy(1, 90, at(3, 2)), policy(1, 90, at(3, 2)),
                policy(2, 50, at(2, 10)), policy(3, None, at(2, 11))]
    claims = [claim("a", 1, 40, at(1, 9)), claim("a", 1, 70, at(2, 9)), claim("a", 1, 30, at(3, 9)), claim("a", 1, None, at(3, 10)),
              claim(None, 9, 5, at(2, 1)), claim(None, 9, 5, at(2, 1)), claim(None, 9, 5, at(2, 2))]
    spark.createDataFrame(policies, POLICIES_SCHEMA).write.parquet(f"{scratch_dir}/policies.parquet")
    spark.createDataFrame(claims, CLAIMS_SCHEMA).write.parquet(f"{scratch_dir}/claims.parquet")
    return scratch_dir


#: month, new policies, premium, corrections, new claims, cost, corrections
LEDGER = [(1, 1, 100, 20, 1, 40, 0), (2, 1, 50, 0, 2, 10, 30), (3, 0, 0, -30, 0, 0, -40)]
RATIOS = [40 / 120, 80 / 170, 40 / 140]


def in_short(months) -> list[tuple]:
    rows = months.collect()
    assert [r.loss_ratio_to_date for r in rows] == pytest.approx(RATIOS[:len(rows)])
    return [(r.month.month, *map(int, r[1:7])) for r in rows]


def book(spark, n: int):
    return spark.createDataFrame([policy(i, 100, at(1, 1)) for i in range(n)], POLICIES_SCHEMA)


def test_simulated_cost_follows_the_exact_distribution(spark):
    """One claim of 10 on each of 400 policies: a trial's cost is 10 times a Poisson number of mean 400."""
    claims = spark.createDataFrame([claim(str(i), i, 10, at(1, 9)) for i in range(400)], CLAIMS_SCHEMA)
    rows = risk.simulate_claim_cost(book(spark, 500), claims).collect()
    chances = np.cumsum([math.exp(k * math.log(400) - 400 - math.lgamma(k + 1)) for k in range(700)])
    for row in rows:
        error = 4 * math.sqrt(row.probability * (1 - row.probability) / 2000)
        low, high = (int(np.searchsorted(chances, row.probability + e)) * 10 for e in (-error, min(error, 0.9999999 - row.probability)))
        assert low <= row.claim_cost <= high and row.loss_ratio == pytest.approx(float(row.claim_cost) / 50_000)
    assert [r.probability for r in rows] == list(risk.QUANTILES) and sorted(r.claim_cost for r in rows) == [r.claim_cost for r in rows]
    again = risk.simulate_claim_cost(book(spark, 500).repartition(5), claims.repartition(7))
    assert again.collect() == rows


def test_simulated_cost_without_claims_or_policies(spark):
    none = spark.createDataFrame([], CLAIMS_SCHEMA)
    assert {(r.claim_cost, r.loss_ratio) for r in risk.simulate_claim_cost(book(spark, 3), none, trials=10).collect()} == {(0, 0.0)}
    assert {(r.claim_cost, r.loss_ratio) for r in risk.simulate_claim_cost(book(spark, 0), none, trials=10).collect()} == {(0, None)}


def test_time_to_first_claim_by_hand(spark):
    """Of four policies one claims on day 4, twice on day 10 of which one policy already claimed, one never."""
    claims = spark.createDataFrame([claim("a", 0, 1, at(1, 9)), claim("b", 0, 1, at(1, 9), D(2025, 1, 11)), claim("c", 1, 1, at(1, 9), D(2025, 1, 11)),
                                    claim("d", 2, 1, at(1, 9), D(2024, 1, 1))], CLAIMS_SCHEMA)
    rows = [tuple(r) for r in risk.time_to_first_claim(book(spark, 4), claims, "2025-06-01").collect()]
    assert rows == [(1, 4, 4, 1, 0.75), (1, 10, 3, 1, pytest.approx(0.5))]


def test_worst_days_span_days_without_claims_and_the_year_end(spark):
    days = [(D(2024, 12, 30), 10), (D(2025, 1, 4), 10), (D(2025, 1, 6), 15), (D(2025, 3, 1), 20)]
    claims = spark.createDataFrame([claim(str(i), i, amount, at(1, 9), day) for i, (day, amount) in enumerate(days)], CLAIMS_SCHEMA)
    assert [tuple(r) for r in risk.worst_days_by_year(claims).collect()] == [
        (2024, D(2024, 12, 30), 2, Decimal(20)), (2025, D(2025, 1, 4), 2, Decimal(25))]


def test_subtotals_of_an_empty_book(spark):
    rows = profitability.loss_ratio_subtotals(book(spark, 0), spark.createDataFrame([], CLAIMS_SCHEMA)).collect()
    assert [tuple(r) for r in rows] == [(False, False, False, None, None, None, 0, 0, 0, None)]


def test_chain_ladder_counts_claims_as_known_at_the_valuation_date(spark):
    """Cohort 1 was sold in January, cohort 2 in February; valued at the end of March.

    Reported by month since sale: cohort 1 has 100, 150 and 180, cohort 2 has 200 and 240.
    The revision to 999 arrived later. The factors are (150 + 240) / (100 + 200) and 180 / 150.
    """
    sold = spark.createDataFrame([(1, 1, D(2025, 1, 1)), (2, 1, D(2025, 2, 1)), (3, 1, D(2025, 3, 1))], "customer_id long, vehicle_id long, purchase_date date")
    claims = spark.createDataFrame([
        claim("a", 1, 100, at(1, 9)), claim("a", 1, 150, at(2, 9)), claim("b", 1, 30, at(3, 9)), claim("b", 1, 30, at(3, 9)), claim("a", 1, 999, at(4, 1)),
        claim("c", 2, 200, at(2, 9)), claim("c", 2, 240, at(3, 9)), claim("d", 3, 10, at(3, 9)), claim("e", 9, 5000, at(1, 9))], CLAIMS_SCHEMA)
    rows = [(r.cohort_month, int(r.reported_cost), r.development_factor, r.reserve) for r in actuarial.chain_ladder_reserve(sold, claims, "2025-03-31").collect()]
    assert rows == [(1, 180, 1.0, 0.0), (2, 240, pytest.approx(1.2), pytest.approx(48)), (3, 10, pytest.approx(1.3 * 1.2), pytest.approx(5.6))]
