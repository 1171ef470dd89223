"""Properties that hold on any book: bounds, invariances and accuracy."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from policybook.functions.columns import KEY
from policybook.operators import approximate, claims as claim_ops, premium
from policybook.operators.claims import reporting_lag
from policybook.plans.reports import claim_table, policy_book


@pytest.fixture(scope="module")
def book(spark, sf001):
    return policy_book(spark, sf001).cache()


@pytest.fixture(scope="module")
def claims(spark, sf001):
    return claim_table(spark, sf001).cache()


def _keys(df):
    return {(r.customer_id, r.vehicle_id) for r in df.select(*KEY).collect()}


def test_metrics_ignore_partitioning(book, claims):
    from policybook.operators import profitability

    def rows(p, c):
        return sorted(tuple(r) for r in profitability.loss_ratio(p, c, ["policy_tenure"], "book").collect())

    assert rows(book, claims) == rows(book.repartition(13), claims.coalesce(1))
    earned = [premium.earned_premium_by_month(b).collect() for b in (book, book.repartition(3, "vehicle_class"))]
    assert [r.month for r in earned[0]] == [r.month for r in earned[1]]
    assert [r.earned_premium for r in earned[0]] == pytest.approx([r.earned_premium for r in earned[1]], rel=1e-12)


def test_monthly_costs_add_to_the_total(claims):
    monthly = claim_ops.monthly_claim_cost(claims).agg(F.sum("total_claim_cost")).first()[0]
    assert monthly == claims.agg(F.sum("claim_amount")).first()[0]


def test_coverage_earning_is_bounded(book):
    earned = premium.earned_premium(book, "2026-02-28", "coverage").first().earned_premium
    written = float(premium.total_premium(book).first().total_premium)
    assert 0 <= earned <= written
    by_month = premium.earned_premium_by_month(book).agg(F.sum("earned_premium")).first()[0]
    assert by_month == pytest.approx(written, rel=1e-9)


def _rank_ok(values, p, q):
    n = len(values)
    at_most = sum(v <= p for v in values) / n
    below = sum(v < p for v in values) / n
    return at_most >= q - 0.01 and below <= q + 0.01


def test_amount_quantiles_within_rank_error(claims):
    out = approximate.claim_amount_quantiles(claims).collect()
    amounts = {}
    for r in claims.select("claim_type", "claim_amount").collect():
        amounts.setdefault(r.claim_type, []).append(r.claim_amount)
    for row in out:
        values = amounts[row.claim_type]
        assert row.claims == len(values)
        for q, p in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, p, q)


def test_lag_quantiles_within_rank_error(claims):
    out = approximate.reporting_lag_quantiles(claims).collect()
    lags = {}
    for r in claims.select(F.year("claim_date").alias("y"), F.month("claim_date").alias("m"),
                           reporting_lag().alias("lag")).collect():
        lags.setdefault((r.y, r.m), []).append(r.lag)
    for row in out:
        values = lags[(row.claim_year, row.claim_month)]
        assert row.claims == len(values)
        assert _rank_ok(values, row.p50_lag, 0.5) and _rank_ok(values, row.p90_lag, 0.9)


def test_distinct_claimants_within_five_percent(claims):
    exact = {
        (r.claim_year, r.claim_month): r.n
        for r in claims.filter(F.col("customer_id").isNotNull() & F.col("vehicle_id").isNotNull())
        .groupBy("claim_year", "claim_month").agg(F.countDistinct(*KEY).alias("n")).collect()
    }
    for row in approximate.distinct_claimants_by_month(claims).collect():
        truth = exact.get((row.claim_year, row.claim_month), 0)
        assert abs(row.claimants - truth) <= 0.05 * truth
