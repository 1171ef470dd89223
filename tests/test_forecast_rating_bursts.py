"""Run-off forecast, rating factors, renewal terms and bursts of claims on small books. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from policybook.operators import bursts, forecast
from policybook.sources.raw import CLAIMS_SCHEMA

D = dt.date
BOOK = "customer_id long, vehicle_id long, policy_tenure int, start_date date, end_date date, premium decimal(18,2), vehicle_class string, is_cancelled boolean"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day, hours=hour)


def claim(ref, customer, vehicle, amount, reported, day=D(2025, 1, 5)):
    return (ref, customer, vehicle, day, amount and Decimal(amount), 1, reported, None)


def test_runoff_forecast_by_hand(spark):
    """Two segments of one policy each: 100 covered days that cost 50, and a start on the valuation date."""
    book = spark.createDataFrame([(1, 1, 1, D(2025, 1, 1), D(2026, 1, 1), Decimal(365), None, False),
                                  (2, 1, 1, D(2025, 4, 11), D(2026, 4, 11), Decimal(730), "taxi", False)], BOOK)
    claims = spark.createDataFrame([claim("a", 1, 1, 50, at(9)), claim("b", 1, 1, 9, at(9), D(2025, 4, 11)),
                                    claim("c", 1, 1, 9, at(9), D(2024, 12, 31)), claim("d", None, 1, 9, at(9))], CLAIMS_SCHEMA)
    months = forecast.runoff_profit_forecast(book, claims, "2025-04-11", growth=0.1).collect()
    assert [r.month for r in months] == [D(2025, m, 1) for m in range(4, 13)] + [D(2026, m, 1) for m in range(1, 5)]
    assert months[0][1:] == pytest.approx((20 * 1 + 20 * 2, 20 * 0.5, 50, 50))
    assert months[-1][1:3] == pytest.approx((10 * 2, 0))
    assert months[-1].cumulative_profit == pytest.approx(265 + 730 - 0.5 * 265)


def test_bursts_by_hand(spark):
    """Gaps of exactly seven days hold a burst together; one hour more ends it."""
    rows = [claim("a", 1, 1, 10, at(0)), claim("a", 1, 1, 99, at(8)), claim("b", 1, 2, 10, at(7)), claim("c", 1, None, 10, at(14)),
            claim("d", 1, 1, 10, at(21, 1)), claim(None, 1, 1, 5, at(22)), claim(None, 1, 1, 5, at(22)),
            claim("e", 2, 1, 10, at(0)), claim("f", 2, 1, None, at(1)), claim("g", None, 1, 10, at(1))]
    found = bursts.claim_bursts(bursts.first_reports(spark.createDataFrame(rows, CLAIMS_SCHEMA))).orderBy("first_reported_at")
    assert [(r.customer_id, r.claims, r.vehicles, int(r.total_claim_cost)) for r in found.collect()] == [(1, 3, 2, 30), (1, 2, 1, 15)]
