"""Reports on how the book developed, on small books worked out by hand and against snapshots."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from policybook.operators import development, profitability

D = dt.date
VERSIONS = ("customer_id long, vehicle_id long, version int, valid_from timestamp, valid_to timestamp, "
            "premium decimal(18,2), end_date date, is_cancelled boolean")


def at(month: int, day: int, year: int = 2025) -> dt.datetime:
    return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)


def versions(spark):
    """Policy 1 is repriced in February and cancelled in March; policy 2 runs out in February."""
    return spark.createDataFrame([
        (1, 1, 1, at(1, 10), at(2, 10), Decimal(100), D(2026, 1, 1), False),
        (1, 1, 2, at(2, 10), at(3, 10), Decimal(130), D(2026, 1, 1), False),
        (1, 1, 3, at(3, 10), None, Decimal(130), D(2025, 3, 20), True),
        (2, 1, 1, at(12, 1, 2024), None, Decimal(50), D(2025, 2, 15), False),
    ], VERSIONS)


def test_premium_movement(spark):
    rows = [tuple(map(int, r[1:])) for r in development.premium_movement(versions(spark), "2025-01", "2025-04").collect()]
    #       opening, added, repriced, cancelled, expired, closing
    assert rows == [(50, 100, 0, 0, 0, 150), (150, 0, 30, 0, 50, 130), (130, 0, 0, 130, 0, 0), (0, 0, 0, 0, 0, 0)]


def test_loss_ratio_as_of_counts_claims_as_then_known(spark):
    claims = spark.createDataFrame([
        ("a", 1, 1, D(2025, 1, 5), Decimal(40), 1, at(1, 5)),  # reported before the policy was loaded
        ("a", 1, 1, D(2025, 1, 5), Decimal(65), 1, at(2, 20)),
        ("a", 1, 1, D(2025, 1, 5), Decimal(65), 1, at(2, 20)),
        (None, 2, 1, D(2025, 1, 5), Decimal(10), 1, at(2, 1)),
        ("b", 9, 9, D(2025, 1, 5), Decimal(999), 1, at(1, 5)),
    ], "claim_ref string, customer_id long, vehicle_id long, claim_date date, claim_amount decimal(18,2), claim_type int, reported_at timestamp")
    instants = ["2024-01-01T00:00:00Z", "2025-01-06T00:00:00Z", "2025-02-01T00:00:00Z", "2025-03-01T00:00:00Z"]
    rows = [(r.policies, int(r.total_premium), int(r.total_claim_cost), r.loss_ratio)
            for r in development.loss_ratio_as_of(versions(spark), claims, instants).collect()]
    assert rows == [(0, 0, 0, None), (1, 50, 0, 0.0), (2, 150, 50, 50 / 150), (2, 180, 75, 75 / 180)]


def test_rate_adequacy(spark):
    book = spark.createDataFrame([
        (1, 1, 2, D(2025, 1, 1), Decimal(100), "taxi"), (2, 1, 2, D(2025, 1, 1), Decimal(100), "taxi"), (3, 1, 1, D(2025, 1, 1), Decimal(9), None),
    ], "customer_id long, vehicle_id long, policy_tenure int, purchase_date date, premium decimal(18,2), vehicle_class string")
    claims = spark.createDataFrame([(1, 1, Decimal(150)), (1, 1, Decimal(100)), (3, 1, Decimal(5))],
                                   "customer_id long, vehicle_id long, claim_amount decimal(18,2)")
    card = spark.createDataFrame([("taxi", 2, Decimal(70), D(2024, 1, 1), None), ("taxi", 2, Decimal(60), D(2024, 6, 1), None)],
                                 "vehicle_class string, policy_tenure int, annual_rate decimal(18,2), valid_from date, valid_to date")
    rows = [tuple(r) for r in profitability.rate_adequacy(book, claims, card).collect()]
    assert rows == [(None, 1, 1, 1, 0, 0, None, False), ("taxi", 2, 2, 0, 240, 250, 250 / 240, True)]
