"""Tables with other column names adapted to the policy and claim columns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from policybook.sources.schema import as_claims, as_policies


def test_claims_are_renamed_and_cast(spark):
    losses = spark.createDataFrame([(7, "2026-01-31", "12.5")], "insured int, day string, paid string")
    claims = as_claims(losses, {"customer_id": "insured", "claim_date": "day", "claim_amount": "paid"})
    assert claims.columns == ["customer_id", "vehicle_id", "claim_date", "claim_amount"]
    assert [tuple(r) for r in claims.collect()] == [(7, 7, dt.date(2026, 1, 31), Decimal("12.50"))]


@pytest.mark.parametrize("columns", [{"vehicle_id": "vehicel"}, {"vehicel_id": "customer_id"}])
def test_unknown_columns_are_an_error(spark, columns):
    with pytest.raises(ValueError, match="vehicel"):
        as_policies(spark.range(1).withColumnRenamed("id", "customer_id"), columns)
