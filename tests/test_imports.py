"""Importing tables with other names and types; all rows are made up for the test."""

from __future__ import annotations

from decimal import Decimal

import pytest

from policybook.plans import imports

POLICIES = {"customer_id": "holder", "vehicle_id": "plate", "purchase_date": "sold", "premium": "price"}
CLAIMS = {"vehicle_id": "plate", "claim_date": "day", "claim_amount": "paid"}


@pytest.fixture(scope="module")
def tables(spark):
    nan = float("nan")
    policies = spark.createDataFrame(
        [("1", 10, "2024-01-31", 100.005), ("1", 11, "2024-01-02", 0.0), ("2", 12, "soon", 5.0), ("x", 13, "2024-01-01", 5.0),
         ("3", 14, "2024-02-01", -1.0), ("3", 15, "2024-02-01", nan), ("3", 16, "2024-02-01", 50.0), ("3", 16, "2024-02-01", 50.0)],
        "holder string, plate long, sold string, price double")
    claims = spark.createDataFrame(
        [(10, "2024-05-01", 20.0, 1), (10, "2024-05-01", 20.0, 1), (10, "2024-05-01", 20.0, 2), (11, None, 1.0, 1), (11, "2024-05-01", nan, 1),
         (14, "2024-05-01", 1.0, 1), (None, "2024-05-01", 1.0, 1)], "plate long, day string, paid double, line int")
    return policies, claims


def test_rows_are_mapped_or_rejected_with_a_reason(spark, tables, scratch_dir):
    policies, claims, folder = imports.import_book(*tables, POLICIES, CLAIMS, scratch_dir)
    assert {(r.customer_id, r.vehicle_id, r.premium) for r in policies.collect()} == {
        (1, 10, Decimal("100.01")), (1, 11, Decimal(0)), (3, 16, Decimal(50))}
    assert policies.count() == 3 and [(r.customer_id, r.claim_amount) for r in claims.collect()] == [(1, Decimal(20))] * 2
    reasons = {r.vehicle_id: r.reason for r in spark.read.parquet(f"{folder}/rejected_policies").collect()}
    assert reasons == {12: "missing_purchase_date", 13: "missing_key", 14: "bad_premium", 15: "bad_premium"}
    assert sorted(r.reason for r in spark.read.parquet(f"{folder}/rejected_claims").collect()) == [
        "bad_amount", "missing_claim_date", "no_policy", "no_policy"]
    rows = [tuple(r) for r in imports.loss_ratio_by_sale_date(policies, claims).collect()]
    assert rows == [(2024, 1, 2, 2, Decimal("100.01"), Decimal(40), pytest.approx(40 / 100.01)), (2024, 2, 1, 0, 50, 0, 0.0)]


def test_mapping_of_an_unknown_or_missing_column_fails(tables, scratch_dir):
    with pytest.raises(ValueError, match="no such columns: cost"):
        imports.import_book(*tables, POLICIES | {"premium": "cost"}, CLAIMS, scratch_dir)
    with pytest.raises(ValueError, match="gives no premium"):
        imports.import_book(*tables, {k: v for k, v in POLICIES.items() if k != "premium"}, CLAIMS, scratch_dir)
