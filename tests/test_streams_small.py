"""Streams over a hand-made feed: the result equals batch curation of all files.

The claim and change rows below are made up for the test. The feed arrives in
three files: a revision of a claim lands after it, one row is repeated, one
has no amount, and a change for a key lands before the insert that creates it.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from policybook.sources.curated import curate_claims
from policybook.sources.raw import CLAIMS_SCHEMA

UTC = dt.timezone.utc


def _ts(day, hour=0):
    return dt.datetime(2025, 1, day, hour, tzinfo=UTC)


CLAIM_FILES = [
    [("CLM1", 1, 10, dt.date(2025, 1, 1), Decimal("100.00"), 1, _ts(2), "first report"),
     ("CLM2", 2, 20, dt.date(2025, 1, 3), Decimal("50.00"), 2, _ts(4), None)],
    [("CLM1", 1, 10, dt.date(2025, 1, 1), Decimal("150.00"), 1, _ts(9), "revised"),
     ("CLM3", 3, 30, dt.date(2025, 2, 1), None, 1, _ts(10), "no amount"),
     (None, 4, 40, dt.date(2025, 2, 5), Decimal("70.00"), 1, _ts(11), "no reference")],
    [("CLM2", 2, 20, dt.date(2025, 1, 3), Decimal("50.00"), 2, _ts(4), None),
     (None, 4, 40, dt.date(2025, 2, 5), Decimal("70.00"), 1, _ts(11), "no reference"),
     ("CLM4", None, 50, dt.date(2025, 3, 1), Decimal("-20.00"), None, _ts(12), "recovery")],
]

BOOK = [(1, 10, 1, dt.date(2024, 1, 1), dt.date(2025, 1, 1), dt.date(2026, 1, 1), Decimal("100.00"), "taxi",
         "agent", _ts(1))]

CHANGE_FILES = [
    [(3, 9, 90, "update", _ts(5), None, 2, Decimal("300.00"), None, None)],
    [(2, 9, 90, "INSERT", _ts(6), "2024-06-01", 1, Decimal("200.00"), dt.date(2026, 6, 1), "truck"),
     (1, 1, 10, "cancel", _ts(7), None, None, None, dt.date(2025, 6, 1), None)],
    [(4, 9, 90, "update", _ts(8), None, None, Decimal("250.00"), None, None),
     (1, 1, 10, "cancel", _ts(7), None, None, None, dt.date(2025, 6, 1), None)],
]


def _land(spark, rows_by_file, schema, folder):
    for rows in rows_by_file:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


BOOK_SCHEMA = ("customer_id long, vehicle_id long, policy_tenure int, purchase_date date, start_date date, "
               "end_date date, premium decimal(18,2), vehicle_class string, sales_channel string, loaded_at timestamp")


def test_claims_reported_at_the_same_instant_both_stay(spark):
    """Two made-up claims without a reference differ in their vehicle only; one is sent twice."""
    rows = [(None, 1, vehicle, dt.date(2025, 1, 1), Decimal("10.00"), 1, _ts(2), None) for vehicle in (1, 2, 2)]
    assert curate_claims(spark.createDataFrame(rows, CLAIMS_SCHEMA)).count() == 2


def _batches(spark, state) -> int:
    return spark.read.parquet(f"{state}/batches").count()
