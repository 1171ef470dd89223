"""Physical plans: built-in expressions only, no pair-producing joins, pruned
scans and the expected number of shuffles."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from policybook.plans import reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


REPORTS = [
    name for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and not name.startswith("_")
    and name not in ("policy_book", "claim_table", "claim_propensity_scores")
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_rows_and_no_pair_joins(spark, sf001, name):
    plan = plan_text(getattr(reports, name)(spark, sf001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, f"{name} plans {operator}"


@pytest.mark.parametrize("name", ["monthly_claim_cost", "loss_ratio_by_tenure_book", "claims_with_policies"])
def test_claim_reports_skip_the_description(spark, sf001, name):
    plan = plan_text(getattr(reports, name)(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "claims.parquet" in line]
    assert scans and all("description" not in line for line in scans)


def test_book_and_feed_share_one_shuffle(spark, sf001):
    plan = plan_text(reports.policy_history_versions(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning\(customer_id", plan)) == 1


def test_claims_are_summed_before_the_join(spark, sf001):
    plan = plan_text(reports.loss_ratio_by_tenure_book(spark, sf001))
    assert "partial_sum(claim_amount" in plan
    assert "WindowGroupLimit" in plan


def test_sale_year_filter_reaches_the_scan_of_a_curated_table(spark, sf0001, scratch_dir):
    from policybook.operators import premium

    path = f"{scratch_dir}/policies"
    reports.policy_book(spark, sf0001).write.parquet(path)
    plan = plan_text(premium.total_premium(spark.read.parquet(path), 2024))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    pushed = scan.split("PushedFilters: [", 1)[1]
    assert pushed.startswith("IsNotNull(purchase_date), GreaterThanOrEqual(purchase_date,2024-01-01), LessThan(")
    assert "ReadSchema: struct<purchase_date:date,premium:decimal(18,2)>" in scan
