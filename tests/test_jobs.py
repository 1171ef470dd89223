"""Jobs and preparation steps: reruns, repeated feeds and band sizes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from policybook.plans import jobs
from policybook.plans.reports import policy_book
from policybook.sources.raw import read_policy_changes


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_rerun_writes_the_same_table(spark, sf0001, scratch_dir):
    first = jobs.ingest_policies(spark, sf0001, out_dir=scratch_dir)
    second = jobs.ingest_policies(spark, sf0001, out_dir=scratch_dir)
    assert first.inputFiles() != second.inputFiles()
    assert _same(first, second)


def test_ingest_writes_quarantine_and_revision_tables(spark, odd, scratch_dir):
    claims = jobs.ingest_claims(spark, odd, out_dir=scratch_dir)
    run = claims.inputFiles()[0].rsplit("/claims/", 1)[0]
    quarantine = spark.read.parquet(f"{run}/claim_quarantine")
    revisions = spark.read.parquet(f"{run}/claim_revisions")
    assert quarantine.count() > 0 and set(r.reason for r in quarantine.select("reason").distinct().collect()) == {
        "null_amount"}
    assert revisions.count() > 0
    assert claims.filter(F.col("claim_amount").isNull()).count() == 0
