"""Bursts of claims: customers who report several in quick succession."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policybook.functions.columns import money_sum
from policybook.sources.raw import CLAIMS_SCHEMA


def first_reports(rows: DataFrame) -> DataFrame:
    """The first report of each claim that names a customer and an amount.

    Revisions and repeats of a reference drop out. Rows without a reference are claims of
    their own, those equal in every column once.
    """
    own = F.when(F.col("claim_ref").isNull(), F.struct(*CLAIMS_SCHEMA.names))
    earliest = Window.partitionBy("claim_ref", own).orderBy("reported_at", "customer_id", "vehicle_id", "claim_amount")
    named = rows.filter(F.col("customer_id").isNotNull() & F.col("claim_amount").isNotNull())
    return named.withColumn("_rn", F.row_number().over(earliest)).filter("_rn = 1").drop("_rn")


def claim_bursts(reports: DataFrame, gap: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Longest runs of two or more claims of a customer, each reported at most ``gap`` after the one before.

    Time is cut into stretches as long as ``gap``: claims within one always belong together.
    So claims are added up per stretch and vehicle first, and only a customer's
    stretches are put in order, however many claims the customer has.
    """
    width = int(gap / dt.timedelta(microseconds=1))
    moment = F.unix_micros("reported_at")
    parts = reports.groupBy("customer_id", F.floor(moment / width).alias("stretch"), "vehicle_id").agg(
        F.min("reported_at").alias("first"), F.max("reported_at").alias("last"),
        F.count(F.lit(1)).alias("n"), F.sum("claim_amount").alias("cost"))
    in_order = Window.partitionBy("customer_id").orderBy("stretch")
    since = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    stretches = (
        parts.groupBy("customer_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opens", F.when(F.coalesce(since > width, F.lit(True)), F.col("first")))
        .select("customer_id", "stretch", F.last("opens", ignorenulls=True).over(in_order).alias("first_reported_at")))
    return (
        parts.join(stretches, ["customer_id", "stretch"]).groupBy("customer_id", "first_reported_at").agg(
            F.max("last").alias("last_reported_at"), F.sum("n").cast("bigint").alias("claims"),
            F.count_distinct("vehicle_id").alias("vehicles"), money_sum("cost").alias("total_claim_cost"))
        .filter("claims >= 2"))
