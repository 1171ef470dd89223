"""How the book and its loss ratio developed over time.

Both reports look at the book at a series of instants. No snapshot is built for
any of them. Each policy version adds its share at the first instant it is valid
and takes it back at the first instant it no longer is, so a version gives at most
two small rows, summed per instant. A running sum over the instants does the rest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policybook.functions.columns import KEY, MONEY_SUM, ratio
from policybook.sources.curated import UNREFERENCED_CLAIM


def _running(c: str) -> Column:
    """Sum up to each instant; there is one row per instant."""
    return F.sum(c).over(Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))


def month_starts(first: str, last: str) -> list[str]:
    """First days of the months ``first`` to ``last`` (``yyyy-MM``), both included."""
    (year, month), (last_year, last_month) = (map(int, m.split("-")[:2]) for m in (first, last))
    numbers = range(year * 12 + month - 1, last_year * 12 + last_month)
    return [dt.date(n // 12, n % 12 + 1, 1).isoformat() for n in numbers]


def _first_at(instants: Sequence[str], value: Column, type_: str) -> Column:
    """Number of the first instant at or after ``value``; their count if none is, or ``value`` is null."""
    known = F.array(*[F.lit(i).cast(type_) for i in instants])
    return F.when(value.isNull(), F.lit(len(instants))).otherwise(F.size(F.filter(known, lambda i: i < value)))


def _zero(c: str | Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast(MONEY_SUM)


def loss_ratio_as_of(versions: DataFrame, raw_claims: DataFrame, instants: Sequence[str]) -> DataFrame:
    """Book-basis loss ratio as it was known at each of ``instants`` (ISO text in ascending order).

    ``versions`` is a policy history and ``raw_claims`` the claim feed with all
    revisions. A claim counts with the amount last reported by the instant, and
    only while its policy is in the book.
    """
    def at(value: Column) -> Column:
        return _first_at(instants, value, "timestamp")

    spans = versions.select(*KEY, "premium", at(F.col("valid_from")).alias("since"), at(F.col("valid_to")).alias("until"))
    spans = spans.where("since < until")
    revisions = Window.partitionBy(
        "claim_ref", F.when(F.col("claim_ref").isNull(), F.struct(*UNREFERENCED_CLAIM))).orderBy("reported_at")
    known = (raw_claims.where("claim_amount is not null")
             .withColumn("_revised_at", F.lead("reported_at").over(revisions))
             .select(*KEY, "claim_amount", at(F.col("reported_at")).alias("reported"), at(F.col("_revised_at")).alias("until")))
    in_book = spans.groupBy(*KEY).agg(F.min("since").alias("since"))
    costs = (known.join(in_book, KEY).withColumn("since", F.greatest("since", "reported")).where("since < until"))

    def steps(rows: DataFrame, count: int, premium: Column, cost: Column) -> DataFrame:
        return rows.select(F.explode(F.array(*[
            F.struct(F.col(edge).alias("at"), F.lit(sign * count).alias("n"), (premium * sign).cast(MONEY_SUM).alias("premium"),
                     (cost * sign).cast(MONEY_SUM).alias("cost")) for edge, sign in (("since", 1), ("until", -1))])).alias("s")).select("s.*")

    none = F.lit(0)
    every = versions.sparkSession.createDataFrame(list(enumerate(instants)), "at int, as_of string")
    summed = (steps(spans, 1, _zero("premium"), none).union(steps(costs, 0, none, F.col("claim_amount")))
              .groupBy("at").agg(F.sum("n").alias("n"), F.sum("premium").alias("premium"), F.sum("cost").alias("cost")))
    return every.join(summed, "at", "left").select(
        F.col("as_of").cast("timestamp").alias("as_of"),
        F.coalesce(_running("n"), F.lit(0)).cast("bigint").alias("policies"),
        _zero(_running("premium")).alias("total_premium"),
        _zero(_running("cost")).alias("total_claim_cost"),
    ).withColumn("loss_ratio", ratio("total_claim_cost", "total_premium")).orderBy("as_of")


def premium_movement(versions: DataFrame, first: str, last: str) -> DataFrame:
    """Premium of live policies at the start of each month, what changed it, and at the end.

    A policy is live while its ``end_date`` lies ahead. Premium that leaves the
    book is ``cancelled`` if the policy was cancelled by the end of the month,
    else ``expired``. Months run from ``first`` to ``last`` (``yyyy-MM``).
    """
    months = month_starts(first, last)
    after = dt.date.fromisoformat(months[-1]) + dt.timedelta(days=31)
    days = [*months, after.replace(day=1).isoformat()]
    instants = [f"{day}T00:00:00Z" for day in days]
    ended = F.when(F.col("end_date").isNull(), F.lit(0)).otherwise(_first_at(days, F.col("end_date"), "date"))
    seen = versions.select(
        *KEY, "version", _zero("premium").alias("premium"), "is_cancelled", ended.alias("ended"),
        _first_at(instants, F.col("valid_from"), "timestamp").alias("since"),
        _first_at(instants, F.col("valid_to"), "timestamp").alias("until")).where("since < until")
    before = Window.partitionBy(*KEY).orderBy("version")
    was_live = F.coalesce(F.lag("ended").over(before) >= F.col("since"), F.lit(False))
    pairs = seen.withColumns({"_was": F.when(was_live, F.lag("premium").over(before)),
                              "_now": F.when(F.col("ended") > F.col("since"), F.col("premium"))})
    # A version changes the premium when it takes over, and again if it ends while it is valid.
    runs_out = (F.col("ended") > F.col("since")) & (F.col("ended") < F.col("until"))
    moves = pairs.select(F.explode(F.array(
        F.struct(F.col("since").alias("at"), F.col("_was").alias("was"), F.col("_now").alias("now"), "is_cancelled"),
        F.struct(F.when(runs_out, F.col("ended")).alias("at"), F.col("premium").alias("was"),
                 F.lit(None).cast(MONEY_SUM).alias("now"), "is_cancelled"))).alias("m")).select("m.*").where("at is not null")
    was, now, cancelled = F.col("was"), F.col("now"), F.col("is_cancelled")
    summed = moves.groupBy("at").agg(
        _zero(F.sum(F.when(was.isNull(), now))).alias("added"),
        _zero(F.sum(now - was)).alias("repriced"),
        _zero(F.sum(F.when(now.isNull() & cancelled, was))).alias("cancelled"),
        _zero(F.sum(F.when(now.isNull() & ~cancelled, was))).alias("expired"))
    every = versions.sparkSession.createDataFrame(list(enumerate(days)), "at int, day string")
    change = _zero("added") + _zero("repriced") - _zero("cancelled") - _zero("expired")
    # What is live at the first instant is opening premium; each later instant closes the month before it.
    return (
        every.join(summed, "at", "left").withColumn("change", change).withColumn("closing", _running("change"))
        .withColumn("opening", F.lag("closing").over(Window.orderBy("at"))).where("at > 0")
        .select(F.add_months(F.col("day").cast("date"), -1).alias("month"), _zero("opening").alias("opening_premium"),
                *[_zero(c).alias(f"{c}_premium") for c in ("added", "repriced", "cancelled", "expired", "closing")])
        .orderBy("month")
    )
