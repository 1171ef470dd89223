"""Written, earned and unearned premium.

A policy's cover runs from ``start_date`` for ``365 × policy_tenure`` days
(leap days ignored), earning its premium evenly per day.

Reports by calendar month use a sweep line. Each policy adds its daily
rate on its first day of cover and removes it the day after its last, so
the book becomes two small rows per policy, summed per day with a map-side
partial aggregate. A running sum over the days of the book's span (a few
thousand rows at most, whatever the size of the book) gives the daily
earning, and a sum per month the monthly one. Nothing is exploded per
policy and month, and no step grows with the number of policies beyond
the first aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policybook.functions.columns import MONEY_SUM, money_sum, ratio

DAYS_PER_YEAR = 365
DAYS_PER_MONTH = 30

# Earning rates are carried as exact decimals, so totals do not depend on the
# order in which rows are added up.
RATE = "decimal(38,12)"


def _date(d: str | dt.date):
    return F.to_date(F.lit(str(d)))


def tenure_days(days_per_year: int = DAYS_PER_YEAR):
    return (F.col("policy_tenure") * F.lit(days_per_year)).cast("int")


def policy_detail(policies: DataFrame, as_of: str | dt.date, days_per_year: int = DAYS_PER_YEAR) -> DataFrame:
    """Each policy with sale day, sale month, tenure days and days elapsed.

    ``days_elapsed`` counts from the sale to ``as_of`` and is negative for
    later sales; tenure days ignore leap days.
    """
    return policies.select(
        "customer_id", "vehicle_id", "policy_tenure", "purchase_date", "start_date", "end_date", "premium",
        F.dayofmonth("purchase_date").alias("purchase_day"),
        F.month("purchase_date").alias("purchase_month"),
        tenure_days(days_per_year).alias("tenure_days"),
        F.datediff(_date(as_of), F.col("purchase_date")).alias("days_elapsed"),
    )


def sold_in_year(policies: DataFrame, year: int) -> DataFrame:
    """Policies sold in calendar ``year``, with ``purchase_month`` added.

    The year is a date range rather than ``year(purchase_date) = y``, so on
    a book stored partitioned or sorted by sale date the filter prunes files.
    """
    first, after = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    return (
        policies.filter((F.col("purchase_date") >= _date(first)) & (F.col("purchase_date") < _date(after)))
        .withColumn("purchase_month", F.month("purchase_date"))
    )


def total_premium(policies: DataFrame, year: int | None = None) -> DataFrame:
    """Sum of premium over the book, or over sales of one year."""
    book = sold_in_year(policies, year) if year is not None else policies
    out = book.agg(money_sum("premium").alias("total_premium"))
    if year is not None:
        out = out.select(F.lit(year).cast("int").alias("year"), "total_premium")
    return out


def daily_premium_rate(policies: DataFrame, days_per_year: int = DAYS_PER_YEAR) -> DataFrame:
    """Total premium over total tenure days: a pooled premium per policy-day."""
    return policies.agg(
        money_sum("premium").alias("total_premium"),
        F.sum(tenure_days(days_per_year)).cast("bigint").alias("total_tenure_days"),
    ).withColumn("daily_premium", ratio("total_premium", "total_tenure_days"))


def coverage_days(as_of: str | dt.date, days_per_year: int = DAYS_PER_YEAR):
    """Days of each policy's cover before ``as_of``, from 0 to its tenure days."""
    td = tenure_days(days_per_year)
    elapsed = F.datediff(_date(as_of), F.col("start_date"))
    return F.least(F.greatest(elapsed, F.lit(0)), td)


def earned_by_group(policies: DataFrame, as_of: str | dt.date, by: list[str],
                    days_per_year: int = DAYS_PER_YEAR) -> DataFrame:
    """Premium earned to ``as_of`` over each policy's days of cover, per group.

    Premium × elapsed days is summed exactly in decimal per group and
    tenure, and divided by the tenure days only on those few sums; the
    shares are added as decimals too, so the figure does not depend on how
    the book is partitioned.
    """
    weighted = (F.col("premium") * coverage_days(as_of, days_per_year)).cast(MONEY_SUM)
    per_tenure = policies.groupBy(*by, "policy_tenure").agg(
        F.sum(weighted).alias("_weighted"), money_sum("premium").alias("_premium"))
    share = (F.col("_weighted") / (F.col("policy_tenure") * F.lit(days_per_year))).cast(RATE)
    grouped = per_tenure.groupBy(*by) if by else per_tenure
    return grouped.agg(
        money_sum("_premium").alias("total_premium"),
        F.sum(share).cast("double").alias("earned_premium"),
    )


def earned_premium(policies: DataFrame, as_of: str | dt.date, method: str,
                   days_per_year: int = DAYS_PER_YEAR) -> DataFrame:
    """Premium earned to ``as_of``.

    ``"since_purchase"`` is the pooled daily rate times the days from each
    sale to ``as_of``, uncapped, negative for later sales. ``"coverage"``
    earns each premium pro rata over its own days of cover, capped at the
    tenure, so it lies between 0 and the premium written.
    """
    if method == "since_purchase":
        out = policies.agg(
            F.sum("premium").alias("_premium"),
            F.sum(tenure_days(days_per_year)).alias("_days"),
            F.sum(F.datediff(_date(as_of), F.col("purchase_date"))).alias("_elapsed"),
        )
        return out.select((ratio("_premium", "_days") * F.col("_elapsed")).alias("earned_premium"))
    if method == "coverage":
        return earned_by_group(policies, as_of, [], days_per_year).select("earned_premium")
    raise ValueError(f"method must be 'since_purchase' or 'coverage', got {method!r}")


def monthly_premium_forecast(policies: DataFrame, method: str, as_of: str | dt.date = "2026-02-28",
                             months: int = 46, days_per_month: int = DAYS_PER_MONTH,
                             days_per_year: int = DAYS_PER_YEAR) -> DataFrame:
    """Monthly premium going forward.

    ``"per_policy"`` is the pooled daily rate times a ``days_per_month`` month;
    ``months`` is reported but does not enter it. ``"runoff"`` spreads the
    premium still unearned at ``as_of`` evenly over ``months``.
    """
    if method == "per_policy":
        value = daily_premium_rate(policies, days_per_year).select(
            (F.col("daily_premium") * F.lit(days_per_month)).alias("monthly_premium"))
    elif method == "runoff":
        value = earned_by_group(policies, as_of, [], days_per_year).select(
            ((F.col("total_premium").cast("double") - F.col("earned_premium")) / F.lit(months))
            .alias("monthly_premium"))
    else:
        raise ValueError(f"method must be 'per_policy' or 'runoff', got {method!r}")
    return value.select(F.lit(months).cast("int").alias("months"), "monthly_premium")


def unearned_premium(policies: DataFrame, as_of: str | dt.date, by: list[str]) -> DataFrame:
    """Written, earned and unearned premium at ``as_of`` per group."""
    out = earned_by_group(policies, as_of, by)
    return out.select(
        *by, "total_premium", "earned_premium",
        (F.col("total_premium").cast("double") - F.col("earned_premium")).alias("unearned_premium"),
    ).orderBy(*by)


def daily_earning(policies: DataFrame, from_day: str | dt.date | None = None,
                  days_per_year: int = DAYS_PER_YEAR, amount: Column | None = None) -> DataFrame:
    """Per day of the book's span: the amount earned that day (a decimal) and
    the number of policies earning, from a sweep over rate changes.

    Each policy earns ``amount`` (its premium by default) evenly over its
    tenure days; with ``from_day`` only days on or after it count. Amounts
    are summed exactly per day and tenure length, and divided by the tenure
    days only on those grouped sums, so the result is the same however the
    book is partitioned.
    """
    td = tenure_days(days_per_year)
    total = (F.col("premium") if amount is None else amount).cast("decimal(18,2)")
    first = F.col("start_date") if from_day is None else F.greatest(F.col("start_date"), _date(from_day))
    last_excl = F.date_add(F.col("start_date"), td)
    spans = (
        policies.select(first.alias("first_day"), last_excl.alias("end_day"), td.alias("td"),
                        total.alias("amount"))
        .filter(F.col("first_day") < F.col("end_day"))
    )
    changes = (
        spans.select("td", F.explode(F.array(
            F.struct(F.col("first_day").alias("day"), F.col("amount").alias("d_amount"), F.lit(1).alias("d_n")),
            F.struct(F.col("end_day").alias("day"), (-F.col("amount")).alias("d_amount"), F.lit(-1).alias("d_n")),
        )).alias("c"))
        .groupBy(F.col("c.day").alias("day"), "td")
        .agg(F.sum("c.d_amount").alias("d_amount"), F.sum("c.d_n").alias("d_n"))
        .groupBy("day")
        .agg(F.sum((F.col("d_amount") / F.col("td")).cast(RATE)).alias("d_rate"), F.sum("d_n").alias("d_n"))
    )
    span = changes.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", F.date_sub("hi", 1))).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.join(changes, "day", "left")
        .select(
            "day",
            F.sum(F.coalesce("d_rate", F.lit(0).cast(RATE))).over(running).cast(RATE).alias("earned"),
            F.sum(F.coalesce("d_n", F.lit(0))).over(running).alias("earning_policies"),
        )
    )


def earned_premium_by_month(policies: DataFrame, days_per_year: int = DAYS_PER_YEAR,
                            from_day: str | dt.date | None = None) -> DataFrame:
    """Premium earned per calendar month, each policy earning evenly per day.

    With ``from_day`` only days on or after it count.
    """
    daily = daily_earning(policies, from_day, days_per_year)
    return (
        daily.groupBy(F.trunc("day", "month").alias("month"))
        .agg(F.sum("earned").alias("_earned"), F.max("earning_policies").alias("_n"))
        .filter(F.col("_n") > 0)
        .select("month", F.col("_earned").cast("double").alias("earned_premium"))
        .orderBy("month")
    )


def runoff_schedule(policies: DataFrame, as_of: str | dt.date,
                    days_per_year: int = DAYS_PER_YEAR) -> DataFrame:
    """Monthly release of the premium unearned at ``as_of``, with its running total."""
    monthly = earned_premium_by_month(policies, days_per_year, from_day=as_of)
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_earned", F.sum("earned_premium").over(running)).orderBy("month")


def policies_in_force_by_month(policies: DataFrame) -> DataFrame:
    """Policies and premium in force at each month end, over the whole span.

    A policy is in force at a month's last day ``d`` when
    ``start_date <= d < end_date``: from the month of its start to the
    month before its end. Each policy adds itself in the first month and
    removes itself in the month of its end, and a running sum over the
    months gives the count.
    """
    first_month = F.trunc("start_date", "month")
    end_month = F.trunc("end_date", "month")
    changes = (
        policies.select(
            F.explode(F.array(
                F.struct(first_month.alias("month"), F.lit(1).alias("d_n"),
                         F.col("premium").alias("d_premium")),
                F.struct(end_month.alias("month"), F.lit(-1).alias("d_n"),
                         (-F.col("premium")).alias("d_premium")),
            )).alias("c"))
        .groupBy(F.col("c.month").alias("month"))
        .agg(F.sum("c.d_n").alias("d_n"), F.sum("c.d_premium").alias("d_premium"))
    )
    span = changes.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        months.join(changes, "month", "left")
        .select(
            "month",
            F.sum(F.coalesce("d_n", F.lit(0))).over(running).cast("bigint").alias("in_force"),
            F.coalesce(F.sum("d_premium").over(running), F.lit(0)).cast(MONEY_SUM).alias("premium_in_force"),
        )
        .orderBy("month")
    )


def monthly_new_business(policies: DataFrame) -> DataFrame:
    """Policies sold and premium written per calendar month of sale."""
    return (
        policies.groupBy(F.year("purchase_date").alias("sale_year"), F.month("purchase_date").alias("sale_month"))
        .agg(F.count(F.lit(1)).alias("policies"), money_sum("premium").alias("premium"))
        .orderBy("sale_year", "sale_month")
    )


def tenure_mix(policies: DataFrame, by: str = "policy_tenure") -> DataFrame:
    """Policy count and premium per group with their shares of the book.

    The shares divide by totals taken over the grouped rows, one per group.
    """
    grouped = policies.groupBy(by).agg(
        F.count(F.lit(1)).alias("policies"), money_sum("premium").alias("premium"))
    whole = Window.partitionBy()
    return grouped.select(
        by, "policies", "premium",
        ratio("policies", F.sum("policies").over(whole)).alias("policy_share"),
        ratio("premium", F.sum("premium").over(whole)).alias("premium_share"),
    ).orderBy(by)


def premium_concentration(policies: DataFrame, top_n: tuple[int, ...] = (1, 10, 100, 1000)) -> DataFrame:
    """Share of the book's premium held by its largest customers.

    Customers are ranked by premium; only the largest ``max(top_n)`` reach
    the final ranking, which Spark takes as a per-partition top-k before
    merging. The book total, summed from the same per-customer aggregate
    (so the book is read once), rides along as one extra row, so no join is
    needed to divide by it.
    """
    by_customer = policies.groupBy("customer_id").agg(money_sum("premium").alias("premium"))
    largest = by_customer.orderBy(F.col("premium").desc(), F.col("customer_id")).limit(max(top_n))
    thresholds = F.array(*[F.lit(n) for n in top_n])
    ranked = largest.withColumn(
        "_rank", F.row_number().over(Window.orderBy(F.col("premium").desc(), F.col("customer_id"))))
    members = (
        ranked.select(F.explode(thresholds).alias("top_n"), "_rank", "premium")
        .filter(F.col("_rank") <= F.col("top_n"))
        .select("top_n", F.lit(1).alias("_member"), "premium")
    )
    # One empty entry per threshold keeps every threshold in the report, with
    # zero customers when the book has none.
    every = policies.sparkSession.createDataFrame([(n,) for n in top_n], "top_n int").select(
        "top_n", F.lit(0).alias("_member"), F.lit(None).cast(MONEY_SUM).alias("premium"))
    tops = (
        members.unionByName(every)
        .groupBy("top_n")
        .agg(F.sum("_member").cast("bigint").alias("customers"), money_sum("premium").alias("premium"))
        .withColumn("_total", F.lit(None).cast(MONEY_SUM))
    )
    total = by_customer.agg(
        F.lit(None).cast("int").alias("top_n"), F.lit(0).cast("bigint").alias("customers"),
        F.lit(None).cast(MONEY_SUM).alias("premium"), money_sum("premium").alias("_total"),
    )
    both = tops.unionByName(total).withColumn("_total", F.max("_total").over(Window.partitionBy()))
    return (
        both.filter(F.col("top_n").isNotNull())
        .select(F.col("top_n").cast("int"), F.col("customers").cast("bigint"), "premium",
                ratio("premium", "_total").alias("share"))
        .orderBy("top_n")
    )


def expired_policies(policies: DataFrame, as_of: str | dt.date, by: str = "policy_tenure") -> DataFrame:
    """Per group: policies, those expired by ``as_of`` (end is exclusive), and in force."""
    expired = F.col("end_date") <= _date(as_of)
    return (
        policies.groupBy(by)
        .agg(F.count(F.lit(1)).alias("policies"), F.count(F.when(expired, 1)).alias("expired"))
        .withColumn("in_force", F.col("policies") - F.col("expired"))
        .orderBy(by)
    )
