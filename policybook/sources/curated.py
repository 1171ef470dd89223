"""Validation and de-duplication of the raw feeds into the curated tables.

The curated policy book ``P`` holds one row per policy key, and the curated
claim table ``C`` one row per claim, the latest revision of each claim
reference. Every report of the library is computed over these two tables.

Both de-duplications are a ``row_number() = 1`` over a window partitioned by
the natural key. Spark plans this as a partial ``WindowGroupLimit`` before
the shuffle and a final one after it, so repeats are dropped map-side, and
columns a report does not read are pruned below the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policybook.functions.columns import KEY, normalize_class, parse_sale_date

POLICY_COLUMNS = [
    "customer_id", "vehicle_id", "policy_tenure", "purchase_date", "start_date",
    "end_date", "premium", "vehicle_class", "sales_channel", "loaded_at",
]

CLAIM_COLUMNS = [
    "claim_ref", "customer_id", "vehicle_id", "claim_date", "claim_amount",
    "claim_type", "reported_at", "description", "claim_year", "claim_month",
]


#: The greatest row by these columns is a policy's latest. Rows loaded at the same instant are
#: copies, so the later columns only make the choice the same on every evaluation.
POLICY_RECENCY = ["loaded_at", "premium", "policy_tenure", "end_date", "start_date"]

#: The same for versions of a claim, by the time of the report.
CLAIM_RECENCY = ["reported_at", "claim_amount", "claim_date"]


def policy_recency():
    """Latest load first."""
    return [F.col(c).desc() for c in POLICY_RECENCY]


def claim_recency():
    """Latest report first."""
    return [F.col(c).desc() for c in CLAIM_RECENCY]


# Rejection reasons of a raw policy row, checked in this order.
POLICY_REASONS = [
    "bad_purchase_date", "bad_tenure", "bad_premium", "missing_dates", "end_not_after_start",
]


def policy_rejection_reason():
    """The first validation rule a raw policy row breaks, or null."""
    sale = parse_sale_date("purchase_date")
    tenure, premium = F.col("policy_tenure"), F.col("premium")
    start, end = F.col("start_date"), F.col("end_date")
    return (
        F.when(sale.isNull(), F.lit("bad_purchase_date"))
        .when(tenure.isNull() | ~tenure.between(1, 4), F.lit("bad_tenure"))
        .when(premium.isNull() | (premium < 0), F.lit("bad_premium"))
        .when(start.isNull() | end.isNull(), F.lit("missing_dates"))
        .when(end <= start, F.lit("end_not_after_start"))
    )


def rejected_policies(raw: DataFrame) -> DataFrame:
    """Raw policy rows that fail validation, each with its first reason."""
    return raw.withColumn("reason", policy_rejection_reason()).filter(F.col("reason").isNotNull())


def valid_policies(raw: DataFrame) -> DataFrame:
    """Raw policy rows that pass validation, with the sale date parsed and the
    vehicle segment normalised; a key may still appear more than once."""
    return (
        raw.withColumn("reason", policy_rejection_reason())
        .filter(F.col("reason").isNull())
        .drop("reason")
        .withColumns({
            "purchase_date": parse_sale_date("purchase_date"),
            "vehicle_class": normalize_class("vehicle_class"),
        })
    )


def curate_policies(raw: DataFrame) -> DataFrame:
    """The curated policy book: one row per key, from its latest valid row.

    The sale date is parsed, the vehicle segment normalised, and rows that
    break a validation rule are left out. Among the valid rows of a key the
    one loaded last wins; exact repeats collapse into one.
    """
    valid = valid_policies(raw)
    latest = Window.partitionBy(*KEY).orderBy(*policy_recency())
    return (
        valid.withColumn("_rn", F.row_number().over(latest))
        .filter(F.col("_rn") == 1)
        .select(*POLICY_COLUMNS)
    )


def rejected_claims(raw: DataFrame) -> DataFrame:
    """Raw claim rows without an amount, the one rule a claim can break."""
    return raw.filter(F.col("claim_amount").isNull()).withColumn("reason", F.lit("null_amount"))


def add_claim_period(claims: DataFrame) -> DataFrame:
    """Adds ``claim_year`` and ``claim_month`` from the date of loss."""
    return claims.withColumns({
        "claim_year": F.year("claim_date"),
        "claim_month": F.month("claim_date"),
    })


#: Columns that tell claims without a reference apart. The free-text description is
#: left out, so that reports need not read it.
UNREFERENCED_CLAIM = ["customer_id", "vehicle_id", "claim_date", "claim_amount", "claim_type", "reported_at"]


def claim_key():
    """What versions of one claim share: its reference, or else all that tells it apart."""
    return [F.col("claim_ref"), F.when(F.col("claim_ref").isNull(), F.struct(*UNREFERENCED_CLAIM))]


def latest_claims(rows: DataFrame) -> DataFrame:
    """Latest version per claim reference; rows without one once each."""
    newest = Window.partitionBy(*claim_key()).orderBy(*claim_recency())
    return rows.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") == 1).drop("_rn")


def curate_claims(raw: DataFrame) -> DataFrame:
    """The curated claim table: valid rows, latest revision per reference.

    Rows with a reference keep only the last reported version among valid
    rows. Rows without a reference cannot be revised, so all of them stay,
    except that repeats (equal in all but the description) count once.
    Orphans, null keys and claims outside cover stay too: they count in totals
    by claim date and drop out of joins to the policy book.
    """
    return add_claim_period(latest_claims(raw.filter(F.col("claim_amount").isNotNull()))).select(*CLAIM_COLUMNS)


def superseded_claim_revisions(raw: DataFrame) -> DataFrame:
    """Earlier versions of each claim reference that a later report replaced.

    Among rows with a reference and an amount (exact repeats once), every
    version but the latest, with the time of the latest version and the
    change of amount it brought.
    """
    versions = (
        raw.filter(F.col("claim_ref").isNotNull() & F.col("claim_amount").isNotNull())
        .select("claim_ref", "reported_at", "claim_amount")
        .dropDuplicates(["claim_ref", "reported_at"])
    )
    by_ref = Window.partitionBy("claim_ref")
    newest_first = by_ref.orderBy(F.col("reported_at").desc())
    return (
        versions.withColumns({
            "superseded_by": F.max("reported_at").over(by_ref),
            "_latest_amount": F.first("claim_amount").over(
                newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        })
        .filter(F.col("reported_at") < F.col("superseded_by"))
        .select(
            "claim_ref", "reported_at", "claim_amount", "superseded_by",
            (F.col("_latest_amount") - F.col("claim_amount")).cast("decimal(19,2)").alias("amount_change"),
        )
    )


# The same curation in plain SQL, used to check the Spark plans. ``P`` is the
# curated policy book and ``C`` the curated claim table.
POLICY_BOOK_SQL = """
SELECT customer_id, vehicle_id, policy_tenure, sale_date AS purchase_date, start_date, end_date,
       premium, regexp_replace(lower(trim(vehicle_class)), '[ -]', '_', 'g') AS vehicle_class,
       sales_channel, loaded_at
FROM (
  SELECT *, CAST(coalesce(try_strptime(trim(purchase_date), '%Y-%m-%d'),
                          try_strptime(trim(purchase_date), '%d/%m/%Y')) AS DATE) AS sale_date
  FROM policies
) AS parsed
WHERE sale_date IS NOT NULL AND policy_tenure BETWEEN 1 AND 4 AND premium >= 0
  AND start_date IS NOT NULL AND end_date IS NOT NULL AND end_date > start_date
QUALIFY row_number() OVER (PARTITION BY customer_id, vehicle_id ORDER BY loaded_at DESC) = 1
"""

CLAIM_TABLE_SQL = """
SELECT claim_ref, customer_id, vehicle_id, claim_date, claim_amount, claim_type, reported_at,
       description, CAST(year(claim_date) AS INTEGER) AS claim_year,
       CAST(month(claim_date) AS INTEGER) AS claim_month
FROM (
  SELECT * FROM (SELECT DISTINCT * FROM claims WHERE claim_amount IS NOT NULL AND claim_ref IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY claim_ref ORDER BY reported_at DESC) = 1
  UNION ALL
  SELECT DISTINCT * FROM claims WHERE claim_amount IS NOT NULL AND claim_ref IS NULL
) AS latest
"""

CURATED_SQL = f"WITH P AS ({POLICY_BOOK_SQL}), C AS ({CLAIM_TABLE_SQL})"

INGEST_POLICIES_SQL = f"{CURATED_SQL} SELECT * FROM P"

INGEST_CLAIMS_SQL = f"{CURATED_SQL} SELECT * FROM C"

QUARANTINE_SUMMARY_SQL = """
SELECT 'policies' AS table_name, reason, count(*) AS rows
FROM (
  SELECT CASE
    WHEN coalesce(try_strptime(trim(purchase_date), '%Y-%m-%d'),
                  try_strptime(trim(purchase_date), '%d/%m/%Y')) IS NULL THEN 'bad_purchase_date'
    WHEN policy_tenure IS NULL OR policy_tenure NOT BETWEEN 1 AND 4 THEN 'bad_tenure'
    WHEN premium IS NULL OR premium < 0 THEN 'bad_premium'
    WHEN start_date IS NULL OR end_date IS NULL THEN 'missing_dates'
    WHEN end_date <= start_date THEN 'end_not_after_start'
  END AS reason
  FROM policies
) AS checked
WHERE reason IS NOT NULL
GROUP BY reason
UNION ALL
SELECT 'claims', 'null_amount', count(*) FROM claims WHERE claim_amount IS NULL HAVING count(*) > 0
"""

CLAIMS_LATEST_REVISION_HISTORY_SQL = """
WITH v AS (
  SELECT claim_ref, reported_at, any_value(claim_amount) AS claim_amount
  FROM claims WHERE claim_ref IS NOT NULL AND claim_amount IS NOT NULL
  GROUP BY claim_ref, reported_at
), l AS (
  SELECT claim_ref, max(reported_at) AS superseded_by, arg_max(claim_amount, reported_at) AS latest_amount
  FROM v GROUP BY claim_ref
)
SELECT v.claim_ref, v.reported_at, v.claim_amount, l.superseded_by,
       CAST(l.latest_amount - v.claim_amount AS DECIMAL(19,2)) AS amount_change
FROM v JOIN l USING (claim_ref)
WHERE v.reported_at < l.superseded_by
"""
