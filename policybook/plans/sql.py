"""Each report restated in plain SQL, used to check the Spark plans.

The statements are written for DuckDB over the raw feeds registered as
views under their own names (``policies``, ``claims``, ``policy_changes``,
``claim_rules``, ``rate_card``). They spell out the same rules as the Spark
code in a second, independent form: curation, bases, earning, sampling by
md5 of key, seed and salt, and the change-feed versioning. Approximate
reports and the propensity model have no exact statement and no entry.
"""

from __future__ import annotations

from policybook.sources import curated
from policybook.sources.curated import CLAIM_TABLE_SQL, POLICY_BOOK_SQL

# Curation and raw-feed checks, stated beside their Spark code.
INGEST_POLICIES_SQL = curated.INGEST_POLICIES_SQL
INGEST_CLAIMS_SQL = curated.INGEST_CLAIMS_SQL
QUARANTINE_SUMMARY_SQL = curated.QUARANTINE_SUMMARY_SQL
CLAIMS_LATEST_REVISION_HISTORY_SQL = curated.CLAIMS_LATEST_REVISION_HISTORY_SQL

KEY = "customer_id, vehicle_id"
AS_OF = "DATE '2026-02-28'"


def _ratio(num: str, den: str) -> str:
    return f"CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0)"


def _money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(38,2))"


def _hash(seed: str, salt: str) -> str:
    """First 32 bits of md5('seed|salt|customer_id|vehicle_id') as an integer."""
    return (f"CAST('0x' || substr(md5(concat_ws('|', {seed}, {salt}, CAST(customer_id AS VARCHAR), "
            f"CAST(vehicle_id AS VARCHAR))), 1, 8) AS BIGINT)")


def _keep(fraction: str, seed: str, salt: str) -> str:
    return f"{_hash(seed, salt)} < floor({fraction} * 4294967296)"


def _book(src: str = "P") -> str:
    """Each policy of ``src`` once with its claim count and cost (0 when none)."""
    return f"""
K AS (SELECT {KEY}, count(*) AS n_claims, sum(claim_amount) AS cost FROM C
      WHERE customer_id IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY {KEY}),
B AS (SELECT {src}.*, coalesce(K.n_claims, 0) AS claims, coalesce(K.cost, 0) AS claim_cost
      FROM {src} LEFT JOIN K USING ({KEY}))"""


CURATED = f"WITH P AS ({POLICY_BOOK_SQL}), C AS ({CLAIM_TABLE_SQL})"
WITH_BOOK = f"{CURATED}, {_book()}"

SOLD_2024 = ("S AS (SELECT *, CAST(month(purchase_date) AS INTEGER) AS purchase_month FROM P "
             "WHERE purchase_date >= DATE '2024-01-01' AND purchase_date < DATE '2025-01-01')")
SALE_MONTH = "M AS (SELECT *, CAST(month(purchase_date) AS INTEGER) AS purchase_month FROM P)"

CLAIM_ROWS_SUMS = (f"{_money('sum(claim_amount)')} AS total_claim_cost, {_money('sum(premium)')} AS total_premium, "
                   f"{_ratio('sum(claim_amount)', 'sum(premium)')} AS loss_ratio")
BOOK_SUMS = (f"{_money('sum(claim_cost)')} AS total_claim_cost, {_money('sum(premium)')} AS total_premium, "
             f"{_ratio('sum(claim_cost)', 'sum(premium)')} AS loss_ratio")

# Loss ratios ------------------------------------------------------------------

LOSS_RATIO_BY_TENURE_CLAIM_ROWS_SQL = f"""{CURATED}
SELECT policy_tenure, {CLAIM_ROWS_SUMS} FROM C JOIN P USING ({KEY}) GROUP BY policy_tenure"""

LOSS_RATIO_BY_TENURE_BOOK_SQL = f"""{WITH_BOOK}
SELECT policy_tenure, {BOOK_SUMS} FROM B GROUP BY policy_tenure"""

LOSS_RATIO_BY_SALE_MONTH_IN_YEAR_CLAIM_ROWS_SQL = f"""{CURATED}, {SOLD_2024}
SELECT purchase_month, {CLAIM_ROWS_SUMS} FROM C JOIN S USING ({KEY}) GROUP BY purchase_month"""

LOSS_RATIO_BY_SALE_MONTH_IN_YEAR_BOOK_SQL = f"""{CURATED}, {SOLD_2024}, {_book('S')}
SELECT purchase_month, {BOOK_SUMS} FROM B GROUP BY purchase_month"""

LOSS_RATIO_BY_SALE_MONTH_CLAIM_ROWS_SQL = f"""{CURATED}, {SALE_MONTH}
SELECT purchase_month, {CLAIM_ROWS_SUMS} FROM C JOIN M USING ({KEY}) GROUP BY purchase_month"""

LOSS_RATIO_BY_SALE_MONTH_BOOK_SQL = f"""{CURATED}, {SALE_MONTH}, {_book('M')}
SELECT purchase_month, {BOOK_SUMS} FROM B GROUP BY purchase_month"""

PORTFOLIO_LOSS_RATIO_CLAIM_ROWS_SQL = f"""{CURATED}
SELECT {CLAIM_ROWS_SUMS} FROM C JOIN P USING ({KEY})"""

PORTFOLIO_LOSS_RATIO_BOOK_SQL = f"""{WITH_BOOK}
SELECT {BOOK_SUMS} FROM B"""

LOSS_RATIO_BY_VEHICLE_CLASS_SQL = f"""{WITH_BOOK}
SELECT vehicle_class, count(*) AS policies, {BOOK_SUMS} FROM B GROUP BY vehicle_class"""

LOSS_RATIO_BY_TENURE_AND_CLASS_SQL = f"""{WITH_BOOK}
SELECT policy_tenure, vehicle_class, count(*) AS policies, {BOOK_SUMS} FROM B GROUP BY policy_tenure, vehicle_class"""

LOSS_RATIO_BY_SALES_CHANNEL_SQL = f"""{WITH_BOOK}
SELECT sales_channel, count(*) AS policies, {BOOK_SUMS} FROM B GROUP BY sales_channel"""

# Profit and growth ------------------------------------------------------------

PROFIT_BY_TENURE_CLAIM_ROWS_SQL = f"""{CURATED}
SELECT policy_tenure, {_money('sum(premium)')} AS total_premium, {_money('sum(claim_amount)')} AS total_claim_cost,
       {_money('sum(premium) - sum(claim_amount)')} AS profit
FROM C JOIN P USING ({KEY}) GROUP BY policy_tenure"""

PROFIT_BY_TENURE_BOOK_SQL = f"""{WITH_BOOK}
SELECT policy_tenure, {_money('sum(premium)')} AS total_premium, {_money('sum(claim_cost)')} AS total_claim_cost,
       {_money('sum(premium) - sum(claim_cost)')} AS profit
FROM B GROUP BY policy_tenure"""

MOST_PROFITABLE_TENURE_CLAIM_ROWS_SQL = f"""SELECT * FROM ({PROFIT_BY_TENURE_CLAIM_ROWS_SQL}) AS r
ORDER BY profit DESC, policy_tenure LIMIT 1"""

MOST_PROFITABLE_TENURE_BOOK_SQL = f"""SELECT * FROM ({PROFIT_BY_TENURE_BOOK_SQL}) AS r
ORDER BY profit DESC, policy_tenure LIMIT 1"""

_GROWTH = """SELECT total_claim_cost AS current_claim_cost, total_premium,
       CAST(total_claim_cost AS DOUBLE) * pow(1.05, 1) AS future_claim_cost,
       (CAST(total_claim_cost AS DOUBLE) * pow(1.05, 1)) / NULLIF(CAST(total_premium AS DOUBLE), 0) AS future_loss_ratio,
       CAST(total_premium AS DOUBLE) - CAST(total_claim_cost AS DOUBLE) * pow(1.05, 1) AS future_profit
FROM ({inner}) AS base"""

CLAIM_GROWTH_SCENARIO_CLAIM_ROWS_SQL = _GROWTH.format(inner=PORTFOLIO_LOSS_RATIO_CLAIM_ROWS_SQL)

CLAIM_GROWTH_SCENARIO_BOOK_SQL = _GROWTH.format(inner=PORTFOLIO_LOSS_RATIO_BOOK_SQL)

CLAIM_GROWTH_COMPOUNDED_SQL = f"""SELECT policy_tenure, CAST(y.year AS INTEGER) AS year,
       CAST(total_claim_cost AS DOUBLE) * pow(1.05, y.year) AS future_claim_cost,
       (CAST(total_claim_cost AS DOUBLE) * pow(1.05, y.year)) / NULLIF(CAST(total_premium AS DOUBLE), 0)
         AS future_loss_ratio,
       CAST(total_premium AS DOUBLE) - CAST(total_claim_cost AS DOUBLE) * pow(1.05, y.year) AS future_profit
FROM ({PROFIT_BY_TENURE_BOOK_SQL}) AS base, range(1, 6) AS y(year)"""

PROFIT_BY_VEHICLE_CLASS_SQL = f"""{WITH_BOOK}
SELECT vehicle_class, {_money('sum(premium)')} AS total_premium, {_money('sum(claim_cost)')} AS total_claim_cost,
       {_money('sum(premium) - sum(claim_cost)')} AS profit,
       CAST(rank() OVER (ORDER BY sum(premium) - sum(claim_cost) DESC) AS INTEGER) AS profit_rank
FROM B GROUP BY vehicle_class"""

# Premium ------------------------------------------------------------------------

TOTAL_PREMIUM_SQL = f"{CURATED} SELECT {_money('sum(premium)')} AS total_premium FROM P"

TOTAL_PREMIUM_FOR_YEAR_SQL = f"""{CURATED}
SELECT CAST(2024 AS INTEGER) AS year, {_money('sum(premium)')} AS total_premium FROM P
WHERE purchase_date >= DATE '2024-01-01' AND purchase_date < DATE '2025-01-01'"""

DAILY_PREMIUM_RATE_SQL = f"""{CURATED}
SELECT {_money('sum(premium)')} AS total_premium, CAST(sum(365 * policy_tenure) AS BIGINT) AS total_tenure_days,
       {_ratio('sum(premium)', 'sum(365 * policy_tenure)')} AS daily_premium FROM P"""

EARNED_PREMIUM_SINCE_PURCHASE_SQL = f"""{CURATED}
SELECT {_ratio('sum(premium)', 'sum(365 * policy_tenure)')}
       * CAST(sum(date_diff('day', purchase_date, {AS_OF})) AS DOUBLE) AS earned_premium FROM P"""

_EARNED_BY_TENURE = f"""SELECT policy_tenure, {_money('sum(premium)')} AS total_premium,
       CAST(sum(premium * least(greatest(date_diff('day', start_date, {AS_OF}), 0), 365 * policy_tenure)) AS DOUBLE)
         / (365 * policy_tenure) AS earned_premium
FROM P GROUP BY policy_tenure"""

EARNED_PREMIUM_COVERAGE_SQL = f"""{CURATED}
SELECT sum(earned_premium) AS earned_premium FROM ({_EARNED_BY_TENURE}) AS t"""

MONTHLY_PREMIUM_FORECAST_PER_POLICY_SQL = f"""{CURATED}
SELECT CAST(46 AS INTEGER) AS months, {_ratio('sum(premium)', 'sum(365 * policy_tenure)')} * 30 AS monthly_premium
FROM P"""

MONTHLY_PREMIUM_FORECAST_RUNOFF_SQL = f"""{CURATED}
SELECT CAST(46 AS INTEGER) AS months,
       (CAST(sum(total_premium) AS DOUBLE) - sum(earned_premium)) / 46 AS monthly_premium
FROM ({_EARNED_BY_TENURE}) AS t"""

UNEARNED_PREMIUM_BY_TENURE_SQL = f"""{CURATED}
SELECT policy_tenure, total_premium, earned_premium,
       CAST(total_premium AS DOUBLE) - earned_premium AS unearned_premium
FROM ({_EARNED_BY_TENURE}) AS t"""

MONTHLY_NEW_BUSINESS_SQL = f"""{CURATED}
SELECT CAST(year(purchase_date) AS INTEGER) AS sale_year, CAST(month(purchase_date) AS INTEGER) AS sale_month,
       count(*) AS policies, {_money('sum(premium)')} AS premium
FROM P GROUP BY 1, 2"""

POLICIES_IN_FORCE_BY_MONTH_SQL = f"""{CURATED},
span AS (SELECT min(date_trunc('month', start_date)) AS lo, max(date_trunc('month', end_date)) AS hi FROM P),
months AS (SELECT CAST(m AS DATE) AS month FROM span, unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS g(m))
SELECT month, count(P.customer_id) AS in_force, {_money('coalesce(sum(premium), 0)')} AS premium_in_force
FROM months LEFT JOIN P ON P.start_date <= last_day(month) AND P.end_date > last_day(month)
GROUP BY month"""

_POLICY_MONTHS = """
R AS (SELECT premium, start_date, 365 * policy_tenure AS td,
             CAST(start_date + 365 * policy_tenure - 1 AS DATE) AS last_day_cover,
             {first} AS first_day FROM {src}),
PM AS (SELECT CAST(premium AS DOUBLE) / td AS rate, first_day, last_day_cover, CAST(m AS DATE) AS month
       FROM R, unnest(generate_series(date_trunc('month', first_day), date_trunc('month', last_day_cover),
                                      INTERVAL 1 MONTH)) AS g(m)
       WHERE first_day <= last_day_cover),
E AS (SELECT month, sum(rate * (date_diff('day', greatest(first_day, month), least(last_day_cover, last_day(month))) + 1))
        AS earned_premium
      FROM PM GROUP BY month)"""

EARNED_PREMIUM_BY_MONTH_SQL = f"""{CURATED}, {_POLICY_MONTHS.format(first='start_date', src='P')}
SELECT month, earned_premium FROM E"""

RUNOFF_SCHEDULE_SQL = f"""{CURATED}, {_POLICY_MONTHS.format(first=f'greatest(start_date, {AS_OF})', src='P')}
SELECT month, earned_premium,
       sum(earned_premium) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_earned
FROM E"""

TENURE_MIX_SQL = f"""{CURATED}
SELECT policy_tenure, count(*) AS policies, {_money('sum(premium)')} AS premium,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS policy_share,
       CAST(sum(premium) AS DOUBLE) / NULLIF(CAST(sum(sum(premium)) OVER () AS DOUBLE), 0) AS premium_share
FROM P GROUP BY policy_tenure"""

PREMIUM_CONCENTRATION_SQL = f"""{CURATED},
cp AS (SELECT customer_id, sum(premium) AS premium FROM P GROUP BY customer_id),
r AS (SELECT premium, row_number() OVER (ORDER BY premium DESC, customer_id) AS rk FROM cp),
t AS (SELECT unnest([1, 10, 100, 1000]) AS top_n),
total AS (SELECT sum(premium) AS total FROM P)
SELECT CAST(top_n AS INTEGER) AS top_n, count(rk) AS customers, {_money('sum(r.premium)')} AS premium,
       {_ratio('sum(r.premium)', 'any_value(total)')} AS share
FROM t LEFT JOIN r ON r.rk <= t.top_n, total GROUP BY top_n"""

EXPIRED_POLICIES_ON_SQL = f"""{CURATED}
SELECT policy_tenure, count(*) AS policies, count(*) FILTER (WHERE end_date <= {AS_OF}) AS expired,
       count(*) FILTER (WHERE NOT end_date <= {AS_OF}) AS in_force
FROM P GROUP BY policy_tenure"""

# Exposure -------------------------------------------------------------------------

_UNCLAIMED = f"""U AS (SELECT * FROM P WHERE NOT EXISTS (
    SELECT 1 FROM C WHERE C.customer_id = P.customer_id AND C.vehicle_id = P.vehicle_id))"""

UNCLAIMED_POLICIES_SQL = f"""{CURATED}, {_UNCLAIMED}
SELECT {KEY}, policy_tenure, purchase_date, start_date, end_date, premium FROM U"""

POTENTIAL_LIABILITY_SQL = f"""{CURATED}, {_UNCLAIMED}
SELECT count(*) AS unclaimed_policies, {_money('count(*) * 10000')} AS potential_liability FROM U"""

POTENTIAL_LIABILITY_UNEXPIRED_SQL = f"""{CURATED}, {_UNCLAIMED}
SELECT count(*) AS unclaimed_policies, {_money('count(*) * 10000')} AS potential_liability FROM U
WHERE end_date > {AS_OF}"""

LIABILITY_BY_EXPIRY_YEAR_SQL = f"""{CURATED}, {_UNCLAIMED}
SELECT CAST(year(end_date) AS INTEGER) AS end_year, count(*) AS policies,
       {_money('count(*) * 10000')} AS potential_liability
FROM U WHERE end_date > {AS_OF} GROUP BY 1"""

# Claims ---------------------------------------------------------------------------

MONTHLY_CLAIM_COST_SQL = f"""{CURATED}
SELECT claim_year, claim_month, {_money('sum(claim_amount)')} AS total_claim_cost FROM C GROUP BY 1, 2"""

CLAIM_COST_BY_TYPE_AND_MONTH_SQL = f"""{CURATED}
SELECT claim_year, claim_month, claim_type, count(*) AS claims, {_money('sum(claim_amount)')} AS total_claim_cost
FROM C GROUP BY 1, 2, 3"""

CUMULATIVE_CLAIM_COST_SQL = f"""SELECT *, {_money('sum(total_claim_cost) OVER (ORDER BY claim_year, claim_month '
                                               'ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')}
       AS cumulative_claim_cost
FROM ({MONTHLY_CLAIM_COST_SQL}) AS m"""

CLAIM_COST_MONTH_OVER_MONTH_SQL = f"""WITH m AS ({MONTHLY_CLAIM_COST_SQL})
SELECT m.claim_year, m.claim_month, m.total_claim_cost, p.total_claim_cost AS previous_cost,
       {_money('m.total_claim_cost - p.total_claim_cost')} AS change
FROM m LEFT JOIN m AS p
  ON p.claim_year * 12 + p.claim_month = m.claim_year * 12 + m.claim_month - 1"""

CLAIMS_WITH_POLICIES_SQL = f"""{CURATED}
SELECT {KEY}, claim_date, claim_amount, policy_tenure, purchase_date, premium FROM C JOIN P USING ({KEY})"""

CLAIM_DETAIL_SQL = f"""{CURATED}
SELECT {KEY}, policy_tenure, purchase_date, start_date, end_date, premium, claim_ref, claim_date, claim_amount,
       claim_type, claim_year, claim_month
FROM C JOIN P USING ({KEY})"""

CLAIM_FREQUENCY_BY_TENURE_SQL = f"""{WITH_BOOK}
SELECT policy_tenure, count(*) AS policies, CAST(sum(claims) AS BIGINT) AS claims,
       count(*) FILTER (WHERE claims > 0) AS claimants, {_ratio('sum(claims)', 'count(*)')} AS frequency
FROM B GROUP BY policy_tenure"""

CLAIMS_PER_POLICY_HISTOGRAM_SQL = f"""{WITH_BOOK}
SELECT CAST(claims AS BIGINT) AS claims, count(*) AS policies FROM B GROUP BY 1"""

REPEAT_CLAIMANTS_SQL = f"""{CURATED}
SELECT {KEY}, policy_tenure, count(*) AS claims, {_money('sum(claim_amount)')} AS total_claim_cost,
       min(claim_date) AS first_claim_date, max(claim_date) AS last_claim_date
FROM C JOIN P USING ({KEY}) GROUP BY {KEY}, policy_tenure HAVING count(*) >= 2"""

CLAIM_DEVELOPMENT_TRIANGLE_SQL = f"""{CURATED},
cells AS (
  SELECT CAST(year(purchase_date) AS INTEGER) AS cohort_year, CAST(month(purchase_date) AS INTEGER) AS cohort_month,
         CAST((year(claim_date) * 12 + month(claim_date)) - (year(start_date) * 12 + month(start_date)) AS INTEGER)
           AS development,
         count(*) AS claims, sum(claim_amount) AS claim_cost
  FROM C JOIN P USING ({KEY}) GROUP BY 1, 2, 3)
SELECT cohort_year, cohort_month, development, claims, {_money('claim_cost')} AS claim_cost,
       {_money('sum(claim_cost) OVER (PARTITION BY cohort_year, cohort_month ORDER BY development '
               'ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS cumulative_cost
FROM cells"""

ORPHAN_CLAIMS_SQL = f"""{CURATED}
SELECT claim_ref, {KEY}, claim_date, claim_amount, reported_at, 'null_key' AS reason
FROM C WHERE customer_id IS NULL OR vehicle_id IS NULL
UNION ALL
SELECT claim_ref, {KEY}, claim_date, claim_amount, reported_at, 'unknown_key' AS reason
FROM C WHERE customer_id IS NOT NULL AND vehicle_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM P WHERE P.customer_id = C.customer_id AND P.vehicle_id = C.vehicle_id)"""

CLAIMS_OUTSIDE_COVER_SQL = f"""{CURATED}
SELECT claim_ref, {KEY}, claim_date, start_date, end_date, claim_amount,
       CASE WHEN claim_date < start_date THEN 'before_start' ELSE 'after_end' END AS reason,
       CAST(CASE WHEN claim_date < start_date THEN date_diff('day', claim_date, start_date)
                 ELSE date_diff('day', end_date, claim_date) + 1 END AS INTEGER) AS days_outside
FROM C JOIN P USING ({KEY}) WHERE claim_date < start_date OR claim_date >= end_date"""

LATE_REPORTED_CLAIMS_SQL = f"""{CURATED}
SELECT claim_ref, {KEY}, claim_date, reported_at,
       CAST(date_diff('day', claim_date, CAST(reported_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS lag,
       claim_amount
FROM C WHERE date_diff('day', claim_date, CAST(reported_at AT TIME ZONE 'UTC' AS DATE)) > 90"""

# Customers ------------------------------------------------------------------------

CUSTOMER_PORTFOLIO_SUMMARY_SQL = f"""{WITH_BOOK}
SELECT customer_id, count(*) AS vehicles, {_money('sum(premium)')} AS total_premium,
       CAST(sum(claims) AS BIGINT) AS claims, {_money('sum(claim_cost)')} AS total_claim_cost,
       {_ratio('sum(claim_cost)', 'sum(premium)')} AS loss_ratio
FROM B GROUP BY customer_id"""

TOP_CUSTOMERS_BY_CLAIM_COST_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY total_claim_cost DESC, customer_id)
         AS INTEGER) AS rank, customer_id, vehicles, total_premium, total_claim_cost
FROM ({CUSTOMER_PORTFOLIO_SUMMARY_SQL}) AS s
ORDER BY total_claim_cost DESC, customer_id LIMIT 10"""

# Data quality ---------------------------------------------------------------------

DUPLICATE_POLICY_RECORDS_SQL = f"""
WITH d AS (SELECT {KEY}, count(*) AS distinct_versions FROM (SELECT DISTINCT * FROM policies) GROUP BY {KEY})
SELECT {KEY}, count(*) AS raw_rows, any_value(d.distinct_versions) AS distinct_versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       coalesce(min(premium) <> max(premium), false) AS premium_changed
FROM policies JOIN d USING ({KEY}) GROUP BY {KEY} HAVING count(*) >= 2"""

# Change feed ----------------------------------------------------------------------

_VERSIONS = f"""
CH AS (SELECT * FROM policy_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY changed_at) = 1),
EV AS (
  SELECT {KEY}, 'base' AS op, 1 AS is_base, loaded_at AS valid_from, CAST(NULL AS TIMESTAMPTZ) AS changed_at,
         CAST(NULL AS BIGINT) AS change_id, purchase_date, start_date, policy_tenure, premium, end_date, vehicle_class
  FROM P
  UNION ALL
  SELECT {KEY}, lower(trim(op)), 0, changed_at, changed_at, change_id,
         CAST(try_strptime(trim(purchase_date), '%Y-%m-%d') AS DATE),
         CAST(CAST(try_strptime(trim(purchase_date), '%Y-%m-%d') AS DATE) + 365 AS DATE),
         policy_tenure, premium, end_date, vehicle_class
  FROM CH),
FL AS (
  SELECT *, max(is_base) OVER (PARTITION BY {KEY}) AS has_base,
         sum(CASE WHEN op = 'insert' THEN 1 ELSE 0 END) OVER (
           PARTITION BY {KEY} ORDER BY is_base DESC, changed_at, change_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS inserts
  FROM EV),
AP AS (
  SELECT *, (is_base = 1 OR (has_base = 0 AND op = 'insert' AND inserts = 1)) AS creates
  FROM FL WHERE has_base = 1 OR inserts > 0),
V AS (
  SELECT {KEY}, op, changed_at, valid_from,
    CAST(row_number() OVER w AS INTEGER) AS version,
    lead(valid_from) OVER w AS valid_to,
    lead(op) OVER w IS NULL AS is_current,
    (last_value(CASE WHEN creates OR (op IN ('update', 'insert') AND policy_tenure IS NOT NULL)
                     THEN {{'v': policy_tenure}} END IGNORE NULLS) OVER wr).v AS policy_tenure,
    (last_value(CASE WHEN creates OR (op IN ('update', 'insert') AND premium IS NOT NULL)
                     THEN {{'v': premium}} END IGNORE NULLS) OVER wr).v AS premium,
    (last_value(CASE WHEN creates OR op = 'cancel' OR (op IN ('update', 'insert') AND end_date IS NOT NULL)
                     THEN {{'v': end_date}} END IGNORE NULLS) OVER wr).v AS end_date,
    (last_value(CASE WHEN creates OR (op IN ('update', 'insert') AND vehicle_class IS NOT NULL)
                     THEN {{'v': vehicle_class}} END IGNORE NULLS) OVER wr).v AS vehicle_class,
    first_value(purchase_date) OVER wr AS purchase_date,
    first_value(start_date) OVER wr AS start_date,
    bool_or(op = 'cancel') OVER wr AS is_cancelled
  FROM AP
  WINDOW w AS (PARTITION BY {KEY} ORDER BY is_base DESC, changed_at, change_id),
         wr AS (PARTITION BY {KEY} ORDER BY is_base DESC, changed_at, change_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

WITH_VERSIONS = f"{CURATED}, {_VERSIONS}"

POLICY_HISTORY_VERSIONS_SQL = f"""{WITH_VERSIONS}
SELECT {KEY}, version, valid_from, valid_to, policy_tenure, premium, end_date, vehicle_class, is_cancelled, is_current
FROM V"""

MERGE_POLICY_CHANGES_SQL = f"""{WITH_VERSIONS}
SELECT {KEY}, policy_tenure, purchase_date, start_date, end_date, premium, vehicle_class, is_cancelled
FROM V WHERE is_current"""

POLICY_SNAPSHOT_AS_OF_SQL = f"""{WITH_VERSIONS}
SELECT {KEY}, version, policy_tenure, premium, end_date, vehicle_class, is_cancelled
FROM V WHERE valid_from <= TIMESTAMPTZ '2025-06-30 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2025-06-30 00:00:00+00')"""

CANCELLATIONS_BY_MONTH_SQL = f"""{WITH_VERSIONS},
X AS (SELECT CAST(year(CAST(changed_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS cancel_year,
             CAST(month(CAST(changed_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS cancel_month,
             {KEY}, count(*) AS n, arg_min(premium, version) AS premium
      FROM V WHERE op = 'cancel' GROUP BY 1, 2, {KEY})
SELECT cancel_year, cancel_month, CAST(sum(n) AS BIGINT) AS cancellations, count(*) AS policies,
       {_money('sum(premium)')} AS premium
FROM X GROUP BY 1, 2"""

LOSS_RATIO_BY_TENURE_MERGED_BOOK_SQL = f"""{WITH_VERSIONS},
MB AS (SELECT * FROM V WHERE is_current), {_book('MB')}
SELECT policy_tenure, count(*) AS policies, count(*) FILTER (WHERE is_cancelled) AS cancelled,
       {BOOK_SUMS}
FROM B GROUP BY policy_tenure"""

# Preparation ----------------------------------------------------------------------

POLICY_ORDINALS_SQL = f"""{CURATED}
SELECT {KEY}, row_number() OVER (ORDER BY {KEY}) AS ordinal FROM P"""

ASSIGN_TENURE_BANDS_SQL = f"""{CURATED},
O AS (SELECT {KEY}, row_number() OVER (ORDER BY {KEY}) AS ordinal, count(*) OVER () AS n FROM P)
SELECT {KEY}, ordinal,
       CAST(CASE WHEN ordinal <= floor(n * 0.2) THEN 1 WHEN ordinal <= floor(n * 0.5) THEN 2
                 WHEN ordinal <= floor(n * 0.9) THEN 3 ELSE 4 END AS INTEGER) AS policy_tenure
FROM O"""

SPREAD_PURCHASE_DATES_SQL = f"""{CURATED},
O AS (SELECT {KEY}, row_number() OVER (ORDER BY {KEY}) AS ordinal, count(*) OVER () AS n FROM P)
SELECT {KEY}, ordinal,
       CAST(DATE '2024-01-01' + CAST((ordinal - 1) // greatest(1, n // 365) AS INTEGER) AS DATE) AS purchase_date
FROM O"""

DERIVE_POLICY_TERMS_SQL = f"""{CURATED}
SELECT {KEY}, policy_tenure, purchase_date, CAST(purchase_date + 365 AS DATE) AS start_date,
       CAST(CAST(purchase_date + 365 AS DATE) + to_months(12 * policy_tenure) AS DATE) AS end_date,
       CAST(100 * policy_tenure AS DECIMAL(18,2)) AS premium
FROM P"""

REPRICE_FROM_RATE_CARD_SQL = f"""{CURATED}
SELECT {KEY}, P.vehicle_class, P.policy_tenure, premium,
       CAST(r.annual_rate * P.policy_tenure AS DECIMAL(18,2)) AS card_premium,
       CAST(premium - CAST(r.annual_rate * P.policy_tenure AS DECIMAL(18,2)) AS DECIMAL(19,2)) AS difference
FROM P LEFT JOIN rate_card AS r
  ON r.vehicle_class = P.vehicle_class AND r.policy_tenure = P.policy_tenure
 AND r.valid_from <= P.purchase_date AND (r.valid_to IS NULL OR P.purchase_date < r.valid_to)"""

POLICIES_SOLD_ON_DAYS_SQL = f"""{CURATED}
SELECT {KEY}, purchase_date, CAST(day(purchase_date) AS INTEGER) AS purchase_day, policy_tenure, premium
FROM P WHERE day(purchase_date) IN (7, 14, 21, 28)"""

POLICIES_SOLD_IN_YEAR_SQL = f"""{CURATED}, {SOLD_2024}
SELECT {KEY}, purchase_date, purchase_month, policy_tenure, premium FROM S"""

SAMPLE_POLICIES_BY_KEY_SQL = f"""{CURATED}
SELECT {KEY}, policy_tenure, purchase_date, premium FROM P WHERE {_keep('0.3', "'42'", "'sample'")}"""

ASSIGN_WINDOW_CLAIM_DATES_SQL = f"""{CURATED}
SELECT {KEY}, CAST(DATE '2026-01-01' + CAST({_hash("'42'", "'date'")} % 59 AS INTEGER) AS DATE) AS claim_date
FROM P"""

_CALENDAR = f"""SELECT {KEY}, start_date AS claim_date, CAST(10000 AS DECIMAL(18,2)) AS claim_amount,
       CAST(1 AS INTEGER) AS claim_type
FROM P WHERE day(purchase_date) IN (7, 14, 21, 28) AND {_keep('0.3', "'42'", "'calendar'")}"""

_SEGMENT = f"""SELECT {KEY}, CAST(DATE '2026-01-01' + CAST({_hash("'42'", "'date'")} % 59 AS INTEGER) AS DATE)
         AS claim_date,
       CAST(10000 AS DECIMAL(18,2)) AS claim_amount, CAST(2 AS INTEGER) AS claim_type
FROM P WHERE policy_tenure = 4 AND {_keep('0.1', "'42'", "'window'")}"""

CALENDAR_RULE_CLAIMS_SQL = f"{CURATED} {_CALENDAR}"

SEGMENT_WINDOW_CLAIMS_SQL = f"{CURATED} {_SEGMENT}"

COMBINE_CLAIMS_SQL = f"""{CURATED}, U AS ({_CALENDAR} UNION ALL {_SEGMENT})
SELECT *, CAST(year(claim_date) AS INTEGER) AS claim_year, CAST(month(claim_date) AS INTEGER) AS claim_month FROM U"""

_ELIGIBLE = f"""EL AS (
  SELECT r.rule_id, r.kind, r.fraction, r.claim_amount, r.salt, r.window_first, r.window_last,
         P.customer_id, P.vehicle_id, P.start_date
  FROM P JOIN claim_rules AS r
    ON (r.kind = 'calendar' AND list_contains(r.days_of_month, CAST(day(P.purchase_date) AS INTEGER)))
    OR (r.kind = 'segment' AND P.policy_tenure = r.segment_tenure)),
KEPT AS (SELECT * FROM EL WHERE {_keep('fraction', "'42'", 'salt')})"""

SCENARIO_CLAIMS_FROM_RULES_SQL = f"""{CURATED}, {_ELIGIBLE}
SELECT rule_id, {KEY},
       CASE WHEN kind = 'calendar' THEN start_date
            ELSE CAST(window_first + CAST({_hash("'42'", "salt || '|date'")}
                      % (date_diff('day', window_first, window_last) + 1) AS INTEGER) AS DATE) END AS claim_date,
       CAST(claim_amount AS DECIMAL(18,2)) AS claim_amount
FROM KEPT"""

SCENARIO_LOSS_RATIOS_SQL = f"""{CURATED}, {_ELIGIBLE},
E AS (SELECT rule_id, count(*) AS eligible FROM EL GROUP BY rule_id),
K2 AS (SELECT rule_id, count(*) AS claims FROM KEPT GROUP BY rule_id),
T AS (SELECT sum(premium) AS book_premium FROM P)
SELECT r.rule_id, coalesce(E.eligible, 0) AS eligible, coalesce(K2.claims, 0) AS claims,
       {_money('coalesce(K2.claims, 0) * r.claim_amount')} AS claim_cost,
       {_ratio('coalesce(K2.claims, 0) * r.claim_amount', 'T.book_premium')} AS loss_ratio
FROM claim_rules AS r LEFT JOIN E USING (rule_id) LEFT JOIN K2 USING (rule_id), T"""

POLICY_DETAIL_SQL = f"""{CURATED}
SELECT {KEY}, policy_tenure, purchase_date, start_date, end_date, premium,
       CAST(day(purchase_date) AS INTEGER) AS purchase_day, CAST(month(purchase_date) AS INTEGER) AS purchase_month,
       CAST(365 * policy_tenure AS INTEGER) AS tenure_days,
       CAST(date_diff('day', purchase_date, {AS_OF}) AS INTEGER) AS days_elapsed
FROM P"""

APPROX_LOSS_RATIO_FROM_SAMPLE_SQL = f"""{CURATED},
SP AS (SELECT * FROM P WHERE {_keep('0.01', "'42'", "'estimate'")}), {_book('SP')}
SELECT count(*) AS sampled_policies, CAST(coalesce(sum(claims), 0) AS BIGINT) AS sampled_claims,
       {_ratio('sum(claim_cost)', 'sum(premium)')} AS estimated_loss_ratio
FROM B"""

# Actuarial ------------------------------------------------------------------------

EARNED_EXPOSURE_BY_MONTH_SQL = f"""{CURATED},
YEARS AS (SELECT * REPLACE (CAST(policy_tenure AS DECIMAL(18,2)) AS premium) FROM P),
{_POLICY_MONTHS.format(first='start_date', src='YEARS')}
SELECT month, earned_premium AS exposure_years FROM E"""

CLAIM_FREQUENCY_SEVERITY_BY_CLASS_SQL = f"""{CURATED},
K2 AS (SELECT {KEY}, count(*) AS n, sum(claim_amount) AS cost FROM C
       WHERE claim_date < {AS_OF} AND customer_id IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY {KEY}),
X AS (SELECT vehicle_class, count(*) AS policies,
             sum(CAST(least(greatest(date_diff('day', start_date, {AS_OF}), 0), 365 * policy_tenure) AS DOUBLE) / 365)
               AS exposure_years,
             CAST(coalesce(sum(n), 0) AS BIGINT) AS claims, {_money('coalesce(sum(cost), 0)')} AS claim_cost
      FROM P LEFT JOIN K2 USING ({KEY}) GROUP BY vehicle_class)
SELECT *, {_ratio('claims', 'exposure_years')} AS frequency, {_ratio('claim_cost', 'claims')} AS severity,
       {_ratio('claim_cost', 'exposure_years')} AS pure_premium
FROM X"""

CHAIN_LADDER_RESERVE_SQL = f"""{CURATED},
R AS (SELECT *, CAST(reported_at AT TIME ZONE 'UTC' AS DATE) AS reported_on, claim_amount - coalesce(CASE WHEN claim_ref IS NOT NULL THEN
               lag(claim_amount) OVER (PARTITION BY claim_ref ORDER BY reported_at) END, 0) AS change
      FROM (SELECT DISTINCT * FROM claims WHERE claim_amount IS NOT NULL)),
J AS (SELECT CAST(year(purchase_date) AS INTEGER) AS cohort_year, CAST(month(purchase_date) AS INTEGER) AS cohort_month,
             CAST(greatest((year(reported_on) * 12 + month(reported_on)) - (year(purchase_date) * 12 + month(purchase_date)),
                           0) AS INTEGER) AS development, change
      FROM R JOIN P USING ({KEY}) WHERE reported_on <= {AS_OF}),
cells AS (SELECT cohort_year, cohort_month, development, sum(change) AS cost FROM J GROUP BY 1, 2, 3),
coh AS (SELECT DISTINCT CAST(year(purchase_date) AS INTEGER) AS cohort_year,
               CAST(month(purchase_date) AS INTEGER) AS cohort_month FROM P),
aged AS (SELECT *, CAST((2026 * 12 + 2 - 1) - (cohort_year * 12 + cohort_month - 1) AS INTEGER) AS age_months
         FROM coh),
grid AS (SELECT cohort_year, cohort_month, age_months, CAST(d AS INTEGER) AS development
         FROM aged, unnest(range(0, age_months + 1)) AS g(d) WHERE age_months >= 0),
cum AS (SELECT g.*, {_money('coalesce(sum(c.cost) OVER (PARTITION BY g.cohort_year, g.cohort_month '
                            'ORDER BY g.development ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)')}
                 AS reported_cost
        FROM grid AS g LEFT JOIN cells AS c USING (cohort_year, cohort_month, development)),
cum2 AS (SELECT *, CAST(reported_cost AS DOUBLE) AS cumulative,
                lead(CAST(reported_cost AS DOUBLE)) OVER (PARTITION BY cohort_year, cohort_month ORDER BY development)
                  AS next_cumulative
         FROM cum),
f AS (SELECT development, coalesce(sum(next_cumulative) / NULLIF(sum(cumulative), 0), 1.0) AS factor
      FROM cum2 WHERE next_cumulative IS NOT NULL GROUP BY development),
t AS (SELECT development, product(factor) OVER (ORDER BY development
                                                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS tail_factor
      FROM f)
SELECT cohort_year, cohort_month, age_months, reported_cost, coalesce(tail_factor, 1.0) AS development_factor,
       cumulative * coalesce(tail_factor, 1.0) AS ultimate_cost,
       cumulative * coalesce(tail_factor, 1.0) - cumulative AS reserve
FROM cum2 LEFT JOIN t USING (development) WHERE development = age_months"""

# Streams: once the whole feed is consumed they equal these batch statements.

STREAM_CLAIM_COST_BY_TENURE_SQL = f"""{CURATED}
SELECT policy_tenure, {_money('sum(claim_amount)')} AS total_claim_cost, count(*) AS matched_claims
FROM C JOIN P USING ({KEY}) GROUP BY policy_tenure"""

STREAM_POLICY_SALES_DAILY_SQL = f"""{CURATED}
SELECT purchase_date, count(*) AS policies, {_money('sum(premium)')} AS premium FROM P GROUP BY purchase_date"""

PORTFOLIO_KPIS_SQL = f"""{WITH_BOOK}, {_UNCLAIMED},
BK AS (SELECT count(*) AS policies, {_money('sum(premium)')} AS total_premium,
              {_money('sum(claim_cost)')} AS matched_claim_cost FROM B),
CT AS (SELECT {_money('sum(claim_amount)')} AS total_claim_cost FROM C),
CR AS ({PORTFOLIO_LOSS_RATIO_CLAIM_ROWS_SQL.replace(CURATED, '')}),
UN AS (SELECT count(*) AS unclaimed_policies, {_money('count(*) * 10000')} AS potential_liability FROM U),
EA AS (SELECT sum(earned_premium) AS earned_premium_coverage FROM ({_EARNED_BY_TENURE}) AS t)
SELECT BK.policies, BK.total_premium, CT.total_claim_cost,
       BK.matched_claim_cost,
       {_ratio('BK.matched_claim_cost', 'BK.total_premium')} AS loss_ratio_book,
       CR.loss_ratio AS loss_ratio_claim_rows, UN.unclaimed_policies, UN.potential_liability,
       EA.earned_premium_coverage
FROM BK, CT, CR, UN, EA"""

MONTH_END_CLOSE_SQL = f"""WITH VP AS ({POLICY_BOOK_SQL.split('QUALIFY')[0]}),
A AS (
  SELECT 'p' AS kind, loaded_at AS arrived, premium - coalesce(before, 0) AS amount, before IS NULL AS is_new
  FROM (SELECT *, lag(premium) OVER (PARTITION BY {KEY} ORDER BY loaded_at) AS before FROM (SELECT DISTINCT * FROM VP)) AS p
  UNION ALL
  SELECT 'c', reported_at, claim_amount - coalesce(before, 0), before IS NULL
  FROM (SELECT *, CASE WHEN claim_ref IS NOT NULL THEN lag(claim_amount) OVER (PARTITION BY claim_ref ORDER BY reported_at) END AS before
        FROM (SELECT DISTINCT * FROM claims WHERE claim_amount IS NOT NULL)) AS c),
L AS (
  SELECT CAST(date_trunc('month', arrived AT TIME ZONE 'UTC') AS DATE) AS month,
         count(*) FILTER (kind = 'p' AND is_new) AS new_policies,
         {_money("coalesce(sum(amount) FILTER (kind = 'p' AND is_new), 0)")} AS new_premium,
         {_money("coalesce(sum(amount) FILTER (kind = 'p' AND NOT is_new), 0)")} AS premium_corrections,
         count(*) FILTER (kind = 'c' AND is_new) AS new_claims,
         {_money("coalesce(sum(amount) FILTER (kind = 'c' AND is_new), 0)")} AS new_claim_cost,
         {_money("coalesce(sum(amount) FILTER (kind = 'c' AND NOT is_new), 0)")} AS claim_corrections
  FROM A GROUP BY 1)
SELECT *, {_ratio('sum(new_claim_cost + claim_corrections) OVER (ORDER BY month)',
                  'sum(new_premium + premium_corrections) OVER (ORDER BY month)')} AS loss_ratio_to_date
FROM L"""

LOSS_RATIO_ALL_SUBTOTALS_SQL = f"""{WITH_BOOK}
SELECT grouping(vehicle_class) = 0 AS by_class, grouping(policy_tenure) = 0 AS by_tenure, grouping(sales_channel) = 0 AS by_channel,
       vehicle_class, policy_tenure, sales_channel, count(*) AS policies, {_money('coalesce(sum(premium), 0)')} AS total_premium,
       {_money('coalesce(sum(claim_cost), 0)')} AS total_claim_cost, {_ratio('sum(claim_cost)', 'sum(premium)')} AS loss_ratio
FROM B GROUP BY CUBE (vehicle_class, policy_tenure, sales_channel)"""

CLAIM_TERMS_AT_LOSS_SQL = f"""{WITH_VERSIONS},
S AS (SELECT {KEY}, start_date FROM V WHERE is_current)
SELECT claim_ref, C.customer_id, C.vehicle_id, claim_date, claim_amount, v.version, v.policy_tenure, v.premium, S.start_date, v.end_date,
       CASE WHEN v.version IS NOT NULL AND S.start_date IS NOT NULL AND v.end_date IS NOT NULL
            THEN S.start_date <= claim_date AND claim_date < v.end_date END AS covered
FROM C JOIN S USING ({KEY})
LEFT JOIN V AS v ON v.customer_id = C.customer_id AND v.vehicle_id = C.vehicle_id
  AND v.valid_from <= CAST(claim_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
  AND (v.valid_to IS NULL OR v.valid_to > CAST(claim_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC')"""

TIME_TO_FIRST_CLAIM_SQL = f"""{CURATED},
O AS (SELECT {KEY}, policy_tenure, start_date, date_diff('day', start_date, least(end_date, {AS_OF})) AS days FROM P),
F AS (SELECT O.*, (SELECT min(date_diff('day', O.start_date, claim_date)) FROM C
                   WHERE C.customer_id = O.customer_id AND C.vehicle_id = O.vehicle_id
                     AND claim_date >= O.start_date AND date_diff('day', O.start_date, claim_date) < O.days) AS claimed
      FROM O WHERE days >= 1),
D AS (SELECT policy_tenure, claimed AS day, count(*) AS first_claims FROM F WHERE claimed IS NOT NULL GROUP BY ALL),
R AS (SELECT D.policy_tenure, D.day, D.first_claims, count(*) AS at_risk
      FROM D JOIN F ON F.policy_tenure = D.policy_tenure AND F.days > D.day AND coalesce(F.claimed, F.days) >= D.day GROUP BY ALL)
SELECT policy_tenure, CAST(day AS INTEGER) AS day, at_risk, first_claims,
       product(1 - first_claims / at_risk) OVER (PARTITION BY policy_tenure ORDER BY day) AS share_without_claim
FROM R"""

WORST_SEVEN_DAYS_BY_YEAR_SQL = f"""{CURATED},
W AS (SELECT d.claim_date AS first_day, count(*) AS claims, {_money('sum(C.claim_amount)')} AS total_claim_cost
      FROM (SELECT DISTINCT claim_date FROM C) AS d JOIN C ON C.claim_date BETWEEN d.claim_date AND d.claim_date + 6 GROUP BY 1)
SELECT CAST(year(first_day) AS INTEGER) AS claim_year, first_day, claims, total_claim_cost FROM W
QUALIFY row_number() OVER (PARTITION BY year(first_day) ORDER BY total_claim_cost DESC, first_day) = 1"""

# Forecast, renewal terms, simulation and bursts ------------------------------------

RUNOFF_PROFIT_FORECAST_SQL = f"""{CURATED},
D AS (SELECT vehicle_class, sum(greatest(0, least(365 * policy_tenure, date_diff('day', start_date, {AS_OF})))) AS past_days
      FROM P GROUP BY vehicle_class),
L AS (SELECT vehicle_class, CAST(sum(claim_amount) AS DOUBLE) AS cost FROM P JOIN C USING ({KEY})
      WHERE claim_date >= start_date AND claim_date < start_date + 365 * policy_tenure AND claim_date < {AS_OF} GROUP BY vehicle_class),
Q AS (SELECT D.vehicle_class, coalesce(cost / nullif(past_days, 0), 0) AS daily
      FROM D LEFT JOIN L ON D.vehicle_class IS NOT DISTINCT FROM L.vehicle_class),
N AS (SELECT CAST(d AS DATE) AS day, vehicle_class, count(*) AS n, sum(CAST(premium AS DOUBLE) / (365 * policy_tenure)) AS earned
      FROM P, unnest(generate_series(greatest(start_date, {AS_OF}), start_date + 365 * policy_tenure - 1, INTERVAL 1 DAY)) AS g(d)
      GROUP BY ALL),
M AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, sum(earned) AS earned_premium,
             sum(n * daily * pow(1.05, (date_diff('month', DATE '2026-02-01', day) // 12))) AS expected_claim_cost
      FROM N JOIN Q ON N.vehicle_class IS NOT DISTINCT FROM Q.vehicle_class GROUP BY ALL)
SELECT *, earned_premium - expected_claim_cost AS profit,
       sum(earned_premium - expected_claim_cost) OVER (ORDER BY month) AS cumulative_profit
FROM M"""

ADD_RENEWAL_TERMS_SQL = f"""{WITH_VERSIONS},
B AS (SELECT * FROM V WHERE is_current),
R AS (SELECT r.* FROM renewals AS r JOIN B USING ({KEY})
      WHERE NOT B.is_cancelled AND r.start_date IS NOT NULL AND r.premium >= 0 AND r.policy_tenure BETWEEN 1 AND 4
      QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY renewed_at DESC, renewal_id DESC) = 1)
SELECT {KEY}, 1 AS term, policy_tenure, start_date, end_date, premium, vehicle_class, CAST(NULL AS BIGINT) AS gap_days FROM B
UNION ALL
SELECT {KEY}, 2, R.policy_tenure, R.start_date, CAST(R.start_date + to_months(12 * R.policy_tenure) AS DATE), R.premium,
       B.vehicle_class, date_diff('day', B.end_date, R.start_date)
FROM R JOIN B USING ({KEY})"""

SIMULATE_PORTFOLIO_SQL = f"""{CURATED},
O AS (SELECT {KEY}, row_number() OVER (ORDER BY {KEY}) AS i, count(*) OVER () AS n FROM P),
T AS (SELECT {KEY}, CASE WHEN i <= floor(n * 0.2) THEN 1 WHEN i <= floor(n * 0.5) THEN 2 WHEN i <= floor(n * 0.9) THEN 3 ELSE 4 END
             AS policy_tenure, DATE '2024-01-01' + CAST((i - 1) // greatest(1, n // 365) AS INTEGER) AS sold FROM O),
S AS (SELECT policy_tenure, 100 * policy_tenure AS premium,
             CAST(day(sold) IN (7, 14, 21, 28) AND {_keep('0.3', "'42'", "'calendar'")} AS INTEGER)
             + CAST(policy_tenure = 4 AND {_keep('0.1', "'42'", "'window'")} AS INTEGER) AS claims FROM T)
SELECT policy_tenure, count(*) AS policies, {_money('sum(premium)')} AS total_premium, CAST(sum(claims) AS BIGINT) AS claims,
       {_money('10000 * sum(claims)')} AS total_claim_cost, {_ratio('10000 * sum(claims)', 'sum(premium)')} AS loss_ratio_book,
       {_ratio('10000 * sum(claims)', 'sum(premium * claims)')} AS loss_ratio_claim_rows
FROM S GROUP BY policy_tenure"""

CLAIM_BURSTS_SQL = f"""
WITH R AS (
  SELECT * FROM (SELECT * FROM claims WHERE claim_ref IS NOT NULL AND customer_id IS NOT NULL AND claim_amount IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY claim_ref ORDER BY reported_at) = 1
  UNION ALL
  SELECT DISTINCT * FROM claims WHERE claim_ref IS NULL AND customer_id IS NOT NULL AND claim_amount IS NOT NULL),
G AS (SELECT *, coalesce(reported_at - lag(reported_at) OVER by_time > INTERVAL 168 HOURS, true) AS opens FROM R
      WINDOW by_time AS (PARTITION BY customer_id ORDER BY reported_at)),
N AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY reported_at) AS burst FROM G)
SELECT customer_id, min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at, count(*) AS claims,
       count(DISTINCT vehicle_id) AS vehicles, {_money('sum(claim_amount)')} AS total_claim_cost
FROM N GROUP BY customer_id, burst HAVING count(*) >= 2"""
