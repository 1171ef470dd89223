"""Column expressions shared by the table operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation and never leaves
the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Composite key of a policy: a customer may insure several vehicles.
KEY = ["customer_id", "vehicle_id"]

# Money sums and their output type.
MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"

# Sale dates arrive as text in one of these two layouts.
SALE_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")

# Keyed sampling reads the first 32 bits of an md5 digest.
HASH_SPACE = 2**32


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_class(c: str | Column) -> Column:
    """Vehicle segment in one spelling: trimmed, lower case, spaces and
    hyphens as underscores. Null stays null."""
    return F.regexp_replace(F.lower(F.trim(col_(c))), "[ -]", "_")


def parse_sale_date(c: str | Column) -> Column:
    """Sale date text, trimmed, as a date; layouts other than
    ``yyyy-MM-dd`` and ``dd/MM/yyyy`` and impossible days give null."""
    text = F.trim(col_(c))
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in SALE_DATE_FORMATS])


def parse_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text as a date, null when it does not parse."""
    return F.try_to_date(F.trim(col_(c)), "yyyy-MM-dd")


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col_(c)) / F.lit(86_400_000_000)).cast("int")
    )


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; null when the denominator is 0 or null."""
    n, d = col_(num), col_(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def money_sum(c: str | Column) -> Column:
    return F.sum(col_(c)).cast(MONEY_SUM)


def month_index(c: str | Column) -> Column:
    """Months since year 0 of a date, for month arithmetic by subtraction."""
    d = col_(c)
    return F.year(d) * 12 + F.month(d) - 1


def key_hash(seed: int, salt: str | Column, *keys: str | Column) -> Column:
    """Uniform 32-bit integer decided only by the seed, the salt and the key.

    The first eight hex digits of ``md5('seed|salt|key...')`` read as an
    unsigned integer. It depends on no partitioning or row order, so a
    sample or a random day drawn from it is the same on every rerun, and
    it is easy to state in plain SQL on other engines.
    """
    salt_col = salt if isinstance(salt, Column) else F.lit(salt)
    parts = [F.lit(str(seed)), salt_col] + [col_(k).cast("string") for k in keys]
    return F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 8), 16, 10).cast("bigint")


def keep_threshold(fraction: float) -> int:
    """Hashes below this value are kept for a Bernoulli sample of ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return int(math.floor(fraction * HASH_SPACE))


def keep_by_key(fraction: float | Column, seed: int, salt: str | Column, *keys: str | Column) -> Column:
    """True for the rows of a repeatable Bernoulli sample drawn by key."""
    if isinstance(fraction, Column):
        threshold = F.floor(fraction * F.lit(float(HASH_SPACE)))
    else:
        threshold = F.lit(keep_threshold(fraction))
    return key_hash(seed, salt, *keys) < threshold


def day_in_window(first: str | Column, last: str | Column, seed: int, salt: str | Column,
                  *keys: str | Column) -> Column:
    """A day of the inclusive window ``first..last`` picked by key and seed."""
    first_c = F.to_date(first if isinstance(first, Column) else F.lit(first))
    last_c = F.to_date(last if isinstance(last, Column) else F.lit(last))
    n_days = F.datediff(last_c, first_c) + 1
    offset = F.pmod(key_hash(seed, salt, *keys), n_days.cast("bigint")).cast("int")
    return F.date_add(first_c, offset)
