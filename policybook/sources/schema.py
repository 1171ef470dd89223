"""Adapting any keyed table to the policy and claim columns the operators read.

A caller's table may name its columns differently or keep one id for both
the customer and the vehicle. ``as_policies`` and ``as_claims`` rename and
cast it in one projection, which Catalyst folds into the scan's column
pruning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLICY_TYPES = {
    "customer_id": "bigint",
    "vehicle_id": "bigint",
    "policy_tenure": "int",
    "purchase_date": "date",
    "start_date": "date",
    "end_date": "date",
    "premium": "decimal(18,2)",
}

CLAIM_TYPES = {
    "customer_id": "bigint",
    "vehicle_id": "bigint",
    "claim_date": "date",
    "claim_amount": "decimal(18,2)",
    "claim_type": "int",
}


def _adapt(df: DataFrame, types: Mapping[str, str], columns: Mapping[str, str | Column] | None, strict: bool = True) -> DataFrame:
    mapping = dict(columns or {})
    missing = {source for source in mapping.values() if isinstance(source, str) and source not in df.columns}
    if unknown := sorted(missing | (mapping.keys() - types.keys())):
        raise ValueError(f"no such columns: {', '.join(unknown)}")
    out = []
    for name, type_ in types.items():
        source = mapping.get(name, name)
        if isinstance(source, str) and source not in df.columns:
            if name == "vehicle_id":
                source = mapping.get("customer_id", "customer_id")
            else:
                continue
        expr = F.col(source) if isinstance(source, str) else source
        out.append((expr.cast(type_) if strict else expr.try_cast(type_)).alias(name))
    return df.select(*out)


def as_policies(df: DataFrame, columns: Mapping[str, str | Column] | None = None, strict: bool = True) -> DataFrame:
    """Renames and casts ``df`` to the policy columns.

    ``columns`` maps a policy column to a source column name or expression.
    Columns the table lacks are left out, except ``vehicle_id``, which
    defaults to the customer id (one vehicle per customer). A mapping that
    names an unknown column is an error. A value that doesn't fit its column's type
    is an error too, or null if not ``strict``.
    """
    return _adapt(df, POLICY_TYPES, columns, strict)


def as_claims(df: DataFrame, columns: Mapping[str, str | Column] | None = None, strict: bool = True) -> DataFrame:
    """Renames and casts ``df`` to the claim columns, as ``as_policies`` does."""
    return _adapt(df, CLAIM_TYPES, columns, strict)
