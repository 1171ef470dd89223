"""Raw feeds of the motor book, read with declared schemas.

A declared schema means a changed file layout fails loudly at the scan
instead of silently changing a column's type, and Spark skips schema
inference over what may be many thousands of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POLICIES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("policy_tenure", T.IntegerType()),
    T.StructField("purchase_date", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("premium", T.DecimalType(18, 2)),
    T.StructField("vehicle_class", T.StringType()),
    T.StructField("sales_channel", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CLAIMS_SCHEMA = T.StructType([
    T.StructField("claim_ref", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("claim_date", T.DateType()),
    T.StructField("claim_amount", T.DecimalType(18, 2)),
    T.StructField("claim_type", T.IntegerType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("description", T.StringType()),
])

POLICY_CHANGES_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("purchase_date", T.StringType()),
    T.StructField("policy_tenure", T.IntegerType()),
    T.StructField("premium", T.DecimalType(18, 2)),
    T.StructField("end_date", T.DateType()),
    T.StructField("vehicle_class", T.StringType()),
])

CLAIM_RULES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("days_of_month", T.ArrayType(T.IntegerType())),
    T.StructField("segment_tenure", T.IntegerType()),
    T.StructField("fraction", T.DoubleType()),
    T.StructField("claim_amount", T.DecimalType(18, 2)),
    T.StructField("window_first", T.DateType()),
    T.StructField("window_last", T.DateType()),
    T.StructField("salt", T.StringType()),
])

RATE_CARD_SCHEMA = T.StructType([
    T.StructField("vehicle_class", T.StringType()),
    T.StructField("policy_tenure", T.IntegerType()),
    T.StructField("annual_rate", T.DecimalType(18, 2)),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

RENEWALS_SCHEMA = T.StructType([
    T.StructField("renewal_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("renewed_at", T.TimestampType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("policy_tenure", T.IntegerType()),
    T.StructField("premium", T.DecimalType(18, 2)),
])

SCHEMAS = {
    "renewals": RENEWALS_SCHEMA,
    "policies": POLICIES_SCHEMA,
    "claims": CLAIMS_SCHEMA,
    "policy_changes": POLICY_CHANGES_SCHEMA,
    "claim_rules": CLAIM_RULES_SCHEMA,
    "rate_card": RATE_CARD_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw feed from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "policies")


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "claims")


def read_policy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "policy_changes")


def read_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "renewals")


def read_claim_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "claim_rules")


def read_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "rate_card")
