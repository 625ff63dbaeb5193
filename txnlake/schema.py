"""Fixed schemas, CSV layouts and code lists shared by every layer.

The RAW schema is applied on load and never inferred. Column order matters: the
dedup tie rule and the export format both follow it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# RAW table columns in table order.
RAW_COLUMNS = (
    "txn_id",
    "txn_ts_utc",
    "customer_id",
    "region",
    "merchant",
    "payment_method",
    "currency",
    "amount_usd",
    "status",
    "is_refund",
    "ingested_at",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("txn_ts_utc", T.TimestampNTZType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount_usd", T.DecimalType(12, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("is_refund", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# SILVER columns in view order (is_refund is not carried).
CLEAN_COLUMNS = (
    "txn_id",
    "txn_ts_utc",
    "txn_date",
    "txn_minute",
    "region",
    "merchant",
    "customer_id",
    "payment_method",
    "currency",
    "amount_usd",
    "amount_net_usd",
    "status",
    "is_approved_int",
    "is_declined_int",
    "ingested_at",
)

# CSV field order written by the producer (11 fields, the last is its own clock).
PRODUCER_LAYOUT = (
    "txn_id",
    "txn_ts_utc",
    "region",
    "merchant",
    "customer_id",
    "payment_method",
    "currency",
    "amount_usd",
    "status",
    "is_refund",
    "ingested_at",
)

# CSV field order the original loader expected (10 fields, no producer clock).
LOADER_LAYOUT = (
    "txn_id",
    "txn_ts_utc",
    "customer_id",
    "region",
    "merchant",
    "payment_method",
    "currency",
    "amount_usd",
    "status",
    "is_refund",
)

# Field text read as NULL on load.
NULL_TOKENS = ("", "NULL", "null")

# Lower-cased refund-flag spellings that mean true; anything else is false.
REFUND_TRUE_TOKENS = ("1", "true", "t", "y", "yes", "refunded")

# Status values that set the approval and decline flags, and the refund status.
STATUS_APPROVED = "APPROVED"
STATUS_DECLINED = "DECLINED"
STATUS_REFUNDED = "REFUNDED"

# Expected code lists, compared exactly.
KNOWN_CODES = {
    "region": ("US-EAST", "US-WEST", "US-CENTRAL"),
    "payment_method": ("CARD", "WALLET", "UPI", "BANK_TRANSFER"),
    "currency": ("USD",),
    "status": ("APPROVED", "DECLINED", "REFUNDED"),
}

# Load-audit statuses and loader states.
LOAD_OK = "LOADED"
LOAD_PARTIAL = "PARTIALLY_LOADED"
LOAD_FAILED = "LOAD_FAILED"

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error_count", T.LongType()),
        T.StructField("last_load_time", T.TimestampType()),
        T.StructField("file_modified_at", T.TimestampType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)
