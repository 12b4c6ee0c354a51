"""Schemas of the raw, cleaned, totals and serving tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The five data columns of the raw transaction table, as written by producers.
RAW_COLUMNS = ["transaction_id", "customer_id", "amount", "timestamp", "merchant"]

RAW_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType(), True),
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("amount", T.FloatType(), True),
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("merchant", T.StringType(), True),
])

# Stored rows carry the version of the write that added them.
VERSION_COLUMN = "load_version"

STORED_SCHEMA = T.StructType(RAW_SCHEMA.fields + [
    T.StructField(VERSION_COLUMN, T.LongType(), False),
])

# One row per committed write of the transaction table.
COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("operation", T.StringType(), False),
    T.StructField("parameters", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ])), False),
    T.StructField("read_version", T.LongType(), True),
    T.StructField("is_blind_append", T.BooleanType(), False),
])

TOTALS_KEY = ["customer_id", "transaction_date"]

TOTALS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("transaction_date", T.DateType(), True),
    T.StructField("daily_total", T.DoubleType(), True),
])

# The keyed serving table: (customer_id, transaction_date) is the key.
SERVING_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("transaction_date", T.DateType(), False),
    T.StructField("daily_total", T.FloatType(), True),
    T.StructField("updated_at", T.TimestampType(), True),
])

# Landing records of the transaction feed: one JSON object per record.
FEED_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("body", T.StringType(), True),
])

# Which write of the transaction table took in which landing record; no commit time means
# that the write never committed.
INGEST_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType(), False),
    T.StructField("load_version", T.LongType(), False),
    T.StructField("committed_at", T.TimestampType(), True),
])

# The whole serving table as each load left it.
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType(), False),
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("transaction_date", T.DateType(), False),
    T.StructField("daily_total", T.FloatType(), True),
])


def same_types(actual: T.StructType, expected: T.StructType) -> bool:
    """True when names and types match in order; nullability is not compared."""
    a = [(f.name, f.dataType) for f in actual.fields]
    e = [(f.name, f.dataType) for f in expected.fields]
    return a == e
