"""Conformance of landing-feed records to the raw transaction schema.

Each record's body is one JSON object. Parsing runs in the JVM (``from_json``) and
works the same on batch and streaming DataFrames. A record is accepted when its body is
a JSON object with transaction_id, customer_id, amount and timestamp present and not
null, and an amount that is a JSON number or a string holding a plain decimal number.
Rejected records keep their first failing reason, in this order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rejection reasons, in the order they are checked.
REJECT_REASONS = [
    "null_body",
    "malformed_json",
    "missing_transaction_id",
    "missing_customer_id",
    "missing_amount",
    "bad_amount",
    "missing_timestamp",
]

_FIELDS = ["transaction_id", "customer_id", "amount", "timestamp", "merchant"]
_BODY_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in _FIELDS])

# Plain decimals are good amounts, quoted or not. With an exponent only a number is.
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_WITH_EXPONENT = r"^-?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+\z"
_BYTE_ORDER_MARK = "\ufeff"

#: Only what the JSON standard allows: no single quotes, NaN or Infinity.
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _reason(body: Column, parsed: Column) -> Column:
    amount = parsed["amount"]
    # A quoted text is no double to the parser. This second parse runs for the few amounts
    # with an exponent alone.
    unquoted = F.from_json(body, T.StructType([T.StructField("amount", T.DoubleType())]), _STRICT)["amount"]
    good_amount = F.when(amount.rlike(_WITH_EXPONENT), unquoted.isNotNull()).otherwise(amount.rlike(_PLAIN_DECIMAL))
    malformed = body.startswith(_BYTE_ORDER_MARK) | parsed.isNull() | ~body.rlike(r"^\s*\{")
    return (F.when(body.isNull(), F.lit("null_body"))
            .when(malformed, F.lit("malformed_json"))
            .when(parsed["transaction_id"].isNull(), F.lit("missing_transaction_id"))
            .when(parsed["customer_id"].isNull(), F.lit("missing_customer_id"))
            .when(amount.isNull(), F.lit("missing_amount"))
            .when(~good_amount, F.lit("bad_amount"))
            .when(parsed["timestamp"].isNull(), F.lit("missing_timestamp")))


def conform(records: DataFrame) -> DataFrame:
    """Every record with its typed fields and ``reason`` (NULL when accepted)."""
    # Inside brackets the whole body has to parse: anything after the object, or a second
    # object, no longer goes unnoticed.
    objects = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(_BODY_SCHEMA), _STRICT)
    # As the output of a generator the objects are parsed once, whatever is selected or
    # filtered later; the optimizer would copy a plain expression into every use.
    staged = records.select(*records.columns, F.explode(F.array(objects)).alias("_objects"))
    p = F.when(F.size("_objects") == 1, F.col("_objects")[0])
    return staged.select(
        *records.columns,
        _reason(F.col("body"), p).alias("reason"),
        p["transaction_id"].alias("transaction_id"),
        p["customer_id"].alias("customer_id"),
        p["amount"].try_cast("float").alias("amount"),
        p["timestamp"].alias("timestamp"),
        p["merchant"].alias("merchant"),
    )


def accepted_rows(conformed: DataFrame) -> DataFrame:
    """Accepted records in the five-column schema plus ``record_id``."""
    return conformed.where(F.col("reason").isNull()).select("record_id", *_FIELDS)


def quarantined_rows(conformed: DataFrame) -> DataFrame:
    """Rejected records unchanged, with the first reason they fail."""
    return (conformed.where(F.col("reason").isNotNull())
            .select("record_id", "received_at", "source", "body", "reason"))


def conform_schema(records: DataFrame) -> DataFrame:
    return accepted_rows(conform(records))


def feed_quarantine(records: DataFrame) -> DataFrame:
    return quarantined_rows(conform(records))


def reject_summary(quarantine: DataFrame) -> DataFrame:
    return (quarantine.groupBy("reason", "source")
            .agg(F.count(F.lit(1)).cast("long").alias("records")))
