"""Reproducible synthetic transactions and deliberate defects.

Every field is a pure function of (seed, row id, field name) computed with Spark's
64-bit xxHash, so a batch is the same at any partition count and no row is built on
the driver. Copies of earlier rows are made by recomputing the fields of another id,
which needs no join or shuffle.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import RAW_COLUMNS, RAW_SCHEMA

# The ten merchant names of generated transactions.
MERCHANTS = [
    "HARBOUR_FISH", "NORTHSIDE_CYCLES", "LUMEN_LIGHTING", "OAK_AND_IRON", "PAPER_KITE",
    "RIVERBANK_CINEMA", "SEVEN_LOAVES", "TINY_FERN_FLORIST", "UPTOWN_LAUNDRY", "WOOL_WORKS",
]
CUSTOMERS = 200  # generated ids run from C00001 to C00200
MIN_CENTS, MAX_CENTS = 50, 200_000  # amounts from 0.50 to 2000.00
DAYS_BACK = 60
DEFAULT_ANCHOR = dt.datetime(2026, 3, 5, 2, 0, 0, tzinfo=dt.timezone.utc)

_MASK48 = (1 << 48) - 1
_SPREAD = 30293  # odd multiplier: id -> id * _SPREAD mod 2^48 is one-to-one


def _h(seed: int, ident: Column, field: str) -> Column:
    return F.xxhash64(F.lit(seed), ident, F.lit(field))


def _draw(seed: int, ident: Column, field: str, m: int) -> Column:
    """Uniform integer in [0, m)."""
    return F.pmod(_h(seed, ident, field), F.lit(m))


def _hex(x: Column, digits: int) -> Column:
    return F.lpad(F.lower(F.hex(x)), digits, "0")


def _uuid4(seed: int, ident: Column) -> Column:
    """Version-4 UUID text. The last 48 bits are a one-to-one function of the id (an odd
    multiplier plus a seed offset, modulo 2^48), so ids never repeat within a batch of
    fewer than 2^48 rows; the other random bits come from the hash."""
    a = _h(seed, ident, "uuid-a")
    b = _h(seed, ident, "uuid-b")
    hi = _hex(a, 16)
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]),
                           (F.pmod(b, F.lit(4)) + 1).cast("int"))
    offset = (seed * 2654435761) & _MASK48
    node = _hex((ident * F.lit(_SPREAD) + F.lit(offset)).bitwiseAND(F.lit(_MASK48)), 12)
    return F.concat_ws("-", F.substring(hi, 1, 8), F.substring(hi, 9, 4),
                       F.concat(F.lit("4"), F.substring(hi, 13, 3)),
                       F.concat(variant, F.substring(_hex(b, 16), 2, 3)),
                       node)


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def _utc_text(epoch_seconds: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ssZ of an epoch second, computed without any time zone."""
    days = F.floor(epoch_seconds / F.lit(86400)).cast("int")
    sod = (epoch_seconds - days.cast("long") * F.lit(86400)).cast("int")
    return F.concat(F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd"), F.lit("T"),
                    _two(F.floor(sod / 3600)), F.lit(":"), _two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
                    F.lit(":"), _two(F.pmod(sod, F.lit(60))), F.lit("Z"))


def _fields(seed: int, ident: Column, anchor: dt.datetime) -> dict[str, Column]:
    anchor_s = int(anchor.timestamp())
    span = DAYS_BACK * 86400
    cents = F.lit(MIN_CENTS) + _draw(seed, ident, "amount", MAX_CENTS - MIN_CENTS + 1)
    return {
        "transaction_id": _uuid4(seed, ident),
        "customer_id": F.concat(F.lit("C"), F.lpad(
            (_draw(seed, ident, "customer", CUSTOMERS) + 1).cast("string"), 5, "0")),
        "amount": (cents / F.lit(100.0)).cast("float"),
        "timestamp": _utc_text(F.lit(anchor_s - span) + _draw(seed, ident, "time", span)),
        "merchant": F.element_at(F.array(*[F.lit(m) for m in MERCHANTS]),
                                 (_draw(seed, ident, "merchant", len(MERCHANTS)) + 1).cast("int")),
    }


def generate_transactions(spark: SparkSession, n: int, seed: int = 42,
                          anchor: dt.datetime = DEFAULT_ANCHOR, first_id: int = 0) -> DataFrame:
    """``n`` clean rows in the raw five-column schema, ids ``first_id`` onward."""
    fields = _fields(seed, F.col("id"), anchor)
    return spark.range(first_id, first_id + n).select(
        *[fields[c].cast(RAW_SCHEMA[c].dataType).alias(c) for c in RAW_COLUMNS])


def _coprime_step(m: int) -> int:
    for step in (7919, 104729, 1299709, 15485863):
        if math.gcd(step, m) == 1:
            return step
    return 1


def inject_defects(spark: SparkSession, n: int, seed: int = 42,
                   anchor: dt.datetime = DEFAULT_ANCHOR, first_id: int = 0,
                   copy_rate: float = 0.05, bad_rate: float = 0.03) -> DataFrame:
    """``n`` rows: ``copy_rate`` of them exact copies of other rows of the batch and
    about ``bad_rate`` of them with a whole-cent amount from -200.00 to 0.00.

    Exactly ``round(copy_rate * n)`` rows (the last ids) copy a row of the first ids,
    and exactly ``round(bad_rate * sources)`` of those source rows get a bad amount,
    picked by a one-to-one shuffle of the ids so the counts do not vary with the seed.
    """
    copies = int(round(copy_rate * n))
    sources = n - copies
    bad = int(round(bad_rate * sources))
    step = _coprime_step(sources)
    ident = F.col("id")
    local = ident - F.lit(first_id)
    source_local = F.when(local < F.lit(sources), local).otherwise(
        _draw(seed, ident, "copy-of", max(sources, 1)))
    source_id = source_local + F.lit(first_id)
    fields = _fields(seed, source_id, anchor)
    is_bad = F.pmod(source_local * F.lit(step), F.lit(max(sources, 1))) < F.lit(bad)
    bad_amount = (-_draw(seed, source_id, "bad-amount", 20001) / F.lit(100.0)).cast("float")
    fields["amount"] = F.when(is_bad, bad_amount).otherwise(fields["amount"])
    return spark.range(first_id, first_id + n).select(
        *[fields[c].cast(RAW_SCHEMA[c].dataType).alias(c) for c in RAW_COLUMNS])
