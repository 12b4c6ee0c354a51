"""Row-level cleaning of raw transactions: parse times, keep the latest row per
transaction, drop invalid amounts, add the calendar day.

Order matters: deduplication runs before the amount filter, so a transaction whose
latest row is invalid disappears and an older valid row of it does not come back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import parse_event_time, utc_date, valid_amount


def parse_timestamp(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Replace the time text with a TIMESTAMP; malformed text becomes NULL."""
    return df.withColumn(column, parse_event_time(column))


def latest_first_order(time_col: str = "timestamp") -> list[Column]:
    """The order that picks the kept row of a transaction.

    Latest time first (NULL time last); ties go to the larger amount (NaN largest,
    NULL last), then the smaller customer_id and merchant (NULL last). Strings compare
    by their UTF-8 bytes, which is code point order.
    """
    return [F.desc_nulls_last(time_col), F.desc_nulls_last("amount"),
            F.asc_nulls_last("customer_id"), F.asc_nulls_last("merchant")]


def dedup_latest(df: DataFrame, key: str = "transaction_id", time_col: str = "timestamp",
                 then: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``key`` (all NULL keys form one group): the latest row by
    :func:`latest_first_order`.

    Planned as a top-1 window: Spark keeps the best row per key inside each input
    partition before the shuffle (a partial window group limit) and again after it, so
    a key repeated millions of times sends at most one row per input partition across
    the network. Applying it twice changes nothing.

    Rows that are equal in all data columns tie. ``then`` names further columns that pick
    among them, smallest first and NULL before all others.
    """
    w = Window.partitionBy(key).orderBy(*latest_first_order(time_col), *[F.asc_nulls_first(c) for c in then])
    return (df.withColumn("_keep_rank", F.row_number().over(w))
            .where(F.col("_keep_rank") == 1)
            .drop("_keep_rank"))


def filter_valid_amounts(df: DataFrame, column: str = "amount") -> DataFrame:
    """Keep rows whose amount is above zero (NaN stays; NULL, zero, negative go)."""
    return df.where(valid_amount(column))


def derive_date(df: DataFrame, time_col: str = "timestamp",
                out: str = "transaction_date") -> DataFrame:
    """Add the UTC calendar day of the parsed time (NULL time gives NULL date)."""
    return df.withColumn(out, utc_date(time_col))


def clean_transactions(view: DataFrame) -> DataFrame:
    """Parse, keep the latest row per transaction, keep valid amounts, add the date."""
    return (view.transform(parse_timestamp)
            .transform(dedup_latest)
            .transform(filter_valid_amounts)
            .transform(derive_date))
