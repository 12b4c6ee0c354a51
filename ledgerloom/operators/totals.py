"""Daily totals per customer and the counts around them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import utc_date, valid_amount
from ledgerloom.functions.exact_sum import parts_total, sum_parts
from ledgerloom.operators.cleaning import (
    clean_transactions,
    dedup_latest,
    derive_date,
    parse_timestamp,
)
from ledgerloom.schemas import TOTALS_KEY


def daily_totals(rows: DataFrame, amount: str = "amount") -> DataFrame:
    """Exact sum of amounts per (customer_id, transaction_date), rounded half away from
    zero to cents.

    The sum is exact and independent of row order and partitioning (see
    :mod:`ledgerloom.functions.exact_sum`); NULL amounts are ignored, a group of only
    NULLs gives NULL and any NaN gives NaN. NULL customer or date form their own groups.
    Spark aggregates partially inside each input partition first, so a customer with a
    large share of the rows costs one row per partition in the shuffle.
    """
    return (rows.groupBy(*TOTALS_KEY).agg(*sum_parts(amount))
            .select(*TOTALS_KEY, parts_total().alias("daily_total")))


def raw_daily_totals(view: DataFrame) -> DataFrame:
    """Totals over every row as stored: no deduplication and no amount filter."""
    return daily_totals(derive_date(parse_timestamp(view)))


def sorted_totals(totals: DataFrame) -> DataFrame:
    """Totals ordered by customer, then date, ascending with NULLs first."""
    return totals.orderBy(F.asc_nulls_first("customer_id"), F.asc_nulls_first("transaction_date"))


def clean_daily_totals(view: DataFrame, ordered: bool = True) -> DataFrame:
    """What each customer spent per day, ignoring duplicate, superseded and invalid
    transactions. ``ordered=False`` skips the final sort for writers and checks, which
    do not need it."""
    totals = daily_totals(clean_transactions(view))
    return sorted_totals(totals) if ordered else totals


def running_spend(totals: DataFrame, days: int = 30) -> DataFrame:
    """Each total with the customer's spend over the ``days`` calendar days that end with
    its day, and the number of days with a total among them. Totals without a customer or
    a day are left out.

    The window of a customer holds one row per day, however many transactions it made.
    """
    known = totals.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    window = (Window.partitionBy("customer_id").orderBy(F.unix_date("transaction_date"))
              .rangeBetween(1 - days, Window.currentRow))
    return (known.select(*TOTALS_KEY, "daily_total", *sum_parts("daily_total", window=window),
                         F.count(F.lit(1)).over(window).alias("active_days"))
            .select(*TOTALS_KEY, "daily_total", parts_total().alias(f"spend_{days}d"), "active_days"))


def preview_totals(totals: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` totals in customer and date order (a top-k, not a full sort)."""
    return sorted_totals(totals).limit(n)


def _one_row(parts: list[DataFrame]) -> DataFrame:
    """Merge single-row frames with disjoint columns into one row without a join."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def cleaning_funnel(view: DataFrame) -> DataFrame:
    """Rows read, removed as duplicates, removed as invalid, kept, and total groups.

    One window pass keeps the latest row per transaction; its rows are folded per
    (customer, day) and then into one row, so the day groups need no separate distinct.
    rows_read = duplicates_removed + invalid_removed + valid_rows by construction.
    """
    read = view.agg(F.count(F.lit(1)).alias("rows_read"))
    kept = (dedup_latest(parse_timestamp(view))
            .select("customer_id", utc_date("timestamp").alias("d"), valid_amount("amount").alias("ok")))
    folded = (kept.groupBy("customer_id", "d")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("ok").alias("v"))
              .agg(F.sum("n").alias("deduped_rows"), F.sum("v").alias("valid_rows"),
                   F.count_if(F.col("v") > 0).alias("total_groups")))
    row = _one_row([read, folded])
    z = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("rows_read", "deduped_rows", "valid_rows", "total_groups")}
    return row.select(
        z["rows_read"].cast("long").alias("rows_read"),
        (z["rows_read"] - z["deduped_rows"]).cast("long").alias("duplicates_removed"),
        (z["deduped_rows"] - z["valid_rows"]).cast("long").alias("invalid_removed"),
        z["valid_rows"].cast("long").alias("valid_rows"),
        z["total_groups"].cast("long").alias("total_groups"),
    )


def batch_profile(stored: DataFrame) -> DataFrame:
    """Rows per stored version and how many have an amount at or below zero."""
    return (stored.groupBy("load_version")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("amount") <= 0).alias("non_positive")))
