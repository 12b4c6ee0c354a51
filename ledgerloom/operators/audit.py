"""Audits of the raw rows: repeated ids, voids, time ties, bad time text, rejected
amounts, late rows, float narrowing and differences between views or versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import parse_event_time, round_cents, to_float32, utc_date, valid_amount
from ledgerloom.operators.cleaning import dedup_latest, parse_timestamp
from ledgerloom.schemas import RAW_COLUMNS, TOTALS_KEY

#: Join keys that rows without a transaction id are spread over.
NULL_ID_PARTS = 64


def duplicate_groups(view: DataFrame) -> DataFrame:
    """Ids with at least two rows: row count, distinct five-column tuples and whether
    the repeats are exact copies or conflicting versions.

    The first aggregation collapses exact copies inside each input partition, so a
    heavily copied id is already small when it reaches the second one.
    """
    per_value = (view.where(F.col("transaction_id").isNotNull())
                 .groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    return (per_value.groupBy("transaction_id")
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.count(F.lit(1)).cast("long").alias("distinct_rows"))
            .where(F.col("rows") >= 2)
            .withColumn("kind", F.when(F.col("distinct_rows") == 1, F.lit("exact"))
                        .otherwise(F.lit("conflicting"))))


def voided_transactions(view: DataFrame) -> DataFrame:
    """Ids whose kept row has an invalid amount although some row of the id was valid."""
    kept = (dedup_latest(parse_timestamp(view.where(F.col("transaction_id").isNotNull())))
            .where(~valid_amount("amount"))
            .select("transaction_id", "customer_id", F.col("amount").alias("winning_amount")))
    valid_counts = (view.where(F.col("transaction_id").isNotNull() & valid_amount("amount"))
                    .groupBy("transaction_id").agg(F.count(F.lit(1)).cast("long").alias("valid_rows")))
    return kept.join(valid_counts, "transaction_id", "inner")


def timestamp_ties(view: DataFrame) -> DataFrame:
    """Ids whose latest time is shared by rows that differ, so only the tie rule picks
    the kept row. The kept row's amount is the largest among the tied rows, because
    amount is the first tie-breaker.

    Every step is an aggregation that starts inside the input partitions: distinct row
    values, then the rows of one id and time, then the latest time of the id. However
    often an id occurs, no task holds all of its rows.
    """
    per_value = (view.where(F.col("transaction_id").isNotNull())
                 .select(*RAW_COLUMNS, parse_event_time("timestamp").alias("event_time"))
                 .where(F.col("event_time").isNotNull())
                 .groupBy(*RAW_COLUMNS, "event_time").agg(F.count(F.lit(1)).alias("n")))
    per_time = (per_value.groupBy("transaction_id", "event_time")
                .agg(F.sum("n").alias("tied_rows"), F.count(F.lit(1)).alias("distinct_rows"),
                     F.max("amount").alias("winning_amount")))
    return (per_time.groupBy("transaction_id")
            .agg(F.max(F.struct("event_time", "tied_rows", "distinct_rows", "winning_amount")).alias("latest"))
            .select("transaction_id", "latest.tied_rows", "latest.distinct_rows", "latest.winning_amount")
            .where(F.col("distinct_rows") >= 2))


def unparseable_timestamps(view: DataFrame) -> DataFrame:
    """Distinct non-NULL time texts that do not parse, with their row counts."""
    return (view.where(F.col("timestamp").isNotNull() & parse_event_time("timestamp").isNull())
            .groupBy("timestamp").agg(F.count(F.lit(1)).cast("long").alias("rows")))


def rejected_amount_rows(deduped: DataFrame) -> DataFrame:
    """Rows the amount filter removes from deduplicated rows, by reason."""
    amount = F.col("amount")
    reason = (F.when(amount.isNull(), F.lit("null"))
              .when(amount == 0, F.lit("zero"))
              .when(amount < 0, F.lit("negative")))
    return (deduped.select(reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("rows")))


def float_narrowing_loss(totals: DataFrame) -> DataFrame:
    """Totals that lose cents when stored as a 32-bit float. A NaN total stays NaN, which
    equals itself here, so it is left out like every other total that loses nothing."""
    stored = to_float32("daily_total")
    return (totals.withColumn("stored_total", stored)
            .where(round_cents(F.col("stored_total").cast("double")) != F.col("daily_total"))
            .select("customer_id", "transaction_date", "daily_total", "stored_total"))


def totals_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys whose daily total differs between two totals tables: added, removed or
    changed. NULL key parts match NULL and NaN equals NaN."""
    b = before.select(F.col("customer_id").alias("b_customer"),
                      F.col("transaction_date").alias("b_date"),
                      F.col("daily_total").alias("before_total"), F.lit(True).alias("b_hit"))
    a = after.select(F.col("customer_id").alias("a_customer"),
                     F.col("transaction_date").alias("a_date"),
                     F.col("daily_total").alias("after_total"), F.lit(True).alias("a_hit"))
    cond = (b.b_customer.eqNullSafe(a.a_customer)) & (b.b_date.eqNullSafe(a.a_date))
    joined = b.join(a, cond, "full_outer")
    change = (F.when(F.col("b_hit").isNull(), F.lit("added"))
              .when(F.col("a_hit").isNull(), F.lit("removed"))
              .when(~F.col("before_total").eqNullSafe(F.col("after_total")), F.lit("changed")))
    return (joined.select(
        F.coalesce("b_customer", "a_customer").alias("customer_id"),
        F.when(F.col("b_hit").isNotNull(), F.col("b_date")).otherwise(F.col("a_date"))
        .alias("transaction_date"),
        change.alias("change"),
        "before_total", "after_total")
        .where(F.col("change").isNotNull()))


def view_row_diff(rows: DataFrame, before_versions: list[int], after_versions: list[int]) -> DataFrame:
    """Row values whose count differs between two views, from one scan of the stored
    rows (with ``load_version``) of either view, in one aggregation."""
    v = F.col("load_version")
    counted = (rows.where(v.isin(sorted(set(before_versions) | set(after_versions))))
               .groupBy(*RAW_COLUMNS)
               .agg(F.count_if(v.isin(before_versions)).cast("long").alias("before"),
                    F.count_if(v.isin(after_versions)).cast("long").alias("after")))
    return counted.where(F.col("before") != F.col("after"))


def touched_keys(rows: DataFrame) -> DataFrame:
    """Distinct (customer_id, UTC date of the parsed time) of some rows, NULL parts left
    out."""
    return (rows.select("customer_id", utc_date(parse_event_time("timestamp")).alias("transaction_date"))
            .where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
            .distinct())


def rows_of_transactions_matching(view: DataFrame, matching: DataFrame) -> DataFrame:
    """Every row of ``view`` whose transaction_id (NULL matching NULL) occurs in
    ``matching``. Keeping the latest row per id on this subset gives exactly the kept
    rows of the whole view that lie in ``matching``'s ids.

    Rows without an id all match the same one, so they are spread over ``NULL_ID_PARTS``
    join keys by their other columns.
    """
    ids = (matching.select(F.col("transaction_id").alias("_id")).distinct()
           .withColumn("_id_part", F.explode(F.when(F.col("_id").isNull(), F.sequence(F.lit(0), F.lit(NULL_ID_PARTS - 1)))
                                             .otherwise(F.array(F.lit(0))))))
    others = [c for c in view.columns if c != "transaction_id"]
    part = F.when(view["transaction_id"].isNull(), F.pmod(F.hash(*others), F.lit(NULL_ID_PARTS))).otherwise(0)
    return view.join(ids, view["transaction_id"].eqNullSafe(ids["_id"]) & (part == ids["_id_part"]), "left_semi")


def totals_for_keys(view: DataFrame, keys: DataFrame) -> DataFrame:
    """Clean daily totals restricted to ``keys`` (customer_id, transaction_date). The view is
    cleaned first, which leaves one row per transaction inside every input partition
    before anything is shuffled."""
    from ledgerloom.operators.cleaning import clean_transactions
    from ledgerloom.operators.totals import daily_totals

    return daily_totals(clean_transactions(view)).join(keys, TOTALS_KEY, "left_semi")


def customer_day_anomalies(totals: DataFrame, threshold: float = 3.5, accuracy: int = 10000) -> DataFrame:
    """Customer-days whose total is far above that customer's usual day.

    Per customer, the median m of its daily totals and the median absolute deviation
    d = median(|total - m|) come from mergeable quantile sketches (the lower median:
    the smallest total whose rank reaches half the days). A day is reported when
    d > 0 and its robust score (total - m) / (1.4826 d) exceeds ``threshold``. Only
    finite totals of known customers and days take part.
    """
    known = totals.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
                         & ~F.isnan("daily_total") & (F.abs("daily_total") != F.lit(float("inf"))))
    medians = known.groupBy("customer_id").agg(
        F.percentile_approx("daily_total", 0.5, accuracy).alias("median_total"))
    with_median = known.join(medians, "customer_id")
    spread = (with_median.groupBy("customer_id")
              .agg(F.percentile_approx(F.abs(F.col("daily_total") - F.col("median_total")), 0.5, accuracy)
                   .alias("mad")))
    scored = (with_median.join(spread, "customer_id")
              .withColumn("score", (F.col("daily_total") - F.col("median_total")) / (F.lit(1.4826) * F.col("mad"))))
    return (scored.where((F.col("mad") > 0) & (F.col("score") > F.lit(threshold)))
            .select("customer_id", "transaction_date", "daily_total", "median_total", "mad", "score"))
