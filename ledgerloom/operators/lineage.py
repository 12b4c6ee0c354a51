"""Where values come from: the transactions behind a blocked load, the write that stored a
landing record, and the load that changed a served total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import is_non_finite, round_cents
from ledgerloom.operators.cleaning import dedup_latest, derive_date, filter_valid_amounts, parse_timestamp
from ledgerloom.operators.totals import daily_totals
from ledgerloom.schemas import RAW_COLUMNS, TOTALS_KEY


def gate_failures(view: DataFrame) -> DataFrame:
    """One row per quality rule and cleaned transaction behind a total that breaks it, with
    the first version that stored the kept row. ``view`` carries ``load_version``.

    Three of the rules show on the transaction itself: it has no customer or no date, or its
    own amount makes the total non-finite. Cleaned amounts are positive, so a total at or
    below zero holds only amounts under half a cent; just these few are matched with totals.
    """
    cleaned = (view.transform(parse_timestamp)
               .transform(dedup_latest, then=("load_version",))
               .transform(filter_valid_amounts)
               .transform(derive_date))
    columns = ["rule", "transaction_id", *TOTALS_KEY, "amount", "load_version"]
    own = F.array_compact(F.array(
        F.when(is_non_finite("amount"), F.lit("non_finite_total")),
        F.when(F.col("customer_id").isNull(), F.lit("null_customer_id")),
        F.when(F.col("transaction_date").isNull(), F.lit("null_transaction_date"))))
    by_row = cleaned.withColumn("rule", F.explode(own)).select(*columns)

    tiny = cleaned.where(round_cents(F.col("amount").cast("double")) <= 0)
    empty = (daily_totals(cleaned).where(F.col("daily_total") <= 0)
             .select(F.col("customer_id").alias("_customer"), F.col("transaction_date").alias("_date")))
    by_total = (tiny.join(empty, F.col("customer_id").eqNullSafe(F.col("_customer"))
                          & F.col("transaction_date").eqNullSafe(F.col("_date")), "left_semi")
                .withColumn("rule", F.lit("non_positive_total")).select(*columns))
    return by_row.unionByName(by_total)


def record_lineage(accepted: DataFrame, ledger: DataFrame, view: DataFrame) -> DataFrame:
    """Per accepted landing record, the first committed write that stored it and whether its
    row is the one kept for its transaction among ``view`` and all stored records.

    Where rows are equal, one of the view wins over records, then the earlier write, then the
    smaller record.
    """
    stored_by = (ledger.where(F.col("committed_at").isNotNull())
                 .groupBy("record_id").agg(F.min("load_version").alias("load_version")))
    records = accepted.join(stored_by, "record_id", "left")
    in_view = (view.where(F.col("transaction_id").isNotNull())
               .select(*RAW_COLUMNS, F.lit(None).cast("long").alias("load_version"),
                       F.lit(None).cast("long").alias("record_id")))
    today = in_view.unionByName(records.where(F.col("load_version").isNotNull()))
    kept = (dedup_latest(parse_timestamp(today), then=("load_version", "record_id"))
            .where(F.col("record_id").isNotNull())
            .select("record_id", F.lit(True).alias("_kept")))
    return (records.join(kept, "record_id", "left")
            .select("record_id", "transaction_id", "load_version",
                    F.coalesce("_kept", F.lit(False)).alias("is_kept")))


def serving_key_history(snapshots: DataFrame) -> DataFrame:
    """Every load that added, changed or removed a key of the serving table, with the totals
    before and after. Applying the rows load by load rebuilds every snapshot.

    The load ids (one per load) are collected to tell which load came before and after
    another. A key's window holds one row per load.
    """
    loads = sorted(r.load_id for r in snapshots.select("load_id").distinct().collect())
    neighbours = snapshots.sparkSession.createDataFrame(
        list(zip(loads, [None, *loads], [*loads[1:], None])), "load_id long, load_before long, load_after long")
    window = Window.partitionBy(*TOTALS_KEY).orderBy("load_id")
    states = (snapshots
              .select("*", F.lag("load_id").over(window).alias("seen_before"),
                      F.lead("load_id").over(window).alias("seen_after"),
                      F.lag("daily_total").over(window).alias("total_before"))
              .join(neighbours, "load_id"))

    nothing = F.lit(None).cast("float")
    was_there = F.col("seen_before").eqNullSafe(F.col("load_before")) & F.col("load_before").isNotNull()

    def event(load: str, change: str, before, after):
        return F.struct(F.col(load).alias("load_id"), F.lit(change).alias("change"),
                        before.alias("before_total"), after.alias("after_total"))

    total = F.col("daily_total")
    arrival = (F.when(~was_there, event("load_id", "added", nothing, total))
               .when(~total.eqNullSafe(F.col("total_before")),
                     event("load_id", "changed", F.col("total_before"), total)))
    removal = F.when(F.col("load_after").isNotNull() & ~F.col("seen_after").eqNullSafe(F.col("load_after")),
                     event("load_after", "removed", total, nothing))
    return (states.select(*TOTALS_KEY, F.explode(F.array_compact(F.array(arrival, removal))).alias("e"))
            .select(*TOTALS_KEY, "e.load_id", "e.change", "e.before_total", "e.after_total"))
