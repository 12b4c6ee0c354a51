"""Read-only queries over the stored tables under a root folder.

Each function takes ``(spark, root)`` plus keyword parameters with the defaults the
daily operation uses, and returns a lazy DataFrame; nothing runs until the caller acts.
The few values computed on the driver are commit-log facts (one row per write).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import parse_event_time, to_float32
from ledgerloom.operators import audit, lineage, quality, sales, totals, versions
from ledgerloom.operators.cleaning import (
    clean_transactions,
    dedup_latest,
    derive_date,
    filter_valid_amounts,
    parse_timestamp,
)
from ledgerloom.schemas import TOTALS_KEY
from ledgerloom.sources import feed, tables
from ledgerloom.sources.serving import ServingTable
from ledgerloom.sources.versioned import VersionedTable

DEFAULT_CUSTOMER = "C00000001"


def _current(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    return tables.transactions(spark, root, work_dir).view()


# ---- scans -------------------------------------------------------------------------
# ``work_dir`` is the folder that jobs wrote to: with it, a read shows the table as they
# left it instead of the stored one.
def scan_latest(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The current contents: rows of the last replacing write and every later commit."""
    return _current(spark, root, work_dir)


def scan_as_of(spark: SparkSession, root: str, version: int = 5, work_dir: str | None = None) -> DataFrame:
    """The table as it stood at ``version``; an unknown version raises."""
    return tables.transactions(spark, root, work_dir).view(version)


def load_history(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Every committed write, newest first, with its parameters as a map."""
    return (tables.transactions(spark, root, work_dir).history()
            .select("version", F.col("committed_at").alias("timestamp"), "operation",
                    F.map_from_entries(F.transform(
                        "parameters", lambda p: F.struct(p["name"].alias("key"),
                                                         p["value"].alias("value"))))
                    .alias("operationParameters"))
            .orderBy(F.desc("version")))


# ---- cleaning steps ----------------------------------------------------------------
def parse_timestamp_query(spark: SparkSession, root: str) -> DataFrame:
    """The current view with its time text parsed; malformed text becomes NULL."""
    return parse_timestamp(_current(spark, root))


def dedup_latest_query(spark: SparkSession, root: str) -> DataFrame:
    """The kept row of every transaction_id in the current view (latest time, tie rules)."""
    return dedup_latest(parse_timestamp(_current(spark, root)))


def filter_valid_amounts_query(spark: SparkSession, root: str) -> DataFrame:
    """Current-view rows with an amount above zero (NaN kept), columns unchanged."""
    return filter_valid_amounts(_current(spark, root))


def derive_date_query(spark: SparkSession, root: str) -> DataFrame:
    """The parsed current view with the UTC calendar day of each transaction."""
    return derive_date(parse_timestamp(_current(spark, root)))


def cleaned_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The rows behind the clean totals: kept row per transaction, valid amount, its day."""
    return clean_transactions(_current(spark, root))


# ---- totals ------------------------------------------------------------------------
def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals over the current rows as stored: copies and negatives included."""
    return totals.raw_daily_totals(_current(spark, root))


def clean_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """What each customer spent per day, ignoring duplicate, superseded and invalid
    transactions, in customer and date order."""
    return totals.clean_daily_totals(_current(spark, root))


def sorted_totals(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily totals ordered by customer, then day, NULLs first."""
    return totals.sorted_totals(totals.clean_daily_totals(_current(spark, root), ordered=False))


def preview_totals(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` clean daily totals in customer and day order."""
    return totals.preview_totals(totals.clean_daily_totals(_current(spark, root), ordered=False), n)


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, removed as duplicates, removed as invalid, kept, and total groups."""
    return totals.cleaning_funnel(_current(spark, root))


def batch_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and non-positive amounts of every stored version, committed or not."""
    return totals.batch_profile(tables.transactions(spark, root).stored_rows())


def sink_projection(spark: SparkSession, root: str) -> DataFrame:
    """Totals cast to the serving table's types: ISO date text and 32-bit float."""
    t = totals.clean_daily_totals(_current(spark, root), ordered=False)
    return t.select("customer_id", F.col("transaction_date").cast("string").alias("transaction_date"),
                    to_float32("daily_total").alias("daily_total"))


def float_narrowing_loss(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily totals that lose cents when stored as a 32-bit float."""
    return audit.float_narrowing_loss(totals.clean_daily_totals(_current(spark, root), ordered=False))


def double_charges(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Purchases that seem to be charged twice under different transaction ids."""
    return sales.double_charges(clean_transactions(_current(spark, root)), hours)


def merchant_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly transactions, customers and sales per merchant, with subtotals."""
    return sales.merchant_report(clean_transactions(_current(spark, root)))


def customer_day_anomalies(spark: SparkSession, root: str, threshold: float = 3.5) -> DataFrame:
    """Clean daily totals far above the customer's usual day (robust z-score over the
    customer's own days), for review before a load."""
    return audit.customer_day_anomalies(totals.clean_daily_totals(_current(spark, root), ordered=False),
                                        threshold)


def customer_spend_30d(spark: SparkSession, root: str) -> DataFrame:
    """Each clean daily total with the customer's spend over the 30 days up to its day."""
    return totals.running_spend(totals.clean_daily_totals(_current(spark, root), ordered=False))


def approx_distinct_customers_per_day(spark: SparkSession, root: str,
                                      relative_error: float = 0.01) -> DataFrame:
    """Distinct customers with a valid transaction per day, by HyperLogLog++ sketches
    merged across partitions (standard error ``relative_error``)."""
    cleaned = clean_transactions(_current(spark, root))
    return (cleaned.groupBy("transaction_date")
            .agg(F.approx_count_distinct("customer_id", rsd=relative_error)
                 .cast("long").alias("customers")))


def approx_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of positive amounts per written batch, from
    mergeable quantile sketches (rank error about 1/accuracy of the row count)."""
    rows = tables.transactions(spark, root).stored_rows()
    positive = rows.where((F.col("amount") > 0) & ~F.isnan("amount"))
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (positive.groupBy("load_version").agg(q.alias("q"))
            .select("load_version", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# ---- audits ------------------------------------------------------------------------
def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids with several rows in the current view: exact copies or conflicts."""
    return audit.duplicate_groups(_current(spark, root))


def voided_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions dropped because their latest row is invalid though an earlier one was valid."""
    return audit.voided_transactions(_current(spark, root))


def timestamp_ties(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose latest time is shared by differing rows, with the winning amount."""
    return audit.timestamp_ties(_current(spark, root))


def unparseable_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Time texts of the current view that do not parse, with their row counts."""
    return audit.unparseable_timestamps(_current(spark, root))


def rejected_amount_rows(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated rows the amount filter removes, counted by reason."""
    return audit.rejected_amount_rows(dedup_latest(parse_timestamp(_current(spark, root))))


def uncommitted_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of writes that never committed, per version."""
    table = tables.transactions(spark, root)
    committed = [c.version for c in table.commits()]
    rows = table.stored_rows()
    if committed:
        rows = rows.where(~F.col("load_version").isin(committed))
    return rows.groupBy("load_version").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def late_rows_per_version(spark: SparkSession, root: str) -> DataFrame:
    """Per write, rows whose time is before the previous commit, and the earliest such time."""
    return versions.late_rows_per_version(tables.transactions(spark, root))


def version_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per committed version: its mode, rows written and rows visible as of it."""
    return versions.version_row_counts(tables.transactions(spark, root))


def transaction_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state each transaction was in, and the versions that held it."""
    return versions.transaction_history(tables.transactions(spark, root))


def funnel_per_version(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning funnel of the view as of every committed version."""
    return versions.funnel_per_version(tables.transactions(spark, root))


def totals_as_of_version(spark: SparkSession, root: str, version: int = 5) -> DataFrame:
    """Clean daily totals of the view as of ``version``; an unknown version raises."""
    return totals.clean_daily_totals(tables.transactions(spark, root).view(version), ordered=False)


def customer_totals_as_of_version(spark: SparkSession, root: str, version: int = 5,
                                  customer: str = DEFAULT_CUSTOMER) -> DataFrame:
    """One customer's totals as of ``version``, newest date first.

    The whole view is cleaned first, because the kept row of a transaction can be another
    customer's; that costs one shuffle, and only this customer's rows go on.
    """
    kept = clean_transactions(tables.transactions(spark, root).view(version)).where(F.col("customer_id") == customer)
    return totals.daily_totals(kept).orderBy(F.desc_nulls_last("transaction_date"))


def totals_diff_between_versions(spark: SparkSession, root: str, before: int = 6,
                                 after: int = 11) -> DataFrame:
    """Daily totals added, removed or changed between two versions."""
    table = tables.transactions(spark, root)
    return audit.totals_diff(totals.clean_daily_totals(table.view(before), ordered=False),
                             totals.clean_daily_totals(table.view(after), ordered=False))


def view_row_diff(spark: SparkSession, root: str, before: int = 5, after: int = 9) -> DataFrame:
    """Raw row values whose count differs between the views as of two versions."""
    table = tables.transactions(spark, root)
    b = [c.version for c in table.visible_versions(before)]
    a = [c.version for c in table.visible_versions(after)]
    rows = table.rows_of([c for c in table.commits() if c.version in set(a) | set(b)],
                          with_version=True)
    return audit.view_row_diff(rows, b, a)


def incremental_totals_latest_append(spark: SparkSession, root: str) -> DataFrame:
    """Current totals of only the (customer, day) keys touched by the newest write."""
    table = tables.transactions(spark, root)
    return audit.totals_for_keys(table.view(), audit.touched_keys(newest_rows(table)))


def newest_rows(table: VersionedTable) -> DataFrame:
    """The rows that the newest write stored."""
    return table.rows_of(table.visible_versions()[-1:])


def row_count(spark: SparkSession, root: str, version: int = 5, work_dir: str | None = None) -> DataFrame:
    """Rows of the current view, of the view as of ``version`` and of the serving table."""
    table = tables.transactions(spark, root, work_dir)
    parts = [
        table.view().agg(F.count(F.lit(1)).alias("rows")).select(F.lit("current").alias("target"), "rows"),
        table.view(version).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(f"as_of_{version}").alias("target"), "rows"),
        serving(spark, root, work_dir).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("serving").alias("target"), "rows"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("target", F.col("rows").cast("long"))


# ---- checks ------------------------------------------------------------------------
def min_rows_check(spark: SparkSession, root: str, min_rows: int = 100) -> DataFrame:
    """Whether the current view holds at least ``min_rows`` rows."""
    return quality.min_rows_check(_current(spark, root), min_rows)


def source_check(spark: SparkSession, root: str) -> DataFrame:
    """Presence, current rows and data files of the transaction table."""
    table = tables.transactions(spark, root)
    if not table.exists():
        return spark.createDataFrame([(False, 0, 0, False)],
                                     "table_exists boolean, rows bigint, files bigint, passed boolean")
    return quality.source_check(table.source_rows())


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of each quality rule over the clean daily totals."""
    return quality.quality_report(totals.clean_daily_totals(_current(spark, root), ordered=False))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Whether the clean daily totals may be loaded, with the failing rules."""
    return quality.quality_gate(totals.clean_daily_totals(_current(spark, root), ordered=False))


def trace_gate_failures(spark: SparkSession, root: str) -> DataFrame:
    """The transactions behind totals that block a load, and the write that brought each in."""
    return lineage.gate_failures(tables.transactions(spark, root).view(with_version=True))


# ---- serving-table reads -----------------------------------------------------------
def serving(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The serving table, as jobs left it in ``work_dir`` or as stored."""
    if not work_dir:
        return tables.served_totals(spark, root)
    return ServingTable(spark, f"{work_dir.rstrip('/')}/serving", tables.served_totals_path(root)).read()


def preview_serving(spark: SparkSession, root: str, rows: int = 10, work_dir: str | None = None) -> DataFrame:
    """Any ``rows`` rows of the serving table, as a quick look after a load."""
    return serving(spark, root, work_dir).limit(rows)


def lookup_customer(spark: SparkSession, root: str, customer: str = DEFAULT_CUSTOMER,
                    work_dir: str | None = None) -> DataFrame:
    """All stored totals of one customer, newest date first."""
    return (serving(spark, root, work_dir).where(F.col("customer_id") == customer)
            .orderBy(F.desc("transaction_date")))


def lookup_customer_since(spark: SparkSession, root: str, customer: str = DEFAULT_CUSTOMER,
                          since: dt.date = dt.date(2026, 2, 15), work_dir: str | None = None) -> DataFrame:
    """One customer's stored totals from ``since`` onward (inclusive), newest first."""
    return (serving(spark, root, work_dir)
            .where((F.col("customer_id") == customer) & (F.col("transaction_date") >= F.lit(since)))
            .orderBy(F.desc("transaction_date")))


def stale_serving_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows whose key the fresh totals no longer contain."""
    fresh = totals.clean_daily_totals(_current(spark, root), ordered=False)
    return tables.served_totals(spark, root).join(fresh.select(*TOTALS_KEY), TOTALS_KEY, "left_anti")


def serving_refresh_diff(spark: SparkSession, root: str) -> DataFrame:
    """Keys in both tables whose stored total would change on the next load."""
    fresh = totals.clean_daily_totals(_current(spark, root), ordered=False)
    served = tables.served_totals(spark, root)
    j = served.select(*TOTALS_KEY, F.col("daily_total").alias("stored_total")).join(
        fresh.select(*TOTALS_KEY, F.col("daily_total").alias("new_total")), TOTALS_KEY)
    changed = F.col("stored_total").isNull() | ~F.col("stored_total").eqNullSafe(to_float32("new_total"))
    return j.where(changed).select(*TOTALS_KEY, "stored_total", "new_total")


def serving_key_history(spark: SparkSession, root: str) -> DataFrame:
    """Per serving key, every load that added, changed or removed its total."""
    return lineage.serving_key_history(tables.served_snapshots(spark, root))


# ---- landing feed -------------------------------------------------------------------
def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Accepted landing records in the transaction schema, with their record_id."""
    return feed.conform_schema(tables.feed_records(spark, root))


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected landing records, unchanged, with the first reason each fails."""
    return feed.feed_quarantine(tables.feed_records(spark, root))


def feed_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected landing records counted per reason and source."""
    return feed.reject_summary(feed.feed_quarantine(tables.feed_records(spark, root)))


def feed_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily totals computed from the accepted landing records: redeliveries
    count once and a correction with a later time replaces its original."""
    accepted = feed.conform_schema(tables.feed_records(spark, root)).drop("record_id")
    return totals.clean_daily_totals(accepted, ordered=False)


def feed_record_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted landing record, the write that stored it and whether its row is the one
    kept for its transaction today."""
    return lineage.record_lineage(feed.conform_schema(tables.feed_records(spark, root)),
                                  tables.ingest_ledger(spark, root), _current(spark, root))


def feed_lateness_by_source(spark: SparkSession, root: str, late_after_hours: int = 24) -> DataFrame:
    """How late accepted landing records arrive, per source: records with a parsed time,
    how many arrived more than ``late_after_hours`` after their transaction time, how
    many arrived before it, and the median, 99th percentile and largest delay in
    minutes. It tells how long a streaming watermark must wait to keep late records."""
    conformed = feed.conform(tables.feed_records(spark, root))
    timed = (conformed.where(F.col("reason").isNull())
             .select("source", "received_at", parse_event_time("timestamp").alias("event_time"))
             .where(F.col("event_time").isNotNull())
             .withColumn("delay_minutes",
                         (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(60_000_000.0)))
    q = F.percentile_approx("delay_minutes", [0.5, 0.99], 10000)
    return (timed.groupBy("source")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("delay_minutes") > late_after_hours * 60).alias("late_records"),
                 F.count_if(F.col("delay_minutes") < 0).alias("early_records"),
                 q.alias("q"), F.max("delay_minutes").alias("max_delay_minutes"))
            .select("source", "records", "late_records", "early_records",
                    F.col("q")[0].alias("median_delay_minutes"), F.col("q")[1].alias("p99_delay_minutes"),
                    "max_delay_minutes"))
