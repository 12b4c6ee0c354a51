"""Every read-only query against an independent DuckDB statement of its result, on the
smallest scale and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from oracle import assert_same_bag

from ledgerloom.plans import jobs, reports, streams
from ledgerloom.plans import duckdb_sql as ref

CASES = [
    (reports.scan_latest, ref.SCAN_LATEST_SQL),
    (reports.scan_as_of, ref.SCAN_AS_OF_5_SQL),
    (reports.load_history, ref.LOAD_HISTORY_SQL),
    (reports.parse_timestamp_query, ref.PARSE_TIMESTAMP_SQL),
    (reports.dedup_latest_query, ref.DEDUP_LATEST_SQL),
    (reports.filter_valid_amounts_query, ref.FILTER_VALID_AMOUNTS_SQL),
    (reports.derive_date_query, ref.DERIVE_DATE_SQL),
    (reports.cleaned_transactions, ref.CLEANED_TRANSACTIONS_SQL),
    (reports.daily_totals, ref.RAW_DAILY_TOTALS_SQL),
    (reports.clean_daily_totals, ref.CLEAN_DAILY_TOTALS_SQL),
    (reports.cleaning_funnel, ref.CLEANING_FUNNEL_SQL),
    (reports.batch_profile, ref.BATCH_PROFILE_SQL),
    (reports.uncommitted_rows, ref.UNCOMMITTED_ROWS_SQL),
    (reports.sink_projection, ref.SINK_PROJECTION_SQL),
    (reports.float_narrowing_loss, ref.FLOAT_NARROWING_LOSS_SQL),
    (reports.duplicate_groups, ref.DUPLICATE_GROUPS_SQL),
    (reports.voided_transactions, ref.VOIDED_TRANSACTIONS_SQL),
    (reports.timestamp_ties, ref.TIMESTAMP_TIES_SQL),
    (reports.unparseable_timestamps, ref.UNPARSEABLE_TIMESTAMPS_SQL),
    (reports.rejected_amount_rows, ref.REJECTED_AMOUNT_ROWS_SQL),
    (reports.late_rows_per_version, ref.LATE_ROWS_PER_VERSION_SQL),
    (reports.version_row_counts, ref.VERSION_ROW_COUNTS_SQL),
    (reports.funnel_per_version, ref.FUNNEL_PER_VERSION_SQL),
    (reports.min_rows_check, ref.MIN_ROWS_CHECK_SQL),
    (reports.quality_report, ref.QUALITY_REPORT_SQL),
    (reports.totals_as_of_version, ref.TOTALS_AS_OF_5_SQL),
    (reports.totals_diff_between_versions, ref.TOTALS_DIFF_6_11_SQL),
    (reports.view_row_diff, ref.VIEW_ROW_DIFF_5_9_SQL),
    (reports.incremental_totals_latest_append, ref.INCREMENTAL_TOTALS_LATEST_APPEND_SQL),
    (reports.row_count, ref.ROW_COUNT_SQL),
    (reports.stale_serving_keys, ref.STALE_SERVING_KEYS_SQL),
    (reports.serving_refresh_diff, ref.SERVING_REFRESH_DIFF_SQL),
    (jobs.write_overwrite, ref.WRITE_OVERWRITE_SQL),
    (jobs.restore_version, ref.RESTORE_VERSION_5_SQL),
    (jobs.upsert_totals, ref.UPSERT_TOTALS_SQL),
    (jobs.serving_table, ref.SERVING_TABLE_SQL),
    (jobs.verify_load, ref.VERIFY_LOAD_SQL),
    (jobs.replay_versions_into_serving, ref.REPLAY_VERSIONS_INTO_SERVING_SQL),
    (reports.conform_schema, ref.CONFORM_SCHEMA_SQL),
    (reports.feed_quarantine, ref.FEED_QUARANTINE_SQL),
    (reports.feed_reject_summary, ref.FEED_REJECT_SUMMARY_SQL),
    (reports.feed_daily_totals, ref.FEED_DAILY_TOTALS_SQL),
    (jobs.write_append, ref.WRITE_APPEND_FEED_SQL),
    (jobs.ingest_feed, ref.WRITE_APPEND_FEED_SQL),
    (jobs.ingest_feed_resume, ref.CONFORM_SCHEMA_ROWS_SQL),
    (streams.streaming_feed_daily_totals, ref.FEED_DAILY_TOTALS_SQL),
    (streams.streaming_feed_dedup, ref.STREAMING_FEED_DEDUP_SQL),
    (streams.streaming_feed_funnel, ref.STREAMING_FEED_FUNNEL_SQL),
    (reports.customer_day_anomalies, ref.CUSTOMER_DAY_ANOMALIES_SQL),
    (jobs.serving_after_incremental_refresh, ref.REFRESH_SERVING_INCREMENTAL_SQL),
    (jobs.generate_and_load, ref.GENERATE_AND_LOAD_SQL),
    (reports.quality_gate, ref.QUALITY_GATE_SQL),
    (reports.customer_spend_30d, ref.CUSTOMER_SPEND_30D_SQL),
    (reports.double_charges, ref.DOUBLE_CHARGES_24H_SQL),
    (reports.merchant_report, ref.MERCHANT_REPORT_SQL),
    (reports.trace_gate_failures, ref.TRACE_GATE_FAILURES_SQL),
    (reports.feed_record_lineage, ref.FEED_RECORD_LINEAGE_SQL),
    (reports.serving_key_history, ref.SERVING_KEY_HISTORY_SQL),
    (jobs.landing_to_serving, ref.LANDING_TO_SERVING_SQL),
    (jobs.reads_after_run, ref.READS_AFTER_RUN_SQL),
    (jobs.backfill_days, ref.BACKFILL_DAYS_SQL),
    (reports.transaction_history, ref.TRANSACTION_HISTORY_SQL),
    (jobs.erase_customer, ref.ERASE_CUSTOMER_SQL),
]

ORDERED = [
    (reports.sorted_totals, ref.SORTED_TOTALS_SQL),
    (reports.preview_totals, ref.PREVIEW_TOTALS_SQL),
    (reports.customer_totals_as_of_version, ref.CUSTOMER_TOTALS_AS_OF_5_SQL),
    (reports.lookup_customer, ref.LOOKUP_CUSTOMER_SQL),
    (reports.lookup_customer_since, ref.LOOKUP_CUSTOMER_SINCE_SQL),
]


@pytest.fixture(params=["sf0.001", "odd"], scope="module")
def root(request, data_dir) -> str:
    return str(data_dir / request.param)


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_duckdb_sql(spark, root, query, sql):
    assert_same_bag(query(spark, root), root, sql)


@pytest.mark.parametrize("query,sql", ORDERED, ids=[f.__name__ for f, _ in ORDERED])
def test_matches_duckdb_sql_in_order(spark, root, query, sql):
    assert_same_bag(query(spark, root), root, sql, ordered=True)
