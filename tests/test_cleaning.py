"""Cleaning rules on hand-built rows: parsing, latest-row choice, amount filter, dates,
totals, funnel and the quality rules."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import EDGE_ROWS, EDGE_TOTALS, GATE_FAILING_ROWS, raw
from pyspark.sql import functions as F

from ledgerloom.operators import audit, quality, totals
from ledgerloom.operators.cleaning import (
    clean_transactions,
    dedup_latest,
    derive_date,
    filter_valid_amounts,
    parse_timestamp,
)


def test_parse_accepts_only_the_exact_pattern(spark):
    texts = {
        "2026-01-02T01:30:19Z": dt.datetime(2026, 1, 2, 1, 30, 19),
        "2024-02-29T23:59:59Z": dt.datetime(2024, 2, 29, 23, 59, 59),
        "2024-02-30T00:00:00Z": None, " 2026-01-02T01:30:19Z": None, "2026-01-02T01:30:19Z ": None,
        "2026-02-08T04:29:16.236Z": None, "2026-02-01T20:32:39+01:00": None,
        "2026-02-10 11:39:18Z": None, "2026-03-02": None, "1772046839": None, "N/A": None, "": None,
        "2026-01-02t01:30:19z": None, "2026-01-02T24:00:00Z": None, "2026-1-2T01:30:19Z": None,
    }
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "timestamp string")
    out = parse_timestamp(df).select(F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("s")).collect()
    got = [r.s for r in out]
    want = [v.strftime("%Y-%m-%d %H:%M:%S") if v else None for v in texts.values()] + [None]
    assert got == want


def test_dates_do_not_depend_on_session_time_zone(spark):
    df = raw(spark, EDGE_ROWS)
    before = sorted(derive_date(parse_timestamp(df)).select("transaction_date").collect(), key=str)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(derive_date(parse_timestamp(df)).select("transaction_date").collect(), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    days = {r.transaction_date for r in before}
    assert dt.date(2024, 1, 1) in days and dt.date(2024, 1, 2) in days


def test_edge_rows_give_the_expected_totals(spark):
    df = raw(spark, EDGE_ROWS)
    assert df.count() == 15
    deduped = dedup_latest(parse_timestamp(df))
    assert deduped.count() == 9
    assert filter_valid_amounts(deduped).count() == 6
    got = sorted(tuple(r) for r in totals.clean_daily_totals(df).collect())
    assert got == sorted(EDGE_TOTALS)


def test_dedup_keeps_latest_and_breaks_ties(spark):
    df = raw(spark, EDGE_ROWS)
    kept = {r.transaction_id: r for r in dedup_latest(parse_timestamp(df)).collect()}
    assert kept["t2"].amount == pytest.approx(7.25)
    assert kept["t3"].amount == pytest.approx(-20.0)
    assert kept["t7"].amount == pytest.approx(3.0)
    assert kept["t8"].amount == pytest.approx(4.0)
    assert kept[None].customer_id == "C00006"


def test_dedup_is_idempotent_and_order_free(spark):
    df = raw(spark, EDGE_ROWS)
    once = dedup_latest(parse_timestamp(df))
    twice = dedup_latest(once)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    shuffled = dedup_latest(parse_timestamp(df.repartition(5).orderBy(F.rand(7))))
    assert sorted(map(str, once.collect())) == sorted(map(str, shuffled.collect()))


def test_nan_ties_and_null_amounts(spark):
    # made-up rows: a NaN amount wins a time tie, a NULL amount loses it
    rows = [("n1", "C1", float("nan"), "2024-01-01T00:00:00Z", "A"),
            ("n1", "C1", 5.0, "2024-01-01T00:00:00Z", "A"),
            ("n2", "C1", None, "2024-01-01T00:00:00Z", "A"),
            ("n2", "C1", 1.0, "2024-01-01T00:00:00Z", "A"),
            ("n3", "C2", 1.0, "2024-01-01T00:00:00Z", "B"),
            ("n3", "C1", 1.0, "2024-01-01T00:00:00Z", None)]
    kept = {r.transaction_id: r for r in dedup_latest(parse_timestamp(raw(spark, rows))).collect()}
    assert kept["n1"].amount != kept["n1"].amount
    assert kept["n2"].amount == 1.0
    assert kept["n3"].customer_id == "C1"


def test_funnel_law_holds(spark):
    df = raw(spark, EDGE_ROWS)
    row = totals.cleaning_funnel(df).collect()[0]
    assert (row.rows_read, row.duplicates_removed, row.invalid_removed, row.valid_rows,
            row.total_groups) == (15, 6, 3, 6, 5)


def test_edge_rows_pass_the_gate(spark):
    t = totals.clean_daily_totals(raw(spark, EDGE_ROWS), ordered=False)
    gate = quality.quality_gate(t).collect()[0]
    assert gate.passed and gate.failed_rules == [] and gate.rows_checked == 5
    quality.enforce_gate(t)


def test_each_failing_row_trips_its_rule(spark):
    t = totals.clean_daily_totals(raw(spark, EDGE_ROWS + GATE_FAILING_ROWS), ordered=False)
    report = {r.rule: r.violations for r in quality.quality_report(t).collect()}
    assert report == {"null_customer_id": 1, "null_transaction_date": 1,
                      "non_positive_total": 1, "non_finite_total": 1}
    gate = quality.quality_gate(t).collect()[0]
    assert not gate.passed
    assert gate.failed_rules == sorted(report)
    with pytest.raises(quality.QualityGateError) as info:
        quality.enforce_gate(t)
    assert len(info.value.report) == 4


def test_empty_input_passes_report_and_fails_row_check(spark):
    empty = raw(spark, [])
    report = quality.quality_report(totals.clean_daily_totals(empty, ordered=False)).collect()
    assert len(report) == 4 and all(r.passed for r in report)
    assert not quality.min_rows_check(empty).collect()[0].passed


def test_voids_and_ties_are_reported(spark):
    df = raw(spark, EDGE_ROWS)
    voided = audit.voided_transactions(df).collect()
    assert [(r.transaction_id, r.valid_rows) for r in voided] == [("t3", 1)]
    ties = audit.timestamp_ties(df).collect()
    assert [(r.transaction_id, r.tied_rows, r.distinct_rows, r.winning_amount) for r in ties] == [
        ("t8", 2, 2, 4.0)]
    reasons = {r.reason: r.rows for r in
               audit.rejected_amount_rows(dedup_latest(parse_timestamp(df))).collect()}
    assert reasons == {"negative": 1, "zero": 1, "null": 1}


def test_cleaned_rows_sum_to_the_totals(spark):
    df = raw(spark, EDGE_ROWS)
    cleaned = clean_transactions(df)
    summed = totals.daily_totals(cleaned)
    assert sorted(map(tuple, summed.collect())) == sorted(EDGE_TOTALS)


def test_rows_without_an_id_match_each_other_once(spark):
    view = raw(spark, [(None, f"C{i}", float(i), None, None) for i in range(200)] + [("a", "C", 1.0, None, None)] * 2)
    none, named = raw(spark, [(None, "X", 1.0, None, None)] * 2), raw(spark, [("a", "X", 1.0, None, None)] * 2)
    assert audit.rows_of_transactions_matching(view, none).count() == 200
    assert audit.rows_of_transactions_matching(view, named).count() == 2
    assert audit.rows_of_transactions_matching(view, none.union(named)).count() == 202


def test_totals_that_a_32_bit_float_cannot_hold(spark):
    day = dt.date(2024, 1, 1)
    rows = [("C1", day, 262144.01), ("C2", day, 0.1), (None, None, 16777217.25), ("C4", day, float("nan")),
            ("C5", day, None), ("C6", day, float("inf")), ("", day, -262144.01)]
    found = audit.float_narrowing_loss(spark.createDataFrame(
        rows, "customer_id string, transaction_date date, daily_total double")).collect()
    assert {(r.customer_id, r.transaction_date, r.daily_total, r.stored_total) for r in found} == {
        ("C1", day, 262144.01, 262144.0), (None, None, 16777217.25, 16777218.0), ("", day, -262144.01, -262144.0)}
