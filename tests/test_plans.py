"""Shapes of the physical plans that matter at scale."""

from __future__ import annotations

import contextlib
import io
import re

from ledgerloom.plans import reports


def _formatted(df, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


def test_flagship_keeps_one_row_per_id_before_the_shuffle(spark, sf0001):
    text = _formatted(reports.clean_daily_totals(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters" in text and "load_version" in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = _formatted(reports.unparseable_timestamps(spark, sf0001))
    read_schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("merchant" not in line for line in read_schemas)


def test_lookup_pushes_the_customer_filter_to_the_scan(spark, sf0001):
    text = _formatted(reports.lookup_customer(spark, sf0001))
    assert "EqualTo(customer_id,C00000001)" in text


def test_totals_aggregate_partially_before_the_shuffle(spark, sf0001):
    text = _formatted(reports.daily_totals(spark, sf0001))
    assert "partial_sum" in text


def test_history_deals_out_the_kept_rows_once(spark, sf0001):
    text = _formatted(reports.transaction_history(spark, sf0001))
    dealt = [line for line in text.splitlines() if "Arguments: hashpartitioning(" in line]
    assert len(dealt) == 2, "one shuffle for the kept row of each version, one for everything per id"
    assert "WindowGroupLimit" in text and "Partial" in text


def test_funnel_of_all_versions_follows_the_kept_rows_once(spark, sf0001):
    text = _formatted(reports.funnel_per_version(spark, sf0001))
    scans = [line for line in text.splitlines() if "ReadSchema" in line]
    assert len([line for line in scans if "transaction_id" in line]) == 1
    assert "WindowGroupLimit" in text and "Partial" in text


def test_a_filter_on_totals_stays_small_enough_to_be_compiled(spark, sf0001):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # only then does the plan show its generated code
    try:
        text = _formatted(reports.float_narrowing_loss(spark, sf0001), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", text)]
    assert sizes and max(sizes) < 8000, "the JVM interprets larger methods"
