"""The approximate queries stay within their stated error of exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from ledgerloom.operators.cleaning import clean_transactions
from ledgerloom.plans import reports
from ledgerloom.sources import tables


def test_distinct_customers_within_five_percent(spark, sf001):
    approx = {r.transaction_date: r.customers
              for r in reports.approx_distinct_customers_per_day(spark, sf001).collect()}
    exact = {r.transaction_date: r.n for r in clean_transactions(tables.transactions(spark, sf001).view())
             .groupBy("transaction_date").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, (day, approx[day], n)


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.load_version: r for r in reports.approx_amount_quantiles(spark, sf001).collect()}
    rows = (tables.transactions(spark, sf001).stored_rows()
            .where((F.col("amount") > 0) & ~F.isnan("amount"))
            .select("load_version", F.col("amount").cast("double").alias("a")).collect())
    by_version: dict[int, list[float]] = {}
    for r in rows:
        by_version.setdefault(r.load_version, []).append(r.a)
    assert got.keys() == by_version.keys()
    for version, values in by_version.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[version], col)
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (version, col, v, lo, hi, n)


def _lower_median(values):
    values = sorted(values)
    return values[(len(values) + 1) // 2 - 1]


def test_customer_day_anomalies_match_plain_python(spark, sf001):
    from ledgerloom.operators.totals import clean_daily_totals

    totals = clean_daily_totals(tables.transactions(spark, sf001).view(), ordered=False).collect()
    by_customer = {}
    for r in totals:
        if r.customer_id is not None and r.transaction_date is not None and r.daily_total == r.daily_total:
            by_customer.setdefault(r.customer_id, []).append(r)
    expected = set()
    for customer, rows in by_customer.items():
        m = _lower_median([r.daily_total for r in rows])
        d = _lower_median([abs(r.daily_total - m) for r in rows])
        for r in rows:
            if d > 0 and (r.daily_total - m) / (1.4826 * d) > 3.5:
                expected.add((customer, r.transaction_date))
    got = {(r.customer_id, r.transaction_date) for r in reports.customer_day_anomalies(spark, sf001).collect()}
    assert got == expected and got
