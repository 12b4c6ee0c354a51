"""Feed jobs and checks without a SQL statement: round trips and plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import pytest
from oracle import normalize
from test_feed import brute_force
from test_properties import brute_totals

from ledgerloom.plans import jobs, reports
from ledgerloom.schemas import FEED_SCHEMA
from ledgerloom.sources import tables


def _accepted(spark, root):
    out = []
    for r in tables.feed_records(spark, root).select("body").collect():
        reason, fields = brute_force(r.body)
        if reason is None:
            out.append(fields)
    return out


def test_ingest_and_append_add_exactly_the_accepted_rows(spark, sf0001, scratch):
    current = Counter(normalize(reports.scan_latest(spark, sf0001).collect()))
    accepted = Counter(normalize(_accepted(spark, sf0001)))
    for job in (jobs.ingest_feed, jobs.write_append):
        after = Counter(normalize(job(spark, sf0001, f"{scratch}/{job.__name__}").collect()))
        assert after == current + accepted
    table = tables.transactions(spark, sf0001, f"{scratch}/ingest_feed")
    assert table.latest_version() == 12 and table.commits()[-1].mode == "Append"
    assert Counter(normalize(table.view(11).collect())) == current


@pytest.mark.parametrize("stop_at", ["quarantined", "rows_written", "committed"])
def test_ingest_restarts_and_takes_only_new_records(spark, scratch, stop_at):
    # made-up landing records, a third of them without a customer
    def land(ids):
        rows = [(i, dt.datetime(2026, 3, 5), "pos", json.dumps({
            "transaction_id": f"t{i}", "customer_id": f"C{i}" if i % 3 else None, "amount": i,
            "timestamp": "2026-03-01T10:00:00Z"})) for i in ids]
        spark.createDataFrame(rows, FEED_SCHEMA).write.mode("append").parquet(f"{scratch}/in/feed_records.parquet")

    def stop(name):
        if name == stop_at:
            raise jobs.RunStopped(name)

    land(range(10))
    with pytest.raises(jobs.RunStopped):
        jobs.ingest_feed(spark, f"{scratch}/in", f"{scratch}/work", on_step=stop)
    last = 9
    for ids in (range(0), range(10, 16), range(0)):
        if ids:
            land(ids)
        view = jobs.ingest_feed(spark, f"{scratch}/in", f"{scratch}/work")
        last = ids[-1] if ids else last
        assert sorted(r.amount for r in view.collect()) == [i for i in range(last + 1) if i % 3]
    history = tables.transactions(spark, f"{scratch}/in", f"{scratch}/work").history()
    folders = [dict(map(tuple, r.parameters))["quarantine"] for r in history.collect()]
    assert len(folders) == 2
    assert spark.read.parquet(*folders).count() == 6


def test_feed_daily_totals_match_plain_python(spark, sf001):
    expected, _ = brute_totals(_accepted(spark, sf001))
    got = {(r.customer_id, r.transaction_date): r.daily_total
           for r in reports.feed_daily_totals(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert (math.isnan(v) and math.isnan(got[k])) or got[k] == v


def test_feed_lateness_counts(spark, sf001):
    records = tables.feed_records(spark, sf001).collect()
    per_source = {}
    for r in records:
        reason, fields = brute_force(r.body)
        if reason or fields[3] is None:
            continue
        try:
            t = dt.datetime.strptime(fields[3], "%Y-%m-%dT%H:%M:%SZ")
        except ValueError:
            continue
        if len(fields[3]) != 20:
            continue
        received = r.received_at
        delay = (received - t).total_seconds() / 60
        s = per_source.setdefault(r.source, [0, 0, 0, -math.inf])
        s[0] += 1
        s[1] += delay > 24 * 60
        s[2] += delay < 0
        s[3] = max(s[3], delay)
    got = {r.source: r for r in reports.feed_lateness_by_source(spark, sf001).collect()}
    assert got.keys() == per_source.keys()
    for source, (n, late, early, worst) in per_source.items():
        g = got[source]
        assert (g.records, g.late_records, g.early_records) == (n, late, early)
        assert abs(g.max_delay_minutes - worst) < 1e-6


def test_source_check_counts_the_current_files(spark, sf0001, scratch):
    row = reports.source_check(spark, sf0001).collect()[0]
    assert (row.table_exists, row.files, row.passed) == (True, 1, True)
    assert row.rows == reports.scan_latest(spark, sf0001).count()
    table = tables.transactions(spark, sf0001, f"{scratch}/t")
    table.overwrite(table.view().limit(5).repartition(2))
    current = jobs.reports.quality.source_check(table.view(with_file=True)).collect()[0]
    assert current.rows == 5 and 1 <= current.files <= 2
    missing = reports.source_check(spark, f"{scratch}/nothing-here").collect()[0]
    assert (missing.table_exists, missing.rows, missing.files, missing.passed) == (False, 0, 0, False)
