"""Loads that set failing totals aside, backfills of days, and where values came from."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from builders import EDGE_ROWS, GATE_FAILING_ROWS, raw, write_root

from ledgerloom.operators import lineage, quality
from ledgerloom.operators.quality import QualityGateError
from ledgerloom.operators.totals import running_spend
from ledgerloom.plans import jobs
from ledgerloom.schemas import FEED_SCHEMA, INGEST_SCHEMA, SNAPSHOT_SCHEMA, STORED_SCHEMA, TOTALS_SCHEMA
from ledgerloom.sources import feed

UTC = dt.timezone.utc
ARRIVAL = dt.datetime(2024, 1, 9, tzinfo=UTC)


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def body(tid: str, amount: str, time: str, customer: str = "C00001") -> str:
    return (f'{{"transaction_id": "{tid}", "customer_id": "{customer}", "amount": {amount}, '
            f'"timestamp": "{time}", "merchant": "A"}}')


def totals_by_key(table) -> dict:
    return {(r.customer_id, r.transaction_date): r.daily_total for r in table.collect()}


@pytest.fixture()
def root(spark, scratch) -> str:
    rows = [(*r, 0) for r in EDGE_ROWS + GATE_FAILING_ROWS]
    served = [("C00001", day(1), 1.0, None), ("C00002", day(1), 2.0, None), ("C00008", day(5), 3.0, None),
              ("C00002", day(9), 4.0, None)]
    # Landing records made up for the test: one twice, one rejected.
    records = [(1, ARRIVAL, "web", body("n1", "5.0", "2024-01-02T10:00:00Z")),
               (2, ARRIVAL, "web", body("n1", "5.0", "2024-01-02T10:00:00Z")),
               (3, ARRIVAL, "web", "{")]
    return write_root(spark, f"{scratch}/in", rows, [(0, "Overwrite")], served, records)


def test_landing_load_sets_failing_totals_aside_and_can_run_again(spark, root, scratch):
    work = f"{scratch}/work"
    first = totals_by_key(jobs.landing_to_serving(spark, root, work))
    assert first[("C00001", day(2))] == 12.25
    assert first[("C00008", day(5))] == 3.0
    assert ("C00009", day(5)) not in first
    aside = spark.read.parquet(f"{work}/set_aside/*").collect()
    assert sorted((r.customer_id or "", r.failed_rules) for r in aside) == [
        ("", ["null_customer_id"]), ("C00007", ["null_transaction_date"]),
        ("C00008", ["non_positive_total"]), ("C00009", ["non_finite_total"])]
    assert [r.reason for r in spark.read.parquet(f"{work}/quarantine/*").collect()] == ["malformed_json"]
    assert totals_by_key(jobs.landing_to_serving(spark, root, work)) == first


def test_backfill_removes_totals_without_transactions(spark, root, scratch):
    work = f"{scratch}/work"
    first = totals_by_key(jobs.backfill_days(spark, root, day(1), day(5), work_dir=work))
    assert ("C00002", day(1)) not in first
    assert first[("C00001", day(1))] == 12.5
    assert first[("C00008", day(5))] == 3.0
    assert first[("C00002", day(9))] == 4.0
    removed = spark.read.parquet(f"{work}/removed/*").collect()
    assert [(r.customer_id, r.transaction_date) for r in removed] == [("C00002", day(1))]
    assert totals_by_key(jobs.backfill_days(spark, root, day(1), day(5), work_dir=work)) == first


def test_backfill_that_fails_verification_changes_nothing(spark, root, scratch, monkeypatch):
    work = f"{scratch}/work"
    before = totals_by_key(jobs._serving(spark, root, work).read())
    failing = spark.createDataFrame([(1, 1, 1, 0, False)],
                                    "target_rows long, batch_rows long, missing_keys long, mismatched long, passed boolean")
    monkeypatch.setattr(quality, "verify_load", lambda batch, written: failing)
    with pytest.raises(QualityGateError):
        jobs.backfill_days(spark, root, day(1), day(5), work_dir=work)
    assert totals_by_key(jobs._serving(spark, root, work).read()) == before


def test_running_spend_covers_calendar_days(spark):
    nan = float("nan")
    rows = [("a", day(1), 0.1), ("a", day(30), 0.2), ("a", day(31), 1.0), ("b", day(1), nan), ("b", day(31), 2.0),
            ("a", None, 5.0), (None, day(1), 5.0)]
    got = {(r.customer_id, r.transaction_date.day): (r.spend_30d, r.active_days)
           for r in running_spend(spark.createDataFrame(rows, TOTALS_SCHEMA)).collect()}
    assert math.isnan(got.pop(("b", 1))[0])
    assert got == {("a", 1): (0.1, 1), ("a", 30): (0.3, 2), ("a", 31): (1.2, 2), ("b", 31): (2.0, 1)}


def test_gate_failures_name_the_first_write_of_the_kept_row(spark):
    rows = [("g1", None, 5.0, "2024-01-05T00:00:00Z", "A", 3), ("g1", None, 5.0, "2024-01-05T00:00:00Z", "A", 2),
            ("g1", None, 4.0, "2024-01-04T00:00:00Z", "A", 1),
            ("g2", None, 5.0, "junk", "A", 1), ("g2", None, 5.0, "other junk", "A", 0),
            ("g3", "c", 0.004, "2024-01-05T00:00:00Z", "A", 1), ("g4", "d", 0.004, "2024-01-05T00:00:00Z", "A", 1),
            ("g5", "d", 1.0, "2024-01-05T01:00:00Z", "A", 1), ("g6", "d", float("nan"), "2024-01-06T00:00:00Z", "A", 1),
            ("g7", "d", 1.0, "2024-01-06T00:00:00Z", "A", 1)]
    got = lineage.gate_failures(spark.createDataFrame(rows, STORED_SCHEMA)).collect()
    assert sorted((r.rule, r.transaction_id, r.load_version) for r in got) == [
        ("non_finite_total", "g6", 1), ("non_positive_total", "g3", 1), ("null_customer_id", "g1", 2),
        ("null_customer_id", "g2", 0), ("null_transaction_date", "g2", 0)]


def test_record_lineage_prefers_the_view_then_the_earlier_write(spark):
    time = "2024-01-02T10:00:00Z"
    records = [(i, ARRIVAL, "web", body(t, "5.0", time)) for i, t in enumerate(["x", "y", "y", "y", "z"])]
    ledger = [(0, 5, ARRIVAL), (1, 7, ARRIVAL), (2, 6, ARRIVAL), (2, 5, None), (3, 6, ARRIVAL), (4, 6, None),
              (99, 6, ARRIVAL)]
    got = lineage.record_lineage(feed.conform_schema(spark.createDataFrame(records, FEED_SCHEMA)),
                                 spark.createDataFrame(ledger, INGEST_SCHEMA),
                                 raw(spark, [("x", "C00001", 5.0, time, "A"), (None, "C00001", 5.0, time, "A")]))
    assert sorted((r.record_id, r.load_version, r.is_kept) for r in got.collect()) == [
        (0, 5, False), (1, 7, False), (2, 6, True), (3, 6, False), (4, None, False)]


def test_key_history_rebuilds_every_snapshot(spark):
    nan = float("nan")
    snapshots = {2: {"a": 1.0, "b": None, "n": nan}, 5: {"a": 2.0, "b": None, "n": nan}, 6: {"b": 3.0},
                 9: {"a": 2.0, "b": 3.0}}
    rows = [(load, k, day(1), v) for load, keys in snapshots.items() for k, v in keys.items()]
    events = lineage.serving_key_history(spark.createDataFrame(rows, SNAPSHOT_SCHEMA)).collect()
    assert sorted((e.load_id, e.customer_id, e.change) for e in events) == [
        (2, "a", "added"), (2, "b", "added"), (2, "n", "added"), (5, "a", "changed"),
        (6, "a", "removed"), (6, "b", "changed"), (6, "n", "removed"), (9, "a", "added")]
    state: dict = {}
    for load, expected in snapshots.items():
        for e in (e for e in events if e.load_id == load):
            assert repr(state.get(e.customer_id)) == repr(e.before_total)
            state.pop(e.customer_id, None)
            if e.change != "removed":
                state[e.customer_id] = e.after_total
        assert repr(sorted(state.items())) == repr(sorted(expected.items()))


def test_key_history_of_no_snapshots_is_empty(spark):
    assert lineage.serving_key_history(spark.createDataFrame([], SNAPSHOT_SCHEMA)).count() == 0
