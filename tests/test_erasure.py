"""Erasing customers from all stored tables. Customers and records are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import write_root

from ledgerloom.plans import jobs, reports
from ledgerloom.plans.jobs import RunStopped
from ledgerloom.schemas import SNAPSHOT_SCHEMA

DAY = dt.date(2024, 1, 1)
ARRIVAL = dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc)
TIME = "2024-01-01T10:00:00Z"
OTHERS = [("t1", "C10", 1.0, TIME, "A", 0), ("t1", "C10", 1.0, TIME, "A", 0), ("t3", None, 3.0, TIME, "A", 1),
          (None, None, 4.0, TIME, "A", 1), ("t2", "C12", 2.0, TIME, "A", 1)]
THEIRS = [("t2", "C1", 2.0, TIME, "A", 0), ("t2", None, 2.0, TIME, "A", 1), (None, " c1 ", 5.0, TIME, "A", 1),
          ("t4", "C1", 5.0, "junk", None, 7)]  # version 7 was never committed
BODIES = ['{"customer_id": "C1"}', '{"customer_id": "c1', "C1", "xC1", "C10", '{"customer_id": "C10"}', None]


@pytest.fixture()
def root(spark, scratch) -> str:
    root = write_root(spark, f"{scratch}/in", OTHERS + THEIRS, [(0, "Overwrite"), (1, "Append")],
                      [("C1", DAY, 1.0, None), ("C10", DAY, 2.0, None)],
                      [(i, ARRIVAL, "web", b) for i, b in enumerate(BODIES)])
    (spark.createDataFrame([(1, "C1", DAY, 1.0), (2, "C1", DAY, 1.0), (2, "C10", DAY, 2.0)], SNAPSHOT_SCHEMA)
     .write.parquet(f"{root}/served_snapshots.parquet"))
    return root


def _report(df) -> dict:
    return {r.table_name: (r.rows_before, r.rows_removed) for r in df.collect()}


def _rows(spark, folder, name) -> list:
    return sorted(map(tuple, spark.read.parquet(f"{folder}/{name}.parquet").collect()), key=repr)


def test_all_rows_of_a_customer_go_and_others_stay(spark, root, scratch):
    work = f"{scratch}/work"
    assert _report(jobs.erase_customer(spark, root, ["C1"], work)) == {
        "feed_records": (7, 3), "transactions": (9, 4), "served_totals": (2, 1), "served_snapshots": (3, 2)}
    left = jobs.tables_after_erasure(spark, root, work)
    assert _rows(spark, left, "transactions") == sorted(OTHERS, key=repr)
    assert [r[3] for r in _rows(spark, left, "feed_records")] == BODIES[3:]
    assert reports.scan_as_of(spark, left, 0).count() == 2
    again = _report(jobs.erase_customer(spark, root, ["C1"], work))
    assert again == {"feed_records": (4, 0), "transactions": (5, 0), "served_totals": (1, 0), "served_snapshots": (1, 0)}
    assert jobs.tables_after_erasure(spark, root, work) == left


@pytest.mark.parametrize("stop_at", ["transactions", "checked"])
def test_a_stopped_run_is_repeated(spark, root, scratch, stop_at):
    def stop(name: str) -> None:
        if name == stop_at:
            raise RunStopped(name)

    work = f"{scratch}/work"
    with pytest.raises(RunStopped):
        jobs.erase_customer(spark, root, ["C1"], work, on_step=stop)
    assert jobs.tables_after_erasure(spark, root, work) == root
    assert _report(jobs.erase_customer(spark, root, ["C1"], work))["transactions"] == (9, 4)
    assert _rows(spark, jobs.tables_after_erasure(spark, root, work), "transactions") == sorted(OTHERS, key=repr)


def test_a_blank_id_erases_nothing(spark, root):
    with pytest.raises(ValueError):
        jobs.erase_customer(spark, root, [" "])
