"""Mending of raw transactions and the load of what then passes."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import raw, write_root

from ledgerloom.operators.repair import repair_transactions
from ledgerloom.plans import jobs
from ledgerloom.sources import tables

TIMES = {
    "2026-01-02T03:04:05Z": None,
    " 2026-01-02 03:04:05Z ": "2026-01-02T03:04:05Z",
    "2026-01-02T03:04:05.987Z": "2026-01-02T03:04:05Z",
    "2026-01-01T00:30:00+01:00": "2025-12-31T23:30:00Z",
    "2026-01-01 23:30:00.5-05:30": "2026-01-02T05:00:00Z",
    "1767225600": "2026-01-01T00:00:00Z",
    "2026-02-30T00:00:00Z": None, "2026-01-02T24:00:00Z": None, "2026-01-02": None, "2026-01-02T03:04:05": None,
    "2026-01-02  03:04:05Z": None, "2026-01-02t03:04:05z": None, "176722560": None, "N/A": None, "": None, " ": None,
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_and_customers(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [("t", " c0001é ", 1.0, text, " m ") for text in TIMES] + [(None, None, None, None, None)]
        found = repair_transactions(raw(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r.timestamp for r in found if r.timestamp is None} == {None}
    assert [r.timestamp for r in found[:-1]] == [mended or text for text, mended in TIMES.items()]
    assert {(r.customer_id, r.merchant) for r in found} == {("C0001é", " m "), (None, None)}


def test_repaired_totals_are_loaded(spark, scratch):
    rows = [("a", "c1 ", 5.0, "2026-01-01 10:00:00Z", "M", 0), ("b", "C1", 2.0, "2026-01-01T11:00:00Z", "M", 0),
            ("c", None, 9.0, "2026-01-01T11:00:00Z", "M", 0), ("d", "C2", 3.0, "2026-01-05", "M", 0)]
    served = [("C1", dt.date(2025, 12, 31), 1.0, None)]
    root = write_root(spark, f"{scratch}/in", rows, [(0, "Overwrite")], served)
    for _ in range(2):
        result = jobs.repair_and_load(spark, root, f"{scratch}/work")
        assert sorted(tuple(r)[:3] for r in result.collect()) == [
            ("C1", dt.date(2025, 12, 31), 1.0), ("C1", dt.date(2026, 1, 1), 7.0)]
    table = tables.transactions(spark, root, f"{scratch}/work")
    assert [(c.version, c.mode) for c in table.commits()] == [(0, "Overwrite"), (1, "Overwrite"), (2, "Overwrite")]
    assert table.view(0).where("customer_id = 'c1 '").count() == 1
