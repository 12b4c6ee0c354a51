"""Streaming jobs over a landing folder that fills in several steps, with restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from collections import Counter
from pathlib import Path

import pytest
from oracle import normalize
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators.cleaning import dedup_latest, parse_timestamp
from ledgerloom.operators.totals import clean_daily_totals
from ledgerloom.plans.streams import watermarked_feed_totals
from ledgerloom.schemas import FEED_SCHEMA
from ledgerloom.sources import feed, tables
from ledgerloom.streaming.feed import FeedStreams


def _land(spark, records, folder, parts, reverse=False):
    """Write the records into ``folder`` as ``parts`` files, oldest arrival first."""
    ordered = records.withColumn("_part", F.ntile(parts).over(Window.orderBy("record_id")))
    order = range(parts, 0, -1) if reverse else range(1, parts + 1)
    for i, part in enumerate(order):
        (ordered.where(F.col("_part") == part).drop("_part").coalesce(1)
         .write.parquet(f"{folder}/arrival-{i:03d}"))


def _files(folder):
    return f"{folder}/*"


@pytest.mark.parametrize("reverse", [False, True])
def test_stream_with_restart_equals_batch(spark, data_dir, scratch, reverse):
    root = str(data_dir / "sf0.001")
    records = tables.feed_records(spark, root)
    landing = f"{scratch}/landing"
    _land(spark, records, landing, 4, reverse)
    out = f"{scratch}/out"

    first = FeedStreams(spark, f"{landing}/arrival-000", out, max_files_per_trigger=1)
    first.run_to_end()
    jobs = FeedStreams(spark, _files(landing), f"{scratch}/out-all", max_files_per_trigger=1)
    jobs.run_to_end()
    jobs.run_to_end()

    accepted = feed.conform_schema(records).drop("record_id")
    expected_totals = Counter(normalize(clean_daily_totals(accepted, ordered=False).collect()))
    assert Counter(normalize(jobs.daily_totals().collect())) == expected_totals
    expected_latest = Counter(normalize(dedup_latest(parse_timestamp(accepted)).collect()))
    assert Counter(normalize(jobs.latest_rows().collect())) == expected_latest

    f = jobs.funnel().collect()[0]
    assert f.records_read == records.count()
    assert f.records_read == f.rejected + f.accepted
    assert f.accepted == f.duplicates_removed + f.invalid_removed + f.valid_rows
    assert f.rejected == jobs.quarantine().count()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_restart_after_rows_were_written(spark, data_dir, scratch, zone, monkeypatch):
    """The stateful query stops once its rows are stored, before Spark notes the batch as
    done, so the next start runs that batch again."""
    records = tables.feed_records(spark, str(data_dir / "sf0.001"))
    landing = f"{scratch}/landing"
    _land(spark, records, landing, 3)
    jobs = FeedStreams(spark, f"{landing}/arrival-*", f"{scratch}/out", 1)
    add = jobs._add_latest

    def add_and_stop(batch, batch_id):
        add(batch, batch_id)
        raise RuntimeError("stopped after the rows")

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        monkeypatch.setattr(jobs, "_add_latest", add_and_stop)
        with pytest.raises(StreamingQueryException):
            jobs.run_to_end()
        again = FeedStreams(spark, f"{landing}/arrival-*", f"{scratch}/out", 1)
        again.run_to_end()
        accepted = feed.conform_schema(records).drop("record_id")
        expected = Counter(normalize(clean_daily_totals(accepted, ordered=False).collect()))
        assert Counter(normalize(again.daily_totals().collect())) == expected
        assert again.funnel().first().records_read == records.count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _body(tid, ts, amount):
    """A made-up landing record."""
    return json.dumps({"transaction_id": tid, "customer_id": "C1", "amount": amount, "timestamp": ts, "merchant": "M"})


def test_old_landing_files_count(spark, scratch):
    landing = f"{scratch}/landing"
    jobs = FeedStreams(spark, f"{landing}/*", f"{scratch}/out")
    for i in range(3):
        row = (i, dt.datetime(2026, 3, 5), "pos", _body(f"t{i}", "2026-03-01T10:00:00Z", 1.0 + i))
        spark.createDataFrame([row], FEED_SCHEMA).coalesce(1).write.parquet(f"{landing}/{i}")
        for file in (Path(landing) / str(i)).glob("*.parquet") if i else ():
            old = time.time() - 10 * 86400
            os.utime(file, (old, old))
        jobs.run_to_end()
    assert [tuple(r) for r in jobs.daily_totals().collect()] == [("C1", dt.date(2026, 3, 1), 6.0)]


def test_watermark_leaves_out_late_records_and_counts_corrections_once(spark, scratch):
    t0 = dt.datetime(2026, 3, 5)
    rows = [_body("a", "2026-03-01T10:00:00Z", 5.0), _body("b", "2026-03-10T10:00:00Z", 7.0),
            _body("b", "2026-03-10T11:00:00Z", 2.0), _body("d", "2026-03-20T10:00:00Z", 1.0),
            _body("c", "2026-02-01T10:00:00Z", 9.0)]
    feed_rows = [(i, t0 + dt.timedelta(hours=i), "pos", body) for i, body in enumerate(rows)]
    spark.createDataFrame(feed_rows, FEED_SCHEMA).write.parquet(f"{scratch}/feed_records.parquet")
    result = watermarked_feed_totals(spark, scratch, f"{scratch}/out", arrivals=5).collect()
    assert {(r.transaction_date, r.daily_total) for r in result} == {
        (dt.date(2026, 3, 1), 5.0), (dt.date(2026, 3, 10), 2.0), (dt.date(2026, 3, 20), 1.0)}
