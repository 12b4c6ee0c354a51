"""Landing-feed conformance against a plain-Python reading of the same records."""

from __future__ import annotations

import datetime as dt
import json
import re
import struct

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import reports
from ledgerloom.schemas import FEED_SCHEMA
from ledgerloom.sources import feed

_PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def _float32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


def _no_constant(name):
    raise ValueError(f"{name} is not JSON")


def brute_force(body):
    """(reason, fields) for one record body, by the documented rules."""
    if body is None:
        return "null_body", None
    if body.startswith("\ufeff") or not body.lstrip().startswith("{"):
        return "malformed_json", None
    try:
        obj = json.loads(body, parse_constant=_no_constant)
    except ValueError:
        return "malformed_json", None
    if not isinstance(obj, dict):
        return "malformed_json", None
    for key in ("transaction_id", "customer_id", "amount"):
        if obj.get(key) is None:
            return f"missing_{key}", None
    amount = obj["amount"]
    if isinstance(amount, bool) or not (isinstance(amount, (int, float)) or
                                        (isinstance(amount, str) and _PLAIN.fullmatch(amount))):
        return "bad_amount", None
    if obj.get("timestamp") is None:
        return "missing_timestamp", None
    return None, (obj["transaction_id"], obj["customer_id"], _float32(float(amount)), obj["timestamp"],
                  obj.get("merchant"))


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_conformance_matches_brute_force(spark, data_dir, name):
    root = str(data_dir / name)
    records = reports.tables.feed_records(spark, root).select("record_id", "body").collect()
    expected_ok, expected_bad = {}, {}
    for r in records:
        reason, fields = brute_force(r.body)
        if reason:
            expected_bad[r.record_id] = reason
        else:
            expected_ok[r.record_id] = fields
    got_ok = {r.record_id: (r.transaction_id, r.customer_id, r.amount, r.timestamp, r.merchant)
              for r in reports.conform_schema(spark, root).collect()}
    got_bad = {r.record_id: r.reason for r in reports.feed_quarantine(spark, root).collect()}
    assert got_bad == expected_bad
    assert got_ok == expected_ok
    assert len(got_ok) + len(got_bad) == len(records)


def test_odd_bodies(spark):
    # made-up landing records covering every rejection reason
    bodies = [
        None,
        '\ufeff{"transaction_id": "a", "customer_id": "c", "amount": 1, "timestamp": "t"}',
        '{"transaction_id": "a", "customer_id": "c", "amo',
        '[1, 2]',
        '{"customer_id": "c", "amount": 1, "timestamp": "t"}',
        '{"transaction_id": "a", "customer_id": null, "amount": 1, "timestamp": "t"}',
        '{"transaction_id": "a", "customer_id": "c", "timestamp": "t"}',
        '{"transaction_id": "a", "customer_id": "c", "amount": "12,50", "timestamp": "t"}',
        '{"transaction_id": "a", "customer_id": "c", "amount": true, "timestamp": "t"}',
        '{"transaction_id": "a", "customer_id": "c", "amount": 1.5}',
        '{"transaction_id": "a", "customer_id": " c ", "amount": "8.90", "timestamp": "", "x": 1}',
        '{"Transaction_ID": "a", "customer_id": "c", "amount": 1, "timestamp": "t"}',
        '{"transaction_id": "a", "customer_id": "c", "amount": 1, "timestamp": "t"} junk',
        '{"transaction_id": "a", "customer_id": "c", "amount": 1, "timestamp": "t"}{"x": 1}',
        '{"transaction_id": "a", "customer_id": "c", "amount": 1, "timestamp": "t"}, {"x": 1}',
        "{'transaction_id': 'a', 'customer_id': 'c', 'amount': 1, 'timestamp': 't'}",
        '\n\t {"transaction_id": "a", "customer_id": "c", "amount": 1, "timestamp": "t"}\n',
        '',
        'null',
    ]
    now = dt.datetime(2026, 3, 5)
    df = spark.createDataFrame([(i, now, "pos", b) for i, b in enumerate(bodies)], FEED_SCHEMA)
    conformed = {r.record_id: r for r in feed.conform(df).collect()}
    reasons = [conformed[i].reason for i in range(len(bodies))]
    assert reasons == ["null_body", "malformed_json", "malformed_json", "malformed_json",
                       "missing_transaction_id", "missing_customer_id", "missing_amount", "bad_amount",
                       "bad_amount", "missing_timestamp", None, "missing_transaction_id",
                       *["malformed_json"] * 4, None, "malformed_json", "malformed_json"]
    ok = conformed[10]
    assert (ok.customer_id, ok.amount, ok.timestamp, ok.merchant) == (" c ", _float32(8.9), "", None)


def test_amount_types_come_from_the_parsed_json(spark):
    # made-up landing records
    record = '{"transaction_id": "a", "customer_id": "c", "amount": %s, "timestamp": "t"}'
    bodies = {
        record % "NaN": "malformed_json",
        record % "-Infinity": "malformed_json",
        record % '1, "merchant": NaN': "malformed_json",
        record % "007": "malformed_json",
        record % '"NaN"': "bad_amount",
        record % '"5\\n"': "bad_amount",
        record % '"1e3"': "bad_amount",
        (record % '"1e3"').replace("amount", "am\\u006funt"): "bad_amount",
        record % "[5]": "bad_amount",
        record % "1e3": None,
        record % "-0.5E-2": None,
        (record % '"1.5"').replace("amount", "am\\u006funt"): None,
        # another field that looks like a quoted amount
        record % '2e1, "note": {"amount": "x"}': None,
    }
    now = dt.datetime(2026, 3, 5)
    df = spark.createDataFrame([(i, now, "pos", b) for i, b in enumerate(bodies)], FEED_SCHEMA)
    got = {r.body: r.reason for r in feed.conform(df).collect()}
    assert got == bodies
    assert got == {b: brute_force(b)[0] for b in bodies}


def test_bodies_are_parsed_once(spark, sf0001):
    for query in (reports.conform_schema, reports.feed_quarantine, reports.feed_daily_totals):
        plan = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(ArrayType") == 1


def test_reject_summary_counts_quarantine(spark, data_dir):
    root = str(data_dir / "sf0.01")
    summary = reports.feed_reject_summary(spark, root)
    total = summary.agg(F.sum("records")).collect()[0][0]
    assert total == reports.feed_quarantine(spark, root).count()
