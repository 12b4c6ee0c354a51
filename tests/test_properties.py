"""Randomised rows against a plain-Python statement of the cleaning rules."""

from __future__ import annotations

import datetime as dt
import math
import struct
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from builders import raw
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.operators import totals
from ledgerloom.operators.cleaning import dedup_latest, parse_timestamp


def _f32(x):
    return None if x is None else struct.unpack("f", struct.pack("f", x))[0]


def _parse(text):
    if text is None or len(text) != 20 or text[10] != "T" or text[19] != "Z":
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def _key(row):
    _, customer, amount, ts, merchant = row
    t = (1, 0) if ts is None else (0, -ts.timestamp())
    a = (2, 0.0) if amount is None else ((0, 0.0) if math.isnan(amount) else (1, -amount))
    return t, a, (customer is None, customer or ""), (merchant is None, merchant or "")


def brute_totals(rows):
    parsed = [(r[0], r[1], _f32(r[2]), _parse(r[3]), r[4]) for r in rows]
    groups = defaultdict(list)
    for r in parsed:
        groups[r[0]].append(r)
    sums = defaultdict(list)
    for rs in groups.values():
        best = min(rs, key=_key)
        amount = best[2]
        if amount is None or not (math.isnan(amount) or amount > 0):
            continue
        day = best[3].date() if best[3] else None
        sums[(best[1], day)].append(amount)
    out = {}
    for k, amounts in sums.items():
        s = sum(amounts)
        out[k] = s if math.isnan(s) else float(Decimal(s).quantize(Decimal("0.01"), ROUND_HALF_UP))
    return out, len(groups)


ids = st.sampled_from(["a", "b", "c", "d", None])
customers = st.sampled_from(["C1", "C2", "c1", " C1", None])
amounts = st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.just(-0.0),
                    st.sampled_from([0.004, 0.01, 0.125, 0.375, 1.25, 10.5, 99.99, -3.5, 131072.01]))
times = st.sampled_from(["2024-01-01T00:00:00Z", "2024-01-01T23:59:59Z", "2024-01-02T00:00:00Z",
                         "2024-02-30T00:00:00Z", "2024-01-01 00:00:00Z", "", None])
merchants = st.sampled_from(["A", "B", "a", None])
row = st.tuples(ids, customers, amounts, times, merchants)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25))
def test_clean_totals_match_brute_force(spark, rows):
    expected, n_ids = brute_totals(rows)
    df = raw(spark, rows)
    got = {(r.customer_id, r.transaction_date): r.daily_total
           for r in totals.clean_daily_totals(df, ordered=False).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        if math.isnan(v):
            assert math.isnan(got[k])
        else:
            assert abs(got[k] - v) < 1e-9, (k, got[k], v)
    assert dedup_latest(parse_timestamp(df)).count() == n_ids
    funnel = totals.cleaning_funnel(df).collect()[0]
    assert funnel.rows_read == funnel.duplicates_removed + funnel.invalid_removed + funnel.valid_rows
    assert funnel.total_groups == len(expected)
