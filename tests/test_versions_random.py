"""Per-version funnels and totals against a plain-Python replay of every view, over
random commit layouts."""

from __future__ import annotations

import math
import uuid
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from test_properties import _f32, _key, _parse

from builders import write_root
from ledgerloom.operators import versions
from ledgerloom.sources.versioned import VersionedTable


def _view(rows, commits, v):
    committed = [c for c, _ in commits if c <= v]
    base = max([c for c, m in commits if c <= v and m == "Overwrite"], default=committed[0])
    keep = {c for c in committed if c >= base}
    return [r[:5] for r in rows if r[5] in keep]


def _clean(view):
    groups = {}
    for r in view:
        groups.setdefault(r[0], []).append((r[0], r[1], _f32(r[2]), _parse(r[3]), r[4]))
    kept = [min(rs, key=_key) for rs in groups.values()]
    valid = [k for k in kept if k[2] is not None and (math.isnan(k[2]) or k[2] > 0)]
    totals = {}
    for k in valid:
        totals.setdefault((k[1], k[3].date() if k[3] else None), []).append(k[2])
    out = {}
    for key, amounts in totals.items():
        s = sum(Decimal(a) for a in amounts if not math.isnan(a))
        out[key] = float("nan") if any(math.isnan(a) for a in amounts) else float(
            s.quantize(Decimal("0.01"), ROUND_HALF_UP))
    return len(view), len(groups), len(valid), out


def _states(view):
    groups = {}
    for r in view:
        groups.setdefault(r[0], []).append((r[0], r[1], _f32(r[2]), _parse(r[3]), r[4]))
    kept = {tid: min(rs, key=_key) for tid, rs in groups.items() if tid is not None}
    return {tid: (k[1], k[4]) for tid, k in kept.items()}


ids = st.sampled_from(["a", "b", "c", None])
row = st.tuples(ids, st.sampled_from(["C1", "C2", None]),
                st.sampled_from([1.25, 2.5, -1.0, 0.0, None, 10.125]),
                st.sampled_from(["2024-01-01T10:00:00Z", "2024-01-02T10:00:00Z", "bad", None]),
                st.sampled_from(["M", None]))
layout = st.lists(st.tuples(st.sampled_from(["Overwrite", "Append", "uncommitted"]),
                            st.lists(row, max_size=6)), min_size=1, max_size=6)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(layout)
def test_funnel_and_totals_per_version(spark, tmp_path_factory, plan):
    plan = [("Overwrite", plan[0][1])] + plan[1:]
    rows, commits = [], []
    for version, (mode, batch) in enumerate(plan):
        rows += [r + (version,) for r in batch]
        if mode != "uncommitted":
            commits.append((version, mode))
    root = str(tmp_path_factory.mktemp("layout")) + "/" + uuid.uuid4().hex
    write_root(spark, root, rows or [("x", "C1", 1.0, "bad", "M", 0)], commits)
    if not rows:
        rows = [("x", "C1", 1.0, "bad", "M", 0)]
    table = VersionedTable(spark, f"{root}/transactions.parquet", f"{root}/loads.parquet")

    funnel = {r.version: r for r in versions.funnel_per_version(table).collect()}
    assert sorted(funnel) == [c for c, _ in commits]
    changes = versions.totals_changes_per_version(table).collect()
    history = versions.transaction_history(table).collect()
    serving = {}
    for v, _ in commits:
        read, deduped, valid, totals = _clean(_view(rows, commits, v))
        f = funnel[v]
        assert (f.rows_read, f.duplicates_removed, f.invalid_removed, f.valid_rows, f.total_groups) == (
            read, read - deduped, deduped - valid, valid, len(totals)), v
        states = {r.transaction_id: (r.customer_id, r.merchant) for r in history
                  if r.from_version <= v and (r.to_version is None or r.to_version >= v)}
        assert states == _states(_view(rows, commits, v)), v
        for key, total in totals.items():
            if key[0] is not None and key[1] is not None:
                serving[key] = total
        for r in changes:
            if r.view_version == v:
                serving_key = (r.customer_id, r.transaction_date)
                assert serving_key in totals
                expected = totals[serving_key]
                assert (math.isnan(expected) and math.isnan(r.daily_total)) or r.daily_total == expected
    replayed = {}
    for r in sorted(changes, key=lambda r: r.view_version):
        if r.customer_id is not None and r.transaction_date is not None:
            replayed[(r.customer_id, r.transaction_date)] = r.daily_total
    assert replayed.keys() == serving.keys()
    for k, v in serving.items():
        assert (math.isnan(v) and math.isnan(replayed[k])) or replayed[k] == v


def test_history_and_funnel_of_odd_rows(spark, scratch):
    at, later = "2024-01-01T10:00:00Z", "2024-01-02T10:00:00Z"
    rows = [  # made up for the test
        ("same", None, float("nan"), at, None, 0), ("same", None, float("nan"), at, None, 0),
        ("same", None, float("nan"), at, None, 2), ("moved", "C1", 1.0, "bad", "A", 0), ("moved", "C2", 1.0, at, "A", 1),
        ("moved", "C1", 1.0, "bad", "A", 3), ("", "", -1.0, later, "", 1), ("", "", None, None, "", 1),
        (None, "C1", 1.0, at, "A", 0), (None, "C1", 2.0, later, "A", 2)]
    root = write_root(spark, f"{scratch}/odd", rows, [(0, "Overwrite"), (1, "Append"), (2, "Overwrite"), (3, "Append")])
    table = VersionedTable(spark, f"{root}/transactions.parquet", f"{root}/loads.parquet")
    states = {(r.transaction_id, r.from_version, r.to_version, r.customer_id, str(r.amount), r.merchant)
              for r in versions.transaction_history(table).collect()}
    assert states == {("same", 0, None, None, "nan", None), ("moved", 0, 0, "C1", "1.0", "A"),
                      ("moved", 1, 1, "C2", "1.0", "A"), ("moved", 3, None, "C1", "1.0", "A"),
                      ("", 1, 1, "", "-1.0", "")}
    funnel = {tuple(r) for r in versions.funnel_per_version(table).collect()}
    assert funnel == {(0, 4, 1, 0, 3, 3), (1, 7, 3, 1, 3, 3), (2, 2, 0, 0, 2, 2), (3, 3, 0, 0, 3, 3)}


def test_reports_over_many_appends(spark, scratch):
    n = 20_000
    rows = [("t", "C1", 1.0, "2024-01-01T10:00:00Z", "M", v) for v in range(0, n, 4)]
    root = write_root(spark, f"{scratch}/long", rows, [(0, "Overwrite")] + [(v, "Append") for v in range(1, n)])
    table = VersionedTable(spark, f"{root}/transactions.parquet", f"{root}/loads.parquet")
    last = versions.version_row_counts(table).orderBy("version").tail(2)
    assert [(r.version, r.rows_written, r.rows_visible) for r in last] == [(n - 2, 0, n // 4), (n - 1, 0, n // 4)]
    assert versions.funnel_per_version(table).where("total_groups = 1 and valid_rows = 1").count() == n
    assert versions.late_rows_per_version(table).agg({"late_rows": "sum"}).head()[0] == n // 4 - 1
