"""Small stored tables built inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ledgerloom.schemas import COMMIT_SCHEMA, FEED_SCHEMA, RAW_SCHEMA, SERVING_SCHEMA, STORED_SCHEMA

UTC = dt.timezone.utc


def raw(spark: SparkSession, rows: list[tuple]):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def write_root(spark: SparkSession, root: str, transactions: list[tuple], commits: list[tuple],
               served: list[tuple] | None = None, feed: list[tuple] | None = None) -> str:
    """Write a stored-table folder: rows are (5 fields..., load_version); commits are
    (version, mode)."""
    spark.createDataFrame(transactions, STORED_SCHEMA).coalesce(1).write.parquet(f"{root}/transactions.parquet")
    base = dt.datetime(2024, 1, 10, 2, 0, tzinfo=UTC)
    log = [(v, base + dt.timedelta(days=v), "WRITE", [("mode", m), ("partitionBy", "[]")],
            None if v == 0 else v - 1, m == "Append") for v, m in commits]
    spark.createDataFrame(log, COMMIT_SCHEMA).coalesce(1).write.parquet(f"{root}/loads.parquet")
    spark.createDataFrame(served or [], SERVING_SCHEMA).coalesce(1).write.parquet(f"{root}/served_totals.parquet")
    spark.createDataFrame(feed or [], FEED_SCHEMA).coalesce(1).write.parquet(f"{root}/feed_records.parquet")
    return root


# Rows made up for the tests: each exercises one cleaning rule, and all pass the quality gate.
EDGE_ROWS = [
    ("t1", "C00001", 10.00, "2024-01-01T10:00:00Z", "A"),
    ("t1", "C00001", 10.00, "2024-01-01T10:00:00Z", "A"),
    ("t2", "C00001", 5.00, "2024-01-01T11:00:00Z", "A"),
    ("t2", "C00001", 7.25, "2024-01-02T09:00:00Z", "A"),
    ("t3", "C00002", 20.00, "2024-01-01T08:00:00Z", "B"),
    ("t3", "C00002", -20.00, "2024-01-01T09:00:00Z", "B"),
    ("t4", "C00002", 0.00, "2024-01-01T12:00:00Z", "B"),
    ("t5", "C00002", None, "2024-01-01T13:00:00Z", "B"),
    ("t6", "C00001", 2.50, "2024-01-01T23:59:59Z", None),
    ("t7", "C00003", 3.00, "2024-01-02T00:00:00Z", "A"),
    ("t7", "C00003", 99.00, "junk", "A"),
    ("t8", "C00004", 1.00, "2024-01-03T06:00:00Z", "A"),
    ("t8", "C00004", 4.00, "2024-01-03T06:00:00Z", "A"),
    (None, "C00005", 6.00, "2024-01-04T01:00:00Z", "A"),
    (None, "C00006", 8.00, "2024-01-04T02:00:00Z", "A"),
]

EDGE_TOTALS = [
    ("C00001", dt.date(2024, 1, 1), 12.50),
    ("C00001", dt.date(2024, 1, 2), 7.25),
    ("C00003", dt.date(2024, 1, 2), 3.00),
    ("C00004", dt.date(2024, 1, 3), 4.00),
    ("C00006", dt.date(2024, 1, 4), 8.00),
]

# Rows made up for the tests: each breaks exactly one quality rule.
GATE_FAILING_ROWS = [
    ("g1", None, 5.00, "2024-01-05T00:00:00Z", "A"),
    ("g2", "C00007", 5.00, "2024-02-30T00:00:00Z", "A"),
    ("g3", "C00008", 0.004, "2024-01-05T00:00:00Z", "A"),
    ("g4", "C00009", float("nan"), "2024-01-05T00:00:00Z", "A"),
]
