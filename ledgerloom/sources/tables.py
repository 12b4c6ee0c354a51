"""The stored tables of a deployment, located under one root folder.

``transactions.parquet`` with ``loads.parquet`` form the versioned transaction table,
``feed_records.parquet`` is the landing feed and ``served_totals.parquet`` the serving
table of daily totals as it stands before the next load. ``ingest_ledger.parquet`` tells
which write took in which landing record, and ``served_snapshots.parquet`` keeps the
serving table as earlier loads left it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import FEED_SCHEMA, INGEST_SCHEMA, SERVING_SCHEMA, SNAPSHOT_SCHEMA
from ledgerloom.sources.versioned import VersionedTable, open_transactions


def transactions(spark: SparkSession, root: str, write_root: str | None = None) -> VersionedTable:
    return open_transactions(spark, root, write_root)


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def feed_records(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark.read.parquet(f"{root.rstrip('/')}/feed_records.parquet"), FEED_SCHEMA)


def ingest_ledger(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark.read.parquet(f"{root.rstrip('/')}/ingest_ledger.parquet"), INGEST_SCHEMA)


def served_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark.read.parquet(f"{root.rstrip('/')}/served_snapshots.parquet"), SNAPSHOT_SCHEMA)


def served_totals_path(root: str) -> str:
    return f"{root.rstrip('/')}/served_totals.parquet"


def served_totals(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark.read.parquet(served_totals_path(root)), SERVING_SCHEMA)
