"""The keyed serving table of daily totals.

Key: (customer_id, transaction_date). The table is stored as whole snapshots under one
folder: each attempt writes its rows to a fresh ``snapshots/N-<id>/`` and then creates
the marker ``snapshots/N.committed`` naming that folder. Readers take the newest marker
(or the seed table when none exists yet), so a load is visible as one unit: a writer
stopped at any point leaves the table exactly as before, and the next attempt writes a
new folder without removing anything.

Rows are laid out by customer with the newest date first: range partitioning on
customer_id gives every file a narrow customer range, so a lookup of one customer
reads only the files and row groups whose statistics can hold it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import to_float32
from ledgerloom.schemas import SERVING_SCHEMA, TOTALS_KEY
from ledgerloom.session import list_children, path_exists, read_marker, unique_name, write_marker


def upsert_frame(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert new keys and replace the total of existing ones; keep everything else.

    Batch rows with a NULL key part are not applied. The batch total is narrowed to the
    table's 32-bit float and replaces the stored value (never added to it). A column
    the batch lacks (``updated_at``) keeps its stored value, NULL for a new key.
    Applying the same batch twice gives the same table.
    """
    has_updated = "updated_at" in batch.columns
    applied = (batch.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
               .select(*TOTALS_KEY, to_float32("daily_total").alias("_new_total"),
                       *([F.col("updated_at").alias("_new_updated")] if has_updated else []),
                       F.lit(True).alias("_hit")))
    merged = target.select(*TOTALS_KEY, "daily_total", "updated_at").join(applied, TOTALS_KEY, "full_outer")
    hit = F.col("_hit").isNotNull()
    return merged.select(
        *TOTALS_KEY,
        F.when(hit, F.col("_new_total")).otherwise(F.col("daily_total")).alias("daily_total"),
        (F.when(hit, F.col("_new_updated")).otherwise(F.col("updated_at")) if has_updated
         else F.col("updated_at")).alias("updated_at"),
    )


def replace_days_frame(target: DataFrame, totals: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The table with the days from ``first_day`` to ``last_day`` (inclusive) made anew.

    ``totals`` holds the fresh totals of those days with their ``failed_rules``. A total
    that breaks no rule replaces the stored one or is added, a key whose total breaks a rule
    keeps its stored row, and every other stored key of these days is removed. Only rows of
    these days take part in the join.
    """
    within = F.col("transaction_date").between(F.lit(first_day), F.lit(last_day))
    fresh = (totals.where(F.col("customer_id").isNotNull() & within)
             .select(*TOTALS_KEY, to_float32("daily_total").alias("_new_total"),
                     (F.size("failed_rules") == 0).alias("_loads")))
    table = target.select(*TOTALS_KEY, "daily_total", "updated_at")
    days = (table.where(within).withColumn("_stored", F.lit(True)).join(fresh, TOTALS_KEY, "full_outer")
            .where(F.col("_loads") | (~F.col("_loads") & F.col("_stored")))
            .select(*TOTALS_KEY, F.when(F.col("_loads"), F.col("_new_total")).otherwise(F.col("daily_total"))
                    .alias("daily_total"), "updated_at"))
    return table.where(~within).unionByName(days)


class ServingTable:
    def __init__(self, spark: SparkSession, root: str, seed_path: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_path = seed_path

    @property
    def _snapshots_dir(self) -> str:
        return f"{self.root}/snapshots"

    def committed_snapshots(self) -> list[int]:
        names = list_children(self.spark, self._snapshots_dir)
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".committed"))

    def _snapshot_path(self, number: int) -> str:
        folder = read_marker(self.spark, f"{self._snapshots_dir}/{number:012d}.committed")
        return f"{self._snapshots_dir}/{folder.strip()}"

    def _seed(self) -> DataFrame | None:
        if self.seed_path and path_exists(self.spark, self.seed_path):
            return self.spark.read.parquet(self.seed_path)
        return None

    def exists(self) -> bool:
        return bool(self.committed_snapshots()) or self._seed() is not None

    def read(self) -> DataFrame:
        snaps = self.committed_snapshots()
        if snaps:
            df = self.spark.read.parquet(self._snapshot_path(snaps[-1]))
        else:
            df = self._seed()
            if df is None:
                raise FileNotFoundError("the serving table does not exist; create it first")
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SERVING_SCHEMA.fields])

    def create_if_missing(self) -> bool:
        """Create an empty table when none exists; returns True when it did."""
        if self.exists():
            return False
        self.replace(self.spark.createDataFrame([], SERVING_SCHEMA))
        return True

    def replace(self, rows: DataFrame, before_commit: Callable[[DataFrame], None] | None = None) -> int:
        """Write ``rows`` as the next snapshot and commit it; returns its number.
        ``before_commit`` gets the written rows and may raise to keep them uncommitted."""
        snaps = self.committed_snapshots()
        number = snaps[-1] + 1 if snaps else 0
        laid_out = (rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                  for f in SERVING_SCHEMA.fields])
                    .repartitionByRange("customer_id")
                    .sortWithinPartitions("customer_id", F.desc("transaction_date")))
        folder = unique_name(f"{number:012d}")
        laid_out.write.mode("errorifexists").parquet(f"{self._snapshots_dir}/{folder}")
        if before_commit is not None:
            before_commit(self.spark.read.schema(SERVING_SCHEMA).parquet(f"{self._snapshots_dir}/{folder}"))
        if not write_marker(self.spark, f"{self._snapshots_dir}/{number:012d}.committed", folder):
            raise RuntimeError(f"snapshot {number} was committed by another writer")
        return number

    def upsert(self, batch: DataFrame, before_commit: Callable[[DataFrame], None] | None = None,
               check_keys: bool = True) -> DataFrame:
        """Apply :func:`upsert_frame` and store the result as one new snapshot.

        With ``check_keys`` a batch that repeats a (customer_id, transaction_date) key is
        rejected before anything is written; callers whose batch comes from a grouping
        on the key skip that extra pass.
        """
        if check_keys:
            repeated = (batch.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
                        .groupBy(*TOTALS_KEY).count().where(F.col("count") > 1).limit(1).collect())
            if repeated:
                raise ValueError(f"the batch repeats key {tuple(repeated[0])[:2]}")
        if not self.exists():
            self.create_if_missing()
        self.replace(upsert_frame(self.read(), batch), before_commit)
        return self.read()

    def lookup(self, customer: str, since=None) -> DataFrame:
        df = self.read().where(F.col("customer_id") == customer)
        if since is not None:
            df = df.where(F.col("transaction_date") >= F.lit(since))
        return df.orderBy(F.desc("transaction_date"))
