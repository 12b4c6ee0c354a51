"""A versioned transaction table: stored rows tagged with the version that wrote them,
plus a commit log with one row per committed write.

Visibility follows the commit log only. The view as of version ``v`` is the rows of the
last replacing (``Overwrite``) write at or before ``v`` and of every committed write after
it up to ``v``. Rows whose version has no commit (a write that stopped before committing)
are never visible, so a failed write needs no cleanup.

A table is opened over an existing data location and commit log (which may be
read-only) and, optionally, a folder of its own where new versions are written in the same
form: the rows of version N to the partition ``transactions.parquet/load_version=N``, then
one row to ``loads.parquet``. A number that already has a partition is not used again, so
nothing is overwritten or removed. A version can exist in the stored table without a commit
and be written here later; the location that committed it is the one that is read.

One job at a time may write to a table. A writer that finds a commit made since it began
stops before its own, so a version that was read once never changes.

The commit log is collected to the driver: it has one row per write, not per data row,
and a reader needs it to know which versions exist, as any table format does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import COMMIT_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, STORED_SCHEMA, VERSION_COLUMN, same_types
from ledgerloom.session import list_children, path_exists

OVERWRITE = "Overwrite"
APPEND = "Append"


class UnknownVersionError(ValueError):
    """Raised when a requested version has no commit."""


class SchemaMismatchError(ValueError):
    """Raised when a batch does not have the table's five typed columns."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed a version during a write."""


@dataclass(frozen=True)
class Commit:
    version: int
    committed_at: dt.datetime
    mode: str
    owner: str  # "base" or "own": which location holds the version's rows


def parameter(name: str, parameters_col: str = "parameters"):
    """The value of one write parameter (NULL when absent)."""
    return F.try_element_at(
        F.filter(F.col(parameters_col), lambda p: p["name"] == F.lit(name)), F.lit(1))["value"]


def mode_of(parameters_col: str = "parameters"):
    """The value of the ``mode`` write parameter."""
    return parameter("mode", parameters_col)


def _utc(micros: int | None) -> dt.datetime | None:
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return None if micros is None else epoch + dt.timedelta(microseconds=micros)


class VersionedTable:
    def __init__(self, spark: SparkSession, data_path: str | None, log_path: str | None,
                 write_root: str | None = None):
        self.spark = spark
        self.data_path = data_path
        self.log_path = log_path
        self.write_root = write_root.rstrip("/") if write_root else None
        self._commits: list[Commit] | None = None

    # ---- locations -----------------------------------------------------------------
    @property
    def _own_data(self) -> str:
        return f"{self.write_root}/transactions.parquet"

    @property
    def _own_log_path(self) -> str:
        return f"{self.write_root}/loads.parquet"

    def _base_log(self) -> DataFrame | None:
        if self.log_path and path_exists(self.spark, self.log_path):
            return self.spark.read.parquet(self.log_path)
        return None

    def _own_log(self) -> DataFrame | None:
        if self.write_root and path_exists(self.spark, self._own_log_path):
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._own_log_path)
        return None

    def exists(self) -> bool:
        base = bool(self.data_path and self.log_path and path_exists(self.spark, self.data_path)
                    and path_exists(self.spark, self.log_path))
        return base or self._own_log() is not None

    # ---- commit log ------------------------------------------------------------------
    def history(self) -> DataFrame:
        """Every committed write in the commit-log schema (unordered)."""
        cols = [f.name for f in COMMIT_SCHEMA.fields]
        parts = [p.select(*[F.col(c).cast(COMMIT_SCHEMA[c].dataType) for c in cols])
                 for p in (self._base_log(), self._own_log()) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return reduce(DataFrame.unionByName, parts)

    def commits(self, refresh: bool = False) -> list[Commit]:
        if self._commits is not None and not refresh:
            return self._commits
        found: dict[int, Commit] = {}
        for owner, log in (("base", self._base_log()), ("own", self._own_log())):
            if log is None:
                continue
            rows = (log.select(F.col("version").cast("long").alias("v"),
                               F.unix_micros(F.col("committed_at").cast("timestamp")).alias("t"),
                               mode_of().alias("m"))
                    .collect())
            for r in rows:
                found[int(r.v)] = Commit(int(r.v), _utc(r.t), r.m, owner)
        self._commits = [found[v] for v in sorted(found)]
        return self._commits

    def latest_version(self) -> int:
        commits = self.commits()
        if not commits:
            raise UnknownVersionError("the table has no committed version")
        return commits[-1].version

    def source_rows(self) -> DataFrame:
        """The current view with the file of every row; no rows before the first commit."""
        return self.rows_of(self.visible_versions() if self.commits() else [], with_file=True)

    def visible_versions(self, version: int | None = None) -> list[Commit]:
        """The commits whose rows make up the view as of ``version`` (default: latest)."""
        commits = self.commits()
        if version is None:
            version = self.latest_version()
        known = {c.version for c in commits}
        if version not in known:
            raise UnknownVersionError(f"version {version} has no commit")
        upto = [c for c in commits if c.version <= version]
        base = max((c.version for c in upto if c.mode == OVERWRITE), default=upto[0].version)
        return [c for c in upto if c.version >= base]

    # ---- rows ------------------------------------------------------------------------
    def _base_rows(self) -> DataFrame | None:
        if self.data_path and path_exists(self.spark, self.data_path):
            return self.spark.read.parquet(self.data_path)
        return None

    def _own_rows(self) -> DataFrame | None:
        """Rows written here; filters on the version prune its partitions."""
        if self.write_root and path_exists(self.spark, self._own_data):
            return self.spark.read.schema(STORED_SCHEMA).parquet(self._own_data)
        return None

    @staticmethod
    def _version_filter(versions: list[int]):
        col = F.col(VERSION_COLUMN)
        lo, hi = min(versions), max(versions)
        cond = col.between(lo, hi)
        if hi - lo + 1 != len(versions):
            cond = cond & col.isin(versions)
        return cond

    def _select(self, df: DataFrame, with_version: bool, with_file: bool) -> DataFrame:
        cols = [F.col(c).cast(RAW_SCHEMA[c].dataType).alias(c) for c in RAW_COLUMNS]
        if with_version:
            cols.append(F.col(VERSION_COLUMN).cast("long").alias(VERSION_COLUMN))
        if with_file:
            cols.append(F.col("_metadata.file_path").alias("file_path"))
        return df.select(*cols)

    def rows_of(self, commits: list[Commit], with_version: bool = False,
                 with_file: bool = False) -> DataFrame:
        parts = []
        for owner, rows in (("base", self._base_rows), ("own", self._own_rows)):
            versions = [c.version for c in commits if c.owner == owner]
            stored = rows() if versions else None
            if stored is not None:
                parts.append(self._select(stored.where(self._version_filter(versions)), with_version, with_file))
        if not parts:
            empty = self.spark.createDataFrame([], RAW_SCHEMA)
            if with_version:
                empty = empty.withColumn(VERSION_COLUMN, F.lit(None).cast("long"))
            if with_file:
                empty = empty.withColumn("file_path", F.lit(None).cast("string"))
            return empty
        return reduce(DataFrame.unionByName, parts)

    def view(self, version: int | None = None, with_version: bool = False,
             with_file: bool = False) -> DataFrame:
        """The five data columns of the view as of ``version`` (default: latest)."""
        return self.rows_of(self.visible_versions(version), with_version, with_file)

    def stored_rows(self) -> DataFrame:
        """Every stored row with its version, committed or not."""
        parts = [self._select(df, True, False)
                 for df in (self._base_rows(), self._own_rows()) if df is not None]
        if not parts:
            return self.spark.createDataFrame([], RAW_SCHEMA).withColumn(
                VERSION_COLUMN, F.lit(None).cast("long"))
        return reduce(DataFrame.unionByName, parts)

    def committed_rows(self) -> DataFrame:
        """Every stored row of a committed write, with its version."""
        return self.rows_of(self.commits(), with_version=True)

    # ---- writes ----------------------------------------------------------------------
    def _next_version(self, commits: list[Commit]) -> int:
        """The number after the newest version, passing over those of writes that stopped."""
        stored = [int(name.split("=")[1]) for name in list_children(self.spark, self._own_data)
                  if name.startswith(f"{VERSION_COLUMN}=")] if self.write_root else []
        return max([c.version for c in commits] + stored, default=-1) + 1

    def write(self, batch: DataFrame, mode: str, before_commit: Callable[[], None] | None = None,
              parameters: dict[str, str] | None = None) -> int:
        """Store ``batch`` as a new version and commit it; returns the new version.

        The commit row, which may carry ``parameters`` of the writer, is written after the
        rows, so a stop at any point leaves every view unchanged. Raises
        :class:`ConcurrentWriteError` when another version was committed meanwhile.
        """
        if mode not in (OVERWRITE, APPEND):
            raise ValueError(f"unknown write mode {mode!r}")
        if not self.write_root:
            raise RuntimeError("this table was opened without a folder for new versions")
        if not same_types(batch.schema, RAW_SCHEMA):
            raise SchemaMismatchError(
                f"batch schema {batch.schema.simpleString()} does not match "
                f"{RAW_SCHEMA.simpleString()}")
        commits = self.commits(refresh=True)
        version = self._next_version(commits)
        batch.write.parquet(f"{self._own_data}/{VERSION_COLUMN}={version}")
        if before_commit is not None:
            before_commit()
        if self.commits(refresh=True) != commits:
            raise ConcurrentWriteError(f"version {version} was not committed: another writer committed since it began")
        last = commits[-1] if commits else None
        now = dt.datetime.now(dt.timezone.utc)
        if last and last.committed_at is not None:
            now = max(now, last.committed_at + dt.timedelta(microseconds=1))
        row = (version, now, "WRITE", [("mode", mode), ("partitionBy", "[]"), *(parameters or {}).items()],
               last.version if last else None, mode == APPEND)
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._own_log_path)
        self._commits = None
        return version

    def overwrite(self, batch: DataFrame) -> int:
        return self.write(batch, OVERWRITE)

    def append(self, batch: DataFrame, before_commit: Callable[[], None] | None = None,
               parameters: dict[str, str] | None = None) -> int:
        return self.write(batch, APPEND, before_commit, parameters)

    def rows_written_here(self) -> DataFrame:
        """The rows of every version this table's own folder committed."""
        return self.rows_of([c for c in self.commits(refresh=True) if c.owner == "own"])


def open_transactions(spark: SparkSession, root: str, write_root: str | None = None) -> VersionedTable:
    """The transaction table stored as ``transactions.parquet`` with its commit log
    ``loads.parquet`` under ``root``."""
    root = root.rstrip("/")
    return VersionedTable(spark, f"{root}/transactions.parquet", f"{root}/loads.parquet", write_root)
