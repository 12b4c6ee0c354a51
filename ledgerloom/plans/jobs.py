"""Jobs that write: new table versions, the serving table and the daily ETL run.

Every job takes ``(spark, root)`` where ``root`` holds the stored tables, plus an
optional ``work_dir``: the folder where this job's own output goes (new versions,
serving snapshots, staged intermediate tables). By default it is a fresh sub-folder of
the shared folder named by ``spark.checkpoint.dir``. Stored input is never modified:
new versions and snapshots are written next to it and become visible through their
commit records only.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import audit, erasure, quality, synthetic, totals, versions
from ledgerloom.operators.quality import QualityGateError
from ledgerloom.operators.repair import repair_transactions
from ledgerloom.plans import reports
from ledgerloom.schemas import RAW_COLUMNS, TOTALS_KEY
from ledgerloom.session import new_work_dir, path_exists, unique_name, write_marker
from ledgerloom.sources import feed, tables
from ledgerloom.sources.serving import ServingTable, replace_days_frame
from ledgerloom.sources.versioned import SchemaMismatchError, parameter

StepHook = Callable[[str], None]
_log = logging.getLogger("ledgerloom.jobs")


class RunStopped(RuntimeError):
    """Raised by a step hook to stop a run part way (used to exercise restarts)."""


def _work(spark: SparkSession, work_dir: str | None, label: str) -> str:
    return work_dir.rstrip("/") if work_dir else new_work_dir(spark, label)


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a fresh folder named after ``path`` and read it back: a reliable
    cut of the lineage in the shared folder, so a lost executor re-reads files instead of
    recomputing the whole plan."""
    target = unique_name(path)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def _serving(spark: SparkSession, root: str, work: str) -> ServingTable:
    return ServingTable(spark, f"{work}/serving", seed_path=tables.served_totals_path(root))


# ---- versions of the transaction table ----------------------------------------------
def write_overwrite(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Rewrite the current contents as one new replacing version; returns the view as
    of the new version (the same rows), older versions stay readable."""
    table = tables.transactions(spark, root, _work(spark, work_dir, "overwrite"))
    version = table.overwrite(table.view())
    return table.view(version)


def write_append(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Append the accepted landing records as a new version after checking the schema;
    nothing is merged or deduplicated. Returns the view as of the new version."""
    table = tables.transactions(spark, root, _work(spark, work_dir, "append"))
    batch = feed.conform_schema(tables.feed_records(spark, root)).drop("record_id")
    version = table.append(batch)
    return table.view(version)


def restore_version(spark: SparkSession, root: str, version: int = 5,
                    work_dir: str | None = None) -> DataFrame:
    """Roll back by writing the view as of ``version`` as a new replacing version."""
    table = tables.transactions(spark, root, _work(spark, work_dir, "restore"))
    restored = table.view(version)
    table.overwrite(restored)
    return table.view()


def ingest_feed(spark: SparkSession, root: str, work_dir: str | None = None,
                on_step: StepHook | None = None) -> DataFrame:
    """Append the landing records that no earlier run took in as one new version; rejected
    ones go to a quarantine table. Returns the view as of the new version.

    Landing ids grow with arrival, and every commit notes the largest one it took in. A run
    takes the records beyond that mark, so one that stopped before its commit is simply
    repeated: nothing is lost and nothing is added twice. The commit also names the folder
    that holds the records it rejected.
    """
    work = _work(spark, work_dir, "ingest")
    step = on_step or (lambda name: None)
    table = tables.transactions(spark, root, work)
    records = tables.feed_records(spark, root)
    taken = table.history().agg(F.max(parameter("lastRecordId").cast("long"))).first()[0]
    if taken is not None:
        records = records.where(F.col("record_id") > taken)
    conformed = _stage(spark, feed.conform(records), f"{work}/staging/conformed")
    newest = conformed.agg(F.max("record_id")).first()[0]
    if newest is None and table.commits():
        return table.view()
    quarantine = unique_name(f"{work}/quarantine/run")
    feed.quarantined_rows(conformed).write.parquet(quarantine)
    step("quarantined")
    version = table.append(feed.accepted_rows(conformed).drop("record_id"),
                           before_commit=lambda: step("rows_written"),
                           parameters={"lastRecordId": str(newest), "quarantine": quarantine})
    step("committed")
    return table.view(version)


def ingest_feed_resume(spark: SparkSession, root: str, work_dir: str | None = None,
                       stop_at: str = "rows_written") -> DataFrame:
    """Run :func:`ingest_feed`, stop it at ``stop_at`` (by default after the rows are stored
    but before the commit), start it again and return every row that the runs added."""
    work = _work(spark, work_dir, "ingest-resume")

    def stop(name: str) -> None:
        if name == stop_at:
            raise RunStopped(f"stopped at {name}")

    try:
        ingest_feed(spark, root, work, on_step=stop)
    except RunStopped:
        pass
    ingest_feed(spark, root, work)
    return tables.transactions(spark, root, work).rows_written_here()


# ---- serving table ------------------------------------------------------------------
def upsert_totals(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Load the clean daily totals into the serving table (insert or replace by key,
    never delete) as one new snapshot; returns the table after the load."""
    work = _work(spark, work_dir, "upsert")
    batch = _stage(spark, totals.clean_daily_totals(tables.transactions(spark, root).view(), ordered=False),
                   f"{work}/staging/totals")
    return _serving(spark, root, work).upsert(batch, check_keys=False)


def serving_table(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Create the serving table where none exists and load the clean totals with
    non-NULL keys into it."""
    work = _work(spark, work_dir, "serving")
    table = ServingTable(spark, f"{work}/serving")
    table.create_if_missing()
    batch = totals.clean_daily_totals(tables.transactions(spark, root).view(), ordered=False)
    return table.upsert(batch, check_keys=False)


def verify_load(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Upsert the clean totals, then check the serving table holds every batch key with
    the batch total."""
    work = _work(spark, work_dir, "verify")
    batch = _stage(spark, totals.clean_daily_totals(tables.transactions(spark, root).view(), ordered=False),
                   f"{work}/staging/totals")
    result = _serving(spark, root, work).upsert(batch, check_keys=False)
    return quality.verify_load(batch, result)


# ---- the daily ETL run --------------------------------------------------------------
def etl_run(spark: SparkSession, root: str, work_dir: str | None = None, min_rows: int = 100,
            on_step: StepHook | None = None, transactions_dir: str | None = None) -> DataFrame:
    """Check the source, clean and total the current transactions, gate on quality,
    upsert into the serving table and verify the load.

    Raises :class:`QualityGateError` (with the full report) when a check or the gate
    fails; nothing is written to the serving table then. The serving table lives in
    ``work_dir``/serving, seeded from the stored serving table, and a rerun with the
    same ``work_dir`` after a stop at any point gives the result of one complete run.
    ``transactions_dir`` names a folder of versions written on top of the stored table.
    """
    work = _work(spark, work_dir, "etl")
    step = on_step or (lambda name: None)
    table = tables.transactions(spark, root, transactions_dir)

    if not table.exists():
        raise QualityGateError("source check failed: the transaction table does not exist")
    src = quality.source_check(table.source_rows()).collect()[0]
    if not src["passed"]:
        raise QualityGateError("source check failed: the current view has no rows",
                               [src.asDict()])
    if src["rows"] < min_rows:
        raise QualityGateError(f"minimum row check failed: {src['rows']} < {min_rows}",
                               [{"rows": src["rows"], "min_rows": min_rows, "passed": False}])
    step("checked")

    staged = _stage(spark, totals.clean_daily_totals(table.view(), ordered=False),
                    f"{work}/staging/totals")
    step("staged")
    quality.enforce_gate(staged)
    step("gated")

    def verify(written: DataFrame) -> None:
        _verify(staged, written)
        step("serving_written")

    result = _serving(spark, root, work).upsert(staged, before_commit=verify, check_keys=False)
    step("committed")
    return result


def _verify(batch: DataFrame, written: DataFrame) -> None:
    """Stop a load whose written rows do not hold the batch; it is then never committed."""
    check = quality.verify_load(batch, written).collect()[0]
    if not check["passed"]:
        raise QualityGateError("load verification failed", [check.asDict()])


def serving_after_etl_run(spark: SparkSession, root: str, work_dir: str | None = None,
                          transactions_dir: str | None = None) -> DataFrame:
    """The serving table after one ETL run: the loaded table when every check passes,
    else exactly the stored table, because a failed check blocks the whole load.

    A failure is logged and written to ``work_dir``/status/failure-<id>.json with its
    full report; callers that must stop on failure use :func:`etl_run`, which raises.
    """
    work = _work(spark, work_dir, "etl")
    try:
        return etl_run(spark, root, work, transactions_dir=transactions_dir)
    except QualityGateError as failure:
        _record_failure(spark, work, failure)
        return _serving(spark, root, work).read()


def _record_failure(spark: SparkSession, work: str, failure: QualityGateError) -> None:
    _log.error("ETL run failed: %s", failure)
    write_marker(spark, unique_name(f"{work}/status/failure") + ".json",
                 json.dumps({"error": str(failure), "report": failure.report}, default=str))


def etl_rerun_after_stop(spark: SparkSession, root: str, work_dir: str | None = None,
                         stop_at: str = "serving_written") -> DataFrame:
    """Run the ETL, stop it at ``stop_at`` (by default after the serving rows are
    written but before they are committed), then start it again from the beginning
    with the same inputs and folder. Returns the serving table after the rerun."""
    work = _work(spark, work_dir, "etl-rerun")

    def stop(name: str) -> None:
        if name == stop_at:
            raise RunStopped(f"stopped at {name}")

    try:
        etl_run(spark, root, work, on_step=stop)
    except RunStopped:
        pass
    except QualityGateError:
        pass
    return serving_after_etl_run(spark, root, work)


def refresh_serving_incremental(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Cheaper refresh after an append: gate and upsert only the daily totals that the newest
    write can have changed, those its corrections moved away from included. Returns the
    serving table after the load; raises like :func:`etl_run` when the gate fails."""
    work = _work(spark, work_dir, "refresh")
    table = tables.transactions(spark, root)
    newest = reports.newest_rows(table)
    keys = table.view().select("transaction_id", "customer_id", "timestamp")
    changed = audit.rows_of_transactions_matching(keys, newest)
    batch = _stage(spark, audit.totals_for_keys(table.view(), audit.touched_keys(changed)),
                   f"{work}/staging/touched_totals")
    quality.enforce_gate(batch)
    return _serving(spark, root, work).upsert(batch, before_commit=lambda written: _verify(batch, written),
                                              check_keys=False)


def serving_after_incremental_refresh(spark: SparkSession, root: str,
                                      work_dir: str | None = None) -> DataFrame:
    """The serving table after :func:`refresh_serving_incremental`; exactly the stored
    table when the gate blocks the refresh (the failure is logged and recorded)."""
    work = _work(spark, work_dir, "refresh")
    try:
        return refresh_serving_incremental(spark, root, work)
    except QualityGateError as failure:
        _record_failure(spark, work, failure)
        return _serving(spark, root, work).read()


def _set_failing_aside(spark: SparkSession, totals_with_rules: DataFrame, work: str) -> DataFrame:
    """Store the quality report and the totals that break a rule, with the names of the
    rules, under ``work``; returns the totals that may be loaded."""
    quality.quality_report(totals_with_rules).write.parquet(unique_name(f"{work}/quality_report/run"))
    totals_with_rules.where(F.size("failed_rules") > 0).write.parquet(unique_name(f"{work}/set_aside/run"))
    return totals_with_rules.where(F.size("failed_rules") == 0).drop("failed_rules")


def landing_to_serving(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Take the landing feed into the transaction table as a new version and load the
    resulting totals into the serving table, which is returned.

    Totals that break a quality rule do not block the others: they are stored with the rules
    they break under ``work_dir``/set_aside, and their keys keep their stored rows. Raises
    :class:`QualityGateError` before anything is committed to the serving table when the
    remaining totals fail the gate or the written table does not hold them.
    """
    work = _work(spark, work_dir, "landing")
    return _load_passing(spark, root, ingest_feed(spark, root, work), work)


def _load_passing(spark: SparkSession, root: str, view: DataFrame, work: str) -> DataFrame:
    """Upsert the totals of ``view`` that pass every rule and set the others aside; returns the
    serving table. A failed check is recorded and raised, and leaves the table as it was."""
    staged = _stage(spark, quality.with_failed_rules(totals.clean_daily_totals(view, ordered=False)),
                    f"{work}/staging/totals")
    batch = _set_failing_aside(spark, staged, work)
    try:
        quality.enforce_gate(batch)
        return _serving(spark, root, work).upsert(batch, before_commit=lambda written: _verify(batch, written),
                                                  check_keys=False)
    except QualityGateError as failure:
        _record_failure(spark, work, failure)
        raise


def repair_and_load(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Mend the times and customer ids that have one clear reading, store the mended rows as a
    new replacing version, and load its totals as :func:`landing_to_serving` does. Returns the
    serving table."""
    work = _work(spark, work_dir, "repair")
    table = tables.transactions(spark, root, work)
    version = table.overwrite(repair_transactions(table.view()))
    return _load_passing(spark, root, table.view(version), work)


def reads_after_run(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Run :func:`landing_to_serving`, then count what the everyday reads return on the
    tables it left: the history, the current, previous and oldest view, the serving table
    and the rows of one customer."""
    work = _work(spark, work_dir, "reads")
    landing_to_serving(spark, root, work)
    versions_now = [c.version for c in tables.transactions(spark, root, work).commits()]
    reads = {
        "history": reports.load_history(spark, root, work_dir=work),
        "current": reports.scan_latest(spark, root, work_dir=work),
        "previous": reports.scan_as_of(spark, root, versions_now[-2], work_dir=work),
        "oldest": reports.scan_as_of(spark, root, versions_now[0], work_dir=work),
        "serving": reports.serving(spark, root, work),
        "customer": reports.lookup_customer(spark, root, work_dir=work),
    }
    return reduce(DataFrame.unionByName, [
        rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(target).alias("target"), "rows")
        for target, rows in reads.items()])


def backfill_days(spark: SparkSession, root: str, first_day: dt.date = dt.date(2026, 2, 16),
                  last_day: dt.date = dt.date(2026, 2, 22), work_dir: str | None = None) -> DataFrame:
    """Make the serving table's days from ``first_day`` to ``last_day`` (inclusive) anew from
    the current transactions; returns the table after the run.

    Unlike an upsert this removes totals that no transaction backs any more; their rows are
    listed under ``work_dir``/removed. Totals that break a quality rule are set aside as in
    :func:`landing_to_serving`. The days change as one unit or, when the run fails, not at all.
    """
    work = _work(spark, work_dir, "backfill")
    within = F.col("transaction_date").between(F.lit(first_day), F.lit(last_day))
    fresh = totals.clean_daily_totals(tables.transactions(spark, root).view(), ordered=False).where(within)
    staged = _stage(spark, quality.with_failed_rules(fresh), f"{work}/staging/totals")
    batch = _set_failing_aside(spark, staged, work)
    serving = _serving(spark, root, work)
    stored = serving.read()
    (stored.where(within).join(staged, TOTALS_KEY, "left_anti")
     .write.parquet(unique_name(f"{work}/removed/run")))

    def verify(written: DataFrame) -> None:
        check = quality.verify_load(batch, written).collect()[0]
        if check["missing_keys"] or check["mismatched"]:
            raise QualityGateError("backfill verification failed", [check.asDict()])

    serving.replace(replace_days_frame(stored, staged, first_day, last_day), before_commit=verify)
    return serving.read()


def replay_versions_into_serving(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Rebuild the serving table by upserting the totals as of every committed version,
    in version order, starting from the stored serving table.

    The totals that change at each version come from one job and are staged once, in
    version order, so that an upsert reads little more than its own version; each upsert then applies one version's changed keys, which leaves the same table as
    applying that version's full totals (unchanged totals rewrite the same value and
    nothing is ever deleted).
    """
    work = _work(spark, work_dir, "replay")
    table = tables.transactions(spark, root)
    changes = versions.totals_changes_per_version(table).repartitionByRange("view_version", "customer_id")
    per_view = _stage(spark, changes.sortWithinPartitions("view_version"), f"{work}/staging/totals_changes")
    serving = _serving(spark, root, work)
    result = serving.read()
    for commit in table.commits():
        batch = per_view.where(F.col("view_version") == commit.version).drop("view_version")
        result = serving.upsert(batch, check_keys=False)
    return result


# ---- erasure ------------------------------------------------------------------------
def tables_after_erasure(spark: SparkSession, root: str, work_dir: str) -> str:
    """The folder of the tables as the last complete erasure in ``work_dir`` left them;
    ``root`` when there was none."""
    log = f"{work_dir.rstrip('/')}/erasures"
    if not path_exists(spark, log):
        return root.rstrip("/")
    return spark.read.parquet(log).agg(F.max_by("folder", "erased_at")).first()[0]


def erase_customer(spark: SparkSession, root: str, customers: Sequence[str] = (reports.DEFAULT_CUSTOMER,),
                   work_dir: str | None = None, on_step: StepHook | None = None) -> DataFrame:
    """Erase all rows of ``customers`` from the landing feed, every version of the transactions
    (committed or not), the serving table and its snapshots. Returns per table the rows
    before the run and those removed.

    The tables are written without these rows to a new folder, see
    :func:`tables_after_erasure`, together with the commit log and the ingest ledger, so every
    report and job can run on it. It counts once it was checked and logged: a run that stopped
    is simply repeated, and one that finds nothing to erase writes no tables. One pass rewrites
    all rows, so collect requests and erase several customers at once.

    Nothing is deleted here: remove the old folder once all readers use the new one, and with
    it side tables that other jobs made, such as quarantined records.
    """
    work = _work(spark, work_dir, "erase")
    step = on_step or (lambda name: None)
    source = tables_after_erasure(spark, root, work)
    target = unique_name(f"{work}/tables")

    def read(folder: str, name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}.parquet")

    def split(folder: str, name: str) -> tuple[DataFrame, DataFrame]:
        rows = read(folder, name)
        if name == "transactions":
            return erasure.split_transactions(rows, customers, known=read(source, name))
        theirs = (erasure.names_customer if name == "feed_records" else erasure.is_customer)(customers)
        return rows.where(~theirs), rows.where(theirs)

    names = ["feed_records", "transactions", "served_totals", "served_snapshots"]
    found = {n: (read(source, n).count(), split(source, n)[1].count()) for n in names}
    report = spark.createDataFrame([(n, *found[n]) for n in names],
                                   "table_name string, rows_before long, rows_removed long")
    if not any(removed for _, removed in found.values()):
        return report
    for name in names:
        split(source, name)[0].write.parquet(f"{target}/{name}.parquet")
        step(name)
    for name in ("loads", "ingest_ledger"):
        if path_exists(spark, f"{source}/{name}.parquet"):
            read(source, name).write.parquet(f"{target}/{name}.parquet")
    for name, (before, removed) in found.items():
        kept, left = read(target, name).count(), split(target, name)[1].count()
        if left or kept != before - removed:
            raise RuntimeError(f"erasure check failed: {name} has {kept} of {before - removed} rows, {left} to erase")
    step("checked")
    (report.select(F.current_timestamp().alias("erased_at"), F.lit(target).alias("folder"), "*")
     .coalesce(1).write.mode("append").parquet(f"{work}/erasures"))
    return report


# ---- synthetic batches --------------------------------------------------------------
def _check_raw_schema(spark: SparkSession, root: str) -> None:
    """The batch fills the stored table's five data columns (no rows are read)."""
    stored = spark.read.parquet(f"{root.rstrip('/')}/transactions.parquet").schema
    missing = [c for c in RAW_COLUMNS if c not in stored.fieldNames()]
    if missing:
        raise SchemaMismatchError(f"stored table lacks columns {missing}")


def generate_transactions(spark: SparkSession, root: str, n: int = 1_000_000, seed: int = 42,
                          anchor=synthetic.DEFAULT_ANCHOR) -> DataFrame:
    """A reproducible batch of clean synthetic rows in the transaction table's schema."""
    _check_raw_schema(spark, root)
    return synthetic.generate_transactions(spark, n, seed, anchor)


def inject_defects(spark: SparkSession, root: str, n: int = 1_000_000, seed: int = 42,
                   anchor=synthetic.DEFAULT_ANCHOR) -> DataFrame:
    """The generated batch made dirty: exact copies and non-positive amounts."""
    _check_raw_schema(spark, root)
    return synthetic.inject_defects(spark, n, seed, anchor)


def generate_and_load(spark: SparkSession, root: str, work_dir: str | None = None,
                      first_rows: int = 1100, extra_rows: int = 100, seed: int = 42,
                      anchor=synthetic.DEFAULT_ANCHOR) -> DataFrame:
    """Generate a dirty batch, replace the table with it, append a second batch, then
    report per new version its mode, rows written and rows visible as of it.

    The batches are profiled (rows, amounts at or below zero) and conformed to the
    table schema before writing; the history and the visible count are read back from
    the table, not from the batches.
    """
    work = _work(spark, work_dir, "generate")
    table = tables.transactions(spark, root, work)
    first = synthetic.inject_defects(spark, first_rows, seed, anchor, first_id=0)
    extra = synthetic.inject_defects(spark, extra_rows, seed, anchor, first_id=first_rows)
    written = []
    for batch, mode in ((first, "Overwrite"), (extra, "Append")):
        # A generated batch is a pure function of its row ids, so recomputing it for the
        # write after profiling gives the same rows; no staging is needed.
        profile = totals.batch_profile(batch.withColumn("load_version", F.lit(len(written)))).collect()[0]
        _log.info("batch %d: %d rows, %d with amount at or below zero",
                  len(written), profile["rows"], profile["non_positive"])
        written.append(table.write(batch, mode))
    return versions.version_row_counts(table, only=written).orderBy("version")


def daily_run(spark: SparkSession, root: str, work_dir: str | None = None, seed: int = 42,
              anchor=synthetic.DEFAULT_ANCHOR) -> DataFrame:
    """The scheduled daily job: load a fresh dirty batch into the transaction table
    (replace, then append), then run the ETL that refreshes and verifies the serving
    table. Returns the serving table after the run; raises like :func:`etl_run`."""
    work = _work(spark, work_dir, "daily")
    generate_and_load(spark, root, work, seed=seed, anchor=anchor)
    return etl_run(spark, root, work, transactions_dir=work)
