"""Analytics across the versions of the transaction table.

The commit list has one entry per write and is known on the driver; it becomes a table
that the data rows are joined with. Work that needs the view as of
every version runs as one job whose cost grows with the stored rows: within a segment
(a replacing write and the appends after it) each view contains the previous one, so
counts and totals of every view follow from the changes of each transaction's kept row
and prefix sums over the segment's versions.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import parse_event_time, utc_date, valid_amount
from ledgerloom.functions.exact_sum import PARTS, parts_total, sum_parts
from ledgerloom.operators.cleaning import latest_first_order
from ledgerloom.sources.versioned import OVERWRITE, Commit, VersionedTable


def commits_frame(spark: SparkSession, commits: list[Commit]) -> DataFrame:
    """version, mode, committed_at, previous commit time and segment: the replacing write
    that starts the version's view. The view of a version is the rows of its segment up
    to it.

    Built from Arrow data, whose size Spark knows: joins broadcast this table while it is
    below ``spark.sql.autoBroadcastJoinThreshold`` and sort both sides beyond it.
    """
    times = [c.committed_at for c in commits]
    segments = segment_of(commits)
    time = pa.timestamp("us", "UTC")
    return spark.createDataFrame(pa.table({
        "version": pa.array([c.version for c in commits], pa.int64()),
        "mode": pa.array([c.mode for c in commits], pa.string()),
        "committed_at": pa.array(times, time),
        "previous_committed_at": pa.array([None, *times][:len(times)], time),
        "segment": pa.array([segments[c.version] for c in commits], pa.int64()),
    }))


def version_row_counts(table: VersionedTable, only: list[int] | None = None) -> DataFrame:
    """Per committed version: its mode, the rows it wrote and the rows visible as of it.

    One aggregation counts the stored rows per version; running sums over each segment
    give the visible rows. ``only`` limits the report to some versions; then only the
    segments that hold them are scanned.
    """
    commits = table.commits()
    if only is not None:
        segments = segment_of(commits)
        wanted = {segments[v] for v in only if v in segments}
        commits = [c for c in commits if segments[c.version] in wanted]
    written = (table.rows_of(commits, with_version=True).groupBy(F.col("load_version").alias("version"))
               .agg(F.count(F.lit(1)).alias("n")))
    upto = Window.partitionBy("segment").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    counted = (commits_frame(table.spark, commits).join(written, "version", "left")
               .withColumn("rows_written", F.coalesce("n", F.lit(0)))
               .withColumn("rows_visible", F.sum("rows_written").over(upto)))
    if only is not None:
        counted = counted.where(F.col("version").isin(only))
    return counted.select("version", "mode", "rows_written", "rows_visible")


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def segment_of(commits: list[Commit]) -> dict[int, int]:
    """For each committed version, the replacing write that starts its views."""
    out: dict[int, int] = {}
    base = commits[0].version if commits else 0
    for c in commits:
        if c.mode == OVERWRITE:
            base = c.version
        out[c.version] = base
    return out


def _rank_struct() -> Column:
    """A struct whose minimum is the kept row under :func:`latest_first_order`, followed
    by the fields the funnel needs. Leading NULL flags make NULLs lose; NaN amounts
    come first among amounts."""
    ts, amount = F.col("timestamp"), F.col("amount")
    return F.struct(
        ts.isNull().alias("t_null"), (-F.unix_micros(ts)).alias("t"),
        amount.isNull().alias("a_null"), (~F.isnan(amount)).alias("a_num"), (-amount).alias("a"),
        F.col("customer_id").isNull().alias("c_null"), F.col("customer_id").alias("c"),
        F.col("merchant").isNull().alias("m_null"), F.col("merchant").alias("m"),
        valid_amount(amount).alias("ok"), utc_date(ts).alias("d"), amount.alias("amount"))


def kept_row_changes(table: VersionedTable) -> DataFrame:
    """Every change of a transaction's kept row across the versions of its segment.

    Columns: segment, transaction_id, load_version, cur (the kept row as of that
    version) and prev (the kept row before it, NULL at the id's first version). Within
    a segment the view of a later version holds every row of an earlier one, so the kept
    row can change only at versions where the id has rows. The best row per (id, version)
    comes from a top-1 window, partial before the shuffle, so an id with many rows sends
    few of them; a running minimum over the id's versions then follows its kept row.

    The best rows are dealt out by id alone, as plain columns. Windows and groups per id
    that follow, within a segment or across them, need no further shuffle.
    """
    segments = commits_frame(table.spark, table.commits()).select(F.col("version").alias("load_version"), "segment")
    per_version = Window.partitionBy("transaction_id", "load_version").orderBy(*latest_first_order())
    best = (table.committed_rows().withColumn("timestamp", parse_event_time("timestamp"))
            .withColumn("_keep_rank", F.row_number().over(per_version))
            .where(F.col("_keep_rank") == 1).drop("_keep_rank")
            .join(segments, "load_version")
            .repartition("transaction_id")
            .select("segment", "transaction_id", "load_version", _rank_struct().alias("r")))
    by_id = Window.partitionBy("transaction_id", "segment").orderBy("load_version")
    return (best.withColumn("cur", F.min("r").over(by_id.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("prev", F.lag("cur").over(by_id))
            .where(F.col("prev").isNull() | (F.col("prev") != F.col("cur")))
            .drop("r"))


def _key_events(changes: DataFrame) -> DataFrame:
    """Per change, the old kept row's (customer, day) with delta -1 and the new one's with
    +1: columns segment, load_version, c, d, delta, new_id, amount. The delta of an invalid
    row is 0; such a row counts only where new_id is 1, at its id's first kept row."""
    def side(row: str, sign: int, new_id: Column):
        return F.struct(F.col(f"{row}.c").alias("c"), F.col(f"{row}.d").alias("d"),
                        F.when(F.col(f"{row}.ok"), F.lit(sign)).otherwise(F.lit(0)).alias("delta"),
                        new_id.alias("new_id"), F.col(f"{row}.amount").cast("double").alias("amount"))

    sides = F.array(side("prev", -1, F.lit(0)), side("cur", 1, F.col("prev").isNull().cast("int")))
    return (changes.select("segment", "load_version", F.explode(sides).alias("e"))
            .where((F.col("e.delta") != 0) | (F.col("e.new_id") != 0))
            .select("segment", "load_version", "e.c", "e.d", "e.delta", "e.new_id", "e.amount"))


def funnel_per_version(table: VersionedTable) -> DataFrame:
    """The cleaning funnel of the view as of every committed version, with work that
    grows with the stored rows, not with rows times views.

    Within a segment (a replacing write and the appends after it) the view of a later
    version holds every row of an earlier one, so a transaction's kept row can change
    only at versions where it has rows. Per (id, version) the best row is kept (a top-1
    window, partial before the shuffle); a running minimum over the id's versions gives its
    kept row as of each of them. Every change of kept row becomes events of its (customer,
    day) groups, which also carry the counts of new ids and valid rows, so the changes are
    worked out once; prefix sums over the segment's versions give every view's counts.
    """
    per_key = (_key_events(kept_row_changes(table)).groupBy("segment", "c", "d", "load_version")
               .agg(F.sum("delta").alias("delta"), F.sum("new_id").alias("new_ids")))
    by_key = Window.partitionBy("segment", "c", "d").orderBy("load_version")
    present = (per_key.withColumn("n", F.sum("delta").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("p", (F.col("n") > 0).cast("int")))
    per_version = (present.withColumn("dp", F.col("p") - F.coalesce(F.lag("p").over(by_key), F.lit(0)))
                   .groupBy("segment", F.col("load_version").alias("version"))
                   .agg(F.sum("new_ids").alias("d_dedup"), F.sum("delta").alias("d_valid"), F.sum("dp").alias("d_groups")))

    events = (commits_frame(table.spark, table.commits()).select("version", "segment")
              .join(per_version, ["segment", "version"], "left"))
    upto = Window.partitionBy("segment").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = events.select(
        "version",
        F.sum(F.coalesce("d_dedup", F.lit(0))).over(upto).alias("deduped"),
        F.sum(F.coalesce("d_valid", F.lit(0))).over(upto).alias("valid_rows"),
        F.sum(F.coalesce("d_groups", F.lit(0))).over(upto).alias("total_groups"))
    out = cumulative.join(version_row_counts(table).select("version", F.col("rows_visible").alias("rows_read")), "version")
    return out.select(
        F.col("version"),
        _zero_if_null("rows_read").alias("rows_read"),
        (_zero_if_null("rows_read") - _zero_if_null("deduped")).alias("duplicates_removed"),
        (_zero_if_null("deduped") - _zero_if_null("valid_rows")).alias("invalid_removed"),
        _zero_if_null("valid_rows").alias("valid_rows"),
        _zero_if_null("total_groups").alias("total_groups"))


def totals_changes_per_version(table: VersionedTable) -> DataFrame:
    """For every committed version, the clean daily totals of the keys whose total
    changed in the view as of that version (new keys included; keys that lost all their
    rows are left out). Applying these in version order gives the same keyed table as
    applying every version's full totals, because an unchanged total rewrites the same
    value. Work grows with the stored rows, not with rows times views.

    Columns: view_version, customer_id, transaction_date, daily_total.
    """
    events = _key_events(kept_row_changes(table)).where(F.col("delta") != 0)
    per_key = (events.groupBy("segment", "c", "d", "load_version")
               .agg(*sum_parts("amount", prefix="_d_", weight=F.col("delta"))))
    by_key = Window.partitionBy("segment", "c", "d").orderBy("load_version").rowsBetween(
        Window.unboundedPreceding, 0)
    running = per_key.select("segment", "c", "d", "load_version", *[
        F.sum(F.coalesce(F.col("_d_" + p), F.lit(0))).over(by_key).alias("_s_" + p) for p in PARTS])
    return (running.where(F.col("_s_n") > 0)
            .select(F.col("load_version").alias("view_version"), F.col("c").alias("customer_id"),
                    F.col("d").alias("transaction_date"), parts_total().alias("daily_total")))


def late_rows_per_version(table: VersionedTable) -> DataFrame:
    """Rows of each write (after the first) whose time is before the previous commit."""
    commits = table.commits()
    info = commits_frame(table.spark, commits).where(F.col("previous_committed_at").isNotNull())
    limits = info.select(F.col("version").alias("_v"), "previous_committed_at")
    rows = table.committed_rows().select("load_version", parse_event_time("timestamp").alias("ts"))
    late = (rows.join(limits, rows["load_version"] == limits["_v"])
            .where(F.col("ts") < F.col("previous_committed_at"))
            .groupBy("load_version")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.min("ts").alias("earliest")))
    out = info.select("version").join(late, info["version"] == late["load_version"], "left")
    return out.select("version", F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
                      "earliest")


def transaction_history(table: VersionedTable) -> DataFrame:
    """Which state of every transaction the table held, and from which version to which.

    A state is the kept row of a ``transaction_id``. It lasts over successive versions whose
    views keep an equal row (NULL equals NULL, NaN equals NaN), also where a replacing write
    sends that row again. ``to_version`` is NULL for a state that the newest version holds.
    Rows without an id have no history.

    The changes of a kept row end at the next change of its segment or at the segment's last
    version; equal states that touch across segments are then joined. An id has at most one
    row per version by then, so no window grows with the rows of an id. Segments follow
    one another in version order, so every window reads the rows in one and the same order.
    """
    order = [c.version for c in table.commits()]
    segments = segment_of(table.commits())
    last_of = {segments[v]: v for v in order}
    places = table.spark.createDataFrame(pa.table({
        "load_version": pa.array(order, pa.int64()),
        "version_before": pa.array([None, *order][:len(order)], pa.int64()),
        "segment_end": pa.array([last_of[segments[v]] for v in order], pa.int64())}))

    in_segment = Window.partitionBy("transaction_id", "segment").orderBy("load_version")
    held = (kept_row_changes(table).where(F.col("transaction_id").isNotNull())
            .join(places, "load_version")
            .withColumn("until", F.coalesce(F.lead("version_before").over(in_segment), "segment_end")))
    by_id = Window.partitionBy("transaction_id").orderBy("segment", "load_version")
    goes_on = (F.lag("until").over(by_id) == F.col("version_before")) & (F.lag("cur").over(by_id) == F.col("cur"))
    runs = (held.withColumn("starts", F.when(goes_on, 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(by_id))
            .groupBy("transaction_id", "run")
            .agg(F.min("load_version").alias("from_version"), F.max("until").alias("until"),
                 F.min("cur").alias("cur")))
    newest = order[-1] if order else None
    return runs.select(
        "transaction_id", "from_version", F.when(F.col("until") != F.lit(newest), F.col("until")).alias("to_version"),
        F.col("cur.c").alias("customer_id"), F.col("cur.amount").alias("amount"),
        F.timestamp_micros(-F.col("cur.t")).alias("timestamp"), F.col("cur.m").alias("merchant"))
