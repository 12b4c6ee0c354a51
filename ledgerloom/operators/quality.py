"""Data-quality checks: source presence, minimum size, rules on the daily totals, the
gate that blocks a load, and the check after a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import is_non_finite, to_float32

# The rules checked on daily totals before a load, in name order.
QUALITY_RULES = ["non_finite_total", "non_positive_total", "null_customer_id", "null_transaction_date"]


class QualityGateError(RuntimeError):
    """A check failed; ``report`` holds the rows that explain why."""

    def __init__(self, message: str, report: list[dict] | None = None):
        super().__init__(message)
        self.report = report or []


def _violations() -> dict[str, Column]:
    """Per rule, whether a daily total breaks it."""
    return {
        "non_finite_total": is_non_finite("daily_total"),
        "non_positive_total": F.col("daily_total") <= 0,
        "null_customer_id": F.col("customer_id").isNull(),
        "null_transaction_date": F.col("transaction_date").isNull(),
    }


def with_failed_rules(totals: DataFrame) -> DataFrame:
    """The totals with ``failed_rules``, the names of the rules each one breaks."""
    return totals.withColumn("failed_rules", F.array_compact(F.array(*[
        F.when(broken, F.lit(rule)) for rule, broken in _violations().items()])))


def quality_counts(totals: DataFrame) -> DataFrame:
    """One row: violations of every rule and the rows checked, in one pass."""
    return totals.agg(*[F.count_if(broken).alias(rule) for rule, broken in _violations().items()],
                      F.count(F.lit(1)).alias("rows_checked"))


def quality_report(totals: DataFrame) -> DataFrame:
    """Four rows (rule, violations, passed). A row breaking two rules counts under both;
    NaN is not "at most 0" but is non-finite."""
    counts = quality_counts(totals)
    order = ["null_customer_id", "null_transaction_date", "non_positive_total", "non_finite_total"]
    stack = "stack(4, " + ", ".join(f"'{r}', cast({r} as bigint)" for r in order) + ") as (rule, violations)"
    return (counts.selectExpr(stack)
            .withColumn("passed", F.col("violations") == 0))


def quality_gate(totals: DataFrame) -> DataFrame:
    """One row: passed, the failing rule names in name order, rows checked."""
    counts = quality_counts(totals)
    failed = F.array_compact(F.array(*[
        F.when(F.col(r) > 0, F.lit(r)) for r in QUALITY_RULES]))
    return counts.select(
        (F.size(failed) == 0).alias("passed"),
        failed.alias("failed_rules"),
        F.col("rows_checked").cast("long"),
    )


def enforce_gate(totals: DataFrame) -> dict:
    """Run the report and raise :class:`QualityGateError` with all of it on any failure."""
    row = quality_counts(totals).collect()[0].asDict()
    failed = [r for r in QUALITY_RULES if row[r] > 0]
    if failed:
        report = [{"rule": r, "violations": int(row[r]), "passed": row[r] == 0} for r in QUALITY_RULES]
        raise QualityGateError(
            "quality gate failed: " + ", ".join(f"{r}={row[r]}" for r in failed), report)
    return row


def min_rows_check(view: DataFrame, min_rows: int = 100) -> DataFrame:
    return (view.agg(F.count(F.lit(1)).cast("long").alias("rows"))
            .withColumn("min_rows", F.lit(min_rows).cast("long"))
            .withColumn("passed", F.col("rows") >= F.col("min_rows")))


def source_check(view_with_files: DataFrame) -> DataFrame:
    """Current rows of an existing table and the distinct data files (``file_path``) holding
    them."""
    return (view_with_files.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                F.count_distinct("file_path").cast("long").alias("files"))
            .select(F.lit(True).alias("table_exists"), "rows", "files",
                    (F.col("rows") > 0).alias("passed")))


def verify_load(batch: DataFrame, result: DataFrame) -> DataFrame:
    """Rows after the load, applied batch rows, batch keys missing from the result and
    keys whose stored total is not the batch total narrowed to float."""
    applied = (batch.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
               .select("customer_id", "transaction_date",
                       to_float32("daily_total").alias("expected_total")))
    stored = result.select("customer_id", "transaction_date", "daily_total", F.lit(True).alias("_hit"))
    checked = (applied.join(stored, ["customer_id", "transaction_date"], "left")
               .agg(F.count(F.lit(1)).cast("long").alias("batch_rows"),
                    F.count_if(F.col("_hit").isNull()).cast("long").alias("missing_keys"),
                    F.count_if(F.col("_hit").isNotNull()
                               & ~F.col("daily_total").eqNullSafe(F.col("expected_total")))
                    .cast("long").alias("mismatched")))
    target = result.agg(F.count(F.lit(1)).cast("long").alias("target_rows"))
    merged = target.unionByName(checked, allowMissingColumns=True)
    return (merged.agg(*[F.max(c).alias(c) for c in
                         ["target_rows", "batch_rows", "missing_keys", "mismatched"]])
            .select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                      ["target_rows", "batch_rows", "missing_keys", "mismatched"]])
            .withColumn("passed", (F.col("target_rows") > 0) & (F.col("missing_keys") == 0)
                        & (F.col("mismatched") == 0)))
