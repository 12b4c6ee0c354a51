"""Structured Streaming jobs over the landing feed.

Two queries run over the landing folder:

* the **intake** query conforms every record and adds it to a Parquet table, through
  Spark's file sink, which takes in every micro-batch exactly once;
* the **latest** query reads that table as a stream, keeps the best row of every
  transaction_id in a streaming aggregate and adds the rows of the ids that a micro-batch
  touched to a second table.

The best row can only get better, so the current rows are the best among all written
ones, in any order and however often a row was written: a micro-batch that is repeated
after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerloom.functions import valid_amount
from ledgerloom.operators.cleaning import dedup_latest, derive_date, filter_valid_amounts, parse_timestamp
from ledgerloom.operators.totals import daily_totals
from ledgerloom.schemas import FEED_SCHEMA
from ledgerloom.session import make_dirs
from ledgerloom.sources import feed

CONFORMED_SCHEMA = ("record_id bigint, received_at timestamp, source string, body string, reason string, "
                    "transaction_id string, customer_id string, amount float, timestamp string, merchant string")

PARSED_SCHEMA = ("transaction_id string, customer_id string, amount float, timestamp timestamp, "
                 "merchant string")

#: Landing files are taken however old they are. Spark otherwise skips files dated more
#: than a week before the newest one.
MAX_FILE_AGE = "36500d"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: folders as they are, and a single file as a
    glob that matches only that file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, path))


def _best_row() -> Column:
    """The row that batch deduplication keeps, as an aggregate: latest time, then larger
    amount (NaN largest), then smaller customer and merchant, missing values last."""
    amount = F.col("amount")
    size = F.when(amount.isNull(), 2).when(F.isnan(amount), 0).otherwise(1)
    missing_last = [c for name in ("customer_id", "merchant") for c in (F.col(name).isNull(), F.col(name))]
    return F.min(F.struct(F.col("timestamp").isNull().alias("o1"), (-F.unix_micros("timestamp")).alias("o2"),
                          size.alias("o3"), F.when(size == 1, -amount).alias("o4"),
                          *[c.alias(f"o{i}") for i, c in enumerate(missing_last, 5)],
                          "customer_id", "amount", "timestamp", "merchant"))


def latest_rows(parsed: DataFrame, *within: Column) -> DataFrame:
    """The best row per transaction_id (and group of ``within``), batch or streaming."""
    best = parsed.groupBy("transaction_id", *within).agg(_best_row().alias("best"))
    return best.select("transaction_id", *[f"best.{c}" for c in ("customer_id", "amount", "timestamp", "merchant")])


def totals_of(latest: DataFrame) -> DataFrame:
    """Daily totals per customer of rows that are already one per transaction."""
    return daily_totals(latest.transform(filter_valid_amounts).transform(derive_date))


# ---- the jobs ---------------------------------------------------------------------------
class FeedStreams:
    """The streaming jobs of one landing folder, with their output under ``out_dir``."""

    def __init__(self, spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.out = out_dir.rstrip("/")
        self.max_files = max_files_per_trigger

    def _table(self, name: str) -> str:
        path = f"{self.out}/{name}"
        make_dirs(self.spark, path)
        return path

    def start_intake(self, trigger_once: bool = True) -> StreamingQuery:
        """Conform the records as they arrive; the body is kept of rejected ones only."""
        conformed = feed.conform(read_feed_stream(self.spark, self.source, self.max_files))
        rows = conformed.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
        return self._start(rows.writeStream.format("parquet").option("path", self._table("conformed")),
                           "intake", trigger_once)

    def start_latest(self, trigger_once: bool = True) -> StreamingQuery:
        """Track the kept row of every transaction_id over the accepted records."""
        conformed = (self.spark.readStream.schema(CONFORMED_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
                     .parquet(self._table("conformed")))
        latest = latest_rows(parse_timestamp(feed.accepted_rows(conformed).drop("record_id")))
        return self._start(latest.writeStream.outputMode("update").foreachBatch(self._add_latest), "latest", trigger_once)

    def _add_latest(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(self._table("latest"))

    def _start(self, writer: DataStreamWriter, name: str, trigger_once: bool) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.out}/checkpoints/{name}")
        writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def run_to_end(self) -> None:
        """Process everything currently in the landing folder: the intake query first,
        then the stateful query over what the intake accepted."""
        for start in (self.start_intake, self.start_latest):
            start().awaitTermination()

    # ---- current results -------------------------------------------------------------
    def _conformed(self) -> DataFrame:
        return self.spark.read.schema(CONFORMED_SCHEMA).parquet(self._table("conformed"))

    def latest_rows(self) -> DataFrame:
        """The current best row of every transaction seen."""
        return dedup_latest(self.spark.read.schema(PARSED_SCHEMA).parquet(self._table("latest")))

    def daily_totals(self) -> DataFrame:
        return totals_of(self.latest_rows())

    def quarantine(self) -> DataFrame:
        return feed.quarantined_rows(self._conformed())

    def funnel(self) -> DataFrame:
        """One row of counts: what was read, rejected and accepted, and what became of it."""
        records = self._conformed().agg(
            F.count(F.lit(1)).alias("records_read"),
            F.count("reason").alias("rejected"))
        latest = self.latest_rows().agg(
            F.count(F.lit(1)).alias("deduped"),
            F.count_if(~valid_amount("amount")).alias("invalid_removed"))
        counts = ["records_read", "rejected", "deduped", "invalid_removed"]
        row = records.unionByName(latest, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in counts])
        accepted = F.col("records_read") - F.col("rejected")
        return row.select(
            "records_read", "rejected", accepted.alias("accepted"),
            (accepted - F.col("deduped")).alias("duplicates_removed"), "invalid_removed",
            (F.col("deduped") - F.col("invalid_removed")).alias("valid_rows"))


def watermarked_rows(records: DataFrame, delay: str = "2 days") -> DataFrame:
    """The best row per transaction and day among the records that are not late, for a
    stream in update mode.

    The watermark trails the largest transaction time seen by ``delay``. A record whose day
    ended before it is dropped on arrival, and so is the state of that day.
    """
    accepted = parse_timestamp(feed.accepted_rows(feed.conform(records)).drop("record_id"))
    timed = accepted.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    return latest_rows(timed, F.window("timestamp", "1 day"))
