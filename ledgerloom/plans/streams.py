"""Streaming jobs over the landing feed, run to the end of what has arrived.

Each function starts the job on the feed stored under ``root`` with its state and
output in ``work_dir`` (a fresh folder of the shared checkpoint folder by default),
processes every available record with an available-now trigger, and returns the
current result. Calling it again with the same ``work_dir`` resumes from the
checkpoint: only new records are processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.cleaning import dedup_latest
from ledgerloom.schemas import FEED_SCHEMA
from ledgerloom.session import new_work_dir, unique_name
from ledgerloom.streaming.feed import PARSED_SCHEMA, FeedStreams, read_feed_stream, totals_of, watermarked_rows


def _feed_path(root: str) -> str:
    return f"{root.rstrip('/')}/feed_records.parquet"


def feed_streams(spark: SparkSession, root: str, work_dir: str | None = None,
                 max_files_per_trigger: int | None = None) -> FeedStreams:
    """The streaming jobs of the stored landing feed, with state and output in ``work_dir``."""
    work = work_dir or new_work_dir(spark, "feed-stream")
    return FeedStreams(spark, _feed_path(root), work, max_files_per_trigger)


def streaming_feed_dedup(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The latest row of every transaction seen on the landing feed."""
    jobs = feed_streams(spark, root, work_dir)
    jobs.run_to_end()
    return jobs.latest_rows()


def streaming_feed_daily_totals(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Daily totals per customer kept current as landing records arrive; corrections
    replace what they supersede and redeliveries change nothing."""
    jobs = feed_streams(spark, root, work_dir)
    jobs.run_to_end()
    return jobs.daily_totals()


def streaming_feed_funnel(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Running counts: records read, rejected, accepted, duplicates, invalid, valid."""
    jobs = feed_streams(spark, root, work_dir)
    jobs.run_to_end()
    return jobs.funnel()


def watermarked_feed_totals(spark: SparkSession, root: str, work_dir: str | None = None,
                            delay: str = "2 days", arrivals: int = 6) -> DataFrame:
    """Daily totals per customer that leave out records later than the watermark.

    The stored feed is landed again in ``arrivals`` parts by time of arrival, and the job
    takes each part as it lands, so what is late is what was late then. A correction
    within the watermark replaces the row it corrects.
    """
    work = work_dir or new_work_dir(spark, "watermarked")
    records = spark.read.schema(FEED_SCHEMA).parquet(_feed_path(root))
    arrival = F.unix_micros("received_at")
    first, last = records.agg(F.min(arrival), F.max(arrival)).first()
    if first is None:
        return totals_of(spark.createDataFrame([], PARSED_SCHEMA))

    def add_updates(batch: DataFrame, batch_id: int) -> None:
        # A batch repeated after a restart adds rows that are there already, which the
        # choice of the latest row below undoes.
        batch.write.mode("append").parquet(f"{work}/updates")

    part = F.least(F.lit(arrivals - 1), F.floor((arrival - first) * arrivals / (last - first + 1)))
    for i in range(arrivals):
        records.where(part == i).write.parquet(unique_name(f"{work}/landing/{i:04d}"))
        stream = read_feed_stream(spark, f"{work}/landing/*")
        query = (watermarked_rows(stream, delay).writeStream.outputMode("update").foreachBatch(add_updates)
                 .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
    return totals_of(dedup_latest(spark.read.schema(PARSED_SCHEMA).parquet(f"{work}/updates")))
