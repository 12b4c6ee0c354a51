"""Helpers shared by the corpus operators: tables, stored intermediates, bounded samples
and work on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import new_work_dir, ship_package


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back. Later steps
    then start from files that survive lost executors, and Spark knows their size."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(id_col: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id written as text: splits rows into fixed folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def class_sample(labelled: DataFrame, id_col: str, label_col: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` rows of every label to learn from, picked by a hash of their id;
    the smallest hashes come first in ``draw``. Rows with a null id or label are not used.

    Only about twice as many rows as wanted pass a threshold on the hash and are ranked, so
    no task sees a whole label, however many partitions the table has. The labels are classes
    of a model and so few that their counts are sent to every task.
    """
    rows = labelled.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    counts = rows.groupBy(F.col(label_col).alias("label")).agg(F.count("*").alias("rows"))
    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 40))
    thinned = (rows.withColumn("draw", draw).join(F.broadcast(counts), F.col(label_col) == F.col("label")).drop("label")
               .where(F.col("draw") * F.col("rows") < 2 * per_class * float(1 << 40)))
    rank = F.row_number().over(Window.partitionBy(label_col).orderBy("draw", id_col))
    return thinned.withColumn("rank", rank).where(F.col("rank") <= per_class).drop("rank", "rows")


def map_batches(df: DataFrame, schema: str,
                work: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(work, schema)


def pieces(texts: list[str | None], piece_chars: int,
           batch_chars: int) -> Iterator[tuple[list[int], list[str]]]:
    """Cut texts into pieces and hand them out in groups of bounded total size, each
    piece with the index of its text, so memory does not depend on how long a text is."""
    owners: list[int] = []
    parts: list[str] = []
    size = 0
    for i, text in enumerate(texts):
        for start in range(0, len(text or ""), piece_chars):
            part = text[start:start + piece_chars]
            owners.append(i)
            parts.append(part)
            size += len(part)
            if size >= batch_chars:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts
