"""Dealing documents into shards of equal size by sampled splitters.

Documents are ordered by a hash of their text, which keeps equal texts together. A sample
in which a document's chance grows with its size gives quantiles of that order, the
splitters, and so many small ranges of about equal bytes. Where one text is repeated so
often that it overfills a range alone, its documents are divided further. The ranges are
then measured exactly and handed to the shards in order.

Everything runs as DataFrame expressions; the driver sees a few numbers per range.
"""

from __future__ import annotations

from itertools import accumulate, pairwise
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.support import read_table, stored

SHARDS = 40

#: Ranges per shard at least, bytes per range at most, and sampled documents per range. The
#: place in a shard is worked out range by range, so this bounds the memory of a task.
RANGES = 96
RANGE_BYTES = 256_000_000
SAMPLE = 24

#: What a document takes besides the bytes of its text.
OVERHEAD_BYTES = 16


def _constant(values: list[float]) -> Column:
    """A constant array, as one literal however long it is."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def _below(values: list[float], key: Column) -> Column:
    """How many of the sorted ``values`` are at most ``key``, found in two steps."""
    if not values:
        return F.lit(0)
    width = isqrt(len(values)) + 1
    block = F.greatest(F.lit(0), F.size(F.filter(_constant(values[::width]), lambda x: x <= key)) - 1) * width
    return block + F.size(F.filter(F.slice(_constant(values), block + 1, F.lit(width)), lambda x: x <= key))


def _lookup(values: list[int], index: str) -> Column:
    return F.get(_constant(values), F.col(index).cast("int")).cast("long")


def deal_into_shards(docs: DataFrame, shards: int = SHARDS,
                     text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with ``size`` (UTF-8 bytes of the text plus ``OVERHEAD_BYTES``), ``shard``
    (from 0) and ``slot`` (the place in the shard, from 0 without gaps).

    Shards differ in bytes by about a hundredth, or by the size of single documents where
    these are large. Equal texts share a shard, unless they overfill a range by
    themselves and are larger, all together, than the largest document. Null texts count as empty. Rows are numbered and
    stored once, so that equal rows can be told apart. Columns with the new names are
    replaced. A table without rows stays without rows.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + OVERHEAD_BYTES
    key = F.shiftrightunsigned(F.xxhash64(F.coalesce(text_col, F.lit(""))), 12).cast("double")
    own = [c for c in keep or docs.columns if c not in ("size", "shard", "slot")]
    rows = stored(docs.select(F.struct(*own).alias("doc"), size.alias("size"), key.alias("key"),
                              F.monotonically_increasing_id().alias("row")), "rows")
    spread = F.pmod(F.xxhash64(F.lit("shard"), "row"), F.lit(1 << 30))
    measured = stored(rows.select("size", "key", spread.alias("spread")), "sizes")
    total, largest = measured.agg(F.sum("size"), F.max("size")).first()
    total = total or 1
    # Copies of a text stay together up to this size: as single documents do, whatever theirs.
    together = max(largest or 0, total / shards / 32)

    ranges = max(shards * RANGES, total // RANGE_BYTES)
    drawn = F.floor(F.col("size") * (ranges * SAMPLE / total) + F.col("spread") / (1 << 30)).cast("long")
    sample = measured.select("key", F.explode(F.array_repeat(F.lit(1), drawn.cast("int"))))
    quantile = F.ntile(ranges).over(Window.orderBy("key"))
    starts = sample.select("key", quantile.alias("quantile")).groupBy("quantile").agg(F.min("key").alias("key"))
    splitters = sorted(set(row["key"] for row in starts.where("quantile > 1").collect()))

    measured = measured.withColumn("range", _below(splitters, F.col("key")))
    parts, heaviest = [1] * (len(splitters) + 1), [-1.0] * (len(splitters) + 1)
    by_text = measured.groupBy("range", "key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > 1.5 * total / ranges)
    for row in by_text.groupBy("range").agg(F.max("bytes").alias("bytes"), F.max_by("key", "bytes").alias("key")).collect():
        parts[row["range"]], heaviest[row["range"]] = round(row["bytes"] * ranges / total), row["key"]
    first_cell = [0, *accumulate(parts)]

    def cell(spread: Column) -> Column:
        part = F.when(F.col("key") == F.get(_constant(heaviest), F.col("range")), F.pmod(spread, _lookup(parts, "range")))
        return _lookup(first_cell, "range") + F.coalesce(part, F.lit(0))

    shard_of, slot_of, before, filled = [0] * first_cell[-1], [0] * first_cell[-1], 0, [0] * shards
    sums = measured.groupBy(cell(F.col("spread")).alias("cell")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    held = {row["cell"]: row for row in sums.collect()}
    for start, end in pairwise(first_cell):
        cells = [held[c] for c in range(start, end) if c in held]
        whole = sum(row["bytes"] for row in cells)
        for row in cells:
            middle = before + (whole if whole <= together else row["bytes"]) / 2
            shard_of[row["cell"]] = min(shards - 1, int(middle * shards / total))
            before += row["bytes"] if whole > together else 0
        before += whole if whole <= together else 0
        for row in cells:
            slot_of[row["cell"]] = filled[shard_of[row["cell"]]]
            filled[shard_of[row["cell"]]] += row["rows"]

    placed = rows.withColumn("range", _below(splitters, F.col("key"))).withColumn("cell", cell(spread))
    place = F.row_number().over(Window.partitionBy("cell").orderBy("key", "row")) - 1
    return placed.select(*[F.col("doc")[c].alias(c) for c in own], "size", _lookup(shard_of, "cell").cast("int").alias("shard"),
                         (_lookup(slot_of, "cell") + place).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where every document goes when they are dealt into ``SHARDS`` shards of equal bytes:
    ``doc_id``, ``size``, ``text_crc32``, ``law`` (always ``bytes``), ``shard``, ``slot`` and
    ``grown_shard`` (null: under this law one more shard moves documents between others)."""
    docs = read_table(spark, root, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    dealt = deal_into_shards(docs.select("doc_id", "text", checksum.alias("text_crc32")), keep=["doc_id", "text_crc32"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
